"""Removal of passages that an earlier document has already.

Seeds are word groups chosen by winnowing: every passage of the least length holds at least one,
and equal passages hold equal ones. Where documents share a seed, the passages around it are
compared at full length in both directions; what matches is joined to maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.llm.grams import KEYS, answers_of, ask_corpus, gram_hashes, look_up, rows_at, send, texts_of, with_chunk, word_hashes
from horaire.sources.storage import read_table

#: Words of the shortest passage that counts as a repeat, and of a seed.
LEAST_WORDS, SEED_WORDS = 13, 7


def seeds(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the seeds: the smallest group in every passage of the least length."""
    groups = gram_hashes(words, SEED_WORDS)
    span = LEAST_WORDS - SEED_WORDS + 1
    passages = len(words) - LEAST_WORDS + 1
    if passages <= 0:
        return groups[:0], np.zeros(0, np.int64)
    best = np.arange(passages)
    for i in range(1, span):
        other = np.arange(passages) + i
        best = np.where(groups[other] < groups[best], other, best)
    at = np.unique(best[whole(ends, LEAST_WORDS, passages)])
    return groups[at], at


def whole(ends: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of the ``size`` places start ``n`` words that lie in one document."""
    left = np.repeat(ends[1:], np.diff(ends))[:size] - np.arange(size)
    return left >= n


def _firsts(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with the smallest document of each, and whether there are several."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(keys)) - 1
    return keys[first], docs[first], docs[last] > docs[first]


def find_repeats(docs: DataFrame) -> DataFrame:
    """What stays of each row of ``docs(doc_id, text)`` without passages that a smaller doc_id has.

    A word goes if one of the passages of ``LEAST_WORDS`` words over it also starts in a document
    with a smaller doc_id; passages are judged on the texts as they came. Columns: ``doc_id,
    n_words, n_removed, kept_text`` (words joined by one blank), ``starts, lengths`` (maximal
    repeats in words) and ``sources`` (for each, a document that has its beginning). Null and empty
    texts have no words. Rows that repeat a doc_id are one document, so they don't shorten each
    other; a null doc_id counts as larger than all others. Other columns are ignored.
    """
    chunked, chunks = with_chunk(docs)
    last = np.iinfo(np.int64).max

    def owners(table: pa.Table, ends: np.ndarray) -> np.ndarray:
        ids = table["doc_id"].fill_null(last).to_numpy()
        return np.repeat(ids, np.diff(ends))

    def seed_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, ends = word_hashes(texts_of(table))
        keys, at = seeds(words, ends)
        return _firsts(keys, owners(table, ends)[at])

    def extend(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        shared, _ = answers_of(told)
        words, ends = word_hashes(texts_of(table))
        keys, at = seeds(words, ends)
        at = at[look_up(shared, np.ones(len(shared), np.int64), keys, 0) == 1]
        passages = max(0, len(words) - LEAST_WORDS + 1)
        near = np.zeros(len(words) + 1, np.int64)
        np.add.at(near, np.maximum(at - (LEAST_WORDS - SEED_WORDS), 0), 1)
        np.add.at(near, at + 1, -1)
        starts = np.flatnonzero((np.cumsum(near)[:passages] > 0) & whole(ends, LEAST_WORDS, passages))
        found = _firsts(gram_hashes(words, LEAST_WORDS)[starts], owners(table, ends)[starts])
        return send(key[0].as_py() if key[0].is_valid else 0, *found, chunks)

    def cut(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        shared, first = answers_of(told)
        texts = texts_of(table)
        words, ends = word_hashes(texts)
        passages = max(0, len(words) - LEAST_WORDS + 1)
        own = owners(table, ends)
        source = look_up(shared, first, gram_hashes(words, LEAST_WORDS), last)
        hit = (source < own[:passages]) & whole(ends, LEAST_WORDS, passages)
        edge = np.zeros(len(words) + 1, np.int64)
        at = np.flatnonzero(hit)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + LEAST_WORDS, -1)
        gone = np.cumsum(edge)[:-1] > 0
        kept, starts, lengths, sources = [], [], [], []
        for text, a, b in zip(texts, ends, ends[1:]):
            mine = gone[a:b]
            if not mine.any():
                kept.append(b" ".join((text or b"").split()))
                starts.append(mine[:0]), lengths.append(mine[:0]), sources.append(mine[:0])
                continue
            kept.append(b" ".join([w for w, g in zip(text.split(), mine.tolist()) if not g]))
            turns = np.flatnonzero(np.diff(np.concatenate([[0], mine.astype(np.int8), [0]])))
            starts.append(turns[::2]), lengths.append(turns[1::2] - turns[::2]), sources.append(source[a + turns[::2]])
        return pa.table({
            "doc_id": table["doc_id"], "n_words": pa.array(np.diff(ends)),
            "n_removed": pa.array(np.diff(np.append(0, np.cumsum(gone))[ends])),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            "starts": rows_at(starts), "lengths": rows_at(lengths), "sources": rows_at(sources),
        })

    by_chunk = chunked.groupBy("chunk")
    shared_seeds = ask_corpus(chunked, chunks, seed_keys, np.minimum)
    passages = by_chunk.cogroup(shared_seeds.groupBy("chunk")).applyInArrow(extend, KEYS)
    repeats = ask_corpus(chunked, chunks, passages, np.minimum)
    return by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string, starts array<long>, lengths array<long>, sources array<long>")


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what stays of every document."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "starts", "lengths", "sources")
