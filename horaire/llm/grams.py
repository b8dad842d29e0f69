"""Word n-grams of whole texts as hashes, and what the corpus knows about each of them.

Documents are dealt into chunks of about equal size by their id. A chunk sends every key (a
hash) once, however often it occurs there, to the task that gathers a range of keys, and gets
back one answer for each of its keys. So a key that very many documents share costs one entry
per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaire.llm.batches import return_memory

#: Bytes of text in a chunk, and keys that one task gathers for each chunk of text.
CHUNK_BYTES = 8 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, kept while there are few."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


#: Shared by all chunks that a Python worker handles.
_KNOWN = WordHashes()


def word_hashes(texts: Iterable[bytes | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the offset at which each text starts (one more at the end).

    Words are separated by ASCII white space; ``lower`` maps A-Z to a-z. Null has no words.
    """
    parts, ends = [], [0]
    for text in texts:
        words = (text.lower() if lower else text).split() if text else []
        parts.append(np.fromiter(map(_KNOWN.__getitem__, words), np.uint64, len(words)))
        ends.append(ends[-1] + len(words))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.array(ends)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` words in a row; the order of the words counts."""
    size = max(0, len(words) - n + 1)
    out, high = np.zeros(size, np.uint64), np.empty(size, np.uint64)
    for i in range(n):
        # In place: fresh memory for every step costs more than the arithmetic.
        out ^= words[i:i + size]
        out *= _MIX
        np.right_shift(out, np.uint64(29), out=high)
        out ^= high
    return out


def with_chunk(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id, text, chunk`` and the number of chunks, which follows the size of all texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, math.ceil(size / CHUNK_BYTES))
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return own.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int")), chunks


def texts_of(table: pa.Table) -> list[bytes | None]:
    """The texts of a group. Before a large one, what the groups before it have used is given back."""
    if table.nbytes > CHUNK_BYTES // 4:
        return_memory()
    return table["text"].cast(pa.binary()).to_pylist()


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers byte plane by byte plane, which compresses sorted ones well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).reshape(-1).view(kind)


KEYS = "part int, chunk int, keys binary, answers binary, several binary"


def send(chunk: int, keys: np.ndarray, values: np.ndarray, several: np.ndarray, chunks: int) -> pa.Table:
    """Sorted, distinct ``keys`` of a chunk with a value each, one row for every range of keys.

    ``several`` says whether more than one of the chunk's documents has the key.
    """
    cuts = np.searchsorted(keys, (np.arange(1, chunks, dtype=object) * 2**64 // chunks).astype(np.uint64))
    bounds = [0, *cuts.tolist(), len(keys)]
    rows = [(p, a, b) for p, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
    return pa.table({
        "part": pa.array([p for p, _, _ in rows], pa.int32()), "chunk": pa.array([chunk] * len(rows), pa.int32()),
        "keys": pa.array([pack(keys[a:b]) for _, a, b in rows], pa.binary()),
        "answers": pa.array([pack(values[a:b]) for _, a, b in rows], pa.binary()),
        "several": pa.array([several[a:b].astype(bool).tobytes() for _, a, b in rows], pa.binary()),
    })


def received(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of all rows, in the rows' order."""
    join = lambda column, kind: np.concatenate([np.zeros(0, kind), *(unpack(x, kind) for x in table[column].to_pylist())])
    return join("keys", np.uint64), join("answers", np.int64)


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
    """The value of each wanted key among the sorted ``keys``."""
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def ask_corpus(
    chunked: DataFrame, chunks: int, questions: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]] | DataFrame, combine: np.ufunc,
) -> DataFrame:
    """Answers ``part, chunk, keys, answers`` for the keys that more than one chunk or document sent.

    ``questions`` gives the sorted keys of a chunk's documents, their values and whether several
    documents have each, or is a DataFrame with what ``send`` makes of them. ``combine`` joins the values of a key.
    """
    if isinstance(questions, DataFrame):
        asked = questions
    else:
        def ask(key: tuple, table: pa.Table) -> pa.Table:
            return send(key[0].as_py(), *questions(table), chunks)

        asked = chunked.groupBy("chunk").applyInArrow(ask, KEYS)

    def gather(table: pa.Table) -> pa.Table:
        keys, values = received(table)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        several = np.frombuffer(b"".join(table["several"].to_pylist()), bool)
        shared = np.diff(np.append(first, len(keys))) > 1
        shared |= np.logical_or.reduceat(several[order], first)
        joined = combine.reduceat(values[order], first)
        group = np.empty(len(keys), np.int64)
        group[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
        rows, at = [], 0
        for part, chunk, own in zip(table["part"].to_pylist(), table["chunk"].to_pylist(), table["keys"].to_pylist()):
            mine = group[at:at + len(own) // 8]
            told = shared[mine]
            rows.append((part, chunk, pack(keys[at:at + len(mine)][told]), pack(joined[mine][told])))
            at += len(mine)
        part, chunk, own, answers = zip(*rows)
        return pa.table({"part": pa.array(part, pa.int32()), "chunk": pa.array(chunk, pa.int32()),
                         "keys": pa.array(own, pa.binary()), "answers": pa.array(answers, pa.binary())})

    return asked.groupBy("part").applyInArrow(gather, "part int, chunk int, keys binary, answers binary")


def answers_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's answers, sorted by key."""
    return received(table.sort_by("part"))


def rows_at(lists: Iterator[np.ndarray]) -> pa.Array:
    """Integer arrays as a list column."""
    lists = list(lists)
    ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    flat = np.concatenate(lists) if lists else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.int64)))
