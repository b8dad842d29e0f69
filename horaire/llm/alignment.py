"""Which tokens of two tokenizers cover the same bytes, and how often each pair does in the corpus.

Texts are tokenised whole by both tokenizers. Where a token of each ends at the same byte, and the
next ones begin with a blank, a text can be divided: the windows between such places are short,
and most recur. A window is aligned once and then known by the ids in it. The corpus-wide counts of
id pairs are gathered from one list per slice of texts, so a common pair costs one row a slice.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.llm.batches import slices
from horaire.llm.staging import stage
from horaire.sources.storage import read_table

#: How byte-level models split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a slice. Its tokens are Python numbers for a while, which take some 30 times as much.
SLICE_BYTES = 1 << 20


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level merge model read from its JSON file; ids are those of the file."""

    def __init__(self, source: str):
        spec, letters = json.loads(source), _byte_letters()
        special = {t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.one = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.one(" " + t) for t in texts]


class PieceTokens:
    """A SentencePiece model; it puts a blank before a text by itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.model.get_piece_size()
        self.bytes = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(self.model.id_to_piece(list(range(n))))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Windows:
    """Divides token sequences into windows, and aligns the tokens in them.

    A window is one array: the ids of A, a gap, the ids of B and a gap. The gap is the largest
    number of the smallest type that holds all ids.
    """

    def __init__(self, sides: list[ByteTokens | PieceTokens]):
        self.sizes = [np.array([len(t) for t in side.bytes], np.int64) for side in sides]
        self.blank = [np.array([t[:1] == b" " for t in side.bytes]) for side in sides]
        self.kind = np.min_scalar_type(max(len(side.bytes) for side in sides) + 1)
        self.gap = np.iinfo(self.kind).max

    def ends(self, ids: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """The byte at which each token ends, and for every byte whether a token of each side ends there."""
        ends = [np.cumsum(size[own]) for size, own in zip(self.sizes, ids)]
        marked = np.zeros((2, int(ends[0][-1]) + 1 if len(ends[0]) else 1), bool)
        marked[0, ends[0]] = marked[1, ends[1]] = True
        return ends, marked

    def join(self, ids: list[np.ndarray], borders: list[np.ndarray]) -> list[bytes]:
        """Both sides' ids between each two borders, as the bytes of one array."""
        (a, b), n = borders, len(borders[0]) - 1
        both = np.full(len(ids[0]) + len(ids[1]) + 2 * n, self.gap, self.kind)
        before = 2 * np.arange(n)
        both[np.arange(len(ids[0])) + np.repeat(b[:-1] + before, np.diff(a))] = ids[0]
        both[np.arange(len(ids[1])) + np.repeat(a[1:] + before + 1, np.diff(b))] = ids[1]
        data, at = both.tobytes(), (both.itemsize * (a + b + 2 * np.arange(n + 1))).tolist()
        return [data[i:k] for i, k in zip(at, at[1:])]

    def cut(self, ids: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[bytes], np.ndarray]:
        """All windows of texts with so many tokens, and the number of windows before each text and in all.

        Windows end where both sides end a token, if the text ends or both next tokens begin with a blank.
        """
        ends, marked = self.ends(ids)
        free = np.zeros_like(marked)
        for side, (own, end, blank, n) in enumerate(zip(ids, ends, self.blank, counts)):
            before_blank = np.append(blank[own[1:]], True)[:len(own)]
            before_blank[np.cumsum(n)[n > 0] - 1] = True
            free[side, end] = before_blank
        border = marked.all(axis=0) & free.all(axis=0)
        borders = [np.append(0, np.flatnonzero(border[end]) + 1) for end in ends]
        return self.join(ids, borders), np.searchsorted(borders[0], np.append(0, np.cumsum(counts[0])))

    def align(self, windows: bytes) -> "Aligned":
        return Aligned(self, np.frombuffer(windows, self.kind))


class Aligned:
    """Links and groups of windows, given one after another."""

    def __init__(self, known: Windows, both: np.ndarray):
        gaps = np.flatnonzero(both == known.gap)
        in_a = np.zeros(len(both) + 1, np.int8)
        in_a[np.append(0, gaps[1::2] + 1)[:-1]] = 1
        in_a[gaps[::2]] -= 1
        in_a = np.cumsum(in_a[:-1], dtype=np.int8).astype(bool)
        self.known, self.ids = known, [both[in_a], both[~in_a & (both != known.gap)]]
        self.ends, self.marked = known.ends(self.ids)
        in_window = np.diff(np.append(-1, gaps))[::2] - 1
        self.last = np.append(0, self.ends[0][np.cumsum(in_window) - 1]) if len(gaps) else np.zeros(1, np.int64)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Id pairs that share a byte, as A * 2^32 + B, and the links before each window and in all.

        Every byte at which a token of either side ends closes one link, that of the two tokens over it.
        """
        closed = np.flatnonzero(self.marked.any(axis=0))
        a, b = (own[np.searchsorted(end, closed)].astype(np.int64) for own, end in zip(self.ids, self.ends))
        return a << 32 | b, np.searchsorted(closed, self.last, side="right")

    def groups(self) -> tuple[list[str], np.ndarray]:
        """The groups of each window as text, and the groups before each window and in all."""
        shared = np.flatnonzero(self.marked.all(axis=0))
        parts = self.known.join(self.ids, [np.append(0, np.searchsorted(end, shared) + 1) for end in self.ends])
        gap = f",{self.known.gap}"
        text = {g: ",".join(map(str, np.frombuffer(g, self.known.kind).tolist())).removesuffix(gap).replace(f"{gap},", "|") for g in set(parts)}
        starts = np.searchsorted(shared, self.last, side="right")
        return [";".join([text[g] for g in parts[i:k]]) for i, k in zip(starts.tolist(), starts[1:].tolist())], starts


def tokenise(sides: list[ByteTokens | PieceTokens], texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The ids of all texts in a row and their number in each text, for both sides.

    Texts without tokens are null or empty, or differ from what their tokens say.
    """
    ids = [side.encode([t or "" for t in texts]) for side in sides]
    for i, text in enumerate(texts):
        raw = b" " + text.encode() if text else b""
        if not text or any(b"".join(map(side.bytes.__getitem__, own[i])) != raw for side, own in zip(sides, ids)):
            ids[0][i] = ids[1][i] = []
    counts = [np.array([len(x) for x in own], np.int64) for own in ids]
    return [np.fromiter(chain.from_iterable(own), np.int32, n.sum()) for own, n in zip(ids, counts)], counts


#: A slice of texts: each as a list of windows; its distinct windows (both compressed, as they make up most of it); and its distinct id pairs with their counts.
SLICE = {"slice": "long", "doc_id": "array<{id}>", "n_a": "array<int>", "n_b": "array<int>", "windows": "binary", "starts": "array<int>",
         "ids": "binary", "a": "array<int>", "b": "array<int>", "n": "array<long>"}


def describe(number: int, part: pa.RecordBatch, sides: list[ByteTokens | PieceTokens], known: Windows) -> dict:
    """A slice of texts in the form of ``SLICE``."""
    ids, counts = tokenise(sides, part["text"].to_pylist())
    found, starts = known.cut(ids, counts)
    place: dict[bytes, int] = {}
    order = np.fromiter([place.setdefault(w, len(place)) for w in found], np.int32, len(found))
    distinct = b"".join(place)
    links, link_starts = known.align(distinct).links()
    often = np.repeat(np.bincount(order, minlength=len(place)), np.diff(link_starts))
    pairs, where = np.unique(links, return_inverse=True)
    n = np.bincount(where, weights=often, minlength=len(pairs)).astype(np.int64)
    return {"slice": number, "doc_id": part["doc_id"], "n_a": counts[0], "n_b": counts[1], "windows": zlib.compress(order.tobytes(), 1), "starts": starts,
            "ids": zlib.compress(distinct, 1), "a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "n": n}


def align_tokenizers(docs: DataFrame, byte_json: str, piece_model: bytes) -> DataFrame:
    """Align the tokens of a byte-level model (A) and a SentencePiece model (B) in ``docs(doc_id, text)``.

    Columns: ``doc_id, n_a, n_b`` (tokens), ``n_groups`` (runs of bytes that both divide alike),
    ``n_links`` (pairs of tokens that share a byte), ``n_best`` (links whose id pair is the most
    frequent one of its B id), ``count_sum`` (of the links' corpus-wide counts) and ``groups``
    (ids of A, a bar, ids of B; groups joined by ';'). Special tokens in a text are plain text. Null
    and empty texts, and those that either model can't give back byte for byte, have no tokens. Every
    row counts, repeated ones too; other columns are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]
    known = Windows([ByteTokens(byte_json), PieceTokens(piece_model)])
    items = {"array<int>": pa.int32(), "array<long>": pa.int64()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [ByteTokens(byte_json), PieceTokens(piece_model)]
        first = TaskContext.get().partitionId() << 32
        for i, part in enumerate(slices(batches, limit=SLICE_BYTES)):
            row = describe(first + i, part, sides, known)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[name]], pa.list_(items.get(form, part["doc_id"].type)) if "<" in form else None) for name, form in SLICE.items()],
                list(SLICE))

    schema = ", ".join(f"{name} {form.format(id=kind)}" for name, form in SLICE.items())
    done = stage(docs.select("doc_id", "text").mapInArrow(read, schema), "token-windows")
    asked = done.select("slice", F.posexplode(F.arrays_zip("a", "b", "n")).alias("at", "pair")).select("slice", "at", "pair.*")
    totals = asked.groupBy("a", "b").agg(F.sum("n").alias("total"))
    # One row for each id of B, so never more than its vocabulary.
    top = totals.groupBy("b").agg(F.max("total").alias("_top"))
    judged = totals.join(F.broadcast(top), "b").select("a", "b", "total", (F.col("total") == F.col("_top")).cast("int").alias("best"))
    answers = asked.join(judged, ["a", "b"]).groupBy("slice").agg(F.array_sort(F.collect_list(F.struct("at", "a", "b", "total", "best"))).alias("told"))
    told = done.drop("a", "b", "n").join(answers, "slice", "left").select(
        "doc_id", "n_a", "n_b", "windows", "starts", "ids", *[F.col(f"told.{c}").alias(c) for c in ("a", "b", "total", "best")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                starts, a, b, total, best = (
                    batch[c][i].values.to_numpy() if batch[c][i].is_valid else np.zeros(0, np.int64) for c in ("starts", "a", "b", "total", "best"))
                windows, ids = (zlib.decompress(batch[c][i].as_py()) for c in ("windows", "ids"))
                order, aligned = np.frombuffer(windows, np.int32), known.align(ids)
                links, link_starts = aligned.links()
                texts, group_starts = aligned.groups()
                where = np.searchsorted(a.astype(np.int64) << 32 | b, links)

                def in_windows(values: np.ndarray) -> np.ndarray:
                    return np.diff(np.append(0, np.cumsum(values[where], dtype=np.int64))[link_starts])

                def in_texts(values: np.ndarray) -> pa.Array:
                    return pa.array(np.diff(np.append(0, np.cumsum(values[order], dtype=np.int64))[starts]))

                sums = [np.diff(group_starts), np.diff(link_starts), in_windows(best), in_windows(total)]
                groups = [";".join([texts[w] for w in order[j:k].tolist()]) for j, k in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][i].values, *(batch[c][i].values.cast(pa.int64()) for c in ("n_a", "n_b")), *map(in_texts, sums), pa.array(groups, pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return told.mapInArrow(score, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups and links of every document between the byte-level and the SentencePiece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        found = align_tokenizers(read_table(spark, data_dir, "documents"), a.read(), b.read())
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
