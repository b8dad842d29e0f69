"""SentencePiece encoding and decoding for models of the merge (BPE) type.

The new words of many texts are merged together, each in its own order: every round merges the best pair of
each word. The rounds grow with the length, so the merges of a long word are found without merging it. An
Aho-Corasick automaton gives the longest piece at every position. A piece may follow another if merging the text of both
gives just these two again. Where no piece can follow, the last one is shortened, and a
bitfield keeps the positions from which no valid rest exists. A word is encoded once and then
remembered.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.llm.batches import slices
from horaire.sources.storage import read_table

SPACE = "▁"
#: About how many bytes of words, and of pairs of pieces, a task remembers before it starts afresh.
REMEMBERED_BYTES = 100 << 20
#: Letters of the longest word that is remembered; longer ones hardly recur.
LONGEST_KEPT = 200
#: Letters of the longest word that is merged together with others.
LONGEST_TOGETHER = 40
#: Texts whose new words are merged together.
TEXTS_TOGETHER = 200


class _Words(dict):
    """Encodes a word (or judges a pair of pieces) when it is first asked for."""

    def __init__(self, encode, entry_bytes: int):
        self.encode, self.most = encode, REMEMBERED_BYTES // entry_bytes

    def __missing__(self, word):
        value = self.encode(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.most:
                self.clear()
            self[word] = value
        return value


class _Merges:
    """Merges many words at once.

    ``ids`` and ``score`` are those of the pieces; ``spell`` gives the ids of a letter without a piece.
    """

    NONE = 1 << 30

    def __init__(self, ids: dict[str, int], score: dict[str, float], spell: Callable[[str], list[int]]):
        self.size, self.spell = max(ids.values(), default=0) + 1, spell
        # A letter without a piece counts below 0. It merges with nothing, unless a longer piece holds it.
        self.letter = -1 - np.arange(0x110000, dtype=np.int32)
        for letter in set(chain.from_iterable(ids)):
            self.letter[ord(letter)] = ids.get(letter, -self.NONE)
        pairs = [(a * self.size + b, i) for piece, i in ids.items() for n in range(1, len(piece))
                 if (a := ids.get(piece[:n])) is not None and (b := ids.get(piece[n:])) is not None]
        pair, into = np.array(sorted(pairs) or [(-1, 0)], np.int64).T
        self.pair, self.into = np.ascontiguousarray(pair), into.astype(np.int32)
        self.rank = np.full(self.size, self.NONE, np.int64)
        self.rank[list(ids.values())] = np.unique([-score[piece] for piece in ids], return_inverse=True)[1]

    def __call__(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word with its ids; words are left out if a piece holds one of their letters that is none itself."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        piece = self.letter[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        known = np.minimum.reduceat(piece, np.cumsum(size) - size) > -self.NONE if words else np.zeros(0, bool)
        piece, size = piece[np.repeat(known, size)], size[known]
        first = np.cumsum(size) - size
        ends = np.zeros(len(piece), bool)
        ends[first + size - 1] = True
        into, rank = np.zeros(len(piece), np.int32), np.full(len(piece), self.NONE, np.int64)

        def look(at: np.ndarray) -> None:
            """What the pieces ``at`` and the ones after them merge into."""
            rank[at] = self.NONE
            at = at[~ends[at]]
            at = at[(piece[at] >= 0) & (piece[at + 1] >= 0)]
            wanted = piece[at].astype(np.int64) * self.size + piece[at + 1]
            found = np.minimum(np.searchsorted(self.pair, wanted), len(self.pair) - 1)
            hit = self.pair[found] == wanted
            at, found = at[hit], found[hit]
            into[at] = self.into[found]
            rank[at] = self.rank[into[at]]

        look(np.arange(len(piece)))
        while len(piece):
            # The best pair of each word, the leftmost among equals.
            best = np.minimum.reduceat(rank << 32 | np.arange(len(piece)), first)
            merged = best >> 32 < self.NONE
            at = best[merged] & 0xFFFFFFFF
            if not len(at):
                break
            piece[at], ends[at] = into[at], ends[at + 1]
            left = np.ones(len(piece), bool)
            left[at + 1] = False
            piece, ends, into, rank = piece[left], ends[left], into[left], rank[left]
            first, at = first - np.cumsum(merged) + merged, at - np.arange(len(at))
            look(at)
            look(at[(at > 0) & ~ends[at - 1]] - 1)
        spelt = [self.spell(chr(-1 - letter)) for letter in piece[piece < 0].tolist()]
        size = np.ones(len(piece), np.int64)
        size[piece < 0] = [len(ids) for ids in spelt]
        first, odd, piece = (np.cumsum(size) - size)[first], np.repeat(piece < 0, size), np.repeat(piece, size)
        piece[odd] = [*chain.from_iterable(spelt)]
        ids, cuts = piece.tolist(), [*first.tolist(), len(piece)]
        return zip((w for w, k in zip(words, known.tolist()) if k), (ids[a:b] for a, b in zip(cuts, cuts[1:])))


class PieceCodec:
    """Encoder and decoder for a serialised model.

    A text is normalised as a blank before it and U+2581 for every blank. Models that want more
    than this, or that hold user-defined pieces, are refused: their encodings would differ.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as format_

        proto = format_.ModelProto()
        proto.ParseFromString(model)
        norm = proto.normalizer_spec
        kinds = {"normal": 1, "unknown": 2, "control": 3, "byte": 6}
        if (proto.trainer_spec.model_type != 2 or norm.precompiled_charsmap or not norm.add_dummy_prefix
                or norm.remove_extra_whitespaces or not norm.escape_whitespaces
                or any(p.type not in kinds.values() for p in proto.pieces)):
            raise ValueError("only merge-type models without normalisation and user-defined pieces are supported")
        self.pieces = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds["normal"]}
        self.score = {p.piece: p.score for p in proto.pieces if p.type == kinds["normal"]}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds["byte"]}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds["unknown"])
        self.silent = {i for i, p in enumerate(proto.pieces) if p.type == kinds["control"]}
        said = {self.unknown: " ⁇ ", **{i: "" for i in self.silent}}
        self.said = [said.get(i, p.replace(SPACE, " ")).encode() for i, p in enumerate(self.pieces)]
        for byte, i in self.bytes.items():
            self.said[i] = bytes([byte])
        self.end = self.pieces.index("</s>")
        self.merges = _Merges(self.ids, self.score, self.piece_ids)
        self.shorter: dict[str, str | None] = {}
        self.fits = _Words(lambda pair: self.merge(pair[0] + pair[1]) == list(pair), 320)
        self.words = _Words(self.encode_word, 290)
        # No merge crosses a border between two characters that stand together in no piece, so a
        # word may end between letters and another sign, or between a sign and letters, if no piece has the like.
        letter = r"[^\W\d_]"
        ends = "".join(sorted({m[1] for p in self.ids for m in re.finditer(f"{letter}(?=((?!{letter}).))", p, re.S)}))
        starts = "".join(sorted({m[0] for p in self.ids for m in re.finditer(f"(?!{letter})[^{SPACE}](?={letter})", p, re.S)}))
        none_of = lambda signs, look: f"({look}[{re.escape(signs)}])" if signs else ""
        sign = f"(?:(?!{letter})[^{SPACE}])"
        self.split = re.compile(
            f"{SPACE}*{letter}+(?!{letter}){none_of(ends, '?!')}"
            f"|{SPACE}*{sign}+(?:(?={SPACE})|{none_of(starts, '?<!')}(?={letter})|$)"
            f"|{SPACE}*[^{SPACE}]+|{SPACE}+", re.S).findall

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece in self.ids:
            found.add_word(piece, (len(piece) - 1, piece))
        found.make_automaton()
        return found

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until no two form a piece."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (score := self.score.get(both := parts[i] + parts[j])) is not None:
                heapq.heappush(queue, (-score, i, j, both))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, both = heapq.heappop(queue)
            if parts[i] is None or parts[j] is None or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j], after[i] = both, None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]

    def shorten(self, piece: str) -> str | None:
        """The next shorter piece at the same place."""
        if piece not in self.shorter:
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids or n == 1), None)
        return self.shorter[piece]

    def segment(self, word: str) -> list[str]:
        """The pieces that merging ``word`` would give, found by backtracking."""
        if word.startswith(SPACE * 2):
            return self.merge(word)  # runs of spaces have pieces of equal score, whose order is the merges' own
        longest = list(word)
        for end, (back, found) in self.matcher.iter(word):
            longest[end - back] = found  # ends come in order, so the longest is the last
        out: list[str] = []
        failed, at, size = 0, 0, len(word)
        piece: str | None = longest[0]
        while at < size:
            while piece is not None:
                to = at + len(piece)
                if not failed >> to & 1 and (not out or self.fits[out[-1], piece]):
                    break
                piece = self.shorten(piece)
            if piece is None:
                failed |= 1 << at
                piece = out.pop()
                at -= len(piece)
                piece = self.shorten(piece)
            else:
                out.append(piece)
                at = to
                piece = longest[at] if at < size else None
        return out

    def piece_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[b] for b in piece.encode("utf-8", "replace")] if self.bytes else [self.unknown]

    def encode_word(self, word: str) -> list[int]:
        return [i for piece in self.segment(word) for i in self.piece_ids(piece)]

    def learn(self, words: Iterable[str]) -> None:
        """Remember the words that are new and not too long."""
        if len(self.words) >= self.words.most:
            self.words.clear()
        new = set(words).difference(self.words)
        self.words.update(self.merges([w for w in new if len(w) <= LONGEST_TOGETHER]))

    def encode_all(self, texts: list[str | None]) -> Iterator[list[int]]:
        """The ids of each text, without start and end."""
        words = self.words
        for start in range(0, len(texts), TEXTS_TOGETHER):
            split = [self.split(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts[start : start + TEXTS_TOGETHER]]
            self.learn(chain.from_iterable(split))
            for found in split:
                yield [*chain.from_iterable([words[w] for w in found])]

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text, without start and end."""
        return next(self.encode_all([text]))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``. Start and end say nothing; broken byte sequences give U+FFFD."""
        text = b"".join(map(self.said.__getitem__, ids)).decode("utf-8", "replace")
        first = next((i for i in ids if i not in self.silent), None)
        return text[1:] if first is not None and self.pieces[first].startswith(SPACE) else text


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode ``docs(doc_id, text)`` with an end id, and decode again.

    Columns: ``doc_id, n_tokens, token_ids`` (decimal, joined by a blank) and ``decoded``. Null
    counts as the empty text. Every row gives a row, repeated ones too; other columns are ignored.
    """

    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        numbers = [str(i) for i in range(len(codec.pieces))]
        for part in slices(batches):
            n, written, decoded = [], [], []
            for ids in codec.encode_all(part["text"].to_pylist()):
                ids.append(codec.end)
                n.append(len(ids))
                written.append(" ".join(map(numbers.__getitem__, ids)))
                decoded.append(codec.decode(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(n, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.string()), part["doc_id"]],
                ["n_tokens", "token_ids", "decoded", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(run, f"n_tokens long, token_ids string, decoded string, doc_id {kind}")


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the 32,000 piece model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, for every document."""
    return encode_texts(read_table(spark, data_dir, "documents"), read_model(model_path)).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
