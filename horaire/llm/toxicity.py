"""Toxicity scores from the nearest labelled examples, with these as evidence.

Texts are TF-IDF vectors over all terms of the examples: whole words and word beginnings. The
better a term tells the labels apart, the more it weighs; none is left out for that. The exact nearest examples by cosine
are found for many texts at a time: rare terms are looked up in an inverted index, and frequent ones are a
matrix of weights, multiplied with all texts at once. Neighbours vote by similarity, and the votes that the examples
get from each other turn into calibrated scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.llm.sampling import balanced_ids, held_out
from horaire.llm.staging import stage
from horaire.sources.storage import read_table

#: Labelled documents of each label that serve as examples.
EXAMPLES_PER_LABEL = 1_500
#: Examples that a term must occur in.
LEAST_EXAMPLES = 3
NEIGHBOURS = 15
#: A term is frequent if more than this share of the examples has it.
FREQUENT = 0.05
#: Texts that are compared with the examples at a time.
TEXTS_TOGETHER = 64
#: Longer words are looked up anew in each text, so that memory stays bounded.
LONGEST_REMEMBERED = 64
THRESHOLD = 0.3
#: Lengths of the word beginnings that count as terms, besides the words.
BEGINNINGS = (4, 5, 6)
_SIGNS = re.compile(r"[\W\d_]+")


def word_terms(word: str) -> tuple[str, ...]:
    """A word without signs, and its beginnings."""
    word = _SIGNS.sub("", word)
    return (word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)) if word else ()


class WordTerms(dict):
    """The terms of words, or their numbers in a vocabulary; short words are remembered for the next text."""

    def __init__(self, terms: dict[str, int] | None = None):
        super().__init__()
        self.terms = terms
        self.beginnings = {t[:-1]: i for t, i in (terms or {}).items() if t.endswith("-")}

    def numbers(self, word: str) -> tuple[int, ...]:
        """What :func:`word_terms` gives, as numbers; terms outside the vocabulary are left out."""
        word = word if word.isalpha() else _SIGNS.sub("", word)
        found = [self.beginnings.get(word[:n]) for n in BEGINNINGS if len(word) > n]
        return tuple([i for i in (self.terms.get(word), *found) if i is not None])

    def __missing__(self, word: str) -> tuple:
        found = word_terms(word) if self.terms is None else self.numbers(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= 300_000:
                self.clear()
            self[word] = found
        return found


class TermCounts:
    """Counts the terms of texts that are in the vocabulary: their numbers, rising, and how often each occurs."""

    def __init__(self, terms: dict[str, int]):
        self.known, self.size = WordTerms(terms), max(1, len(terms))

    def all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for many texts, one after the other, preceded by the place of each term's text."""
        known = self.known
        found = [[*chain.from_iterable([known[w] for w in (text or "").lower().split()])] for text in texts]
        size = np.fromiter(map(len, found), np.int64, len(found))
        at = np.fromiter(chain.from_iterable(found), np.int64, size.sum())
        both, n = np.unique(np.repeat(np.arange(len(texts)) * self.size, size) + at, return_counts=True)
        return both // self.size, both % self.size, n

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        return self.all([text])[1:]


def spans(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``start`` up to its ``stop``, and which of the ranges each is from."""
    size = stop - start
    of = np.repeat(np.arange(len(size)), size)
    return np.arange(len(of)) + (start - np.cumsum(size) + size)[of], of


class Postings:
    """Weights of terms in examples. A rare term lists its examples; a frequent one has its weights in all of them written out."""

    def __init__(self, term: np.ndarray, example: np.ndarray, weight: np.ndarray, terms: int, examples: int):
        frequent = np.bincount(term, minlength=terms) > FREQUENT * examples
        self.examples = examples
        self.slot = np.where(frequent, np.cumsum(frequent) - 1, -1).astype(np.int32)
        own = frequent[term]
        self.full = np.zeros((int(frequent.sum()), examples), np.float32)
        self.full[self.slot[term[own]], example[own]] = weight[own]
        order = np.argsort(term[~own], kind="stable")
        self.example, self.weight = example[~own][order].astype(np.int32), weight[~own][order].astype(np.float32)
        self.first = np.searchsorted(term[~own][order], np.arange(terms + 1))

    def cosines(self, row: np.ndarray, at: np.ndarray, w: np.ndarray, rows: int) -> np.ndarray:
        """Cosines of ``rows`` texts with all examples; term ``at`` weighs ``w`` in the text of that ``row``."""
        slot = self.slot[at]
        rare = slot < 0
        posting, of = spans(self.first[at[rare]], self.first[at[rare] + 1])
        cell = (row[rare] * self.examples)[of] + self.example[posting]
        part = np.bincount(cell, w[rare][of] * self.weight[posting], rows * self.examples).reshape(rows, self.examples)
        texts = np.zeros((rows, len(self.full)), np.float32)
        texts[row[~rare], slot[~rare]] = w[~rare]
        return part + texts @ self.full


@dataclass
class ExampleIndex:
    """Examples as unit vectors, and how their votes turn into chances; ``weight`` is that of each term."""

    terms: dict[str, int]
    weight: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    postings: Postings
    votes: np.ndarray
    chance: np.ndarray
    base: float

    def vectors(self, row: np.ndarray, at: np.ndarray, n: np.ndarray, rows: int) -> np.ndarray:
        """Weights of the terms ``at`` of each text, of length 1; a logarithm damps repeated terms."""
        w = (1 + np.log(n)) * self.weight[at]
        length = np.sqrt(np.bincount(row, w * w, rows))
        return w / np.where(length > 0, length, 1.0)[row]

    def vector(self, counts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights of one text."""
        at, n = counts
        return at, self.vectors(np.zeros(len(at), np.int64), at, n, 1)

    def nearest_of_all(
        self, row: np.ndarray, at: np.ndarray, w: np.ndarray, rows: int, k: int, leave: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The exact ``k`` nearest examples with a cosine above 0 of each text: its row, the example and the cosine.

        ``leave`` has an example to leave out for each text. Cosines that agree in six decimals are ties, which go to the first example.
        """
        cos = self.postings.cosines(row, at, w, rows)
        if leave is not None:
            cos[np.arange(rows), leave] = 0.0
        least = np.partition(cos, -k, axis=1)[:, -k, None] if cos.shape[1] > k else 0.0
        text, example = np.nonzero((cos > 0) & (cos >= least - 2e-6))
        near = cos[text, example]
        order = np.lexsort((example, -near.round(6), text))
        text, example, near = text[order], example[order], near[order]
        best = np.arange(len(text)) - np.searchsorted(text, text) < k
        return text[best], example[best], near[best]

    def nearest(self, at: np.ndarray, w: np.ndarray, k: int, leave: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The same for one text."""
        return self.nearest_of_all(np.zeros(len(at), np.int64), at, w, 1, k, np.array([leave]) if leave >= 0 else None)[1:]

    def vote(self, row: np.ndarray, at: np.ndarray, w: np.ndarray, rows: int, leave: np.ndarray | None = None) -> tuple[np.ndarray, tuple]:
        """Share of toxic among each text's neighbours by similarity, -1 if it is near no example; and the neighbours."""
        text, example, near = found = self.nearest_of_all(row, at, w, rows, NEIGHBOURS, leave)
        total = np.bincount(text, near, rows)
        return np.where(total > 0, np.bincount(text, near * self.toxic[example], rows) / np.where(total > 0, total, 1.0), -1.0), found

    def score(self, row: np.ndarray, at: np.ndarray, n: np.ndarray, rows: int) -> tuple[np.ndarray, list[list[int]], list[list[float]]]:
        """Chance that each text is toxic, and the ids and similarities of its three nearest examples."""
        votes, (text, example, near) = self.vote(row, at, self.vectors(row, at, n, rows), rows)
        first = np.searchsorted(text, np.arange(rows + 1))
        three = [slice(a, min(a + 3, b)) for a, b in zip(first.tolist(), first[1:].tolist())]
        ids = self.ids[example]
        return np.where(votes < 0, self.base, np.interp(votes, self.votes, self.chance)), [ids[s].tolist() for s in three], [near[s].tolist() for s in three]


def rising(y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The closest sequence to ``y`` that never falls (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, w in zip(y, weight):
        pools.append([value, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, x, n = pools.pop()
            u, z, m = pools[-1]
            pools[-1] = [(u * z + v * x) / (z + x), z + x, m + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def pick_terms(examples: DataFrame) -> dict[str, float]:
    """The terms of the examples, and how well each tells their labels apart.

    That is the correlation of term and label, with chi-squared raised by 1, what chance alone gives.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, has, toxic = WordTerms(), Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                terms = set(chain.from_iterable(known[w] for w in set((text or "").lower().split())))
                has.update(terms)
                if label:
                    toxic.update(terms)
        yield pd.DataFrame({"term": list(has), "m": list(has.values()), "hit": [toxic[t] for t in has]})

    size = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("pos")).first()
    n, pos = size["n"], size["pos"]
    if not 0 < pos < n:
        return {}
    strength = n * F.pow(F.col("hit") * n - F.col("m") * pos, 2) / (F.col("m") * (n - F.col("m")) * pos * (n - pos))
    counted = examples.mapInPandas(count, "term string, m double, hit double").groupBy("term").agg(F.sum("m").alias("m"), F.sum("hit").alias("hit"))
    kept = counted.filter((F.col("m") >= LEAST_EXAMPLES) & (F.col("m") < n)).select("term", F.sqrt((strength + 1) / n).alias("tells"))
    return {r["term"]: r["tells"] for r in kept.orderBy("term").collect()}


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches, ``TEXTS_TOGETHER`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_TOGETHER):
            yield batch.iloc[start : start + TEXTS_TOGETHER]


def count_terms(docs: DataFrame, terms: dict[str, int]) -> DataFrame:
    """``doc_id, terms, counts`` for each row of ``docs(doc_id, text)``, as bytes: steps from term to term, and how often each occurs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TermCounts(terms)
        for some in portions(batches):
            row, at, n = counter.all(some["text"].tolist())
            first = np.searchsorted(row, np.arange(len(some) + 1))
            step = np.diff(at, prepend=0).astype(np.int32)
            begins = first[:-1][first[:-1] < first[1:]]
            step[begins] = at[begins]
            steps, n, cut = step.tobytes(), n.astype(np.int32).tobytes(), (4 * first).tolist()
            yield pd.DataFrame({"doc_id": some["doc_id"].values, "terms": [steps[a:b] for a, b in zip(cut, cut[1:])],
                                "counts": [n[a:b] for a, b in zip(cut, cut[1:])]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, terms binary, counts binary")


def read_counts(counted: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of :func:`count_terms` in the form of :meth:`TermCounts.all`."""
    size = counted["terms"].map(len).to_numpy(np.int64) // 4
    row = np.repeat(np.arange(len(size)), size)
    step, n = (np.frombuffer(b"".join(counted[c]), np.int32) for c in ("terms", "counts"))
    sums = np.append(0, np.cumsum(step, dtype=np.int64))
    return row, sums[1:] - sums[np.cumsum(size) - size][row], n


def fit_examples(docs: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL) -> ExampleIndex:
    """Index about ``per_label`` examples of each label; document frequencies come from all of ``docs``."""
    return fit_and_count(docs, labels, per_label)[0]


def fit_and_count(docs: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL) -> tuple[ExampleIndex, DataFrame]:
    """The index of :func:`fit_examples`, and the stored terms of all ``docs``, for which each text is taken apart only once."""
    picked, totals = balanced_ids(labels.withColumn("toxic", F.when(F.col("toxic").isin(0, 1), F.col("toxic"))), "toxic", per_label)
    own = docs.select("doc_id", "text")

    examples = stage(own.join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"]), "examples")
    tells = pick_terms(examples)
    terms = {t: i for i, t in enumerate(tells)}

    rows = count_terms(examples, terms).join(examples.select("doc_id", "toxic"), "doc_id").toPandas().sort_values("doc_id", ignore_index=True)
    toxic = rows["toxic"].to_numpy(float)
    counted = stage(count_terms(own, terms), "terms")

    def occur(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, seen = 0, np.zeros(len(terms), np.int64)
        for some in portions(batches):
            n += len(some)
            seen += np.bincount(read_counts(some)[1], minlength=len(terms))
        yield pd.DataFrame({"term": np.append(np.flatnonzero(seen), -1), "n": np.append(seen[seen > 0], n)})

    known = {r["term"]: r["n"] for r in counted.mapInPandas(occur, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    idf = np.array([np.log((known.get(-1, 0) + 1) / (known.get(i, 0) + 1)) for i in range(len(terms))])
    row, at, n = read_counts(rows)
    index = ExampleIndex(terms, idf * np.array(list(tells.values())), rows["doc_id"].to_numpy(np.int64), toxic,
                         Postings(*np.zeros((3, 0), int), len(terms), len(rows)), np.array([0.0, 1.0]), np.array([0.0, 1.0]), 0.0)
    w = index.vectors(row, at, n, len(rows))
    index.postings = Postings(at, row, w, len(terms), len(rows))

    # Examples are drawn per label: weigh them back to the labels' own shares.
    drawn = Counter(toxic.tolist())
    weight = np.array([totals[int(y)] / drawn[y] for y in toxic])
    votes = np.zeros(len(rows))
    for start in range(0, len(rows), TEXTS_TOGETHER):
        stop = min(start + TEXTS_TOGETHER, len(rows))
        part = slice(*np.searchsorted(row, (start, stop)))
        votes[start:stop] = index.vote(row[part] - start, at[part], w[part], stop - start, leave=np.arange(start, stop))[0]
    far, near = votes < 0, votes >= 0
    index.base = float((weight[far] @ toxic[far] + 0.1) / (weight[far].sum() + 1)) if far.any() else 0.0
    if near.any():
        order = np.lexsort((toxic[near], votes[near]))
        v, y, w = votes[near][order], toxic[near][order], weight[near][order]
        at, first = np.unique(v, return_index=True)
        w_sum = np.add.reduceat(w, first)
        index.votes, index.chance = at, rising(np.add.reduceat(w * y, first) / w_sum, w_sum)
    return index, counted


def score_texts(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``doc_id, score, predicted, example_ids, similarities`` for each row of ``docs(doc_id, text)``.

    Texts near no example, null and empty ones included, score the share of toxic among
    such examples. Without toxic and other examples every score is that of an even start, 0.
    """
    return score_counts(count_terms(docs, index.terms), index)


def score_counts(counted: DataFrame, index: ExampleIndex) -> DataFrame:
    """What :func:`score_texts` gives, from the terms of the texts (see :func:`count_terms`)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in portions(batches):
            score, ids, similarities = index.score(*read_counts(some), len(some))
            yield pd.DataFrame({"score": score, "example_ids": ids, "similarities": similarities, "doc_id": some["doc_id"].values,
                                "predicted": (score >= THRESHOLD).astype(int)})

    schema = "score double, example_ids array<long>, similarities array<double>, doc_id long, predicted int"
    return counted.mapInPandas(run, schema)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fixed quarter of them are never learned."""
    index, counted = fit_and_count(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return score_counts(counted, index).select("doc_id", held_out().alias("held_out"), "score", "predicted", "example_ids", "similarities")
