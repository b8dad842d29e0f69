"""Language identification in two steps: the language family, then the language within it.

Texts are described by the frequencies of their letter pairs, as UTF-8 bytes. Linear
support vector machines, one family against the rest, pick the family. Within it, one machine
for every two languages votes on the closely related ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.llm.sampling import balanced_ids, held_out
from horaire.sources.storage import read_table

#: Language codes by family. A code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "da", "sv", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ca", "ro", "gl"),
    "slavic": ("pl", "cs", "sk", "ru", "uk", "be", "bg", "sr", "hr", "sl"),
}
UNKNOWN = "und"
#: Labelled documents of each language that the machines learn from.
DOCS_PER_LANGUAGE = 1_000
#: Bytes that aren't part of a letter become blanks.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def family_of(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang in codes), lang)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def pair_counts(text: str) -> np.ndarray:
    """Root frequencies of byte pairs over the whole text, with length 1."""
    b = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b" ", np.uint8).astype(np.int32)
    n = np.bincount(b[:-1] * 256 + b[1:], minlength=65536).astype(np.float32)
    n[32 * 256 + 32] = 0
    return np.sqrt(n / max(n.sum(), 1.0))


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) for labels -1 and 1, both of equal weight."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    ahead, rate = w, 0.4  # the loss has a curvature of at most 2, as rows have length 1
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * slack * y))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


@dataclass(frozen=True)
class LanguageModel:
    """``families``: weights by family; ``pairs``: weights by two languages of one family."""

    languages: tuple[str, ...]
    families: dict[str, np.ndarray] = field(default_factory=dict)
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a confidence from 0 to 1; ``und`` and 0 without letters or without a model."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        x = pair_counts(text)
        sure = lambda margin: float(1 / (1 + np.exp(-np.clip(4 * margin, -30, 30))))
        margins = {name: float(x @ w) for name, w in self.families.items()}
        family = max(margins, key=margins.get) if margins else family_of(self.languages[0])
        own = [lang for lang in self.languages if family_of(lang) == family]
        votes, least = dict.fromkeys(own, 0.0), dict.fromkeys(own, 1.0)
        for a, b in combinations(own, 2):
            p = sure(float(x @ self.pairs[a, b]))
            votes[a], votes[b] = votes[a] + p, votes[b] + 1 - p
            least[a], least[b] = min(least[a], p), min(least[b], 1 - p)
        lang = max(own, key=votes.get)
        return lang, (sure(margins[family]) if margins else 1.0) * least[lang]


def fit_language_model(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` documents of each language in ``docs(doc_id, text, lang)``.

    Held-out ids, null labels and texts without letters teach nothing.
    """
    picked, _ = balanced_ids(docs, "lang", per_language)
    pairs = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"])

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(lang, pair_counts(t).astype(np.float16)) for t, lang in zip(batch["text"], batch["lang"]) if has_letter(t)]
            yield pd.DataFrame({
                "lang": [lang for lang, _ in rows],
                "at": [np.flatnonzero(x).astype(np.uint16).tobytes() for _, x in rows],
                "value": [x[x != 0].tobytes() for _, x in rows],
            })

    rows = pairs.mapInPandas(describe, "lang string, at binary, value binary").collect()
    if not rows:
        return LanguageModel(())
    rows.sort(key=lambda r: (r["lang"], r["at"], r["value"]))
    used = np.unique(np.concatenate([np.frombuffer(r["at"], np.uint16) for r in rows]))
    x = np.zeros((len(rows), len(used)), np.float32)
    for i, r in enumerate(rows):
        x[i, np.searchsorted(used, np.frombuffer(r["at"], np.uint16))] = np.frombuffer(r["value"], np.float16)
    lang = np.array([r["lang"] for r in rows])
    family = np.array([family_of(v) for v in lang])

    def machine(rows: np.ndarray, positive: np.ndarray) -> np.ndarray:
        out = np.zeros(65536, np.float32)
        out[used] = fit_machine(x[rows], np.where(positive[rows], 1.0, -1.0).astype(np.float32))
        return out

    every = np.ones(len(lang), bool)
    names = sorted(set(family))
    languages = tuple(sorted(set(lang.tolist())))
    return LanguageModel(
        languages,
        {str(name): machine(every, family == name) for name in names} if len(names) > 1 else {},
        {(a, b): machine((lang == a) | (lang == b), lang == a)
         for a, b in combinations(languages, 2) if family_of(a) == family_of(b)},
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``lang_score`` added (replaced, if there already)."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    predict = F.pandas_udf(
        lambda texts: pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"]), "lang string, score double")
    return docs.select(*[f"`{c}`" for c in kept], predict("text").alias("_found")).select(
        *[f"`{c}`" for c in kept], F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("lang_score"))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs.select("doc_id", "text"), fit_language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
