"""Fill-in-middle rewriting: a model learns to write the middle of a text from both sides of it.

A text is cut at two line borders. The lines stand in an indexable skip list: each link of a lane
knows how many lines and how many code points it passes, and each lane above has one link for
``STEP`` links below. Descending from the top by the lines passed leads to the border of any rank,
with the exact code points before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.llm.batches import slices
from horaire.sources.storage import read_table

#: Links of a lane that one link of the lane above passes.
STEP = 8
#: What stands before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_lines = re.compile(r"[^\n]*\n|[^\n]+").findall


class LineList:
    """The lines of a text, to be found by rank."""

    def __init__(self, text: str):
        points = [len(line) for line in _lines(text)]
        self.size = len(points)
        self.lanes = [([1] * self.size, points)]
        while len(points) > STEP:
            units, points = ([sum(w[i:i + STEP]) for i in range(0, len(w), STEP)] for w in self.lanes[-1])
            self.lanes.append((units, points))

    def offset(self, rank: int) -> int:
        """Code points in the first ``rank`` lines."""
        passed = before = at = 0
        for units, points in reversed(self.lanes):
            at *= STEP
            while at < len(units) and passed + units[at] <= rank:
                passed, before, at = passed + units[at], before + points[at], at + 1
        return before


def rewrite(text: str, draws: tuple[int, int, int, int], rate: int, suffix_first: int, marks: tuple[str, str, str]) -> tuple:
    """Number of lines, form, code points of prefix and middle, and the rewritten text."""
    lines = LineList(text)
    one, two, form, order = draws
    if not text or any(m in text for m in marks) or form % 100 >= rate:
        return lines.size, PLAIN, None, None, text
    low, high = sorted((one % (lines.size + 1), two % (lines.size + 1)))
    start, end = lines.offset(low), lines.offset(high)
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    p, s, m = marks
    if order % 100 < suffix_first:
        return lines.size, SUFFIX_FIRST, start, end - start, f"{s}{suffix}{p}{prefix}{m}{middle}"
    return lines.size, PREFIX_FIRST, start, end - start, f"{p}{prefix}{s}{suffix}{m}{middle}"


def _draws(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 that only the seed and the id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Rewrite ``docs(doc_id, text)`` for infilling; no line is split.

    ``rate`` percent of the texts are rewritten, ``suffix_first`` percent of these with the suffix
    first. Columns: ``doc_id, n`` (lines), ``form`` (plain, psm or spm), ``prefix_chars,
    middle_chars`` (code points; null if plain) and ``output``. Null counts as the empty text. Empty
    texts, and those that hold a mark, stay plain. The id alone decides the cuts, so rows that repeat
    an id and text give equal rows; a null id counts as an empty one. Other columns are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            draws = zip(*(part[f"draw{i}"].to_pylist() for i in range(4)))
            rows = [rewrite(text or "", d, rate, suffix_first, marks) for text, d in zip(part["text"].to_pylist(), draws)]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text", *_draws("doc_id", seed)).mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` has rewritten, from its output and form alone."""
    def after(mark: str) -> Column:
        """What follows a mark, up to the next mark or the end; each mark occurs once."""
        rest = F.split_part(F.col(output), F.lit(mark), F.lit(2))
        for other in marks:
            rest = F.split_part(rest, F.lit(other), F.lit(1))
        return rest

    prefix, suffix, middle = map(after, marks)
    return F.when(F.col(form) == PLAIN, F.col(output)).otherwise(F.concat(prefix, middle, suffix))


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of the rewritten text and of the text restored from it."""
    done = fill_in_middle(read_table(spark, data_dir, "documents"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(), 256).alias("restored_sha256"))
