"""Deterministic choice of labelled rows: which are held out, and which a model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all ids that no model learns from; a null id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def balanced_ids(labelled: DataFrame, label: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` ids of each label (at most twice that), and how many each label has.

    ``labelled`` has ``doc_id`` and the label. Ids are drawn by their hash, so reruns agree.
    """
    known = labelled.filter(~held_out()).select("doc_id", label).dropna().groupBy("doc_id").agg(F.max(label).alias(label))
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    picked = None
    for value, n in sorted(counts.items()):
        draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) < int(1e6 * min(1.0, per_label / n))
        part = known.filter((F.col(label) == value) & draw).limit(2 * per_label)
        picked = part if picked is None else picked.unionByName(part)
    return (known.limit(0) if picked is None else picked), counts
