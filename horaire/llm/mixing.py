"""Mixing sources to target weights by balanced sampling with the cube method.

Every document of a source has the same expected number of copies, ``target / size`` of
the source. Its whole part is taken for sure. The fraction is an inclusion probability,
which the cube method moves to 0 or 1 along the null space of two constraints: the sums
of documents and of words stay what they are. A block of documents ends with at most two
open probabilities; these meet in the next, much smaller level, until one block per source
is left. Its last few documents are the landing problem: of all ways to take or leave them,
the one closest to the word total wins.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.llm.staging import stage
from horaire.sources.storage import read_table

#: Documents whose probabilities one task moves together.
BLOCK_DOCS = 1_000
#: Documents of a source that the last level leaves to the landing, besides the two still open.
LANDING_DOCS = 12
#: Most copies of one document in the mix.
MAX_COPIES = 3
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: dict, weights: Sequence[float] = WEIGHTS, most: float = MAX_COPIES) -> dict:
    """Words to take from each source: shares of all words by weight, at most ``most`` times its size.

    ``weights`` repeat over the sources in code point order, null last. What a capped source
    can't take is shared among the others by weight, until no target is above its cap.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        share = (total - sum(capped.values())) / (sum(weight[s] for s in free) or 1.0)
        above = [s for s in free if share * weight[s] > most * sizes[s]]
        if not above:
            return {s: float(capped.get(s, share * weight[s])) for s in order}
        capped |= {s: float(most * sizes[s]) for s in above}


def balance(probs: list[float], sizes: list[int], rng: random.Random, land: bool) -> list[float]:
    """Move ``probs`` to 0 or 1, keeping their sum and the sum of ``probs * sizes``.

    At most two stay open, unless ``land``: then the last few are set to the closest word total.
    """
    out, live = list(probs), []
    flying = [i for i, p in enumerate(probs) if 0.0 < p < 1.0]
    landing = flying[-LANDING_DOCS:] if land else []
    for k in flying[: len(flying) - len(landing)]:
        live.append(k)
        if len(live) < 3:
            continue
        a, b, c = live
        move = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        if not any(move):
            move = (1, -1, 0)
        up = min((1 - out[i]) / m if m > 0 else out[i] / -m for i, m in zip(live, move) if m)
        down = min(out[i] / m if m > 0 else (1 - out[i]) / -m for i, m in zip(live, move) if m)
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(live, move):
            p = out[i] + step * m
            out[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        live = [i for i in live if 0.0 < out[i] < 1.0]
    landing = live + landing if land else []
    if landing:
        ways = np.arange(1 << len(landing))[:, None] >> np.arange(len(landing)) & 1
        size, prob = np.array([sizes[i] for i in landing], float), np.array([out[i] for i in landing])
        off = np.abs(ways @ size - prob @ size)
        best = ways[np.lexsort((np.abs(ways.sum(1) - prob.sum()), off))[0]]
        for i, x in zip(landing, best):
            out[i] = float(x)
    return out


def _fly(land: bool):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["shuffled", "doc_id", "size"], kind="stable")
        seed = int(block["shuffled"].iloc[0])
        block["prob"] = balance(block["prob"].tolist(), block["size"].tolist(), random.Random(seed), land)
        return block

    return run


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """How often each row of ``docs(doc_id, text, source)`` goes into the mix.

    Columns: ``doc_id, source, size, source_size, target, copies, taken``. A null or empty text has
    size 0; a null source is a source of its own. Repeated rows are drawn one by one. The
    result depends on the rows alone, so reruns agree. Only the totals, one row per source,
    reach the driver. Other columns are ignored.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    units = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), words.alias("size")), "sizes")
    totals = {r["source"]: (r["size"], r["n"]) for r in units.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({s: t[0] for s, t in totals.items()}, weights)
    plan = [(s, size, targets[s], targets[s] / size if size else 0.0, n) for s, (size, n) in totals.items()]
    plan_df = spark.createDataFrame(plan, "plan_source string, source_size long, target double, rate double, n long")
    level = units.join(plan_df, units["source"].eqNullSafe(plan_df["plan_source"])).select(
        "doc_id", "source", "size", "source_size", "target", F.floor("rate").alias("whole"),
        (F.col("rate") - F.floor("rate")).alias("prob"), F.xxhash64("doc_id", "size").alias("shuffled"), "n",
    )
    settled, most = [], max((n for _, n in totals.values()), default=0)
    while True:
        blocks = F.ceil(F.col("n") / BLOCK_DOCS)
        last = most <= BLOCK_DOCS
        grouped = level.withColumn("block", F.pmod(F.xxhash64("shuffled", "n"), blocks)).groupBy("source", "block")
        columns = ", ".join(f"{c} {t}" for c, t in level.dtypes)
        flown = stage(grouped.applyInPandas(_fly(last), columns + ", block long"), "flown").drop("block")
        settled.append(flown if last else flown.filter("prob in (0, 1)"))
        if last:
            break
        # At most two documents of each block are open; the next level deals these.
        level = flown.filter("prob not in (0, 1)").withColumn("n", 2 * blocks)
        most = 2 * math.ceil(most / BLOCK_DOCS)
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    copies = (F.col("whole") + F.col("prob")).cast("long")
    return out.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents; sources weigh 5, 2 and 1 in turn."""
    return mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
