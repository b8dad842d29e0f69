"""Groups of near-duplicate documents: an exact join in the metric space of Jaccard distances.

A document is its set of word shingles. The join divides the space twice by pivots.

First, every shingle that documents share is a pivot, a set of one element. A document lies
nearest to its rarest shingles. Two documents within the radius differ in so few shingles
that their rarest common one is among the first few of both; that window is what a document
is replicated to. Regions that overlap form families, most of them tiny.

Then each family is joined by documents as pivots. A pivot settles all documents within the
radius. By the triangle inequality only documents near the border between two pivots' regions can
still have links across it, and only these are compared. Many documents are compared at once, as
a family may hold thousands of copies that differ too much to settle each other.

A family too large for one task is divided the same way on the cluster. Some of its documents
are pivots, and what lies within the radius of one is settled. Documents on both sides of a border
and those far from all pivots are compared with each other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.llm.grams import answers_of, ask_corpus, gram_hashes, look_up, rows_at, texts_of, with_chunk, word_hashes
from horaire.llm.staging import stage
from horaire.operators.graph import connected_components
from horaire.sources.storage import read_table

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in percent.
LEAST_PERCENT = 75
#: Shingles that one task compares with each other, and pivots of a family that has more.
TASK_SHINGLES, PIVOTS = 2_000_000, 16
#: A shingle is frequent in a family if more than one set in this many has it.
FREQUENT_SHARE = 8
#: Pairs of sets, and of their common rare shingles, that are counted at once.
BLOCK_COUNTS = 4_000_000
#: Counting needs no more than these bits of a hash; a clash only makes a region larger.
_COUNTED = np.uint64(0xFFFFFFFFFFFF0000)


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted, distinct shingles of each text, A-Z in lower case; a shorter text is one shingle."""
    words, ends = word_hashes(texts, lower=True)
    grams = gram_hashes(words, SHINGLE_WORDS)
    out = []
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        out.append(np.unique(grams[a:b - SHINGLE_WORDS + 1]) if b - a >= SHINGLE_WORDS else gram_hashes(words[a:b], b - a)[:b > a])
    return out


def linked(common: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    return 100 * common >= LEAST_PERCENT * (size + sizes - common)


def overlaps(sets: list[np.ndarray]) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
    """A function that counts what given sets (by position) share with every other set, and its cost for each set.

    Shingles of many sets are counted by a matrix product, all others through lists of the sets that have them.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    items = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner, times = np.repeat(np.arange(n), sizes), np.bincount(items)
    frequent = (times > 1) & (times * FREQUENT_SHARE > n)
    at = frequent[items]
    matrix = np.zeros((n, np.count_nonzero(frequent)), np.float32)
    matrix[owner[at], (np.cumsum(frequent) - 1)[items[at]]] = 1

    rare = ~at & (times[items] > 1)
    items, owner = items[rare], owner[rare]
    having = owner[np.argsort(items, kind="stable")]
    times = np.where(frequent, 0, times) * (times > 1)
    first, starts = np.cumsum(times) - times, np.searchsorted(owner, np.arange(n + 1))

    def count(rows: np.ndarray) -> np.ndarray:
        out = (matrix[rows] @ matrix.T).astype(np.int64)
        if len(items):
            own = np.concatenate([items[starts[r]:starts[r + 1]] for r in rows])
            met = times[own]
            line = np.repeat(np.repeat(np.arange(len(rows)), starts[rows + 1] - starts[rows]), met)
            place = np.arange(met.sum()) + np.repeat(first[own] - np.cumsum(met) + met, met)
            out += np.bincount(line * n + having[place], minlength=out.size).reshape(out.shape)
        return out

    return count, n + np.bincount(owner, times[items], n).astype(np.int64)


def join_family(sets: list[np.ndarray]) -> np.ndarray:
    """For each of the (non-empty) sets, the first set that links lead to.

    Pivots are compared with all sets until each set lies within the radius of one. Of the others, only
    those at most twice as far from a further pivot can have links that no pivot shows.
    """
    sizes = np.array([len(s) for s in sets])
    count, cost = overlaps(sets)
    root = np.arange(len(sets))
    settled, border, compared = (np.zeros(len(sets), bool) for _ in range(3))

    def compare(rows: np.ndarray) -> None:
        blocks = np.cumsum(cost[rows]) // BLOCK_COUNTS
        for block in np.split(rows, np.flatnonzero(np.diff(blocks)) + 1):
            common = count(block)
            near = linked(common, sizes[block][:, None], sizes)
            near[np.arange(len(block)), block] = True
            for row in near:
                met = root[row]
                if met.min() != met.max():
                    joined = np.zeros(len(sets), bool)
                    joined[met] = True
                    root[joined[root]] = met.min()
            # Twice the radius, in whole percent.
            around = 100 * common >= (2 * LEAST_PERCENT - 100) * (sizes[block][:, None] + sizes - common)
            settled[near.any(axis=0)] = True
            border[(around & ~near).any(axis=0)] = True
            compared[block] = True

    pivots = 1
    while len(left := np.flatnonzero(~settled)):
        compare(left[:pivots])
        pivots *= 2
    if len(left := np.flatnonzero(border & ~compared)):
        compare(left)
    return root


def link_group(table: pa.Table) -> pa.Table:
    """Members of a group of ``doc_id, text``, each with the smallest one that links inside the group lead to."""
    table = table.sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    return pa.table({"member": ids, "component": ids[join_family(shingle_sets(texts_of(table)))]})


def settle(table: pa.Table, pivots: pa.Table) -> pa.Table:
    """For each document the pivots within the radius (``inside``) and those up to twice as far (``border``)."""
    sets = shingle_sets(texts_of(table))
    sizes = np.array([len(s) for s in sets])
    items, starts = np.concatenate(sets), np.append(0, np.cumsum(sizes))[:-1]
    ids = pivots["doc_id"].to_numpy()
    inside, border = np.zeros((len(sets), len(ids)), bool), np.zeros((len(sets), len(ids)), bool)
    for p, own in enumerate(shingle_sets(texts_of(pivots))):
        common = np.add.reduceat(own[np.minimum(np.searchsorted(own, items), len(own) - 1)] == items, starts, dtype=np.int64)
        inside[:, p] = linked(common, len(own), sizes)
        distance = 1 - common / (len(own) + sizes - common)
        border[:, p] = ~inside[:, p] & (distance <= 2 * (1 - LEAST_PERCENT / 100) + 1e-9)
    return pa.table({
        "family": table["family"], "doc_id": table["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
        "inside": rows_at([ids[row] for row in inside]), "border": rows_at([ids[row] for row in border]),
    })


def join_large_families(texts: DataFrame, task_shingles: int) -> DataFrame:
    """``member, component`` for ``texts(doc_id, text, family, members, slices)``, no task holding a whole family."""
    dealt = stage(texts.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices"))), "large-families")
    pivots = dealt.filter((F.col("doc_id") == F.col("family")) | (F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.col("members")) < PIVOTS))
    told = pivots.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    around = stage(dealt.groupBy("family", "slice").cogroup(told.groupBy("family", "slice")).applyInArrow(
        settle, "family long, doc_id long, n_shingles long, inside array<long>, border array<long>"
    ).dropDuplicates(["doc_id"]).withColumn("home", F.get("inside", F.lit(0))), "around-pivots")

    # Pivots with a common document inside are one component: nothing between their regions is left to find.
    ties = around.select("family", F.col("home").alias("src"), F.explode("inside").alias("dst")).distinct()
    regions = stage(connected_components(ties.select("family", F.col("dst").alias("node")), ties, "family").select(
        F.col("node").alias("pivot"), F.col("component").alias("region")), "regions")
    homes = regions.select(F.col("pivot").alias("home"), F.col("region").alias("own_region"))
    across = stage(around.select("doc_id", "home", F.explode("border").alias("pivot")).join(regions, "pivot").join(
        homes, "home", "left").filter(~F.col("region").eqNullSafe(F.col("own_region"))).select("pivot", "doc_id"), "across")

    # Each document that may have more links is compared once with all others of its family.
    near = across.select("doc_id").union(
        around.join(across.select(F.col("pivot").alias("home")).distinct(), "home", "left_semi").select("doc_id")).union(
        around.filter("home is null").select("doc_id")).distinct()
    open_ends = stage(around.join(near, "doc_id").select("family", "doc_id", "n_shingles"), "open-ends")
    cuts = open_ends.groupBy("family").agg(F.ceil(F.sum("n_shingles") / task_shingles).alias("cuts"))
    # A block holds two slices and so every pair within each of them, too.
    blocks = open_ends.join(cuts, "family").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("cuts"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1))).filter("own != other or cuts = 1").select(
        "family", "doc_id", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))
    found = blocks.join(dealt.select("doc_id", "text"), "doc_id").groupBy("family", "row", "column").applyInArrow(
        link_group, "member long, component long")

    links = stage(found.union(around.select("doc_id", F.explode("inside"))).select(
        F.lit(0).alias("scope"), F.col("member").alias("src"), F.col("component").alias("dst")).distinct(), "large-links")
    nodes = around.select(F.lit(0).alias("scope"), F.col("doc_id").alias("node"))
    return connected_components(nodes, links, "scope").select(F.col("node").alias("member"), "component")


def near_duplicates(docs: DataFrame, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs(doc_id, text)``.

    Documents link when their shingle sets have a Jaccard similarity of at least
    ``LEAST_PERCENT``; ``component_id`` is the smallest doc_id that links lead to. Documents without
    words link with nothing. Rows that repeat a doc_id are one document, and a null doc_id has
    no component. Other columns are ignored. Families with more than ``task_shingles`` shingles are
    divided over several tasks.
    """
    chunked, chunks = with_chunk(docs)

    def count(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, n = np.unique(np.concatenate(shingle_sets(texts_of(table))) & _COUNTED, return_counts=True)
        return keys, n, n > 1

    def rarest(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        shared, counts = answers_of(told)
        sets = shingle_sets(texts_of(table))
        found = look_up(shared, counts, np.concatenate(sets) & _COUNTED, 1) if sets else np.zeros(0, np.int64)
        windows, at = [], 0
        for own in sets:
            times = found[at:at + len(own)]
            at += len(own)
            window = np.lexsort((own, times))[:len(own) - -(-LEAST_PERCENT * len(own) // 100) + 1]
            windows.append(own[window[times[window] > 1]].view(np.int64))
        return pa.table({
            "doc_id": table["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "content": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            "regions": rows_at(windows),
        })

    counts = ask_corpus(chunked, chunks, count, np.add)
    facts = stage(chunked.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        rarest, "doc_id long, n_shingles long, content binary, regions array<long>"), "shingles")

    # Equal sets are one member, so that copies cost nothing from here on.
    classes = stage(facts.filter("doc_id is not null and content is not null").groupBy("content").agg(
        F.min("doc_id").alias("member"), F.first("regions").alias("regions"), F.first("n_shingles").alias("n_shingles")), "classes")
    regions = classes.select("member", F.explode("regions").alias("region"))
    hubs = regions.groupBy("region").agg(F.min("member").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    edges = stage(regions.join(hubs, "region").filter("member != hub").select(
        F.lit(0).alias("scope"), F.col("member").alias("src"), F.col("hub").alias("dst")).distinct(), "edges")
    nodes = edges.select("scope", F.col("src").alias("node")).union(edges.select("scope", F.col("dst").alias("node"))).distinct()
    families = stage(connected_components(nodes, edges, "scope").select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "families")
    sizes = families.join(classes.select(F.col("member").alias("doc_id"), "n_shingles"), "doc_id").groupBy("family").agg(
        F.count("*").alias("members"), F.ceil(F.sum("n_shingles") / task_shingles).alias("slices"))
    large = stage(sizes.filter("slices > 1"), "large")

    # An id may be repeated with a text that has no words, which is in no family.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    small = families.join(large, "family", "left_anti")
    links = stage(texts.join(small, "doc_id").groupBy("family").applyInArrow(link_group, "member long, component long").distinct(), "links")
    if not large.isEmpty():
        links = links.union(join_large_families(texts.join(families.join(large, "family"), "doc_id"), task_shingles))
    named = stage(classes.select("content", "member").join(links, "member", "left").select(
        "content", F.coalesce("component", "member").alias("component")), "named")
    return facts.join(named, "content", "left").select("doc_id", "n_shingles", F.coalesce(
        F.when(F.col("doc_id").isNotNull(), F.col("component")), "doc_id").alias("component_id"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
