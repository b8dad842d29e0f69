"""Approximate nearest neighbours by cosine over a graph built with NN-descent.

The graph starts from small random groups of similar directions. Then neighbours of
neighbours meet, join after join: around each vector, those that list it or that it lists are
compared with each other, and every vector keeps the best it has met. A query walks the
graph greedily, always on from the closest vectors found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from horaire.llm.staging import stage
from horaire.sources.storage import read_table

#: Neighbours that the graph keeps, rounds of descent, and vectors that a search walks on from.
DEGREE, ROUNDS, BEAM = 32, 3, 160
#: Groupings for the start, and vectors of one group.
STARTS, GROUP = 4, 256
#: New neighbours that a vector may learn of around one other vector in one round.
LEARNED = 4
FOUND = "node long, other long, near float"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors from their coarse form, one byte a component."""
    x = np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def best_pairs(node: np.ndarray, vectors: np.ndarray, keep: int, least: np.ndarray | None = None) -> pa.Table:
    """For each vector of a group its ``keep`` nearest others there, if nearer than its ``least``."""
    near = vectors @ vectors.T
    near[node[:, None] == node[None, :]] = -2
    if least is not None:
        near[near <= least[:, None]] = -2
    keep = min(keep, len(node) - 1)
    if keep < 1:
        return pa.table({"node": pa.array([], pa.int64()), "other": pa.array([], pa.int64()), "near": pa.array([], pa.float32())})
    at = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
    near = np.take_along_axis(near, at, 1).ravel()
    real = near > -2
    return pa.table({"node": np.repeat(node, keep)[real], "other": node[at].ravel()[real], "near": near[real]})


def _top(pairs: DataFrame, by: str, keep: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("near"), "node", "other"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= keep).drop("rank")


def valid(vector: Column) -> Column:
    """Neither null nor zero, with finite components only."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_graph(nodes: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """``node, other, near``: about the ``degree`` nearest of each of ``nodes(node, embedding)``; and ``node, vector``."""
    width = (nodes.agg(F.max(F.size("embedding"))).first()[0] or 1)
    count = nodes.count()
    bits = max(0, int(np.ceil(np.log2(max(1, count / (GROUP / 2))))))
    planes = np.random.default_rng(7).standard_normal((STARTS, max(bits, 1), width)).astype(np.float32)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([v[:width] + [0.0] * (width - len(v)) for v in batch["embedding"].to_pylist()], np.float64).reshape(-1, width)
            x /= np.abs(x).max(1, keepdims=True)
            side = [((x @ p.T > 0) @ (1 << np.arange(len(p)))).tolist() for p in planes]
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([v.tobytes() for v in np.rint(x * 127).astype(np.int8)], pa.binary()), pa.array(list(map(list, zip(*side))), pa.list_(pa.int64()))],
                ["node", "vector", "sides"])

    packed = stage(nodes.select("node", "embedding").mapInArrow(pack, "node long, vector binary, sides array<long>"), "vectors")

    # Directions that share their sides of all planes start together; crowded ones are dealt by chance.
    starts = stage(packed.select("node", "vector", F.posexplode("sides").alias("start", "side")), "starts")
    sizes = starts.groupBy("start", "side").agg(F.ceil(F.count("*") / GROUP).alias("deals"))
    dealt = starts.join(sizes, ["start", "side"]).withColumn("deal", F.pmod(F.xxhash64("node", "start"), F.col("deals")))
    first = dealt.groupBy("start", "side", "deal").applyInArrow(
        lambda t: best_pairs(t["node"].to_numpy(), _matrix(t["vector"]), degree), FOUND)
    graph = stage(_top(first.groupBy("node", "other").agg(F.max("near").alias("near")), "node", degree), "graph")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the rows of each centre; they come in a row, maybe over several batches."""
        rest: pa.Table | None = None

        def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
            centre, node, x = table["centre"].to_numpy(), table["node"].to_numpy(), _matrix(table["vector"])
            least = table["least"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(centre)) + 1).tolist(), len(centre)]
            out = [best_pairs(node[a:b], x[a:b], LEARNED, least[a:b]) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
            if out:
                yield from pa.concat_tables(out).combine_chunks().to_batches()

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            centre = table["centre"].to_numpy()
            cut = int(np.searchsorted(centre != centre[-1], False)) if len(centre) and centre[0] == centre[-1] else len(centre) - int(np.argmax(centre[::-1] != centre[-1]))
            if cut:
                yield from compare(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None and len(rest):
            yield from compare(rest)

    for _ in range(rounds):
        listed = graph.select(F.col("node").alias("centre"), F.col("other").alias("node"))
        listing = _top(graph, "other", degree).select(F.col("other").alias("centre"), "node")
        around = listed.union(listing).union(graph.select(F.col("node").alias("centre"), "node")).distinct()
        # A full list only takes what is nearer than its last.
        last = graph.groupBy("node").agg(F.when(F.count("*") >= degree, F.min("near")).otherwise(-2.0).cast("float").alias("least"))
        told = stage(packed.select("node", "vector").join(last, "node", "left").fillna(-2.0, ["least"]), "told")
        met = around.join(told, "node").select("centre", "node", "vector", "least")
        better = met.repartition("centre").sortWithinPartitions("centre").mapInArrow(meet, FOUND)
        merged = better.union(graph).groupBy("node", "other").agg(F.max("near").alias("near"))
        graph = stage(_top(merged, "node", degree), "graph")
    return graph, packed.select("node", "vector")


@F.pandas_udf(FloatType())
def nearness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosines of vectors in their coarse form."""
    return pd.Series(np.einsum("ij,ij->i", _matrix(pa.array(a)), _matrix(pa.array(b))))


@F.pandas_udf(DoubleType())
def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosines in double precision, scaled first so that squares neither overflow nor vanish."""

    def one(x: np.ndarray, y: np.ndarray) -> float:
        x, y = np.asarray(x, np.float64)[:len(y)], np.asarray(y, np.float64)[:len(x)]
        return float(x @ y)

    unit = [[(v := np.asarray(x, np.float64) / np.abs(x).max()) / np.sqrt(v @ v) for x in side] for side in (a, b)]
    return pd.Series([one(x, y) for x, y in zip(*unit)])


def nearest(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for the rows of ``vectors`` that ``queries`` picks.

    ``vectors`` has ``vec_id, embedding``. A vector is no neighbour of itself; ties go to the smaller
    vec_id. Null ids and vectors that are null, zero or not finite take no part. Rows that repeat
    a vec_id count once. Equal vectors are one node of the graph, and shorter vectors count as
    filled up with zeros. Other columns are ignored.
    """
    own = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(F.col("vec_id").isNotNull() & valid(F.col("embedding")))
    # Of equal vectors a result holds k at most, besides the query itself.
    order = Window.partitionBy("embedding").orderBy("vec_id")
    members = own.dropDuplicates(["vec_id"]).withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= k + 1)
    members = stage(members.withColumn("node", F.min("vec_id").over(Window.partitionBy("embedding"))), "members")
    nodes = stage(members.filter("nth = 1").select("node", "embedding"), "nodes")
    graph, coarse = build_graph(nodes)

    asked = own.filter(queries).dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("wanted"))
    asked = stage(asked.join(nodes, F.col("wanted") == F.col("embedding")).join(coarse, "node").select(
        "query_id", "wanted", F.col("node").alias("home"), F.col("vector").alias("sought")), "queries")

    def measured(pairs: DataFrame) -> DataFrame:
        return pairs.join(coarse, "node").join(asked.select("query_id", "sought"), "query_id").select(
            "query_id", "node", nearness("sought", "vector").alias("near"), F.lit(False).alias("walked"))

    closest = Window.partitionBy("query_id").orderBy(F.desc("near"), "node")
    beam = stage(measured(asked.select("query_id", F.col("home").alias("node"))), "beam")
    while True:
        onward = beam.filter("not walked").join(graph, "node").select("query_id", F.col("other").alias("node")).distinct()
        fresh = onward.join(beam, ["query_id", "node"], "left_anti")
        seen = beam.withColumn("walked", F.lit(True)).unionByName(measured(fresh))
        beam = stage(seen.withColumn("place", F.row_number().over(closest)).filter(F.col("place") <= BEAM).drop("place"), "beam")
        if beam.filter("not walked").isEmpty():
            break
    scored = beam.join(asked.select("query_id", "wanted"), "query_id").join(nodes, "node").select(
        "query_id", "node", cosine("wanted", "embedding").alias("score"))
    listed = scored.join(members.select("node", "vec_id"), "node").filter("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return listed.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
