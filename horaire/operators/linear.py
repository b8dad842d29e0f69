"""Linear referencing: where along a line of points other points lie.

The segments of a line are indexed in blocks of neighbours with their bounding boxes. A point first
meets the blocks only; those that can't hold its nearest place are left out before any segment is looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Segments in a block.
BLOCK = 32


def _square(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def segments(points: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Segments ``key, block, x1, y1, x2, y2, start`` between neighbouring ``points(x, y)``; ``start`` is the length before each."""
    along = Window.partitionBy(*key).orderBy(*order, "x", "y")
    pairs = points.select(
        *key, *order, F.col("x").alias("x1"), F.col("y").alias("y1"), F.lead("x").over(along).alias("x2"), F.lead("y").over(along).alias("y2"),
        F.row_number().over(along).alias("_n"), "x", "y",
    ).where(F.col("x2").isNotNull())
    length = F.sqrt(_square(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))
    before = Window.partitionBy(*key).orderBy("_n").rowsBetween(Window.unboundedPreceding, -1)
    return pairs.withColumn("_length", length).select(
        *key, F.floor((F.col("_n") - 1) / BLOCK).alias("block"), "x1", "y1", "x2", "y2", F.coalesce(F.sum("_length").over(before), F.lit(0.0)).alias("start"))


def locate(points: DataFrame, lines: DataFrame, key: list[str]) -> DataFrame:
    """``points(key, x, y, ...)`` with ``along``: the length of the line ``key`` up to its place nearest to the point.

    Of equally near places the earliest counts. ``lines`` comes from ``segments``; points without a line are left out.
    """
    own = points.dropDuplicates()
    columns = own.columns
    blocks = lines.groupBy(*key, "block").agg(
        F.least(F.min("x1"), F.min("x2")).alias("_left"), F.greatest(F.max("x1"), F.max("x2")).alias("_right"),
        F.least(F.min("y1"), F.min("y2")).alias("_low"), F.greatest(F.max("y1"), F.max("y2")).alias("_high"),
        F.min_by("x1", "start").alias("_x"), F.min_by("y1", "start").alias("_y"))
    x, y = F.col("x"), F.col("y")
    outside = lambda v, low, high: F.greatest(F.col(low) - v, v - F.col(high), F.lit(0.0))
    bounded = own.join(blocks, key).select(
        *columns, "block", _square(outside(x, "_left", "_right"), outside(y, "_low", "_high")).alias("_least"), _square(x - F.col("_x"), y - F.col("_y")).alias("_most"))
    # The nearest place is no further than the nearest start of a block; the margin covers rounding.
    reach = F.min("_most").over(Window.partitionBy(*columns)) * (1 + 1e-9) + 1e-6
    near = bounded.withColumn("_reach", reach).where(F.col("_least") <= F.col("_reach")).select(*columns, "block")
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    share = F.when(_square(dx, dy) > 0, F.least(F.greatest(((x - F.col("x1")) * dx + (y - F.col("y1")) * dy) / _square(dx, dy), F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    placed = near.join(lines, [*key, "block"]).withColumn("_share", share).select(
        *columns,
        # To the micrometre, so that a corner, which ends one segment and begins the next, is one place.
        F.round(F.sqrt(_square(x - F.col("x1") - F.col("_share") * dx, y - F.col("y1") - F.col("_share") * dy)), 6).alias("_far"),
        (F.col("start") + F.col("_share") * F.sqrt(_square(dx, dy))).alias("_along"))
    return placed.groupBy(*columns).agg(F.min(F.struct("_far", "_along")).alias("_best")).select(*columns, F.col("_best._along").alias("along"))
