"""Operator stop lists and their crosswalk to GTFS stops.

Stop matching is a spatial join done as an equi-join on grid cells: each
operator stop (the small side) is replicated into the few cells its search
circle touches, GTFS stops are keyed by their own cell, and the exact
haversine distance filters the candidates. No pair of far-apart stops is ever
formed, so the work grows with the number of stops, not their product.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaire.functions import geo
from horaire.functions.text import clean_int, name_words, trim_edges

EARTH_RADIUS_M = 6371008.8
CELL_DEG = 0.002


def operator_stops(raw: DataFrame) -> DataFrame:
    """Clean the raw stop list and add WGS84 degrees from its Lambert II extended metres.

    The input's ``latitud`` is the easting and ``longitud`` the northing.
    """
    cleaned = raw.select(
        clean_int("line").alias("line"),
        trim_edges("Name").alias("stop_name"),
        trim_edges("Direction").alias("dir"),
        clean_int("latitud").alias("latLambert"),
        clean_int("longitud").alias("lonLambert"),
        clean_int("BDGEOstop").alias("bdgeo"),
    )
    return geo.lambert_to_wgs84(cleaned, "latLambert", "lonLambert", geo.LAMBERT_II_EXTENDED)


def stops_mapping(crosswalk: DataFrame) -> DataFrame:
    """The crosswalk without its two score columns; all candidates kept."""
    return crosswalk.select("line", "bdgeo", "stop_id")


def line_points(op_stops: DataFrame, line: int, direction: str) -> DataFrame:
    """Map layer of one line and direction of the operator stop list."""
    return op_stops.where((F.col("line") == line) & (F.col("dir") == direction)).select(
        F.lit(1).alias("time"),
        F.col("lat").alias("y"),
        F.col("lon").alias("x"),
        F.col("bdgeo").alias("value"),
        F.col("stop_name").alias("name"),
    )


def observed_stop_pairs(actual: DataFrame) -> DataFrame:
    return actual.where(F.col("line").isNotNull() & F.col("stop").isNotNull()).select("line", "stop").distinct()


def line_stop_names(actual: DataFrame, op_stops: DataFrame) -> DataFrame:
    """Names of the distinct stops observed on each line (inner join on line and operator id)."""
    names = op_stops.select("line", F.col("bdgeo").alias("stop"), "stop_name")
    return observed_stop_pairs(actual).join(names, ["line", "stop"]).distinct()


def stop_coverage_audit(actual: DataFrame, op_stops: DataFrame) -> DataFrame:
    """Observed stops missing from the list ('unlisted') and listed stops never observed ('unpolled')."""
    observed = observed_stop_pairs(actual).withColumn("_obs", F.lit(True))
    listed = (
        op_stops.where(F.col("line").isNotNull() & (F.col("bdgeo") > 0))
        .select("line", F.col("bdgeo").alias("stop"))
        .distinct()
        .withColumn("_lst", F.lit(True))
    )
    both = observed.join(listed, ["line", "stop"], "full")
    return both.where(F.col("_obs").isNull() | F.col("_lst").isNull()).select(
        "line", "stop", F.when(F.col("_lst").isNull(), F.lit("unlisted")).otherwise(F.lit("unpolled")).alias("status")
    )


def crosswalk_coverage(op_stops: DataFrame, crosswalk: DataFrame, gtfs_stops: DataFrame) -> DataFrame:
    """Per line: listed stops, stops the crosswalk maps, maps ambiguously, and pairs pointing nowhere."""
    listed = op_stops.where(F.col("line").isNotNull() & (F.col("bdgeo") > 0)).select("line", "bdgeo").distinct()
    per_stop = crosswalk.groupBy("line", "bdgeo").agg(F.count_distinct("stop_id").alias("_targets"))
    stop_level = listed.join(per_stop, ["line", "bdgeo"], "left").groupBy("line").agg(
        F.count(F.lit(1)).alias("n_stops"),
        F.count_if(F.col("_targets") >= 1).alias("n_mapped"),
        F.count_if(F.col("_targets") >= 2).alias("n_ambiguous"),
    )
    known = gtfs_stops.where(F.col("stop_id").isNotNull()).select("stop_id").distinct()
    unknown = (
        crosswalk.select("line", "bdgeo", "stop_id").distinct()
        .join(known, "stop_id", "left_anti")
        .groupBy("line").agg(F.count(F.lit(1)).alias("n_unknown_targets"))
    )
    return stop_level.join(unknown, "line", "left").select(
        "line", "n_stops", "n_mapped", "n_ambiguous",
        F.coalesce("n_unknown_targets", F.lit(0)).cast("bigint").alias("n_unknown_targets"),
    )


def _cell(deg):
    return F.floor(deg / F.lit(CELL_DEG)).cast("long")


def match_stops(op_stops: DataFrame, gtfs_stops: DataFrame, radius_m: float = 150.0) -> DataFrame:
    """Best GTFS stop within ``radius_m`` of each operator stop, by name overlap then distance.

    Operator stops are grouped by (line, bdgeo, dir). Names are compared as sets
    of folded words (upper case, no diacritics); the best candidate has the
    highest Jaccard index, then the shortest distance, then the lowest stop_id
    and feed_id. Groups with no candidate keep a row of NULLs.
    """
    groups = op_stops.where((F.col("bdgeo") > 0) & F.col("line").isNotNull())
    keys = groups.select("line", "bdgeo", "dir").distinct()
    located = groups.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())

    # Search window in degrees; the longitude span widens with latitude (1% margin).
    dlat = math.degrees(radius_m / EARTH_RADIUS_M) * 1.01
    phi_max = F.radians(F.least(F.abs(F.col("lat")) + F.lit(dlat), F.lit(89.9)))
    dlon = F.degrees(F.lit(radius_m / EARTH_RADIUS_M) / F.cos(phi_max)) * 1.01
    probes = located.select(
        "line", "bdgeo", "dir", "lat", "lon",
        name_words("stop_name").alias("_w"),
        F.explode(F.sequence(_cell(F.col("lat") - dlat), _cell(F.col("lat") + dlat))).alias("_cy"),
        F.sequence(_cell(F.col("lon") - dlon), _cell(F.col("lon") + dlon)).alias("_cxs"),
    ).withColumn("_cx", F.explode("_cxs")).drop("_cxs")

    targets = gtfs_stops.where(
        F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull() & F.col("stop_id").isNotNull()
    ).select(
        "feed_id", "stop_id", "stop_lat", "stop_lon",
        name_words("stop_name").alias("_tw"),
        _cell(F.col("stop_lat")).alias("_cy"),
        _cell(F.col("stop_lon")).alias("_cx"),
    )
    pairs = probes.join(targets, ["_cy", "_cx"]).withColumn(
        "distance", geo.haversine_m(F.col("lat"), F.col("lon"), F.col("stop_lat"), F.col("stop_lon"), EARTH_RADIUS_M)
    ).where(F.col("distance") <= radius_m)
    # A missing name has no words, and so nothing in common with any other.
    none = F.array().cast("array<string>")
    own, other = F.coalesce("_w", none), F.coalesce("_tw", none)
    union_size = F.size(F.array_union(own, other))
    pairs = pairs.withColumn(
        "jaccard",
        F.when(union_size > 0, F.size(F.array_intersect(own, other)) / union_size).otherwise(0.0),
    )
    rank = F.struct(
        F.col("jaccard").isNull().alias("k1"),
        (-F.coalesce("jaccard", F.lit(0.0))).alias("k2"),
        F.col("distance").alias("k3"),
        F.col("stop_id").alias("k4"),
        F.col("feed_id").alias("k5"),
        F.col("jaccard").alias("j"),
    )
    best = pairs.groupBy("line", "bdgeo", "dir").agg(F.min(rank).alias("_b"))
    # dir may be NULL or blank on dirty rows, so the keys are compared NULL-safely.
    on = [keys[k].eqNullSafe(best[k]) for k in ("line", "bdgeo", "dir")]
    return keys.join(best, on, "left").select(
        keys["line"], keys["bdgeo"], keys["dir"],
        F.col("_b.k4").alias("stop_id"),
        F.col("_b.j").alias("jaccard"),
        F.col("_b.k3").alias("distance"),
    )
