"""The planned trips that vehicles really drove, from their tracker logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horaire.functions.geo import haversine_m
from horaire.functions.text import ntz_seconds

#: A run may be this many seconds off a trip's times, on average over its calls.
MOST_GAP_S = 900


def planned_trips(trips: DataFrame, services: DataFrame) -> DataFrame:
    """Distinct trips whose service is among ``services``."""
    running = trips.where(F.col("trip_id").isNotNull()).join(services, ["feed_id", "service_id"], "left_semi")
    return running.select("feed_id", "route_id", "direction_id", "trip_id", "shape_id").distinct()


def identify_runs(calls: DataFrame, planned: DataFrame, stop_times: DataFrame) -> DataFrame:
    """(run_id, trip_id, gap_s) of every tracked run, also of those whose driver did not log in.

    A run that names its trip keeps it. Another takes a trip that no run names, of a route on which its line and
    direction run, with the nearest times: the nearest pair of all first, each run and trip once. Runs without a
    trip near enough have NULLs. ``planned`` comes from :func:`planned_trips`, ``stop_times`` from the same feeds.
    """
    runs = calls.groupBy("run_id").agg(F.min("trip_id").alias("trip_id"), F.min("line").alias("line"), F.min("direction").alias("direction"))
    routes = (
        runs.dropna().join(planned.dropna(subset=["feed_id", "route_id", "direction_id"]), "trip_id")
        .select("line", "direction", "feed_id", "route_id", "direction_id").distinct()
    )
    unnamed = runs.where(F.col("trip_id").isNull()).drop("trip_id").join(routes, ["line", "direction"])
    seen = (
        calls.join(unnamed.select("run_id").distinct(), "run_id", "left_semi").where("arrived_at is not null and call_no is not null")
        .select("run_id", "call_no", ntz_seconds("arrived_at").alias("at")).distinct()
    )
    free = planned.join(runs, "trip_id", "left_anti").join(routes, ["feed_id", "route_id", "direction_id"], "left_semi")
    places = Window.partitionBy("feed_id", "trip_id").orderBy("stop_sequence")
    due = (
        stop_times.where(F.col("stop_sequence").isNotNull()).join(free, ["feed_id", "trip_id"], "left_semi")
        .groupBy("feed_id", "trip_id", "stop_sequence").agg(F.min("scheduled_time").alias("_time"))
        .select("feed_id", "trip_id", F.row_number().over(places).alias("call_no"), ntz_seconds("_time").alias("due"))
        .where(F.col("due").isNotNull())
    )
    seen, due = seen.checkpoint(), due.checkpoint()
    return runs.select("run_id", F.col("trip_id").alias("_named")).join(
        nearest_first(_gaps(seen, due, unnamed, free)), "run_id", "left"
    ).select("run_id", F.coalesce("_named", "trip_id").alias("trip_id"), "gap_s")


def _gaps(seen: DataFrame, due: DataFrame, runs: DataFrame, trips: DataFrame) -> DataFrame:
    """(run_id, trip_id, gap_s) of all runs and trips that are near enough.

    The mean gap of such a pair is at least that of its nearest call, so pairs are found by
    calls in the same or a neighbouring stretch of time, and only these are then measured in full.
    """
    route = ["feed_id", "route_id", "direction_id"]
    stretch = lambda at: F.floor(F.col(at) / MOST_GAP_S)
    left = seen.join(runs, "run_id").withColumn("_stretch", F.explode(F.sequence(stretch("at") - 1, stretch("at") + 1)))
    right = due.join(trips.select(*route, "trip_id").distinct(), ["feed_id", "trip_id"]).withColumn("_stretch", stretch("due"))
    near = left.join(right, [*route, "call_no", "_stretch"]).where(F.abs(F.col("at") - F.col("due")) <= MOST_GAP_S)
    pairs = near.select("run_id", "feed_id", "trip_id").distinct()
    measured = pairs.join(seen, "run_id").join(due, ["feed_id", "trip_id", "call_no"])
    gaps = measured.groupBy("run_id", "feed_id", "trip_id").agg(F.avg(F.abs(F.col("at") - F.col("due"))).alias("gap_s"))
    return gaps.where(F.col("gap_s") <= MOST_GAP_S).groupBy("run_id", "trip_id").agg(F.min("gap_s").alias("gap_s"))


def nearest_first(pairs: DataFrame) -> DataFrame:
    """Settle pairs by gap_s, run_id and trip_id, each run and trip once.

    A pair that is the first of its run and of its trip is settled whatever happens elsewhere, so
    all of these are taken at once, and the rest of their runs and trips go, until none is left.
    """
    left = pairs.checkpoint()
    settled = left.limit(0)
    while not left.isEmpty():
        of_run = left.groupBy("run_id").agg(F.min(F.struct("gap_s", "trip_id")).alias("_first")).select("run_id", "_first.trip_id", "_first.gap_s")
        of_trip = left.groupBy("trip_id").agg(F.min(F.struct("gap_s", "run_id")).alias("_first")).select("_first.run_id", "trip_id")
        taken = of_run.join(of_trip, ["run_id", "trip_id"]).checkpoint()
        settled = settled.unionByName(taken)
        left = left.join(taken, "run_id", "left_anti").join(taken, "trip_id", "left_anti").checkpoint()
    return settled


def shape_lengths(shapes: DataFrame) -> DataFrame:
    """(feed_id, shape_id, km) along the distinct points of each shape, on a sphere."""
    order = ["shape_pt_sequence", "shape_pt_lat", "shape_pt_lon"]
    points = shapes.select("feed_id", "shape_id", *order).dropna().distinct()
    path = Window.partitionBy("feed_id", "shape_id").orderBy(*order)
    before = lambda name: F.lag(name).over(path)
    step = haversine_m(before("shape_pt_lat"), before("shape_pt_lon"), F.col("shape_pt_lat"), F.col("shape_pt_lon"))
    return points.withColumn("_m", step).groupBy("feed_id", "shape_id").agg((F.coalesce(F.sum("_m"), F.lit(0.0)) / 1000).alias("km"))


def trips_delivered(planned: DataFrame, runs: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every planned trip with its km and whether a run drove it (see :func:`identify_runs`)."""
    driven = runs.select("trip_id").dropna().distinct().withColumn("_driven", F.lit(True))
    trips = planned.select("feed_id", "route_id", "trip_id", "shape_id").distinct()
    return trips.join(shape_lengths(shapes), ["feed_id", "shape_id"], "left").join(driven, "trip_id", "left").select(
        "feed_id", "route_id", "trip_id", "shape_id", F.coalesce("km", F.lit(0.0)).alias("km"), F.coalesce("_driven", F.lit(False)).alias("driven"))


def service_delivered(trips: DataFrame) -> DataFrame:
    """Planned and driven trips and km per route, from :func:`trips_delivered`."""
    return trips.groupBy("feed_id", "route_id").agg(
        F.count(F.lit(1)).alias("n_planned"), F.count_if("driven").alias("n_driven"),
        F.sum("km").alias("planned_km"), F.sum(F.when(F.col("driven"), F.col("km")).otherwise(0.0)).alias("driven_km"),
    ).withColumn("delivered_share", F.try_divide("driven_km", "planned_km"))
