"""Planned service from typed GTFS tables: lookups, service calendars and dated calls.

Joins here are equi-joins on feed-scoped keys. No side is broadcast by hand:
with adaptive execution on, Spark broadcasts a side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise,
so ``stop_times`` (the large table) is never copied to every executor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horaire.functions import geo
from horaire.functions.text import ntz_seconds
from horaire.operators import linear


def routes_for_line(routes: DataFrame, line: str) -> DataFrame:
    """Routes whose short name equals ``line`` as text (no numeric cast, so 'N15' is harmless)."""
    return routes.where(F.col("route_short_name") == F.lit(str(line)))


def trips_for_service(trips: DataFrame, route_id: str, service_id: str) -> DataFrame:
    return trips.where((F.col("route_id") == route_id) & (F.col("service_id") == service_id))


def trip_schedule(stop_times: DataFrame, trip_id: str) -> DataFrame:
    """Planned calls of one trip with their 1-based position in stop order."""
    calls = stop_times.where(F.col("trip_id") == trip_id)
    w = Window.partitionBy("feed_id", "trip_id").orderBy(
        F.col("stop_sequence").asc_nulls_last(), F.col("arrival_time").asc_nulls_last(), F.col("stop_id").asc_nulls_last()
    )
    return calls.withColumn("call_order", F.row_number().over(w).cast("int"))


def trip_points(stop_times: DataFrame, stops: DataFrame, trip_id: str) -> DataFrame:
    """Map layer of one trip: its calls with stop coordinates; unknown stops keep NULLs."""
    calls = stop_times.where(F.col("trip_id") == trip_id).select("feed_id", "stop_id", "stop_sequence")
    coords = stops.select("feed_id", "stop_id", "stop_lat", "stop_lon")
    return calls.join(coords, ["feed_id", "stop_id"], "left").select(
        F.lit(1).alias("time"),
        F.col("stop_lat").alias("y"),
        F.col("stop_lon").alias("x"),
        F.col("stop_id").alias("name"),
        (F.col("stop_sequence") + 1).alias("value"),
    )


def _weekday_flag(date: Column) -> Column:
    """The calendar flag of a date's weekday (Spark's dayofweek: 1 = Sunday)."""
    flags = F.array("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")
    return F.get(flags, F.dayofweek(date) - 1)


def active_services(calendar: DataFrame, calendar_dates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(feed_id, service_id, service_date) of services running on each date of [start, end].

    Weekly patterns are expanded only over the requested range, so the work
    grows with calendars x days asked, never with the calendars' full validity.
    Exceptions of type 1 add a date; type 2 removes it and wins.
    """
    lo, hi = F.lit(start), F.lit(end)
    weekly = (
        calendar.where(
            F.col("service_id").isNotNull() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        )
        .withColumns({"_from": F.greatest("start_date", lo), "_to": F.least("end_date", hi)})
        .where(F.col("_from") <= F.col("_to"))
        .withColumn("service_date", F.explode(F.sequence("_from", "_to")))
        .where(_weekday_flag(F.col("service_date")) == 1)
        .select("feed_id", "service_id", "service_date")
    )
    in_range = calendar_dates.where(
        F.col("service_id").isNotNull() & F.col("date").between(lo, hi) & F.col("exception_type").isNotNull()
    ).select("feed_id", "service_id", F.col("date").alias("service_date"), "exception_type")
    added = in_range.where(F.col("exception_type") == 1).drop("exception_type")
    removed = in_range.where(F.col("exception_type") == 2).drop("exception_type")
    return (
        weekly.unionByName(added)
        .join(removed, ["feed_id", "service_id", "service_date"], "left_anti")
        .distinct()
    )


def best_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """One operator stop per (line, stop_id): highest jaccard (NULL lowest), nearest, lowest bdgeo.

    A grouped min over an ordering struct: partial aggregation keeps only one
    candidate per key and task before the shuffle.
    """
    rank = F.struct(
        F.col("jaccard").isNull().alias("k1"),
        (-F.coalesce(F.col("jaccard"), F.lit(0.0))).alias("k2"),
        F.col("distance").isNull().alias("k3"),
        F.coalesce(F.col("distance"), F.lit(0.0)).alias("k4"),
        F.col("bdgeo").alias("k5"),
    )
    return (
        crosswalk.where(F.col("line").isNotNull() & F.col("stop_id").isNotNull() & F.col("bdgeo").isNotNull())
        .groupBy("line", "stop_id")
        .agg(F.min(rank).alias("_best"))
        .select("line", "stop_id", F.col("_best.k5").alias("stop"))
    )


def numeric_line(short_name: Column) -> Column:
    """A route short name as an observed line number, NULL unless it is only digits."""
    return F.when(short_name.rlike(r"^[0-9]+$"), short_name.try_cast("int"))


def on_date(service_date: Column, service_time: Column) -> Column:
    """Service date at midnight plus a service time's offset (hours may pass 24)."""
    return F.timestamp_add("SECOND", ntz_seconds(service_time).cast("int"), service_date.cast("timestamp_ntz"))


def mapped_schedule(
    calendar: DataFrame,
    calendar_dates: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    routes: DataFrame,
    crosswalk: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Dated planned calls of every trip in [start, end], labelled with line, direction and operator stop."""
    services = active_services(calendar, calendar_dates, start, end)
    dated_trips = services.join(
        trips.select("feed_id", "service_id", "trip_id", "route_id", "direction_id"),
        ["feed_id", "service_id"],
    )
    # One line per route even when a routes line is repeated in the feed.
    lines = routes.groupBy("feed_id", "route_id").agg(F.min(numeric_line(F.col("route_short_name"))).alias("line"))
    dated_trips = dated_trips.join(lines, ["feed_id", "route_id"], "left")
    calls = dated_trips.join(
        stop_times.select("feed_id", "trip_id", "stop_sequence", "stop_id", "arrival_time"),
        ["feed_id", "trip_id"],
    )
    direction = F.when(F.col("direction_id") == 0, F.lit("A")).when(F.col("direction_id") == 1, F.lit("R"))
    calls = calls.withColumn("direction", direction)
    return calls.join(best_crosswalk(crosswalk), ["line", "stop_id"], "left").select(
        "feed_id",
        "service_date",
        "trip_id",
        "line",
        "direction",
        "stop_sequence",
        "stop_id",
        "stop",
        on_date(F.col("service_date"), F.col("arrival_time")).alias("scheduled_time"),
    )


def stop_order(schedule: DataFrame) -> DataFrame:
    """Stop order of each line and direction, taken from its longest mapped dated trip.

    Per (line, direction) the dated trip with the most mapped calls wins (ties:
    lowest trip_id, then earliest date); its stops are numbered from 0 by their
    first sequence number. Two grouped passes; windows only rank small aggregates.
    """
    mapped = schedule.where(F.col("line").isNotNull() & F.col("direction").isNotNull() & F.col("stop").isNotNull())
    per_trip = mapped.groupBy("line", "direction", "service_date", "trip_id").agg(F.count(F.lit(1)).alias("_n"))
    best = per_trip.groupBy("line", "direction").agg(
        F.min(
            F.struct((-F.col("_n")).alias("k1"), F.col("trip_id").alias("k2"), F.col("service_date").alias("k3"))
        ).alias("_b")
    ).select("line", "direction", F.col("_b.k2").alias("trip_id"), F.col("_b.k3").alias("service_date"))
    calls = mapped.join(best, ["line", "direction", "trip_id", "service_date"])
    firsts = calls.groupBy("line", "direction", "stop").agg(F.min("stop_sequence").alias("_seq"))
    w = Window.partitionBy("line", "direction").orderBy(F.col("_seq").asc_nulls_last(), F.col("stop"))
    return firsts.select(
        "line", "direction", (F.row_number().over(w) - 1).cast("int").alias("position"), "stop"
    )


def stop_order_by_geometry(routes: DataFrame, trips: DataFrame, shapes: DataFrame, op_stops: DataFrame) -> DataFrame:
    """Stops of each line and direction in the order in which its most used shape passes them.

    Among shapes with two different points or more, the one of most trips counts (ties: lowest feed, then shape).
    Stops are ordered by whole metres along it, then by id; one with several places counts at its earliest.
    """
    points = shapes.dropna(subset=["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence"])
    usable = points.groupBy("feed_id", "shape_id").agg(F.count_distinct("shape_pt_lat", "shape_pt_lon").alias("_n")).where("_n >= 2")
    lines = routes.groupBy("feed_id", "route_id").agg(F.min(numeric_line(F.col("route_short_name"))).alias("line"))
    direction = F.when(F.col("direction_id") == 0, "A").when(F.col("direction_id") == 1, "R")
    used = trips.join(lines, ["feed_id", "route_id"]).withColumn("direction", direction).dropna(subset=["line", "direction"])
    best = (
        used.groupBy("line", "direction", "feed_id", "shape_id").agg(F.count(F.lit(1)).alias("_trips")).join(usable, ["feed_id", "shape_id"])
        .groupBy("line", "direction").agg(F.min(F.struct((-F.col("_trips")).alias("k"), "feed_id", "shape_id")).alias("_b"))
        .select("line", "direction", "_b.feed_id", "_b.shape_id")
    )
    own = best.join(points, ["feed_id", "shape_id"])
    metres = geo.wgs84_to_lambert(own, "shape_pt_lat", "shape_pt_lon", geo.LAMBERT_II_EXTENDED)
    path = linear.segments(metres, ["line", "direction"], ["shape_pt_sequence", "shape_pt_lat", "shape_pt_lon"])
    located = op_stops.where((F.col("bdgeo") > 0) & F.col("latLambert").isNotNull() & F.col("lonLambert").isNotNull()).select(
        "line", F.col("dir").alias("direction"), F.col("bdgeo").alias("stop"), F.col("latLambert").cast("double").alias("x"), F.col("lonLambert").cast("double").alias("y"))
    placed = linear.locate(located, path, ["line", "direction"]).groupBy("line", "direction", "stop").agg(F.floor(F.min("along")).alias("_m"))
    w = Window.partitionBy("line", "direction").orderBy("_m", "stop")
    return placed.select("line", "direction", (F.row_number().over(w) - 1).cast("int").alias("position"), "stop")
