"""Jobs on what the planned service gives passengers, and how much of it was driven."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.functions.text import ntz_seconds
from horaire.operators import driven, gtfs, reach, schedule
from horaire.plans.feeds import feed_files
from horaire.plans.tracking import POLL_DAY
from horaire.sources.storage import fresh_checkpoint_path, publish_table, read_table, stage_parquet

MORNING = dt.time(7)
WITHIN_MINUTES = 45


def _planned(spark: SparkSession, split: DataFrame, day: dt.date) -> DataFrame:
    """The trips of one day, written once because several steps read them."""
    calendar, dates, trips = (gtfs.typed(gtfs.conformed_from_split(split, stem), stem) for stem in ("calendar", "calendar_dates", "trips"))
    return stage_parquet(driven.planned_trips(trips, schedule.active_services(calendar, dates, day, day)), fresh_checkpoint_path(spark, "planned-trips"))


def _identify(spark: SparkSession, data_dir: str, split: DataFrame, planned: DataFrame, day: dt.date) -> DataFrame:
    stop_times = gtfs.typed(gtfs.conformed_from_split(split, "stop_times"), "stop_times")
    dated = stop_times.withColumn("scheduled_time", schedule.on_date(F.lit(day), F.col("arrival_time")))
    return driven.identify_runs(read_table(spark, data_dir, "vehicle_calls"), planned, dated)


def identify_run_trips(spark: SparkSession, data_dir: str, day: dt.date = POLL_DAY) -> DataFrame:
    """The planned trip behind every tracked run of a day, also where the driver did not log in."""
    split = gtfs.split_known_files(feed_files(spark, data_dir))
    return _identify(spark, data_dir, split, _planned(spark, split, day), day)


def service_delivered(spark: SparkSession, data_dir: str, day: dt.date = POLL_DAY, database: str | None = None) -> DataFrame:
    """Planned and driven trips and kilometres per route; publishes the trips that no run drove as lost_trips."""
    split = gtfs.split_known_files(feed_files(spark, data_dir))
    planned = _planned(spark, split, day)
    runs = _identify(spark, data_dir, split, planned, day)
    shapes = gtfs.typed(gtfs.conformed_from_split(split, "shapes"), "shapes")
    trips = stage_parquet(driven.trips_delivered(planned, runs, shapes), fresh_checkpoint_path(spark, "delivered-trips"))
    publish_table(trips.where(~F.col("driven")).drop("driven"), "lost_trips", database)
    return driven.service_delivered(trips)


def reachable_stops(
    spark: SparkSession, data_dir: str, day: dt.date = POLL_DAY, start: dt.time = MORNING, minutes: int = WITHIN_MINUTES
) -> DataFrame:
    """All stops that passengers reach from each stop within some minutes of a start, with the earliest arrival."""
    split = gtfs.split_known_files(feed_files(spark, data_dir))
    stop_times, transfers = (gtfs.typed(gtfs.conformed_from_split(split, stem), stem) for stem in ("stop_times", "transfers"))
    calls = stop_times.join(_planned(spark, split, day), ["feed_id", "trip_id"], "left_semi").select(
        "feed_id", "trip_id", "stop_id", "stop_sequence", ntz_seconds("arrival_time").alias("arrival_s"), ntz_seconds("departure_time").alias("departure_s"))
    start_s = start.hour * 3600 + start.minute * 60 + start.second
    found = reach.reachable_stops(calls, transfers, start_s, start_s + 60 * minutes)
    arrival = F.lit(day).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("arrival_s").cast("decimal(18,6)"))
    return found.select("feed_id", "from_stop_id", "to_stop_id", arrival.alias("arrival_time"), "n_rides")
