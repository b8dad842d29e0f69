"""Jobs that relate observations to the planned service of the poll day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.operators import adherence, connections, gtfs, models, observed_feed, passages, reports, schedule, stops
from horaire.plans.feeds import feed_files
from horaire.plans.observations import load_actual_timetable, timetable
from horaire.sources.storage import (
    fresh_checkpoint_path,
    output_path,
    publish_table,
    read_table,
    stage_parquet,
    write_csv_folder,
    write_reports,
)

POLL_DAY = dt.date(2017, 11, 30)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """A copy of ``df`` in the checkpoint folder, for jobs that read it several times: raw lines are parsed once."""
    return stage_parquet(df, fresh_checkpoint_path(df.sparkSession, name))


def mapped_schedule(spark: SparkSession, data_dir: str, start: dt.date = POLL_DAY, end: dt.date = POLL_DAY) -> DataFrame:
    """Dated planned calls of every trip, labelled with line, direction and operator stop id."""
    files = feed_files(spark, data_dir)
    split = gtfs.split_known_files(files)
    stems = ("calendar", "calendar_dates", "trips", "stop_times", "routes")
    t = {stem: gtfs.typed(gtfs.conformed_from_split(split, stem), stem) for stem in stems}
    return schedule.mapped_schedule(
        t["calendar"], t["calendar_dates"], t["trips"], t["stop_times"], t["routes"],
        read_table(spark, data_dir, "stop_crosswalk"), start, end,
    )


def stop_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.stop_order(_stored(mapped_schedule(spark, data_dir), "schedule"))


def observed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return passages.observed_passages(timetable(spark, data_dir))


def observed_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    return passages.observed_headways(observed_passages(spark, data_dir))


def prediction_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return passages.accuracy_by_horizon(passages.prediction_errors(timetable(spark, data_dir)))


def prediction_bias_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return passages.bias_regression(passages.prediction_errors(timetable(spark, data_dir)))


def service_disruption_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return passages.disruption_periods(timetable(spark, data_dir))


def vehicle_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return passages.vehicle_legs(_stored(observed_passages(spark, data_dir), "passages"), _stored(stop_order(spark, data_dir), "stop-order"))


def run_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    seen = _stored(observed_passages(spark, data_dir), "passages")
    order = _stored(stop_order(spark, data_dir), "stop-order")
    return passages.run_calls(passages.vehicle_legs(seen, order), order, seen)


def vehicle_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    return passages.vehicle_trajectories(run_calls(spark, data_dir))


def publish_observed_feed(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write observed runs as a GTFS feed of headed CSV files and return its stop times.

    The feed is checked before anything is written: every id used must be defined once.
    """
    calls = run_calls(spark, data_dir)
    starts = calls.where("place = 0").select("line", "direction", "start_stop", "start_passage", F.col("observed_time").alias("start_time"))
    calls = stage_parquet(calls.join(starts, ["line", "direction", "start_stop", "start_passage"]), fresh_checkpoint_path(spark, "run-calls"))
    tables = observed_feed.feed_tables(calls, stops.operator_stops(read_table(spark, data_dir, "line_stops")))
    if undefined := observed_feed.undefined_references(tables):
        raise ValueError(f"ids not defined once in the feed: {undefined}")
    path = path or output_path(spark, "exports", "observed_feed")
    for name, table in tables.items():
        write_csv_folder(table, f"{path}/{name}.txt")
    return tables["stop_times"]


def line_delay_grids(spark: SparkSession, data_dir: str, line: int | None = None, direction: str | None = None, path: str | None = None) -> DataFrame:
    """Waits per poll minute and stop in travel order, for all lines or one; a CSV report for each line and direction.

    Reads the published observation table, which it loads first.
    """
    order = publish_table(stop_order(spark, data_dir), "stop_order")
    grids = reports.line_delay_grids(load_actual_timetable(spark, data_dir), order, line, direction)
    grids = stage_parquet(grids, fresh_checkpoint_path(spark, "delay-grids"))
    write_reports(reports.grid_lines(grids, order), path or output_path(spark, "reports", "line_delay_grids"), ["line", "direction"], "stamp")
    return grids


def stop_order_by_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop order of each line and direction from the shape that most of its trips follow."""
    split = gtfs.split_known_files(feed_files(spark, data_dir))
    routes, trips, shapes = (gtfs.typed(gtfs.conformed_from_split(split, stem), stem) for stem in ("routes", "trips", "shapes"))
    order = schedule.stop_order_by_geometry(routes, trips, shapes, stops.operator_stops(read_table(spark, data_dir, "line_stops")))
    mapped = stop_order(spark, data_dir).select("line", "direction", F.lit(True).alias("_mapped")).distinct()
    return order.join(mapped, ["line", "direction"], "left").select(
        "line", "direction", "position", "stop", F.coalesce("_mapped", F.lit(False)).alias("has_mapped_trip"))


def connection_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections.connection_reliability(_stored(stop_adherence(spark, data_dir), "adherence"), gtfs.gtfs_table(feed_files(spark, data_dir), "transfers"))


def adherence_inference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence.inference_check(stop_adherence(spark, data_dir), read_table(spark, data_dir, "vehicle_calls"))


def stop_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    planned = _stored(mapped_schedule(spark, data_dir), "schedule")
    return adherence.stop_adherence(planned, _stored(observed_passages(spark, data_dir), "passages"))


def trip_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence.trip_adherence(stop_adherence(spark, data_dir))


def adherence_report(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Publish the mapped schedule, passages and per-call adherence, then the per-line report.

    Each stage is published before the next reads it, which also cuts the
    lineage between the stages.
    """
    planned = publish_table(mapped_schedule(spark, data_dir), "mapped_schedule", database)
    seen = publish_table(observed_passages(spark, data_dir), "observed_passages", database)
    calls = publish_table(adherence.stop_adherence(planned, seen), "stop_adherence", database)
    return publish_table(adherence.adherence_by_line(calls), "adherence_report", database)


def excess_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence.excess_wait_time(mapped_schedule(spark, data_dir), observed_passages(spark, data_dir))


def observed_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    planned = _stored(mapped_schedule(spark, data_dir), "schedule")
    seen = _stored(observed_passages(spark, data_dir), "passages")
    legs = passages.vehicle_legs(seen, _stored(schedule.stop_order(planned), "stop-order"))
    return adherence.observed_run_times(_stored(legs, "legs"), planned)


def service_span_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence.service_span_check(mapped_schedule(spark, data_dir), observed_passages(spark, data_dir))


def arrival_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the arrival-error model on four poll minutes in five and score every prediction."""
    errors = _stored(passages.prediction_errors(timetable(spark, data_dir)), "prediction-errors")
    return models.fit_and_score(models.error_features(errors))
