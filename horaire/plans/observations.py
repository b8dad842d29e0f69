"""Jobs over the poll log: load the observation table and report on it.

Each job takes a session and the folder holding the input tables
(``poll_lines``, ``line_stops``, ...) and returns a DataFrame. Jobs that
publish write a catalog table (overwritten) and return what was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from horaire.functions.text import clean_int, trim_edges
from horaire.operators import polls, reports
from horaire.sources.storage import (
    output_path,
    publish_table,
    read_report,
    read_table,
    spread_input,
    write_report,
)

GRID_LINE = 138
GRID_DIRECTION = "A"


def poll_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw poll table, spread over all cores when it arrives in too few splits."""
    return spread_input(read_table(spark, data_dir, "poll_lines"))


def timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table computed from the poll log (not published)."""
    return polls.actual_timetable(poll_lines(spark, data_dir))


def load_actual_timetable(spark: SparkSession, data_dir: str, table: str = "timetable_actual") -> DataFrame:
    """Parse every poll line into ``timetable_actual`` and publish it, overwriting it."""
    return publish_table(timetable(spark, data_dir), table)


def poll_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.poll_records(poll_lines(spark, data_dir))


def quarantine_poll_lines(spark: SparkSession, data_dir: str, table: str = "quarantined_poll_lines") -> DataFrame:
    """Lines failing the line rule, kept aside in their own table with a reason."""
    return publish_table(polls.quarantined_lines(poll_lines(spark, data_dir)), table)


def poll_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.poll_slots(poll_lines(spark, data_dir))


def empty_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.empty_polls(poll_lines(spark, data_dir))


def arrival_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.arrival_predictions(poll_lines(spark, data_dir))


def service_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.service_notices(poll_lines(spark, data_dir))


def unparsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.unparsed_messages(poll_lines(spark, data_dir))


def grid_stops(spark: SparkSession, data_dir: str, line: int = GRID_LINE, direction: str = GRID_DIRECTION) -> list[int]:
    """Column order of the grid: distinct positive operator stop ids listed for the line and direction.

    The stop list of one line is a small dimension (tens of rows); it is
    collected because the grid's columns are named after it.
    """
    stops = read_table(spark, data_dir, "line_stops")
    ids = (
        stops.where((trim_edges("line") == str(line)) & (F.col("Direction") == direction))
        .select(clean_int("BDGEOstop").alias("bdgeo"))
        .where(F.col("bdgeo") > 0)
        .distinct()
        .orderBy("bdgeo")
    )
    return [r.bdgeo for r in ids.collect()]


def line_timetable(spark: SparkSession, data_dir: str, line: int) -> DataFrame:
    """Observation rows parsed only from the poll lines that can concern ``line``."""
    return polls.actual_timetable(polls.lines_possibly_for(poll_lines(spark, data_dir), line))


def next_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    stops = grid_stops(spark, data_dir)
    return reports.next_arrivals(line_timetable(spark, data_dir, GRID_LINE), GRID_LINE, GRID_DIRECTION, stops)


def delay_grid(spark: SparkSession, data_dir: str, line: int = GRID_LINE, direction: str = GRID_DIRECTION) -> DataFrame:
    """Waits on one line and direction, one row per poll minute and one column per listed stop."""
    stops = grid_stops(spark, data_dir, line, direction)
    arrivals = reports.next_arrivals(line_timetable(spark, data_dir, line), line, direction, stops)
    return reports.delay_grid(arrivals, stops)


def delay_grid_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The flagship report: line 138 outbound waits as one headed CSV sorted by stamp.

    Writes the CSV (overwriting it) and returns the report as read back from it.
    """
    grid = delay_grid(spark, data_dir)
    path = path or output_path(spark, "reports", "delay_grid")
    write_report(grid, path, ["stamp"])
    schema = T.StructType(
        [T.StructField("stamp", T.TimestampNTZType())]
        + [T.StructField(c, T.IntegerType()) for c in grid.columns[1:]]
    )
    return read_report(spark, path, schema)


def preview_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(timetable(spark, data_dir), list(polls.TIMETABLE_COLUMNS))


def observed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.observed_lines(timetable(spark, data_dir))


def notice_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.notice_vocabulary(timetable(spark, data_dir))


def unparsed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unparsed_count(timetable(spark, data_dir))


def stops_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stops_by_direction(timetable(spark, data_dir))


def stops_in_both_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stops_in_both_directions(timetable(spark, data_dir))


def wait_stats_by_stop_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wait_stats_by_stop_hour(timetable(spark, data_dir))


def worst_stops_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.worst_stops_by_wait(timetable(spark, data_dir))


def poll_quality_by_line_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quality_by_line_hour(poll_lines(spark, data_dir))


def duplicate_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_polls(poll_lines(spark, data_dir))


def late_poll_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_poll_arrivals(poll_lines(spark, data_dir))


def frequent_unparsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frequent_unparsed_messages(polls.unparsed_messages(poll_lines(spark, data_dir)))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_wait_quantiles(timetable(spark, data_dir))


def approx_distinct_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_stops(timetable(spark, data_dir))


def approx_busiest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_busiest_stops(timetable(spark, data_dir))
