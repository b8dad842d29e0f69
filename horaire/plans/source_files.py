"""Loading a project from its raw files instead of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from horaire.operators import polls
from horaire.operators import stops as ops
from horaire.operators.profile import profile_tables
from horaire.plans.feeds import load_feeds
from horaire.sources.storage import publish_table, read_delimited, read_feed_folders, read_poll_log, spread_input

STOP_LIST = {name: "string" for name in ("line", "Name", "Direction", "latitud", "longitud", "BDGEOstop")}
CROSSWALK = {"line": "int", "bdgeo": "int", "stop_id": "string"}


def load_source_files(
    spark: SparkSession, poll_logs: str, stop_list: str, crosswalk: str, feeds: str, database: str | None = None,
) -> DataFrame:
    """Publish every table of a project and return the profile of all published columns.

    ``poll_logs`` is a folder of headerless logs, ``stop_list`` and ``crosswalk`` are headed ';' files,
    and ``feeds`` holds one folder per GTFS feed, named by its id. Tables are overwritten.
    """
    tables = {
        "timetable_actual": publish_table(polls.actual_timetable(spread_input(read_poll_log(spark, poll_logs))), "timetable_actual", database),
        "bdgeo_stops": publish_table(ops.operator_stops(read_delimited(spark, stop_list, STOP_LIST)), "bdgeo_stops", database),
        "stops_mapping": publish_table(ops.stops_mapping(read_delimited(spark, crosswalk, CROSSWALK)), "stops_mapping", database),
    }
    return profile_tables(tables | load_feeds(spark, read_feed_folders(spark, feeds), database=database))
