"""Jobs over the operator stop list and the stop crosswalk."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.operators import gtfs
from horaire.operators import stops as ops
from horaire.plans.feeds import feed_files
from horaire.plans.observations import timetable
from horaire.sources.storage import publish_table, read_table

log = logging.getLogger(__name__)

MAP_LINE = 138
MAP_DIRECTION = "A"


def operator_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned operator stop list with WGS84 coordinates (not published)."""
    return ops.operator_stops(read_table(spark, data_dir, "line_stops"))


def load_operator_stops(spark: SparkSession, data_dir: str, table: str = "bdgeo_stops") -> DataFrame:
    """Clean the stop list, reproject it to WGS84 and publish it, overwriting it."""
    return publish_table(operator_stops(spark, data_dir), table)


def load_stops_mapping(spark: SparkSession, data_dir: str, table: str = "stops_mapping") -> DataFrame:
    """Publish the precomputed crosswalk without its score columns and report the rows loaded."""
    published = publish_table(ops.stops_mapping(read_table(spark, data_dir, "stop_crosswalk")), table)
    log.info("loaded %d rows into %s", published.count(), table)
    return published


def line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.line_points(operator_stops(spark, data_dir), MAP_LINE, MAP_DIRECTION)


def line_stop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.line_stop_names(timetable(spark, data_dir), operator_stops(spark, data_dir))


def stop_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stop_coverage_audit(timetable(spark, data_dir), operator_stops(spark, data_dir))


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    gtfs_stops = gtfs.gtfs_table(feed_files(spark, data_dir), "stops")
    return ops.crosswalk_coverage(operator_stops(spark, data_dir), read_table(spark, data_dir, "stop_crosswalk"), gtfs_stops)


def match_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    gtfs_stops = gtfs.gtfs_table(feed_files(spark, data_dir), "stops")
    return ops.match_stops(operator_stops(spark, data_dir), gtfs_stops)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per published table across the load jobs, counted in one aggregate per input."""
    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")

    feed_counts = gtfs.data_line_counts(feed_files(spark, data_dir)).groupBy("table_name").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows")
    )
    return (
        one("timetable_actual", timetable(spark, data_dir))
        .unionByName(one("bdgeo_stops", read_table(spark, data_dir, "line_stops")))
        .unionByName(one("stops_mapping", read_table(spark, data_dir, "stop_crosswalk")))
        .unionByName(feed_counts)
    )
