"""Jobs over GTFS feeds stored as raw lines in ``feed_files``.

Typed tables are published partitioned by ``feed_id``: a full load overwrites
each table, while an incremental load replaces only the partitions of the
feeds it carries (dynamic partition overwrite), leaving other feeds untouched.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.functions import geo
from horaire.operators import graph, gtfs, schedule
from horaire.sources.storage import fresh_checkpoint_path, output_path, read_table, save_table, spread_input, stage_parquet, write_csv_folder

log = logging.getLogger(__name__)

EXAMPLE_LINE = "138"
EXAMPLE_ROUTE = "RT:00:138"
EXAMPLE_SERVICE = "SV00_SEM"
EXAMPLE_TRIP = "TR:00:138:A:SEM:0010"
SERVICE_WEEKS = (dt.date(2017, 11, 27), dt.date(2017, 12, 10))


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed lines, spread over all cores when they arrive in too few splits."""
    return spread_input(read_table(spark, data_dir, "feed_files"))


def table(spark: SparkSession, data_dir: str, stem: str) -> DataFrame:
    """The typed gtfs_<stem> table of every feed, computed from the raw lines."""
    return gtfs.gtfs_table(feed_files(spark, data_dir), stem)


def _layout_columns(stem: str) -> list[str]:
    return ["feed_id"] + [n for n, _ in gtfs.LAYOUTS[stem]]


def publish_feed_table(df: DataFrame, stem: str, feed_id: str | None = None, database: str | None = None) -> DataFrame:
    """Publish gtfs_<stem> partitioned by feed_id.

    With ``feed_id`` the rows of that feed are replaced, by none if ``df`` has none,
    and every other feed keeps its rows; otherwise the table is overwritten whole.
    Returns the published table, feed_id first.
    """
    spark = df.sparkSession
    name = f"{database}.gtfs_{stem}" if database else f"gtfs_{stem}"
    ordered = df.select(*[n for n, _ in gtfs.LAYOUTS[stem]], "feed_id")
    if feed_id is not None and spark.catalog.tableExists(name):
        rows = ordered.where(F.col("feed_id") == feed_id).drop("feed_id")
        quoted = feed_id.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (feed_id = '{quoted}') SELECT * FROM {{rows}}", rows=rows)
    else:
        # One file for each feed, or several of a large one: adaptive execution splits it.
        save_table(ordered.hint("rebalance", "feed_id"), name, ["feed_id"])
    return spark.table(name).select(*_layout_columns(stem))


def load_feeds(spark: SparkSession, files: DataFrame, stage_dir: str | None = None, database: str | None = None) -> dict[str, DataFrame]:
    """Load every feed: skip unknown files with a warning, conform by header, type, publish.

    The split lines are written once, apart for each kind of file, so that each table reads
    its own lines only. Optionally stages each conformed (text) table under ``stage_dir``.
    Returns the published tables by name.
    """
    gtfs.warn_unknown_files(files)
    path = fresh_checkpoint_path(spark, "feed-fields")
    split = gtfs.split_known_files(files)
    split.write.partitionBy("file_name").parquet(path)
    split = spark.read.schema(split.schema).parquet(path)
    published = {}
    for stem in gtfs.stems_present(files):
        conformed = gtfs.conformed_from_split(split, stem)
        if stage_dir:
            conformed = stage_parquet(conformed, f"{stage_dir.rstrip('/')}/{stem}")
        published[f"gtfs_{stem}"] = publish_feed_table(gtfs.typed(conformed, stem), stem, database=database)
    return published


def load_theoretical_timetable(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None, database: str | None = None
) -> DataFrame:
    """Load every feed of feed_files into the gtfs_* tables; rows loaded per feed and table."""
    files = feed_files(spark, data_dir)
    load_feeds(spark, files, stage_dir, database)
    return gtfs.data_line_counts(files)


def upsert_feeds(spark: SparkSession, files: DataFrame, database: str | None = None) -> None:
    """Load the feeds in ``files`` one after another: each replaces its own rows in every gtfs_* table."""
    split = gtfs.split_known_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feeds = [r.feed_id for r in files.select("feed_id").dropna().distinct().orderBy("feed_id").collect()]
        for feed in feeds:
            for stem in gtfs.STEMS:
                own = split.where(F.col("feed_id") == feed)
                table = gtfs.typed(gtfs.conformed_from_split(own, stem), stem)
                publish_feed_table(table, stem, feed_id=feed, database=database)
    finally:
        split.unpersist()


def upsert_feed_tables(spark: SparkSession, data_dir: str, database: str = "gtfs_upserts") -> DataFrame:
    """Load every feed of feed_files feed by feed replacement; return the published stop_times."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    upsert_feeds(spark, feed_files(spark, data_dir), database)
    return spark.table(f"{database}.gtfs_stop_times").select(*_layout_columns("stop_times"))


def conform_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return gtfs.conform_feed_files(feed_files(spark, data_dir))


def export_feed_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each conformed table as a headed, quoted CSV folder; report rows written per table."""
    files = feed_files(spark, data_dir)
    out_dir = (out_dir or output_path(spark, "exports", "gtfs")).rstrip("/")
    for stem in gtfs.stems_present(files):
        write_csv_folder(gtfs.conformed(files, stem), f"{out_dir}/{stem}")
    counts = gtfs.data_line_counts(files)
    return counts.groupBy(F.regexp_replace("table_name", "^gtfs_", "").alias("table_name")).agg(
        F.sum("n_rows").alias("n_rows")
    )


def feed_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return gtfs.type_errors(feed_files(spark, data_dir))


def stop_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return gtfs.stop_sequence_anomalies(table(spark, data_dir, "stop_times"))


REFERENCE_CHECKS = (
    ("stop_times.trip_id", "stop_times", "trip_id", (("trips", "trip_id"),)),
    ("stop_times.stop_id", "stop_times", "stop_id", (("stops", "stop_id"),)),
    ("trips.route_id", "trips", "route_id", (("routes", "route_id"),)),
    ("trips.service_id", "trips", "service_id", (("calendar", "service_id"), ("calendar_dates", "service_id"))),
    ("transfers.from_stop_id", "transfers", "from_stop_id", (("stops", "stop_id"),)),
    ("transfers.to_stop_id", "transfers", "to_stop_id", (("stops", "stop_id"),)),
    ("frequencies.trip_id", "frequencies", "trip_id", (("trips", "trip_id"),)),
    ("stops.parent_station", "stops", "parent_station", (("stops", "stop_id"),)),
    ("fare_rules.route_id", "fare_rules", "route_id", (("routes", "route_id"),)),
)


def feed_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and check, the referencing rows whose value the feed does not define (anti-joins)."""
    files = feed_files(spark, data_dir)
    split = gtfs.split_known_files(files)
    used = {c[1] for c in REFERENCE_CHECKS} | {r[0] for c in REFERENCE_CHECKS for r in c[3]}
    tables = {stem: gtfs.typed(gtfs.conformed_from_split(split, stem), stem) for stem in used}
    orphans = None
    for name, src, col, targets in REFERENCE_CHECKS:
        refs = None
        for tgt, key in targets:
            part = tables[tgt].select("feed_id", F.col(key).alias("v")).where(F.col("v").isNotNull())
            refs = part if refs is None else refs.unionByName(part)
        counted = (
            tables[src].select("feed_id", F.col(col).alias("v")).where(F.col("v").isNotNull())
            .join(refs.distinct(), ["feed_id", "v"], "left_anti")
            .groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_orphans"))
            .withColumn("check_name", F.lit(name))
        )
        orphans = counted if orphans is None else orphans.unionByName(counted)
    feeds = files.select("feed_id").distinct().withColumn(
        "check_name", F.explode(F.array(*[F.lit(c[0]) for c in REFERENCE_CHECKS]))
    )
    return feeds.join(orphans, ["feed_id", "check_name"], "left").select(
        "feed_id", "check_name", F.coalesce("n_orphans", F.lit(0)).cast("bigint").alias("n_orphans")
    )


def transfer_stop_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interchange groups: connected components of transfers and parent stations, per feed."""
    files = feed_files(spark, data_dir)
    stops = gtfs.gtfs_table(files, "stops")
    transfers = gtfs.gtfs_table(files, "transfers")
    nodes = stops.where(F.col("stop_id").isNotNull()).select("feed_id", F.col("stop_id").alias("node")).distinct()
    raw_edges = transfers.select("feed_id", F.col("from_stop_id").alias("src"), F.col("to_stop_id").alias("dst")).unionByName(
        stops.select("feed_id", F.col("stop_id").alias("src"), F.col("parent_station").alias("dst"))
    )
    edges = (
        raw_edges.join(nodes.withColumnRenamed("node", "src"), ["feed_id", "src"], "left_semi")
        .join(nodes.withColumnRenamed("node", "dst"), ["feed_id", "dst"], "left_semi")
    )
    comps = graph.connected_components(nodes, edges, "feed_id")
    sizes = comps.groupBy("feed_id", "component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, ["feed_id", "component"]).select(
        "feed_id", F.col("node").alias("stop_id"), F.col("component").alias("group_id"), "group_size"
    )


def routes_for_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.routes_for_line(table(spark, data_dir, "routes"), EXAMPLE_LINE)


def trips_for_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.trips_for_service(table(spark, data_dir, "trips"), EXAMPLE_ROUTE, EXAMPLE_SERVICE)


def trip_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.trip_schedule(table(spark, data_dir, "stop_times"), EXAMPLE_TRIP)


def trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.trip_points(table(spark, data_dir, "stop_times"), table(spark, data_dir, "stops"), EXAMPLE_TRIP)


def active_services(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = SERVICE_WEEKS
    return schedule.active_services(table(spark, data_dir, "calendar"), table(spark, data_dir, "calendar_dates"), start, end)


def _located_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "stops").where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())


def stops_to_lambert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located GTFS stop in Lambert II extended metres."""
    projected = geo.wgs84_to_lambert(_located_stops(spark, data_dir), "stop_lat", "stop_lon", geo.LAMBERT_II_EXTENDED)
    return projected.select("feed_id", "stop_id", "x", "y")


def stops_to_lambert93(spark: SparkSession, data_dir: str) -> DataFrame:
    projected = geo.wgs84_to_lambert(_located_stops(spark, data_dir), "stop_lat", "stop_lon", geo.LAMBERT_93)
    return projected.select("feed_id", "stop_id", "x", "y")


def lambert93_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lambert-93 metres of the projected GTFS stops back to WGS84 degrees."""
    back = geo.lambert93_to_wgs84(stops_to_lambert93(spark, data_dir), "x", "y")
    return back.select("feed_id", "stop_id", "lat", "lon")


def gtfs_query(stem: str):
    """The job computing the typed gtfs_<stem> table of every feed."""
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return table(spark, data_dir, stem)
    run.__name__ = f"gtfs_{stem}"
    run.__doc__ = f"Typed gtfs_{stem} table of every feed, conformed by header name."
    return run


gtfs_agency = gtfs_query("agency")
gtfs_calendar = gtfs_query("calendar")
gtfs_calendar_dates = gtfs_query("calendar_dates")
gtfs_fare_attributes = gtfs_query("fare_attributes")
gtfs_fare_rules = gtfs_query("fare_rules")
gtfs_feed_info = gtfs_query("feed_info")
gtfs_frequencies = gtfs_query("frequencies")
gtfs_routes = gtfs_query("routes")
gtfs_shapes = gtfs_query("shapes")
gtfs_stop_times = gtfs_query("stop_times")
gtfs_stops = gtfs_query("stops")
gtfs_transfers = gtfs_query("transfers")
gtfs_trips = gtfs_query("trips")
gtfs_stop_extensions = gtfs_query("stop_extensions")

