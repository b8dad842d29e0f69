"""GTFS feeds stored as raw text lines: conform by header name, type, validate.

Feeds arrive as rows ``(feed_id, file_name, line_no, text)``; line 1 of each
file is its header. Each data line is split into CSV fields with a native
regular expression, then every layout column is looked up by its header
position, so column order, missing optional columns and extra columns are
handled per file without reading any file on the driver. The only join pairs
data lines with their file's header. Headers are measured first: as long as they
are small they go to every task and the lines are not shuffled; beyond that, both
sides are shuffled, with the lines of one file dealt over many tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horaire.functions.text import (
    compact_date,
    csv_fields,
    service_time,
    strict_double,
    strict_int,
)

log = logging.getLogger(__name__)

# Column layouts of the known GTFS files, in output order, with their types.
LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "agency": [
        ("agency_id", "string"), ("agency_name", "string"), ("agency_url", "string"),
        ("agency_timezone", "string"), ("agency_lang", "string"), ("agency_phone", "string"),
        ("agency_fare_url", "string"),
    ],
    "calendar": [
        ("service_id", "string"), ("monday", "int"), ("tuesday", "int"), ("wednesday", "int"),
        ("thursday", "int"), ("friday", "int"), ("saturday", "int"), ("sunday", "int"),
        ("start_date", "date"), ("end_date", "date"),
    ],
    "calendar_dates": [("service_id", "string"), ("date", "date"), ("exception_type", "int")],
    "fare_attributes": [
        ("fare_id", "string"), ("price", "double"), ("currency_type", "string"),
        ("payment_method", "int"), ("transfers", "int"), ("transfer_duration", "int"),
    ],
    "fare_rules": [
        ("fare_id", "string"), ("route_id", "string"), ("origin_id", "string"),
        ("destination_id", "string"), ("contains_id", "string"),
    ],
    "feed_info": [
        ("feed_publisher_name", "string"), ("feed_publisher_url", "string"), ("feed_lang", "string"),
        ("feed_start_date", "date"), ("feed_end_date", "date"), ("feed_version", "string"),
    ],
    "frequencies": [
        ("trip_id", "string"), ("start_time", "time"), ("end_time", "time"),
        ("headway_secs", "int"), ("exact_times", "int"),
    ],
    "routes": [
        ("route_id", "string"), ("agency_id", "string"), ("route_short_name", "string"),
        ("route_long_name", "string"), ("route_desc", "string"), ("route_type", "int"),
        ("route_url", "string"), ("route_color", "string"), ("route_text_color", "string"),
    ],
    "shapes": [
        ("shape_id", "string"), ("shape_pt_lat", "double"), ("shape_pt_lon", "double"),
        ("shape_pt_sequence", "bigint"), ("shape_dist_traveled", "double"),
    ],
    "stop_times": [
        ("trip_id", "string"), ("arrival_time", "time"), ("departure_time", "time"),
        ("stop_id", "string"), ("stop_sequence", "int"), ("stop_headsign", "string"),
        ("pickup_type", "int"), ("drop_off_type", "int"), ("shape_dist_traveled", "double"),
    ],
    "stops": [
        ("stop_id", "string"), ("stop_code", "string"), ("stop_name", "string"), ("stop_desc", "string"),
        ("stop_lat", "double"), ("stop_lon", "double"), ("zone_id", "string"), ("stop_url", "string"),
        ("location_type", "int"), ("parent_station", "string"), ("stop_timezone", "string"),
        ("wheelchair_boarding", "int"),
    ],
    "transfers": [
        ("from_stop_id", "string"), ("to_stop_id", "string"), ("transfer_type", "int"),
        ("min_transfer_time", "int"),
    ],
    "trips": [
        ("route_id", "string"), ("service_id", "string"), ("trip_id", "string"),
        ("trip_headsign", "string"), ("trip_short_name", "string"), ("direction_id", "int"),
        ("block_id", "string"), ("shape_id", "string"), ("wheelchair_accessible", "int"),
    ],
    "stop_extensions": [("stop_id", "string"), ("ZDEr_ID_REF_A", "string")],
}

STEMS = tuple(LAYOUTS)
KNOWN_FILES = tuple(f"{s}.txt" for s in STEMS)

#: Bytes of header lines up to which they are broadcast.
HEADER_BROADCAST_BYTES = 16 * 1024 * 1024
#: Shares that the lines of one file are dealt into where headers are too large for that.
FILE_SHARES = 256


def file_name(stem: str) -> str:
    return f"{stem}.txt"


def typed_value(value: Column, kind: str) -> Column:
    """Parse conformed text into the layout type; bad values become NULL."""
    if kind == "int":
        return strict_int(value, "int")
    if kind == "bigint":
        return strict_int(value, "bigint")
    if kind == "double":
        return strict_double(value)
    if kind == "date":
        return compact_date(value)
    if kind == "time":
        return service_time(value)
    return value


def warn_unknown_files(feed_files: DataFrame) -> list[tuple[str, str]]:
    """Log a warning for each feed file whose layout is unknown; such files are skipped."""
    unknown = (
        feed_files.where(~F.col("file_name").isin(*KNOWN_FILES) & (F.col("line_no") == 1))
        .select("feed_id", "file_name")
        .distinct()
        .collect()
    )
    for r in unknown:
        log.warning("skipping unknown feed file %s in feed %s", r.file_name, r.feed_id)
    return [(r.feed_id, r.file_name) for r in unknown]


def _with_header(lines: DataFrame, broadcast_bytes: int = HEADER_BROADCAST_BYTES) -> DataFrame:
    """Data lines (line_no > 1) with their fields and their file's header names."""
    first = lines.where(F.col("line_no") == 1)
    headers = first.select(
        "feed_id", "file_name",
        csv_fields(F.regexp_replace("text", "^\ufeff", "")).alias("_header"),
    )
    data = lines.where(F.col("line_no") > 1).select(
        "feed_id", "file_name", "line_no", csv_fields("text").alias("_fields")
    )
    size = first.agg(F.sum(F.octet_length(F.concat_ws(",", "feed_id", "file_name", "text")))).first()[0] or 0
    if size <= broadcast_bytes:
        return data.join(F.broadcast(headers), ["feed_id", "file_name"], "left")
    dealt = data.withColumn("_share", F.pmod("line_no", F.lit(FILE_SHARES)).cast("int"))
    copies = headers.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(FILE_SHARES - 1))))
    return dealt.join(copies, ["feed_id", "file_name", "_share"], "left").drop("_share")


def _field(name: str) -> Column:
    """The value under header ``name``: NULL when the column is absent or the field empty."""
    pos = F.array_position(F.col("_header"), F.lit(name))
    return F.nullif(F.when(pos > 0, F.get(F.col("_fields"), (pos - 1).cast("int"))), F.lit(""))


def split_known_files(feed_files: DataFrame) -> DataFrame:
    """Data lines of every known file with their fields and header names (one pass over all files)."""
    return _with_header(feed_files.where(F.col("file_name").isin(*KNOWN_FILES)))


def conformed_from_split(split: DataFrame, stem: str, keep_line_no: bool = False) -> DataFrame:
    """One file of every feed, from :func:`split_known_files`, conformed to its layout as text."""
    cols = [_field(name).alias(name) for name, _ in LAYOUTS[stem]]
    extra = ["line_no"] if keep_line_no else []
    return split.where(F.col("file_name") == file_name(stem)).select("feed_id", *extra, *cols)


def conformed(feed_files: DataFrame, stem: str, keep_line_no: bool = False) -> DataFrame:
    """One file of every feed conformed to its layout as text: feed_id then layout columns."""
    lines = feed_files.where(F.col("file_name") == file_name(stem))
    cols = [_field(name).alias(name) for name, _ in LAYOUTS[stem]]
    extra = ["line_no"] if keep_line_no else []
    return _with_header(lines).select("feed_id", *extra, *cols)


def typed(conformed_df: DataFrame, stem: str) -> DataFrame:
    """Apply the layout's types to a conformed table."""
    cols = [typed_value(F.col(name), kind).alias(name) for name, kind in LAYOUTS[stem]]
    keep = [c for c in conformed_df.columns if c not in {n for n, _ in LAYOUTS[stem]}]
    return conformed_df.select(*keep, *cols)


def gtfs_table(feed_files: DataFrame, stem: str) -> DataFrame:
    """The typed ``gtfs_<stem>`` table of every feed."""
    return typed(conformed(feed_files, stem), stem)


def _layout_map() -> Column:
    """file name -> array of (column_name, type) of its layout, as a literal map."""
    entries = []
    for stem, cols in LAYOUTS.items():
        entries.append(F.lit(file_name(stem)))
        entries.append(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(k).alias("kind")) for n, k in cols]))
    return F.create_map(*entries)


def conformed_long(feed_files: DataFrame) -> DataFrame:
    """Every known file of every feed, one row per data line and layout column.

    Columns feed_id, file_name, line_no, column_name, kind, value. All files
    are handled in one pass: the layout comes from a literal map keyed by file
    name, so no per-file scan or union is needed.
    """
    lines = feed_files.where(F.col("file_name").isin(*KNOWN_FILES))
    df = _with_header(lines).withColumn("_col", F.explode(F.element_at(_layout_map(), F.col("file_name"))))
    pos = F.array_position(F.col("_header"), F.col("_col.name"))
    value = F.nullif(F.when(pos > 0, F.get(F.col("_fields"), (pos - 1).cast("int"))), F.lit(""))
    return df.select(
        "feed_id", "file_name", "line_no",
        F.col("_col.name").alias("column_name"),
        F.col("_col.kind").alias("kind"),
        value.alias("value"),
    )


def conform_feed_files(feed_files: DataFrame) -> DataFrame:
    warn_unknown_files(feed_files)
    return conformed_long(feed_files).select("feed_id", "file_name", "line_no", "column_name", "value")


def type_errors(feed_files: DataFrame) -> DataFrame:
    """Count, per feed, file and typed column, the non-empty values that fail their type."""
    long = conformed_long(feed_files).where((F.col("kind") != "string") & F.col("value").isNotNull())
    parsed_null = F.when(F.col("kind") == "int", strict_int(F.col("value"), "int").isNull()) \
        .when(F.col("kind") == "bigint", strict_int(F.col("value"), "bigint").isNull()) \
        .when(F.col("kind") == "double", strict_double(F.col("value")).isNull()) \
        .when(F.col("kind") == "date", compact_date(F.col("value")).isNull()) \
        .when(F.col("kind") == "time", service_time(F.col("value")).isNull())
    return (
        long.where(parsed_null)
        .groupBy("feed_id", "file_name", "column_name")
        .agg(F.count(F.lit(1)).alias("n_invalid"))
    )


def data_line_counts(feed_files: DataFrame) -> DataFrame:
    """Data lines per feed and known file, as (feed_id, table_name, n_rows)."""
    return (
        feed_files.where(F.col("file_name").isin(*KNOWN_FILES))
        .groupBy("feed_id", "file_name")
        .agg(F.count_if(F.col("line_no") > 1).alias("n_rows"))
        .select(
            "feed_id",
            F.concat(F.lit("gtfs_"), F.regexp_replace("file_name", r"\.txt$", "")).alias("table_name"),
            "n_rows",
        )
    )


def stems_present(feed_files: DataFrame) -> list[str]:
    """Known stems with at least one file in the feeds (a handful of names)."""
    names = {r.file_name for r in feed_files.where(F.col("line_no") == 1).select("file_name").distinct().collect()}
    return [s for s in STEMS if file_name(s) in names]


def stop_sequence_anomalies(stop_times: DataFrame) -> DataFrame:
    """Trips whose calls repeat a sequence number, lack a time, or go back in time.

    Two grouped passes keyed by trip: per-trip counts, and per-trip distinct
    (sequence, time) pairs scanned in order with a window to count decreases.
    """
    from pyspark.sql import Window

    counts = stop_times.groupBy("feed_id", "trip_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        (F.count("stop_sequence") - F.count_distinct("stop_sequence")).alias("n_repeated_sequence"),
        F.count_if(F.col("arrival_time").isNull()).alias("n_null_times"),
    )
    pairs = (
        stop_times.where(F.col("stop_sequence").isNotNull() & F.col("arrival_time").isNotNull())
        .select("feed_id", "trip_id", "stop_sequence", "arrival_time")
        .distinct()
    )
    w = Window.partitionBy("feed_id", "trip_id").orderBy("stop_sequence", "arrival_time")
    decreases = (
        pairs.withColumn("_prev", F.lag("arrival_time").over(w))
        .groupBy("feed_id", "trip_id")
        .agg(F.count_if(F.col("arrival_time") < F.col("_prev")).alias("n_time_decreases"))
    )
    # Calls without a trip_id are a group, too.
    same = counts["feed_id"].eqNullSafe(decreases["feed_id"]) & counts["trip_id"].eqNullSafe(decreases["trip_id"])
    out = counts.join(decreases, same, "left").select(*[counts[c] for c in counts.columns], F.coalesce("n_time_decreases", F.lit(0)).alias("n_time_decreases"))
    return out.where(
        (F.col("n_repeated_sequence") > 0) | (F.col("n_null_times") > 0) | (F.col("n_time_decreases") > 0)
    ).select("feed_id", "trip_id", "n_calls", "n_repeated_sequence", "n_null_times", "n_time_decreases")
