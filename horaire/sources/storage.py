"""Sources and sinks: input tables, catalog tables, CSV reports and Parquet staging.

Locations come from the session: published tables go to the catalog's warehouse
(``spark.sql.warehouse.dir``), streaming progress and lineage cuts go under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread_input(df: DataFrame) -> DataFrame:
    """Deal raw input over as many partitions as the session's ``horaire.input.partitions`` says.

    Unset, the input stays as it was scanned, without a shuffle. Set it where files come in
    so few splits, such as one row group, that most cores would have nothing to parse.
    """
    wanted = df.sparkSession.conf.get("horaire.input.partitions", None)
    return df.repartition(int(wanted)) if wanted else df


def read_poll_log(spark: SparkSession, path: str) -> DataFrame:
    """Headerless poll logs as whole text lines (never split at commas), one row per line.

    ``path`` is a file or a folder of them. Gives the poll-table columns with ``poll_id``,
    ``route_code`` and ``received_at`` NULL.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.lit(None).cast("bigint").alias("poll_id"),
        F.lit(None).cast("string").alias("route_code"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("text"),
    )


def read_delimited(spark: SparkSession, path: str, columns: dict[str, str], sep: str = ";") -> DataFrame:
    """Columns of a headed delimited file, found by their header names and cast to the given types.

    Columns may stand in any order among others, but files read together share one. An empty field, quoted or
    not, is NULL, and so is a value that its type can't hold.
    """
    raw = spark.read.csv(path, header=True, sep=sep, quote='"', escape='"')
    found = {name.strip().removeprefix("\ufeff"): name for name in raw.columns}
    if missing := [c for c in columns if c not in found]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return raw.select(*[F.nullif(F.col(f"`{found[c]}`"), F.lit("")).try_cast(kind).alias(c) for c, kind in columns.items()])


def read_feed_folders(spark: SparkSession, path: str) -> DataFrame:
    """The lines of feeds that lie in ``<path>/<feed_id>/<file>``, in the form of the feed_files table.

    Files are read in splits by many tasks. A split's lines come in order, so their numbers follow
    from the number of lines in the file's earlier splits; line 1 is the header. The numbered lines
    are kept in the shared checkpoint folder, because they are read several times.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path.rstrip("/"), lineSep="\n").select(
        F.split("_metadata.file_path", "/").alias("_path"), F.col("_metadata.file_block_start").alias("_from"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("text"),
    )
    name = lambda back: F.try_url_decode(F.replace(F.element_at("_path", -back), F.lit("+"), F.lit("%2B")))
    staged = stage_parquet(
        lines.select(name(2).alias("feed_id"), name(1).alias("file_name"), "_from", "_at", "text"), fresh_checkpoint_path(spark, "feed-lines"))
    splits = staged.groupBy("feed_id", "file_name", "_from").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("feed_id", "file_name").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("feed_id", "file_name", "_from", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return staged.join(starts, ["feed_id", "file_name", "_from"]).select(
        "feed_id", "file_name", (F.col("_at") + F.col("_shift")).cast("int").alias("line_no"), "text")


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location under the warehouse for reports and exports."""
    return "/".join([warehouse_dir(spark), *parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; it must be configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def fresh_checkpoint_path(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def publish_table(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Overwrite a catalog table with ``df`` and return the published table."""
    spark = df.sparkSession
    full = f"{database}.{name}" if database else name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return save_table(df, full)


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the catalog table ``name`` with ``df`` and return it.

    The table's usual folder may hold files that this catalog knows nothing of, such as those of an
    earlier session. They stay as they are, and the table gets a folder of its own.
    """
    spark, writer = df.sparkSession, df.write.mode("overwrite").format("parquet")
    try:
        writer.saveAsTable(name, partitionBy=partition_by)
    except SparkRuntimeException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        writer.option("path", output_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")).saveAsTable(name, partitionBy=partition_by)
    return spark.table(name)


def write_report(df: DataFrame, path: str, order_by: list[str]) -> str:
    """One sorted, headed CSV part, overwriting ``path``.

    The report is a final, small summary (one row per key of the grid); the one task
    that writes it also sorts it.
    """
    df.repartition(1).sortWithinPartitions(*order_by).write.mode("overwrite").option("header", True).csv(path)
    return path


def write_reports(lines: DataFrame, path: str, by: list[str], order_by: str) -> str:
    """Many reports in one job, overwriting ``path``: the text ``value`` of ``lines``, one folder for each ``by``.

    A report is a small summary that one task writes; different tasks write different reports.
    """
    dealt = lines.repartition(*by).sortWithinPartitions(*by, F.col(order_by).asc_nulls_first())
    dealt.select(*by, "value").write.mode("overwrite").partitionBy(*by).text(path)
    return path


def write_csv_folder(df: DataFrame, path: str) -> None:
    """A table as headed, quoted CSV parts in the folder ``path``, overwriting it; NULL is an empty field."""
    df.write.mode("overwrite").csv(
        path, header=True, quote='"', escape='"', nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet copy of ``df`` and read it back (cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
