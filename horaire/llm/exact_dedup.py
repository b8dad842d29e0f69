"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch is reduced to one row
per digest, the digests that the index lacks are found by a sort-merge anti-join
that leaves the index unshuffled, and these are appended.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from horaire.llm.staging import new_folder, stage
from horaire.sources.storage import read_table


@dataclass(frozen=True)
class DigestIndex:
    """Digests seen so far, with the id of the document that stays for each."""

    spark: SparkSession
    table: str
    buckets: int

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, fresh: DataFrame) -> None:
        """Add ``digest, keep_id`` rows, one file per bucket."""
        fresh.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)


def open_index(spark: SparkSession, location: str, buckets: int) -> DigestIndex:
    """The index kept at ``location``, empty if nothing is there yet.

    ``buckets`` is fixed when an index is made; later calls must name the same number.
    """
    table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
    quoted = location.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{quoted}'"
    )
    return DigestIndex(spark, table, buckets)


def text_digest(text: str = "text"):
    """Lower-case hex SHA-256 of a text's UTF-8 bytes; null counts as the empty text."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One verdict per row of ``docs(doc_id, text)``, after adding its new texts to ``index``.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the row with
    the largest doc_id stays, unless the index knew the text already: then the indexed
    document stays and the whole batch group goes. ``group_size`` counts the rows of this
    batch. Null texts equal empty ones. Rows that repeat a doc_id share its verdict; a null
    doc_id stays only if its whole group has none. Other columns are ignored.
    """
    prints = stage(docs.select("doc_id", text_digest().alias("digest")), "digests")
    groups = stage(prints.groupBy("digest").agg(F.max("doc_id").alias("batch_id"), F.count("*").alias("group_size")), "groups")
    index.append(groups.join(index.rows(), "digest", "left_anti").withColumnRenamed("batch_id", "keep_id"))
    # A plain table again, so that adaptive execution may split the join of a digest that very many rows share.
    verdicts = stage(groups.join(index.rows(), "digest").select("digest", "keep_id", "group_size"), "verdicts")
    return prints.join(verdicts, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def survivors(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of repeated rows, one."""
    kept = verdicts.filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    own = docs.withColumn("_digest", text_digest())
    met = own.join(kept, own["doc_id"].eqNullSafe(kept["_id"]) & (own["_digest"] == kept["_sha"]), "left_semi")
    first = F.row_number().over(Window.partitionBy("doc_id", "_digest").orderBy(F.lit(0)))
    return met.withColumn("_nth", first).filter("_nth = 1").select(*[f"`{c}`" for c in docs.columns])


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the whole documents table against a new, empty index."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = open_index(spark, new_folder(spark, "digest-index"), buckets)
    return deduplicate(read_table(spark, data_dir, "documents"), index)
