"""Content-addressed archive of web records in the WARC format.

Payload bytes are stored once, under their SHA-256. The header block of every record is
kept as it was written, next to that address. Joining the two gives the records back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from horaire.llm.staging import new_folder, stage
from horaire.sources.storage import read_table

#: Payloads from this size on are recorded once; later records of the same bytes revisit it.
REVISIT_BYTES = 1000
CRLF = "\r\n"


@dataclass(frozen=True)
class Archive:
    """``records(address, header)`` and ``payloads(address, payload)`` under one folder."""

    spark: SparkSession
    path: str

    def records(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/records")

    def payloads(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/payloads")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> Archive:
    """Archive ``pages(page_id, url, html)``, one record per row, in the new folder ``path``.

    A null html is an empty payload. Of records with equal payloads of at least
    ``REVISIT_BYTES``, that with the largest page_id is the response and the others revisit
    it; smaller ones are all responses. Rows that repeat a page_id give a record each. Line
    ends in a URL are percent-encoded, a null URL or page_id leaves its field empty. Other
    columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    keyed = stage(own.select(
        "page_id", "url", F.sha2("payload", 256).alias("address"), F.sha1("payload").alias("digest"),
        F.octet_length("payload").alias("bytes"),
    ), "keyed")
    holders = stage(keyed.groupBy("address").agg(F.max("page_id").alias("holder")), "holders")

    revisit = (F.col("bytes") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("holder"))
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("holder")))),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    ]
    header = F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF))
    keyed.join(holders, "address").select("address", header.alias("header")).write.parquet(f"{path}/records")

    # By page as well as by address: the copies of one payload stay spread until one of them is left.
    page = F.coalesce("page_id", F.lit(-1))
    addressed = own.select("payload", page.alias("page"), F.sha2("payload", 256).alias("address"))
    held = addressed.join(holders.select(F.coalesce("holder", F.lit(-1)).alias("page"), "address"), ["page", "address"], "left_semi")
    nth = F.row_number().over(Window.partitionBy("page", "address").orderBy(F.lit(0)))
    held.withColumn("nth", nth).filter("nth = 1").select("address", "payload").write.parquet(f"{path}/payloads")
    return Archive(pages.sparkSession, path)


def header_field(name: str) -> Column:
    """The value of a named field in ``header``; null if the record has none."""
    found = F.regexp_extract("header", f"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(F.col("header").contains(f"{CRLF}{name}: "), found)


def _page_of(field: str) -> Column:
    return F.regexp_extract(F.coalesce(header_field(field), F.lit("")), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")


def restore_records(archive: Archive) -> DataFrame:
    """Whole records as bytes, ``address, header, record``: revisits carry no payload, as in a WARC file."""
    empty = F.encode(F.lit(""), "UTF-8")
    end = F.encode(F.lit(CRLF + CRLF), "UTF-8")
    body = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(empty)
    return archive.records().join(archive.payloads(), "address").select(
        "address", "header", F.concat(F.encode("header", "UTF-8"), body, end).alias("record"))


def read_archive(archive: Archive) -> DataFrame:
    """Records read back: ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``.

    Size and digest are taken anew from the stored bytes. Bytes that no longer match their
    address stop the job.
    """
    intact = F.when(F.sha2("payload", 256) == F.col("address"), F.sha1("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))))
    stored = archive.payloads().select("address", F.octet_length("payload").cast("long").alias("payload_bytes"), intact.alias("payload_digest"))
    return archive.records().join(stored, "address").select(
        _page_of("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        header_field("WARC-Type").alias("record_type"), _page_of("WARC-Refers-To").alias("refers_to"),
        header_field("WARC-Target-URI").alias("url"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read the archive back."""
    return read_archive(write_archive(read_table(spark, data_dir, "pages"), new_folder(spark, "archive")))
