"""From raw documents to token ids: the steps that prepare a training corpus, in order.

Every step takes ``(spark, docs, data_dir)`` and works on all that the step before has kept. All
but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaire.llm import exact_dedup, jaccard, language, mixing, pieces
from horaire.llm.staging import new_folder, stage
from horaire.sources.storage import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go."""
    found = language.identify(docs, language.fit_language_model(docs))
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = exact_dedup.open_index(spark, new_folder(spark, "digest-index"), buckets)
    return exact_dedup.survivors(docs, exact_dedup.deduplicate(docs, index))


def distinct_groups(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    groups = jaccard.near_duplicates(docs)
    # Written first: Spark then knows the size of these ids, and shuffles whole texts only if they are many.
    gone = stage(groups.filter("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources at their target weights: documents are left out or repeated."""
    copies = mixing.mix(docs).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    drawn = docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"])).select(*[docs[c] for c in docs.columns], "_copies")
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return pieces.encode_texts(docs, pieces.read_model()).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_groups),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the documents table; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
