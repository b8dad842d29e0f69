"""Column profiles: rows, nulls and distinct values of every column of many tables in one job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("double", "float")


def _values(name: str, df: DataFrame) -> DataFrame:
    """One row per row and column of a table, the value as text; measures only say whether they are null."""
    def cell(column: str, kind: str):
        value = F.col(f"`{column}`")
        text = F.when(value.isNotNull(), F.lit("")) if kind in MEASURES else value.cast("string")
        return F.struct(F.lit(column).alias("column_name"), text.alias("value"))

    return df.select(F.lit(name).alias("table_name"), F.explode(F.array(*[cell(c, k) for c, k in df.dtypes])).alias("c")).select(
        "table_name", "c.*")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, n_rows, n_null, n_distinct`` for each column of each table.

    Every table is scanned once. Rows are counted per value before the shuffle, so a value that
    fills a column costs one row a task. Distinct values are exact, and NULL for columns of
    measures. A table without rows keeps its columns, with zeros.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame(
        [(t, c, k in MEASURES) for t, df in tables.items() for c, k in df.dtypes], "table_name string, column_name string, _measure boolean")
    cells = reduce(DataFrame.unionByName, [_values(t, df) for t, df in tables.items()])
    per_value = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    counted = per_value.groupBy("table_name", "column_name").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n"))).alias("n_null"),
        F.count("value").alias("n_distinct"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return columns.join(counted, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", zero("n_rows").alias("n_rows"), zero("n_null").alias("n_null"),
        F.when(~F.col("_measure"), zero("n_distinct")).alias("n_distinct"))
