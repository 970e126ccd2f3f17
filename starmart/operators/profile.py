"""Column profiles: row count, nulls and exact distinct values per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``: rows, nulls and the exact number of distinct non-null
    values.

    Values are compared through their text form, which is one-to-one for the column types of
    the extracts. The table is unpivoted to (column, value) pairs and reduced twice: first to
    distinct pairs with their counts (a partial aggregate folds repeated values before the
    shuffle), then to one row per column. A column with few distinct values therefore never
    concentrates its rows in one task.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns
    ])).alias("p")
    none = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string").select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("_n"))
    counted = (
        df.select(pairs).select("p.column_name", "p.value")
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    ).unionByName(none)  # a column of an empty table has its row, too
    return counted.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count("value").cast("long").alias("distinct_values"),
    ).select(F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "distinct_values")
