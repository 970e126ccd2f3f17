"""Sums with subtotals: CUBE, ROLLUP and grouping sets.

Spark expands every input row once per grouping set before aggregating. The input is therefore
summed to its finest grain first (a partial aggregate on the map side, then one shuffle), and
only the much smaller result is expanded and re-aggregated.

SQL returns one all-null total row for a cube or rollup over no rows; Spark returns none. So one row without
values is added to the summed rows, and the groups that hold nothing else are dropped, except for the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.model import MONEY_SUM


def subtotals(
    df: DataFrame,
    groups: list[str],
    measure: str,
    alias: str,
    kind: str = "cube",
    result_type: T.DataType = MONEY_SUM,
) -> DataFrame:
    """Sum ``measure`` over every grouping set of ``groups`` (``cube``) or over its prefixes
    (``rollup``). Columns not grouped in a row are null; the all-null row is the grand total."""
    fine = df.groupBy(*groups).agg(F.sum(measure).alias("_part")).withColumn("_rows", F.lit(1))
    blank = df.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fine.schema.fields[:-1]], F.lit(0).alias("_rows"))
    padded = fine.unionByName(blank)
    grouped = {"cube": padded.cube, "rollup": padded.rollup}[kind](*groups)
    out = grouped.agg(F.sum("_part").cast(result_type).alias(alias), F.sum("_rows").alias("_n"), F.grouping_id().alias("_set"))
    return out.where((F.col("_n") > 0) | (F.col("_set") == 2 ** len(groups) - 1)).select(*groups, alias)
