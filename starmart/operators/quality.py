"""Constraint checks of the source and warehouse models, as data-quality operators.

A relational database rejects a statement that breaks a constraint. Here the checks run over
whole tables in a few set-based passes and report the offending rows instead:

* row rules (required columns, value ranges, date order) are column expressions evaluated in
  one projection, producing arrays of the failed columns;
* key uniqueness is an aggregate by key;
* references are one left join per reference against the parent's key status, which yields
  both "the key is missing" (a foreign-key violation) and "the parent is rejected" (used by
  the rejection cascade) from the same shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import row_key
from starmart.model import DATE_ORDER_RULES, RANGE_RULES, TableSpec


def _failed(pairs: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition is true (empty when none is)."""
    if not pairs:
        return F.array().cast("array<string>")
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]), lambda x: x.isNotNull()
    )


def null_columns(spec: TableSpec) -> Column:
    """Required columns that are null in the row."""
    return _failed([(c, F.col(c).isNull()) for c in spec.required])


def range_breaks(table: str) -> Column:
    """Columns whose value lies outside its allowed range; a null value passes."""
    pairs = []
    for t, column, low, high in RANGE_RULES:
        if t != table:
            continue
        cond = F.lit(False)
        if low is not None:
            cond = cond | (F.col(column) < low)
        if high is not None:
            cond = cond | (F.col(column) > high)
        pairs.append((column, F.coalesce(cond, F.lit(False))))
    return _failed(pairs)


def date_breaks(table: str) -> Column:
    """Date columns that lie strictly before their reference date; nulls pass."""
    pairs = []
    for t, base, others in DATE_ORDER_RULES:
        if t == table:
            pairs += [(o, F.coalesce(F.col(o) < F.col(base), F.lit(False))) for o in others]
    return _failed(pairs)


def primary_key_report(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """Keys delivered more than once: how many rows, and how many of them differ.

    ``versions`` counts distinct rows, so 1 means the repeats are exact copies. Both counts are
    aggregated per key with a map-side partial aggregate, so hot keys stay cheap.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*key)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(table).alias("table_name"), row_key(*key).alias("row_key"),
            F.col("rows").cast("long"), F.col("versions").cast("long"),
        )
    )


def self_reference_breaks(personnel: DataFrame, id_col: str = "personnel_id",
                          parent_col: str = "supervisor_id") -> DataFrame:
    """Rows whose parent is set, is not the row itself, and names no existing row."""
    ids = personnel.select(F.col(id_col).alias("_id")).distinct()
    return (
        personnel.where(F.col(parent_col).isNotNull() & (F.col(parent_col) != F.col(id_col)))
        .join(ids, F.col(parent_col) == F.col("_id"), "left_anti")
        .select(F.col(id_col).alias("personnel_id"), F.col(parent_col).alias("supervisor_id"))
    )
