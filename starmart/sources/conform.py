"""Bring a delivery to the declared layout: fill declared defaults, cast text to types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.model import TableSpec


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add each defaulted column the delivery omits, filled with its default.

    Only absent columns are filled: a column that is delivered keeps its values, nulls
    included (an explicit null is a not-null violation, not a request for the default).
    Columns come out in declared order.
    """
    for column, value in spec.defaults.items():
        if column not in df.columns:
            df = df.withColumn(column, F.lit(value).cast(spec.type_of(column)))
    return df.select(*[c for c in spec.columns if c in df.columns])


def conform_types(text: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Cast a delivery of text columns to the declared types.

    Returns ``(typed, errors)``: the typed rows (a value that cannot be cast becomes null) and
    one error row per value that could not be cast without loss, with the row's key (cast),
    the column name and the raw text. A null is never an error.
    """
    def fits(name: str) -> F.Column:
        """Whether the text says no more than its typed value: a date has no time of day, a whole
        number no fraction."""
        kind, value = spec.type_of(name), F.col(name).try_cast(spec.type_of(name))
        if isinstance(kind, T.DateType):
            return value.isNotNull() & F.trim(name).rlike(r"^\d+(-\d+){0,2}$")
        if isinstance(kind, T.IntegralType):
            return value.isNotNull() & F.coalesce(F.col(name).try_cast("decimal(38,10)") == value, F.lit(False))
        return value.isNotNull()

    typed = text.select(*[F.col(c).try_cast(spec.type_of(c)).alias(c) for c in spec.columns])
    key = spec.key[0]
    bad = F.filter(
        F.array(*[
            F.when(F.col(c).isNotNull() & ~fits(c),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
            for c in spec.columns
        ]),
        lambda x: x.isNotNull(),
    )
    errors = text.select(
        F.col(key).try_cast(spec.type_of(key)).alias(key), F.explode(bad).alias("e")
    ).select(key, "e.column_name", "e.raw_value")
    return typed, errors
