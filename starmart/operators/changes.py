"""Change capture over re-delivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_versions(df: DataFrame, key: str, ts: str = "ingested_at") -> DataFrame:
    """Keys delivered in at least two distinct versions, with the columns that differ.

    Exact copies count once. A column is changed for a key when its values among the key's
    versions are not all equal, null counting as a value of its own. Each column needs only
    its minimum, maximum and non-null count per key, so one aggregate with a map-side partial
    step answers all columns at once, however many versions a key has.
    """
    cols = [c for c in df.columns if c not in (key, ts)]
    versions = df.distinct()
    aggs = [
        F.count(F.lit(1)).alias("_versions"),
        F.min(ts).alias("first_ingested_at"),
        F.max(ts).alias("last_ingested_at"),
    ]
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}"), F.count(c).alias(f"_nn{i}")]
    per_key = versions.groupBy(key).agg(*aggs).where(F.col("_versions") > 1)
    changed = []
    for i, c in enumerate(cols):
        mixed_nulls = (F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("_versions"))
        differs = F.col(f"_min{i}") != F.col(f"_max{i}")
        changed.append(F.when(mixed_nulls | F.coalesce(differs, F.lit(False)), F.lit(c)))
    names = F.array_sort(F.filter(F.array(*changed), lambda x: x.isNotNull()))
    return per_key.select(
        key, F.col("_versions").cast("long").alias("versions"), "first_ingested_at",
        "last_ingested_at", names.alias("changed_columns"),
    )
