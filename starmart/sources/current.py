"""Current rows of versioned extracts.

Customers and orders are re-delivered whole: per key the newest delivery wins, and rows equal
in key and delivery time are exact copies. Order lines may be corrected, copied, or delivered
twice in one extract with different values; their current rows are all distinct rows with the
newest delivery time, and a key whose newest rows differ is a conflict.

Rows are dealt out by their key before anything is compared, and only once: the selection, and a later join on
that key, work where the rows then lie. Nearly every key has one row or a few, so reducing rows before that
would sort whole extracts for nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.model import SOURCE, TableSpec


def latest_per_key(df: DataFrame, key: tuple[str, ...] | list[str], ts: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``ts``.

    Ties on ``ts`` are broken by the remaining columns (greatest wins), so the choice never
    depends on row order; for extracts whose equal-time rows are copies there is no tie at all.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and c != ts]
    newest = F.max(F.struct(F.col(ts).alias("_ts"), *[F.col(c) for c in rest])).alias("_row")
    return (
        df.repartition(*key)
        .groupBy(*key)
        .agg(newest)
        .select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest], F.col("_row._ts").alias(ts))
        .select(*df.columns)
    )


def newest_line_versions(lines: DataFrame, key=("order_id", "product_id"), ts: str = "ingested_at"):
    """Split the newest distinct rows of each line key into settled rows and conflicts.

    Returns ``(current, conflicts)``. ``current`` holds every distinct row with its key's newest
    delivery time and a boolean ``conflict`` column that is true when that key has more than one
    such row. ``conflicts`` lists the conflicting keys with their newest time and row count.

    Rows are dealt out by the first key column alone, so that the lines of an order also meet the order there;
    an order has no more lines than there are products.
    """
    key = list(key)
    newest_first = Window.partitionBy(*key).orderBy(F.desc(ts))
    same_time = newest_first.rangeBetween(Window.currentRow, Window.currentRow)
    current = (
        lines.repartition(key[0]).distinct()
        .withColumn("_age", F.rank().over(newest_first))
        .withColumn("conflict", F.count(F.lit(1)).over(same_time) > 1)
        .where("_age = 1")
        .select(*lines.columns, "conflict")
    )
    conflicts = current.where("conflict").groupBy(*key, ts).agg(F.count(F.lit(1)).alias("versions"))
    return current, conflicts


def current_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The current rows of one extract, with a ``conflict`` flag.

    Versioned tables keep the newest delivery per key (all newest distinct rows for order
    lines); the fixed extracts are current as delivered. ``conflict`` marks keys with more
    than one different current row.
    """
    if spec.name == "src_order_details":
        current, _ = newest_line_versions(df, spec.key)
        return current
    if spec.versioned:
        return latest_per_key(df, spec.key).withColumn("conflict", F.lit(False))
    distinct = df.distinct()
    versions = distinct.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct.join(versions, list(spec.key))
        .withColumn("conflict", F.col("_n") > 1)
        .select(*df.columns, "conflict")
    )


def upsert_current_rows(orders: DataFrame) -> DataFrame:
    """One row per order: its newest delivery; copies collapse, nothing else is checked."""
    return latest_per_key(orders, SOURCE["src_order"].key)


def current_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settled current line per key, and the keys whose newest deliveries disagree."""
    current, conflicts = newest_line_versions(lines, SOURCE["src_order_details"].key)
    settled = current.where(~F.col("conflict")).drop("conflict")
    return settled, conflicts
