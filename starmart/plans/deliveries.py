"""Add new orders and order lines to the stored source tables.

The stored tables are those that ``ingest`` publishes. Every key of a delivery is checked against
them; accepted rows become further parts of their tables, refused ones go to the quarantine with
their reasons, and both are published in one step. What was stored before stays as it is.

Lines are reduced to one row per key before they meet orders and products, and nothing is grouped
after those joins, so Spark can split the lines of an order that takes a large share of a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import row_key
from starmart.model import SOURCE
from starmart.operators.quality import date_breaks, range_breaks
from starmart.plans.ingest import checked_source, ingest, source_store
from starmart.session import new_workspace
from starmart.sources.store import TableStore

RULES = ("date_order", "foreign_key", "not_null", "primary_key", "range")
#: Delivered tables and the stored tables that they add to.
DELIVERED = {"src_new_order": "src_order", "src_new_order_details": "src_order_details"}


def _with_own_rules(rows: DataFrame, table: str) -> DataFrame:
    """Adds a flag for each rule that a row can break by its own values."""
    blank = F.lit(False)
    for column in SOURCE[table].required:
        if column in rows.columns:
            blank = blank | F.col(column).isNull()
    return rows.select(
        "*", blank.alias("not_null"), (F.size(range_breaks(table)) > 0).alias("range"),
        (F.size(date_breaks(table)) > 0).alias("date_order"),
    )


def _with_missing(rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Adds or extends ``foreign_key``: a column of ``parents`` names a key that its parent lacks."""
    missing = F.col("foreign_key") if "foreign_key" in rows.columns else F.lit(False)
    for column, keys in parents.items():
        rows = rows.join(keys.toDF(f"_{column}"), F.col(column) == F.col(f"_{column}"), "left")
        missing = missing | (F.col(column).isNotNull() & F.col(f"_{column}").isNull())
    return rows.withColumn("foreign_key", missing)


def _per_key(rows: DataFrame, key: tuple[str, ...], stored: DataFrame) -> DataFrame:
    """One row per key with the rules that any of its rows breaks; ``primary_key`` if its rows
    differ or the key is stored already."""
    flags = [F.bool_or(rule).alias(rule) for rule in RULES if rule in rows.columns]
    keys = rows.groupBy(*key).agg((F.count(F.lit(1)) > 1).alias("_differ"), *flags)
    held = stored.select(*key, F.lit(True).alias("_held"))
    return keys.join(held, list(key), "left").withColumn("primary_key", F.col("_differ") | F.col("_held").isNotNull())


def _verdicts(keys: DataFrame, key: tuple[str, ...], table: str) -> DataFrame:
    reasons = F.array_compact(F.array(*[F.when(F.col(rule), F.lit(rule)) for rule in RULES]))
    return keys.select(
        F.lit(table).alias("table_name"), row_key(*key).alias("row_key"),
        (F.size(reasons) == 0).alias("accepted"), reasons.alias("reasons"), *key,
    )


def take_in(store: TableStore, new_orders: DataFrame, new_lines: DataFrame) -> dict[str, DataFrame]:
    """Add a delivery to the stored source tables. Returns, for orders and for lines, whether each
    delivered key was accepted and the rules it breaks.

    A delivery that was taken in before is refused as a whole, because its keys are stored."""
    spark, parts = store.spark, store.parts()
    held = {table: spark.read.parquet(*parts[table]) for table in SOURCE}
    delivered = {
        name: rows.select(*[c for c in SOURCE[table].columns if c != "ingested_at"]).distinct()
        for (name, table), rows in zip(DELIVERED.items(), (new_orders, new_lines), strict=True)
    }

    def written(name: str, keys: DataFrame) -> DataFrame:
        return spark.read.parquet(store.write_part("_verdicts", _verdicts(keys, SOURCE[DELIVERED[name]].key, name)))

    def keys_of(column: str, table: str) -> DataFrame:
        parent = next(fk for fk in SOURCE[table].foreign_keys if fk.column == column)
        return held[parent.parent].select(parent.parent_key)

    orders = _with_missing(
        _with_own_rules(delivered["src_new_order"], "src_order"),
        {fk.column: keys_of(fk.column, "src_order") for fk in SOURCE["src_order"].foreign_keys},
    )
    verdicts = {"src_new_order": written("src_new_order", _per_key(orders, SOURCE["src_order"].key, held["src_order"]))}
    added = verdicts["src_new_order"].where("accepted").select("order_id")
    lines = _per_key(
        _with_own_rules(delivered["src_new_order_details"], "src_order_details"),
        SOURCE["src_order_details"].key, held["src_order_details"],
    )
    known = {"order_id": held["src_order"].select("order_id").unionByName(added), "product_id": keys_of("product_id", "src_order_details")}
    verdicts["src_new_order_details"] = written("src_new_order_details", _with_missing(lines, known))

    appends: dict[str, list[str]] = {"_quarantine": []}
    for name, table in DELIVERED.items():
        key, rows = list(SOURCE[table].key), delivered[name]
        accepted = verdicts[name].where("accepted").select(*key)
        appends[table] = [store.write_part(table, rows.join(accepted, key, "left_semi"))]
        refused = rows.join(verdicts[name].where("NOT accepted"), key).select(
            "table_name", "row_key", "reasons", F.to_json(F.struct(*rows.columns)).alias("row"))
        appends["_quarantine"].append(store.write_part("_quarantine", refused))
    store.publish({}, appends=appends)
    return verdicts


def take_in_delivery(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Add a folder's new orders and lines to the source tables stored in ``target_dir``: per
    delivered key, whether it was accepted and the rules it breaks. An empty target is first
    filled from the folder's extracts."""
    root = target_dir or new_workspace(spark, "source")
    store = source_store(spark, root)
    if not store.parts():
        ingest(checked_source(spark, source_dir), root)
    new = [spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in DELIVERED]
    verdicts = take_in(store, *new)
    columns = ["table_name", "row_key", "accepted", "reasons"]
    return verdicts["src_new_order"].select(*columns).unionByName(verdicts["src_new_order_details"].select(*columns))
