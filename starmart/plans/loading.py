"""Warehouse loading jobs over a source folder.

Each job validates the source (once per session and folder), then runs one step of the load or
inspects its result: the order-line extract, dense keys, the five dimensions, key resolution,
the two facts, the full refresh with its summary, reconciliation against the source, emptying a
table with its dependents, and the end-to-end refresh that also stores the business reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_together
from starmart.functions.measures import TURNOVER_COLUMNS, turnover_truncate
from starmart.model import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from starmart.operators.keys import assign_surrogate_keys as _assign
from starmart.plans.extract import extract_order_lines as _extract
from starmart.plans.extract import extract_orders
from starmart.plans.ingest import StoredSource, check_source, checked_source, ingest
from starmart.plans.reports import BUSINESS_REPORTS
from starmart.plans.warehouse import (
    check_warehouse as _check_warehouse, full_refresh, load_incremental, loaded_warehouse,
    resolve_order_keys,
    truncate_cascade as _truncate_cascade, valid_frames, warehouse_store,
)
from starmart.session import new_workspace
from starmart.sources.store import TableStore, shuffle_partitions

RECONCILE_TYPE = "decimal(38,2)"


def order_lines(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return _extract(valid_frames(checked_source(spark, source_dir)), *columns)


def extract_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per valid order line with its order, members, product and supplier."""
    return order_lines(spark, source_dir)


def assign_surrogate_keys(spark: SparkSession, source_dir: str, start: int = 0) -> DataFrame:
    """Dense ids after ``start`` for the order lines in (order_id, product_id) order."""
    lines = order_lines(spark, source_dir, "order_id", "product_id")
    return _assign(lines, ["order_id", "product_id"], start=start).select("order_id", "product_id", "id")


def _table(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return loaded_warehouse(spark, source_dir).table(name)

    job.__name__ = name
    job.__doc__ = f"The ``{name}`` table of a full refresh from the source folder."
    return job


dim_time = _table("dim_time")
dim_product = _table("dim_product")
dim_customer = _table("dim_customer")
dim_personnel = _table("dim_personnel")
dim_shipper = _table("dim_shipper")
fact_turnover = _table("fact_turnover")
fact_freight_cost = _table("fact_freight_cost")


def fact_turnover_percent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The turnover fact with the discount applied as a percentage (same rows and keys)."""
    return loaded_warehouse(spark, source_dir, mode="percent").table("fact_turnover")


def resolve_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six surrogate keys of every loaded order line."""
    tables = loaded_warehouse(spark, source_dir).tables()
    valid = valid_frames(checked_source(spark, source_dir))
    lines = valid["src_order_details"].select("order_id", "product_id")
    # The lines lie by order already; only the products move there.
    products = tables["dim_product"].select(F.col("id").alias("product_key"), "order_id", "product_id").repartition(shuffle_partitions(spark), "order_id")
    return lines.join(products, ["order_id", "product_id"]).join(resolve_order_keys(extract_orders(valid), tables), "order_id").select(
        "order_id", "product_id", "product_key", "customer_key", "personnel_key", "shipper_key",
        "order_time_key", "ship_time_key",
    )


def load_full_refresh(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                      mode: str = "truncate") -> DataFrame:
    """Validate the extracts and store the valid source tables below the warehouse, then empty the star schema
    and load it from them; per table its row count and measure total."""
    root = warehouse_dir or new_workspace(spark, "warehouse")
    ingest(checked_source(spark, source_dir), f"{root}/source")
    return full_refresh(StoredSource(spark, f"{root}/source"), warehouse_store(spark, root), mode).summary()


def load_on_top(spark: SparkSession, source_dir: str, stored_as_of: str, skip_loaded: bool = False,
                mode: str = "truncate") -> DataFrame:
    """Incremental load: a warehouse first loaded from the extracts as delivered up to
    ``stored_as_of``, then the whole current source loaded on top of it. Per table its row
    count and measure total after the second load."""
    store = warehouse_store(spark, new_workspace(spark, "warehouse"))
    full_refresh(check_source(spark, source_dir, as_of=stored_as_of), store, mode)
    return load_incremental(checked_source(spark, source_dir), store, mode, skip_loaded).summary()


def check_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrity violations of the loaded star schema (none after a correct load)."""
    return _check_warehouse(loaded_warehouse(spark, source_dir).tables())


def reconcile_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts, units, turnover, orders and freight: valid source against warehouse."""
    lines = order_lines(spark, source_dir, "order_id", "freight_cost", *TURNOVER_COLUMNS)
    t = loaded_warehouse(spark, source_dir).tables()
    dec = RECONCILE_TYPE
    orders = lines.select("order_id", "freight_cost").distinct()
    source = lines.agg(
        F.count(F.lit(1)).cast(dec).alias("lines"),
        F.sum("quantity").cast(dec).alias("units"),
        F.sum(turnover_truncate()).cast(dec).alias("turnover"),
    )
    source_orders = orders.agg(
        F.count(F.lit(1)).cast(dec).alias("orders"), F.sum("freight_cost").cast(dec).alias("freight")
    )
    wh = t["fact_turnover"].agg(
        F.count(F.lit(1)).cast(dec).alias("lines"), F.sum("turnover").cast(dec).alias("turnover")
    )
    wh_units = t["dim_product"].agg(F.sum("quantity").cast(dec).alias("units"))
    wh_freight = t["fact_freight_cost"].agg(
        F.count(F.lit(1)).cast(dec).alias("orders"), F.sum("freight_cost").cast(dec).alias("freight")
    )

    def measure(name: str, src: DataFrame, whs: DataFrame) -> DataFrame:
        return src.select(F.lit(name).alias("measure"), F.col(name).alias("source_value"),
                          F.lit(None).cast(dec).alias("warehouse_value")).unionByName(
            whs.select(F.lit(name).alias("measure"), F.lit(None).cast(dec).alias("source_value"),
                       F.col(name).alias("warehouse_value"))
        )

    parts = [
        measure("lines", source, wh), measure("units", source, wh_units),
        measure("turnover", source, wh), measure("orders", source_orders, wh_freight),
        measure("freight", source_orders, wh_freight),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("measure").agg(
        F.max("source_value").alias("source_value"), F.max("warehouse_value").alias("warehouse_value")
    ).withColumn("matches", F.col("source_value").eqNullSafe(F.col("warehouse_value")))


def truncate_cascade(spark: SparkSession, source_dir: str, table: str = "dim_customer") -> DataFrame:
    """Load a warehouse, empty ``table`` and the tables referencing it; row counts after."""
    store = warehouse_store(spark, new_workspace(spark, "warehouse"))
    full_refresh(checked_source(spark, source_dir), store)
    _truncate_cascade(store, table)
    return _row_counts(store)


def _row_counts(store: TableStore) -> DataFrame:
    parts = [
        store.read(t).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in WAREHOUSE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the turnover facts in two appended batches (lines of even, then odd orders) and
    read the stored table back."""
    facts = loaded_warehouse(spark, source_dir).table("fact_turnover")
    order_of = loaded_warehouse(spark, source_dir).table("dim_product").select(
        F.col("id").alias("_pid"), "order_id"
    )
    tagged = facts.join(order_of, F.col("product_id") == F.col("_pid"))
    store = TableStore(spark, new_workspace(spark, "roundtrip"),
                       {"fact_turnover": WAREHOUSE_SCHEMAS["fact_turnover"]},
                       {"fact_turnover": "time_id"})
    store.truncate(["fact_turnover"])
    store.append("fact_turnover", tagged.where(F.col("order_id") % 2 == 0))
    store.append("fact_turnover", tagged.where(F.col("order_id") % 2 != 0))
    return store.read("fact_turnover")


def report_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, f"{root}/reports", {})


def refresh_stored(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Load the warehouse from the source tables stored below ``root``, deliveries added since the last load
    included, then replace the six stored reports together. Returns the parts of each report. Until
    then readers see the earlier warehouse and reports, and earlier versions stay readable."""
    tables = full_refresh(StoredSource(spark, f"{root}/source"), warehouse_store(spark, f"{root}/warehouse")).tables()
    reports = report_store(spark, root)
    written = run_together({name: (lambda name=name, report=report: [reports.write_part(name, report(tables))])
                            for name, report in BUSINESS_REPORTS.items()})
    reports.publish(written)
    return written


def refresh_and_report(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Ingest and validate the source, fully refresh the warehouse, then compute and store the
    six business reports. Run again on one target, it replaces what is there. A failed ingest or load raises before any report is written."""
    root = target_dir or new_workspace(spark, "refresh")
    ingest(check_source(spark, source_dir), f"{root}/source")
    parts = [
        spark.read.parquet(*paths).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(name).alias("report_name"), "row_count")
        for name, paths in refresh_stored(spark, root).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
