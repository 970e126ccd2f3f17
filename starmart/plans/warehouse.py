"""Load the sales star schema from the valid source: five dimensions and two facts.

The valid orders and lines are stored in buckets of the order. The full refresh numbers the lines there, in
``(order_id, product_id)`` order, with their own columns only. The line-grain product dimension and the turnover fact
both start from those numbered lines, so the two largest tables share their ids without a join, and each moves its lines
once, to where it is stored. What belongs to an order is worked out once per order, not once per line: the other dimensions
hold the members that those orders refer to, and the surrogate keys are looked up for orders, with one equi-join per
dimension role. No join carries a broadcast hint: Spark
broadcasts a dimension only when its measured size is below the threshold (employees, shippers and
months always are) and joins the others by shuffle.

Every table is written as an invisible part first, integrity is checked on the written parts,
and only then are all seven published together (see ``sources.store``). The incremental load
stages all new members and facts the same way and publishes them as appended parts; only the new rows
are checked then. The number of rows and the last id of each table are taken while it is written.

The turnover fact and the product dimension have a row for each order line. Both are stored in buckets of
the product key, so that reports join them without a shuffle; within them the fact lies by month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_together
from starmart.functions.measures import turnover
from starmart.model import (
    DIMENSIONS, FACT_MEASURES, MONEY, MONEY_SUM, SOURCE_ORDER, WAREHOUSE_FOREIGN_KEYS,
    WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES, dependents,
)
from starmart.operators.keys import assign_surrogate_keys, max_id, merge_dimension
from starmart.plans.extract import OWN_COLUMNS, extract_members, extract_order_lines, extract_orders, with_products
from starmart.plans.ingest import CheckedSource, StoredSource, checked_source, source_state
from starmart.session import new_workspace
from starmart.sources.store import TableStore, write_buckets

FACT_PARTITIONING = {"fact_turnover": "time_id", "fact_freight_cost": "time_id"}
BUCKETING = {"dim_product": "id", "fact_turnover": "product_id"}


class IntegrityError(RuntimeError):
    """The written warehouse breaks a key or reference rule; nothing was published."""


def warehouse_store(spark: SparkSession, root: str) -> TableStore:
    measures = {name: {"rows": F.count(F.lit(1)), "last_id": F.max("id")} for name in WAREHOUSE_TABLES}
    return TableStore(spark, root, WAREHOUSE_SCHEMAS, FACT_PARTITIONING, bucketing=BUCKETING, measures=measures)


def valid_frames(source: CheckedSource | StoredSource) -> dict[str, DataFrame]:
    return {t: source.valid(t) for t in SOURCE_ORDER}


# ---------------------------------------------------------------------------------------------
# Members
# ---------------------------------------------------------------------------------------------

def product_members(lines: DataFrame, *extra: str) -> DataFrame:
    """Product dimension attributes at line grain (supplier and category flattened in)."""
    return lines.select(
        *extra, "product_id", F.col("product").alias("name"), "order_id", "supplier_id",
        F.col("supplier_name").alias("supplier"), F.col("supplier_city").alias("city"),
        F.col("supplier_country").alias("country"), "quantity", "category_id",
        F.col("category_name").alias("category"),
    )


def customer_members(lines: DataFrame) -> DataFrame:
    return lines.select(
        "customer_id", F.col("customer_name").alias("name"), F.col("customer_city").alias("city"),
        F.col("customer_country").alias("country"),
    ).distinct()


def personnel_members(lines: DataFrame) -> DataFrame:
    return lines.select("personnel_id", "last_name", "first_name").distinct()


def shipper_members(lines: DataFrame) -> DataFrame:
    return lines.select("shipper_id", F.col("shipper_name").alias("name")).distinct()


def time_members(lines: DataFrame) -> DataFrame:
    """Calendar months of all order and ship dates, with their quarter."""
    day = F.explode(F.array("order_date", "shipped_date")).alias("day")
    return (
        lines.select(day)
        .where(F.col("day").isNotNull())
        .select(F.year("day").alias("year"), F.month("day").alias("month"))
        .distinct()
        .withColumn("quarter", F.floor((F.col("month") - 1) / 3).cast("int") + 1)
    )


MEMBER_ORDER = {
    "dim_product": ["order_id", "product_id"],
    "dim_customer": ["customer_id", "name", "city", "country"],
    "dim_personnel": ["personnel_id", "last_name", "first_name"],
    "dim_shipper": ["shipper_id", "name"],
    "dim_time": ["year", "month"],
}


def build_dimensions(valid: dict[str, DataFrame], orders: DataFrame) -> dict[str, DataFrame]:
    """The customers, employees, shippers and months of the loaded orders, with ids from 1."""
    members = {
        "dim_customer": customer_members(extract_members(valid, orders, "src_customer")),
        "dim_personnel": personnel_members(extract_members(valid, orders, "src_personnel")),
        "dim_shipper": shipper_members(extract_members(valid, orders, "src_shipper")),
        "dim_time": time_members(orders),
    }
    return run_together({
        name: (lambda df=df, name=name: assign_surrogate_keys(
            df, MEMBER_ORDER[name], bounded=DIMENSIONS[name].bounded))
        for name, df in members.items()
    })


# ---------------------------------------------------------------------------------------------
# Key resolution and facts
# ---------------------------------------------------------------------------------------------

ORDER_KEYS = ("customer_key", "personnel_key", "shipper_key", "order_time_key", "ship_time_key")


def resolve_member_keys(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Add customer, employee, shipper, order-month and ship-month surrogate keys to lines or orders.

    Members match on every attribute, as get-or-create lookups do. Spark decides per join from
    the measured sizes whether a dimension is broadcast.
    """
    cust = dims["dim_customer"].select(
        F.col("id").alias("customer_key"), "customer_id",
        F.col("name").alias("customer_name"), F.col("city").alias("customer_city"),
        F.col("country").alias("customer_country"),
    )
    pers = dims["dim_personnel"].select(
        F.col("id").alias("personnel_key"), "personnel_id", "last_name", "first_name"
    )
    ship = dims["dim_shipper"].select(
        F.col("id").alias("shipper_key"), "shipper_id", F.col("name").alias("shipper_name")
    )
    months = dims["dim_time"]
    order_month = months.select(
        F.col("id").alias("order_time_key"), F.col("year").alias("_oy"), F.col("month").alias("_om")
    )
    ship_month = months.select(
        F.col("id").alias("ship_time_key"), F.col("year").alias("_sy"), F.col("month").alias("_sm")
    )
    return (
        lines.withColumn("_oy", F.year("order_date")).withColumn("_om", F.month("order_date"))
        .withColumn("_sy", F.year("shipped_date")).withColumn("_sm", F.month("shipped_date"))
        .join(cust, ["customer_id", "customer_name", "customer_city", "customer_country"])
        .join(pers, ["personnel_id", "last_name", "first_name"])
        .join(ship, ["shipper_id", "shipper_name"])
        .join(order_month, ["_oy", "_om"])
        .join(ship_month, ["_sy", "_sm"])
        .drop("_oy", "_om", "_sy", "_sm")
    )


def resolve_order_keys(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per order its freight cost and the surrogate keys of a full refresh, which has one member for each source key.

    Only the order's and the customer's key are moved to look up customers, which grow with the data."""
    def member(dim: str, key: str, name: str) -> DataFrame:
        return dims[dim].select(key, F.col("id").alias(name))

    def month(day: str, name: str) -> tuple[DataFrame, Column]:
        months = dims["dim_time"].select(F.col("id").alias(name), F.col("year").alias(f"_{name}_y"), F.col("month").alias(f"_{name}_m"))
        return months, (F.year(day) == F.col(f"_{name}_y")) & (F.month(day) == F.col(f"_{name}_m"))

    customers = orders.select("order_id", "customer_id").join(member("dim_customer", "customer_id", "customer_key"), "customer_id")
    return (
        orders.join(customers.select("order_id", "customer_key"), "order_id")
        .join(member("dim_personnel", "personnel_id", "personnel_key"), "personnel_id")
        .join(member("dim_shipper", "shipper_id", "shipper_key"), "shipper_id")
        .join(*month("order_date", "order_time_key"))
        .join(*month("shipped_date", "ship_time_key"))
        .select("order_id", "freight_cost", *ORDER_KEYS)
    )


def turnover_facts(resolved: DataFrame, mode: str = "truncate", id_col: str = "id") -> DataFrame:
    return resolved.select(
        F.col(id_col).alias("id"), F.col("product_key").alias("product_id"),
        F.col("customer_key").alias("customer_id"), F.col("personnel_key").alias("personnel_id"),
        F.col("shipper_key").alias("shipper_id"), F.col("order_time_key").alias("time_id"),
        turnover(mode).alias("turnover"),
    )


FREIGHT_IDENTITY = ["order_id", "customer_id", "personnel_id", "shipper_id", "freight_cost"]


def freight_candidates(resolved: DataFrame) -> DataFrame:
    """Each order's freight once per distinct (order, members, cost), keyed by ship month."""
    return resolved.select(
        "order_id", F.col("customer_key").alias("customer_id"),
        F.col("personnel_key").alias("personnel_id"), F.col("shipper_key").alias("shipper_id"),
        F.col("ship_time_key").alias("time_id"), F.col("freight_cost").cast(MONEY).alias("freight_cost"),
    ).distinct()


def number_freight(df: DataFrame, start: int = 0) -> DataFrame:
    return assign_surrogate_keys(
        df, ["order_id", "customer_id", "personnel_id", "shipper_id", "freight_cost", "time_id"],
        start=start,
    )


# ---------------------------------------------------------------------------------------------
# Integrity and summaries
# ---------------------------------------------------------------------------------------------

def check_warehouse(tables: dict[str, DataFrame], last_ids: dict[str, int] | None = None) -> DataFrame:
    """Key, reference, null and range violations of the star schema.

    One row per (table_name, rule, row_id): repeated ids, facts whose surrogate matches no
    member, null columns, and months or quarters out of range. Each table is scanned once for
    its row rules (a fact's references are left joins in that same pass) and once more for id
    uniqueness, an aggregate over the id column alone.

    With ``last_ids``, ``tables`` are the new rows of a load on top of a stored warehouse, which passed its own
    check: its ids run from 1 to the last one of each table. So a new id must lie beyond that, and a
    reference up to it is met. No stored row is read."""
    stored = last_ids or dict.fromkeys(WAREHOUSE_TABLES, 0)
    parts = []
    for name in WAREHOUSE_TABLES:
        df = tables[name]
        ids = df.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
        taken = F.col("_n") > 1
        if last_ids:
            taken = taken | (F.col("id") <= stored[name])
        parts.append(ids.where(taken).select(
            F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), F.col("id").alias("row_id")))
        any_null = F.lit(False)
        for c in df.columns:
            any_null = any_null | F.col(c).isNull()
        rules = [("not_null", any_null)]
        scanned = df
        missing = F.lit(False)
        for i, (fact, column, dim) in enumerate(WAREHOUSE_FOREIGN_KEYS):
            if fact != name:
                continue
            members = tables[dim].select(F.col("id").alias(f"_m{i}"))
            scanned = scanned.join(members, F.col(column) == F.col(f"_m{i}"), "left")
            missing = missing | (~F.col(column).between(1, stored[dim]) & F.col(f"_m{i}").isNull())
        rules.append(("foreign_key", missing))
        if name == "dim_time":
            rules.append(("range", ~F.col("month").between(1, 12) | ~F.col("quarter").between(1, 4)))
        broken = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in rules]), lambda x: x.isNotNull())
        parts.append(
            scanned.select(F.col("id").alias("row_id"), broken.alias("_rules"))
            .where(F.size("_rules") > 0)
            .select(F.lit(name).alias("table_name"), F.explode("_rules").alias("rule"), "row_id")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def summarize(tables: dict[str, DataFrame]) -> DataFrame:
    """Per warehouse table: row count, and the measure total for facts (null for dimensions)."""
    parts = []
    for name in WAREHOUSE_TABLES:
        measure = FACT_MEASURES.get(name)
        total = F.sum(measure) if measure else F.lit(None)
        parts.append(tables[name].agg(
            F.count(F.lit(1)).cast("long").alias("row_count"), total.cast(MONEY_SUM).alias("total")
        ).select(F.lit(name).alias("table_name"), "row_count", "total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class Warehouse:
    store: TableStore

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def tables(self) -> dict[str, DataFrame]:
        parts = self.store.parts()
        return {t: self.store.read_parts(t, parts[t]) for t in WAREHOUSE_TABLES}

    def summary(self) -> DataFrame:
        return summarize(self.tables())


def last_ids(store: TableStore) -> dict[str, int]:
    """The last id given in each stored table."""
    noted = store.meta().get("last_ids", {})
    parts = store.parts()
    return {t: noted[t] if t in noted else max_id(store.read_parts(t, parts[t])) if t in parts else 0 for t in WAREHOUSE_TABLES}


def _publish_checked(store: TableStore, parts: dict[str, list[str]], before: dict[str, int] | None = None,
                     meta: dict | None = None) -> None:
    """Check integrity of what would become current, then publish it in one step, with the number of rows and the last id
    of each table. The parts replace what is stored, or add to it if ``before`` has its last ids."""
    tables = {name: store.read_parts(name, parts[name]) for name in WAREHOUSE_TABLES}
    found = store.write_part("_violations", check_warehouse(tables, before))
    bad = store.spark.read.parquet(found).count()
    if bad:
        raise IntegrityError(f"warehouse integrity violated {bad} times, nothing published; see {found}")
    meta = store.meta() if meta is None else meta
    rows, last = {}, {}
    for name in WAREHOUSE_TABLES:
        seen = [store.measured[part] for part in parts[name]]
        rows[name] = sum(m.get("rows") or 0 for m in seen) + (stored_rows(store, name) if before else 0)
        last[name] = max([m.get("last_id") or 0 for m in seen] + [before[name] if before else 0])
    store.publish(parts, replace=before is None, meta={**meta, "rows": rows, "last_ids": last})


def stored_rows(store: TableStore, table: str) -> int:
    noted = store.meta().get("rows", {})
    return noted[table] if table in noted else store.read(table).count()


def full_refresh(source: CheckedSource | StoredSource, store: TableStore, mode: str = "truncate") -> Warehouse:
    """Empty the star schema and load it from the valid source, just checked or stored earlier, publishing all seven
    tables together once they are written and checked. What stopped runs left in the store is recorded
    as discarded and never read."""
    meta = store.meta()
    discarded = sorted({*meta.get("discarded", []), *(f"{t}/{part}" for t, part in store.unpublished_parts() if t != "_violations")})
    valid = valid_frames(source)
    orders = _stage_orders(extract_orders(valid), "loaded-orders")
    parts = run_together({name: (lambda df=df, name=name: [store.write_part(name, df)])
                          for name, df in build_dimensions(valid, orders).items()})
    written = {name: store.read_parts(name, p) for name, p in parts.items()}

    numbered = assign_surrogate_keys(extract_order_lines(valid, *OWN_COLUMNS), MEMBER_ORDER["dim_product"], lie_by="order_id")
    resolved = _stage_orders(resolve_order_keys(orders, written), "order-keys")
    facts = turnover_facts(numbered.withColumn("product_key", F.col("id")).join(resolved, "order_id"), mode)
    # The lines move before they get the attributes of their product.
    sold = numbered.select("id", "order_id", "product_id", "quantity").repartition(store.buckets(), BUCKETING["dim_product"])
    parts.update(run_together({
        "dim_product": lambda: [store.write_part("dim_product", product_members(with_products(sold, valid), "id"))],
        "fact_turnover": lambda: [store.write_part("fact_turnover", facts)],
        "fact_freight_cost": lambda: [store.write_part(
            "fact_freight_cost", _cluster(number_freight(freight_candidates(resolved))))],
    }))
    _publish_checked(store, parts, meta={**meta, "discarded": discarded})
    return Warehouse(store)


def _cluster(facts: DataFrame) -> DataFrame:
    """Lay out facts by month then id, so each task writes few files per month partition and a
    busy month is split across tasks rather than written by one."""
    return facts.repartitionByRange("time_id", "id")


def load_incremental(source: CheckedSource | StoredSource, store: TableStore, mode: str = "truncate",
                     skip_loaded: bool = False) -> Warehouse:
    """Load the valid source on top of the stored warehouse.

    Every dimension gains the attribute tuples it does not hold yet (ids continue after the
    stored maximum); stored rows and ids never change. Each valid line appends a turnover fact,
    unless ``skip_loaded`` and its (order_id, product_id) is already in the product dimension:
    such a line adds neither a product member nor a turnover fact, but still counts for the others.
    Freight appends one fact per (order, members, cost) not stored yet; a changed ship date alone
    adds nothing. All new rows are staged before anything is published, and they become
    visible together.
    """
    stored = Warehouse(store).tables()
    before = last_ids(store)
    lines = _stage(extract_order_lines(valid_frames(source)), "incoming-lines")
    sold = lines
    if skip_loaded:
        sold = lines.join(
            stored["dim_product"].select("order_id", "product_id"), ["order_id", "product_id"],
            "left_anti",
        )

    incoming = {
        "dim_product": product_members(sold),
        "dim_customer": customer_members(lines),
        "dim_personnel": personnel_members(lines),
        "dim_shipper": shipper_members(lines),
        "dim_time": time_members(lines),
    }
    parts: dict[str, list[str]] = {}
    members: dict[str, DataFrame] = {}
    for name, df in incoming.items():
        attrs = list(DIMENSIONS[name].attributes)
        order = MEMBER_ORDER[name] + [a for a in attrs if a not in MEMBER_ORDER[name]]
        _, new = merge_dimension(stored[name], df, attrs, order_by=order, bounded=False)
        part = store.write_part(name, new)
        parts[name] = [part]
        members[name] = stored[name].unionByName(store.read_parts(name, [part]))

    prod = members["dim_product"]
    keyed = sold.join(
        prod.select(
            F.col("id").alias("product_key"), "product_id", F.col("name").alias("product"),
            "order_id", "supplier_id", F.col("supplier").alias("supplier_name"),
            F.col("city").alias("supplier_city"), F.col("country").alias("supplier_country"),
            "quantity", "category_id", F.col("category").alias("category_name"),
        ),
        ["product_id", "product", "order_id", "supplier_id", "supplier_name", "supplier_city",
         "supplier_country", "quantity", "category_id", "category_name"],
    )
    resolved = resolve_member_keys(keyed, members)
    new_facts = assign_surrogate_keys(
        resolved, ["order_id", "product_id", "product_key"], start=before["fact_turnover"],
        id_col="_fact_id",
    )
    parts["fact_turnover"] = [store.write_part(
        "fact_turnover", turnover_facts(new_facts, mode, id_col="_fact_id")
    )]
    shipped = resolve_member_keys(lines.withColumn("product_key", F.lit(None).cast("long")), members)
    freight = freight_candidates(shipped).join(
        stored["fact_freight_cost"].select(*FREIGHT_IDENTITY), FREIGHT_IDENTITY, "left_anti"
    )
    freight = number_freight(freight, start=before["fact_freight_cost"])
    parts["fact_freight_cost"] = [store.write_part("fact_freight_cost", _cluster(freight))]
    _publish_checked(store, parts, before)
    return Warehouse(store)


def _stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows that several jobs read as column files, of which each job reads the columns it needs."""
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stage_orders(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``_stage``, in buckets of the order, where the lines lie too."""
    return write_buckets(df, new_workspace(df.sparkSession, purpose), "order_id")


def truncate_cascade(store: TableStore, table: str) -> list[str]:
    """Empty ``table`` and every table whose keys reference it, in one publish."""
    emptied = [table, *dependents(table)]
    meta = store.meta()
    zero = dict.fromkeys(emptied, 0)
    store.publish({t: [] for t in emptied}, meta={**meta, "rows": meta.get("rows", {}) | zero, "last_ids": meta.get("last_ids", {}) | zero})
    return emptied


def load_history(store: TableStore) -> DataFrame:
    """Every version of the warehouse that was published, replaced ones included: when, and how
    many rows each table had in it."""
    counts = [F.get_json_object("meta", f"$.rows.{t}").cast("long").alias(t) for t in WAREHOUSE_TABLES]
    return store.history().select(
        F.col("version").cast("int").alias("version"), F.timestamp_millis("published_at_ms").alias("published_at"), *counts)


# ---------------------------------------------------------------------------------------------
# Session-level reuse of a loaded warehouse
# ---------------------------------------------------------------------------------------------

_WAREHOUSES: dict[tuple, Warehouse] = {}


def loaded_warehouse(spark: SparkSession, source_dir: str, mode: str = "truncate") -> Warehouse:
    """The warehouse of a full refresh from ``source_dir``, loaded once per session and state of
    the source files."""
    key = spark.sparkContext.applicationId, source_dir.rstrip("/"), source_state(spark, source_dir), mode
    if key not in _WAREHOUSES:
        store = warehouse_store(spark, new_workspace(spark, "warehouse"))
        _WAREHOUSES[key] = full_refresh(checked_source(spark, source_dir), store, mode)
    return _WAREHOUSES[key]
