"""Source-level reports: constraint checks, profiles, change capture and current rows.

They read the checked current rows staged by ``plans.ingest``, or only the extracts they are
about (deliveries, value ranges, date order), and reduce them with set-based
aggregates; none of them moves a key's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import row_key
from starmart.model import DATE_ORDER_RULES, RANGE_RULES, SOURCE, SOURCE_ORDER
from starmart.operators.changes import changed_versions
from starmart.operators.profile import profile_columns
from starmart.operators.quality import primary_key_report, self_reference_breaks
from starmart.plans.ingest import _union, checked_source, with_value_checks
from starmart.session import new_workspace
from starmart.sources.current import newest_line_versions
from starmart.sources.store import TableStore
from starmart.sources.current import upsert_current_rows as _upsert
from starmart.sources.extracts import read_extract, read_extracts


def _value_of(columns: list[str], name: F.Column, dtype: str = "long") -> F.Column:
    """The value of the column whose name is ``name``, among ``columns``."""
    pairs = []
    for c in columns:
        pairs += [F.lit(c), F.col(c).cast(dtype)]
    return F.element_at(F.create_map(*pairs), name)


def not_null_report(checked: dict[str, DataFrame]) -> DataFrame:
    parts = [
        checked[t].select(
            F.lit(t).alias("table_name"), row_key(*SOURCE[t].key).alias("row_key"),
            F.explode("_nulls").alias("column_name"),
        )
        for t in SOURCE_ORDER
    ]
    return _union(parts).distinct()


def foreign_key_report(checked: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t in SOURCE_ORDER:
        fk_cols = [fk.column for fk in SOURCE[t].foreign_keys]
        if not fk_cols:
            continue
        parts.append(
            checked[t].select(
                F.lit(t).alias("table_name"), F.explode("_missing").alias("column_name"),
                row_key(*SOURCE[t].key).alias("row_key"), *fk_cols,
            ).select(
                "table_name", "column_name", "row_key",
                _value_of(fk_cols, F.col("column_name")).alias("missing_key"),
            )
        )
    return _union(parts).distinct()


def range_report(checked: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t in SOURCE_ORDER:
        cols = sorted({c for table, c, _, _ in RANGE_RULES if table == t})
        if not cols:
            continue
        parts.append(
            checked[t].select(
                F.lit(t).alias("table_name"), row_key(*SOURCE[t].key).alias("row_key"),
                F.explode("_ranges").alias("column_name"), *cols,
            ).select(
                "table_name", "row_key", "column_name",
                _value_of(cols, F.col("column_name")).alias("value"),
            )
        )
    return _union(parts).distinct()


def date_order_report(checked: dict[str, DataFrame]) -> DataFrame:
    table, base, others = DATE_ORDER_RULES[0]
    return checked[table].select(
        "order_id", F.explode("_dates").alias("column_name"), base, *others
    ).select(
        "order_id", "column_name", F.col(base).alias("order_date"),
        _value_of(list(others), F.col("column_name"), "date").alias("other_date"),
    ).distinct()


# -- jobs over a source folder -----------------------------------------------------------------

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every required column that is null in a current source row."""
    return not_null_report(checked_source(spark, source_dir).checked)


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows whose non-null reference names a key absent from the parent extract."""
    return foreign_key_report(checked_source(spark, source_dir).checked)


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current values outside their allowed range."""
    tables = {table for table, *_ in RANGE_RULES}
    return range_report({t: with_value_checks(t, read_extract(spark, source_dir, t)) for t in tables})


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders whose required or shipped date lies before the order date."""
    table = DATE_ORDER_RULES[0][0]
    return date_order_report({table: with_value_checks(table, read_extract(spark, source_dir, table))})


def check_self_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees whose supervisor is neither empty, themselves, nor an existing employee."""
    return self_reference_breaks(read_extract(spark, source_dir, "src_personnel"))


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys delivered more than once, with how many rows and how many distinct versions."""
    raw = read_extracts(spark, source_dir)
    return _union([primary_key_report(raw[t], t, SOURCE[t].key) for t in SOURCE_ORDER])


def profile_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every column of every raw extract."""
    raw = read_extracts(spark, source_dir)
    return _union([profile_columns(raw[t], t) for t in SOURCE_ORDER])


def changed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers delivered in more than one version, when, and which columns changed."""
    return changed_versions(read_extract(spark, source_dir, "src_customer"), "customer_id")


def changed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders delivered in more than one version, when, and which columns changed."""
    return changed_versions(read_extract(spark, source_dir, "src_order"), "order_id")


def scan_source(spark: SparkSession, source_dir: str, table: str = "src_order") -> DataFrame:
    """Every delivered row of one extract, with its declared schema."""
    return read_extract(spark, source_dir, table)


def upsert_current_rows(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Newest delivery per order, merged into the current order table of the target."""
    delivered = read_extract(spark, source_dir, "src_order")
    store = TableStore(spark, target_dir or new_workspace(spark, "current-orders"), {"src_order": delivered.schema})
    stored = store.read_parts("src_order", store.parts().get("src_order", []))
    store.publish({"src_order": [store.write_part("src_order", _upsert(stored.unionByName(delivered)))]})
    return store.read("src_order")


def current_order_lines(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """One current row per line key, merged into the target's table; the rows of keys whose newest
    deliveries disagree go to a side table, so that later deliveries can still settle them."""
    delivered = read_extract(spark, source_dir, "src_order_details")
    tables = ("src_order_details", "conflicting_lines")
    store = TableStore(spark, target_dir or new_workspace(spark, "current-lines"), dict.fromkeys(tables, delivered.schema))
    known = delivered
    for table in tables:
        known = known.unionByName(store.read_parts(table, store.parts().get(table, [])))
    newest, _ = newest_line_versions(known, SOURCE["src_order_details"].key)
    store.replace_all({"src_order_details": newest.where("NOT conflict"), "conflicting_lines": newest.where("conflict")})
    return store.read("src_order_details")


# Columns that reports group by as stored text: (table, column).
GROUPED_TEXT = (
    ("src_customer", "country"), ("src_customer", "city"), ("src_customer", "company_name"),
    ("src_supplier", "country"), ("src_supplier", "company_name"), ("src_product", "product"),
    ("src_category", "category_name"), ("src_personnel", "last_name"),
    ("src_shipper", "company_name"),
)


def text_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of the grouped text columns of the valid source that differ only by letter case or
    surrounding blanks, so that the name-grouped reports split one group into several.

    One row per (table, column, folded value) with more than one stored variant: the sorted
    variants and the number of valid rows holding any of them. A group keeps only its distinct
    variants, folded map-side.
    """
    checked = checked_source(spark, source_dir)
    parts = [
        checked.valid(t).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value")
        )
        for t, c in GROUPED_TEXT
    ]
    values = _union(parts).where(F.col("value").isNotNull())
    return (
        values.groupBy("table_name", "column_name", F.lower(F.trim("value")).alias("folded"), "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("table_name", "column_name", "folded")
        .agg(F.array_sort(F.collect_list("value")).alias("variants"),
             F.sum("_n").cast("long").alias("rows"))
        .where(F.size("variants") > 1)
    )


DELIVERED_TABLES = ("src_customer", "src_order", "src_order_details")


def delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract with delivery times and per month of delivery: rows delivered, exact copies
    among them, keys delivered for the first time, and keys delivered again after an earlier
    month.

    Rows are folded to distinct rows with their copy counts first (a map-side partial
    aggregate), then to one row per key and month, so a hot key or a burst of copies never
    concentrates in one task.
    """
    parts = []
    for table in DELIVERED_TABLES:
        spec = SOURCE[table]
        df = read_extract(spark, source_dir, table)
        month = (F.year("ingested_at") * 100 + F.month("ingested_at")).alias("_ym")
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).select(
            *spec.key, month, "_copies")
        per_key = per_row.groupBy(*spec.key, "_ym").agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
        first = per_key.groupBy(*spec.key).agg(F.min("_ym").alias("_first"))
        parts.append(
            per_key.join(first, list(spec.key))
            .groupBy("_ym").agg(
                F.sum("_rows").cast("long").alias("rows"),
                F.sum(F.col("_rows") - F.col("_distinct")).cast("long").alias("copies"),
                F.count_if(F.col("_ym") == F.col("_first")).cast("long").alias("new_keys"),
                F.count_if(F.col("_ym") > F.col("_first")).cast("long").alias("redelivered_keys"),
            )
            .select(F.lit(table).alias("table_name"), (F.col("_ym") / 100).cast("int").alias("year"),
                    (F.col("_ym") % 100).cast("int").alias("month"),
                    "rows", "copies", "new_keys", "redelivered_keys")
        )
    return _union(parts)
