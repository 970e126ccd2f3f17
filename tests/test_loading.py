"""Warehouse loading jobs against reference SQL computed without the star schema."""

import pytest

from table_rows import duck
from starmart.plans import loading
from starmart.plans.reference_sql import reference_sql

JOBS = [
    "extract_order_lines", "assign_surrogate_keys", "dim_time", "dim_product", "dim_customer",
    "dim_personnel", "dim_shipper", "resolve_keys", "fact_turnover", "fact_turnover_percent",
    "fact_freight_cost", "load_full_refresh", "reconcile_load", "truncate_cascade",
    "append_roundtrip",
]


def test_loaded_warehouse_has_no_integrity_violations(spark, odd):
    assert loading.check_warehouse(spark, odd).count() == 0


def test_surrogate_keys_ignore_partitioning_and_start(spark, sf0001):
    lines = loading.order_lines(spark, sf0001).select("order_id", "product_id")
    from starmart.operators.keys import assign_surrogate_keys

    a = assign_surrogate_keys(lines.repartition(7), ["order_id", "product_id"], start=100)
    b = assign_surrogate_keys(lines.coalesce(1), ["order_id", "product_id"], start=100)
    rows_a = sorted(a.select("order_id", "product_id", "id").collect())
    rows_b = sorted(b.select("order_id", "product_id", "id").collect())
    assert rows_a == rows_b
    ids = sorted(r.id for r in rows_a)
    assert ids == list(range(101, 101 + len(ids)))


def test_refresh_and_report_counts(spark, sf0001):
    got = {r.report_name: r.row_count for r in loading.refresh_and_report(spark, sf0001).collect()}
    con = duck(sf0001)
    for name, count in got.items():
        want = len(con.execute(reference_sql(name)).fetchall())
        assert count == want, name
    assert len(got) == 6
