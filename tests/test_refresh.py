"""Refresh after a delivery, against the reports' reference SQL over extracts that hold the accepted rows."""

from __future__ import annotations

import duckdb

from starmart.plans.refresh import refresh_after_delivery
from starmart.plans.reference_sql import reference_sql
from starmart.plans.reports import BUSINESS_REPORTS
from table_rows import duck, rows_of

FIGURES = {"top_products_in_month": 1, "turnover_cube": 3, "turnover_category_rollup": 2, "turnover_cube_for_category": 3, "freight_rollup": 2, "top_seller_per_category": 2}


def figures(con: duckdb.DuckDBPyConnection) -> dict[tuple, object]:
    found = {}
    for name in BUSINESS_REPORTS:
        at = FIGURES[name]
        for row in con.execute(reference_sql(name)).fetchall():
            levels = [None if v is None else str(v) for v in row[:at]]
            found[name, *levels, *[None] * (3 - at)] = row[at]
    return found


def with_accepted(folder: str) -> duckdb.DuckDBPyConnection:
    """The extracts with the accepted rows of the delivery, as if they had come with the last extract."""
    con = duck(folder)
    con.execute(f"CREATE TABLE verdicts AS {reference_sql('take_in_delivery')}")
    for table, key in (("src_order", "order_id"), ("src_order_details", "concat_ws('|', order_id, product_id)")):
        new = table.replace("src_", "src_new_")
        con.execute(f"""CREATE TABLE with_new AS SELECT * FROM {table} UNION ALL BY NAME SELECT DISTINCT *, TIMESTAMPTZ '2030-01-01' AS ingested_at FROM {new}
            WHERE CAST({key} AS VARCHAR) IN (SELECT row_key FROM verdicts WHERE accepted AND table_name = '{new}')""")
        con.execute(f"DROP VIEW {table}")
        con.execute(f"ALTER TABLE with_new RENAME TO {table}")
    return con


def test_changed_figures(spark, sf0001, tmp_path):
    target = str(tmp_path / "target")
    old, new = figures(duck(sf0001)), figures(with_accepted(sf0001))
    want = [(*k, old.get(k), new.get(k)) for k in old.keys() | new.keys() if k not in old or k not in new or old[k] != new[k]]
    as_numbers = lambda rows: rows_of([(*r[:4], *(None if v is None else float(v) for v in r[4:])) for r in rows])
    changed = refresh_after_delivery(spark, sf0001, target)
    assert changed.columns == ["report_name", "level_1", "level_2", "level_3", "old_value", "new_value"]
    assert len(want) > 50
    assert as_numbers(changed.collect()) == as_numbers(want)
    assert refresh_after_delivery(spark, sf0001, target).count() == 0
