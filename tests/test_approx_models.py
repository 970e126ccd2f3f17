"""Approximate aggregates against exact answers; models against held-out data."""

import numpy as np
import pytest

from table_rows import duck
from starmart.plans import approx
from starmart.plans.reference_sql import reference_sql


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_distinct_customers_within_five_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    exact = dict(((y, m), n) for y, m, n in duck(source).execute(
        "SELECT year(order_date), month(order_date), count(DISTINCT customer_id) FROM src_order GROUP BY 1, 2"
    ).fetchall())
    got = {(r.year, r.month): r.customers
           for r in approx.approx_distinct_customers_per_month(spark, source).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, request, folder):
    source = request.getfixturevalue(folder)
    prefix = reference_sql("dim_product").split("\nSELECT row_number()")[0]
    pdf = duck(source).execute(
        prefix + "\nSELECT category_name, CAST(price_per_unit AS DOUBLE) * quantity * (100 - discount) / 100 AS v FROM lines"
    ).df()
    got = {r.category: r for r in approx.approx_line_turnover_quantiles(spark, source).collect()}
    assert set(got) == set(pdf.category_name)
    for cat, g in pdf.groupby("category_name"):
        values = np.sort(g.v.to_numpy())
        n = len(values)
        assert got[cat].lines == n
        for q, est in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            assert est in set(values)
            lo = np.searchsorted(values, est, side="left") + 1
            hi = np.searchsorted(values, est, side="right")
            assert lo <= (q + 0.01) * n + 1 and hi >= (q - 0.01) * n - 1, (cat, q)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_frequent_products(spark, request, folder):
    source = request.getfixturevalue(folder)
    con = duck(source)
    n = con.execute("SELECT count(*) FROM src_order_details").fetchone()[0]
    exact = dict(con.execute("SELECT product_id, count(*) FROM src_order_details GROUP BY 1").fetchall())
    got = {r.product_id: r.lines for r in approx.approx_top_products(spark, source).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n
    assert 1 in got
