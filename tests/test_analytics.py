"""Analytic reports against reference SQL, and hierarchy reports against a brute force."""

from decimal import Decimal

import pytest

from table_rows import duck
from starmart.plans import analytics
from starmart.plans.reference_sql import reference_sql

WITH_SQL = [
    "month_over_month_turnover", "running_turnover_by_month", "turnover_by_year_quarter_month",
    "freight_by_ship_month", "category_quarter_pivot", "top_customers_by_turnover",
    "country_turnover_share", "employee_rank_by_year", "turnover_by_supplier_country",
    "star_join_lines", "discount_mode_gap", "customer_rfm", "customer_cohorts",
    "inactive_customers", "orders_without_lines", "unordered_products", "line_price_vs_catalog",
    "late_shipments_by_shipper", "namesake_members", "late_arriving_lines",
    "product_pairs_in_orders", "product_pairs_in_delivery", "freight_by_category", "turnover_by_city_at_order",
]


def _walk(sup: dict, start):
    path, cur, depth = [start], start, 0
    while True:
        up = sup[cur]
        if up is None or up == cur:
            return cur, depth, False
        if up not in sup:
            return cur, depth, True
        if up in path:
            return None, None, False
        path.append(up)
        cur, depth = up, depth + 1


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_supervisor_chain_brute_force(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = duck(source).execute("SELECT personnel_id, supervisor_id FROM src_personnel").fetchall()
    sup = {p: s for p, s in rows}
    want = {p: _walk(sup, p) for p in sup}
    got = {r.personnel_id: (r.top_id, r.depth, r.broken)
           for r in analytics.supervisor_chain(spark, source).collect()}
    assert got == want


def test_supervisor_chain_cycles_and_breaks(spark):
    from starmart.operators.hierarchy import walk_to_top

    # Made-up hierarchy: a two-cycle (1, 2), a self-reference (3), a missing supervisor (5 -> 99)
    # and a chain 6 -> 5 that ends at the broken link.
    nodes = spark.createDataFrame(
        [(1, 2), (2, 1), (3, 3), (4, None), (5, 99), (6, 5), (7, 4)],
        "personnel_id long, supervisor_id long",
    )
    got = {r.personnel_id: (r.top_id, r.depth, r.broken) for r in walk_to_top(nodes).collect()}
    assert got == {
        1: (None, None, False), 2: (None, None, False), 3: (3, 0, False), 4: (4, 0, False),
        5: (5, 0, True), 6: (5, 1, True), 7: (4, 1, False),
    }


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_team_turnover_brute_force(spark, request, folder):
    source = request.getfixturevalue(folder)
    con = duck(source)
    prefix = reference_sql("dim_product").split("\nSELECT row_number()")[0]
    valid = con.execute(prefix + "\nSELECT personnel_id, supervisor_id FROM v_personnel").fetchall()
    own = dict(con.execute(prefix + "\nSELECT personnel_id, sum(turnover) FROM lines GROUP BY 1").fetchall())
    sup = {p: s for p, s in valid}
    children = {}
    for p, s in valid:
        if s is not None and s != p and s in sup:
            children.setdefault(s, []).append(p)
    want = {}
    for p in sup:
        seen, stack = set(), list(children.get(p, []))
        while stack:
            c = stack.pop()
            if c in seen or c == p:
                continue
            seen.add(c)
            stack.extend(children.get(c, []))
        own_p = own.get(p, Decimal(0))
        want[p] = (Decimal(own_p).quantize(Decimal("0.01")), len(seen),
                   (own_p + sum(own.get(c, Decimal(0)) for c in seen)).quantize(Decimal("0.01")))
    got = {r.personnel_id: (r.own_turnover, r.team_size, r.team_turnover)
           for r in analytics.team_turnover(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("k", [1, 5, 40])
def test_top_pairs_equals_brute_force_with_a_huge_basket(spark, k):
    from itertools import combinations

    # Made-up baskets: order 1 holds 60 products bought nowhere else, the others are small.
    rows = [(1, p) for p in range(1000, 1060)]
    small = {o: [(o * 7 + j * 3) % 13 for j in range(1 + o % 5)] for o in range(2, 200)}
    rows += [(o, p) for o, ps in small.items() for p in set(ps)]
    baskets = spark.createDataFrame(rows, "order_id long, product_id long")
    counts = {}
    for o in {r[0] for r in rows}:
        ps = sorted({p for oo, p in rows if oo == o})
        for a, b in combinations(ps, 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    got = analytics.top_pairs(baskets, k).collect()
    assert [((r.product_a, r.product_b), r.orders) for r in
            sorted(got, key=lambda r: (-r.orders, r.product_a, r.product_b))] == want


def test_pairs_of_a_huge_basket_are_spread(spark):
    rows = [(1, p) for p in range(40)] + [(2, 5), (2, 9), (3, 9)]
    baskets = spark.createDataFrame(rows, "order_id long, product_id long")
    pairs = [tuple(r) for r in analytics.basket_pairs(baskets, block=4).collect()]
    assert sorted(pairs) == sorted([(1, a, b) for b in range(40) for a in range(b)] + [(2, 5, 9)])
    assert [tuple(r) for r in analytics.top_pairs(baskets, 3).collect()] == [(5, 9, 2), (0, 1, 1), (0, 2, 1)]


@pytest.mark.parametrize("k", [1, 6, 30])
def test_pairs_of_huge_baskets_are_counted_without_listing_them(spark, k):
    from collections import Counter
    from itertools import combinations

    # Made-up baskets: three with up to 40 products each, the others with up to three.
    baskets = {1: set(range(40)), 2: set(range(10, 45)), 3: set(range(0, 60, 2))}
    baskets |= {o: {o * 7 % 50, o * 11 % 50, o * 3 % 50} for o in range(4, 30)}
    exact = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    rows = spark.createDataFrame([(o, p) for o, products in baskets.items() for p in products], "order_id long, product_id long")
    counted = {(r.product_a, r.product_b): r.orders for r in analytics.pair_counts(rows, k, huge=5).collect()}
    assert all(exact[pair] == n for pair, n in counted.items())
    assert len(counted) < len(exact) / 2
    first = lambda counts: sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:k]
    assert first(counted) == first(exact)
