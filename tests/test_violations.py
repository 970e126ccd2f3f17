"""Negative tests: one injected violation per rule, and reloads on top of a stored warehouse."""

import copy
import datetime as dt
import tempfile

import pytest

from starmart.plans.ingest import check_source
from starmart.plans.warehouse import full_refresh, load_incremental, warehouse_store
from test_golden import GOLDEN_ROWS, write_source


def _variant(change):
    rows = copy.deepcopy(GOLDEN_ROWS)
    change(rows)
    return rows


def _set(table, key, **values):
    def change(rows):
        for r in rows[table]:
            if all(r[k] == v for k, v in key.items()):
                r.update(values)
    return change


def _add(table, **values):
    return lambda rows: rows[table].append(values)


CASES = [
    ("null company", _set("src_customer", {"customer_id": 20}, company_name=None),
     ("src_customer", "not_null", "20"), [("src_order", "101"), ("src_order_details", "101|1")]),
    ("repeated line key", _add("src_order_details", order_id=100, product_id=1, price_per_unit=10,
                               quantity=9, discount=0),
     ("src_order_details", "primary_key", "100|1"), []),
    ("unknown product", _add("src_order_details", order_id=100, product_id=99, price_per_unit=1,
                             quantity=1, discount=0),
     ("src_order_details", "foreign_key", "100|99"), []),
    ("unknown supervisor", _set("src_personnel", {"personnel_id": 7}, supervisor_id=99),
     ("src_personnel", "self_reference", "7"), [("src_order", "100"), ("src_order_details", "100|3")]),
    ("zero price", _set("src_order_details", {"order_id": 102, "product_id": 3}, price_per_unit=0),
     ("src_order_details", "range", "102|3"), []),
    ("zero quantity", _set("src_order_details", {"order_id": 102, "product_id": 3}, quantity=0),
     ("src_order_details", "range", "102|3"), []),
    ("negative discount", _set("src_order_details", {"order_id": 102, "product_id": 3}, discount=-1),
     ("src_order_details", "range", "102|3"), []),
    ("discount over 100", _set("src_order_details", {"order_id": 102, "product_id": 3}, discount=101),
     ("src_order_details", "range", "102|3"), []),
    ("negative freight", _set("src_order", {"order_id": 102}, freight_cost=-1),
     ("src_order", "range", "102"), [("src_order_details", "102|3")]),
    ("required before ordered", _set("src_order", {"order_id": 102}, required_date=dt.date(2022, 3, 1)),
     ("src_order", "date_order", "102"), [("src_order_details", "102|3")]),
    ("shipped before ordered", _set("src_order", {"order_id": 102}, shipped_date=dt.date(2022, 3, 1)),
     ("src_order", "date_order", "102"), [("src_order_details", "102|3")]),
]


@pytest.mark.parametrize("name,change,violation,inherited", CASES, ids=[c[0] for c in CASES])
def test_each_rule_is_caught(spark, name, change, violation, inherited):
    checked = check_source(spark, write_source(spark, _variant(change)))
    found = {tuple(r) for r in checked.violations().collect()}
    assert found == {violation}
    rejected = {(r.table_name, r.row_key): r.reasons for r in checked.quarantine_rows().collect()}
    assert violation[1] in rejected[(violation[0], violation[2])]
    for table, key in inherited:
        assert "parent_rejected" in rejected[(table, key)]


def test_clean_fixture_has_no_violation(spark):
    assert check_source(spark, write_source(spark, GOLDEN_ROWS)).violations().count() == 0


def _reload(spark, first, second, skip_loaded=False):
    store = warehouse_store(spark, tempfile.mkdtemp(prefix="reload-"))
    full_refresh(check_source(spark, write_source(spark, first)), store)
    warehouse = load_incremental(check_source(spark, write_source(spark, second)), store,
                                 skip_loaded=skip_loaded)
    return {r.table_name: r.row_count for r in warehouse.summary().collect()}


def test_loading_twice_appends_turnover_again(spark):
    counts = _reload(spark, GOLDEN_ROWS, GOLDEN_ROWS)
    assert counts == {"dim_product": 5, "dim_customer": 2, "dim_personnel": 2, "dim_shipper": 2,
                      "dim_time": 5, "fact_turnover": 10, "fact_freight_cost": 3}
    assert _reload(spark, GOLDEN_ROWS, GOLDEN_ROWS, skip_loaded=True)["fact_turnover"] == 5


def test_moved_customer_gets_a_second_member(spark):
    moved = _variant(_set("src_customer", {"customer_id": 20}, city="Porto"))
    counts = _reload(spark, GOLDEN_ROWS, moved)
    assert counts["dim_customer"] == 3 and counts["fact_freight_cost"] == 4


def test_new_ship_date_alone_adds_no_freight(spark):
    later = _variant(_set("src_order", {"order_id": 100}, shipped_date=dt.date(2022, 2, 1)))
    counts = _reload(spark, GOLDEN_ROWS, later)
    assert counts["dim_time"] == 6 and counts["fact_freight_cost"] == 3
