"""A hand-checkable fixture pushed through the whole pipeline, with known answers."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from starmart.model import SOURCE
from starmart.plans import reports
from starmart.plans.warehouse import loaded_warehouse

D = dt.date
TS = dt.datetime(2023, 1, 1, 12, 0, 0)


def _fill(table: str, given: dict) -> tuple:
    """A full row of ``table``: given values, 'n/a' / 0 / false for other required columns,
    null for optional ones."""
    spec = SOURCE[table]
    row = []
    for f in spec.schema.fields:
        if f.name in given:
            row.append(given[f.name])
        elif f.name in spec.optional:
            row.append(None)
        elif f.name == "ingested_at":
            row.append(TS)
        else:
            row.append({"string": "n/a", "int": 0, "bigint": 0, "boolean": False}[f.dataType.simpleString()])
    return tuple(row)


# Made-up source rows for the tests: two suppliers sharing a name, a self-supervising
# employee, an order without lines, a 100% discount and a second December.
GOLDEN_ROWS = {
    "src_supplier": [dict(supplier_id=1, company_name="Acme", city="Lyon", country="France"),
                     dict(supplier_id=2, company_name="Acme", city="Bonn", country="Germany")],
    "src_category": [dict(category_id=1, category_name="toys"), dict(category_id=2, category_name="tools"),
                     dict(category_id=3, category_name="foods")],
    "src_product": [dict(product_id=1, supplier_id=1, category_id=1, product="kite"),
                    dict(product_id=2, supplier_id=2, category_id=1, product="ball"),
                    dict(product_id=3, supplier_id=1, category_id=2, product="hammer"),
                    dict(product_id=4, supplier_id=2, category_id=3, product="rice")],
    "src_customer": [dict(customer_id=10, company_name="Nord", city="Köln", country="Germany"),
                     dict(customer_id=20, company_name="Nord", city="Évora", country="Portugal"),
                     dict(customer_id=30, company_name="OHara", city="Cork", country="Ireland")],
    "src_personnel": [dict(personnel_id=7, last_name="Adler", first_name="Kim"),
                      dict(personnel_id=8, last_name="Zeller", first_name="Sam", supervisor_id=8)],
    "src_shipper": [dict(shipper_id=1, company_name="fast"), dict(shipper_id=2, company_name="slow")],
    "src_order": [
        dict(order_id=100, customer_id=10, personnel_id=7, shipper_id=1, order_date=D(2021, 12, 5),
             required_date=D(2022, 1, 4), shipped_date=D(2022, 1, 3), freight_cost=10),
        dict(order_id=101, customer_id=20, personnel_id=8, shipper_id=1, order_date=D(2022, 12, 31),
             required_date=D(2023, 1, 30), shipped_date=D(2022, 12, 31), freight_cost=20),
        dict(order_id=102, customer_id=10, personnel_id=8, shipper_id=2, order_date=D(2022, 3, 31),
             required_date=D(2022, 4, 30), shipped_date=D(2022, 4, 1), freight_cost=0),
        dict(order_id=103, customer_id=30, personnel_id=7, shipper_id=2, order_date=D(2022, 6, 1),
             required_date=D(2022, 7, 1), shipped_date=D(2022, 6, 2), freight_cost=99),
    ],
    "src_order_details": [
        dict(order_id=100, product_id=1, price_per_unit=10, quantity=2, discount=0),
        dict(order_id=100, product_id=3, price_per_unit=50, quantity=3, discount=7),
        dict(order_id=101, product_id=1, price_per_unit=10, quantity=3, discount=25),
        dict(order_id=101, product_id=2, price_per_unit=4, quantity=5, discount=100),
        dict(order_id=102, product_id=3, price_per_unit=40, quantity=3, discount=99),
    ],
}


def write_source(spark, rows: dict, drop: dict | None = None) -> str:
    """Write ``rows`` as a folder of extracts; ``drop`` removes columns from a table."""
    folder = tempfile.mkdtemp(prefix="golden-")
    for table, given in rows.items():
        df = spark.createDataFrame([_fill(table, g) for g in given], SOURCE[table].schema)
        for column in (drop or {}).get(table, []):
            df = df.drop(column)
        df.write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.fixture(scope="module")
def golden(spark):
    return write_source(spark, GOLDEN_ROWS)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_members_and_facts(spark, golden):
    summary = {r.table_name: (r.row_count, r.total) for r in loaded_warehouse(spark, golden).summary().collect()}
    assert summary == {
        "dim_product": (5, None), "dim_customer": (2, None), "dim_personnel": (2, None),
        "dim_shipper": (2, None), "dim_time": (5, None),
        "fact_turnover": (5, Decimal("320.00")), "fact_freight_cost": (3, Decimal("30.00")),
    }
    percent = loaded_warehouse(spark, golden, mode="percent").summary().where("table_name = 'fact_turnover'")
    assert percent.first().total == Decimal("183.20")


def test_report_a(spark, golden):
    got = [tuple(r) for r in reports.top_products_in_month(spark, golden).orderBy("rank").collect()]
    assert got == [("ball", 5, 1), ("kite", 5, 2), ("hammer", 3, 3)]


def test_report_b_and_d(spark, golden):
    assert reports.turnover_cube(spark, golden).count() == 24
    assert reports.turnover_cube_for_category(spark, golden).count() == 16
    empty = reports.turnover_cube_for_category(spark, golden, category="foods").collect()
    assert [tuple(r) for r in empty] == [(None, None, None, None)]


def test_report_c(spark, golden):
    key = lambda r: tuple((x is None, x) for x in r)
    got = sorted(((r.category, r.month, r.total_turnover)
                  for r in reports.turnover_category_rollup(spark, golden).collect()), key=key)
    want = sorted([("toys", 12, Decimal("50.00")), ("toys", None, Decimal("50.00")),
                   ("tools", 3, Decimal("120.00")), ("tools", 12, Decimal("150.00")),
                   ("tools", None, Decimal("270.00")), (None, None, Decimal("320.00"))], key=key)
    assert got == want


def test_report_e(spark, golden):
    key = lambda r: tuple((x is None, x) for x in r)
    got = sorted(((r.shipper_name, r.country, r.total_cost)
                  for r in reports.freight_rollup(spark, golden).collect()), key=key)
    want = sorted([("fast", "Germany", Decimal("10.00")), ("fast", "Portugal", Decimal("20.00")),
                   ("fast", None, Decimal("30.00")), ("slow", "Germany", Decimal("0.00")),
                   ("slow", None, Decimal("0.00")), (None, None, Decimal("30.00"))], key=key)
    assert got == want


def test_report_f(spark, golden):
    assert _rows(reports.top_seller_per_category(spark, golden)) == [
        ("tools", "Adler", 3), ("tools", "Zeller", 3), ("toys", "Zeller", 8)]
    assert reports.category_max_as_written(spark, golden).count() == 0
