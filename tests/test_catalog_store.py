"""Catalog namespaces, the versioned table store, and the conform operators."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.model import SOURCE, WAREHOUSE_SCHEMAS
from starmart.sources.catalog import create_source_schema, create_warehouse_schema
from starmart.sources.conform import apply_defaults, conform_types
from starmart.sources.store import TableStore


def test_schemas_are_recreated_empty(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    names = create_source_schema(spark, f"{root}/oltp", "oltp_test")
    assert len(names) == 8
    order = spark.table("oltp_test.src_order")
    assert order.count() == 0
    assert [f.name for f in order.schema.fields] == SOURCE["src_order"].columns
    create_warehouse_schema(spark, f"{root}/dwh", "dwh_test")
    fact = spark.table("dwh_test.fact_turnover")
    assert fact.schema["turnover"].dataType == T.DecimalType(15, 2)
    assert {t.name for t in spark.catalog.listTables("dwh_test")} == set(WAREHOUSE_SCHEMAS)


def test_store_publishes_together_and_ignores_unpublished_parts(spark):
    schema = T.StructType([T.StructField("id", T.LongType())])
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"), {"a": schema, "b": schema})
    store.replace_all({"a": spark.range(3), "b": spark.range(5)})
    stray = store.write_part("a", spark.range(100))  # a stopped writer: never published
    assert store.read("a").count() == 3 and store.read("b").count() == 5
    assert store.unpublished_parts() == [("a", stray.rsplit("/", 1)[-1])]
    store.append("a", spark.range(10, 12))
    assert sorted(r.id for r in store.read("a").collect()) == [0, 1, 2, 10, 11]
    store.truncate(["a"])
    assert store.read("a").count() == 0 and store.read("b").count() == 5
    with pytest.raises(KeyError):
        store.read("c")


def test_defaults_fill_only_missing_columns(spark):
    spec = SOURCE["src_order_details"]
    rows = spark.createDataFrame(
        [(1, 2, 3, 4, None, None)], "order_id long, product_id long, price_per_unit int, "
        "quantity int, discount int, ingested_at timestamp")
    assert apply_defaults(rows, spec).first().discount is None
    filled = apply_defaults(rows.drop("discount"), spec)
    assert filled.columns == spec.columns and filled.first().discount == 0


def test_conform_types_lists_values_that_do_not_cast(spark):
    spec = SOURCE["src_shipper"]
    text = spark.createDataFrame(
        [("1", "fast"), ("x", "slow"), ("99999999999999999999", "big"), (None, "none")],
        "shipper_id string, company_name string")
    typed, errors = conform_types(text, spec)
    assert typed.schema["shipper_id"].dataType == T.LongType()
    assert sorted(r.raw_value for r in errors.collect()) == ["99999999999999999999", "x"]


def test_a_key_in_two_bucketed_parts_is_one_group(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), {"lines": T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])}, bucketing={"lines": "k"})
    for v in (1, 2):
        store.append("lines", spark.range(100).selectExpr("id AS k", f"{v}L AS v"))
    counts = store.read("lines").groupBy("k").count()
    assert counts.count() == 100 and {r["count"] for r in counts.collect()} == {2}
