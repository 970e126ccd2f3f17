"""Jobs run again on one target, merges in parts, and results over missing rows."""

from __future__ import annotations

import copy
import datetime as dt

import pytest
from test_golden import GOLDEN_ROWS, write_source

from starmart.model import SOURCE
from starmart.operators.subtotals import subtotals
from starmart.plans import source_checks
from starmart.plans.ingest import check_source, ingest_source
from starmart.plans.loading import load_full_refresh, refresh_and_report
from starmart.plans.warehouse import full_refresh, load_incremental, warehouse_store
from starmart.sources.conform import conform_types


def rows_by(df, key="table_name"):
    return {r[key]: r for r in df.collect()}


def test_second_run_sees_the_changed_source(spark, tmp_path):
    folder, target = write_source(spark, GOLDEN_ROWS), str(tmp_path)
    first = rows_by(load_full_refresh(spark, folder, f"{target}/warehouse"))
    assert ingest_source(spark, folder, f"{target}/source").count() == 8
    refresh_and_report(spark, folder, f"{target}/all").collect()
    more = [(100, 4, 5, 1, 0, dt.datetime(2023, 2, 1))]  # made up for the test
    spark.createDataFrame(more, SOURCE["src_order_details"].schema).write.mode("append").parquet(f"{folder}/src_order_details.parquet")
    second = rows_by(load_full_refresh(spark, folder, f"{target}/warehouse"))
    assert second["fact_turnover"].row_count == first["fact_turnover"].row_count + 1
    again = rows_by(ingest_source(spark, folder, f"{target}/source"))
    assert again["src_order_details"].rows_valid == first["fact_turnover"].row_count + 1
    assert refresh_and_report(spark, folder, f"{target}/all").count() == 6


def test_skipping_loaded_lines_keeps_other_changes(spark, tmp_path):
    rows = copy.deepcopy(GOLDEN_ROWS)
    stores = {}
    for skip in (False, True):
        stores[skip] = warehouse_store(spark, f"{tmp_path}/{skip}")
        full_refresh(check_source(spark, write_source(spark, rows)), stores[skip])
    rows["src_customer"][0]["city"] = "Bonn"
    rows["src_order"][1]["freight_cost"] = 21
    changed = write_source(spark, rows)
    loaded = {skip: load_incremental(check_source(spark, changed), store, skip_loaded=skip) for skip, store in stores.items()}
    for table in ("dim_customer", "dim_personnel", "dim_shipper", "dim_time", "fact_freight_cost"):
        assert loaded[True].table(table).exceptAll(loaded[False].table(table)).count() == 0
        assert loaded[True].table(table).count() == loaded[False].table(table).count()
    assert loaded[True].table("fact_turnover").count() == 5


def test_stopped_writers_are_recorded_as_discarded(spark, tmp_path):
    store = warehouse_store(spark, str(tmp_path))
    folder = write_source(spark, GOLDEN_ROWS)
    full_refresh(check_source(spark, folder), store)
    left = store.write_part("dim_time", store.read("dim_time"))
    full_refresh(check_source(spark, folder), store)
    assert f"dim_time/{left.rsplit('/', 1)[-1]}" in store.meta()["discarded"]
    assert left not in store.parts()["dim_time"]


@pytest.mark.parametrize(("job", "table"), [(source_checks.upsert_current_rows, "src_order"), (source_checks.current_order_lines, "src_order_details")])
def test_merging_halves_equals_one_merge(spark, sf0001, tmp_path, job, table):
    whole = job(spark, sf0001)
    rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
    for name, part in (("new", "ingested_at >= '2022-06-01'"), ("old", "ingested_at < '2022-06-01'")):
        rows.where(part).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        merged = job(spark, f"{tmp_path}/{name}", f"{tmp_path}/target")
    assert merged.count() == whole.count()
    assert merged.exceptAll(whole).count() == 0


def test_empty_extract_has_its_rows(spark, tmp_path):
    folder = write_source(spark, GOLDEN_ROWS)
    spark.createDataFrame([], SOURCE["src_order_details"].schema).write.mode("overwrite").parquet(f"{folder}/src_order_details.parquet")
    assert rows_by(ingest_source(spark, folder))["src_order_details"].rows_read == 0
    profile = source_checks.profile_source_tables(spark, folder).where("table_name = 'src_order_details'").collect()
    assert {r.column_name: r.rows for r in profile} == dict.fromkeys(SOURCE["src_order_details"].columns, 0)


def test_total_row_over_nothing(spark):
    none = spark.createDataFrame([], "a string, b int, value int")
    for kind in ("cube", "rollup"):
        assert [tuple(r) for r in subtotals(none, ["a", "b"], "value", "total", kind).collect()] == [(None, None, None)]


def test_casts_that_lose_something_are_reported(spark):
    spec = SOURCE["src_order"]
    given = {"order_id": "1", "order_date": "2022-01-01 10:00", "required_date": "2022-01-02", "freight_cost": "5.7", "customer_id": "12"}
    text = spark.createDataFrame([tuple(given.get(c) for c in spec.columns)], ", ".join(f"{c} string" for c in spec.columns))
    _, errors = conform_types(text, spec)
    assert {r.column_name for r in errors.collect()} == {"order_date", "freight_cost"}
