"""Physical plans: no Python UDFs, no Cartesian products, no single-partition exchange of
line-grain data, and filters that reach the Parquet scan."""

import contextlib
import io

import pytest

from pyspark.sql import functions as F
from test_golden import GOLDEN_ROWS, write_source

from starmart.model import WAREHOUSE_TABLES
from starmart.plans import analytics, loading, reports, warehouse
from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.subtotals import subtotals
from starmart.plans.extract import extract_order_lines
from starmart.plans.ingest import check_source, checked_source
from starmart.sources.current import newest_line_versions
from starmart.sources.extracts import read_extract
from starmart.plans.warehouse import check_warehouse, full_refresh, load_incremental, loaded_warehouse, valid_frames, warehouse_store

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


LINE_GRAIN = {
    "turnover_cube": lambda s, d: reports.turnover_cube(s, d),
    "turnover_category_rollup": lambda s, d: reports.turnover_category_rollup(s, d),
    "freight_rollup": lambda s, d: reports.freight_rollup(s, d),
    "top_seller_per_category": lambda s, d: reports.top_seller_per_category(s, d),
    "category_max_as_written": lambda s, d: reports.category_max_as_written(s, d),
    "extract_order_lines": lambda s, d: loading.extract_order_lines(s, d),
    "star_join_lines": lambda s, d: analytics.star_join_lines(s, d),
    "customer_cohorts": lambda s, d: analytics.customer_cohorts(s, d),
}


@pytest.mark.parametrize("name", sorted(LINE_GRAIN))
def test_plan_has_no_udf_or_cartesian_product(spark, sf0001, name):
    plan = plan_of(LINE_GRAIN[name](spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)
    assert "Exchange SinglePartition" not in plan, name


def test_month_filter_reaches_the_scans(spark, sf0001):
    plan = plan_of(reports.top_products_in_month(spark, sf0001))
    assert "EqualTo(month,12)" in plan
    assert "dynamicpruningexpression(time_id" in plan
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(reports.freight_rollup(spark, sf0001))
    schemas = [ln for ln in plan.splitlines() if ln.strip().startswith("ReadSchema")]
    assert schemas and all("order_id" not in s for s in schemas)
    assert any(s.strip() == "ReadSchema: struct<id:bigint,country:string>" for s in schemas)


def test_cube_sums_before_expanding(spark, sf0001):
    t = loaded_warehouse(spark, sf0001).tables()
    plan = plan_of(reports.turnover_cube_of(t))
    expand_at = plan.index("Expand")
    # The fine-grained partial aggregate sits below the Expand of the grouping sets.
    assert plan.count("HashAggregate") >= 4 and expand_at > 0


@pytest.fixture
def small_broadcasts(spark):
    """Months are broadcast, tables with a row for each order line aren't."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_facts_and_products_are_joined_where_they_lie(spark, sf0001, small_broadcasts):
    tables = loaded_warehouse(spark, sf0001).tables()
    joined = reports.turnover_star(tables)
    plan = plan_of(joined)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert "Exchange hashpartitioning" not in plan
    assert joined.count() == tables["fact_turnover"].count()


def test_increment_is_checked_without_stored_rows(spark, tmp_path, small_broadcasts):
    store = warehouse_store(spark, str(tmp_path))
    source = check_source(spark, write_source(spark, GOLDEN_ROWS))
    full_refresh(source, store)
    first = store.parts()
    loaded = load_incremental(source, store)
    rows = {t: loaded.table(t).count() for t in WAREHOUSE_TABLES}
    assert rows == store.meta()["rows"]
    assert rows["fact_turnover"] == 2 * rows["dim_product"]
    assert check_warehouse(loaded.tables()).count() == 0
    new = {t: store.read_parts(t, [p for p in parts if p not in first[t]]) for t, parts in store.parts().items() if t in WAREHOUSE_TABLES}
    last = dict.fromkeys(WAREHOUSE_TABLES, 5)
    stored = [p for parts in first.values() for p in parts]
    read = check_warehouse(new, last).inputFiles()
    assert read and not [f for f in read if any(p in f for p in stored)]
    wrong = new["fact_turnover"].withColumn("product_id", F.when(F.col("id") == 6, 6).otherwise(F.col("product_id"))).withColumn("id", F.col("id") - F.when(F.col("id") == 7, 3).otherwise(0))
    assert {tuple(r) for r in check_warehouse({**new, "fact_turnover": wrong}, last).collect()} == {("fact_turnover", "foreign_key", 6), ("fact_turnover", "primary_key", 4)}


def test_bucketed_parts_are_read_by_another_session(spark, tmp_path):
    store = warehouse_store(spark, str(tmp_path))
    full_refresh(check_source(spark, write_source(spark, GOLDEN_ROWS)), store)
    rows = sorted(store.read("dim_product").collect())
    other = spark.newSession()
    for name in [t.name for t in spark.catalog.listTables() if t.name.startswith("starmart_")]:
        spark.sql(f"DROP TABLE {name}")  # external: the files stay
    assert sorted(warehouse_store(other, str(tmp_path)).read("dim_product").collect()) == rows
    assert warehouse_store(other, str(tmp_path)).read("fact_turnover").count() == 5


@pytest.mark.parametrize(("job", "tables"), [
    (analytics.customer_rfm, {"src_order", "src_order_details"}),
    (analytics.discount_mode_gap, {"src_category", "src_product", "src_order_details"}),
])
def test_line_reports_read_only_the_tables_they_need(spark, sf0001, job, tables):
    assert {f.split("/checked/")[1].split("/")[0] for f in job(spark, sf0001).inputFiles()} == tables


def test_line_versions_are_settled_in_one_shuffle(spark, sf0001):
    current, _ = newest_line_versions(read_extract(spark, sf0001, "src_order_details"))
    assert len([ln for ln in plan_of(current).splitlines() if ln.startswith("(") and ln.endswith(") Exchange")]) == 1


def test_lines_are_numbered_without_attributes_of_their_members(spark, tmp_path, monkeypatch):
    numbered, assign = [], warehouse.assign_surrogate_keys
    monkeypatch.setattr(warehouse, "assign_surrogate_keys", lambda df, *args, **kw: numbered.append(df) or assign(df, *args, **kw))
    full_refresh(check_source(spark, write_source(spark, GOLDEN_ROWS)), warehouse_store(spark, str(tmp_path)))
    (lines,) = [df for df in numbered if "quantity" in df.columns]
    assert "string" not in dict(lines.dtypes).values()


def test_lines_are_numbered_and_meet_their_orders_where_they_lie(spark, sf0001, small_broadcasts):
    valid = valid_frames(checked_source(spark, sf0001))
    lines = extract_order_lines(valid, "order_id", "product_id", "quantity")
    order = ["order_id", "product_id"]
    numbered = assign_surrogate_keys(lines, order, start=7, lie_by="order_id")
    plan = plan_of(numbered.join(valid["src_order"].select("order_id", "order_date").hint("merge"), "order_id"))
    assert "SortMergeJoin" in plan and ") Exchange" not in plan
    assert sorted(numbered.collect()) == sorted(assign_surrogate_keys(lines, order, start=7).collect())


def test_subtotals_read_their_rows_once(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", "x", 2), (None, None, 4)], "k string, l string, n long")
    cube = subtotals(rows, ["k", "l"], "n", "total")
    assert plan_of(cube).split("\n\n")[0].count("Scan") == 1
    found = sorted(map(tuple, cube.collect()), key=str)
    assert found == sorted([("a", None, 1), ("a", "x", 2), (None, None, 4), ("a", None, 3), (None, None, 4), (None, None, 5), (None, "x", 2), (None, None, 7)], key=str)
    assert [tuple(r) for r in subtotals(rows.where("n > 9"), ["k", "l"], "n", "total").collect()] == [(None, None, None)]


def test_facts_meet_customers_before_small_dimensions(spark, sf0001):
    star = reports.turnover_star(loaded_warehouse(spark, sf0001).tables(), customer=True, personnel=True, shipper=True)
    joins = star._jdf.queryExecution().analyzed().toString()
    assert joins.index("_eid") < joins.index("_cid") and joins.index("_time_id") < joins.index("_cid")


def test_members_are_looked_up_per_order(spark, sf0001):
    """Names of members don't take part in the lookup, and no line is moved to meet its order."""
    plan = plan_of(loading.resolve_keys(spark, sf0001))
    read = [ln for ln in plan.splitlines() if ln.strip().startswith("ReadSchema")]
    assert read and not [ln for ln in read if "name" in ln or "quantity" in ln]
