"""Analytic reports on the warehouse and the valid source.

Everything here is a star join followed by aggregation. Measures are first summed at the
finest grain the report needs (usually per month, category, employee or customer), and only
those small results feed windows, pivots, rollups and rankings; no window is partitioned by a
key whose group can grow with the data without such a reduction first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.measures import TURNOVER_COLUMNS, line_value, month_index, turnover_percent, turnover_truncate
from starmart.model import MONEY_SUM
from starmart.operators.hierarchy import descendants, walk_to_top
from starmart.operators.subtotals import subtotals
from starmart.plans.ingest import checked_source
from starmart.plans.loading import order_lines
from starmart.plans.reports import turnover_star
from starmart.plans.warehouse import loaded_warehouse, valid_frames
from starmart.sources.extracts import read_extract

Tables = dict[str, DataFrame]


def _wh(spark: SparkSession, source_dir: str) -> Tables:
    return loaded_warehouse(spark, source_dir).tables()


def _valid(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return valid_frames(checked_source(spark, source_dir))


def _monthly(t: Tables, *by: str) -> DataFrame:
    """Turnover per (by..., time_id) summed on the fact side, then labelled with its month."""
    months = t["dim_time"].select(F.col("id").alias("time_id"), "year", "quarter", "month")
    if by:
        star = turnover_star(t, time=False)
        grouped = star.groupBy(*by, "time_id")
    else:
        grouped = t["fact_turnover"].groupBy("time_id")
    return grouped.agg(F.sum("turnover").alias("total")).join(months, "time_id")


# -- time series -----------------------------------------------------------------------------

def month_over_month_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category and order month: turnover, the previous calendar month's, and the change."""
    m = _monthly(_wh(spark, source_dir), "category").groupBy("category", "year", "month").agg(
        F.sum("total").cast(MONEY_SUM).alias("total_turnover")
    ).withColumn("_idx", month_index("year", "month"))
    prev = m.select("category", (F.col("_idx") + 1).alias("_idx"),
                    F.col("total_turnover").alias("prev_turnover"))
    return m.join(prev, ["category", "_idx"], "left").select(
        "category", "year", "month", "total_turnover", "prev_turnover",
        (F.col("total_turnover") - F.col("prev_turnover")).cast("decimal(26,2)").alias("change"),
    )


def running_turnover_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly turnover with the cumulative turnover since the first month."""
    m = _monthly(_wh(spark, source_dir)).select(
        "year", "month", F.col("total").cast(MONEY_SUM).alias("total_turnover")
    )
    # One row per calendar month: a bounded window.
    upto = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return m.withColumn("running_total", F.sum("total_turnover").over(upto).cast(MONEY_SUM))


def turnover_by_year_quarter_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover along the time hierarchy, with quarter, year and grand subtotals."""
    m = _monthly(_wh(spark, source_dir)).select("year", "quarter", "month", "total")
    return subtotals(m, ["year", "quarter", "month"], "total", "total_turnover", "rollup")


def freight_by_ship_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight cost and number of orders per calendar month of shipping."""
    t = _wh(spark, source_dir)
    months = t["dim_time"].select(F.col("id").alias("time_id"), "year", "month")
    return (
        t["fact_freight_cost"].groupBy("time_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("freight_cost").alias("total_cost"))
        .join(months, "time_id")
        .select("year", "month", F.col("orders").cast("long"),
                F.col("total_cost").cast(MONEY_SUM).alias("total_cost"))
    )


def category_quarter_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover per category with one column per quarter of the year, years pooled."""
    m = _monthly(_wh(spark, source_dir), "category")
    pivot = m.groupBy("category").pivot("quarter", [1, 2, 3, 4]).agg(F.sum("total"))
    return pivot.select(
        "category", *[F.col(str(q)).cast(MONEY_SUM).alias(f"q{q}") for q in (1, 2, 3, 4)]
    )


# -- members ----------------------------------------------------------------------------------

def top_customers_by_turnover(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k customer members with the highest turnover."""
    t = _wh(spark, source_dir)
    per_member = t["fact_turnover"].groupBy("customer_id").agg(F.sum("turnover").alias("total"))
    ranked = per_member.join(
        t["dim_customer"].select(F.col("id").alias("customer_id_key"), F.col("customer_id").alias("source_id"),
                                 "name", "country"),
        F.col("customer_id") == F.col("customer_id_key"),
    ).select(F.col("source_id").alias("customer_id"), "name", "country",
             F.col("total").cast(MONEY_SUM).alias("total_turnover"))
    order = [F.desc("total_turnover"), F.asc("customer_id")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "name", "country", "total_turnover")


def country_turnover_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover per customer country (as stored) and its share of all turnover."""
    t = _wh(spark, source_dir)
    per_member = t["fact_turnover"].groupBy("customer_id").agg(F.sum("turnover").alias("total"))
    per_country = per_member.join(
        t["dim_customer"].select(F.col("id").alias("customer_id"), "country"), "customer_id"
    ).groupBy("country").agg(F.sum("total").cast(MONEY_SUM).alias("total_turnover"))
    # One row per country: a bounded window gives the grand total.
    grand = F.sum("total_turnover").over(Window.partitionBy())
    return per_country.select(
        "country", "total_turnover",
        F.when(grand != 0, F.col("total_turnover").cast("double") / grand.cast("double")).alias("share"),
    )


def employee_rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees ranked by turnover within each order year; ties share a rank."""
    t = _wh(spark, source_dir)
    months = t["dim_time"].select(F.col("id").alias("time_id"), "year")
    per = (
        t["fact_turnover"].groupBy("personnel_id", "time_id").agg(F.sum("turnover").alias("s"))
        .join(months, "time_id")
        .join(t["dim_personnel"].select(
            F.col("id").alias("personnel_id"), F.col("personnel_id").alias("source_id"), "last_name"
        ), "personnel_id")
        .groupBy("year", "source_id", "last_name")
        .agg(F.sum("s").cast(MONEY_SUM).alias("total_turnover"))
    )
    # After aggregation a year holds one row per employee: a bounded window.
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("total_turnover")))
    return per.select("year", F.col("source_id").alias("personnel_id"), "last_name",
                      "total_turnover", rank.cast("int").alias("rank"))


def turnover_by_supplier_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover by supplier country and supplier name, with country subtotals."""
    star = turnover_star(_wh(spark, source_dir), time=False).select(
        F.col("supplier_country").alias("country"), "supplier", "turnover"
    )
    return subtotals(star, ["country", "supplier"], "turnover", "total_turnover", "rollup")


def star_join_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per turnover fact with its members' attributes."""
    star = turnover_star(_wh(spark, source_dir), customer=True, personnel=True, shipper=True)
    return star.select(
        "id", F.col("name").alias("product_name"), "category", "supplier", "customer_name",
        "country", "last_name", "shipper_name", "year", "month", "quantity", "turnover",
    )


def discount_mode_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category (and overall): turnover under the integer discount rule, with the real
    percentage discount, and the gap between them."""
    lines = order_lines(spark, source_dir, "category_name", *TURNOVER_COLUMNS).select(
        "category_name", turnover_truncate().alias("t"), turnover_percent().alias("p")
    )
    per = lines.groupBy("category_name").agg(F.sum("t").alias("t"), F.sum("p").alias("p"))
    return per.rollup("category_name").agg(
        F.sum("t").cast(MONEY_SUM).alias("turnover_truncate"),
        F.sum("p").cast(MONEY_SUM).alias("turnover_percent"),
    ).select(
        F.col("category_name").alias("category"), "turnover_truncate", "turnover_percent",
        (F.col("turnover_truncate") - F.col("turnover_percent")).cast("decimal(26,2)").alias("gap"),
    )


def freight_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight beside turnover per category: an order's freight is divided among its lines by
    their value before any discount.

    Lines are summed per order and category first, so an order has no more rows than there are
    categories."""
    lines = order_lines(spark, source_dir, "order_id", "category_name", "freight_cost", *TURNOVER_COLUMNS)
    per = lines.groupBy("order_id", "category_name").agg(
        F.sum(line_value()).alias("_value"), F.sum(turnover_truncate()).alias("_t"), F.max("freight_cost").alias("_cost")
    )
    whole = F.sum("_value").over(Window.partitionBy("order_id"))
    return (
        per.withColumn("_part", F.col("_cost").cast("double") * F.col("_value") / whole)
        .groupBy(F.col("category_name").alias("category"))
        .agg(F.count(F.lit(1)).cast("long").alias("orders"), F.sum("_part").alias("freight"),
             F.sum("_t").cast(MONEY_SUM).alias("total_turnover"))
        .withColumn("freight_ratio", F.when(F.col("total_turnover") != 0, F.col("freight") / F.col("total_turnover").cast("double")))
    )


# -- customers ----------------------------------------------------------------------------------

def turnover_by_city_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover by the country and city where customers were based when they ordered: the newest
    version of the customer delivered by the order day (UTC), or the first one if none was.

    Orders are summed per customer and day before they meet the customer's versions, so that a
    customer with a large share of all orders brings few rows to the join."""
    lines = order_lines(spark, source_dir, "customer_id", "order_date", "order_id", *TURNOVER_COLUMNS)
    per_order = lines.groupBy("customer_id", "order_date", "order_id").agg(
        F.sum(turnover_truncate()).alias("_t"))
    days = per_order.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"), F.sum("_t").alias("_t"))
    versions = read_extract(spark, source_dir, "src_customer").select(
        "customer_id", F.struct("ingested_at", "country", "city").alias("_version"),
        F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int")).alias("_day"),
    )
    by_then = F.max(F.when(F.col("_day") <= F.col("order_date"), F.col("_version")))
    based = days.join(versions, "customer_id").groupBy("customer_id", "order_date", "_n", "_t").agg(
        F.coalesce(by_then, F.min("_version")).alias("_at"))
    return based.groupBy(F.col("_at.country").alias("country"), F.col("_at.city").alias("city")).agg(
        F.sum("_n").cast("long").alias("orders"), F.sum("_t").cast(MONEY_SUM).alias("total_turnover"))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: last order date, days since it, number of orders and turnover."""
    lines = order_lines(spark, source_dir, "customer_id", "order_date", "order_id", *TURNOVER_COLUMNS)
    per = lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(turnover_truncate()).cast(MONEY_SUM).alias("turnover"),
    )
    reference_day = order_lines(spark, source_dir, "order_date").agg(F.max("order_date")).first()[0]
    return per.select(
        "customer_id", "last_order_date",
        F.datediff(F.lit(reference_day), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("orders").cast("long"), "turnover",
    )


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers grouped by the month of their first order: how many order in each later month."""
    lines = order_lines(spark, source_dir, "customer_id", "order_date")
    active = lines.select(
        "customer_id", month_index(F.year("order_date"), F.month("order_date")).alias("_m")
    ).distinct()
    # A customer's rows are its distinct order months: a bounded window per customer.
    cohort = F.min("_m").over(Window.partitionBy("customer_id"))
    return (
        active.withColumn("_c", cohort)
        .groupBy("_c", (F.col("_m") - F.col("_c")).alias("months_since"))
        .agg(F.count(F.lit(1)).cast("long").alias("customers"))
        .select(
            F.floor(F.col("_c") / 12).cast("int").alias("cohort_year"),
            (F.col("_c") % 12 + 1).cast("int").alias("cohort_month"),
            F.col("months_since").cast("int"), "customers",
        )
    )


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid customers without any loaded order line, with their number of valid orders."""
    valid = _valid(spark, source_dir)
    loaded = order_lines(spark, source_dir, "customer_id").distinct()
    orders = valid["src_order"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return (
        valid["src_customer"].join(loaded, "customer_id", "left_anti")
        .join(orders, "customer_id", "left")
        .select("customer_id", "company_name", "country",
                F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"))
    )


# -- source coverage -----------------------------------------------------------------------------

def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders with no valid line, whose freight never reaches the warehouse."""
    valid = _valid(spark, source_dir)
    return valid["src_order"].join(
        valid["src_order_details"].select("order_id"), "order_id", "left_anti"
    ).select("order_id", "customer_id", "shipper_id", "order_date", "freight_cost")


def unordered_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid catalog products on no valid order line."""
    valid = _valid(spark, source_dir)
    return (
        valid["src_product"].join(valid["src_order_details"].select("product_id"), "product_id", "left_anti")
        .join(valid["src_category"].select("category_id", "category_name"), "category_id")
        .select("product_id", "product", "category_name", "discontinued")
    )


def line_price_vs_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ordered product: lines, lines priced off the catalog, and the mean price ratio.

    Lines are counted per price before the join, so that a much sold product brings few rows to it."""
    valid = _valid(spark, source_dir)
    prices = valid["src_order_details"].groupBy("product_id", "price_per_unit").agg(F.count(F.lit(1)).alias("n"))
    ratio = F.col("price_per_unit").cast("double") / F.col("unit_price").cast("double")
    return (
        prices.join(valid["src_product"].select("product_id", "unit_price"), "product_id")
        .groupBy("product_id").agg(
            F.sum("n").alias("lines"),
            F.sum(F.when(F.col("price_per_unit") != F.col("unit_price"), F.col("n")).otherwise(0))
            .alias("off_catalog_lines"),
            (F.sum(F.col("n") * ratio) / F.sum("n")).alias("mean_price_ratio"),
        )
    )


def late_shipments_by_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shipper: valid orders, those shipped after the required date, share and mean delay."""
    valid = _valid(spark, source_dir)
    late = F.col("shipped_date") > F.col("required_date")
    delay = F.datediff("shipped_date", "required_date")
    return (
        valid["src_order"].groupBy("shipper_id").agg(
            F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late_orders"),
            F.avg(F.when(late, delay)).alias("mean_days_late"),
        )
        .join(valid["src_shipper"].select(
            "shipper_id", F.col("company_name").alias("shipper_name")), "shipper_id")
        .select("shipper_id", "shipper_name", F.col("orders").cast("long"),
                F.col("late_orders").cast("long"),
                (F.col("late_orders") / F.col("orders")).cast("double").alias("late_share"),
                F.col("mean_days_late").cast("double"))
    )


def namesake_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display names held by more than one product, customer or employee key."""
    valid = _valid(spark, source_dir)
    parts = [
        valid["src_product"].select(F.lit("product").alias("kind"), F.col("product").alias("name"),
                                    F.col("product_id").alias("key")),
        valid["src_customer"].select(F.lit("customer").alias("kind"), F.col("company_name").alias("name"),
                                     F.col("customer_id").alias("key")),
        valid["src_personnel"].select(F.lit("employee").alias("kind"), F.col("last_name").alias("name"),
                                      F.col("personnel_id").alias("key")),
    ]
    keys = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    return (
        keys.groupBy("kind", "name").agg(F.count(F.lit(1)).cast("long").alias("members"))
        .where(F.col("members") > 1)
    )


def late_arriving_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: delivered lines, those arriving over a day after their order was first
    delivered, and the longest such delay in hours."""
    orders = read_extract(spark, source_dir, "src_order")
    first = orders.groupBy("order_id").agg(
        F.min(F.struct("ingested_at", "order_date")).alias("_first")
    ).select("order_id", F.col("_first.ingested_at").alias("first"),
             F.col("_first.order_date").alias("order_date"))
    lines = read_extract(spark, source_dir, "src_order_details").distinct()
    delay_hours = (F.unix_micros("ingested_at") - F.unix_micros("first")).cast("double") / 3.6e9
    return (
        lines.select("order_id", "ingested_at").join(first, "order_id")
        .withColumn("_delay", delay_hours)
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).cast("long").alias("lines"),
             F.count_if(F.col("_delay") > 24.0).cast("long").alias("late_lines"),
             F.max("_delay").alias("max_delay_hours"))
    )


def basket_pairs(baskets: DataFrame, block: int = 256) -> DataFrame:
    """Every pair of products in each basket, as (order_id, product_a, product_b) with product_a < product_b.

    The products of a basket are dealt into blocks of about ``block``, and each block meets every other one in a join
    group of its own. So the pairs of a huge basket are spread over all tasks."""
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    dealt = baskets.join(sizes, "order_id").select(
        "order_id", "product_id", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int").alias("_own"),
        F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"))
    a = dealt.select("order_id", F.col("product_id").alias("product_a"), F.col("_own").alias("_a"), F.col("_other").alias("_b"))
    b = dealt.select("order_id", F.col("product_id").alias("product_b"), F.col("_other").alias("_a"), F.col("_own").alias("_b"))
    return a.join(b, ["order_id", "_a", "_b"]).where(F.col("product_a") < F.col("product_b")).select("order_id", "product_a", "product_b")


def pair_counts(baskets: DataFrame, k: int, huge: int = 256) -> DataFrame:
    """Pairs with the exact number of baskets that hold both products, among them the first k by baskets, then product ids.

    Only baskets of up to ``huge`` products have all their pairs listed; a pair from there is then looked up in the huge
    baskets. A pair of huge baskets alone can only be among the first k if it is so by huge baskets alone. Products that
    lie in the same huge baskets are alike in that, so the k + 1 smallest ids of each such class are enough."""
    sizes = baskets.groupBy("order_id").agg((F.count(F.lit(1)) > huge).alias("_huge"))
    large = baskets.join(sizes.where("_huge"), "order_id", "left_semi")
    small = baskets.join(sizes.where("NOT _huge"), "order_id", "left_semi")
    pair = ["product_a", "product_b"]
    listed = basket_pairs(small, huge).groupBy(*pair).agg(F.count(F.lit(1)).alias("_n"))

    held = large.groupBy("product_id").agg(F.sort_array(F.collect_set("order_id")).alias("_in"))
    alike = Window.partitionBy("_in").orderBy("product_id")
    first = held.withColumn("_place", F.row_number().over(alike)).where(F.col("_place") <= k + 1).select("product_id")
    best = (
        basket_pairs(large.join(first, "product_id", "left_semi")).groupBy(*pair).agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), *pair).limit(k).select(*pair, F.lit(0).cast("long").alias("_n"))
    )
    both = listed.unionByName(best)
    a = large.select("order_id", F.col("product_id").alias("product_a"))
    b = large.select("order_id", F.col("product_id").alias("product_b"))
    looked_up = both.select(*pair).distinct().join(a, "product_a").join(b, ["order_id", "product_b"]).select(*pair, F.lit(1).cast("long").alias("_n"))
    return both.unionByName(looked_up).groupBy(*pair).agg(F.sum("_n").alias("orders"))


def top_pairs(baskets: DataFrame, k: int) -> DataFrame:
    """The k product pairs on the most baskets, exactly, as (product_a, product_b, orders).

    A pair on n baskets needs both products on at least n baskets. So only products reaching a
    threshold t are paired within a basket, and once at least k pairs reach t those are the
    top k. The threshold starts at the basket count of the m-th most frequent product (m
    products give the first m(m-1)/2 >= k pairs) and drops to the k-th best pair count seen,
    or halves, until k pairs reach it; t = 1 pairs every product. The pairs of a huge basket are
    never all listed (see ``pair_counts``).
    """
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).persist()
    m = 2
    while m * (m - 1) // 2 < k:
        m += 1
    ranked = per_product.orderBy(F.desc("_n")).limit(m).collect()
    threshold = ranked[-1]["_n"] if ranked else 1
    order = [F.desc("orders"), F.asc("product_a"), F.asc("product_b")]
    while True:
        frequent = per_product.where(F.col("_n") >= threshold).select("product_id")
        pairs = pair_counts(baskets.join(frequent, "product_id", "left_semi"), k)
        best = pairs.orderBy(*order).limit(k).persist()
        found = best.collect()
        if threshold <= 1 or (len(found) == k and found[-1]["orders"] >= threshold):
            per_product.unpersist()
            return best
        best.unpersist()
        kth = found[-1]["orders"] if len(found) == k else 0
        threshold = max(1, min(threshold - 1, kth) if kth else threshold // 2)


def ranked_pairs(baskets: DataFrame, k: int) -> DataFrame:
    """The k product pairs of ``top_pairs`` with their rank and their share of all baskets."""
    total = baskets.select("order_id").distinct().count()
    order = [F.desc("orders"), F.asc("product_a"), F.asc("product_b")]
    return top_pairs(baskets, k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_a", "product_b", "orders",
        (F.col("orders").cast("double") / F.lit(float(total))).alias("support"),
    )


def product_pairs_in_orders(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The k product pairs found together on the most orders, with their support."""
    return ranked_pairs(_valid(spark, source_dir)["src_order_details"].select("order_id", "product_id").distinct(), k)


def product_pairs_in_delivery(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The k product pairs found together on the most orders of a new delivery, as delivered. One order, such as the
    first stock of a store, may hold nearly every product."""
    lines = spark.read.parquet(f"{source_dir.rstrip('/')}/src_new_order_details.parquet")
    return ranked_pairs(lines.select("order_id", "product_id").distinct(), k)


# -- hierarchy ----------------------------------------------------------------------------------

def supervisor_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every employee: the top of its supervisor chain, the steps to it, and whether the
    chain ends at a supervisor that does not exist."""
    return walk_to_top(read_extract(spark, source_dir, "src_personnel"))


def team_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every valid employee: own turnover, team size and turnover of the whole team."""
    employees = _valid(spark, source_dir)["src_personnel"].select("personnel_id", "supervisor_id")
    t = _wh(spark, source_dir)
    own = (
        t["fact_turnover"].groupBy("personnel_id").agg(F.sum("turnover").alias("s"))
        .join(t["dim_personnel"].select(
            F.col("id").alias("personnel_id"), F.col("personnel_id").alias("source_id")), "personnel_id")
        .groupBy("source_id").agg(F.sum("s").alias("own"))
        .withColumnRenamed("source_id", "personnel_id")
    )
    own_all = employees.select("personnel_id").join(own, "personnel_id", "left").select(
        "personnel_id", F.coalesce(F.col("own"), F.lit(0)).cast(MONEY_SUM).alias("own_turnover")
    )
    team = descendants(employees).join(
        own_all.select(F.col("personnel_id").alias("descendant"), F.col("own_turnover").alias("_sub")),
        "descendant",
    ).groupBy("ancestor").agg(
        F.count(F.lit(1)).alias("team_size"), F.sum("_sub").alias("_team")
    ).withColumnRenamed("ancestor", "personnel_id")
    return own_all.join(team, "personnel_id", "left").select(
        "personnel_id", "own_turnover",
        F.coalesce(F.col("team_size"), F.lit(0)).cast("long").alias("team_size"),
        (F.col("own_turnover") + F.coalesce(F.col("_team"), F.lit(0))).cast(MONEY_SUM).alias("team_turnover"),
    )
