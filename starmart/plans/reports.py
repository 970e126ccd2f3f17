"""Business reports over the loaded star schema.

Reports join facts to dimensions by surrogate key only. Spark broadcasts the dimensions whose
measured size is small (months, employees, shippers); the product dimension has one row per
order line like the turnover fact, and the two are joined bucket by bucket, without a shuffle; the
customer dimension grows with the data and is joined by shuffle, with adaptive execution splitting a hot customer. Names, months and
countries are grouped as stored, so namesakes merge and months pool across years.

Each report exists twice: as a function of warehouse tables, and as a job of
``(spark, source_dir)`` that loads the warehouse from a source folder (once per session) and
runs the report on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.subtotals import subtotals
from starmart.plans.warehouse import loaded_warehouse

Tables = dict[str, DataFrame]


def _months(t: Tables) -> DataFrame:
    return (t["dim_time"].select(
        F.col("id").alias("_time_id"), "year", "quarter", "month"
    ))


def turnover_star(t: Tables, product: bool = True, customer: bool = False,
                  personnel: bool = False, shipper: bool = False, time: bool = True) -> DataFrame:
    """Turnover facts with the requested dimensions' attributes joined on surrogate keys.

    Customers come before the small dimensions: if the facts must move to meet them, they don't carry names that can be
    looked up afterwards."""
    df = t["fact_turnover"]
    if product:
        df = df.join(
            t["dim_product"].select(
                F.col("id").alias("_pid"), "name", "quantity", "category", "supplier",
                F.col("country").alias("supplier_country"),
            ),
            F.col("product_id") == F.col("_pid"),
        ).drop("_pid")
    if customer:
        df = df.join(
            t["dim_customer"].select(
                F.col("id").alias("_cid"), F.col("name").alias("customer_name"), "country"
            ),
            F.col("customer_id") == F.col("_cid"),
        ).drop("_cid")
    if time:
        df = df.join(_months(t), F.col("time_id") == F.col("_time_id")).drop("_time_id")
    if personnel:
        df = df.join(
            (t["dim_personnel"].select(
                F.col("id").alias("_eid"), F.col("personnel_id").alias("employee_id"), "last_name"
            )),
            F.col("personnel_id") == F.col("_eid"),
        ).drop("_eid")
    if shipper:
        df = df.join(
            (t["dim_shipper"].select(F.col("id").alias("_sid"), F.col("name").alias("shipper_name"))),
            F.col("shipper_id") == F.col("_sid"),
        ).drop("_sid")
    return df


# -- report a ----------------------------------------------------------------------------------

def top_products_in_month_of(t: Tables, month: int = 12, k: int = 5) -> DataFrame:
    """The k product names with the most units ordered in ``month`` of any year."""
    in_month = (
        t["dim_time"].where(F.col("month") == month).select(F.col("id").alias("_time_id"))
    )
    facts = t["fact_turnover"].join(in_month, F.col("time_id") == F.col("_time_id"))
    units = (
        facts.join(
            t["dim_product"].select(F.col("id").alias("_pid"), "name", "quantity"),
            F.col("product_id") == F.col("_pid"),
        )
        .groupBy(F.col("name").alias("product_name"))
        .agg(F.sum("quantity").cast("long").alias("total_quantity"))
    )
    top = units.orderBy(F.desc("total_quantity"), F.asc("product_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_quantity"), F.asc("product_name")))
    return top.select("product_name", "total_quantity", rank.cast("int").alias("rank"))


# -- reports b, c, d -----------------------------------------------------------------------------

def turnover_cube_of(t: Tables) -> DataFrame:
    """Turnover by product name, order month and customer country, all eight grouping sets."""
    star = turnover_star(t, customer=True)
    return subtotals(star, ["name", "month", "country"], "turnover", "total_turnover", "cube")


def turnover_category_rollup_of(t: Tables) -> DataFrame:
    """Turnover per category and order month, with category subtotals and a grand total."""
    star = turnover_star(t)
    return subtotals(star, ["category", "month"], "turnover", "total_turnover", "rollup")


def turnover_cube_for_category_of(t: Tables, category: str = "toys") -> DataFrame:
    """Report b's cube within one category; one all-null row when nothing matches."""
    star = turnover_star(t, customer=True).where(F.col("category") == category)
    star = star.withColumnRenamed("name", "product_name")
    return subtotals(
        star, ["product_name", "month", "country"], "turnover", "total_turnover", "cube",
    )


# -- report e ----------------------------------------------------------------------------------

def freight_rollup_of(t: Tables) -> DataFrame:
    """Freight per shipper name and customer country, shipper subtotals and a grand total."""
    df = (
        t["fact_freight_cost"]
        .join(
            (t["dim_shipper"].select(F.col("id").alias("_sid"), F.col("name").alias("shipper_name"))),
            F.col("shipper_id") == F.col("_sid"),
        )
        .join(
            t["dim_customer"].select(F.col("id").alias("_cid"), "country"),
            F.col("customer_id") == F.col("_cid"),
        )
    )
    return subtotals(df, ["shipper_name", "country"], "freight_cost", "total_cost", "rollup")


# -- report f ----------------------------------------------------------------------------------

def top_seller_per_category_of(t: Tables) -> DataFrame:
    """Per category, the employee last names with the most units; tied leaders all kept."""
    quant = (
        turnover_star(t, personnel=True, time=False)
        .groupBy("category", "last_name")
        .agg(F.sum("quantity").cast("long").alias("quant"))
    )
    # One row per (category, last name) after aggregation: bounded by categories x employees.
    best = F.max("quant").over(Window.partitionBy("category"))
    return (
        quant.withColumn("max_quantity", best)
        .where(F.col("quant") == F.col("max_quantity"))
        .select("category", "last_name", "max_quantity")
    )


def category_max_as_written_of(t: Tables) -> DataFrame:
    """Report f exactly as first written: the product and employee dimensions are joined on
    their *source* keys to the facts' *surrogate* keys, and each category's maximum is paired
    with its smallest last name. Kept to reproduce the historical figures; the result depends on
    key numbering and is not a meaningful answer (use ``top_seller_per_category``).

    The product side is summed per source product before the join, which gives the same sums
    as joining every matching line without materialising the fan-out.
    """
    per_product = t["dim_product"].groupBy("product_id", "category").agg(
        F.sum("quantity").alias("_units")
    )
    employees = t["dim_personnel"].select(
        F.col("personnel_id").alias("_source_employee"), "last_name"
    )
    quant = (
        t["fact_turnover"].select(F.col("product_id").alias("_fp"), F.col("personnel_id").alias("_fe"))
        .join(per_product, F.col("_fp") == F.col("product_id"))
        .join(employees, F.col("_fe") == F.col("_source_employee"))
        .groupBy("category", "last_name")
        .agg(F.sum("_units").cast("long").alias("quant"))
    )
    return quant.groupBy("category").agg(
        F.min("last_name").alias("last_name"), F.max("quant").cast("long").alias("max_quantity")
    )


# -- jobs over a source folder ---------------------------------------------------------------------

def _tables(spark: SparkSession, source_dir: str) -> Tables:
    return loaded_warehouse(spark, source_dir).tables()


def top_products_in_month(spark: SparkSession, source_dir: str, month: int = 12, k: int = 5) -> DataFrame:
    """Report a: the five product names with the most units ordered in December."""
    return top_products_in_month_of(_tables(spark, source_dir), month, k)


def turnover_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report b: turnover by product name, order month and customer country, with subtotals."""
    return turnover_cube_of(_tables(spark, source_dir))


def turnover_category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report c: turnover per category and order month, with subtotals and a grand total."""
    return turnover_category_rollup_of(_tables(spark, source_dir))


def turnover_cube_for_category(spark: SparkSession, source_dir: str, category: str = "toys") -> DataFrame:
    """Report d: report b within one category (default ``toys``)."""
    return turnover_cube_for_category_of(_tables(spark, source_dir), category)


def freight_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report e: freight per shipper name and customer country, with subtotals."""
    return freight_rollup_of(_tables(spark, source_dir))


def top_seller_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report f: for each category, the best-selling employee last names."""
    return top_seller_per_category_of(_tables(spark, source_dir))


def category_max_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report f as originally written, kept for comparison with historical figures."""
    return category_max_as_written_of(_tables(spark, source_dir))


BUSINESS_REPORTS = {
    "top_products_in_month": top_products_in_month_of,
    "turnover_cube": turnover_cube_of,
    "turnover_category_rollup": turnover_category_rollup_of,
    "turnover_cube_for_category": turnover_cube_for_category_of,
    "freight_rollup": freight_rollup_of,
    "top_seller_per_category": top_seller_per_category_of,
}


