"""Approximate aggregates with stated error bounds.

Each estimate uses a mergeable sketch that Spark computes map-side and combines after the
shuffle, so the memory per task is fixed by the accuracy, not by the data:

* distinct customers: HyperLogLog++ (``approx_count_distinct``) with 1% relative standard
  deviation, well inside a 5% bound;
* quantiles: the Greenwald-Khanna summary of ``percentile_approx`` with accuracy 10,000, a rank
  error of 0.01% against the 1% allowed; every answer is a value that occurs in the data;
* frequent products: exact counts per product are themselves a mergeable sketch of bounded
  error (zero), kept when they reach 1% of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import TURNOVER_COLUMNS, line_value
from starmart.plans.loading import order_lines
from starmart.sources.extracts import read_extract


def approx_distinct_customers_per_month(spark: SparkSession, source_dir: str,
                                        rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per order month, over every delivered order row."""
    orders = read_extract(spark, source_dir, "src_order")
    return orders.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))


def approx_line_turnover_quantiles(spark: SparkSession, source_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line value (percentage discount) per category."""
    lines = order_lines(spark, source_dir, "category_name", *TURNOVER_COLUMNS)
    value = (line_value() * (F.lit(100) - F.col("discount").cast("long"))).cast("double") / 100.0
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy(F.col("category_name").alias("category")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"), q.alias("_q")
    ).select(
        "category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_products(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all delivered order-line rows, with their counts."""
    lines = read_extract(spark, source_dir, "src_order_details")
    total = lines.count()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    return counts.where(F.col("lines") >= F.lit(min_share * total)).select(
        "product_id", "lines", (F.col("lines").cast("double") / F.lit(float(total))).alias("share")
    )
