"""Take in a delivery, refresh warehouse and reports, and tell which figures changed.

The warehouse is loaded from the stored source tables, not from the extracts, so accepted orders and lines reach
it, and refused ones don't. Reports are compared by their published versions: the old one stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import MONEY_SUM
from starmart.plans.deliveries import take_in_delivery
from starmart.plans.loading import refresh_and_report, refresh_stored, report_store
from starmart.session import new_workspace

#: The column of a report that holds its figure.
FIGURES = ("total_quantity", "total_turnover", "total_cost", "max_quantity")
LEVELS = ("level_1", "level_2", "level_3")


def _figures(name: str, report: DataFrame, run: str) -> DataFrame:
    """A report's rows in a common form: its other columns as text, and its figure under ``run``."""
    (figure,) = [c for c in report.columns if c in FIGURES]
    levels = [c for c in report.columns if c not in (figure, "rank")]
    levels += [None] * (len(LEVELS) - len(levels))
    return report.select(
        F.lit(name).alias("report_name"), F.lit(run).alias("run"),
        *[(F.col(c) if c else F.lit(None)).cast("string").alias(level) for c, level in zip(levels, LEVELS, strict=True)],
        F.col(figure).cast(MONEY_SUM).alias("value"),
    )


def report_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Each row that only one of two versions of the reports has, or whose figure differs: report_name, level_1 to
    level_3 (the row's other columns, null for subtotals and where the report has fewer), old_value and new_value.

    Both versions are grouped by their levels, which also pairs nulls; a changed rank alone isn't a change."""
    rows = [_figures(name, report, run) for run, reports in (("old", old), ("new", new)) for name, report in reports.items()]
    every = rows[0]
    for more in rows[1:]:
        every = every.unionByName(more)
    of = lambda run, column: F.when(F.col("run") == run, column)
    both = every.groupBy("report_name", *LEVELS).agg(
        F.max(of("old", F.col("value"))).alias("old_value"), F.max(of("new", F.col("value"))).alias("new_value"), F.count_distinct("run").alias("runs"))
    return both.where((F.col("runs") < 2) | ~F.col("old_value").eqNullSafe(F.col("new_value"))).drop("runs")


def refresh_after_delivery(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Add a folder's new orders and lines to the source tables stored in the target, refresh its warehouse and reports, and
    list every report figure that changed. An empty target is first filled from the folder's extracts, without the
    delivery. Taking in a delivery again changes no figure."""
    root = target_dir or new_workspace(spark, "refresh")
    reports = report_store(spark, root)
    if not reports.parts():
        refresh_and_report(spark, source_dir, root)
    before = reports.parts()
    take_in_delivery(spark, source_dir, f"{root}/source")
    after = refresh_stored(spark, root)
    return report_changes(*({name: spark.read.parquet(*paths) for name, paths in run.items()} for run in (before, after)))
