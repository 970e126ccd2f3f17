"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for each node of
    ``links`` (long columns a and b) that isn't itself the smallest.

    Links are moved to smaller nodes until each node has one link, to the smallest of its component.
    Long chains shorten by a constant factor each time, and no step has more rows
    than links. Each step is written to the checkpoint folder."""
    ensure_checkpoint_dir(spark)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lower = wide.groupBy("a").agg(F.min("b").alias("least"))
        narrow = wide.join(lower, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        moved = narrow.select("link.*").where("a <> b").distinct().checkpoint()
        before, after = (x.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first() for x in (links, moved))
        links = moved
        if before == after:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
