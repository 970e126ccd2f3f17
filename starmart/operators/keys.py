"""Dense surrogate keys and get-or-create dimension members.

Parquet tables have no identity columns, so members and facts are numbered here. The numbering
is a pure function of the rows and the ordering columns: ids are ``start + 1 .. start + n`` in
that order, whatever the partitioning of the input or the order in which rows arrive.

A global ``row_number()`` window would move every row through one task. For tables that grow
with the data the rows are instead range-partitioned on the ordering columns (the sample-based
boundaries split even a key that holds a large share of the rows, because the ordering columns
identify single rows), sorted within each range, and written as column files: a recomputed task can
never move a row to another range, and what reads the numbered rows later reads only the columns
it needs. The row counts of the ranges form a table with one row per
partition; its running sum gives each range's offset, and a row's id is its range offset plus
its position in the range.

Rows that already lie together by the first ordering column, such as lines by their order, are numbered where
they lie: only that column's values, each with its number of rows, are dealt into ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import new_workspace
from starmart.sources.store import write_buckets


def assign_surrogate_keys(
    df: DataFrame,
    order_by: list[str | Column],
    start: int | Column = 0,
    id_col: str = "id",
    bounded: bool = False,
    lie_by: str | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows densely after ``start`` in ``order_by`` order.

    ``order_by`` should identify rows; ties get consecutive ids in an unspecified order.
    ``bounded=True`` is for inputs whose size is bounded by the model (a few thousand rows at
    most, such as months or the fixed reference tables): they are numbered with one window.
    ``lie_by`` names the first ordering column if the rows are stored in buckets of it; it must not be null.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    start_col = start if isinstance(start, Column) else F.lit(start)
    if bounded:
        return df.withColumn(
            id_col, (start_col + F.row_number().over(Window.orderBy(*order))).cast("long")
        )

    if lie_by:
        rank = F.row_number().over(Window.partitionBy(lie_by).orderBy(*order))
        return (
            df.join(_rows_before(df, lie_by), lie_by)
            .withColumn(id_col, (start_col + F.col("_before") + rank).cast("long")).drop("_before")
        )

    path = new_workspace(df.sparkSession, "numbered")
    dealt = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    dealt.write.parquet(path, compression="zstd")
    ranged = df.sparkSession.read.schema(dealt.schema).parquet(path)
    # One row per range: bounded by the number of partitions, never by the data.
    ranges = ranged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(
        "_range", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(
            id_col,
            (start_col + F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).cast("long"),
        )
        .drop("_range", "_pos", "_first", "_offset")
    )


def _rows_before(df: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``, the number of rows of ``df`` with a smaller one, stored in buckets of ``key``.

    The sorted values are cut into blocks of at most 65,536, so that neither the sums within blocks nor those
    over all blocks take much of one task's memory."""
    path = new_workspace(df.sparkSession, "numbered")
    dealt = (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(key).sortWithinPartitions(key)
        .withColumn("_block", F.shiftright(F.monotonically_increasing_id(), 16))
    )
    dealt.write.parquet(path, compression="zstd")
    sizes = df.sparkSession.read.schema(dealt.schema).parquet(path)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.groupBy("_block").agg(F.sum("_n").alias("_rows")).select("_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    smaller = Window.partitionBy("_block").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sizes.withColumn("_within", F.coalesce(F.sum("_n").over(smaller), F.lit(0)))
        .join(F.broadcast(blocks), "_block").select(key, (F.col("_offset") + F.col("_within")).alias("_before"))
    )
    return write_buckets(before, new_workspace(df.sparkSession, "rows-before"), key)


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest stored id (0 for an empty table): one scalar to the driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def merge_dimension(
    stored: DataFrame,
    incoming: DataFrame,
    attributes: list[str],
    order_by: list[str] | None = None,
    id_col: str = "id",
    bounded: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Get-or-create members matching on all ``attributes``.

    Every stored member keeps its row and id; each incoming attribute tuple not stored yet
    becomes a new member numbered after the stored maximum in ``order_by`` order (default:
    the attributes). Nothing is updated, so a changed attribute yields a second member.
    Returns ``(all_members, new_members)``.
    """
    new = incoming.select(*attributes).distinct().join(
        stored.select(*attributes), on=attributes, how="left_anti"
    )
    new = assign_surrogate_keys(
        new, order_by or attributes, start=max_id(stored, id_col), id_col=id_col, bounded=bounded
    ).select(id_col, *attributes)
    members = stored.select(id_col, *attributes).unionByName(new)
    return members, new
