"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.session import new_workspace


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once to a new folder under the shared root and read from there: later
    jobs don't repeat the work, also if an executor is lost, and know the table's size."""
    folder = new_workspace(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
