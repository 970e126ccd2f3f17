"""Reading raw extracts of the order-entry database.

An extract is one Parquet dataset per source table, named after the table, as a warehouse load
receives it: nothing is validated yet. Reading checks the stored column names and types against
the declared schema (from the file footers, without scanning data) and fails on any mismatch,
so a changed upstream layout stops a load before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.concurrency import run_together
from starmart.model import SOURCE, SOURCE_ORDER, TableSpec


class SchemaMismatch(ValueError):
    """An extract's stored layout differs from the declared one."""


def extract_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def check_layout(stored: T.StructType, spec: TableSpec) -> None:
    """Raise unless ``stored`` has exactly the declared columns and types (nullability aside)."""
    found = {f.name: f.dataType for f in stored.fields}
    declared = {f.name: f.dataType for f in spec.schema.fields}
    missing = [c for c in declared if c not in found]
    extra = [c for c in found if c not in declared]
    wrong = [f"{c}: {found[c].simpleString()} (declared {declared[c].simpleString()})"
             for c in declared if c in found and found[c] != declared[c]]
    if missing or extra or wrong:
        raise SchemaMismatch(
            f"{spec.name}: missing {missing}, unexpected {extra}, mistyped {wrong}"
        )


def read_extract(
    spark: SparkSession,
    source_dir: str,
    table: str,
    as_of: str | None = None,
    check: bool = True,
) -> DataFrame:
    """Every row of one extract, with its declared schema.

    ``as_of`` (a timestamp literal) keeps only rows delivered at or before that instant, which
    reproduces the extract as an earlier load saw it; tables without delivery times are whole.
    """
    if table not in SOURCE:
        raise KeyError(f"unknown source table {table!r}")
    spec = SOURCE[table]
    path = extract_path(source_dir, table)
    if check:
        check_layout(spark.read.parquet(path).schema, spec)
    df = spark.read.schema(spec.schema).parquet(path)
    if as_of is not None and "ingested_at" in spec.columns:
        df = df.where(F.col("ingested_at") <= F.lit(as_of).cast("timestamp"))
    return df


def read_extracts(
    spark: SparkSession, source_dir: str, as_of: str | None = None
) -> dict[str, DataFrame]:
    """All eight extracts; every layout is checked (concurrently, from the file footers) before
    any frame is returned."""
    return run_together({
        table: (lambda table=table: read_extract(spark, source_dir, table, as_of=as_of))
        for table in SOURCE_ORDER
    })


def scan_source(spark: SparkSession, source_dir: str, table: str = "src_order") -> DataFrame:
    """Read a source extract by name, every delivered row unchanged."""
    return read_extract(spark, source_dir, table)
