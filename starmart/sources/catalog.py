"""Catalog namespaces for the source model and the star schema.

``create_source_schema`` and ``create_warehouse_schema`` drop and re-create the declared tables
of a namespace as empty external Parquet tables, so SQL users find every table with its
declared columns before the first load. ``register_warehouse`` exposes the current version of a
published warehouse under table names for ``spark.sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import SOURCE, SOURCE_ORDER, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES


def _recreate(spark: SparkSession, database: str, location: str, schemas: dict) -> list[str]:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for table, schema in schemas.items():
        name = f"`{database}`.`{table}`"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{location}/{table}")
        spark.catalog.createTable(f"{database}.{table}", path=f"{location}/{table}",
                                  source="parquet", schema=schema)
        names.append(f"{database}.{table}")
    return names


def create_source_schema(spark: SparkSession, location: str, database: str = "oltp") -> list[str]:
    """Drop and re-create the eight source tables, empty, with their declared schemas."""
    return _recreate(spark, database, location, {t: SOURCE[t].schema for t in SOURCE_ORDER})


def create_warehouse_schema(spark: SparkSession, location: str, database: str = "dwh") -> list[str]:
    """Drop and re-create the seven star-schema tables, empty, with their declared schemas."""
    return _recreate(spark, database, location, {t: WAREHOUSE_SCHEMAS[t] for t in WAREHOUSE_TABLES})


def register_warehouse(tables: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Register the given warehouse tables as temporary views named ``prefix + table``."""
    names = []
    for table, df in tables.items():
        df.createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    return names
