"""A folder of Parquet tables published together.

Data is never rewritten in place. Each write lands in a new part folder under
``<root>/data/<table>/``; a table is the list of its parts. Which parts make up the current
tables is recorded in a manifest, ``<root>/_manifest``, to which every publish appends one
row through Spark's job commit. Readers only follow the newest manifest row, so:

* several tables written by one job become visible together, when their manifest row lands;
* a job stopped part way leaves parts that no manifest names; they are never read, and a
  rerun writes new parts of its own;
* an append adds a part and publishes; earlier parts stay untouched;
* emptying a table publishes it with no parts.

Tables that are joined with each other on every read can be bucketed by their join key, so that Spark
joins them bucket by bucket without moving a row. Spark keeps bucketing in its catalog only, so each such part
has a table there; a session that lacks it declares it again from the part's folder.

One writer per store is assumed.
"""

from __future__ import annotations

import json
import re
import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("published_at_ms", T.LongType()),
    T.StructField("tables", T.StringType()),
    T.StructField("meta", T.StringType()),
])


def catalog_name(path: str) -> str:
    """Name of a bucketed part in Spark's catalog."""
    return "starmart_" + path.rsplit("part-", 1)[1]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_buckets(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` in buckets of ``key`` and return the written rows. Joins and groups on that
    key then work where the rows lie."""
    spark, name, number = df.sparkSession, f"starmart_{uuid.uuid4().hex[:16]}", shuffle_partitions(df.sparkSession)
    df.repartition(number, key).write.option("compression", "zstd").bucketBy(number, key).sortBy(key).format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


class TableStore:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                 partitioning: dict[str, str] | None = None, sole_writer: bool = False,
                 bucketing: dict[str, str] | None = None, measures: dict[str, dict[str, Column]] | None = None):
        """``sole_writer``: this object is the only writer of the store (a streaming job's own
        state), so the newest manifest row is kept in memory after each read or publish instead
        of being read back from storage every time. ``bucketing`` names the join key of tables that
        are stored in buckets. ``measures`` are aggregates of each table that are taken while a part is
        written, without another scan; ``measured`` then holds them by part."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.partitioning = partitioning or {}
        self.sole_writer = sole_writer
        self.bucketing = bucketing or {}
        self.measures = measures or {}
        self.measured: dict[str, dict] = {}
        self._known: tuple[int, dict[str, list[str]], dict] | None = None

    # -- manifest -------------------------------------------------------------------------
    def _manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _latest(self) -> tuple[int, dict[str, list[str]], dict]:
        if self.sole_writer and self._known is not None:
            return self._known
        latest = self._read_latest()
        if self.sole_writer:
            self._known = latest
        return latest

    def _read_latest(self) -> tuple[int, dict[str, list[str]], dict]:
        try:
            rows = (
                self.spark.read.schema(MANIFEST_SCHEMA).json(self._manifest_path())
                .orderBy(F.desc("version")).limit(1).collect()
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return 0, {}, {}
            raise
        if not rows:
            return 0, {}, {}
        meta = json.loads(rows[0]["meta"]) if rows[0]["meta"] else {}
        return rows[0]["version"], json.loads(rows[0]["tables"]), meta

    def version(self) -> int:
        return self._latest()[0]

    def parts(self) -> dict[str, list[str]]:
        return self._latest()[1]

    def meta(self) -> dict:
        """Small values published with the newest version (such as the last applied batch)."""
        return self._latest()[2]

    def history(self) -> DataFrame:
        """One row per published version: number, time, parts of each table, and metadata."""
        return self.spark.read.schema(MANIFEST_SCHEMA).json(self._manifest_path())

    def publish(self, changes: dict[str, list[str]], replace: bool = True,
                meta: dict | None = None, appends: dict[str, list[str]] | None = None) -> int:
        """Make ``changes`` current in one step: each named table gets exactly those parts
        (``replace``) or those parts added to its current ones; ``appends`` are always added.
        ``meta`` replaces the published metadata when given."""
        version, current, old_meta = self._latest()
        tables = dict(current)
        for table, parts in changes.items():
            tables[table] = list(parts) if replace else tables.get(table, []) + list(parts)
        for table, parts in (appends or {}).items():
            tables[table] = tables.get(table, []) + list(parts)
        row = [(version + 1, int(time.time() * 1000), json.dumps(tables, sort_keys=True),
                json.dumps(old_meta if meta is None else meta, sort_keys=True))]
        self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(
            self._manifest_path()
        )
        if self.sole_writer:
            self._known = (version + 1, tables, json.loads(row[0][3]))
        return version + 1

    # -- data -----------------------------------------------------------------------------
    def write_part(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a new, not yet visible part of ``table``; returns its folder."""
        name = f"part-{uuid.uuid4().hex[:16]}"
        schema = self.schemas.get(table)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if table in self.bucketing:
            number, key = self.buckets(), self.bucketing[table]
            path = f"{self.root}/data/{table}/{number}-buckets/{name}"
            df = df.repartition(number, key)
        else:
            path = f"{self.root}/data/{table}/{name}"
        seen = Observation() if table in self.measures else None
        if seen is not None:
            df = df.observe(seen, *[c.alias(n) for n, c in self.measures[table].items()])
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if table in self.partitioning:
            writer = writer.partitionBy(self.partitioning[table])
        if table in self.bucketing:
            writer.bucketBy(number, key).sortBy(key).format("parquet").option("path", path).saveAsTable(catalog_name(path))
        else:
            writer.parquet(path)
        if seen is not None:
            self.measured[path] = seen.get
        return path

    def buckets(self) -> int:
        """Buckets of each bucketed table: those of the parts that are current, else as many as a shuffle has partitions."""
        held = [int(n) for table, parts in self.parts().items() if table in self.bucketing
                for n in re.findall(r"/(\d+)-buckets/", " ".join(parts))]
        return max(held, default=shuffle_partitions(self.spark))

    def _bucketed(self, table: str, path: str) -> DataFrame:
        name = catalog_name(path)
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schemas[table].fields)
            number, key = re.search(r"/(\d+)-buckets/", path)[1], self.bucketing[table]
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                           f"INTO {number} BUCKETS LOCATION '{path}'")
        return self.spark.table(name)

    def read(self, table: str) -> DataFrame:
        parts = self.parts().get(table)
        if parts is None:
            raise KeyError(f"table {table!r} has never been published in {self.root}")
        return self.read_parts(table, parts)

    def read_parts(self, table: str, parts: list[str]) -> DataFrame:
        schema = self.schemas[table]
        if not parts:
            return self.spark.createDataFrame([], schema)
        # Spark may take a union of bucketed tables as dealt out by key when it isn't, and then groups a key once per part.
        bucketed = table in self.bucketing and len(parts) == 1
        if table not in self.partitioning and not bucketed:
            return self.spark.read.schema(schema).parquet(*parts).select(*schema.names)
        # Each part is its own partitioned folder; read them one by one and union.
        read = (lambda p: self._bucketed(table, p)) if bucketed else self.spark.read.schema(schema).parquet
        frames = [read(p).select(*schema.names) for p in parts]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    # -- operations -------------------------------------------------------------------------
    def replace_all(self, frames: dict[str, DataFrame]) -> dict[str, list[str]]:
        """Write every frame, then publish all of them together."""
        written = {table: [self.write_part(table, df)] for table, df in frames.items()}
        self.publish(written, replace=True)
        return written

    def append(self, table: str, df: DataFrame) -> str:
        part = self.write_part(table, df)
        self.publish({table: [part]}, replace=False)
        return part

    def truncate(self, tables: list[str]) -> None:
        self.publish({t: [] for t in tables}, replace=True)

    def unpublished_parts(self) -> list[tuple[str, str]]:
        """(table, part) of every part folder that no manifest version ever named: the output
        of writers that stopped before publishing. Readers never see these parts; they are
        listed, not deleted."""
        try:
            files = (
                self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .load(f"{self.root}/data").select("path")
            )
            on_disk = {
                (r.table, r.part) for r in files.select(
                    F.regexp_extract("path", r"/data/([^/]+)/(?:\d+-buckets/)?(part-[0-9a-f]+)/", 1).alias("table"),
                    F.regexp_extract("path", r"/data/([^/]+)/(?:\d+-buckets/)?(part-[0-9a-f]+)/", 2).alias("part"),
                ).where(F.col("part") != "").distinct().collect()
            }
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        published = set()
        try:
            for row in self.spark.read.schema(MANIFEST_SCHEMA).json(self._manifest_path()).collect():
                for table, parts in json.loads(row["tables"]).items():
                    published.update((table, part.rstrip("/").rsplit("/", 1)[-1]) for part in parts)
        except Exception as exc:
            if not ("PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)):
                raise
        return sorted(on_disk - published)
