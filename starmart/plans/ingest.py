"""Validate and ingest the raw extracts into the valid source model.

Steps, per table and parents first:

1. read the extract with its declared schema (all eight layouts are checked before anything
   is written);
2. keep the current rows (newest delivery per key; all newest distinct rows for order lines);
3. evaluate every row rule in one projection and every reference with one left join against
   the parent's per-key status, which gives the foreign-key rule and the inherited rejection
   together;
4. stage the checked rows as a written table, so the children of a table read its status from
   storage instead of recomputing the chain, and a lost executor recomputes one table at most.

The employee hierarchy references itself; its rejection cascade is a fixpoint over a fixed-size
table (see ``operators.hierarchy.cascade_rejection``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.concurrency import run_together
from starmart.functions.measures import row_key
from starmart.model import SELF_REFERENCE, SOURCE, SOURCE_ORDER
from starmart.operators.hierarchy import cascade_rejection
from starmart.operators.quality import date_breaks, null_columns, range_breaks
from starmart.sources.current import current_rows
from starmart.sources.extracts import read_extracts
from starmart.sources.store import TableStore, write_buckets
from starmart.session import new_workspace

#: Orders and their lines are stored in buckets of the order, so that they meet without a shuffle.
BUCKETING = {"src_order": "order_id", "src_order_details": "order_id"}

FLAG_COLUMNS = ("conflict", "_nulls", "_ranges", "_dates", "_missing", "_self", "_rules",
                "_parent_bad", "_valid")


def _rules() -> F.Column:
    """Names of the rules a checked row breaks, from its flag columns."""
    pairs = [
        ("not_null", F.size("_nulls") > 0),
        ("primary_key", F.col("conflict")),
        ("foreign_key", F.size("_missing") > 0),
        ("self_reference", F.col("_self")),
        ("range", F.size("_ranges") > 0),
        ("date_order", F.size("_dates") > 0),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in pairs]), lambda x: x.isNotNull())


def _status(checked: DataFrame, key: str, one_row_per_key: bool) -> DataFrame:
    """Per parent key: present (the row exists) and whether it is valid."""
    if one_row_per_key:
        return checked.select(F.col(key).alias("_pkey"), F.col("_valid").alias("_pok"))
    return checked.groupBy(F.col(key).alias("_pkey")).agg(F.bool_and("_valid").alias("_pok"))


@dataclass
class CheckedSource:
    """Checked current rows of the eight extracts, staged under ``workdir``."""

    spark: SparkSession
    raw: dict[str, DataFrame]
    checked: dict[str, DataFrame]
    workdir: str
    outputs: dict[str, str] = field(default_factory=dict)

    def valid(self, table: str, keep_ingested_at: bool = False) -> DataFrame:
        cols = [c for c in SOURCE[table].columns if keep_ingested_at or c != "ingested_at"]
        return self.checked[table].where("_valid").select(*cols)

    def rejected(self, table: str) -> DataFrame:
        return self.checked[table].where(~F.col("_valid"))

    def violations(self) -> DataFrame:
        """One row per (table_name, rule, row_key) that a current row violates."""
        parts = []
        for table in SOURCE_ORDER:
            spec = SOURCE[table]
            parts.append(
                self.checked[table].where(F.size("_rules") > 0).select(
                    F.lit(table).alias("table_name"), F.explode("_rules").alias("rule"),
                    row_key(*spec.key).alias("row_key"),
                )
            )
        return _union(parts).distinct()

    def quarantine_rows(self) -> DataFrame:
        """Every rejected distinct current row with all of its reasons."""
        parts = []
        for table in SOURCE_ORDER:
            spec = SOURCE[table]
            reasons = F.array_sort(F.array_distinct(F.concat(
                F.col("_rules"),
                F.when(F.col("_parent_bad"), F.array(F.lit("parent_rejected")))
                .otherwise(F.array().cast("array<string>")),
            )))
            parts.append(
                self.rejected(table).select(
                    F.lit(table).alias("table_name"), row_key(*spec.key).alias("row_key"),
                    reasons.alias("reasons"),
                    F.to_json(F.struct(*spec.columns)).alias("row"),
                )
            )
        return _union(parts)

    def counts(self) -> DataFrame:
        zero = F.lit(0).cast("long")
        parts = [self.spark.createDataFrame([(t,) for t in SOURCE_ORDER], "table_name string").select(
            "table_name", *[zero.alias(c) for c in ("rows_read", "rows_valid", "rows_rejected")])]
        for table in SOURCE_ORDER:
            parts.append(self.raw[table].select(
                F.lit(table).alias("table_name"), F.lit(1).cast("long").alias("rows_read"),
                zero.alias("rows_valid"), zero.alias("rows_rejected"),
            ))
            parts.append(self.checked[table].select(
                F.lit(table).alias("table_name"), zero.alias("rows_read"),
                F.col("_valid").cast("long").alias("rows_valid"),
                (~F.col("_valid")).cast("long").alias("rows_rejected"),
            ))
        return _union(parts).groupBy("table_name").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("rows_read", "rows_valid", "rows_rejected")]
        )


@dataclass
class StoredSource:
    """The valid source tables as ``ingest`` stored them in a folder, with the deliveries added since."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        self.store = source_store(self.spark, self.root)
        self.parts = self.store.parts()

    def valid(self, table: str) -> DataFrame:
        return self.store.read_parts(table, self.parts[table])


def source_store(spark: SparkSession, root: str) -> TableStore:
    """The store of the valid source tables, which have no delivery times."""
    schemas = {t: StructType([f for f in SOURCE[t].schema.fields if f.name != "ingested_at"]) for t in SOURCE_ORDER}
    return TableStore(spark, root, schemas, bucketing=BUCKETING)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_value_checks(table: str, raw: DataFrame) -> DataFrame:
    """Current rows with the columns that break a rule by their own value; reads no other table."""
    spec = SOURCE[table]
    return current_rows(raw, spec).select(
        "*",
        null_columns(spec).alias("_nulls"),
        range_breaks(table).alias("_ranges"),
        date_breaks(table).alias("_dates"),
    )


def _check_table(table: str, raw: DataFrame, checked: dict[str, DataFrame]) -> DataFrame:
    spec = SOURCE[table]
    df = with_value_checks(table, raw)
    missing, parent_bad = [], []
    for i, fk in enumerate(spec.foreign_keys):
        parent_spec = SOURCE[fk.parent]
        status = _status(
            checked[fk.parent], fk.parent_key,
            one_row_per_key=parent_spec.versioned and fk.parent != "src_order_details",
        ).withColumnRenamed("_pkey", f"_pkey{i}").withColumnRenamed("_pok", f"_pok{i}")
        df = df.join(status, F.col(fk.column) == F.col(f"_pkey{i}"), "left")
        present = F.col(fk.column).isNotNull()
        missing.append((fk.column, present & F.col(f"_pkey{i}").isNull()))
        parent_bad.append(present & ~F.coalesce(F.col(f"_pok{i}"), F.lit(False)))
    df = df.withColumn(
        "_missing",
        F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in missing]), lambda x: x.isNotNull())
        if missing else F.array().cast("array<string>"),
    )
    bad = F.lit(False)
    for b in parent_bad:
        bad = bad | b
    df = df.withColumn("_parent_bad", bad)

    if table == SELF_REFERENCE[0]:
        _, parent_col, id_col = SELF_REFERENCE
        ids = raw.select(F.col(id_col).alias("_sid")).distinct()
        df = df.join(ids, F.col(parent_col) == F.col("_sid"), "left").withColumn(
            "_self",
            F.col(parent_col).isNotNull() & (F.col(parent_col) != F.col(id_col)) & F.col("_sid").isNull(),
        )
    else:
        df = df.withColumn("_self", F.lit(False))

    df = df.withColumn("_rules", _rules())
    df = df.withColumn("_valid", (F.size("_rules") == 0) & ~F.col("_parent_bad"))
    return df.select(*spec.columns, *FLAG_COLUMNS)


def _cascade_hierarchy(df: DataFrame) -> DataFrame:
    """Reject employees below a rejected or missing supervisor, to any depth."""
    _, parent_col, id_col = SELF_REFERENCE
    ok = df.withColumn("_own_ok", F.size("_rules") == 0)
    final = cascade_rejection(ok, id_col, parent_col, "_own_ok").withColumnRenamed("_valid", "_final")
    sup = final.select(F.col(id_col).alias("_sup_id"), F.col("_final").alias("_sup_ok"))
    out = (
        df.drop("_valid", "_parent_bad")
        .join(final, id_col)
        .join(sup, F.col(parent_col) == F.col("_sup_id"), "left")
        .withColumn(
            "_parent_bad",
            F.col(parent_col).isNotNull() & (F.col(parent_col) != F.col(id_col))
            & ~F.coalesce(F.col("_sup_ok"), F.lit(False)),
        )
        .withColumn("_valid", F.col("_final") & (F.size("_rules") == 0))
    )
    return out.select(*SOURCE["src_personnel"].columns, *FLAG_COLUMNS)


def _levels(tables) -> list[list[str]]:
    """Tables grouped so that each group only references tables of earlier groups."""
    done: set[str] = set()
    pending = list(tables)
    levels = []
    while pending:
        ready = [t for t in pending
                 if all(fk.parent in done or fk.parent not in pending for fk in SOURCE[t].foreign_keys)]
        levels.append(ready)
        done.update(ready)
        pending = [t for t in pending if t not in ready]
    return levels


def check_tables(raw: dict[str, DataFrame], tables=SOURCE_ORDER,
                 checked: dict[str, DataFrame] | None = None, stage=None) -> dict[str, DataFrame]:
    """Check ``tables`` (parents first) of ``raw``; parents already checked may be passed in
    ``checked``. ``stage(table, frame)`` may persist each checked frame and return its
    replacement, so that children read their parents' status from storage; tables that do not
    depend on each other are staged concurrently."""
    checked = dict(checked or {})

    def one(table: str) -> DataFrame:
        df = _check_table(table, raw[table], checked)
        if table == SELF_REFERENCE[0]:
            df = _cascade_hierarchy(df)
        return stage(table, df) if stage else df

    for level in _levels(tables):
        checked.update(run_together({t: (lambda t=t: one(t)) for t in level}))
    return checked


def check_source(spark: SparkSession, source_dir: str, workdir: str | None = None,
                 as_of: str | None = None) -> CheckedSource:
    """Check the current rows of all extracts and stage them under ``workdir``."""
    raw = read_extracts(spark, source_dir, as_of=as_of)
    workdir = workdir or new_workspace(spark, "source-check")

    def stage(table: str, df: DataFrame) -> DataFrame:
        path = f"{workdir}/checked/{table}"
        if table in BUCKETING:
            return write_buckets(df, path, BUCKETING[table])
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return spark.read.parquet(path)

    return CheckedSource(spark, raw, check_tables(raw, stage=stage), workdir)


_CACHE: dict[tuple, CheckedSource] = {}


def source_state(spark: SparkSession, source_dir: str) -> tuple:
    """Number, size and a checksum of the names and times of the extracts' files. It changes
    whenever a file is added, removed or written again."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{source_dir.rstrip('/')}/{table}.parquet" for table in SOURCE_ORDER])
    return tuple(files.agg(
        F.count(F.lit(1)), F.sum("length"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")),
    ).first())


def checked_source(spark: SparkSession, source_dir: str, as_of: str | None = None) -> CheckedSource:
    """``check_source`` once per session, state of the source files and cutoff."""
    key = spark.sparkContext.applicationId, source_dir.rstrip("/"), source_state(spark, source_dir), as_of
    if key not in _CACHE:
        _CACHE[key] = check_source(spark, source_dir, as_of=as_of)
    return _CACHE[key]


def ingest(checked: CheckedSource, target_dir: str) -> dict[str, str]:
    """Write the valid source tables (without delivery times) and the quarantine, and publish
    them together in place of what the target held; returns the folder of each table."""
    frames = {table: checked.valid(table) for table in SOURCE_ORDER}
    frames["_quarantine"] = checked.quarantine_rows()
    store = source_store(checked.spark, target_dir)
    paths = run_together({name: (lambda name=name: store.write_part(name, frames[name])) for name in frames})
    store.publish({name: [path] for name, path in paths.items()})
    checked.outputs = paths
    return paths


# -- jobs over a source folder ---------------------------------------------------------------

def ingest_source(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Validate the raw extracts and store the valid source tables; returns per-table counts."""
    checked = check_source(spark, source_dir)
    ingest(checked, target_dir or new_workspace(spark, "source"))
    return checked.counts()


def validate_source(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every source constraint that a current row violates, written as a table."""
    path = (target_dir or new_workspace(spark, "violations")) + "/violations"
    checked_source(spark, source_dir).violations().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def quarantine_bad_rows(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Each rejected key with every reason, including rejection inherited from a parent."""
    rows = checked_source(spark, source_dir).quarantine_rows()
    out = rows.groupBy("table_name", "row_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"),
        F.count(F.lit(1)).cast("long").alias("versions"),
    )
    path = (target_dir or new_workspace(spark, "quarantine")) + "/quarantine"
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
