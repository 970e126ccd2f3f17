"""Find every repeated window of a corpus with a sampled suffix index dealt over the cluster.

1. Each task samples its documents (``repeats``), sorts what it sampled, and settles among its own
   documents what repeats there. Only the first occurrence of a text goes on, so a passage in a
   third of all documents reaches the index once a task.
2. The sorted samples are dealt by ranges of the anchor's hash. The task of a range adds them to
   an index of geometrically growing levels, whose merges find the repeats between tasks.
3. Where an anchor stands in different texts (at the ends of a repeated passage), its windows are
   compared one by one. They go through the same two steps, dealt by their own hash, so the ends of
   a passage that many documents share are spread over all tasks.

Texts with the same anchor are told apart by 64 bits of hash of everything that their windows
cover, single windows by 80 bits; nothing is capped or sampled in the sense of being left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import packed_text, text_slices, unpacked_slices
from starmart.llm.repeats import RUN_TYPES, Levels, Runs, WindowShape, join_runs, neighbours_joined, ranges, runs_of, settle, unsure, windows_of

#: Entries that a task sorts at once.
BATCH_RUNS = 1 << 18
#: Ranges of the hash for each shuffle partition; a task holds one range at a time.
SLICES_PER_PARTITION = 4
PACKED = "slice int, key binary, text binary, doc binary, start binary, count binary, settled boolean"
#: A stretch of windows in one number: start, count and whether it repeats.
FOUND = "doc_id long, stretch long"
COUNT_BITS = 20


class Units(NamedTuple):
    """How documents are read: ``read`` gives the units of a slice of rows and where each document
    begins, ``hashed`` the hash of what starts at each unit."""

    read: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    hashed: Callable[[np.ndarray], np.ndarray]


def planes(column: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, compressed, after their length."""
    data = np.ascontiguousarray(column.view(np.uint8).reshape(len(column), -1).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(width, -1).T).view(kind).ravel()


def slice_bounds(keys: np.ndarray, slices: int) -> np.ndarray:
    """Where each range of the hash begins among sorted keys, and their number."""
    width = (1 << 64) // slices + 1
    return np.append(np.searchsorted(keys, np.array([i * width for i in range(slices)], np.uint64)), len(keys))


def packed(runs: Runs, slices: int, settled: bool) -> Iterator[pa.RecordBatch]:
    """A row for each slice: of sorted runs by their key, of settled repeats by position."""
    if not len(runs.key):
        return
    if settled:
        bounds = np.arange(0, len(runs.key) + 4096, 4096).clip(max=len(runs.key))
        numbers = (int(runs.doc[0]) * 31 + np.arange(len(bounds) - 1) * 7) % slices
    else:
        numbers, bounds = np.arange(slices), slice_bounds(runs.key, slices)
    rows = [(int(n), a, b) for n, a, b in zip(numbers, bounds[:-1], bounds[1:], strict=True) if a < b]
    for at in range(0, len(rows), 512):
        some = rows[at : at + 512]
        columns = [pa.array([planes(c[a:b]) for _, a, b in some], pa.binary()) for c in runs]
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _, _ in some], pa.int32()), *columns, pa.array([settled] * len(some))], ["slice", *Runs._fields, "settled"])


def settled(parts: list[Runs], slices: int, within: bool) -> Iterator[pa.RecordBatch]:
    """What repeats among a task's own runs, and the first occurrences for the index."""
    index, repeats = settle(join_runs(parts), within)
    yield from packed(index, slices, False)
    yield from packed(neighbours_joined(repeats), slices, True)


def sampler(shape: WindowShape, units: Units, slices: int, within: bool):
    """Task that samples documents and settles what repeats among them."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for some in text_slices(batch):
                parts.append(runs_of(shape, some.column("doc_id").to_numpy(), *units.read(some), units.hashed))
                held += len(parts[-1].key)
                if held >= BATCH_RUNS:
                    yield from settled(parts, slices, within)
                    parts, held = [], 0
        if held:
            yield from settled(parts, slices, within)

    return task


def found(runs: Runs, repeated: bool) -> Iterator[pa.RecordBatch]:
    """A row for each run; one of more windows than COUNT_BITS can tell gets several."""
    most = (1 << COUNT_BITS) - 1
    for at in range(0, len(runs.doc), 1 << 16):
        some = runs.take(slice(at, at + (1 << 16)))
        count = some.count.astype(np.int64)
        parts = -(-count // most)
        row = np.repeat(np.arange(len(count)), parts)
        before = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * most
        stretch = (some.start[row] + before) << (COUNT_BITS + 1) | np.minimum(count[row] - before, most) << 1 | int(repeated)
        yield pa.RecordBatch.from_arrays([pa.array(some.doc[row]), pa.array(stretch)], ["doc_id", "stretch"])


def stretches(column: str, repeated: bool) -> Column:
    """The start and count of the stretches that repeat, or of those that may."""
    chosen = F.filter(column, lambda x: x.bitwiseAND(F.lit(1)) == int(repeated))
    count = lambda x: F.shiftright(x, 1).bitwiseAND(F.lit((1 << COUNT_BITS) - 1)).cast("int")
    return F.transform(chosen, lambda x: F.struct(F.shiftright(x, COUNT_BITS + 1).alias("start"), count(x).alias("count")))


def merger(within: bool):
    """Task that indexes one slice of the hash range after another."""

    def closed(levels: Levels) -> Iterator[pa.RecordBatch]:
        index, repeats = levels.close() if levels.levels else (None, None)
        if index is not None:
            yield from found(neighbours_joined(repeats), True)
            yield from found(unsure(index, within), False)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, current = Levels(within), None
        for batch in batches:
            for row in batch.to_pylist():
                runs = Runs(*(from_planes(row[name], kind) for name, kind in zip(Runs._fields, RUN_TYPES, strict=True)))
                if row["settled"]:
                    yield from found(runs, True)
                    continue
                if row["slice"] != current:
                    yield from closed(levels)
                    levels, current = Levels(within), row["slice"]
                for repeats in levels.add(runs):
                    yield from found(neighbours_joined(repeats), True)
        yield from closed(levels)

    return task


def texts_of(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id as a long, text, and ``more``. A long is taken as it is: Spark reuses a shuffle of
    plain columns."""
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id" if kind == "bigint" else F.col("doc_id").cast("long"), "text", *more)


def coverer(shape: WindowShape, units: Units, slices: int, within: bool):
    """Task that hashes the single windows of the runs in column ``unsure``, settles what repeats among
    them, and deals out the first occurrences by the window's own hash."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for some in unpacked_slices(batch):
                text, offsets = units.read(some)
                asked = some.column("unsure")
                start, count = (asked.flatten().field(i).to_numpy() for i in range(2))
                row = np.repeat(np.arange(some.num_rows), asked.value_lengths().to_numpy())
                doc = some.column("doc_id").to_numpy()[row]
                batch_of = (np.cumsum(count, dtype=np.int64) - 1) // BATCH_RUNS
                for own in np.split(np.arange(len(row)), np.flatnonzero(np.diff(batch_of)) + 1):
                    runs = Runs(doc[own], doc[own], doc[own], start[own], count[own])
                    covered = text[ranges(offsets[row[own]] + start[own], count[own] + shape.length - 1)]
                    parts.append(windows_of(shape, runs, covered, units.hashed))
                    held += len(parts[-1].key)
                    if held >= BATCH_RUNS:
                        yield from settled(parts, slices, within)
                        parts, held = [], 0
        if held:
            yield from settled(parts, slices, within)

    return task


def repeated_windows(docs: DataFrame, shape: WindowShape, units: Units, within: bool) -> DataFrame:
    """The columns of ``docs``, with texts as bytes that are mostly packed, and ``repeats``: for each document the stretches (start, count) of
    windows that also start in a document of smaller id or, if ``within``, earlier in the same
    document. ``docs`` has doc_id and text at least; rows without an id are left out of the comparison
    and have no repeats."""
    slices = SLICES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    samples = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(sampler(shape, units, slices, within), PACKED)
    index = samples.repartition("slice").sortWithinPartitions("slice").mapInArrow(merger(within), FOUND)
    known = docs.where("doc_id IS NOT NULL").withColumn("text", packed_text("text"))
    # Both uses read the same columns, so that Spark merges the index and deals the texts out only once.
    lists = lambda found, name: found.repartition("doc_id").groupBy("doc_id").agg(F.collect_list("stretch").alias(name))
    first = known.join(lists(index, "first"), "doc_id", "left")
    asked = first.withColumn("unsure", stretches("first", False)).where(F.size("unsure") > 0)
    windows = asked.mapInArrow(coverer(shape, units, slices, within), PACKED)
    compared = windows.repartition("slice").sortWithinPartitions("slice").mapInArrow(merger(within), FOUND).where("stretch % 2 = 1")
    none = F.array().cast("array<struct<start:long,count:int>>")
    every = F.concat(F.coalesce("first", F.array().cast("array<long>")), F.coalesce("second", F.array().cast("array<long>")))
    # not packed: that would take a second Python worker in the tasks that read the result
    rest = docs.where("doc_id IS NULL").withColumn("text", F.col("text").cast("binary")).withColumn("repeats", none)
    joined = first.join(lists(compared, "second"), "doc_id", "left").withColumn("every", every)
    return joined.select(*docs.columns, stretches("every", True).alias("repeats")).unionByName(rest)


def covered(repeats: pa.ListArray, row: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one units of the maximal stretches that repeated windows cover."""
    some = repeats[row].values
    if some is None or not len(some):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    start = some.field(0).to_numpy()
    end = start + some.field(1).to_numpy() + length - 1
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    return start[new], end[np.append(new[1:], len(start)) - 1]
