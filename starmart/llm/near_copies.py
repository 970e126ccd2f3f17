"""SimHash near-duplicate groups by a generalised pigeonhole search.

Copies of a fingerprint collapse first. The 64 bits are then dealt into groups of correlated bits, and
each group gets its own distance threshold: if the thresholds add up to ``distance - groups + 1``,
two fingerprints within ``distance`` must agree within the threshold in at least one group. A
dynamic program picks the thresholds with the fewest expected candidates. Fingerprints that meet
another one in a group are verified through the values within one bit of them: two
fingerprints are at most two bits apart exactly if they have such a value in common. A value has
no more than 65 fingerprints around it, so no group of near copies is ever compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import text_slices, utf8
from starmart.llm.components import connected_components
from starmart.llm.storage import stored

#: Seed of the shingle hashes.
SHINGLE_SEED = 42
#: Groups of bits. Groups of 32 bits are seldom alike by chance, also among billions of fingerprints.
BIT_GROUPS = 2


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of a text: bit b is 1 if it is set in over half of its shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    begins = np.append(0, np.flatnonzero(np.frombuffer(line, np.uint8) == 32) + 1)
    ends = np.append(begins[1:] - 1, len(line))
    last = max(len(words) - shingle + 1, 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SHINGLE_SEED) for a, b in zip(begins[:last].tolist(), ends[-last:].tolist(), strict=True)), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and ``bits``, the 64-bit fingerprint of each text as a long; a null text is empty."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch):
                data, offsets = utf8(some.column("text"))
                edges = offsets.tolist()
                bits = np.array([simhash(bytes(data[a:b]), shingle) for a, b in zip(edges[:-1], edges[1:], strict=True)], np.uint64)
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "doc_id long, bits long")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many each pair of bits is set together."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((64, 64)), 0
        for batch in batches:
            ones = np.unpackbits(batch.column("bits").to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total, n = total + ones.T @ ones, n + len(ones)
        where = np.append(np.arange(4096), -1)
        yield pa.RecordBatch.from_arrays([pa.array(where), pa.array(np.append(total.ravel(), n))], ["pair", "n"])

    rows = dict(prints.select("bits").mapInArrow(task, "pair long, n double").groupBy("pair").agg(F.sum("n")).collect())
    return int(rows.get(-1, 0)), np.array([rows.get(i, 0.0) for i in range(4096)]).reshape(64, 64)


def bit_groups(n: int, together: np.ndarray, groups: int = BIT_GROUPS) -> list[list[int]]:
    """Deal the bits into groups of like size, each bit to the group it is most correlated with:
    correlated bits tell little apart, so they had better stand in one group."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    linked = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(linked, 0)
    room, left, dealt = -(-64 // groups), set(range(64)), []
    for _ in range(groups):
        if not left:
            break
        own = [max(left, key=lambda b: linked[b, sorted(left)].sum())]
        left.discard(own[0])
        while left and len(own) < room:
            own.append(max(sorted(left), key=lambda b: linked[b, own].sum()))
            left.discard(own[-1])
        dealt.append(sorted(own))
    return dealt


def thresholds(n: int, share: np.ndarray, groups: list[list[int]], distance: int) -> list[int]:
    """Threshold of each group (-1: not searched) with the fewest expected candidates and probes,
    by a dynamic program over the groups and the sum spent so far."""

    def cost(group: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        within = np.zeros(threshold + 1)  # chance that two fingerprints differ in 0, 1, ... bits
        within[0] = 1
        for b in group:
            differ = 2 * share[b] * (1 - share[b])
            within = within * (1 - differ) + np.append(0, within[:-1]) * differ
        probes = sum(len(list(combinations(group, k))) for k in range(threshold + 1))
        return n * n * within.sum() / 2 + n * probes

    best = {0: (0.0, [])}
    for group in groups:
        after: dict[int, tuple[float, list[int]]] = {}
        for spent, (total, chosen) in best.items():
            for threshold in range(-1, distance + 1):
                option = (total + cost(group, threshold), [*chosen, threshold])
                if spent + threshold not in after or option < after[spent + threshold]:
                    after[spent + threshold] = option
        best = after
    return best[distance - len(groups) + 1][1]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_copy_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of two bits or fewer.

    Returns doc_id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    doc_id of the group. Texts without words have fingerprint zero and are linked like any other.
    Rows without doc_id get a fingerprint but can't name a group: their component_id is that of
    their fingerprint, or null if no document with an id has it. Other columns are ignored."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    spark = docs.sparkSession
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL")
    n, together = bit_counts(distinct)
    groups = bit_groups(n, together)
    allowed = thresholds(n, np.diag(together) / max(n, 1), groups, 2)
    probes = []
    for number, (group, most) in enumerate(zip(groups, allowed, strict=True)):
        mask = sum(1 << (63 - b) for b in group)
        flips = [sum(1 << (63 - b) for b in some) for k in range(most + 1) for some in combinations(group, k)]
        probes += [F.struct(F.lit(number).alias("part"), F.col("bits").bitwiseAND(F.lit(signed(mask))).bitwiseXOR(F.lit(signed(flip))).alias("value"), F.lit(flip == 0).alias("own")) for flip in flips]
    probed = distinct.select("bits", F.inline(F.array(*probes)))
    met = probed.groupBy("part", "value").agg(F.min("bits").alias("least"), F.max("bits").alias("most"), F.max("own").alias("owned")).where("owned AND least <> most")
    candidates = probed.join(met.select("part", "value"), ["part", "value"], "left_semi").select("bits").distinct()
    around = F.array(F.lit(0).cast("long"), *(F.lit(signed(1 << b)) for b in range(64)))
    near = distinct.join(candidates, "bits", "left_semi").select("node", F.explode(F.transform(around, lambda flip: F.col("bits").bitwiseXOR(flip))).alias("value"))
    linked = near.groupBy("value").agg(F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)
    edges = linked.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")).where("a <> b").distinct()
    component = connected_components(spark, edges)
    named = distinct.join(component, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits", "left").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def corpus_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document, from shingles of three words."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without their near copies: the smallest doc_id of each group stays, and so
    does every row without doc_id."""
    first = near_copy_groups(docs.where("doc_id IS NOT NULL")).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL"))
