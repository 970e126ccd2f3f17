"""Prefix tree of conversations: what would be encoded once if equal beginnings were shared.

A node stands for a distinct beginning of one or more conversations. Equal conversations first collapse into one
weighted sequence with a digest of their ids. Sequences that are a proper beginning of another one are
dropped by an anti-join; the others end in the tree's leaves. Then the weighted beginnings are summed by node.
No step walks the tree level by level, so long conversations cost no more rounds than short ones.

Words saved below a node are the words of all its members minus those of its distinct turns. To count the
distinct turns, each node belongs to the first leaf below it; a leaf's own nodes are the lower end
of its path, so the words below a node are sums over whole leaves and one difference on a path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Conversation ids that are joined at once into the list of a sequence's ends.
IDS_A_BLOCK = 4096
NODE = ["depth", "x", "y"]
SEQUENCE_TYPES = "seq long, n long, ends string, length int, x long, y long, total long"


def beginnings(turns: DataFrame) -> DataFrame:
    """For each turn, the beginning of its conversation that it closes: ``depth`` turns, told from others by
    the 128 bits x and y, with ``words`` in the last turn and ``upto`` in all. Only hashes are shuffled, not texts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("depth", F.row_number().over(order))
    placed = placed.select("conv_id", "turn", "a", "b", "words", "depth", F.xxhash64("depth", "a", "b").alias("own_x"), F.xxhash64("b", "a", "depth").alias("own_y"))
    closed = placed.select("*", F.bit_xor("own_x").over(upto).alias("x"), F.bit_xor("own_y").over(upto).alias("y"), F.sum("words").over(upto).alias("upto"))
    return closed.select("conv_id", *NODE, F.col("x").bitwiseXOR(F.col("own_x")).alias("above_x"), F.col("y").bitwiseXOR(F.col("own_y")).alias("above_y"), "words", "upto")


def with_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the blocks of each sequence, which come one after another in the order of their ids, into one
    row with the digest of the whole list. A sequence of any number of conversations takes the memory of a block."""
    names = [c.split()[0] for c in SEQUENCE_TYPES.split(", ")]
    types = [pa.string() if c == "ends" else pa.int32() if c == "length" else pa.int64() for c in names]
    key, digest, seq, n = None, None, 0, 0
    for batch in batches:
        done = []
        for length, x, y, total, _, least, size, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != (length, x, y, total):
                if key:
                    done.append((seq, n, digest.hexdigest(), *key))
                key, digest, seq, n = (length, x, y, total), hashlib.sha256(), least, 0
            else:
                digest.update(b",")
            digest.update(ids.encode())
            n += size
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((seq, n, digest.hexdigest(), *key), types, strict=True)], names)


def weighted_sequences(closed: DataFrame, others: DataFrame) -> DataFrame:
    """One row for all equal conversations: ``seq``, the smallest conv_id; how many there are (n); ``ends``, the SHA-256 of
    their ids in ascending order, joined by commas; and their length and words. ``others`` may name
    conversations without turns."""
    empty = others.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.struct(F.lit(0).alias("depth"), *(F.lit(0).cast("long").alias(c) for c in ("x", "y", "upto"))).alias("whole"))
    whole = closed.select("conv_id", F.struct(*NODE, "upto").alias("whole")).unionByName(empty).groupBy("conv_id").agg(F.max("whole").alias("whole"))
    key = ["length", "x", "y", "total"]
    ids = whole.select("conv_id", F.col("whole.depth").alias("length"), "whole.x", "whole.y", F.col("whole.upto").alias("total"), F.expr(f"conv_id div {IDS_A_BLOCK}").alias("block"))
    blocks = ids.groupBy(*key, "block").agg(F.min("conv_id").alias("least"), F.count("*").alias("size"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return blocks.repartition("x", "y").sortWithinPartitions(*key, "block").mapInArrow(with_ends, SEQUENCE_TYPES)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (conv_id, turn, role, text).

    A conversation is the sequence of its (role, text), ordered by turn, null first; a null role or text is empty. Rows
    of one conversation with the same turn are all kept, ordered by a hash. ``conversations`` (conv_id) may name
    further ones, which have no turns and end at the root. Rows without conv_id belong to no conversation, and
    without conversations there is no node. Other columns are ignored.

    Returns for each node: conv_id, the smallest of the conversations that begin with it; depth; parent_conv_id; n_convs;
    n_children; n_leaves; saved_tokens, the words that needn't be encoded again if each node below
    is encoded once; and ends_sha256, of the ids of the conversations that end there."""
    closed = stored(beginnings(turns), "beginnings")
    sequences = stored(weighted_sequences(closed, turns if conversations is None else conversations), "sequences")
    about = sequences.select("seq", "n", "ends", "length", "total")
    nothing = F.lit(None).cast("long")
    roots = about.select("*", F.lit(0).alias("depth"), *(F.lit(0).cast("long").alias(c) for c in ("x", "y", "words", "upto")), nothing.alias("above_x"), nothing.alias("above_y"))
    paths = stored(closed.withColumnRenamed("conv_id", "seq").join(about, "seq").unionByName(roots), "weighted-beginnings")
    inner = paths.where("depth < length").select(*NODE).distinct()
    leaves = sequences.withColumnRenamed("length", "depth").join(inner, NODE, "left_anti").select("seq")
    fresh = paths.join(leaves, "seq", "left_semi").groupBy(*NODE).agg(F.min("seq").alias("seq"), F.max("words").alias("words")).groupBy("seq").agg(F.sum("words").alias("fresh"))
    before = F.max(F.col("upto") - F.col("words"))
    summed = paths.join(fresh, "seq", "left").groupBy(*NODE).agg(
        F.min("seq").alias("conv_id"), F.sum("n").alias("n_convs"), F.count("fresh").alias("n_leaves"), F.max("above_x").alias("above_x"), F.max("above_y").alias("above_y"),
        F.sum(F.col("n") * F.col("total")).alias("all"), before.alias("before"), F.sum("fresh").alias("below"),
        F.min(F.when(F.col("fresh").isNotNull(), F.struct("seq", "fresh", "total"))).alias("first"), F.max(F.when(F.col("depth") == F.col("length"), F.col("ends"))).alias("ends"),
    )
    distinct = F.col("below") - F.col("first.fresh") + F.col("first.total") - F.col("before")
    saved = F.col("all") - F.col("n_convs") * F.col("before") - distinct
    ends = F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256))
    nodes = stored(summed.select(*NODE, "above_x", "above_y", "conv_id", "n_convs", "n_leaves", saved.alias("saved_tokens"), ends.alias("ends_sha256")), "tree-nodes")
    above = [(F.col("depth") - 1).alias("depth"), F.col("above_x").alias("x"), F.col("above_y").alias("y")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("above_x"), F.col("y").alias("above_y"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(children, NODE, "left").join(parents, ["depth", "above_x", "above_y"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens", "ends_sha256"
    )
