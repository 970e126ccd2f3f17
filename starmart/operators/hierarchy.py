"""Operators over a parent-child hierarchy stored as a self-reference (employee → supervisor).

Each operator is an iteration of joins that stops at a fixpoint; the Python loop only decides
when to stop, from one count per round. Every round's state is checkpointed to the shared
checkpoint folder, so the plan does not grow with the depth of the hierarchy and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cascade_rejection(nodes: DataFrame, id_col: str, parent_col: str, ok_col: str,
                      cut_every: int = 8) -> DataFrame:
    """Greatest set of valid nodes: a node stays valid while its own rules pass and its parent
    is empty, itself, or a valid node. A missing parent rejects the node.

    Returns ``(id_col, _valid)`` for every node. Validity only ever turns false, so the loop
    ends after at most as many rounds as the longest chain of rejections. Rounds are kept in
    memory and the lineage is cut by a checkpoint every ``cut_every`` rounds.
    """
    state = _cut(nodes.select(id_col, parent_col, F.col(ok_col).alias("_valid")))
    valid = state.where("_valid").count()
    rounds = 0
    while True:
        parents = state.select(F.col(id_col).alias("_pid"), F.col("_valid").alias("_pvalid"))
        step = state.join(parents, F.col(parent_col) == F.col("_pid"), "left").select(
            id_col, parent_col,
            (F.col("_valid") & (
                F.col(parent_col).isNull()
                | (F.col(parent_col) == F.col(id_col))
                | F.coalesce(F.col("_pvalid"), F.lit(False))
            )).alias("_valid"),
        )
        rounds += 1
        previous = state
        state = _cut(step) if rounds % cut_every == 0 else step.persist()
        now = state.where("_valid").count()
        if previous.is_cached:
            previous.unpersist()
        if now == valid:
            return state.select(id_col, "_valid")
        valid = now


def walk_to_top(nodes: DataFrame, id_col: str = "personnel_id", parent_col: str = "supervisor_id") -> DataFrame:
    """Follow parent links from every node to the top of its chain.

    The walk stops at a node whose parent is null, itself, or not a node. Output per node:
    ``top_id``, ``depth`` (moves made) and ``broken`` (stopped at a parent that does not exist).
    A walk that comes back to a node it already visited is a cycle: ``top_id`` and ``depth``
    are null and ``broken`` is false. The visited path is carried along, so cycles are found
    exactly, without a cap on the number of rounds.
    """
    links = nodes.select(F.col(id_col).alias("_node"), F.col(parent_col).alias("_up")).distinct()
    known = links.select(F.col("_node").alias("_known"))
    walkers = nodes.select(
        F.col(id_col).alias("start"), F.col(id_col).alias("cur"),
        F.lit(0).alias("depth"), F.array(F.col(id_col)).alias("path"),
    )
    done = []
    active = _cut(walkers)
    while active.limit(1).count() > 0:
        step = (
            active.join(links, F.col("cur") == F.col("_node"), "left")
            .join(known, F.col("_up") == F.col("_known"), "left")
        )
        stop_here = F.col("_up").isNull() | (F.col("_up") == F.col("cur"))
        broken = ~stop_here & F.col("_known").isNull()
        cycle = ~stop_here & ~broken & F.array_contains(F.col("path"), F.col("_up"))
        step = step.select(
            "start", "cur", "depth", "path", "_up",
            F.when(stop_here, "top").when(broken, "broken").when(cycle, "cycle").alias("_end"),
        )
        step = _cut(step)
        done.append(step.where(F.col("_end").isNotNull()).select(
            F.col("start").alias(id_col),
            F.when(F.col("_end") != "cycle", F.col("cur")).alias("top_id"),
            F.when(F.col("_end") != "cycle", F.col("depth")).cast("int").alias("depth"),
            (F.col("_end") == "broken").alias("broken"),
        ))
        active = _cut(step.where(F.col("_end").isNull()).select(
            "start", F.col("_up").alias("cur"), (F.col("depth") + 1).alias("depth"),
            F.concat(F.col("path"), F.array(F.col("_up"))).alias("path"),
        ))
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def descendants(nodes: DataFrame, id_col: str = "personnel_id", parent_col: str = "supervisor_id") -> DataFrame:
    """All (ancestor, descendant) pairs of the hierarchy, at any depth, never a node with itself.

    Semi-naive transitive closure: each round extends only the pairs found in the previous
    round by one link, and stops when a round finds nothing new.
    """
    edges = (
        nodes.where(F.col(parent_col).isNotNull() & (F.col(parent_col) != F.col(id_col)))
        .select(F.col(parent_col).alias("ancestor"), F.col(id_col).alias("descendant"))
        .distinct()
    )
    closure = _cut(edges)
    frontier = closure
    while True:
        grown = (
            frontier.alias("f")
            .join(edges.alias("e"), F.col("f.descendant") == F.col("e.ancestor"))
            .select(F.col("f.ancestor").alias("ancestor"), F.col("e.descendant").alias("descendant"))
            .distinct()
        )
        new = _cut(grown.join(closure, ["ancestor", "descendant"], "left_anti"))
        if new.limit(1).count() == 0:
            break
        # Set union of pairs; a full outer join on both columns keeps the checkpointed plan free
        # of a union of checkpointed inputs.
        closure = _cut(closure.join(new, ["ancestor", "descendant"], "full"))
        frontier = new
    return closure.where(F.col("ancestor") != F.col("descendant"))
