"""The prefix tree of conversations against a tree built node by node."""

from __future__ import annotations

import hashlib
import random
import re

from starmart.llm.conversation_tree import prefix_tree


def direct_tree(rebuilt: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(rebuilt[c]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_tree_equals_direct_one(spark):
    rng = random.Random(3)
    # Turns made up for the test.
    said = [("user", "hello there"), ("user", "hello"), ("assistant", "hello"), ("", " \t"), ("user", ""), ("system", "a b c\nd"), ("us", "erhello")]
    talks = {c: [rng.choice(said[: rng.choice([2, 7])]) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for c in rng.sample(range(-50, 40_000), 300)}
    talks |= {c: talks[min(talks)] for c in range(50_000, 60_000, 7)}
    talks[70_000] = [said[1]] * 400
    rows = []
    for conv, turns in talks.items():
        for turn, (role, text) in enumerate(turns):
            rows.append((conv, turn if turn else rng.choice([0, None]), role or None, text or rng.choice(["", None]), "x"))
    rng.shuffle(rows)
    given = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    every = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    found = [tuple(r) for r in prefix_tree(given, every).collect()]
    assert len(found) == len(set(found))
    assert set(found) == direct_tree(talks)
    with_turns = {c: t for c, t in talks.items() if t}
    assert {tuple(r) for r in prefix_tree(given).collect()} == direct_tree(with_turns)


def test_no_conversations_no_nodes(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_turns_without_number_or_twice_are_kept(spark):
    rows = [(1, None, "user", "a"), (1, None, "user", "a"), (1, 0, "user", "b c"), (2, 0, "user", "a")]
    tree = {(r.depth, r.conv_id): r for r in prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert sorted(tree) == [(0, 1), (1, 1), (2, 1), (3, 1)]
    assert (tree[0, 1].n_convs, tree[0, 1].n_leaves, tree[0, 1].saved_tokens, tree[1, 1].n_convs) == (2, 1, 1, 2)
