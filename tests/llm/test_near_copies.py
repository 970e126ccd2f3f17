"""SimHash groups and benchmark overlap against direct computation."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash

from starmart.llm.components import connected_components
from starmart.llm.near_copies import bit_groups, near_copy_groups, thresholds
from starmart.llm.phrase_index import benchmark_overlap, corpus_benchmark_overlap


def lowered(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def direct_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcÉß") for _ in range(rng.randrange(1, 6)))
    texts: list[str | None] = [None, "", " \t", "One", "one", "one two"]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([5, 60, 400]))]
        texts += [" ".join(base)] * rng.randrange(1, 4)
        for _ in range(rng.randrange(4)):
            edited = list(base)
            edited[rng.randrange(len(base))] = word()
            texts.append("\n".join(edited))
            base = edited
    ids = rng.sample(range(1000), len(texts))
    bits = {d: direct_fingerprint(t or "") for d, t in zip(ids, texts, strict=True)}
    group = {d: d for d in ids}
    for _ in ids:
        for a in ids:
            group[a] = min(group[b] for b in ids if (bits[a] ^ bits[b]).bit_count() <= 2)
    assert len(set(group.values())) < len(set(bits.values()))
    docs = spark.createDataFrame([(d, t, 1) for d, t in zip(ids, texts, strict=True)], "doc_id long, text string, bits int")
    rows = near_copy_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {d: (f"{bits[d]:016x}", group[d]) for d in ids}
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    ids = random.Random(1).sample(range(10_000), 300)
    links = spark.createDataFrame(list(zip(ids[:-1], ids[1:], strict=True)), "a long, b long")
    rows = dict(connected_components(spark, links).collect())
    assert rows == {i: min(ids) for i in ids if i != min(ids)}


def test_thresholds_keep_the_pigeonhole_sum():
    rng = np.random.default_rng(2)
    ones = (rng.random((500, 64)) < 0.5).astype(float)
    groups = bit_groups(500, ones.T @ ones)
    assert sorted(b for g in groups for b in g) == list(range(64))
    for n in (10, 10**6, 10**10):
        assert sum(thresholds(n, ones.mean(0), groups, 2)) == 2 - len(groups) + 1


def test_overlap_equals_direct_search(spark):
    rng = random.Random(7)
    vocabulary = ["the", "of", "École", "école", "K9", *(f"t{i}" for i in range(25))]
    line = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = {i: line(rng.choice([1, 5, 12, 13, 14, 40])) for i in range(12)}
    items[12] = ["the"] * 15
    docs: dict[int, str | None] = {0: None, 1: "", 2: "...", 3: "the " * 30, 4: "(École) " + " ".join(items[2]).upper()}
    for doc in range(5, 70):
        text = line(rng.randrange(200))
        for _ in range(rng.randrange(3)):
            item = items[rng.randrange(12)]
            at = rng.randrange(len(item))
            text += item[at : at + rng.choice([5, 13, 20])] + line(2)
        docs[doc] = rng.choice(["", " "]) + rng.choice([" ", ", ", "\n"]).join(text) + rng.choice(["", "."])
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t or ""))
    rows = {r.doc_id: r for r in benchmark_overlap(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
        spark.createDataFrame([*((i, " ".join(w)) for i, w in items.items()), (1, " ".join(items[1])), (None, "the"), (50, None)], "item_id long, text string"),
    ).collect()}
    assert len(rows) == len(docs)
    for doc, text in docs.items():
        own, hit, met = split(text), set(), set()
        for item, words in items.items():
            words = split(" ".join(words))
            width = min(13, len(words))
            windows = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
            for at in range(len(own) - width + 1):
                if tuple(own[at : at + width]) in windows:
                    hit |= {*range(at, at + width)}
                    met.add(str(item))
        row = rows[doc]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(met)), doc
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_corpus_overlap_names_its_items(spark, tmp_path):
    """Capital letters beyond ASCII stay as they are, whatever stands beside them."""
    docs = [(1, "ΟΔΟΣ'Α b"), (2, "ΟΔΟΣ.Α"), (3, "οδος"), (4, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, "ΟΔΟΣ"), (9, "B"), (8, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in corpus_benchmark_overlap(spark, str(tmp_path)).collect()}
    digest = lambda items: hashlib.sha256(items.encode()).hexdigest()
    assert rows == {1: (3, 2, 2, digest("10,9"), True), 2: (2, 1, 1, digest("10"), True), 3: (1, 0, 0, digest(""), False), 4: (0, 0, 0, digest(""), False)}
