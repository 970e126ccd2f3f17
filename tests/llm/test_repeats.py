"""Removal of repeated strings and word runs against a direct count of every window."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import zstandard
import pytest

from starmart.llm.byte_repeats import GRAM_BYTES, corpus_without_repeated_bytes, hashed_eights, remove_repeated_bytes, text_bytes
from starmart.llm.repeat_index import Units, coverer, from_planes
from starmart.llm.repeats import WindowShape, runs_of, settle
from starmart.llm.word_repeats import corpus_without_repeated_words, remove_repeated_words


def expected(units: dict[int, list], length: int, within: bool) -> dict[int, list]:
    """Flags of the removed units of each document, from the first place of every window."""
    first = {}
    for doc in sorted(units):
        for at in range(len(units[doc]) - length + 1):
            first.setdefault(tuple(units[doc][at : at + length]), (doc, at))
    flags = {}
    for doc, own in units.items():
        flags[doc] = [False] * len(own)
        for at in range(len(own) - length + 1):
            other = first[tuple(own[at : at + length])]
            if other[0] < doc or within and other < (doc, at):
                flags[doc][at : at + length] = [True] * length
    return flags


def made_texts(seed: int) -> dict[int, str | None]:
    """Texts made up for the test: shared passages, edited copies, loops, and odd ones."""
    rng = random.Random(seed)
    words = ["a", "of", "été", "the", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(40), text(300)
    texts: dict[int, str | None] = {0: base, 1: base, 2: None, 3: "", 4: "a " * 300, 5: "a " * 90 + passage, 6: "x" * 400, 7: " \n\t "}
    for doc in range(8, 60):
        own = text(rng.randrange(1, 120)).split()
        if doc % 3 == 0:
            own[rng.randrange(len(own)) : 0] = passage.split()[rng.randrange(15) :]
        if doc % 4 == 0:
            edited = base.split()
            edited[rng.randrange(300)] = "edited"
            own += edited[rng.randrange(100) :]
        if doc % 10 == 0:
            own += own
        texts[doc] = rng.choice([" ", "\n", "  "]).join(own)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_equal_direct_count(spark, seed):
    texts = made_texts(seed)
    flags = expected({d: list((t or "").encode()) for d, t in texts.items()}, 50, within=False)
    docs = spark.createDataFrame([(d, t, "clash") for d, t in texts.items()], "doc_id long, text string, kept string").repartition(5)
    rows = {r.doc_id: r for r in remove_repeated_bytes(docs).collect()}
    assert len(rows) == len(texts)
    for doc, own in texts.items():
        data = (own or "").encode()
        assert bytes(rows[doc].kept) == bytes(b for b, gone in zip(data, flags[doc], strict=True) if not gone), doc
        assert rows[doc].n_bytes == len(data)
        assert len(rows[doc].spans) == sum(gone and not (i and flags[doc][i - 1]) for i, gone in enumerate(flags[doc]))


@pytest.mark.parametrize("seed", [3, 4])
def test_words_equal_direct_count(spark, seed):
    texts = made_texts(seed)
    flags = expected({d: (t or "").split() for d, t in texts.items()}, 20, within=True)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in remove_repeated_words(docs).collect()}
    for doc, own in texts.items():
        assert rows[doc].kept == " ".join(w for w, gone in zip((own or "").split(), flags[doc], strict=True) if not gone), doc


def test_empty_table_and_missing_ids(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(none).count() == 0
    assert remove_repeated_words(none).count() == 0
    same = "one two three four five six seven " * 9
    rows = remove_repeated_bytes(spark.createDataFrame([(None, same), (3, same), (3, same)], "doc_id long, text string")).collect()
    assert {bytes(r.kept).decode() for r in rows} == {same}


def test_corpus_digests(spark, tmp_path):
    text = " ".join(f"n{i}" for i in range(30))
    spark.createDataFrame([(1, text), (2, text + " more")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    by_word = {r.doc_id: r for r in corpus_without_repeated_words(spark, str(tmp_path)).collect()}
    assert (by_word[1].n_removed, by_word[2].n_removed) == (0, 30)
    assert by_word[2].kept_sha256 == hashlib.sha256(b"more").hexdigest()
    by_byte = {r.doc_id: r for r in corpus_without_repeated_bytes(spark, str(tmp_path)).collect()}
    assert (by_byte[2].n_removed, by_byte[2].n_spans) == (len(text), 1)
    assert by_byte[2].kept_sha256 == hashlib.sha256(b" more").hexdigest()


def test_many_texts_at_one_anchor_differ():
    """A passage that 400,000 documents continue differently: no two runs have the same text."""
    n, rng = 400_000, np.random.default_rng(5)
    texts = np.empty((n, 50), np.uint8)
    texts[:, :40] = rng.integers(0, 256, 40)
    texts[:, 40:] = rng.integers(0, 256, (n, 10))
    runs = runs_of(WindowShape(50, GRAM_BYTES, 8), np.arange(n), texts.ravel(), np.arange(n + 1) * 50, hashed_eights)
    assert len(runs.key) == n and np.unique(runs.key, return_counts=True)[1].max() > n / 4
    assert len(settle(runs, within=False)[1].key) == 0


def test_ends_of_a_shared_passage_are_spread():
    """Each document goes on differently after one passage; the windows over its end go to all slices."""
    rng, slices = random.Random(6), 16
    passage = "".join(rng.choices("abcdefgh", k=60))
    texts = [passage + "".join(rng.choices("abcdefgh", k=40)) for _ in range(2000)]
    asked = pa.array([[{"start": 5, "count": 20}]] * len(texts), pa.list_(pa.struct([("start", pa.int64()), ("count", pa.int32())])))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array([zstandard.compress(t.encode()) for t in texts]), asked], ["doc_id", "text", "unsure"])
    sizes, repeats = [0] * slices, 0
    for out in coverer(WindowShape(50, GRAM_BYTES, 8), Units(text_bytes, hashed_eights), slices, False)([batch]):
        for row in out.to_pylist():
            if row["settled"]:
                repeats += from_planes(row["count"], np.int32).sum()
            else:
                sizes[row["slice"]] += len(from_planes(row["key"], np.uint64))
    assert sum(sizes) + repeats == 20 * len(texts) and repeats >= 6 * (len(texts) - 1)
    assert max(sizes) < 2 * sum(sizes) / slices
