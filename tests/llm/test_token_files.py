"""Token files read back against the tokenizer itself, and the index over their keys."""

from __future__ import annotations

import random
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import token_files
from starmart.llm.key_index import build, find
from starmart.llm.token_counts import tokenizer_path
from starmart.llm.token_files import corpus_token_files, look_up, write_token_files


@pytest.mark.parametrize("n", [0, 1, 2, 65, 20_000])
def test_index_is_minimal_and_perfect(n):
    rng = np.random.default_rng(n)
    keys = np.unique(rng.integers(-(1 << 62), 1 << 62, n)) if n != 65 else np.arange(65)
    index, slots = build(keys)
    assert sorted(slots.tolist()) == list(range(len(keys)))
    assert (find(index, keys) == slots).all()
    assert (find(index, rng.integers(1 << 62, (1 << 63) - 1, 5000)) == -1).all()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def expected(tokenizer, texts):
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    return [np.array(i, "<u4").tobytes() for i in ids]


def test_cutting_texts_changes_no_id(tokenizer):
    rng = random.Random(8)
    bits = ["the", " ", " ", "\n", "é", "'ll", "'", "'s", "...", "42", "\t", "\x0b", "…", "日本", "\u00a0", "½", "S", '!"', "\r\n", "\u2003", "<|endoftext|>", "\x1c", "_", "I", "\x00"]
    texts = ["".join(rng.choice(bits[: rng.choice([14, 18, 25])]) for _ in range(rng.randrange(14))) for _ in range(40_000)]
    ids, counts = token_files.text_encoder(Path(tokenizer_path()).read_text()).encode(pa.array([None, *texts]))
    want = [e.ids for e in tokenizer.encode_batch_fast(["", *texts], add_special_tokens=False)]
    assert counts.tolist() == list(map(len, want))
    assert ids.tolist() == [i for own in want for i in own]


def test_lookups_return_what_was_written(spark, tmp_path, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 2000)
    rng = random.Random(4)
    texts = {-5: None, 3: "", 9: " ", 10: "a  b", 11: " x", 12: "end \n\n next", 13: "日本語の文 です　はい  x", 14: "it's <|endoftext|> 12 345", 15: "<|endoftext|>", 16: "a  b\x0b c \x1cd", 17: "word " * 9000}
    texts |= {i * i: "".join(rng.choice(["the", " ", " ", "\n", "é", "I'll", "...", "42", "\t"]) for _ in range(rng.randrange(60))) for i in range(20, 300)}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, ids string").repartition(5)
    files = write_token_files(docs, str(tmp_path / "ids"), tokenizer_path())
    ids = dict(zip(sorted(texts), expected(tokenizer, [texts[k] for k in sorted(texts)]), strict=True))
    found = {r.doc_id: r for r in look_up(files, docs.select("doc_id").union(docs.select("doc_id"))).collect()}
    assert {k: bytes(r.ids) for k, r in found.items()} == ids
    start = 0
    for key in sorted(ids):
        assert found[key].start == start
        start += len(ids[key]) // 4
    some = spark.createDataFrame([(k,) for k in (400, 401, None, 9, -5, 10**12)], "doc_id long")
    assert {r.doc_id for r in look_up(files, some).collect()} == {400, 9, -5}
    payload = b"".join((Path(files) / f"{s.name}.ids").read_bytes() for s in spark.read.parquet(f"{files}/shards").orderBy("part").collect())
    assert np.frombuffer(payload, "<u2").astype("<u4").tobytes() == b"".join(ids[k] for k in sorted(ids))


def test_repeated_and_missing_keys(spark, tmp_path, tokenizer):
    rows = [(7, f"t{i % 5}") for i in range(900)] + [(None, "lost"), (None, None), (1, "one"), (8, "eight")]
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "ids"), tokenizer_path())
    found = look_up(files, spark.createDataFrame([(7,), (8,), (1,)], "doc_id long")).collect()
    assert sorted(bytes(r.ids) for r in found if r.doc_id == 7) == sorted(expected(tokenizer, [t for k, t in rows if k == 7]))
    assert len({r.start for r in found}) == len(found) == 902
    assert max(found, key=lambda r: r.start).doc_id == 8
    none = write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), tokenizer_path())
    assert look_up(none, spark.createDataFrame([(7,)], "doc_id long")).count() == 0


def test_corpus(spark, odd, tokenizer):
    rows = {r.doc_id: r for r in corpus_token_files(spark, odd).collect()}
    docs = sorted(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").where(F.col("doc_id").isNotNull()).collect())
    assert len(rows) == len(docs)
    start = 0
    for (doc, _), ids in zip(docs, expected(tokenizer, [d.text for d in docs]), strict=True):
        assert (rows[doc].start, rows[doc].n_tokens, rows[doc].ids_crc32) == (start, len(ids) // 4, crc32(ids))
        start += len(ids) // 4
