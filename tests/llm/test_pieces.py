"""Piece segmentations against listing all of them, ids against the library, exact round trips and held-out languages."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.language import Languages, corpus_languages, language_of, learn_languages, word_chances
from starmart.llm.piece_encoding import corpus_pieces, decode_texts, encode_texts
from starmart.llm.pieces import Pieces, padded, vocabulary_path

#: Texts made up for the test.
ODD = [None, "", " ", "  two  spaces ", "tab\tline\n\nend\n", "▁mark▁ a ▁", "日本語 naïve 🎉", "x" * 1000, "ab" * 333 + " tail", "é" * 65, "".join(chr(97 + i * i % 26) for i in range(5000)), "a\0b"]


@pytest.fixture(scope="module")
def pieces():
    return Pieces.load(vocabulary_path())


def cuts(word: str) -> list[list[str]]:
    return [[word[:i], *rest] for i in range(1, len(word) + 1) for rest in (cuts(word[i:]) if i < len(word) else [[]])]


def test_forward_pass_sums_all_cuts(pieces):
    model = SentencePieceProcessor(model_file=vocabulary_path())
    rng = np.random.default_rng(3)
    chances = rng.random((pieces.size + 1, 2)) / 1000
    languages = Languages(["a", "b"], pieces, chances)
    words = ["▁the", "▁another", "▁été", "▁x語", "▁"]
    for word, got in zip(words, word_chances(words, languages), strict=True):
        total = 0
        for cut in cuts(word):
            ids = [model.piece_to_id(p) for p in cut]
            if all(i > 0 or len(p) == 1 for i, p in zip(ids, cut, strict=True)):
                total += np.prod([chances[i if i > 0 else -1] for i in ids], axis=0)
        assert np.allclose(got, np.log(total))


def test_long_words_are_summed_whole(pieces):
    chances = np.random.default_rng(5).random((pieces.size + 1, 2)) / 1000
    languages = Languages(["a", "b"], pieces, chances)
    words = ["▁" + w for w in ("international" * 20, "a" * 200, "日本語の文章です" * 30, "aGVsbG8gd29ybGQ" * 20, "=" * 64, "short")]
    for word, got in zip(words, word_chances(words, languages), strict=True):
        edges, sums = pieces.edges(padded([word])[0]), [np.zeros(2)]
        for end in range(1, len(word) + 1):
            ways = [(n, edges[n - 1][0, end - n]) for n in range(1, min(end, len(edges)) + 1)]
            sums.append(np.logaddexp.reduce([sums[end - n] + np.log(chances[i]) for n, i in ways if i >= 0 or n == 1]))
        assert np.allclose(got, sums[-1]), word[:20]


def test_ids_equal_the_library(spark, sf001):
    model = SentencePieceProcessor(model_file=vocabulary_path())
    rng = random.Random(4)
    made = ["".join(rng.choice(["the", "tion", "a", "qx", "ing", " ", "  ", "\n"]) for _ in range(n)) for n in (3, 9, 18, 900)]
    corpus = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    texts = dict(enumerate([*made, *(t for t in ODD if t is None or "▁" not in t), *corpus]))
    rows = encode_texts(spark.createDataFrame([*texts.items()], "doc_id long, text string"), vocabulary_path()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert row.ids == (None if text is None else model.encode(text)), text[:80]


def test_query_decodes(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    assert docs.exceptAll(corpus_pieces(spark, sf0001).select("doc_id", "text")).count() == 0


def test_round_trip(spark, sf0001):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    back = {r.doc_id: r.text for r in decode_texts(encode_texts(docs, vocabulary_path()), vocabulary_path()).collect()}
    assert back == dict(enumerate(ODD))
    assert encode_texts(docs.limit(0), vocabulary_path()).count() == 0
    corpus = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    again = decode_texts(encode_texts(corpus, vocabulary_path()), vocabulary_path())
    assert corpus.exceptAll(again).count() == 0


def test_held_out_languages(spark, sf001):
    found = corpus_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").where("held_out")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right / n > 0.97


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "fr"), (None, "le", None)], "doc_id long, text string, lang string")
    languages = learn_languages(docs, vocabulary_path())
    asked = spark.createDataFrame([(1, "the dog"), (2, "le chien"), (3, None), (4, "12 34!"), (5, "a" * 500), (6, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in asked.select("doc_id", language_of("text", languages).alias("x")).select("doc_id", "x.*").collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3, 4, 6)] == ["en", "fr", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    untaught = learn_languages(docs.where("false"), vocabulary_path())
    assert {r.lang_pred for r in asked.select(language_of("text", untaught).alias("x")).select("x.*").collect()} == {"und"}
