"""Phrase counts and collocations against direct counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starmart.llm import phrase_counts as counting
from starmart.llm.collocations import collocations, corpus_collocations


def lowered(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def direct_counts(rows, longest=4):
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return counts, totals


def direct_collocations(rows, least, top):
    counts, totals = direct_counts(rows)
    found = []
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        scored = []
        for p, a in phrases.items():
            if 100 * longer[p] < 80 * a:
                score, _, l, r = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.fixture
def small_ranges(monkeypatch):
    """Many small runs and ranges, as large tables have them."""
    monkeypatch.setattr(counting, "RUN_WORDS", 3000)
    monkeypatch.setattr(counting, "RANGE_BYTES", 10_000)


def test_collocations_equal_direct_ones(spark, small_ranges):
    rng = random.Random(6)
    words = ["the", "The", "of", "Éa", "éa", "a\x1cb", "\x00", "日本", *(f"w{i}" for i in range(12))]
    rows = [("en", None), (None, ""), ("xx", " \t"), (None, "new york, new york! new york")]
    for _ in range(900):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", "\n", " . ", "\r"]) for _ in range(rng.randrange(80)))
        rows.append((rng.choice(["en", "en", "en", None, "de"]), text + rng.choice(["", "the quick fox", "hot pair w1 of the", "hot pair " + rng.choice(words)])))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, phrase int").repartition(7)
    for least, top in ((30, 2000), (5, 40)):
        assert sorted(map(tuple, collocations(docs, least=least, top=top).collect())) == direct_collocations(rows, least, top)


def test_every_count(spark, small_ranges):
    rows = [("en", "a a a a a b"), ("en", "hot hot " * 9000 + "end"), ("de", "a")]
    counts, totals = direct_counts(rows, 3)
    found = {(r.lang, r.phrase): r.n for r in counting.phrase_counts(spark.createDataFrame(rows, "lang string, text string"), 3, 1).collect()}
    assert found == {(lang, " ".join(p)): n for lang, own in counts.items() for p, n in own.items()} | {(lang, ""): n for lang, n in totals.items()}


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_corpus(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, corpus_collocations(spark, odd).collect())) == direct_collocations(rows, 30, 2000)
