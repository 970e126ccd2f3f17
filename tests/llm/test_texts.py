"""Token counts against the tokenizer, and page texts against hand-made pages."""

from __future__ import annotations

import sys
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.html_text import main_text, page_texts
from starmart.llm.token_counts import characters_within, cut_at_spaces, prefix_counts, token_count, tokenizer_path

#: Texts made up for the test.
ODD = [None, "", " ", "  a  b ", "it's  the end's\n\n next\tline \n x", "a<|endoftext|> b <|endoftext|>", "x " * 900, "é" * 300, "  a  b c", "日本 語 123 4 56!? ... 's 't", "\x1c a \x1f b", " '’s"]


def test_counts_equal_the_tokenizer(spark, odd):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    corpus = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    texts = dict(enumerate([*ODD, *corpus]))
    table = prefix_counts(spark.createDataFrame([*texts.items()], "doc_id long, text string"), tokenizer_path())
    for row in table.select("*", token_count().alias("n"), characters_within(5).alias("fit")).collect():
        text = texts[row.doc_id] or ""
        count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
        assert (row.n, row.n_bytes) == (count(text), len(text.encode())), text[:80]
        assert count(text[: row.fit]) <= 5
        assert [count(text[:e]) for e in row.ends[:20]] == row.counts[:20]


def test_budget_ends_inside_texts_without_spaces(spark):
    """Texts made up for the test: each has far more tokens than the budget."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = dict(enumerate(["日本語の文章です。" * 100, "one\nword\na line\n\n" * 100, "aGVsbG8gd29ybGQ" * 100, "x" * 3000, "é\t" * 500]))
    table = prefix_counts(spark.createDataFrame([*texts.items()], "doc_id long, text string"), tokenizer_path())
    for row in table.select("*", characters_within(100).alias("fit")).collect():
        count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
        assert 95 <= count(texts[row.doc_id][: row.fit]) <= 100, row.doc_id
        assert [count(texts[row.doc_id][:e]) for e in row.ends] == row.counts


def test_cutting_a_text_takes_no_call_for_each_word():
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        parts = cut_at_spaces("a word " * 5000 + "more")
    finally:
        sys.setprofile(None)
    assert parts == ["a", *[" word", " a"] * 4999, " word", " more"]
    assert len(calls) < 100


ARTICLE = "<article><h1>Title &amp; more</h1><p>First, a long\n  paragraph,<br>with commas, and words.<p><b>Unclosed <i>text</i><p>Last &lt;one&gt;.</p></article>"
TEXT = "Title & more\nFirst, a long paragraph, with commas, and words.\nUnclosed text\nLast <one>."


@pytest.mark.parametrize(("html", "text"), [
    (None, ""),
    ("", ""),
    ("<html><body><script>x('</p>')</script></body></html>", ""),
    ("just words", "just words"),
    (f"<!DOCTYPE html><html><head><title>T</title><style>p</style></head><body><nav><ul><li><a href='/'>Menu, one</a></li></ul></nav><div class='ad'>Buy, now, this, thing, please.</div>{ARTICLE}<footer>&copy; us</footer>", TEXT),
    (f"<body><header>Site</header><div id='main'>{ARTICLE}<section class='comments'><p>Nice, very, very nice, indeed, thanks.</p></section></div><aside>More</aside><form><p>Mail, name, age</p></form></body>", TEXT),
    ("<body><div><div class='menu'><a>x</a></div><div class='text'><p>One, two, three, and some more words to read here.</p><ul><li>item<li>other</ul></div></div><div class='cookie-notice'><p>We use, as all do, cookies.</p></div></body>", "One, two, three, and some more words to read here.\nitem\nother"),
    ("<div>" * 3000 + "deep, text", "deep, text"),
    (f"<![if IE]><body>5 <![ 6 > <![ endif]><![foo bar]><![CDATA[x <b>]]>{ARTICLE}<![endif]", TEXT),
    (f"<div class='layout has-sidebar'><div class='content-sidebar-wrap'>{ARTICLE}</div><div class='sidebar'><p>Some, other, things.</p></div></div>", TEXT),
    (f"<form id='aspnet'>{ARTICLE}<input></form>", TEXT),
    ("<div class='elementor-widget-container'><p>One, two, three, and some more words to read here.</p></div>", "One, two, three, and some more words to read here."),
    ("<article><p>One, two.</p><p class='notice'>Important, too.</p></article><div class='comments'><p>" + "So, many, words. " * 40 + "</p></div>", "One, two.\nImportant, too."),
    ("<div><h1>Title</h1><div><p>One, two, three, four, and some more words.</p></div><h2>Part</h2><div><p>Short.</p></div><div><p>Five, six, seven, eight, nine, ten, and so on.</p></div><div><a>More</a></div></div>",
     "Title\nOne, two, three, four, and some more words.\nPart\nShort.\nFive, six, seven, eight, nine, ten, and so on."),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("tag", ["div", "b", "p><b", "li"])
def test_deep_pages_take_little_time(tag):
    begin = time.perf_counter()
    assert "deep, text" in main_text(f"<{tag}>x</i>" * 20_000 + "deep, text")
    assert time.perf_counter() - begin < 2


def test_page_texts(spark, odd):
    rows = page_texts(spark.read.parquet(f"{odd}/pages.parquet").withColumn("text", F.lit(1)))
    assert rows.columns == ["page_id", "url", "text"]
    assert rows.where("text IS NULL").count() == 0
    assert rows.where("text LIKE '%track(%'").count() == 0
