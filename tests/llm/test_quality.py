"""Quality measures, certified cutoffs and licence scans."""

from __future__ import annotations

import re
from math import comb

from pyspark.sql import functions as F

from starmart.llm.licences import licences
from starmart.llm.quality import FALSE_REJECTIONS, at_most, measured, quality_verdicts


def direct(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    marked = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(marked)


def test_measures_equal_direct_count(spark, odd):
    made = [None, "", "\n\n", "a b c a b c a b", "a a a a a", "x\nx\n x\nx", "é# |  b\x1c c", "  a\u0085b"]
    texts = [*made, *(r.text for r in spark.read.parquet(f"{odd}/documents.parquet").limit(150).collect())]
    rows = measured(spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == direct(texts[r.doc_id]), texts[r.doc_id]


def test_bound_is_exact():
    for rejected, n, risk in ((0, 30, 0.05), (3, 50, 0.01), (7, 20, 0.1)):
        p = at_most(rejected, n, risk)
        assert abs(sum(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(rejected + 1)) - risk) < 1e-6
    assert at_most(5, 5, 0.05) == 1


def test_good_documents_stay(spark):
    folder_docs, labels = [], []
    for i in range(6000):  # texts made up for the test
        junk, toxic = i % 4 == 0, i % 9 == 1
        text = " ".join(f"w{i}x{j}" + "###" * junk for j in range(60)) + " moronish" * toxic
        folder_docs.append((i, "en" if i % 50 else None, text))
        labels.append((i, int(not junk), int(toxic)))
    docs = spark.createDataFrame([*folder_docs, (7000, "en", None), (7001, "new", "short")], "doc_id long, lang string, text string")
    known = spark.createDataFrame([*labels[:5000], (None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    rows = quality_verdicts(docs, known)
    kept = {r.doc_id: r.kept for r in rows.where("lang = 'en'").collect()}
    good = [kept[i] for i, q, t in labels if i in kept and q and not t]
    assert 1 - sum(good) / len(good) <= FALSE_REJECTIONS
    assert not any(kept[i] for i, q, t in labels if i in kept and (not q or t))
    assert rows.where("doc_id >= 7000 AND kept").count() == 0
    assert quality_verdicts(docs, known.limit(0)).where("size(failed) > 0").count() == 0
    assert quality_verdicts(docs.limit(0), known).count() == 0


def test_nearest_licence_counts(spark):
    files = [
        ("LICENSE", "Licensed under the MIT License."),
        ("a/COPYING", "text\nThis work is licensed under the GNU General Public License, version 3.\nmore"),
        ("a/b/x.txt", "nothing"),
        ("a/b/y.txt", "Licensed under CC BY-NC 4.0."),
        ("ab/z.txt", None),
        ("a/b/LICENSE.md", "We talk of a licence to drive, nothing else."),
        (None, "Licensed under the MIT License."),
    ]
    rows = {r.path: (r.licence, r.inherited_from) for r in licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert rows == {
        "LICENSE": ("MIT", None), "a/COPYING": ("GPL-3.0", None), "a/b/x.txt": ("GPL-3.0", "a"), "a/b/y.txt": ("CC-BY-NC-4.0", None),
        "ab/z.txt": ("MIT", ""), "a/b/LICENSE.md": ("GPL-3.0", "a"), None: (None, None),
    }
    deep = spark.createDataFrame([("a/b/c", "x")], "path string, text string")
    assert licences(deep).first().licence is None
    assert licences(deep.where(F.lit(False))).count() == 0
