"""Licence scan against cosines computed directly, and on licences wrapped, joined and put in comments."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from starmart.llm.licences import GNU, GNU_NOTICE, GNU_WARRANTY, LICENCE_TEXTS, notices, templates

WHOLE = {file.stem: file.read_text() for file in LICENCE_TEXTS.glob("*.txt")}


def words(text: str) -> list[str]:
    return [w for w in re.split(r"[^\w.]+|\.(?!\d)", text.lower()) if w]


def commented(text: str, mark: str) -> str:
    return "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n"))


@pytest.fixture(scope="module")
def found(spark):
    """Path and text of made-up files, and the notices found in them."""
    files = {f"{name}/whole/LICENSE": f"Copyright (c) 2020 A. Body\n\n{text}" for name, text in WHOLE.items()}
    files |= {f"{name}/joined/COPYING": " ".join(text.split()) for name, text in WHOLE.items()}
    files |= {f"{name}/comment/a.py": commented(f"Copyright 2021 Some Body\n\n{WHOLE[name]}", "#") + "\nimport os\n\nprint(os.name)\n" for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")}
    files["BSD-2-Clause/comment/a.c"] = f"/*\n{WHOLE['BSD-2-Clause']}*/\n\nint main() {{ return 0; }}\n"
    for licence, name, version, _ in GNU:
        notice = f"{GNU_NOTICE}\n\n{GNU_WARRANTY}".format(name=name, version=version)
        files[f"{licence}/header/a.go"] = commented("Copyright 2022 Any One\n\n" + re.sub(r"(.{50}\S*) ", r"\1\n", notice), "//") + "\n\npackage a\n"
        files[f"{licence}/plain/a.txt"] = f"Some words first.\n\n{notice}\n\nAnd some after."
        files[f"{licence}/short/a.md"] = f"A tool for tables. This work is licensed under the\n{name}, version {version}. Have fun."
    files |= {"none/a.txt": "A licence to drive, and permission to copy the software of life.", "none/b.txt": "", "none/c.txt": "the the the", "none/LICENSE": "See the other file."}
    rows = notices(spark.createDataFrame([*files.items(), ("none/d.txt", None), (None, "Licensed under the MIT License.")], "path string, text string")).collect()
    assert len({r.path for r in rows}) == len(rows)
    return files, {r.path: (r.licence, r.score) for r in rows}


def test_licences_are_told_apart(found):
    files, notices_of = found
    got = {path: notices_of.get(path, ("none", 0))[0] for path in files}
    assert {path: licence for path, licence in got.items() if licence != path.split("/")[0]} == {}


def test_scores_equal_direct_cosines(found):
    files, notices_of = found
    seen = Counter(w for text in files.values() for w in set(words(text)))
    vector = lambda text: {w: n * (1 + math.log((len(files) + 1) / (seen[w] + 1))) for w, n in Counter(words(text)).items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    known = [(licence, vector(text)) for licence, text in templates()]
    for path, text in files.items():
        parts = {*text.split("\n"), *(p := re.split(r"\n[ \t\r]*\n", text)), *(s for own in p for s in re.split(r"(?<=[.!?])\s+", own))}
        parts |= {text} if re.search("LICENSE|COPYING", path) else {text.split("*/")[0]} if text.startswith("/*") else set()
        scores = [(-round(min(1, sum(x * t.get(w, 0) for w, x in v.items()) / length(v) / length(t)), 6), licence) for part in parts if (v := vector(part)) for licence, t in known]
        score, licence = min(scores, default=(0, ""))
        if -score >= 0.8:
            assert notices_of[path] == (licence, pytest.approx(-score, abs=2e-6)), path
        else:
            assert path not in notices_of


def test_terms_are_not_repeated_for_each_template(spark, capsys):
    notices(spark.createDataFrame([("a.txt", "Licensed under the MIT License.")], "path string, text string")).explain()
    plan = capsys.readouterr().out
    assert "keys=[passage#" in plan and not re.search(r"keys=\[passage#\d+L?, template#", plan)
