"""Reference SQL of the queries, for cross-checking results in another engine.

Each ``<query>.sql`` file beside the query's code states what the query returns in plain SQL
over the raw extracts (DuckDB dialect, extracts registered as views under their table names).
Files that use the names of the shared prefix ``valid_source.sql`` continue it
(and do not start a ``WITH`` of their own); the prefix derives the valid source and the denormalized order lines without
going through the star schema, so a match also checks the loader.
"""

from __future__ import annotations

import re
from importlib import resources

PACKAGES = ("starmart.plans", "starmart.sources", "starmart.streaming")


def _read(name: str) -> str | None:
    for package in PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    return None


_PREFIX_NAMES = re.compile(r"\b(lines|v_\w+|cur_\w+|bad_\w+|line_conflict)\b")


def _standalone(body: str) -> bool:
    code = "\n".join(ln for ln in body.splitlines() if not ln.strip().startswith("--"))
    return code.lstrip().upper().startswith("WITH") or not _PREFIX_NAMES.search(code)


def reference_sql(name: str) -> str:
    body = _read(name)
    if body is None:
        raise KeyError(f"no reference SQL for {name!r}")
    if _standalone(body):
        return body
    return _read("valid_source") + "\n" + body


def available() -> list[str]:
    names = []
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql") and entry.name != "valid_source.sql":
                names.append(entry.name[:-4])
    return sorted(names)
