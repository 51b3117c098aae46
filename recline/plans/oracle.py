"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each file in ``sql/`` computes the result of the job it is named after, over
the input tables registered as views under their own names. A file may read
the result of another file by naming it like a table; ``statement`` resolves
such names into a ``WITH`` clause, dependencies first. Tests run these
statements with DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Jobs whose result equals that of another job's SQL.
SAME_RESULT = {
    "linkage_full_stats": "profile_scores",
    "canonicalize_plays": "prepare_plays",
    "refresh_prepared_plays": "prepare_plays",
    "stream_ingest_plays": "ingest_plays",
    "stream_ingest_linkage": "ingest_linkage",
    "stream_canonicalize_plays": "prepare_plays",
    "stream_profile_linkage": "profile_scores",
    "stream_top_played": "top_played",
    "upsert_artist_names": "artist_first_names",
    "upsert_aliases": "resolve_aliases",
}


@cache
def _bodies() -> dict[str, str]:
    return {p.stem: p.read_text().strip() for p in sorted(SQL_DIR.glob("*.sql"))}


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _deps(name: str) -> list[str]:
    bodies = _bodies()
    text = _strip_comments(bodies[name])
    return [other for other in bodies
            if other != name and re.search(rf"\b{re.escape(other)}\b", text)]


def _order(name: str, seen: list[str]) -> None:
    for dep in _deps(name):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    name = SAME_RESULT.get(name, name)
    chain: list[str] = []
    _order(name, chain)
    bodies = _bodies()
    ctes = [f"{dep} AS (\n{_strip_comments(bodies[dep])}\n)" for dep in chain[:-1]]
    main = _strip_comments(bodies[name])
    if not ctes:
        return main
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + main + "\n)"


def oracle_queries() -> dict[str, str]:
    """Statements for every job that has reference SQL."""
    names = list(_bodies()) + list(SAME_RESULT)
    return {n: statement(n) for n in names}
