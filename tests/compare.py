"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import math

import duckdb

from recline.plans.oracle import statement

TABLES = ["linkage_lines", "play_lines", "artist_lines", "alias_lines", "user_factors",
          "artist_factors", "score_profiles"]


def duck(folder: str, name: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(statement(name)).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def same_rows(spark_rows, duck_rows) -> bool:
    return normalise(spark_rows) == normalise(duck_rows)
