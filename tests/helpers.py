"""Small builders for hand-made line tables."""

from __future__ import annotations

import datetime as dt

from recline.sources.lines import LINE_SCHEMA

STAMP = dt.datetime(2015, 9, 27, tzinfo=dt.timezone.utc)


def lines_df(spark, rows, file: str = "a.txt", stamp: dt.datetime = STAMP):
    """A line table from plain strings (one file) or (file, line) pairs."""
    data = []
    counters: dict[str, int] = {}
    for row in rows:
        name, text = (file, row) if isinstance(row, str) else row
        counters[name] = counters.get(name, 0) + 1
        data.append((name, stamp, counters[name], text))
    return spark.createDataFrame(data, LINE_SCHEMA)


def plays_df(spark, rows):
    """Prepared-play rows ``(user, artist, plays)`` with synthetic provenance."""
    data = [("p.txt", i + 1, int(u), int(a), float(c)) for i, (u, a, c) in enumerate(rows)]
    return spark.createDataFrame(
        data, "file string, line_no bigint, user_id int, artist_id int, plays double")
