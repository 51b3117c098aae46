"""Repeatable random numbers keyed by row identity.

``df.sample`` and ``rand`` depend on how rows fall into partitions, so the same
seed can give another sample after a repartition. Here a row's draw is a pure
function of the seed and a stable key: the first 8 hex digits of
``md5(seed || ':' || key)`` read as an unsigned 32-bit number and divided by
2^32. Any engine with MD5 gives the same number for the same row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def line_key(file_col: str = "file", line_no_col: str = "line_no") -> Column:
    """The stable key of a line: ``file + ':' + line_no`` in decimal."""
    return F.concat_ws(":", F.col(file_col), F.col(line_no_col).cast("string"))


def uniform(seed: int | str, key: Column) -> Column:
    """A number in [0, 1) fixed by ``seed`` and ``key``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def line_uniform(seed: int | str) -> Column:
    """``uniform`` over the line key of a table that carries ``file`` and ``line_no``."""
    return uniform(seed, line_key())
