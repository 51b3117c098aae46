"""Previews and samples in input order or by keyed random draws.

Ordered previews use ``orderBy(...).limit(n)``, which Spark runs as a top-n
per task followed by a merge of n rows per task, never a full sort.

Samples draw from ``recline.functions.keys.uniform`` over the stable line key
``file:line_no``, so the same seed selects the same rows however the input is
partitioned. Exact-size samples ask for the n rows with the smallest draw.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recline.session import cut_lineage

from recline.functions.keys import line_key, line_uniform, uniform

PREVIEW_CAP = 100
# The highest Poisson rate drawn at once; exp(-rate) must stay well above zero.
MAX_RATE = 200
# Above this size an exact-size sample is cut by a distributed rank rather
# than merged into one task.
TOP_N_MERGE_LIMIT = 100_000


def first_rows(df: DataFrame, n: int = 1, ordered: bool = True) -> DataFrame:
    """The first ``n`` rows in input order (file byte-wise, then line number).

    ``ordered=False`` returns any ``n`` rows and lets the scan stop early
    instead of visiting every row to find the first ones.
    """
    n = max(0, int(n))
    return df.orderBy("file", "line_no").limit(n) if ordered else df.limit(n)


def take_rows(df: DataFrame, n: int = 10, cap: int = PREVIEW_CAP, ordered: bool = True) -> DataFrame:
    """The first ``min(n, cap)`` rows in input order; none when n <= 0."""
    return first_rows(df, min(int(n), cap), ordered)


def first_parsed(lines: DataFrame, parse: Callable[[DataFrame], DataFrame], n: int = 1,
                 cap: int = PREVIEW_CAP) -> DataFrame:
    """The first ``min(n, cap)`` rows of ``parse(lines)`` in input order, parsing no more files than needed.

    The files are tried in their order: the first one, then four times as many
    until they hold enough rows. Finding their names reads no lines.
    """
    n, files = min(int(n), cap), 1
    while n > 0:
        tried = lines.select("file").distinct().orderBy("file").limit(files) \
            .agg(F.count(F.lit(1)).alias("files"), F.max("file").alias("last")).first()
        if tried["files"] < files:
            break
        found = first_rows(parse(lines.where(F.col("file").isNull() | (F.col("file") <= F.lit(tried["last"])))), n)
        if found.count() >= n:
            return found
        files *= 4
    return first_rows(parse(lines), n)


def sample_fraction(df: DataFrame, fraction: float = 1e-6, seed: int = 0) -> DataFrame:
    """Bernoulli sample: a row is kept exactly when its keyed draw is below ``fraction``."""
    if fraction < 0:
        raise ValueError("fraction must not be negative")
    return df.filter(line_uniform(seed) < F.lit(float(fraction)))


def _poisson_cdf(rate: float) -> list[float]:
    """Cumulative Poisson probabilities P(K <= k) until they reach 1 in double precision."""
    out, term, total, k = [], math.exp(-rate), 0.0, 0
    upper = int(rate + 12 * math.sqrt(rate) + 30)
    while k <= upper:
        total += term
        out.append(min(total, 1.0))
        k += 1
        term *= rate / k
    return out


def _with_copies(df: DataFrame, fraction: float, seed) -> DataFrame:
    """Rows repeated K times, K ~ Poisson(fraction) fixed by the row key; adds ``_copy``.

    Rows whose draw falls below P(K = 0) are dropped by one comparison before
    K is looked up in the cumulative table, so the table lookup (which
    evaluates the keyed draw once per table entry) only runs on rows that
    are drawn at least once. A rate above ``MAX_RATE`` is split into equal
    parts with a keyed draw each: sums of Poisson draws are Poisson again, and
    each part's table stays short and exact.
    """
    parts = max(1, math.ceil(fraction / MAX_RATE))
    table = _poisson_cdf(float(fraction) / parts)
    drawn, u = df.withColumn("_part", F.lit(0)), line_uniform(seed)
    if parts > 1:
        drawn = df.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        u = uniform(seed, F.concat_ws(":", line_key(), F.col("_part").cast("string")))
    drawn = drawn.filter(u >= F.lit(table[0]))
    copies = F.size(F.filter(F.array(*[F.lit(c) for c in table]), lambda c: c <= u))
    first = F.col("_part").cast("long") * len(table)
    return drawn.withColumn("_copies", copies).filter(F.col("_copies") > 0) \
        .withColumn("_copy", F.explode(F.sequence(first + 1, first + F.col("_copies")))) \
        .drop("_copies", "_part")


def sample_with_replacement(df: DataFrame, fraction: float = 1e-6, seed: int = 0) -> DataFrame:
    """Poisson sample: each row appears K times, K ~ Poisson(fraction), fixed by its key.

    K is read off the keyed draw by inverting the Poisson distribution, whose
    cumulative table is a small literal (about fraction + 12 sqrt(fraction)
    entries), so the sample is repeatable and independent of partitioning.
    """
    if fraction < 0:
        raise ValueError("fraction must not be negative")
    if fraction == 0:
        return df.limit(0)
    return _with_copies(df, float(fraction), seed).drop("_copy")


def smallest_by(df: DataFrame, n: int, order: list) -> DataFrame:
    """The ``n`` rows that come first under ``order`` (a total order).

    Small n: a per-task top-n and a merge. Large n: a range-partitioned sort,
    a per-partition row count, running offsets over that small table, and a
    filter on each row's global rank, so no task ever holds all n rows.
    """
    n = int(n)
    if n <= 0:
        return df.limit(0)
    if n <= TOP_N_MERGE_LIMIT:
        return df.orderBy(*order).limit(n)
    cols = df.columns
    ranked = cut_lineage(df.orderBy(*order).select(
        *cols, F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id")))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return ranked.join(sizes, "_part") \
        .filter(F.col("_offset") + F.col("_id") - F.col("_first") < n).select(*cols)


def sample_exact(df: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Exactly ``n`` rows without replacement (all rows when fewer exist).

    The rows with the smallest keyed draws, ties broken by file and line number.
    """
    with_u = df.withColumn("_u", line_uniform(seed))
    return smallest_by(with_u, n, ["_u", "file", "line_no"]).drop("_u")


def sample_exact_with_replacement(df: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Exactly ``n`` draws with replacement; ``n`` may exceed the number of rows.

    Poisson oversampling at rate ``(n + 5 sqrt(n) + 10) / N`` almost always
    yields at least n copies; copies are then ordered by a keyed draw of
    ``(row key, copy number)`` and the first n kept. Should the oversample
    fall short, the rate is doubled and the draw repeated with a new salt.
    Empty input gives no rows.
    """
    n = int(n)
    if n <= 0:
        return df.limit(0)
    total = df.count()
    if total == 0:
        return df.limit(0)
    cols = df.columns
    rate = (n + 5 * math.sqrt(n) + 10) / total
    attempt = 0
    while True:
        salt = f"{seed}/{attempt}"
        copies = _with_copies(df, rate, salt)
        copies = copies.withColumn(
            "_u", uniform(salt, F.concat_ws(":", line_key(), F.col("_copy").cast("string"))))
        copies = cut_lineage(copies)
        if copies.count() >= n:
            return smallest_by(copies, n, ["_u", "file", "line_no", "_copy"]).select(*cols)
        attempt += 1
        rate *= 2
