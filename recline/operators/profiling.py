"""Missing-aware statistics of the nine linkage scores.

A profile holds, per score position, the present count, the missing count,
the sum and the sum of squares of present values, and their min and max.
Counts and sums add, min and max combine, and the mean follows from sum and
count, so profiles of disjoint batches merge exactly without rescanning the
records (``merge_profiles``).

``profile_scores`` computes all nine positions in one scan as one global
aggregate of 54 expressions over ``scores[i]``: every task folds its rows
into a fixed-size buffer and only those buffers are combined, instead of
exploding each record into nine rows and shuffling them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_SCORES = 9
PROFILE_COLUMNS = ["position", "count", "missing", "mean", "sum", "sum_squares", "min", "max"]
STATS_COLUMNS = ["position", "count", "mean", "stdev", "max", "min"]


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows of ``df`` (raw lines or parsed records)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def score_at(position: int, scores: str = "scores") -> Column:
    """The score at a 0-based position with NaN turned into NULL."""
    return F.nanvl(F.get(F.col(scores), position), F.lit(None).cast("double"))


def check_position(position: int) -> int:
    """Accept positions 0 to 8 only."""
    if isinstance(position, bool) or not isinstance(position, int) or not 0 <= position < N_SCORES:
        raise ValueError(f"score position must be an integer from 0 to {N_SCORES - 1}, not {position!r}")
    return position


def profile_aggregates(keep: Column | None = None, scores: str = "scores") -> list[Column]:
    """Aggregate expressions for all positions; ``keep`` restricts the rows counted."""
    exprs = []
    for i in range(N_SCORES):
        x = score_at(i, scores)
        row = F.lit(True) if keep is None else keep
        if keep is not None:
            x = F.when(keep, x)
        exprs += [
            F.count(x).alias(f"count_{i}"),
            F.count_if(row & x.isNull()).alias(f"missing_{i}"),
            F.sum(x).alias(f"sum_{i}"),
            F.sum(x * x).alias(f"sumsq_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    return exprs


def profile_rows(wide: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Turn one wide row of ``profile_aggregates`` per group into nine profile rows."""
    keys = keys or []
    rows = F.array(*[F.struct(
        F.lit(i).alias("position"),
        F.col(f"count_{i}").alias("count"),
        F.col(f"missing_{i}").alias("missing"),
        F.try_divide(F.col(f"sum_{i}"), F.col(f"count_{i}")).alias("mean"),
        F.coalesce(F.col(f"sum_{i}"), F.lit(0.0)).alias("sum"),
        F.coalesce(F.col(f"sumsq_{i}"), F.lit(0.0)).alias("sum_squares"),
        F.col(f"min_{i}").alias("min"),
        F.col(f"max_{i}").alias("max"),
    ) for i in range(N_SCORES)])
    return wide.select(*keys, F.inline(rows)).select(*keys, *PROFILE_COLUMNS)


def profile_scores(records: DataFrame, scores: str = "scores") -> DataFrame:
    """Nine profile rows over all records; no rows when there is no record."""
    wide = records.agg(F.count(F.lit(1)).alias("_records"), *profile_aggregates(scores=scores))
    return profile_rows(wide.filter(F.col("_records") > 0))


def profile_by(records: DataFrame, keys: list[str], scores: str = "scores") -> DataFrame:
    """Nine profile rows per group (for example per file, or per match flag)."""
    wide = records.groupBy(*keys).agg(*profile_aggregates(scores=scores))
    return profile_rows(wide, keys)


def merge_profiles(profiles: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Combine profiles of disjoint batches per position (and optional keys).

    Associative and commutative: any grouping of the inputs gives the same result.
    """
    keys = (keys or []) + ["position"]
    merged = profiles.groupBy(*keys).agg(
        F.sum("count").cast("long").alias("count"),
        F.sum("missing").cast("long").alias("missing"),
        F.sum("sum").alias("sum"),
        F.sum("sum_squares").alias("sum_squares"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )
    return merged.select(*keys[:-1], "position", "count", "missing",
                         F.try_divide(F.col("sum"), F.col("count")).alias("mean"),
                         "sum", "sum_squares", "min", "max")


def check_profile(profile: DataFrame, records: int | Column, enforce: bool = False) -> DataFrame:
    """Compare present plus missing with the record count at each position.

    With ``enforce=True`` the job fails when any position does not add up.
    """
    total = F.lit(records).cast("long") if isinstance(records, int) else records
    checked = profile.select("position", "count", "missing", total.alias("records")) \
        .withColumn("ok", (F.col("count") + F.col("missing")) == F.col("records"))
    if enforce:
        checked = checked.withColumn("ok", F.when(F.col("ok"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("profile does not add up at position "),
                                   F.col("position").cast("string")))).cast("boolean"))
    return checked


def score_values(records: DataFrame, position: int) -> DataFrame:
    """Present values of one score position, one row per record that has it."""
    x = score_at(check_position(position))
    return records.select("file", "line_no", x.alias("value")).filter(F.col("value").isNotNull())


def score_cells(records: DataFrame) -> DataFrame:
    """All scores in long form: one row per record and position, NULL for missing.

    ``stack`` of the nine fixed positions reads each element once; exploding
    the array instead would rebuild a computed array for every element.
    """
    cells = F.stack(F.lit(N_SCORES), *[c for i in range(N_SCORES)
                                       for c in (F.lit(i), F.get(F.col("scores"), i))])
    return records.select("file", "line_no", cells.alias("position", "value")) \
        .select("file", "line_no", F.col("position").cast("int").alias("position"),
                F.nanvl("value", F.lit(None).cast("double")).alias("value"))


def score_stats(records: DataFrame, position: int) -> DataFrame:
    """Count, mean, population standard deviation, max and min of one position."""
    x = score_at(check_position(position))
    return records.agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_pop(x).alias("stdev"),
        F.max(x).alias("max"), F.min(x).alias("min"),
    ).select(F.lit(position).alias("position"), *STATS_COLUMNS[1:])


def profile_json(profile: DataFrame) -> DataFrame:
    """Each profile row as ``{stats: {count, mean, sum, max, min}, sumSquares, missing}``."""
    doc = F.struct(
        F.struct("count", "mean", "sum", "max", "min").alias("stats"),
        F.col("sum_squares").alias("sumSquares"),
        F.col("missing"),
    )
    return profile.select("position", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))
