"""Previews and samplers: order, exact sizes, repeatability under repartitioning."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import lines_df, plays_df
from recline.operators import sampling


def keys(df):
    return sorted((r["file"], r["line_no"]) for r in df.collect())


def test_input_order_is_file_then_line(spark):
    lines = lines_df(spark, [("b.csv", "x")] * 3 + [("a.csv", "y")] * 2)
    got = [(r["file"], r["line_no"]) for r in sampling.take_rows(lines, 3).collect()]
    assert got == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1)]
    assert sampling.take_rows(lines, 0).count() == 0
    assert sampling.take_rows(lines, -5).count() == 0
    assert sampling.take_rows(lines, 1000, cap=100).count() == 5


def test_keyed_sample_ignores_partitioning(spark):
    lines = lines_df(spark, [str(i) for i in range(3000)])
    a = keys(sampling.sample_fraction(lines.repartition(1), 0.1, seed=7))
    b = keys(sampling.sample_fraction(lines.repartition(9), 0.1, seed=7))
    assert a == b and 200 < len(a) < 400
    assert keys(sampling.sample_fraction(lines, 0.1, seed=8)) != a


def test_poisson_sample_repeats_rows(spark):
    lines = lines_df(spark, [str(i) for i in range(2000)])
    drawn = sampling.sample_with_replacement(lines, 1.5, seed=3)
    counts = Counter((r["file"], r["line_no"]) for r in drawn.collect())
    assert 2600 < sum(counts.values()) < 3400
    assert max(counts.values()) >= 4
    assert keys(sampling.sample_with_replacement(lines.repartition(5), 1.5, seed=3)) == \
        keys(drawn)


def test_exact_sample_sizes(spark):
    plays = plays_df(spark, [(u, u, 1) for u in range(50)])
    assert sampling.sample_exact(plays, 10, 1).count() == 10
    assert sampling.sample_exact(plays, 500, 1).count() == 50
    assert sampling.sample_exact(plays, 0, 1).count() == 0
    assert keys(sampling.sample_exact(plays, 10, 1)) == keys(sampling.sample_exact(plays.repartition(4), 10, 1))


def test_exact_sample_with_replacement(spark):
    plays = plays_df(spark, [(u, u, 1) for u in range(20)])
    drawn = sampling.sample_exact_with_replacement(plays, 75, 2)
    rows = drawn.collect()
    assert len(rows) == 75
    assert {r["user_id"] for r in rows} <= set(range(20))
    assert sampling.sample_exact_with_replacement(plays.limit(0), 5, 2).count() == 0


def test_distributed_cut_matches_merge(spark, monkeypatch):
    plays = plays_df(spark, [(u, u, 1) for u in range(400)]).withColumn("k", F.xxhash64("line_no"))
    small = keys(sampling.smallest_by(plays, 123, ["k", "file", "line_no"]))
    monkeypatch.setattr(sampling, "TOP_N_MERGE_LIMIT", 10)
    large = keys(sampling.smallest_by(plays.repartition(7), 123, ["k", "file", "line_no"]))
    assert small == large


@pytest.mark.parametrize("rate", [800, 1500])
def test_high_rates_are_still_poisson(spark, rate):
    lines = lines_df(spark, [f"row {k}" for k in range(200)])
    copies = [r["n"] for r in sampling.sample_with_replacement(lines, rate, seed=3).groupBy("line_no").agg(
        F.count("*").alias("n")).collect()]
    mean = sum(copies) / 200
    spread = sum((n - mean) ** 2 for n in copies) / 199
    assert len(copies) == 200 and abs(mean - rate) < 5 * (rate / 200) ** 0.5
    assert 0.6 * rate < spread < 1.5 * rate


def test_previews_parse_no_later_files_than_needed(spark):
    lines = lines_df(spark, [("b", "2"), ("a", "skip"), ("a", "1"), ("c", "3"), ("d", "4"), ("e", "5"), ("f", "broken")])

    def parse(part):
        checked = F.when(F.col("line") == "broken", F.raise_error("parsed")).otherwise(F.col("line"))
        return part.select("file", "line_no", checked.cast("string").alias("line")).where("line != 'skip'")

    def first(n):
        return [r["line"] for r in sampling.first_parsed(lines, parse, n).collect()]

    assert first(1) == ["1"] and first(3) == ["1", "2", "3"] and first(0) == []
    with pytest.raises(Exception, match="parsed"):
        first(6)
    whole = lines.where("line != 'broken'")
    assert sampling.first_parsed(whole, parse, 50).count() == 5
    assert sampling.first_parsed(whole.limit(0), parse, 5).count() == 0
