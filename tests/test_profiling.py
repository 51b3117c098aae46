"""Profiles: exact merges, missing values, empty input and the totals check."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recline.operators import profiling
from recline.plans import linkage


def records(spark, score_rows, files=None):
    data = []
    for i, scores in enumerate(score_rows):
        full = list(scores) + [None] * (9 - len(scores))
        data.append(((files or ["f"] * len(score_rows))[i], i + 1, 1, 2, full, False))
    return spark.createDataFrame(
        data, "file string, line_no bigint, id1 int, id2 int, scores array<double>, matched boolean")


def by_position(df):
    return {r["position"]: r.asDict() for r in df.collect()}


def test_merge_adds_sums_of_squares(spark):
    # Parts [1, 2, NULL] and [3, NULL] of position 0.
    recs = records(spark, [[1.0], [2.0], [None], [3.0], [None]], ["a", "a", "a", "b", "b"])
    per_file = profiling.profile_by(recs, ["file"])
    merged = by_position(profiling.merge_profiles(per_file.drop("file")))[0]
    assert (merged["count"], merged["missing"], merged["sum"], merged["mean"]) == (3, 2, 6.0, 2.0)
    assert (merged["min"], merged["max"], merged["sum_squares"]) == (1.0, 3.0, 14.0)


def test_merge_law_holds_on_real_blocks(spark, medium):
    per_file = linkage.profile_by_file(spark, medium)
    merged = by_position(profiling.merge_profiles(per_file.drop("file")))
    whole = by_position(linkage.profile_scores(spark, medium))
    assert merged.keys() == whole.keys()
    for p in whole:
        for k in ("count", "missing", "min", "max"):
            assert merged[p][k] == whole[p][k]
        for k in ("sum", "sum_squares"):
            assert merged[p][k] == pytest.approx(whole[p][k], rel=1e-12)


def test_nan_counts_as_missing_and_all_missing_position(spark):
    prof = by_position(profiling.profile_scores(records(spark, [[float("nan")], [0.5]])))
    assert (prof[0]["count"], prof[0]["missing"], prof[0]["sum"]) == (1, 1, 0.5)
    assert prof[1]["count"] == 0 and prof[1]["missing"] == 2
    assert prof[1]["mean"] is None and prof[1]["min"] is None and prof[1]["max"] is None
    assert prof[1]["sum"] == 0.0 and prof[1]["sum_squares"] == 0.0


def test_empty_input_gives_empty_profile(spark):
    assert profiling.profile_scores(records(spark, [[1.0]]).limit(0)).count() == 0


def test_check_profile_counts_and_enforcement(spark, medium):
    checked = linkage.check_profile(spark, medium, enforce=True).collect()
    assert len(checked) == 9 and all(r["ok"] for r in checked)
    bad = profiling.profile_scores(records(spark, [[1.0]])).withColumn("missing", F.lit(5).cast("long"))
    with pytest.raises(PySparkException):
        profiling.check_profile(bad, 1, enforce=True).collect()


def test_score_stats_population_deviation(spark):
    stats = profiling.score_stats(records(spark, [[1.0], [3.0], [None]]), 0).first()
    assert (stats["count"], stats["mean"], stats["stdev"]) == (2, 2.0, 1.0)


@pytest.mark.parametrize("position", [-1, 9, 1.5, True])
def test_bad_position_rejected(spark, position):
    with pytest.raises(ValueError):
        profiling.score_values(records(spark, [[1.0]]), position)


def test_full_stats_matches_profile_and_writes_json(spark, medium, tmp_path):
    out = str(tmp_path / "stats")
    stats = by_position(linkage.full_stats(spark, medium, out=out))
    whole = by_position(linkage.profile_scores(spark, medium))
    for p in whole:
        assert stats[p]["count"] == whole[p]["count"]
        assert stats[p]["sum"] == pytest.approx(whole[p]["sum"], rel=1e-12)
    docs = spark.read.json(f"{out}/profile_json").collect()
    assert len(docs) == 9 and {"stats", "sumSquares", "missing"} <= set(docs[0].asDict())


def test_profile_does_not_depend_on_partitioning(spark, medium):
    from recline.plans.inputs import Inputs
    recs = Inputs(spark, medium).linkage()
    a = by_position(profiling.profile_scores(recs.repartition(1)))
    b = by_position(profiling.profile_scores(recs.repartition(13)))
    for p in a:
        assert a[p]["count"] == b[p]["count"]
        assert a[p]["sum_squares"] == pytest.approx(b[p]["sum_squares"], rel=1e-12)
