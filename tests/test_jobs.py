"""Job-level behaviour over the test tables: strict failures, refusals, file-wise filters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recline.plans import linkage, music
from recline.plans.inputs import Inputs


def test_strict_jobs_fail_on_malformed_lines(spark, medium, tmp_path):
    # The medium tables hold a linkage line with too few fields.
    with pytest.raises(PySparkException):
        linkage.count_records(spark, medium, mode="strict").collect()
    with pytest.raises(PySparkException):
        linkage.full_stats(spark, medium, mode="strict", out=str(tmp_path / "strict"))
    lenient = linkage.count_records(spark, medium, out=str(tmp_path / "q")).first()["records"]
    assert lenient == linkage.ingest_linkage(spark, medium, out=str(tmp_path / "i")).count()
    assert spark.read.parquet(str(tmp_path / "q")).count() >= 1


def test_incremental_profile_refuses_existing_batch(spark, small):
    taken = Inputs(spark, small).score_profiles().select("batch").first()["batch"]
    with pytest.raises(ValueError):
        linkage.incremental_profile(spark, small, name=taken)


def test_incremental_profile_adds_the_new_batch(spark, small):
    merged = {r["position"]: r for r in linkage.incremental_profile(spark, small, "fresh").collect()}
    archived = {r["position"]: r for r in linkage.merge_profiles(spark, small).collect()}
    new = {r["position"]: r for r in linkage.profile_scores(spark, small).collect()}
    for p in merged:
        assert merged[p]["count"] == archived[p]["count"] + new[p]["count"]
        assert merged[p]["missing"] == archived[p]["missing"] + new[p]["missing"]


def test_plays_since_takes_whole_files(spark, medium):
    stamps = Inputs(spark, medium).play_lines().select("file", "modified_at").distinct() \
        .orderBy("modified_at").collect()
    middle = stamps[len(stamps) // 2]["modified_at"]
    since = middle - dt.timedelta(microseconds=1)
    got = music.plays_since(spark, medium, since)
    later = {r["file"] for r in stamps if r["modified_at"] > since}
    assert {r["file"] for r in got.select("file").distinct().collect()} == later
    all_rows = music.ingest_plays(spark, medium).filter(F.col("file").isin(sorted(later))).count()
    assert got.count() == all_rows


def test_merge_profiles_is_associative(spark, small):
    stored = Inputs(spark, small).score_profiles()
    batches = [r["batch"] for r in stored.select("batch").distinct().orderBy("batch").collect()]
    from recline.operators import profiling
    first_two = profiling.merge_profiles(stored.filter(F.col("batch").isin(batches[:2])))
    rest = stored.filter(~F.col("batch").isin(batches[:2])).drop("batch")
    staged = profiling.merge_profiles(first_two.drop("mean").unionByName(rest))
    whole = profiling.merge_profiles(stored)
    a = {r["position"]: r for r in staged.collect()}
    b = {r["position"]: r for r in whole.collect()}
    for p in b:
        assert a[p]["count"] == b[p]["count"] and a[p]["min"] == b[p]["min"] and a[p]["max"] == b[p]["max"]
        assert a[p]["sum_squares"] == pytest.approx(b[p]["sum_squares"], rel=1e-12)


def test_popular_artists_plays_are_named_without_sorting_them(spark, small):
    conf = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "-1")  # as for a name table too large to be sent to every task
    try:
        named = music.plays_with_artist_names(spark, small)
        plan = named._jdf.queryExecution().executedPlan().toString()
        assert named.count() == music.prepare_plays(spark, small).count()
    finally:
        spark.conf.set(conf, before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
