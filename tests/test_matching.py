"""Patients from matched pairs, and learning which pairs match."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recline.operators import matching
from recline.operators.components import connected_components
from recline.plans import linkage

PAIRS = "id1 int, id2 int, scores array<double>, matched boolean"


def union_find(links):
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {x: top(x) for x in list(parent)}


def components(spark, links, schema="a long, b long"):
    return {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, schema)).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    draw = random.Random(seed)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)]
    real = [(a, b) for a, b in links if a != b]
    assert components(spark, links) == union_find(real)


def test_long_rising_chain_needs_few_rounds(spark, monkeypatch):
    from recline.operators import components as module
    folders = []
    monkeypatch.setattr(module, "run_dir", lambda s, job, make=module.run_dir: folders.append(make(s, job)) or folders[-1])
    found = components(spark, [(k, k + 1) for k in range(1000)])
    assert set(found) == set(range(1001)) and set(found.values()) == {0}
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folders[0])
    names = [f.getPath().getName() for f in hadoop.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop)]
    assert sum(n.startswith("leaders-") for n in names) < 20


def test_components_of_odd_links(spark):
    assert components(spark, []) == {}
    assert components(spark, [(3, 3), (None, 1), (2, None)]) == {}
    assert components(spark, [("b", "a"), ("a", "b"), ("c", "b")], "a string, b string") == dict.fromkeys("abc", "a")
    star = [(0, k) for k in range(1, 400)]
    assert set(components(spark, star).values()) == {0}


def test_patients(spark):
    scores = [1.0] * 9
    rows = [(5, 9, scores, True), (9, 5, scores, False), (9, 2, scores, True), (7, 7, scores, True),
            (8, 1, scores, False), (5, 9, scores, True)]
    got = {tuple(r) for r in matching.patient_groups(spark.createDataFrame(rows, PAIRS)).collect()}
    assert got == {(5, 2, 3), (9, 2, 3), (2, 2, 3), (7, 7, 1), (8, 8, 1), (1, 1, 1)}
    assert matching.patient_groups(spark.createDataFrame([], PAIRS)).count() == 0


def rank_share(rows):
    """Share of (matched, unmatched) pairs in which the matched one has the higher probability."""
    yes = np.array([r["probability"] for r in rows if r["matched"]])
    no = np.array([r["probability"] for r in rows if not r["matched"]])
    return ((yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2)


def test_pairs_are_told_apart(spark, medium):
    rows = linkage.classify_pairs(spark, medium).collect()
    held = [r for r in rows if r["held_out"]]
    assert 0.1 <= len(held) / len(rows) <= 0.5
    assert all(0 <= r["probability"] <= 1 for r in rows)
    assert rank_share(held) >= 0.95
    assert len(rows) == linkage.count_records(spark, medium).first()[0]


def test_lines_are_parsed_once(spark, small, tmp_path):
    scored = linkage.classify_pairs(spark, small, out=f"{tmp_path}/out")
    assert scored.count() == spark.read.parquet(f"{tmp_path}/out/records").count() > 0
    assert all("/out/records/" in file for file in scored.inputFiles())


def test_repeated_records_stay_on_one_side_and_classifier_reloads(spark, tmp_path):
    draw = random.Random(3)
    rows = []
    for k in range(300):
        hit = k % 4 == 0
        scores = [None if draw.random() < 0.3 else float(draw.random() < (0.9 if hit else 0.2)) for _ in range(9)]
        rows += [(k, k + 1, scores, hit)] * draw.choice([1, 1, 5])
    pairs = spark.createDataFrame(rows, PAIRS)
    held = matching.hold_out(pairs)
    sides = pairs.groupBy("id1").agg(F.countDistinct(held).alias("n"))
    assert sides.where("n > 1").count() == 0
    model = matching.train_pair_classifier(pairs.where(~held))
    model.save(spark, f"{tmp_path}/model")
    assert matching.PairClassifier.load(spark, f"{tmp_path}/model") == model
    scored = pairs.withColumn("probability", model.probability())
    assert scored.groupBy("scores").agg(F.countDistinct("probability").alias("n")).where("n > 1").count() == 0
    assert rank_share(scored.where(held).collect()) > 0.9


def test_one_label_or_no_rows_still_score(spark):
    one = spark.createDataFrame([(1, 2, [None] * 9, False)] * 3, PAIRS)
    model = matching.train_pair_classifier(one)
    assert 0 < one.select(model.probability().alias("p")).first()["p"] < 0.5
    assert matching.train_pair_classifier(one.limit(0)).intercept == 0


def test_matches_found_without_labels(spark, medium):
    rows = linkage.match_without_labels(spark, medium).collect()
    labelled = {(r["file"], r["line_no"]): r for r in linkage.ingest_linkage(spark, medium).collect()}
    assert len(rows) == len(labelled)
    w = np.array([r["probability"] for r in rows])
    scores = np.array([[np.nan if s is None else float(s >= 1) for s in labelled[r["file"], r["line_no"]]["scores"]]
                       for r in rows])
    truth = np.array([labelled[r["file"], r["line_no"]]["matched"] for r in rows], dtype=float)
    known = ~np.isnan(scores)
    agree = np.nan_to_num(scores)

    def rates(weight):
        return np.clip((weight @ agree + 1e-12) / (weight @ known + 2e-12), 1e-12, 1 - 1e-12)

    def refit(weight):
        return weight.mean(), rates(weight), rates(1 - weight)

    def classes(p, m, u):
        return [np.log(s) + agree @ np.log(x) + (known - agree) @ np.log1p(-x) for s, x in ((p, m), (1 - p, u))]

    a, b = classes(*refit(w))
    assert np.abs(1 / (1 + np.exp(b - a)) - w).max() < 0.001
    assert np.logaddexp(a, b).sum() >= 1.001 * np.logaddexp(*classes(*refit(truth))).sum()
    assert refit(w)[1].mean() > refit(w)[2].mean()
