"""Factor models: training properties, store round trip and checks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import plays_df
from recline.operators import models, ranking
from recline.plans import music


def planted_plays(spark):
    # Users 0-39 and artists 0-19: a user plays only artists of its own parity.
    rows = [(u, a, 1 + (7 * u + a) % 5) for u in range(40) for a in range(20)
            if u % 2 == a % 2 and (u // 2 + a // 2) % 5 != 0]
    return plays_df(spark, rows)


@pytest.fixture(scope="module")
def planted(spark):
    plays = planted_plays(spark)
    return plays, models.train_implicit(plays, rank=10, iterations=5, reg=0.01, alpha=1.0, seed=42,
                                        blocks=2)


def test_planted_groups_are_recovered(spark, planted):
    plays, model = planted
    assert plays.count() == 320
    played = {(r["user_id"], r["artist_id"]) for r in plays.collect()}
    top = ranking.top_scored(model.users, model.artists, 20).collect()
    # Every user's eight played artists (all of its own parity) come first.
    first8 = {(r["user_id"], r["artist_id"]) for r in top if r["rank"] <= 8}
    assert first8 == played
    # Artists of the user's own parity score higher on average than the others.
    same = [r["score"] for r in top if r["user_id"] % 2 == r["artist_id"] % 2]
    other = [r["score"] for r in top if r["user_id"] % 2 != r["artist_id"] % 2]
    assert sum(same) / len(same) > sum(other) / len(other) + 0.5


def test_artist_vectors_solve_their_normal_equations(spark, planted):
    plays, model = planted
    residuals = models.normal_equation_residuals(plays, model, 1.0, 0.01, side="artist")
    assert residuals.count() == 20
    assert residuals.agg(F.max("residual")).first()[0] < 1e-4


def test_store_round_trip_and_refusals(spark, planted, tmp_path):
    _, model = planted
    root = str(tmp_path / "store")
    models.save_model(model, root, "first")
    loaded = models.load_model(spark, root, "first")
    before = {r["id"]: r["features"] for r in model.users.collect()}
    after = {r["id"]: r["features"] for r in loaded.users.collect()}
    assert before == after
    with pytest.raises(FileExistsError):
        models.save_model(model, root, "first")
    for bad in ["a/b", "..", "", "c:d"]:
        with pytest.raises(ValueError):
            models.save_model(model, root, bad)
    with pytest.raises(models.ModelNotFoundError):
        models.load_model(spark, root, "missing")


def test_partial_save_is_not_a_model(spark, planted, tmp_path):
    _, model = planted
    root = str(tmp_path / "store")
    model.users.write.parquet(f"{root}/models/half/user")
    with pytest.raises(models.ModelNotFoundError):
        models.load_model(spark, root, "half")


def test_saved_tables_describe_and_incomplete_model(spark, medium):
    report = {r["side"]: r for r in music.load_model(spark, medium, "baseline").collect()}
    assert set(report) == {"user", "artist"} and report["user"]["rank"] == 10
    assert music.load_model(spark, medium, "half_saved").count() == 0
    assert music.load_model(spark, medium, "Baseline").count() == 0


def test_save_model_refuses_existing_name(spark, medium):
    with pytest.raises(FileExistsError):
        music.save_model(spark, medium, "baseline", "trial_rank5")
    with pytest.raises(models.ModelNotFoundError):
        music.save_model(spark, medium, "half_saved", "fresh_name")
    saved = music.save_model(spark, medium, "trial_rank5", "copy_of_trial")
    assert saved.filter(F.col("model") != "copy_of_trial").count() == 0
    assert saved.filter(F.col("side") == "artist").count() > 0


def test_coverage_counts(spark, medium):
    rows = {r["model"]: r for r in music.model_coverage(spark, medium).collect()}
    assert "half_saved" not in rows and {"baseline", "trial_rank5", "diverged"} <= set(rows)
    for r in rows.values():
        assert r["covered_users"] <= r["users"] and r["covered_rows"] <= r["rows"]


def test_blocked_scores_agree_with_als_model(spark, planted):
    from pyspark.ml.recommendation import ALS
    plays, _ = planted
    fitted = ALS(rank=4, maxIter=3, regParam=0.01, alpha=1.0, seed=3, implicitPrefs=True,
                 userCol="user_id", itemCol="artist_id", ratingCol="plays").fit(plays)
    theirs = {r["user_id"]: [x["rating"] for x in r["recommendations"]]
              for r in fitted.recommendForAllUsers(3).collect()}
    ours = {}
    for r in ranking.top_scored(fitted.userFactors, fitted.itemFactors, 3).orderBy("user_id", "rank").collect():
        ours.setdefault(r["user_id"], []).append(r["score"])
    assert ours.keys() == theirs.keys()
    # Identical artists tie exactly, so ids may differ; the score at every rank may not
    # (Spark's scores are single precision).
    for u in ours:
        assert ours[u] == pytest.approx(theirs[u], rel=1e-5, abs=1e-6)


def test_residuals_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    users = {u: rng.normal(size=3).astype(np.float32) for u in range(6)}
    arts = {a: rng.normal(size=3).astype(np.float32) for a in range(9)}
    arts[8] = np.array([np.nan, 1, 1], dtype=np.float32)  # a NaN vector is left out of Y
    rows = [(u, a, float(1 + (u * a) % 4)) for u in range(6) for a in range(9) if (u + a) % 3]
    rows += [(0, 1, 2.0), (0, 1, 2.0)]  # repeated pair
    plays = plays_df(spark, rows)
    model = models.FactorModel(
        "m", spark.createDataFrame([(k, [float(x) for x in v]) for k, v in users.items()], "id int, features array<float>"),
        spark.createDataFrame([(k, [float(x) for x in v]) for k, v in arts.items()], "id int, features array<float>"))
    got = {r["user_id"]: (r["rows"], r["residual"])
           for r in models.normal_equation_residuals(plays, model, alpha=0.5, reg=0.1).collect()}
    good = {a: np.float64(v) for a, v in arts.items() if not np.isnan(v).any()}
    yty = sum(np.outer(v, v) for v in good.values())
    for u, x in users.items():
        mine = [(a, r) for uu, a, r in rows if uu == u and a in good]
        a_mat = yty + sum(0.5 * r * np.outer(good[a], good[a]) for a, r in mine) + 0.1 * len(mine) * np.eye(3)
        b = sum((1 + 0.5 * r) * good[a] for a, r in mine)
        want = np.linalg.norm(a_mat @ np.float64(x) - b) / np.linalg.norm(b)
        assert got[u][0] == len(mine)
        assert got[u][1] == pytest.approx(want, rel=1e-9)


def test_models_saved_by_other_writers_load(spark, planted, tmp_path):
    from pyspark.mllib.recommendation import ALS as RddALS, Rating
    from pyspark.ml.recommendation import ALS
    plays, _ = planted
    ratings = plays.rdd.map(lambda r: Rating(r["user_id"], r["artist_id"], r["plays"]))
    rdd_model = RddALS.trainImplicit(ratings, rank=3, iterations=2, lambda_=0.01, alpha=1.0, seed=1)
    rdd_model.save(spark.sparkContext, str(tmp_path / "old"))
    old = models.load_mllib_factors(spark, str(tmp_path / "old"))
    assert old.users.count() == 40 and old.artists.count() == 20
    # Identical planted artists tie exactly, so compare the score at each rank
    # (the stored factors are doubles; the loader keeps them as floats).
    expected = [r.rating for r in rdd_model.recommendProducts(0, 3)]
    got = [r["score"] for r in ranking.top_scored(old.users.filter("id = 0"), old.artists, 3)
           .orderBy("rank").collect()]
    assert got == pytest.approx(expected, rel=1e-5, abs=1e-6)
    fitted = ALS(rank=3, maxIter=2, implicitPrefs=True, userCol="user_id", itemCol="artist_id",
                 ratingCol="plays", seed=1).fit(plays)
    fitted.save(str(tmp_path / "ml"))
    ml = models.load_als_model(str(tmp_path / "ml"))
    assert ml.users.count() == 40 and ml.artists.count() == 20
    with pytest.raises(models.ModelNotFoundError):
        models.load_mllib_factors(spark, str(tmp_path / "missing"))
