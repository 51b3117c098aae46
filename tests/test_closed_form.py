"""Vectors of new users and reasons of recommendations against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from helpers import plays_df
from recline.operators import closed_form, models
from recline.plans import music

NAN = float("nan")
ALPHA, REG = 2.0, 0.1


def factors(spark, vectors):
    return spark.createDataFrame([(k, [float(x) for x in v]) for k, v in vectors.items()], "id int, features array<float>")


@pytest.fixture(scope="module")
def world(spark):
    draw = np.random.default_rng(4)
    artists = {k: np.float32(draw.normal(size=4)) for k in range(100, 140)}
    users = {k: np.float32(draw.normal(size=4)) for k in range(6)}
    rows = [(int(u), int(a), int(c)) for u, a, c in zip(
        draw.integers(0, 12, 300), draw.integers(98, 142, 300), draw.integers(0, 9, 300))]  # repeats, zeros, unknown artists
    rows += [(20, 99, 5), (21, 101, 0)]  # nothing usable
    model = models.FactorModel("m", factors(spark, users | {7: [NAN] * 4, 50: [NAN] * 4}),
                               factors(spark, artists | {141: [NAN] * 4}))
    return model, rows, users, {k: np.float64(v) for k, v in artists.items()}


def equations(rows, artists, user):
    own = [(a, c) for u, a, c in rows if u == user and c > 0 and a in artists]
    y = np.array(list(artists.values()))
    left = y.T @ y + REG * len(own) * np.eye(4)
    right = np.zeros(4)
    for a, c in own:
        left += ALPHA * c * np.outer(artists[a], artists[a])
        right += (1 + ALPHA * c) * artists[a]
    return own, left, right


def test_new_users_get_their_best_vector(spark, world):
    model, rows, users, artists = world
    extended, new = closed_form.add_new_users(model, plays_df(spark, rows), ALPHA, REG)
    got = {r["id"]: r["features"] for r in new.collect()}
    assert sorted(got) == [6, 7, 8, 9, 10, 11]  # user 7 had a broken vector
    for user, vector in got.items():
        _, left, right = equations(rows, artists, user)
        assert np.allclose(vector, np.linalg.solve(left, right), rtol=1e-9)
    stored = extended.users.collect()
    assert sorted(r["id"] for r in stored) == [*range(12), 50]
    assert all(r["features"] == users[r["id"]].tolist() for r in stored if r["id"] in users)
    assert closed_form.solve_users(plays_df(spark, rows).limit(0), model).count() == 0
    assert closed_form.solve_users(plays_df(spark, rows), models.FactorModel("m", model.users, model.artists.limit(0))).count() == 0


def test_reasons_are_the_largest_shares_of_the_score(spark, world):
    model, rows, _, artists = world
    wanted = [(u, rank, a) for u in (0, 3, 8, 20) for rank, a in ((1, 110), (2, 120))]
    best = spark.createDataFrame(wanted, "user_id int, rank int, artist_id int")
    got = {}
    for r in closed_form.explain(best, plays_df(spark, rows), model, 3, ALPHA, REG).orderBy("reason_rank").collect():
        got.setdefault((r["user_id"], r["rank"], r["artist_id"]), []).append((r["reason_id"], r["contribution"]))
    for user, rank, artist in wanted:
        own, left, right = equations(rows, artists, user)
        shares = {}
        for a, c in own:
            shares[a] = shares.get(a, 0) + (1 + ALPHA * c) * artists[artist] @ np.linalg.solve(left, artists[a])
        if own:  # the shares add up to the score
            assert np.isclose(sum(shares.values()), artists[artist] @ np.linalg.solve(left, right))
        top = sorted(((a, s) for a, s in shares.items() if s > 0), key=lambda p: (-p[1], p[0]))[:3]
        found = got.get((user, rank, artist), [])
        assert [a for a, _ in found] == [a for a, _ in top]
        assert np.allclose([s for _, s in found], [s for _, s in top], rtol=1e-9)
    assert closed_form.explain(best.limit(0), plays_df(spark, rows), model).count() == 0


def test_jobs_on_a_folder(spark, small, tmp_path):
    root = str(tmp_path / "store")
    rows = music.recommend_to_new_users(spark, small, name="with-new", root=root).collect()
    known = {r["id"] for r in music.saved_model(spark, small, "baseline").users.collect() if not np.isnan(r["features"]).any()}
    heard = {(r["user_id"], r["artist_id"]) for r in music.prepare_plays(spark, small).collect()}
    assert rows and not {r["user_id"] for r in rows} & known
    assert not {(r["user_id"], r["artist_id"]) for r in rows} & heard
    assert {r["user_id"] for r in rows} <= {r["id"] for r in models.load_model(spark, root, "with-new").users.collect()}
    with pytest.raises(FileExistsError):
        music.recommend_to_new_users(spark, small, name="with-new", root=root)
    reasons = music.explain_recommendations(spark, small).collect()
    explained = {(r["user_id"], r["rank"], r["artist_id"]) for r in reasons}
    assert explained <= {(r["user_id"], r["rank"], r["artist_id"]) for r in music.recommend_unheard(spark, small).collect()}
    assert all((r["user_id"], r["reason_id"]) in heard and r["contribution"] > 0 for r in reasons)
