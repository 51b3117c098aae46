"""Rankings: top played rows and the blocked top-n against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from helpers import plays_df
from recline.operators import ranking


def factor_df(spark, ids, vecs):
    return spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in zip(ids, vecs)],
                                 "id bigint, features array<float>")


def brute_top(users, arts, n, exclude=frozenset()):
    out = {}
    for uid, u in users.items():
        scored = sorted(((-float(np.dot(np.float64(u), np.float64(a))), aid) for aid, a in arts.items()
                         if (uid, aid) not in exclude))
        out[uid] = [aid for _, aid in scored[:n]]
    return out


def test_top_played_ties_and_repeats(spark):
    plays = plays_df(spark, [(1, 5, 3), (1, 4, 3), (1, 9, 7), (1, 5, 3), (2, 1, 1)])
    got = [(r["user_id"], r["rank"], r["artist_id"]) for r in
           ranking.top_played(plays, 3).orderBy("user_id", "rank").collect()]
    assert got == [(1, 1, 9), (1, 2, 4), (1, 3, 5), (2, 1, 1)]


def test_top_played_plan_limits_before_shuffle(spark):
    plays = plays_df(spark, [(1, a, a) for a in range(20)])
    plan = ranking.top_played(plays, 5)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("blocks", [(1024, 4096, 256), (3, 7, 256), (50, 40, 4)])
def test_blocked_top_n_equals_brute_force(spark, blocks):
    rng = np.random.default_rng(1)
    uids, aids = list(range(100, 137)), list(range(5000, 5090))
    uvec = rng.normal(size=(len(uids), 4)).astype(np.float32)
    avec = rng.normal(size=(len(aids), 4)).astype(np.float32)
    avec[3] = avec[4]  # a tie: the lower id must come first
    uvec[0, 2] = np.nan  # a user vector with NaN is absent
    avec[10, 0] = np.nan  # so is an artist vector with NaN
    users = {u: v for u, v in zip(uids, uvec) if not np.isnan(v).any()}
    arts = {a: v for a, v in zip(aids, avec) if not np.isnan(v).any()}
    got = ranking.top_scored(factor_df(spark, uids, uvec), factor_df(spark, aids, avec), 6,
                             user_block=blocks[0], artist_block=blocks[1], chunk_rows=blocks[2])
    rows = got.orderBy("user_id", "rank").collect()
    table = {}
    for r in rows:
        table.setdefault(r["user_id"], []).append(r["artist_id"])
    assert table == brute_top(users, arts, 6)
    r0 = rows[0]
    assert r0["score"] == pytest.approx(float(np.dot(np.float64(users[r0["user_id"]]),
                                                     np.float64(arts[r0["artist_id"]]))), rel=1e-12)


def test_blocked_top_n_with_exclusions(spark):
    rng = np.random.default_rng(2)
    uids, aids = list(range(20)), list(range(60))
    uvec = rng.normal(size=(20, 3)).astype(np.float32)
    avec = rng.normal(size=(60, 3)).astype(np.float32)
    heard = {(u, a) for u in uids for a in aids if (u * 7 + a) % 3 == 0}
    exclude = spark.createDataFrame(sorted(heard), "user_id int, artist_id int")
    got = ranking.top_scored(factor_df(spark, uids, uvec), factor_df(spark, aids, avec), 5,
                             exclude=exclude, user_block=8, artist_block=16, chunk_rows=3)
    table = {}
    for r in got.orderBy("user_id", "rank").collect():
        table.setdefault(r["user_id"], []).append(r["artist_id"])
    assert table == brute_top(dict(zip(uids, uvec)), dict(zip(aids, avec)), 5, heard)


def test_no_vectors_gives_no_rows(spark):
    empty = spark.createDataFrame([], "id bigint, features array<float>")
    one = factor_df(spark, [1], [[1.0, 2.0]])
    assert ranking.top_scored(empty, one, 3).count() == 0
    assert ranking.top_scored(one, empty, 3).count() == 0
