"""Similar artists, ranking quality, tuning and alias suggestions against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from helpers import lines_df
from recline.operators import catalog, models
from recline.plans import music

FACTORS = "id int, features array<float>"


def factors(spark, vectors):
    return spark.createDataFrame([(int(k), [float(x) for x in v]) for k, v in vectors.items()], FACTORS)


def neighbours(vectors, n):
    """The n nearest ids of each id by cosine, ties to the lower id."""
    ids = np.array(sorted(vectors))
    units = np.array([vectors[k] for k in ids], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    cosine = (units @ units.T).round(12)
    np.fill_diagonal(cosine, -2)
    order = np.lexsort((np.broadcast_to(ids, cosine.shape), -cosine))[:, :n]
    return {int(k): [(int(ids[j]), cosine[i, j]) for j in order[i] if j != i] for i, k in enumerate(ids)}


def auc_by_hand(users, artists, history, later):
    values, hits = [], 0
    for u, x in users.items():
        candidates = [a for a in artists if (u, a) not in history]
        score = {a: float(np.dot(np.float64(x), np.float64(artists[a]))) for a in candidates}
        good = [score[a] for a in candidates if (u, a) in later]
        bad = [score[a] for a in candidates if (u, a) not in later]
        if good and bad:
            values.append(np.mean([(g > b) + (abs(g - b) < 1e-9) / 2 for g in good for b in bad]))
            hits += len(good)
    return len(values), hits, np.mean(values) if values else None


def write_plays(spark, folder, late):
    day = dt.datetime(2005, 5, 1, tzinfo=dt.timezone.utc)
    early = [("a.txt", f"{u} {a} {1 + u * a % 7}") for u in range(1, 16) for a in range(1, 25) if (u + a) % 3 == 0]
    lines_df(spark, early, stamp=day).write.parquet(f"{folder}/play_lines.parquet")
    lines_df(spark, [("b.txt", line) for line in late], stamp=day + dt.timedelta(days=20)) \
        .write.mode("append").parquet(f"{folder}/play_lines.parquet")
    lines_df(spark, ["900\t901"]).write.parquet(f"{folder}/alias_lines.parquet")
    for name in ("user_factors", "artist_factors"):
        spark.createDataFrame([], "model string, id bigint, features array<float>").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_tuning_trains_on_earlier_plays_only_and_saves_the_best(spark, tmp_path):
    one = write_plays(spark, tmp_path / "one", ["1 1 5", "2 2 5", "3 4 1", "4 3 1"])
    other = write_plays(spark, tmp_path / "other", ["9 1 70000", "1 24 3"])
    earlier = [sorted(map(tuple, music.split_by_time(spark, f, "2005-05-15")[0].collect())) for f in (one, other)]
    assert earlier[0] == earlier[1] and len(earlier[0]) == 120
    settings = [(2, 0.01, 1.0), (3, 1.0, 40.0)]
    rows = music.tune_model(spark, one, "chosen", settings=settings, iterations=2).collect()
    assert [tuple(r)[:3] for r in rows] == settings and {r["users"] for r in rows} == {4}
    assert [r["best"] for r in rows].count(True) == 1
    best = max(rows, key=lambda r: r["auc"])
    assert best["best"] and all(0 <= r["auc"] <= 1 for r in rows)
    sides = {r["side"]: (r["rows"], r["rank"]) for r in music.load_model(spark, one, "chosen").collect()}
    assert sides == {"user": (15, best["rank"]), "artist": (24, best["rank"])}
    with pytest.raises(FileExistsError):
        music.tune_model(spark, one, "chosen", settings=settings)


def test_trained_model_is_checked_by_its_name(spark, small):
    rows = music.train_and_spot_check(spark, small, "checked", rank=3, iterations=2).collect()
    vectors = {(r["side"], r["id"]): r["features"] for r in models.load_model(
        spark, music.model_store(spark, small), "checked").factor_rows().collect()}
    picked = {}
    for r in rows:
        picked.setdefault((r["user_id"], r["kind"]), {})[r["rank"]] = r
    assert {u for u, _ in picked} == {k for side, k in vectors if side == "user"}
    for (user, kind), own in picked.items():
        if kind == "preferred":
            assert all(r["score"] is None for r in own.values())
            continue
        assert sorted(own) == [1, 2, 3, 4, 5]
        scores = [own[k]["score"] for k in range(1, 6)]
        assert scores == sorted(scores, reverse=True)
        exact = np.dot(np.float64(vectors["user", user]), np.float64(vectors["artist", own[1]["artist_id"]]))
        assert abs(scores[0] - exact) < 1e-9
        assert not {r["artist_id"] for r in own.values()} & {r["artist_id"] for r in picked[user, "preferred"].values()}


def test_alias_suggestions(spark):
    names = {1: "The Band", 2: "band", 3: "BAND", 4: "the", 5: "The  THE", 6: "École X", 7: "école x", 8: "Ecole X",
             9: "", 10: "", 11: "Band", 12: "Thé Band", 13: "theband"}
    totals = {1: 5.0, 2: 5.0, 3: 1.0, 7: 2.0, 11: 90.0}
    table = spark.createDataFrame(list(names.items()), "artist_id int, name string")
    aliases = spark.createDataFrame([(11, 1), (2, 2)], "artist_id int, canonical_id int")
    plays = spark.createDataFrame(list(totals.items()), "artist_id int, plays double")
    got = {tuple(r) for r in catalog.suggest_aliases(table, aliases, plays).collect()}
    assert got == {(2, "band", 1, "The Band", 5.0), (3, "BAND", 1, "The Band", 1.0), (5, "The  THE", 4, "the", 0.0),
                   (6, "École X", 7, "école x", 0.0)}
