"""What jobs leave behind outlives the application, and jobs cope with empty inputs."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from helpers import lines_df
from recline.operators import parsing
from recline.plans import linkage, music
from recline.plans.inputs import FACTOR_SCHEMA
from recline.sources.lines import LINE_SCHEMA

# Trains in one application; the next one must find the plays and the model by name.
JOB = """
import sys
from recline.plans import music
from recline.session import build_session
shared, folder, step = sys.argv[1:]
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": shared})
if step == "train":
    music.train_and_save_model(spark, folder, name="kept", rank=2, iterations=1).count()
else:
    parts = music.prepared_table(spark, folder).current_parts()
    assert parts, "the prepared plays were not found again"
    assert music.recommend_top_n(spark, folder, model="kept", n=2).count() > 0
    try:
        music.train_and_save_model(spark, folder, name="kept")
    except FileExistsError:
        print("refused")
"""


def write_folder(spark, path, plays: list[str], users=(), artists=()) -> str:
    """A folder of input tables with the given play lines and factor rows, and no other lines."""
    for name in ("linkage_lines", "artist_lines", "alias_lines"):
        spark.createDataFrame([], LINE_SCHEMA).write.parquet(f"{path}/{name}.parquet")
    lines_df(spark, plays).write.parquet(f"{path}/play_lines.parquet") if plays else \
        spark.createDataFrame([], LINE_SCHEMA).write.parquet(f"{path}/play_lines.parquet")
    for name, rows in (("user_factors", users), ("artist_factors", artists)):
        spark.createDataFrame([("m", k, v) for k, v in rows], FACTOR_SCHEMA).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_models_and_plays_survive_a_restart(spark, tmp_path):
    folder = write_folder(spark, tmp_path / "in", [f"{u} {a} {u + a}" for u in range(1, 9) for a in range(1, 6)])
    env = os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(music.__file__)).rsplit("/", 1)[0]}
    said = [subprocess.run([sys.executable, "-c", JOB, str(tmp_path / "shared"), folder, step], check=True, text=True,
                           capture_output=True, timeout=300, env=env).stdout for step in ("train", "use")]
    assert "refused" in said[1]


@pytest.mark.parametrize("job", [linkage.ingest_linkage, music.ingest_plays, music.ingest_artists, music.ingest_aliases,
                                 music.prepare_plays, music.pick_user, music.top_played, linkage.repeated_records])
def test_empty_inputs_give_no_rows(spark, tmp_path, job):
    assert job(spark, write_folder(spark, tmp_path / "in", [])).count() == 0


def test_listed_users_without_plays_get_recommendations(spark, tmp_path):
    folder = write_folder(spark, tmp_path / "in", ["1 10 5"], users=[(1, [1.0, 0.0]), (2, [0.0, 1.0])],
                          artists=[(a, [1.0 / a, float(a)]) for a in (10, 11, 12)])
    for job in (music.recommend_new, music.recommend_unheard):
        users = {r["user_id"] for r in job(spark, folder, model="m", users=[1, 2]).collect()}
        assert users == {1, 2}


@pytest.mark.parametrize("extra", ["a\rb", "a\u0085b", "", "x,y"])
def test_fields_after_the_twelfth_are_ignored(spark, extra):
    line = "1,2,1,?,1,?,1,1,1,1,1,TRUE," + extra
    assert parsing.parse_linkage(lines_df(spark, [line]), parsing.STRICT).count() == 1
