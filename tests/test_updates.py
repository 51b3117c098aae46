"""Prepared plays follow their inputs; saves can be repeated; text files keep their names."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import lines_df
from recline.operators import models
from recline.plans import music
from recline.sources.lines import read_line_sources, read_lines

DAY = dt.datetime(2005, 5, 1, tzinfo=dt.timezone.utc)


def rows(table):
    return sorted(tuple(r) for r in table.collect())


def test_new_alias_reaches_plays_prepared_earlier(spark, tmp_path):
    folder, path = str(tmp_path / "in"), str(tmp_path / "prepared")
    lines_df(spark, [("plays-0.txt", "1 10 3")], stamp=DAY).write.parquet(f"{folder}/play_lines.parquet")
    lines_df(spark, ["5\t50"], file="aliases-0.txt").write.parquet(f"{folder}/alias_lines.parquet")
    assert rows(music.prepare_plays(spark, folder, path=path).select("artist_id")) == [(10,)]
    lines_df(spark, [("plays-1.txt", "2 10 1")], stamp=DAY).write.mode("append").parquet(f"{folder}/play_lines.parquet")
    lines_df(spark, ["10\t11"], file="aliases-1.txt").write.mode("append").parquet(f"{folder}/alias_lines.parquet")
    refreshed = music.refresh_prepared_plays(spark, folder, path=path)
    assert rows(refreshed.select("user_id", "artist_id")) == [(1, 11), (2, 11)]
    assert rows(refreshed) == rows(music.prepare_plays(spark, folder, refresh=True, path=str(tmp_path / "full")))


def test_any_music_job_appends_new_files_and_rebuilds_for_changed_ones(spark, tmp_path):
    folder, path = str(tmp_path / "in"), str(tmp_path / "prepared")
    lines_df(spark, [("a.txt", "1 10 3")], stamp=DAY).write.parquet(f"{folder}/play_lines.parquet")
    lines_df(spark, ["5\t50"]).write.parquet(f"{folder}/alias_lines.parquet")
    first = music.prepared_table(spark, folder, path)
    music.prepare_plays(spark, folder, path=path)
    lines_df(spark, [("b.txt", "2 5 1")], stamp=DAY).write.mode("append").parquet(f"{folder}/play_lines.parquet")
    assert rows(music.prepare_plays(spark, folder, path=path).select("artist_id")) == [(10,), (50,)]
    assert len(first.current_parts()) == 2
    later = DAY + dt.timedelta(days=1)
    lines_df(spark, [("b.txt", "2 6 1")], stamp=later).write.mode("append").parquet(f"{folder}/play_lines.parquet")
    assert rows(music.prepare_plays(spark, folder, path=path).select("artist_id")) == [(6,), (10,), (50,)]
    assert len(first.current_parts()) == 1


def test_interrupted_save_can_be_repeated(spark, tmp_path):
    vectors = spark.createDataFrame([(1, [1.0, 2.0])], "id int, features array<float>")
    model, root = models.FactorModel("m", vectors, vectors), str(tmp_path)
    vectors.write.parquet(f"{root}/models/m/factors-broken/user")  # what a killed save leaves behind
    with pytest.raises(models.ModelNotFoundError):
        models.load_model(spark, root, "m")
    models.save_model(model, root)
    assert rows(models.load_model(spark, root, "m").users) == [(1, [1.0, 2.0])]
    with pytest.raises(FileExistsError):
        models.save_model(model, root)


def test_copies_are_found_by_name_and_refuse_a_second_save(spark, small):
    saved = music.save_model(spark, small, "trial_rank5", "kept_copy")
    assert {r["side"]: r["rows"] for r in music.load_model(spark, small, "kept_copy").collect()} \
        == {r["side"]: r["count"] for r in saved.groupBy("side").count().collect()}
    with pytest.raises(FileExistsError):
        music.save_model(spark, small, "trial_rank5", "kept_copy")


def test_double_precision_vectors_keep_their_digits(spark, tmp_path):
    exact = 0.1234567890123
    for side in ("user", "product"):
        spark.createDataFrame([(1, [exact])], "id int, features array<double>").write.parquet(f"{tmp_path}/m/data/{side}")
    assert models.load_mllib_factors(spark, f"{tmp_path}/m").users.first()["features"] == [exact]


def test_text_files_keep_names_lines_and_numbers(spark, tmp_path):
    folder = tmp_path / "raw files+1"
    (folder / "deep").mkdir(parents=True)
    (folder / "block 1é.csv").write_bytes("a\r\n  b\t\rc\n\n\"d\"".encode())
    (folder / "deep" / "50%+x.txt").write_bytes("eins\n".encode())
    got = rows(read_lines(spark, str(folder)).select("file", "line_no", "line"))
    assert got == [("block 1é.csv", 1, "a"), ("block 1é.csv", 2, "  b\t"), ("block 1é.csv", 3, "c"),
                   ("block 1é.csv", 4, ""), ("block 1é.csv", 5, "\"d\""), ("deep/50%+x.txt", 1, "eins")]
    both = read_line_sources(spark, {"x": str(folder), "y": str(folder / "deep")})
    assert rows(both.groupBy("source").count()) == [("x", 6), ("y", 1)]


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_line_numbers_do_not_depend_on_file_splits(spark, tmp_path, ending):
    lines = [f"{k} " + "x" * (k % 50) for k in range(3000)]
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "big.txt").write_bytes(ending.join(lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        table = read_lines(spark, str(tmp_path / "t"))
        assert table.rdd.getNumPartitions() > 3
        got = rows(table.select("line_no", "line"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == list(enumerate(lines, start=1))
