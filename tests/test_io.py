"""Sinks round-trip: text, JSON exports, typed tables, prepared-table reuse."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from recline.operators import parsing
from recline.plans import linkage, music, quality
from recline.sources.lines import read_lines


def test_text_reader_numbers_lines_per_file(spark, tmp_path):
    folder = tmp_path / "txt"
    folder.mkdir()
    (folder / "a.txt").write_text("1 2 3\n4 5 6\n7 8 9\n")
    (folder / "b.txt").write_text("x\n")
    got = sorted((r["file"], r["line_no"], r["line"]) for r in read_lines(spark, str(folder)).collect())
    assert got == [("a.txt", 1, "1 2 3"), ("a.txt", 2, "4 5 6"), ("a.txt", 3, "7 8 9"), ("b.txt", 1, "x")]


def test_plays_text_round_trip(spark, small, tmp_path):
    out = str(tmp_path / "plays")
    written = music.write_plays_text(spark, small, out=out)
    prepared = music.prepare_plays(spark, small)
    back = parsing.parse_plays(read_lines(spark, f"{out}/text"), "strict")
    cols = ["user_id", "artist_id", "plays"]
    assert written.count() == prepared.count()
    assert sorted(back.select(cols).collect()) == sorted(prepared.select(cols).collect())


def test_linkage_json_keeps_nulls(spark, small, tmp_path):
    out = str(tmp_path / "json")
    exported = linkage.export_linkage_json(spark, small, out=out)
    doc = json.loads(exported.first()["json"])
    assert set(doc) == {"id1", "id2", "scores", "matched"} and len(doc["scores"]) == 9
    assert any(v is None for r in exported.limit(50).collect() for v in json.loads(r["json"])["scores"])
    back = spark.read.schema("id1 int, id2 int, scores array<double>, matched boolean").json(f"{out}/json")
    assert back.count() == exported.count()


def test_artists_json_round_trip(spark, small, tmp_path):
    out = str(tmp_path / "artists")
    exported = music.export_artists_json(spark, small, out=out)
    back = spark.read.schema("id int, name string").json(f"{out}/json")
    names = music.artist_first_names(spark, small)
    assert sorted(back.collect()) == sorted(names.select(F.col("artist_id").alias("id"), "name").collect())
    assert exported.count() == names.count()


def test_prepared_table_is_reused_and_refreshable(spark, small, tmp_path):
    path = str(tmp_path / "prepared")
    table = music.prepared_table(spark, small, path)
    first = music.prepare_plays(spark, small, path=path)
    built = table.current()
    assert built is not None
    again = music.prepare_plays(spark, small, path=path)
    assert table.current() == built and again.count() == first.count()
    music.prepare_plays(spark, small, refresh=True, path=path)
    assert table.current() != built


def test_ingest_writes_records_and_quarantine(spark, medium, tmp_path):
    out = str(tmp_path / "ingest")
    records = linkage.ingest_linkage(spark, medium, out=out)
    quarantine = linkage.read_quarantine(spark, out)
    lines = linkage.count_lines(spark, medium).first()["lines"]
    headers = linkage.count_lines(spark, medium).first()["lines"] - \
        linkage.drop_header_lines(spark, medium).count()
    assert records.count() + quarantine.count() + headers == lines
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_quarantine_agrees_with_line_report(spark, medium):
    report = quality.input_line_report(spark, medium)
    malformed = {r["source"]: r["m"] for r in report.groupBy("source").agg(F.sum("malformed").alias("m")).collect()}
    quarantined = {r["source"]: r["count"] for r in quality.input_quarantine(spark, medium).groupBy("source").count().collect()}
    assert {k: v for k, v in malformed.items() if v} == quarantined
    totals = report.agg(F.sum("lines"), F.sum(F.col("kept") + F.col("skipped") + F.col("malformed"))).first()
    assert totals[0] == totals[1]


def test_plays_json_shape(spark, small, tmp_path):
    out = str(tmp_path / "pj")
    exported = music.export_plays_json(spark, small, out=out)
    doc = json.loads(exported.first()["json"])
    assert set(doc) == {"user", "product", "rating"}
    assert spark.read.json(f"{out}/json").count() == music.prepare_plays(spark, small).count()


def test_text_reader_numbers_lines_across_splits(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    texts = {"a.txt": [f"{i} {i % 7} {i % 5 + 1}" for i in range(3000)],
             "b.txt": [f"line {i}" for i in range(1200)], "c.txt": ["only"]}
    for name, rows in texts.items():
        (folder / name).write_text("\n".join(rows) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_lines(spark, str(folder))
        assert df.rdd.getNumPartitions() > 5
        got = {(r["file"], r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {(name, i + 1): text for name, rows in texts.items() for i, text in enumerate(rows)}
    assert got == want


def test_write_plays_and_export_json(spark, small, tmp_path):
    from recline.sources.tables import export_json, write_plays
    plays = music.prepare_plays(spark, small)
    write_plays(plays, str(tmp_path / "p.parquet"))
    write_plays(plays, str(tmp_path / "p.txt"), format="text")
    back = parsing.parse_plays(read_lines(spark, str(tmp_path / "p.txt")), "strict")
    cols = ["user_id", "artist_id", "plays"]
    assert sorted(back.select(cols).collect()) == sorted(plays.select(cols).collect())
    assert spark.read.parquet(str(tmp_path / "p.parquet")).count() == plays.count()
    recs = linkage.first_record(spark, small).withColumn("scores", F.array(F.lit(None).cast("double")))
    export_json(recs, str(tmp_path / "j"))
    text = "".join(p.read_text() for p in (tmp_path / "j").glob("part-*"))
    assert '"scores":[null]' in text


def test_text_folder_becomes_a_line_table(spark, tmp_path):
    from recline.sources.lines import write_line_table
    folder = tmp_path / "artist_data"
    folder.mkdir()
    (folder / "artists-0.txt").write_text("7\tFirst\n8\tEight\n")
    (folder / "artists-1.txt").write_text("7\tSecond\n")
    table = write_line_table(spark, str(folder), str(tmp_path / "artist_lines.parquet"))
    assert table.columns == ["file", "modified_at", "line_no", "line"]
    names = music.catalog.first_names(parsing.parse_artists(table))
    assert {r["artist_id"]: r["name"] for r in names.collect()} == {7: "First", 8: "Eight"}


def test_unordered_preview_returns_n_rows(spark, small):
    from recline.operators import sampling
    from recline.plans.inputs import Inputs
    lines = Inputs(spark, small).linkage_lines()
    assert sampling.take_rows(lines, 7, ordered=False).count() == 7
    assert sampling.take_rows(lines, 500, ordered=False).count() == 100


def test_refresh_appends_only_new_play_files(spark, tmp_path):
    import datetime as dt
    from helpers import lines_df
    folder = tmp_path / "tables"
    day = dt.datetime(2005, 5, 1, tzinfo=dt.timezone.utc)
    first = lines_df(spark, [("plays-0.txt", "1 5 3"), ("plays-0.txt", "2 6 1"),
                             ("plays-1.txt", "1 7 2"), ("plays-1.txt", "1 2 3.5")], stamp=day)
    first.write.parquet(str(folder / "play_lines.parquet"))
    lines_df(spark, ["5\t50", "7\t70"], file="aliases.txt").write.parquet(str(folder / "alias_lines.parquet"))
    path = str(tmp_path / "prepared")
    base = music.prepare_plays(spark, str(folder), path=path)
    assert sorted((r["user_id"], r["artist_id"]) for r in base.collect()) == [(1, 50), (1, 70), (2, 6)]
    same = music.refresh_prepared_plays(spark, str(folder), path=path)
    assert same.count() == 3 and len(music.prepared_table(spark, str(folder), path).current_parts()) == 1
    late = lines_df(spark, [("plays-2-late.txt", "3 5 4"), ("plays-2-late.txt", "3 8 1")],
                    stamp=day + dt.timedelta(days=14))
    late.write.mode("append").parquet(str(folder / "play_lines.parquet"))
    grown = music.refresh_prepared_plays(spark, str(folder), path=path)
    assert sorted((r["user_id"], r["artist_id"]) for r in grown.collect()) == [
        (1, 50), (1, 70), (2, 6), (3, 8), (3, 50)]
    assert len(music.prepared_table(spark, str(folder), path).current_parts()) == 2
    assert music.prepare_plays(spark, str(folder), path=path).count() == 5
