"""The shared work folder: stable keys, fresh run folders, lineage cuts."""

from __future__ import annotations

from recline import session


def test_stable_and_run_folders(spark):
    a = session.stable_dir(spark, "prepared_plays", "/data/tables")
    b = session.stable_dir(spark, "prepared_plays", "/data/tables")
    c = session.stable_dir(spark, "prepared_plays", "/data/other")
    assert a == b != c and a.startswith(session.stable_root(spark))
    assert session.run_dir(spark, "job") != session.run_dir(spark, "job")


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 as twice")
    cut = session.cut_lineage(df.filter("id % 3 = 0"))
    assert cut.count() == 34 and sorted(r["twice"] for r in cut.collect())[:3] == [0, 6, 12]


def test_existing_checkpoint_folder_is_kept(spark, tmp_path):
    before = session.shared_dir(spark)
    assert session.ensure_checkpoint_dir(spark, str(tmp_path / "other")).rstrip("/") == before
    assert session.shared_dir(spark) == before
