"""Parser rules for the four raw inputs, including strict and lenient modes."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from helpers import lines_df
from recline.operators import parsing


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("file", "line_no").collect()]


def test_linkage_record_and_missing_scores(spark):
    df = parsing.parse_linkage(lines_df(spark, ["1,2,0.5,?,1,?,1,0,1,1,0,TRUE"]))
    assert rows(df, "id1", "id2", "scores", "matched") == [
        (1, 2, [0.5, None, 1.0, None, 1.0, 0.0, 1.0, 1.0, 0.0], True)]


def test_linkage_nan_case_and_extra_fields(spark):
    df = parsing.parse_linkage(lines_df(spark, [
        "1,2,NaN,?,1,?,1,0,1,1,0,false",
        "3,4,1,1,1,1,1,1,1,1,1,true,extra",
        "5,6,1,1,1,1,1,1,1,1,1,False,,",
        "7,8,1e-1,.5,+1,-0,1,1,1,1,1,TRUE",
    ]))
    got = rows(df, "id1", "scores", "matched")
    assert got[0] == (1, [None, None, 1.0, None, 1.0, 0.0, 1.0, 1.0, 0.0], False)
    assert got[1][2] is True and got[2][2] is False
    assert got[3][1][:4] == [0.1, 0.5, 1.0, -0.0]


def test_linkage_headers_dropped_anywhere(spark):
    lines = lines_df(spark, ['"id_1","id_2",x', "1,2,1,1,1,1,1,1,1,1,1,TRUE", "id_1 again",
                             "3,4,1,1,1,1,1,1,1,1,1,TRUE"])
    assert parsing.drop_headers(lines).count() == 2
    assert parsing.parse_linkage(lines, "strict").count() == 2


# Made-up malformed records: blank, flag missing, empty score, padded id,
# flag '1', id beyond 32 bits, score text.
BAD_LINKAGE = ["", "1,2,1,1,1,1,1,1,1,1,1", "1,2,,1,1,1,1,1,1,1,1,TRUE",
               " 1,2,1,1,1,1,1,1,1,1,1,TRUE", "1,2,1,1,1,1,1,1,1,1,1,1",
               "2147483648,2,1,1,1,1,1,1,1,1,1,TRUE", "1,2,x,1,1,1,1,1,1,1,1,TRUE"]


def test_linkage_malformed_lines_are_quarantined(spark):
    lines = lines_df(spark, BAD_LINKAGE + ["1,2,1,1,1,1,1,1,1,1,1,TRUE"])
    classified = parsing.classify_linkage(lines)
    assert parsing.kept_rows(classified, parsing.LINKAGE_COLUMNS).count() == 1
    quarantined = parsing.quarantine_rows(classified).collect()
    assert len(quarantined) == len(BAD_LINKAGE)
    assert all(r["reason"] for r in quarantined)


@pytest.mark.parametrize("bad", BAD_LINKAGE)
def test_linkage_strict_fails_even_when_only_counting(spark, bad):
    lines = lines_df(spark, ["1,2,1,1,1,1,1,1,1,1,1,TRUE", bad])
    with pytest.raises(PySparkException):
        parsing.parse_linkage(lines, "strict").count()


def test_artists_rules(spark):
    lines = lines_df(spark, ["7\t Blue Heron \t", "8\tLeft\tRight", "9\t", "10", "x1\tName",
                             "\tName", "2147483648\tName", "11\t\u0001Ctrl\u001f", "12\tСнежан\t"])
    got = rows(parsing.parse_artists(lines), "artist_id", "name")
    assert got == [(7, "Blue Heron"), (8, "Left\tRight"), (9, ""), (11, "Ctrl"), (12, "Снежан")]


def test_aliases_rules(spark):
    lines = lines_df(spark, ["\t5", "", "\t", "3\t2", "4\t1\tnote", "6\t6"])
    assert rows(parsing.parse_aliases(lines, "strict"), "artist_id", "canonical_id") == [
        (3, 2), (4, 1), (6, 6)]


@pytest.mark.parametrize("bad", ["5\t", "5", "a\t5", "5\tb", "5\t9999999999"])
def test_aliases_malformed(spark, bad):
    lines = lines_df(spark, ["1\t2", bad])
    assert parsing.parse_aliases(lines).count() == 1
    with pytest.raises(PySparkException):
        parsing.parse_aliases(lines, "strict").collect()


def test_plays_rules(spark):
    lines = lines_df(spark, ["1 2 3", "1 2 3   ", "+4 5 6"])
    assert rows(parsing.parse_plays(lines, "strict"), "user_id", "artist_id", "plays") == [
        (1, 2, 3.0), (1, 2, 3.0), (4, 5, 6.0)]


@pytest.mark.parametrize("bad", ["1 2", "1 2 3 4", "1 2 3.5", "1  2 3", " 1 2 3", "1 2 4294967296", ""])
def test_plays_malformed(spark, bad):
    lines = lines_df(spark, ["1 2 3", bad])
    classified = parsing.classify_plays(lines)
    assert parsing.kept_rows(classified, parsing.PLAY_COLUMNS).count() == 1
    assert parsing.quarantine_rows(classified).count() == 1
    with pytest.raises(PySparkException):
        parsing.parse_plays(lines, "strict").count()


def test_unknown_mode_rejected(spark):
    with pytest.raises(ValueError):
        parsing.parse_plays(lines_df(spark, ["1 2 3"]), "loose")


def test_mark_missing(spark):
    df = spark.createDataFrame([("a", "?"), ("b", "0.25"), ("c", "NaN")], "k string, v string")
    got = {r["k"]: r["v"] for r in parsing.mark_missing(df, ["v"]).collect()}
    assert got == {"a": None, "b": 0.25, "c": None}
    for bad in ["", " 1", "x"]:
        with pytest.raises(PySparkException):
            parsing.mark_missing(spark.createDataFrame([(bad,)], "v string"), ["v"]).collect()
