"""Aliases, names and the replacement of misspelt ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import lines_df, plays_df
from recline.operators import catalog, parsing


def aliases(spark, lines):
    return catalog.resolve_aliases(parsing.parse_aliases(lines_df(spark, lines)))


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_last_alias_line_wins_and_chains_are_one_hop(spark):
    got = as_map(aliases(spark, ["3\t2", "2\t1", "4\t1", "4\t2"]), "artist_id", "canonical_id")
    assert got == {3: 2, 2: 1, 4: 2}


def test_last_line_is_by_file_then_line(spark):
    lines = lines_df(spark, [("b.txt", "4\t9"), ("a.txt", "4\t1"), ("a.txt", "4\t2")])
    got = as_map(catalog.resolve_aliases(parsing.parse_aliases(lines)), "artist_id", "canonical_id")
    assert got == {4: 9}


def test_canonicalize_keeps_every_row_and_total(spark):
    plays = plays_df(spark, [(1, 3, 5), (1, 2, 1), (2, 7, 4), (2, 3, 2)])
    resolved = aliases(spark, ["3\t2", "2\t1"])
    out = catalog.canonicalize(plays, resolved)
    assert out.count() == 4
    assert out.agg(F.sum("plays")).first()[0] == 12.0
    assert sorted(r["artist_id"] for r in out.collect()) == [1, 2, 2, 7]
    assert catalog.canonicalize(plays, None).collect() == plays.collect()


def test_first_name_wins_and_lookup(spark):
    artists = parsing.parse_artists(lines_df(spark, ["7\tFirst", "7\tSecond", "8\t"]))
    assert as_map(catalog.first_names(artists), "artist_id", "name") == {7: "First", 8: ""}
    assert catalog.lookup_artist(artists, 7).first()["name"] == "First"
    assert catalog.lookup_artist(artists, 99).count() == 0


def test_names_attach_with_nulls(spark):
    plays = plays_df(spark, [(1, 7, 1), (1, 99, 1)])
    names = catalog.first_names(parsing.parse_artists(lines_df(spark, ["7\tA"])))
    got = {r["artist_id"]: r["name"] for r in catalog.with_artist_names(plays, names).collect()}
    assert got == {7: "A", 99: None}


def test_chain_report_and_resolution_with_cycles(spark):
    # 1->2->3->4 (chain), 5->5 (self), 6->7->6 (cycle), 8->6 (into a cycle), 9->10 (target unaliased)
    resolved = aliases(spark, ["1\t2", "2\t3", "3\t4", "5\t5", "6\t7", "7\t6", "8\t6", "9\t10"])
    report = {r["artist_id"]: (r["canonical_id"], r["next_id"])
              for r in catalog.alias_chain_report(resolved).collect()}
    assert report == {1: (2, 3), 2: (3, 4), 6: (7, 6), 7: (6, 7), 8: (6, 7)}
    chains = {r["artist_id"]: (r["final_id"], r["hops"], r["cyclic"])
              for r in catalog.resolve_alias_chains(resolved).collect()}
    assert chains[1] == (4, 3, False) and chains[2] == (4, 2, False) and chains[3] == (4, 1, False)
    assert chains[5] == (5, 0, False) and chains[9] == (10, 1, False)
    assert chains[6] == (None, None, True) and chains[7] == (None, None, True)
    assert chains[8] == (None, None, True)


def test_long_chain_resolves_in_few_rounds(spark):
    lines = [f"{i}\t{i + 1}" for i in range(1, 40)]
    chains = {r["artist_id"]: (r["final_id"], r["hops"])
              for r in catalog.resolve_alias_chains(aliases(spark, lines)).collect()}
    assert chains[1] == (40, 39) and chains[39] == (40, 1)
