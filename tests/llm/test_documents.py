"""Near duplicates, line dedup, fingerprints, leaks and toxicity on small made-up texts."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from recline.llm.edit_fingerprints import fingerprint_texts, similar_documents
from recline.llm.jaccard_join import (
    bits_apart, cells_of, drop_near_duplicates, jaccard_components, parity_bits, size_bands, sketch_keys,
)
from recline.llm.line_dedup import drop_boilerplate_lines
from recline.llm.toxicity import labelled_sample, score_toxicity, train_toxicity
from recline.llm.words import hash_words, shingle_sets
from recline.operators.components import connected_components

SCHEMA = "doc_id long, text string, key string, line_key string"


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 6))) for _ in range(words)]


def docs_of(spark, texts):
    return spark.createDataFrame([(k, text, None, "x") for k, text in enumerate(texts)], SCHEMA)


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute_components(texts, size, percent):
    sets = [shingles(text, size) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if sets[a] and 100 * common >= percent * (len(sets[a] | sets[b])) and common:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def test_words_are_hashed_alike_wherever_they_stand():
    words, counts = hash_words(["Über den  wolken", None, "", "DEN x y wolken\n"])
    assert counts.tolist() == [3, 0, 0, 3]
    assert words[1] == words[3] and words[2] == words[5] and len(set(words.tolist())) == 4
    long = "z" * 5_000_000
    found, counts = hash_words([long, "a " + long + " a"])
    assert counts.tolist() == [1, 3] and found[0] == found[2] and found[1] == found[3]


def test_parity_distance_never_exceeds_the_symmetric_difference():
    rng = np.random.default_rng(1)
    for _ in range(50):
        pool = rng.integers(0, 1 << 63, 400).astype(np.uint64)
        a, b = np.unique(pool[:rng.integers(1, 400)]), np.unique(pool[rng.integers(0, 399):])
        assert bits_apart(parity_bits(a), parity_bits(b)) <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_components_match_brute_force(spark, size, percent):
    rng = random.Random(size)
    passage = prose(rng, 40)
    texts = [None, "", " \n", "One word", "one  WORD", "a b c d", "a b c d", "a b c e"]
    for _ in range(25):
        base = prose(rng, rng.choice([6, 12, 30, 90, 300]))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(5)):  # copies of copies, so that links form chains
            for _ in range(rng.randrange(1 + len(base) // 40)):
                base[rng.randrange(len(base))] = "edited"
            texts.append(" ".join(base).upper())
        texts.append(" ".join(passage + prose(rng, rng.randrange(5, 40))))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in jaccard_components(docs_of(spark, texts), size, percent).collect()}
    assert got == brute_components(texts, size, percent)


def test_near_duplicates_keep_one_of_each_group_and_all_columns(spark):
    text = " ".join(prose(random.Random(3), 60))
    docs = docs_of(spark, [text, text + " more", "else", None, None, text])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(90, 91), (5, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {90: 90, 91: 90}


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(k, "big", f"menu\nown {k}\n\nmenu ") for k in range(30)]
    rows += [(100 + k, "small", f"menu\ntext {k}") for k in range(3)]
    rows += [(200 + k, "copies", "same\npage") for k in range(20)] + [(300, None, "menu"), (301, "big", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as pages", "2 as site")
    got = {r["doc_id"]: (r["text"], r["cut"]) for r in drop_boilerplate_lines(docs, dropped_column="cut").collect()}
    assert got[4] == ("own 4\n", 2)
    assert got[101] == ("menu\ntext 1", 0)  # three pages say too little
    assert got[205] == ("same\npage", 0)  # copies of one page count once
    assert got[300] == ("menu", 0) and got[301] == (None, 0) and len(got) == len(rows)
    assert drop_boilerplate_lines(docs.limit(0)).count() == 0


def test_boilerplate_is_cut_at_every_share_that_it_may_have(spark):
    pages = {"on half": 200, "on a tenth": 40, "on a twentieth": 20, "on a fiftieth": 8, "by chance": 4}
    rows = [(k, "site", "\n".join([f"own {k}"] + [line for line, n in pages.items() if k * n % 400 < n]))
            for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    left = [line for r in drop_boilerplate_lines(docs).collect() for line in r["text"].split("\n")]
    assert sorted(left) == sorted([f"own {k}" for k in range(400)] + ["by chance"] * 4)


def test_fingerprints_follow_edits(spark):
    rng = random.Random(5)
    base = " ".join(prose(rng, 400))
    edited = base[:700] + "XY" + base[703:]
    other = " ".join(prose(rng, 400))
    prints = [bytes.fromhex(p) for p in fingerprint_texts([base, edited, other, base, None, ""])]
    same = [sum(x == y for x, y in zip(prints[0], p)) / len(prints[0]) for p in prints]
    assert same[0] == same[3] == 1 and same[1] > 0.75 and same[2] < 0.2 and prints[4] == prints[5]
    table = spark.createDataFrame([(k, p.hex()) for k, p in enumerate(prints)], "doc_id long, fingerprint string")
    groups = {r["doc_id"]: r["near_id"] for r in similar_documents(table, 0.7).collect()}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 4}


def test_similar_fingerprints_are_linked_beside_a_less_similar_family_and_in_chains(spark):
    rng = np.random.default_rng(3)

    def changed(own, places):
        return np.where(np.isin(np.arange(64), places), own + rng.integers(1, 255, 64), own).astype(np.uint8)

    base, chain = rng.integers(0, 256, (2, 64)).astype(np.uint8)
    prints = [changed(base, rng.choice(64, 18, replace=False)) for _ in range(600)]
    prints += [base, changed(base, [5, 40, 63])]
    middle = changed(chain, range(8))
    prints += [chain, middle, changed(middle, range(8, 16))]
    table = spark.createDataFrame([(k, p.tobytes().hex()) for k, p in enumerate(prints)], "doc_id long, fingerprint string")
    groups = {r["doc_id"]: r["near_id"] for r in similar_documents(table).collect()}
    assert [groups[k] for k in range(600, 605)] == [600, 600, 602, 602, 602]


def test_toxicity_learns_stems_and_survives_odd_rows(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for k in range(1500):  # made-up words; those beginning with "gronk" stand for insults
        toxic = k % 5 == 0
        words = prose(rng, 40) + ["gronk" + rng.choice(["o", "ish", "ed", "er"])] * toxic
        rng.shuffle(words)
        rows.append((k, " ".join(words), "en"))
        labels.append((k, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = spark.createDataFrame([x for x in labels if x[0] % 3], "doc_id long, toxic int")
    model = train_toxicity(labelled_sample(docs, known))
    scored = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    held = [(scored[k]["toxicity"] >= 0.3) == bool(toxic) for k, toxic in labels if k % 3 == 0]
    assert np.mean(held) > 0.97
    odd = spark.createDataFrame([(1, None, None), (1, "", "xx"), (None, "gronkish " * 9000, "en")], docs.schema)
    assert all(0 <= r["toxicity"] <= 1 for r in score_toxicity(odd, model).collect())
    nothing = train_toxicity(labelled_sample(docs.limit(0), known))
    assert not any(r["is_toxic"] is None for r in score_toxicity(docs.limit(3), nothing).collect())


def test_shingles_of_short_texts():
    assert [len(s) for s in shingle_sets([None, "", "a", "a b c", "a b c d e", "x x x x x x"], 4)] == [0, 0, 1, 1, 2, 1]


def test_sets_at_the_threshold_agree_in_more_cells_than_they_may_leave_out():
    random = np.random.default_rng(1)
    for percent in (50, 80, 85, 95):
        for _ in range(300):
            small = int(np.exp(random.uniform(0, 6)))
            large = int(small * random.uniform(1, 100 / percent))
            common = -(-percent * (small + large) // (100 + percent))
            if common > small:
                continue
            shingles = random.integers(0, 2**63, small + large - common, dtype=np.uint64)
            sides = []
            for own in (shingles[:small], shingles[small - common:]):
                bands = [band for band, _ in size_bands(len(own), percent)]
                sides.append(dict(zip(bands, sketch_keys(own, percent))))
            assert any(len(np.intersect1d(sides[0][band], sides[1][band])) > cells_of(band, percent)[1]
                       for band in sides[0].keys() & sides[1].keys())


def test_walks_of_long_texts_are_quick_and_the_same_alone_or_in_a_group():
    random_ = random.Random(6)
    texts = ["".join(random_.choice("abcdé 😀\n") for _ in range(random_.randrange(1, 900))) for _ in range(60)]
    together = fingerprint_texts(texts)
    assert together == [fingerprint_texts([t])[0] for t in texts]
    start = time.monotonic()
    fingerprint_texts(["x y" * 400_000])
    assert time.monotonic() - start < 15


def test_rows_sharing_an_id_keep_the_links_of_each_text(spark):
    words = [f"w{k}" for k in range(80)]
    one, other = " ".join(words[:40]), " ".join(words[40:])
    near = " ".join(words[40:79])
    docs = spark.createDataFrame([(1, one), (5, one), (5, other), (3, near)], "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in jaccard_components(docs, 4, 85).collect()}
    assert groups == {1: 1, 5: 1, 3: 1}


def test_lines_differing_in_white_space_at_their_ends_are_one_line(spark):
    ends = ["", "\r", "\t", " "]
    docs = spark.createDataFrame([(k, "s", f"page {k}\nmenu{ends[k % 4]}") for k in range(20)],
                                 "doc_id long, source string, text string")
    kept = drop_boilerplate_lines(docs, ratio=0.3)
    assert sorted(r["text"] for r in kept.collect()) == sorted(f"page {k}" for k in range(20))
