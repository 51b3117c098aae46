"""Vector codes, spelling variants and quality rules against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from recline.llm import quality_rules, spelling
from recline.llm.vector_codes import Balls, choose_anchors, vector_codes


# ---------------------------------------------------------------- vector codes

def codes_by_hand(rows, parts, entries, rounds, scale):
    kept = sorted((r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()), key=lambda r: r[0])
    points = np.floor(np.array([r[1] for r in kept]) * scale).astype(np.int64).reshape(len(kept), parts, -1)
    codes, errors, books = [], 0, []
    for k in range(parts):
        part = points[:, k]
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            squares = ((part[:, None] - book) ** 2).sum(axis=-1)
            nearest = squares.argmin(axis=1)
            for e in set(nearest.tolist()) if turn < rounds else ():
                book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        books.append(book)
        errors = errors + squares.min(axis=1)
    shared = defaultdict(int)
    for (_, _, group), error in zip(kept, errors):
        shared[group] += int(error)
    digest = hashlib.sha256(",".join(map(str, np.array(books).reshape(-1))).encode()).hexdigest()
    return {r[0]: ("".join(f"{c[i]:02x}" for c in codes), int(errors[i]), shared[r[2]], digest)
            for i, r in enumerate(kept)}


SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def test_codes_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(9, 16))
    rows = [(k, [float(x) for x in np.float32(centres[k % 9] + draw.normal(size=16) * (k % 5) / 9)],
             None if k % 3 == 0 else k % 2, "x") for k in range(700)]
    rows += [(k, rows[3][1], 1, None) for k in range(900, 1000)]  # many equal vectors
    rows += [(1000, None, 1, ""), (1001, [], 1, ""), (1002, [None] * 16, 1, ""), (1003, [float("nan")] * 16, None, ""),
             (1004, [1.0] * 15 + [float("-inf")], 1, ""), (1005, [1.0] * 8, 1, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r[0]: tuple(r[1:]) for r in vector_codes(table, parts=4, entries=7, rounds=4, scale=256).collect()}
    assert got == codes_by_hand([r[:3] for r in rows if r[0] != 1005], 4, 7, 4, 256)


def test_codes_of_few_or_huge_vectors(spark):
    assert vector_codes(spark.createDataFrame([], SCHEMA)).count() == 0
    two = spark.createDataFrame([(1, [0.5] * 8, None, ""), (2, [3e38] * 8, None, ""), (2, [3e38] * 8, None, "")], SCHEMA)
    assert sorted(tuple(r[:4]) for r in vector_codes(two).collect()) == [
        (1, "00" * 8, 0, 0), (2, "01" * 8, 0, 0), (2, "01" * 8, 0, 0)]
    with pytest.raises(ValueError):
        vector_codes(spark.createDataFrame([(1, [1.0] * 9, 1, "")], SCHEMA)).count()


def test_trees_own_balls_and_keep_every_point():
    draw = np.random.default_rng(1)
    centres = draw.integers(-9000, 9000, (12, 4))
    points = centres[draw.integers(0, 12, 3000)] + draw.integers(-40, 40, (3000, 4))
    assert sorted(np.concatenate(choose_anchors(points, 50)).tolist()) == list(range(3000))
    tree = Balls.from_bytes(Balls.build(points).to_bytes())
    owned, _, rows, _ = tree.assign(centres)
    assert len(rows) < 300 and len(owned)  # nearly all points go to an entry with their whole ball
    nearest, errors = tree.encode(centres)
    squares = ((points[:, None] - centres) ** 2).sum(axis=-1)
    assert (nearest == squares.argmin(axis=1)).all() and (errors == squares.min(axis=1)).all()


# ---------------------------------------------------------------- spelling variants

def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def variants_by_hand(counts, ratio=10):
    form = {}
    links = {w: [v for v in counts if near(v, w)] for w in counts}
    for w, others in links.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best
    out = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, counts[w], len(links[w]), counts.get(form.get(w))))
    return out


@pytest.mark.parametrize("tasks", ["1", "7"])
def test_variants_match_brute_force(spark, tasks):
    draw = random.Random(4)
    counts = {"".join(draw.choice("aabéß") for _ in range(draw.randrange(1, 7))): draw.choice([1, 2, 20, 20, 300, 5000])
              for _ in range(500)}
    counts |= {"x" * 300: 5, "x" * 301: 70, "x" * 302: 900, "x" * 150 + "y" + "x" * 151: 5}
    table = spark.createDataFrame([(n, w, None) for w, n in counts.items()], "n int, word string, id int")
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {tuple(r) for r in spelling.spelling_variants(table).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == variants_by_hand(counts)


def test_words_of_texts(spark):
    texts = ["Größere GRößere größere", None, "", "straßen-straßen 123 straßen", "ÉCOLIER École écoliers écoliers"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("größere", 3), ("straßen", 3), ("écoliers", 2)}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


# ---------------------------------------------------------------- quality rules

def measured_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k + s for k in range(len(words) - 2) for s in range(3) if windows[tuple(words[k:k + 3])] > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            sum(x in lines[:k] for k, x in enumerate(lines)), len(inside), sum(any(c.isalpha() for c in w) for w in words))


TEXTS = [None, "", " \n\t\v\r\f ", "a b c", "a a a a", "a b c a b c", "é ü   x\x1cy", "one # <b>|$\n\none # <b>|$\none",
         "menu\nmenu \nmenu\n" * 3, "word " * 120, "12 34 56 7,8 " * 20, "😀 " * 60]


def test_measurements_match_brute_force(spark):
    draw = random.Random(8)
    texts = TEXTS + ["".join(draw.choice(["a", "b", "C", " ", " ", "\n", "%", "\t"]) for _ in range(draw.randrange(400)))
                     for _ in range(200)]
    docs = spark.createDataFrame([(k % 150, t, k) for k, t in enumerate(texts)], "doc_id int, text string, n_words int")
    rows = sorted(tuple(r)[:-1] for r in quality_rules.rule_ledger(docs).collect())
    assert rows == sorted((k % 150, *measured_by_hand(t)) for k, t in enumerate(texts))
    assert quality_rules.rule_ledger(docs.limit(0)).count() == 0


def test_policies_and_ablation_read_the_ledger_only(spark):
    rng = random.Random(2)
    prose = " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randrange(2, 9))) for _ in range(200))
    texts = {"clean": prose, "short": "too short", "repeated": "the same words again " * 40,
             "symbols": " ".join(w + "%" for w in prose.split()), "numbers": " ".join(str(k * 977) for k in range(100)),
             "both": "buy $$$ now " * 30}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    ledger = quality_rules.rule_ledger(docs).cache()
    kept = {policy: {r[0] for r in ledger.where(~quality_rules.fails(policy)).collect()} for policy in quality_rules.POLICIES}
    assert kept == {"basic": {"clean", "symbols", "numbers"}, "standard": {"clean"}}
    report = {(r["policy"], r["rule"]): tuple(r)[2:] for r in quality_rules.ablation(ledger).collect()}
    assert report["basic", "repeated_words"] == (2, 3, 2)
    assert report["standard", "repeated_words"] == (2, 5, 1)
    assert report["standard", "symbols"] == (2, 5, 1)
    assert len(quality_rules.ablation(ledger.limit(0)).collect()) == len(report)
