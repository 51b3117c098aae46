"""Secret scans and URL judgements on small made-up rows."""

from __future__ import annotations

import random
import re
import time
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from recline.llm.secret_scan import scan_secrets
from recline.llm.toxicity import TABLES, _calibrate, labelled_sample, train_toxicity
from recline.llm.url_reputation import _levels, host_reputation, judge_urls

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def by_hand(text: str) -> list[tuple[str, int, int]]:
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_secret_spans(spark):
    # All credentials here are random characters made up for the test.
    rng = random.Random(2)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    parts = ["Token = \"", "password:", "api_key=", "secret", "= ", "é中😀 ", "AKIA", "\n", "plain words here ", "'"]
    texts = [None, "", "password = secret: abcdefghijk", "token=short", "AKIAAKIA" + "Q" * 9]
    for _ in range(300):
        texts.append("".join(rng.choice(parts + [draw("0123456789abcdef", 33), draw(letters, 12), draw("ABC123", 16)])
                             for _ in range(rng.randrange(12))))
    hidden = draw(letters, 40)
    texts += [f"see {hidden} there", "an_ordinary_identifier_name_here and internationalisation_settings"]
    samples = [(draw(letters, 24), True) for _ in range(400)]
    samples += [(w, False) for w in ("ordinary_identifier", "internationalisation", "settings_here", "name_of_the_place",
                                     "application_table", "document_iterator") for _ in range(80)]
    docs = spark.createDataFrame([(k, text, []) for k, text in enumerate(texts)], "doc_id long, text string, spans array<int>")
    rows = {r["doc_id"]: r for r in scan_secrets(docs, spark.createDataFrame(samples, "word string, random boolean")).collect()}
    for k, text in enumerate(texts):
        assert [(s["kind"], s["start"], s["end"]) for s in rows[k]["base"]] == by_hand(text or "")
        assert set(map(tuple, rows[k]["base"])) <= set(map(tuple, rows[k]["spans"]))
    assert [(s["kind"], s["start"], s["end"]) for s in rows[len(texts) - 2]["spans"]] == [("random", 4, 44)]
    assert rows[len(texts) - 1]["spans"] == []
    assert scan_secrets(docs.limit(0)).count() == 0


def test_url_rules_come_before_reputation(spark):
    urls = ["http://a.ORG/x", "https://example.org/es/1?x", "http://www.example.org/en/12#t", "http://org", "http://notorg/x",
            "ftp://b.com/fr/", "http://b.com/de/x", None, "no address", "http://bad.site.net/a", "http://bad.site.net:80/a"]
    pages = spark.createDataFrame([(k, url, "h") for k, url in enumerate(urls)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([("bad.site.net", 1)] * 60 + [(f"h{k}.com", 0) for k in range(80)] + [(None, 1)],
                                     "host string, bad int")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in
           judge_urls(pages, outcomes, rules).collect()}
    assert got[0] == ("a.org", "/x", "org/", "allow")
    assert got[1] == ("example.org", "/es/1", "example.org/es/", "block")
    assert got[2] == ("www.example.org", "/en/12", "example.org/en/1", "block")
    assert got[3][:3] == ("org", "", None) and got[4][2] is None
    assert got[5][2:] == ("com/fr/", "allow") and got[6][2:] == ("com/de/", "block")
    assert got[7][:3] == got[8][:3] == ("", "", None)
    assert got[9] == ("bad.site.net", "/a", None, "block") and len(got) == len(urls)
    assert judge_urls(pages, outcomes.limit(0), rules).count() == len(urls)


def test_reputation_is_shrunk_towards_the_domain(spark):
    rows = [("a.x.com", 1)] * 1 + [("b.x.com", 0)] * 40 + [("c.y.com", 1)] * 30 + [("d.y.com", 1)] * 1
    got = {r["host"]: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert got["a.x.com"]["rate"] < got["d.y.com"]["rate"] - 0.2  # one bad page each, but their domains differ
    assert all(0 <= r["lower"] <= r["rate"] <= r["upper"] <= 1 for r in got.values())


def test_each_level_is_a_registered_domain(spark):
    hosts = ["a.b.co.uk", "co.uk", "www.shop.com:80", "shop.de", "10.0.0.1:8080", "localhost", "", "x.com.de.org"]
    table = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert [tuple(r) for r in table.select(*_levels(F.col("host"))).collect()] == [
        ("co.uk", "b.co.uk"), ("co.uk", "co.uk"), ("com", "shop.com"), ("de", "shop.de"), ("10.0.0.1", "10.0.0.1"),
        ("localhost", "localhost"), ("", ""), ("org", "de.org")]


def test_reputation_matches_the_formula_by_hand(spark):
    draw = random.Random(8)
    rows = [(f"{h}.{d}.{s}", int(draw.random() < (0.7 if d == "x" else 0.1)))
            for h in "abc" for d in "xyz" for s in ("com", "co.uk") for _ in range(draw.randrange(1, 30))]
    host = {}
    for name, bad in rows:
        n, b = host.get(name, (0, 0))
        host[name] = (n + 1, b + bad)

    def shrink(level, prior):
        """Posterior means of ``{key: (n, bad)}`` given each key's prior, and the weight of the prior."""
        spread = sum(n * (b / n - prior[k]) ** 2 for k, (n, b) in level.items())
        chance = sum(prior[k] * (1 - prior[k]) for k in level)
        total = sum(n * prior[k] * (1 - prior[k]) for k, (n, _) in level.items())
        weight = 1 / min(0.5, max(0.001, (spread - chance) / (total - chance))) - 1
        return {k: (b + weight * prior[k]) / (n + weight) for k, (n, b) in level.items()}

    def summed(key):
        out = {}
        for name, (n, b) in host.items():
            have = out.get(key(name), (0, 0))
            out[key(name)] = (have[0] + n, have[1] + b)
        return out

    suffix, domain = (lambda name: name.split(".", 2)[2]), (lambda name: name.split(".", 1)[1])
    start = (sum(b for _, b in rows) + 1) / (len(rows) + 2)
    by_suffix = shrink(summed(suffix), dict.fromkeys(map(suffix, host), start))
    by_domain = shrink(summed(domain), {domain(name): by_suffix[suffix(name)] for name in host})
    expected = shrink(host, {name: by_domain[domain(name)] for name in host})
    got = {r["host"]: r["rate"] for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_long_words_take_time_in_proportion(spark):
    samples = spark.createDataFrame([("aZ9" * 8, True), ("ordinary_word_here", False)], "word string, random boolean")
    seconds = []
    for size in (20_000, 1_000_000):
        docs = spark.createDataFrame([(1, "aZ9" * (size // 3))], "doc_id long, text string")
        start = time.monotonic()
        spans = scan_secrets(docs, samples).first()["spans"]
        seconds.append(time.monotonic() - start)
        assert [(s["start"], s["end"]) for s in spans] == [(0, size // 3 * 3)]
    assert seconds[1] < 30


def test_labelled_documents_may_have_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([(k, "good words" if k % 2 else "vile words", "en", 9, "x") for k in range(40)],
                                 "doc_id long, text string, lang string, toxic int, words string")
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(40)], "doc_id long, toxic int")
    sample = labelled_sample(docs, labels)
    assert dict(zip(sample["doc_id"], sample["toxic"])) == {k: 1 - k % 2 for k in range(40)}


def test_calibration_memory_does_not_grow_with_the_texts(spark):
    docs = spark.createDataFrame([(k, "en", "good word" if k % 2 else "bad word") for k in range(80)],
                                 "doc_id long, lang string, text string")
    labels = docs.selectExpr("doc_id", "cast(1 - doc_id % 2 as int) as toxic")
    sample = labelled_sample(docs, labels)
    assert {len(words) for words in sample["words"]} == {2 * TABLES * 2}  # two bytes for each word and table
    model = train_toxicity(sample)
    words = [np.random.default_rng(k).integers(0, 1 << 16, (TABLES, 1000), np.uint16) for k in range(1000)]
    toxic, langs = np.arange(1000) % 2 > 0, pd.Series(["en"] * 1000).to_numpy(dtype=object)
    tracemalloc.start()
    _calibrate(model, words, toxic, langs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6
