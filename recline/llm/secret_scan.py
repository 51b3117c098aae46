"""Find secrets in text by patterns and by how random a word looks.

Patterns catch assignments, access keys and long hex strings. Other secrets are
found by two character Markov models, one of random strings and one of ordinary
identifiers: a long word whose letters follow each other as in random strings
rather than in identifiers is reported too. Both models are trained from
labelled samples and become one table of log-likelihood ratios.

All spans are found inside the row with built-in functions; nothing is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind, pattern, the group that is measured, its least length
PATTERNS = [
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 16),
    ("hex", r"([0-9a-f]{32,})", 1, 32),
]
# Words that the models judge; shorter ones carry too little evidence.
WORD = r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{20,})"
SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SPAN = "struct<start:int,order:int,end:int,kind:string,value:string>"


def _spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """All leftmost, non-overlapping matches whose group is long enough, as an array of spans."""
    flags, bare = ("(?i)", pattern[4:]) if pattern.startswith("(?i)") else ("", pattern)
    found = F.regexp_extract_all(text, F.lit(f"{flags}{bare}"), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(f"{flags}{bare}"), F.lit(group))
    # What stands between one match and the next; \G keeps the search linear.
    gaps = F.regexp_extract_all(text, F.lit(f"(?s){flags}\\G(.*?)(?:{bare})"), F.lit(1))
    zipped = F.arrays_zip(gaps.alias("gap"), found.alias("found"), values.alias("value"))
    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + F.length(item["gap"])
        end = begin + F.length(item["found"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind).alias("kind"), item["value"].alias("value"))
        kept = F.when(F.length(item["value"]) >= least, F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), kept.otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    spans = F.aggregate(zipped, start, step, lambda state: state["spans"])
    return F.when(text.rlike(f"{flags}{bare}"), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def pattern_spans(text: Column) -> Column:
    """The spans of all pattern kinds, by start and then in the order of ``PATTERNS``."""
    kinds = [_spans(text, kind, k, pattern, group, least) for k, (kind, pattern, group, least) in enumerate(PATTERNS)]
    return F.array_sort(F.concat(*kinds))


def labelled_words(docs: DataFrame, text_column: str = "text", most: int = 20_000) -> DataFrame:
    """Training samples ``word, random`` from a bounded part of the documents.

    What the patterns find is random; other words of eight characters or more
    from the same documents are ordinary. About ``most`` documents are used,
    chosen by a hash of their text, so every row is equally likely; of a long
    one, the first 100 ordinary words serve.
    """
    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    share = most / max(1, texts.count())
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
    random = some.select(F.explode(pattern_spans(F.col("text"))).alias("span")).select(
        F.col("span.value").alias("word"), F.lit(True).alias("random"))
    plain = some.select(F.explode(F.slice(F.regexp_extract_all(
        "text", F.lit(r"(?<![A-Za-z0-9+/_=.-])([A-Za-z_][A-Za-z_]{7,})(?![A-Za-z0-9+/_=-])"), F.lit(1)),
        1, 100)).alias("word"), F.lit(False).alias("random"))
    return random.union(plain)


def train_markov_ratio(samples: DataFrame) -> dict[str, float]:
    """The log-likelihood ratio (random over ordinary) of each pair of characters.

    Counts are smoothed by one for each possible next character, so unseen
    pairs and an empty class have defined values. At most ``len(SYMBOLS) ** 2``
    pairs for each class leave the job.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    pairs = samples.where(F.length("word") > 1).select("word", "random", at.alias("at")).select(
        F.substring("word", F.col("at"), F.lit(2)).alias("pair"), "random")
    counts = {(r["pair"], r["random"]): r["n"] for r in pairs.where(
        F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).groupBy("pair", "random").agg(F.count("*").alias("n")).collect()}
    totals: dict[tuple[str, bool], int] = {}
    for (pair, random), n in counts.items():
        totals[pair[0], random] = totals.get((pair[0], random), 0) + n

    def chance(pair: str, random: bool) -> float:
        return (counts.get((pair, random), 0) + 1) / (totals.get((pair[0], random), 0) + len(SYMBOLS))

    return {a + b: math.log(chance(a + b, True) / chance(a + b, False)) for a in SYMBOLS for b in SYMBOLS}


def random_spans(text: Column, ratio: dict[str, float], least: float = 0.5) -> Column:
    """Spans of long words whose mean log-likelihood ratio for each pair is above ``least``."""
    table = F.array(*[F.lit(round(ratio[a + b], 4)) for a in SYMBOLS for b in SYMBOLS])
    words = _spans(text, "random", len(PATTERNS), WORD, 1, 20)

    def step(state: Column, letter: Column) -> Column:
        place = F.instr(F.lit(SYMBOLS), letter) - 1
        pair = F.get(table, (state["last"] * len(SYMBOLS) + place).cast("int"))
        return F.struct(place.alias("last"), F.when(state["last"] < 0, F.lit(0.0)).otherwise(state["total"] + pair).alias("total"))

    def score(word: Column) -> Column:
        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total"))
        total = F.aggregate(F.split(word, ""), start, step, lambda state: state["total"])
        return total / (F.length(word) - 1)

    return F.filter(words, lambda span: score(span["value"]) > least)


def scan_secrets(docs: DataFrame, samples: DataFrame | None = None, id_column: str = "doc_id",
                 text_column: str = "text", least: float = 0.5) -> DataFrame:
    """``doc_id, base, spans`` for every row: the pattern spans, and those with the random words added.

    Spans count code points from 0, ends excluded. A random word is left out
    where a pattern span already covers part of it. Null texts count as empty.
    """
    ratio = train_markov_ratio(labelled_words(docs, text_column) if samples is None else samples)
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.select(F.col(id_column).alias("doc_id"), pattern_spans(text).alias("base"),
                        random_spans(text, ratio, least).alias("more"))
    added = F.filter("more", lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))
