"""Group spelling variants: words one letter apart, led by the far more frequent spelling.

Every beginning of a word is a node of a trie, and every ending a node of the
trie of the reversed words. With the nodes numbered, a word with one letter left
out is a pair of integers (the node before the gap, the node behind it), and so
is every gap between two letters where a letter could be put in. Two words are
one letter apart exactly where such pairs are equal: no candidate needs to be
compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recline.session import run_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: the letter runs of all texts, A-Z in lower case, with how often they occur.

    Shorter and rarer words are left out. A null text has no words.
    """
    words = docs.select(F.explode(F.regexp_extract_all(
        F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= min_count)


def _common(a: str, b: str) -> int:
    """The length of the common beginning."""
    end = min(len(a), len(b))
    if a[:end] == b[:end]:
        return end
    return next(k for k in range(end) if a[k] != b[k])


def trie_paths(words: Iterator[str], number: Iterator[int], before: tuple[str, list[int]],
               after: tuple[str, list[int]] = ("", [])) -> Iterator[list[int]]:
    """For each of the sorted words, the node numbers of its beginnings, the empty one first.

    Equal beginnings have equal numbers, new ones take the next of ``number``.
    ``before`` and ``after`` are beginnings shared with the words that precede
    and follow, with the numbers they have everywhere.
    """
    last, path = before
    shared, known = after
    for word in words:
        path = path[:_common(last, word) + 1]
        inherited = known[len(path):_common(shared, word) + 1] if known else []
        path = path + inherited
        path += [next(number) for _ in range(len(word) + 1 - len(path))]
        last = word
        yield path


def numbered_nodes(words: DataFrame, path: str) -> DataFrame:
    """``id, nodes`` for words ``id, word``: the trie nodes of all beginnings of each word.

    The words are sorted over all tasks, and each task numbers the nodes of its
    range. A beginning that goes on in the next range is a node of both, so what
    neighbouring ranges share (one short text for each range) is numbered beforehand.
    """
    spark = words.sparkSession
    words.repartitionByRange("word").sortWithinPartitions("word") \
        .select("id", "word", F.spark_partition_id().alias("range")).write.parquet(path)
    ranged = spark.read.parquet(path)
    ends = ranged.groupBy("range").agg(F.min("word").alias("first"), F.max("word").alias("last")).orderBy("range").collect()
    borders = [a["last"][:_common(a["last"], b["first"])] for a, b in zip(ends, ends[1:])]
    root = [-1]
    numbers = iter(range(-2, -2 - sum(map(len, borders)) - len(borders), -1))
    named = [("", root), *zip(borders, trie_paths(iter(borders), numbers, ("", root))), ("", root)]
    place = {r["range"]: k for k, r in enumerate(ends)}

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, last, counter = None, None, None
        for batch in batches:
            for key, rows in batch.groupby("range", sort=False):
                if key != current:
                    current, last = key, named[place[key]]
                    counter = iter(range(key << 40, (key + 1) << 40))
                nodes = list(trie_paths(iter(rows["word"]), counter, last, named[place[key] + 1]))
                last = (rows["word"].iloc[-1], nodes[-1])
                yield pd.DataFrame({"id": rows["id"].to_numpy(), "nodes": nodes})

    return ranged.repartition("range").sortWithinPartitions("range", "word").mapInPandas(
        number, "id long, nodes array<long>")


def near_words(words: DataFrame, path: str) -> DataFrame:
    """``id, n_near, best`` for words ``id, word, n`` that have a word one letter apart.

    ``best`` is the near word of largest n, of equals the one with the lowest
    id, as ``struct(rarity, id)`` with ``rarity`` = -n.
    """
    spark = words.sparkSession
    begins = numbered_nodes(words.select("id", "word"), f"{path}/forward")
    ends = numbered_nodes(words.select("id", F.reverse("word").alias("word")), f"{path}/backward")
    begins.withColumnRenamed("nodes", "begins").join(ends.withColumnRenamed("nodes", "ends"), "id") \
        .join(words, "id").write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes").withColumn("length", F.length("word"))

    def places(last: str, behind: int, skips: bool):
        """Pairs of nodes with ``behind`` letters between them, at every place of the word."""
        def pair(k):
            # A letter may be left out anywhere in a run of equal ones; the run's first stands for all.
            opens = (k == 0) | (F.substring("word", k + 1, F.lit(1)) != F.substring("word", k, F.lit(1)))
            return F.struct(F.get("begins", k).alias("before"), F.get("ends", F.col("length") - k - behind).alias("behind"),
                            F.lit(skips).alias("skips"), (opens if skips else F.lit(False)).alias("opens"))
        return F.transform(F.sequence(F.lit(0), F.expr(last)), pair)

    pairs = nodes.select("id", (-F.col("n")).alias("rarity"), F.explode(F.concat(
        places("length - 1", 1, True), places("length", 0, False))).alias("at")).select("id", "rarity", "at.*")
    # All words of a pair are one letter apart: those that leave a letter out there (at most one for
    # each letter of the alphabet) from each other and from the one word that is just the pair.
    met = pairs.groupBy("before", "behind").agg(F.array_sort(F.collect_list(
        F.struct("rarity", "id", "skips", "opens"))).alias("words")).where(F.size("words") > 1)
    met = met.select("words", F.size(F.filter("words", lambda w: w["skips"])).alias("skips"),
                     F.size(F.filter("words", lambda w: w["opens"])).alias("opens"), F.explode("words").alias("word"))
    whole = F.size("words") - F.col("skips")
    near = F.when(F.col("word.skips"), F.col("skips") - 1 + F.when(F.col("word.opens"), whole).otherwise(0)) \
        .otherwise(F.col("opens"))
    first, second = F.get("words", F.lit(0)), F.get("words", F.lit(1))
    other = F.when(first["id"] == F.col("word.id"), F.struct(second["rarity"], second["id"])) \
        .otherwise(F.struct(first["rarity"], first["id"])).cast("struct<rarity:bigint,id:bigint>")
    return met.select(F.col("word.id").alias("id"), near.alias("near"), other.alias("other")) \
        .groupBy("id").agg(F.sum("near").alias("n_near"), F.min("other").alias("best"))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word of ``word, n`` with its more frequent spelling: ``word, form, root, n, n_near, form_n``.

    Two words are near if exactly one letter is put in, left out or replaced.
    ``form`` is the near word of largest ``n`` (of equals the first in
    code-point order) if that is at least ``ratio`` times the word's own, else
    null; ``form_n`` its n. ``root`` follows the forms to the last one, a word
    without a form is its own root. ``n_near`` counts the near words.

    Words must be distinct and not null; extra columns are ignored, and no words give no rows.
    """
    spark = words.sparkSession
    path = run_dir(spark, "spelling")
    # The ids rise with the words' order, as the tasks hold rising ranges.
    words.repartitionByRange("word").sortWithinPartitions("word").select(
        F.monotonically_increasing_id().alias("id"), "word", F.col("n").cast("long").alias("n")).write.parquet(f"{path}/words")
    known = spark.read.parquet(f"{path}/words")
    near_words(known, path).write.parquet(f"{path}/near")
    joined = known.join(spark.read.parquet(f"{path}/near"), "id", "left")
    led = -F.col("best.rarity") >= ratio * F.col("n")
    joined.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                  F.when(led, F.col("best.id")).alias("form_id")).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    roots, turn = forms.where("form_id is not null").select("id", F.col("form_id").alias("root_id")), 0
    # Each turn doubles the steps taken; n grows with every step, so forms never lead in a circle.
    while True:
        ahead = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"))
        roots.join(ahead, "root_id", "left").select("id", F.coalesce("further", "root_id").alias("root_id"),
                                                    F.col("further").isNotNull().alias("moved")).write.parquet(f"{path}/roots-{turn}")
        moved = spark.read.parquet(f"{path}/roots-{turn}")
        roots, turn = moved.select("id", "root_id"), turn + 1
        if moved.where("moved").isEmpty():
            break
    named = known.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    rooted = roots.join(known.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id").select("id", "root")
    return forms.join(named, "form_id", "left").join(rooted, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
