"""Find all documents linked by the Jaccard similarity of their word shingles, without comparing all pairs.

Every shingle set gets a parity sketch: its shingles are dealt over the
sketch's cells by hash, and each cell holds the exclusive-or of the hashes it
got. A shingle that only one of two sets has changes one cell, so the number of
differing cells is at most the size of the symmetric difference. A set that
reaches the threshold with a partner differs from it in at most ``d`` shingles,
so among the first ``d + 1 + s`` cells in an order that both follow, at least
``s + 1`` agree. Each document needs only so many, and may then leave out the
``s`` that most others have too; joining on the single cells that remain,
separately for each band of sizes, still finds every link.

Candidates are first screened by a second, plain parity sketch of about one bit
for each shingle: the sketches' Hamming distance is again at most the symmetric
difference, so pairs that are too far apart go without their sets being read.
The others are verified on the full sets.

Groups of copies are not expanded into pairs. Each document is first compared
with the lowest document of each cell it shares; what that connects is one
group, and only documents of different groups in one cell are compared next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recline.llm.words import in_small_batches, mix, shingle_sets, slices
from recline.operators.components import connected_components
from recline.session import run_dir

# An id list up to this many rows is broadcast (16 bytes a row); a longer one is joined by shuffle.
BROADCAST_IDS = 2_000_000
COARSE = 8  # 64-bit words of the short parity sketch that joins compare in place


def size_bands(size: int, percent: int) -> list[tuple[int, int]]:
    """The bands in which a set of this size meets its partners, each with the most shingles they differ in.

    Band k holds sizes from base**k on. A pair meets in the band of its smaller
    set, so a set that may have partners in the band below takes part there too.
    """
    base = max(2.0, 100 / percent)
    band = int(math.log(size) / math.log(base) + 1e-9)
    lowest = base ** band
    share = (100 - percent) / (100 + percent)
    bands = [(band, int(share * (size + size * 100 / percent) + 1e-9))]
    if band and size * percent < 100 * lowest:
        bands.append((band - 1, int(share * (size + lowest) + 1e-9)))
    return bands


def cells_of(band: int, percent: int) -> tuple[int, int]:
    """For a band, the number of sketch cells and how many common ones a set may leave out."""
    base = max(2.0, 100 / percent)
    differing = int((100 - percent) / percent * base ** (band + 1) + 1e-9)
    spare = 1 + int((100 - percent) / percent * base ** band) // 4 if differing else 0
    return differing + 1 + spare, spare


def sketch_keys(shingles: np.ndarray, percent: int) -> list[np.ndarray]:
    """The join keys of a shingle set in each of its one or two bands: the first cells of its sketch.

    Filled cells come first, then the order is that of the keys, so two sets
    put the cells in which they agree in the same order.
    """
    keys = []
    for band, differing in size_bands(len(shingles), percent) if len(shingles) else ():
        cells, spare = cells_of(band, percent)
        cell = ((shingles >> np.uint64(20)) % np.uint64(cells)).astype(np.int64)
        sketch = np.zeros(cells, np.uint64)
        np.bitwise_xor.at(sketch, cell, shingles)
        at = np.arange(cells, dtype=np.uint64)
        key = mix(sketch ^ mix(at + np.uint64(band << 40))).view(np.int64)
        keys.append(key[np.lexsort((key, sketch == 0))[:differing + 1 + spare]])
    return keys + [np.zeros(0, np.int64)] * (2 - len(keys))


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Each shingle flips one bit; the number of bits is the power of two from the set's size on."""
    size = max(64, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 64
    flips = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits(flips & 1)


def coarse_bits(shingles: np.ndarray) -> np.ndarray:
    """The same with a fixed number of bits, as 64-bit integers."""
    flips = np.bincount((shingles & np.uint64(64 * COARSE - 1)).astype(np.int64), minlength=64 * COARSE)
    return np.packbits(flips & 1).view(np.int64)


def bits_apart(left: np.ndarray, right: np.ndarray) -> int:
    """The Hamming distance of two parity sketches, the longer one folded to the other's length."""
    while len(left) != len(right):
        if len(left) < len(right):
            left, right = right, left
        left = left[:len(left) // 2] ^ left[len(left) // 2:]
    return int(np.bitwise_count(left ^ right).sum())


def shingle_profiles(docs: DataFrame, size: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """For each document the set's size, a hash of all of it, its parity bits, and its keys in both bands."""
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                sets = shingle_sets(texts[a:b], size)
                keys = [sketch_keys(s, percent) for s in sets]
                spare = [[cells_of(band, percent)[1] for band, _ in size_bands(max(1, len(s)), percent)] for s in sets]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[a:b].to_numpy(), "n_shingles": [len(s) for s in sets],
                    "whole": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "coarse": [coarse_bits(s) for s in sets],
                    "bits": [parity_bits(s).tobytes() for s in sets],
                    "own_keys": [k[0] for k in keys], "lower_keys": [k[1] for k in keys], "spare": spare})

    rows = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return in_small_batches(rows).mapInPandas(profile, "doc_id long, n_shingles long, whole long, coarse array<long>, bits binary, "
                                    "own_keys array<long>, lower_keys array<long>, spare array<int>")


def _screen(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` with a lower bound ``low`` of their distance (1 - similarity), and whether they may link."""
    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = np.array([bits_apart(np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8))
                              for x, y in zip(batch["a_bits"], batch["b_bits"])], float)
            total = (batch["a_size"] + batch["b_size"]).to_numpy()
            apart = np.maximum(apart, np.abs(batch["a_size"] - batch["b_size"]).to_numpy())
            low = 2 * apart / (total + apart)
            yield batch[["a", "b"]].assign(low=low, near=low <= 1 - percent / 100 + 1e-9)

    sides = [profiles.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"{x}_size"),
                             F.col("bits").alias(f"{x}_bits")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select(
        "a", "b", "a_size", "b_size", "a_bits", "b_bits").mapInPandas(bound, "a long, b long, low double, near boolean")


def _verify(pairs: DataFrame, docs: DataFrame, size: int, percent: int, id_column: str,
            text_column: str) -> DataFrame:
    """The pairs ``a, b`` with ``linked`` and their ``distance``, from the full sets."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].to_numpy(),
                                    "shingles": [s.tobytes() for s in shingle_sets(texts[a:b], size)]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked, distance = [], []
            for left, right in zip(batch.pop("a_set"), batch.pop("b_set")):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                union = len(both) - common
                linked.append(union > 0 and 100 * common >= percent * union)
                distance.append(1 - common / union if union else 0.0)
            yield batch.assign(linked=linked, distance=distance)

    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    known = texts.join(wanted, "doc_id", "left_semi").mapInPandas(sets, "doc_id long, shingles binary")
    left = known.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    right = known.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set").mapInPandas(
        compare, "a long, b long, linked boolean, distance double")


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents link when 100 * |common shingles| >= percent * |all their
    shingles|. ``component_id`` is the smallest id that links lead to, the
    document's own included. Null and empty texts have no shingles and no
    links. Rows without an id are left out; rows that repeat an id give a row
    each, and a link of one of them holds for all.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "jaccard")

    def keep(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    profiles = keep(shingle_profiles(docs, size, percent, id_column, text_column), "profiles")
    # Equal sets are linked as they are; one document stands for them from here on.
    same = profiles.where("n_shingles > 0").groupBy("whole", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    known = keep(profiles.join(same, ["whole", "n_shingles"]).where("doc_id <> first")
                 .select("doc_id", "whole", "n_shingles", "first").distinct(), "copies")
    copies = known.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    if known.count() <= BROADCAST_IDS:
        known = F.broadcast(known)
    single = profiles.join(known, ["doc_id", "whole", "n_shingles"], "left_anti")
    cells = single.select("doc_id", F.lit(0).alias("band"), F.explode("own_keys").alias("key")).union(
        single.select("doc_id", F.lit(1), F.explode("lower_keys")))
    # Linked documents agree in more cells than each may leave out, so each leaves out those that
    # most documents have: empty ones and those filled by passages that many texts share.
    common = cells.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    spare = profiles.select("doc_id", F.col("n_shingles").alias("size"),
                            F.posexplode("spare").alias("band", "spare")).distinct()
    order = Window.partitionBy("doc_id", "band").orderBy(F.desc("n"), "key")
    shared = cells.join(common, "key").withColumn("place", F.row_number().over(order)).join(
        spare, ["doc_id", "band"]).where("place > spare").select("key", "doc_id", "size")
    shared = keep(shared, "cells")
    leaders = shared.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")) \
        .where("leader < last").select("key", "leader")
    shared = keep(shared.join(leaders, "key"), "shared")

    def compare(pairs: DataFrame, name: str) -> DataFrame:
        """``a, b, linked`` and the bounds ``low`` and ``high`` of the distance."""
        screened = keep(_screen(keep(pairs, f"{name}-pairs"), profiles, percent), f"{name}-screened")
        near = _verify(screened.where("near").select("a", "b"), docs, size, percent, id_column, text_column)
        far = screened.where("not near").select("a", "b", F.lit(False).alias("linked"), "low", F.lit(1.0).alias("high"))
        return keep(near.select("a", "b", "linked", F.col("distance").alias("low"), F.col("distance").alias("high"))
                    .union(far), name)

    first = compare(shared.where("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))
                    .distinct(), "first")
    groups = connected_components(first.where("linked").select("a", "b"))

    # What is left: members of one cell in different groups. Distance is a metric, so two
    # members cannot link when their distances to the leader differ by more than the limit. Nor can
    # they when their short sketches differ in more bits than linked sets differ in shingles.
    rest = shared.join(first.select(F.col("a").alias("leader"), F.col("b").alias("doc_id"), "low", "high"),
                       ["leader", "doc_id"])
    rest = rest.join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").select(
        "key", "doc_id", "size", "low", "high", F.coalesce("component", "doc_id").alias("component"))
    mixed = rest.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last")) \
        .where("first < last").select("key")
    coarse = profiles.select("doc_id", "coarse").distinct()
    rest = keep(rest.join(mixed, "key").join(coarse, "doc_id"), "rest")
    one, other, limit = rest.alias("one"), rest.alias("other"), 1 - percent / 100 + 1e-9
    differing = sum(F.bit_count(F.get("one.coarse", F.lit(k)).bitwiseXOR(F.get("other.coarse", F.lit(k))))
                    for k in range(COARSE))
    open_pairs = one.join(other, (F.col("one.key") == F.col("other.key"))
                          & (F.col("one.doc_id") < F.col("other.doc_id"))
                          & (F.col("one.component") != F.col("other.component"))
                          & (100 * F.least("one.size", "other.size") >= percent * F.greatest("one.size", "other.size"))
                          & ((100 + percent) * differing <= (100 - percent) * (F.col("one.size") + F.col("other.size")))
                          & (F.col("one.low") - F.col("other.high") <= limit)
                          & (F.col("other.low") - F.col("one.high") <= limit)) \
        .select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct()
    second = compare(open_pairs, "second")

    links = copies.union(first.where("linked").select("a", "b")).union(second.where("linked").select("a", "b"))
    final = connected_components(links).withColumnRenamed("node", "doc_id")
    return profiles.select("doc_id", "n_shingles").join(final, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """The documents without those that a link leads from to a smaller id; all columns stay.

    Rows without an id stay. Rows that repeat an id stay or go together.
    """
    joined = jaccard_components(docs, size, percent, id_column, text_column)
    dropped = joined.where("component_id <> doc_id").select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)
