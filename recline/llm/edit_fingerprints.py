"""Fingerprints of whole texts that stay alike when a text is edited.

A text is read by a random walk: at each step the current character is put out
and the walk moves on or stays, as a shared random table says for this step and
character. After an insertion or deletion the walks over two texts soon meet
again, so texts a few edits apart give outputs that differ in few places: edit
distance has become Hamming distance.

The fingerprint keeps a fixed number of places of that output, one byte each.
A place is drawn for each length of output so that outputs of similar length
mostly keep the same places. The share of equal bytes estimates likeness.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recline.llm.words import in_small_batches, mix, slices
from recline.operators.components import connected_components
from recline.session import run_dir

WALKS = 2  # independent walks; one alone now and then fails to meet again
SLOTS = 32  # kept places of each walk
PERIOD = 4096  # steps after which a walk's random table repeats
FEW = 16  # texts up to which each is walked alone
CONTEXT = 6  # characters that a kept place stands for
BANDS, BAND_SLOTS = 12, 5  # bands of the search for similar fingerprints


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """How many steps each character is held, by walk, step and character class; and each slot's places."""
    random = np.random.default_rng(20240229)
    held = random.geometric(0.5, (WALKS, PERIOD, 64)).clip(max=60).astype(np.int32)
    slots = []
    for _ in range(WALKS):
        own = []
        for _ in range(SLOTS):
            # The place kept for length n is the last one below n. Place m replaces the earlier
            # one with chance 1/(m + 1), so each place below n is equally likely.
            places = [0]
            while places[-1] < 1 << 40:
                places.append(int((places[-1] + 1) / (1 - random.random())) + 1)
            own.append(np.array(places, np.int64))
        slots.append(own)
    return held.ravel(), slots


@lru_cache(maxsize=1)
def _held_list() -> list[int]:
    return _tables()[0].tolist()


def _walk_alone(classes: np.ndarray) -> tuple[np.ndarray, int]:
    """The step at which each character of one text is put out, and the step after the last."""
    held, at = _held_list(), 0

    def steps() -> Iterator[int]:
        nonlocal at
        for own in classes.tolist():
            yield at
            at += held[((at & PERIOD - 1) << 6) + own]

    placed = np.fromiter(steps(), np.int64)  # read to its end, which takes the last step
    return placed, at


def _walk_group(codes: list[np.ndarray]) -> np.ndarray:
    """The fingerprints of texts given as code points, longest first; one step moves all of them."""
    held, slots = _tables()
    lengths = np.array([len(c) for c in codes])
    most, n = int(lengths[0]), len(codes)
    # All walks move together: column ``WALKS * k + walk`` is a walk over text k. A class
    # comes with the place where its walk's table begins.
    classes = np.zeros((most, n, WALKS), np.int32)
    for k, own in enumerate(codes):
        classes[:len(own), k] = (own * np.uint32(0x9E3779B1) >> np.uint32(16) & np.uint32(63)).astype(np.int32)[:, None]
    classes += np.arange(WALKS, dtype=np.int32) * (PERIOD * 64)
    at = np.zeros((n, WALKS), np.int64)
    steps = np.zeros((most, n, WALKS), np.int32 if most < 1 << 25 else np.int64)
    if n <= FEW:  # a loop over plain numbers beats array steps of a few texts
        for k, walk in np.ndindex(n, WALKS):
            steps[:lengths[k], k, walk], at[k, walk] = _walk_alone(classes[:lengths[k], k, walk])
    else:
        flat_at, flat_steps, flat_classes = at.reshape(-1), steps.reshape(most, -1), classes.reshape(most, -1)
        active = n - np.searchsorted(lengths[::-1], np.arange(most), side="right")
        for i, k in enumerate((WALKS * active).tolist()):
            now = flat_at[:k]
            flat_steps[i, :k] = now
            place = now & PERIOD - 1
            place <<= 6
            place += flat_classes[i, :k]
            now += held[place]
    out = np.zeros((n, WALKS * SLOTS), np.uint8)
    begins = np.cumsum(lengths) - lengths
    flat = np.concatenate([*codes, np.zeros(CONTEXT, np.uint32)])
    for walk in range(WALKS):
        kept = np.stack([places[np.searchsorted(places, at[:, walk]) - 1] for places in slots[walk]], axis=1)
        for k in range(n):
            own = np.searchsorted(steps[:lengths[k], k, walk], kept[k], side="right") - 1
            value = np.zeros(SLOTS, np.uint64)
            for j in range(CONTEXT):
                inside = own + j < lengths[k]
                value = mix(value + np.where(inside, flat[begins[k] + np.minimum(own + j, lengths[k] - 1)], 0)
                            .astype(np.uint64) + np.uint64(1))
            out[k, walk * SLOTS:(walk + 1) * SLOTS] = value & np.uint64(255)
    return out


def fingerprint_texts(texts: list[str | None], cells: int = 1 << 21) -> list[str]:
    """The fingerprint of each whole text, in hexadecimal. Null and empty texts have all zeros.

    Texts are walked side by side, ``cells`` characters at a time with padding;
    equal texts are walked once.
    """
    distinct = sorted({text for text in texts if text}, key=len, reverse=True)
    found: dict[str | None, str] = {}
    at = 0
    while at < len(distinct):
        group = distinct[at:at + max(1, cells // len(distinct[at]))]
        codes = [np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") for text in group]
        for text, row in zip(group, _walk_group(codes)):
            found[text] = row.tobytes().hex()
        at += len(group)
    empty = "00" * (WALKS * SLOTS)
    return [found.get(text, empty) for text in texts]


def add_fingerprints(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each text column to its new name.

    The other columns stay. The job only maps rows.
    """
    kept = [c for c in table.columns if c not in columns]
    schema = ", ".join([f"`{c}` {table.schema[c].dataType.simpleString()}" for c in kept]
                       + [f"`{new}` string" for new in columns.values()])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch[list(columns)].to_numpy(dtype=object)
            out = batch[kept].copy()
            sizes = ["x" * 0 if not any(row) else max((t or "" for t in row), key=len) for row in texts]
            parts = [np.array(fingerprint_texts(texts[a:b].ravel().tolist())).reshape(b - a, -1)
                     for a, b in slices(sizes, 1 << 21)]
            values = np.concatenate(parts) if parts else np.zeros((0, len(columns)), object)
            for k, new in enumerate(columns.values()):
                out[new] = values[:, k]
            yield out

    return in_small_batches(table).mapInPandas(add, schema)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 (as unrelated texts) to 1 (equal)."""
    equal = sum(F.when(F.substring(left, 2 * k + 1, 2) == F.substring(right, 2 * k + 1, 2), 1).otherwise(0)
                for k in range(WALKS * SLOTS))
    return F.greatest(F.lit(0.0), (equal / (WALKS * SLOTS) - 1 / 256) / (1 - 1 / 256))


def _words(fingerprint: Column) -> Column:
    """A fingerprint as numbers of four bytes each."""
    return F.array(*[F.conv(F.substring(fingerprint, 8 * k + 1, 8), 16, 10).cast("long")
                     for k in range(WALKS * SLOTS // 4)])


def _differing(left: str, right: str) -> Column:
    """The number of bytes in which two fingerprints given by ``_words`` differ."""
    total = F.lit(0)
    for k in range(WALKS * SLOTS // 4):
        apart = F.get(left, F.lit(k)).bitwiseXOR(F.get(right, F.lit(k)))
        # The sum carries into a byte's highest bit when any of its lower bits is set.
        carried = apart.bitwiseAND(F.lit(0x7F7F7F7F)) + F.lit(0x7F7F7F7F)
        total = total + F.bit_count(carried.bitwiseOR(apart).bitwiseAND(F.lit(0x80808080)))
    return total


def similar_documents(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, near_id, near``: the smallest id of each document's group, and how alike the two are.

    Each band samples some places of the fingerprint; documents that agree in
    all places of a band are candidates, and those alike enough are linked.
    Groups are the connected components, so the two ends of a chain may be less
    alike. Every document is first compared with the lowest one of each of its
    bands, which joins most groups without a row for each two members. Members
    of a band that are then still in different groups are compared with each
    other.
    """
    path = run_dir(prints.sparkSession, "similar")

    def keep(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return prints.sparkSession.read.parquet(f"{path}/{name}")

    random = np.random.default_rng(7)
    bands = []
    for band in range(BANDS):
        places = sorted(random.choice(WALKS * SLOTS, BAND_SLOTS, replace=False).tolist())
        bands.append(F.xxhash64(F.lit(band), *[F.substring("fingerprint", 2 * k + 1, 2) for k in places]))
    # Equal fingerprints need no search: the lowest id stands for them.
    distinct = keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    keys = distinct.select("first", F.explode(F.array(*bands)).alias("key"))
    lowest = keys.groupBy("key").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    shared = keep(keys.join(lowest.select("key", "low"), "key"), "shared")
    pairs = shared.where("first <> low").select("first", "low").distinct()
    other = distinct.select(F.col("first").alias("low"), F.col("fingerprint").alias("other"))
    led = keep(pairs.join(distinct, "first").join(other, "low").where(
        likeness(F.col("fingerprint"), F.col("other")) >= least).select(F.col("low").alias("a"), F.col("first").alias("b")),
        "led")

    groups = connected_components(led).withColumnRenamed("node", "first")
    rest = shared.join(groups, "first", "left").select("key", "first", F.coalesce("component", "first").alias("component"))
    mixed = rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("key")
    rest = keep(rest.join(mixed, "key").join(distinct.select("first", _words(F.col("fingerprint")).alias("words")), "first"),
                "rest")
    most = (1 - least) * (1 - 1 / 256) * WALKS * SLOTS + 1e-9
    met = rest.alias("one").join(rest.alias("two"), (F.col("one.key") == F.col("two.key"))
                                 & (F.col("one.first") < F.col("two.first"))
                                 & (F.col("one.component") != F.col("two.component"))
                                 & (_differing("one.words", "two.words") <= most)) \
        .select(F.col("one.first").alias("a"), F.col("two.first").alias("b")).distinct()
    final = connected_components(led.union(keep(met, "met"))).withColumnRenamed("node", "first")
    found = distinct.join(final, "first", "left").withColumn("near_id", F.coalesce("component", "first"))
    near = found.join(distinct.select(F.col("first").alias("near_id"), F.col("fingerprint").alias("other")), "near_id",
                      "left").select("fingerprint", "near_id", F.coalesce(
                          likeness(F.col("fingerprint"), F.col("other")), F.lit(1.0)).alias("near"))
    return prints.select("doc_id", "fingerprint").join(near, "fingerprint", "left").select("doc_id", "near_id", "near")
