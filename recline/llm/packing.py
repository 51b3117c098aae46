"""Pack token sequences of bounded length with as little padding as possible.

How pieces fill sequences depends only on their lengths, and there are at most
``capacity`` lengths. So the corpus is reduced to a histogram, the histogram is
packed exactly as single pieces would be, and the pieces then look up their
places by length and rank. No piece passes through the driver.

The packing first applies Martello and Toth's reduction: a set of one or two
pieces is fixed for good when it dominates every other set with the same
longest piece (some best packing contains it). What remains is packed best-fit,
longest pieces first.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recline.llm.units import AT_ONCE, unit_encoder
from recline.llm.words import slices
from recline.session import run_dir

CAPACITY = 1024
Pattern = tuple[int, ...]  # the lengths of the pieces in one sequence


def _several(sizes: list[int], room: int) -> int:
    """The most that two or more pieces of these lengths can fill of ``room``, any number of each."""
    inside, mask = 1, (1 << room + 1) - 1
    for size in sizes:
        step = size
        while step <= room:
            inside |= inside << step & mask
            step *= 2
    two = 0
    for size in sizes:
        two |= (inside & ~1) << size & mask
    return two.bit_length() - 1 if two else 0


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Take dominating sets out of ``counts`` and return them as (lengths, how often).

    With the longest partner r that still fits beside piece j, {j, r} dominates
    all sets with j if r fills the sequence, if no two pieces fit beside j, or
    if no several pieces beside j fill more than r does.
    """
    fixed: list[tuple[Pattern, int]] = []
    again = True
    while again:
        again = False
        for j in sorted(counts, reverse=True):
            while counts.get(j):
                room = capacity - j
                fitting = sorted(s for s, n in counts.items() if s <= room and n > (s == j))
                if not fitting:
                    fixed.append(((j,), counts.pop(j)))
                    again = True
                    break
                r = fitting[-1]
                if r != room and 2 * fitting[0] <= room and _several(fitting, room) > r:
                    break
                times = counts[j] // 2 if r == j else min(counts[j], counts[r])
                fixed.append(((j, r), times))
                again = True
                for size in (j, r):
                    counts[size] -= times
                    if not counts[size]:
                        del counts[size]
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Best-fit decreasing: each piece goes where it leaves the least room; equal sequences move together."""
    open_: dict[int, dict[Pattern, int]] = defaultdict(dict)  # by the room left
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = min((r for r, have in open_.items() if r >= size and have), default=None)
            if room is None:
                each = min(capacity // size, left)
                pattern, times = (size,) * each, left // each
                room = capacity
                left -= times * each
            else:
                pattern, have = open_[room].popitem()
                each = min(room // size, left)
                times = min(have, left // each)
                if have > times:
                    open_[room][pattern] = have - times
                pattern += (size,) * each
                left -= times * each
            rest = open_[room - size * each]
            rest[pattern] = rest.get(pattern, 0) + times
    return [(pattern, times) for have in open_.values() for pattern, times in have.items()]


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Pattern, int]]:
    """Sequences as (lengths inside, how many alike) for a histogram of lengths from 1 to ``capacity``."""
    counts = {size: n for size, n in counts.items() if n}
    if any(size < 1 or size > capacity for size in counts):
        raise ValueError("lengths must lie between 1 and the capacity")
    return reduce_by_dominance(counts, capacity) + best_fit(counts, capacity)


def places(patterns: list[tuple[Pattern, int]]) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, low, high, sequence, offset)``: pieces of this length ranked low to high - 1
    stand at this offset of consecutive sequences."""
    runs, next_rank, sequence = [], defaultdict(int), 0
    for pattern, times in patterns:
        offset = 0
        for size in pattern:
            low = next_rank[size]
            next_rank[size] = low + times
            runs.append((size, low, low + times, sequence, offset))
            offset += size
        sequence += times
    return runs


def split_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 2,
                 id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode every whole text, close it with ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    The first piece takes the remainder, so all later ones are full. ``task``
    and ``rank`` number the pieces of one length within the task.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task = unit_encoder(tokenizer_path), TaskContext.get().partitionId()
        ranks: dict[int, int] = defaultdict(int)
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["doc_id"].astype(object).tolist()
            for a, b in slices(texts, AT_ONCE):
                rows = []
                for key, ids in zip(keys[a:b], encoder.encode(texts[a:b])):
                    ids = np.append(ids, end_id).astype("<u4")
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = max(0, end - capacity)
                        if not piece:
                            start = 0
                        own = ids[start:end]
                        row = (None if pd.isna(key) else int(key), piece, start, len(own), zlib.crc32(own.tobytes()),
                               task, ranks[len(own)])
                        ranks[len(own)] += 1
                        rows.append(row + (own.astype(np.int32),) * keep_ids)
                out = pd.DataFrame(rows, columns=names)
                out["doc_id"] = out["doc_id"].astype("Int64")
                yield out

    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"
              + ", ids array<int>" * keep_ids)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInPandas(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 2,
                   id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    Null and empty texts are the end id alone. Repeated rows are packed as
    often as they occur. ``keep_ids`` adds the piece's token ids.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "pieces")
    split_pieces(docs, tokenizer_path, capacity, end_id, id_column, text_column, keep_ids).write.parquet(path)
    pieces = spark.read.parquet(path)
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most ``capacity`` rows, however many pieces there are.
    histogram = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(places(pack_lengths(histogram, capacity)),
                                 "length long, low long, high long, sequence long, offset long")
    order = F.col("before") + F.col("rank")
    # The runs depend on the histogram alone, so their number is bounded by the capacity.
    placed = pieces.join(before, ["task", "length"]).join(
        F.broadcast(runs), "length").where((order >= F.col("low")) & (order < F.col("high")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("sequence") + order - F.col("low")).alias("sequence_id"), "offset",
                         *["ids"] * keep_ids)
