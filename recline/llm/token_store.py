"""Token ids on disk: frequency-ranked, byte-aligned, with separate control bytes.

A store is a folder of Parquet files whose rows are blocks of consecutive
documents in ascending ``doc_id`` order. In a block every id is replaced by its
rank by frequency (the most frequent id is 0), so most ids take one byte. The
ranks' bytes lie back to back in ``data``; how many bytes each rank takes (1 to
4) lies apart in ``control``, two bits a rank. Reading needs no branch per id:
a table gives the four lengths behind each control byte, and one running sum
gives every rank's place.

Blocks keep their own rank table, so encoding is a single pass without a
corpus-wide count first, and every block can be read alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recline.llm.units import AT_ONCE, unit_encoder
from recline.llm.words import slices

BLOCK_SCHEMA = ("shard int, block int, first long, tokens long, doc_ids array<long>, lengths array<long>, "
                "ranked binary, control binary, data binary")
BLOCK_TOKENS = 1 << 20

# The byte lengths of the four ranks behind each control byte.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids as (ranked ids, control bytes, data bytes); ties in frequency go to the lower id."""
    if len(ids) and ids.max() < BLOCK_TOKENS:  # counted in place, without sorting the ids
        counts = np.bincount(ids)
        seen = np.flatnonzero(counts)
        counts, inverse = counts[seen], (np.cumsum(counts > 0) - 1)[ids]
    else:
        seen, inverse, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank_of = np.empty(len(seen), np.uint32)
    rank_of[order] = np.arange(len(seen), dtype=np.uint32)
    ranks = rank_of[inverse]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    return seen[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids behind what ``pack_ids`` gave."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    places = np.cumsum(lengths) - lengths
    stored = np.frombuffer(data, np.uint8)
    ranks = stored[places].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= stored[places[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranked, "<u4")[ranks]


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text",
                      block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text and write the ids, each document closed by ``end_id``.

    Null and empty texts are stored as the end id alone. Rows that repeat a
    document id stay separate documents next to each other; null ids come
    first. A block holds at least ``block_tokens`` ids, or what its task has.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = unit_encoder(tokenizer_path)
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        parts: list[np.ndarray] = []
        size = 0
        end = np.array([end_id], np.uint32)

        def close() -> pd.DataFrame:
            ids = np.concatenate([x for part in parts for x in (part, end)]).astype(np.uint32)
            ranked, control, data = pack_ids(ids)
            return pd.DataFrame([(shard, block, first, len(ids), keys, [len(part) + 1 for part in parts],
                                  ranked, control, data)],
                                columns=["shard", "block", "first", "tokens", "doc_ids", "lengths",
                                         "ranked", "control", "data"])

        for batch in batches:
            texts = batch["text"].tolist()
            names = [None if pd.isna(k) else int(k) for k in batch["doc_id"].astype(object)]
            for a, b in slices(texts, AT_ONCE):
                for name, ids in zip(names[a:b], encoder.encode(texts[a:b])):
                    keys.append(name)
                    parts.append(ids)
                    size += len(ids) + 1
                    if size >= block_tokens:
                        yield close()
                        block, first = block + 1, first + size
                        keys, parts, size = [], [], 0
        if parts:
            yield close()

    ordered = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_store(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """One row for each stored document: ``doc_id, start, n_tokens, ids_crc32`` and its ``ids``.

    ``start`` is the number of ids of all documents before it. The checksum is
    taken over the ids as little-endian 32-bit integers.
    """
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each written file, so the running sum is small at any size.
    shards = stored.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    bases = shards.select("shard", (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias("base"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = unpack_ids(row.ranked, row.control, row.data, row.tokens).astype("<u4")
                lengths = np.asarray(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                own = [ids[a:b] for a, b in zip(ends - lengths, ends)]
                out = {"doc_id": pd.array([None if pd.isna(k) else int(k) for k in row.doc_ids], "Int64"),
                       "start": row.base + row.first + ends - lengths, "n_tokens": lengths,
                       "ids_crc32": [zlib.crc32(x.tobytes()) for x in own]}
                if keep_ids:
                    out["ids"] = [x.astype(np.int32) for x in own]
                yield pd.DataFrame(out)

    return stored.join(bases, "shard").mapInPandas(documents, schema)
