"""Token ids, counts and packing against the tokenizers library on odd texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from recline.llm.packing import best_fit, pack_documents, pack_lengths, places
from recline.llm.token_counts import Transducer, count_tokens, count_tokens_of
from recline.llm.token_store import pack_ids, read_token_store, unpack_ids, write_token_store
from recline.llm.units import UnitEncoder

PIECES = list("ab Z.,'!? \n\t  \r\x1c\x85\xa09é中ß") + ["<|endoftext|>", "'s", "'ll", " ", " word", " word, "]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    return [None, "", " ", "  "] + ["".join(rng.choice(PIECES) for _ in range(rng.randrange(80))) for _ in range(800)] \
        + ["word, and " * 3000, "x" * 20_000]


@pytest.fixture(scope="module")
def expected(path, texts) -> list[list[int]]:
    tokenizer = UnitEncoder(path).tokenizer
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def table(spark, texts):
    return spark.createDataFrame([(k, text, k) for k, text in enumerate(texts)],
                                 "doc_id long, text string, length long").repartition(3)


def test_units_give_the_library_ids(path, texts, expected):
    assert [ids.tolist() for ids in UnitEncoder(path).encode(texts)] == expected
    assert [ids.tolist() for ids in UnitEncoder(path, most=20).encode(texts)] == expected


def test_a_full_memory_keeps_the_units_met_first(path):
    encoder = UnitEncoder(path, most=3)
    text = "one two three four five six seven two three"
    for _ in range(2):
        assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert list(encoder.spaced) == ["two", "three", "four"]


@pytest.mark.parametrize("chunk", [7, 100, 1 << 15])
def test_chunked_counts_are_those_of_the_whole_text(path, texts, expected, chunk):
    assert count_tokens_of(texts, Transducer(path), chunk) == [len(ids) for ids in expected]
    assert count_tokens_of(texts, Transducer(path, most=20), chunk) == [len(ids) for ids in expected]


def test_other_tokenizers_keep_the_text_open_to_its_end(path, texts, expected):
    machine = Transducer(path)
    machine.separable = False  # as for a tokenizer whose pieces may span words
    assert count_tokens_of(texts, machine, 7) == [len(ids) for ids in expected]


def test_count_tokens(spark, path, texts, expected):
    got = {r["doc_id"]: r for r in count_tokens(table(spark, texts), path, limit=50).collect()}
    assert [got[k]["n_tokens"] for k in range(len(texts))] == [len(ids) for ids in expected]
    assert [got[k]["n_bytes"] for k in range(len(texts))] == [len((text or "").encode()) for text in texts]
    assert all(r["over_limit"] == (r["n_tokens"] > 50) for r in got.values())
    assert count_tokens(table(spark, texts).limit(0), path).count() == 0


def test_packed_ids_round_trip():
    rng = np.random.default_rng(0)
    for ids in (rng.zipf(1.3, 5000) % 100_000, np.arange(70_000), np.array([7]), np.array([2**32 - 1, 0, 0])):
        ids = ids.astype(np.uint32)
        ranked, control, data = pack_ids(ids)
        assert (unpack_ids(ranked, control, data, len(ids)) == ids).all()


def test_token_store_returns_what_was_written(spark, path, texts, expected, tmp_path):
    write_token_store(table(spark, texts), str(tmp_path / "store"), path, end_id=0, block_tokens=700)
    rows = sorted(read_token_store(spark, str(tmp_path / "store")).collect(), key=lambda r: r["doc_id"])
    start = 0
    for row, ids in zip(rows, expected, strict=True):
        ids = ids + [0]
        assert (row["start"], row["n_tokens"], list(row["ids"])) == (start, len(ids), ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packing_places_every_id_once(spark, path, texts, expected):
    rows = pack_documents(table(spark, texts), path, capacity=64, end_id=2, keep_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row["doc_id"], []).append(row)
        by_sequence.setdefault(row["sequence_id"], []).append(row)
    for doc_id, ids in enumerate(expected):
        pieces = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert [i for piece in pieces for i in piece["ids"]] == ids + [2]
        assert all(piece["length"] == 64 for piece in pieces[1:])
    for own in by_sequence.values():
        at = 0
        for row in sorted(own, key=lambda r: r["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= 64
    assert pack_documents(table(spark, texts).limit(0), path).count() == 0


def test_reduction_never_costs_a_sequence():
    def fewest(lengths: tuple[int, ...], capacity: int, room: tuple[int, ...] = ()) -> int:
        if not lengths:
            return len(room)
        first, rest = lengths[0], lengths[1:]
        options = [fewest(rest, capacity, tuple(sorted(room + (capacity - first,))))]
        for left in {r for r in room if r >= first}:
            other = list(room)
            other.remove(left)
            options.append(fewest(rest, capacity, tuple(sorted(other + [left - first]))))
        return min(options)

    rng = random.Random(6)
    for _ in range(60):
        lengths = tuple(sorted((rng.randrange(1, 13) for _ in range(7)), reverse=True))
        counts = {size: lengths.count(size) for size in set(lengths)}
        packed = pack_lengths(dict(counts), 12)
        assert sum(times for _, times in packed) <= fewest(lengths, 12) + 1
        assert sum(times for _, times in packed) <= sum(times for _, times in best_fit(dict(counts), 12))
        used = [size for pattern, times in packed for size in pattern * times]
        assert sorted(used, reverse=True) == list(lengths)
        assert sum(high - low for _, low, high, _, _ in places(packed)) == len(lengths)
