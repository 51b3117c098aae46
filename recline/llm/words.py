"""Hashed words and word shingles of whole texts, computed on byte arrays.

A word's hash is a polynomial over its UTF-8 bytes modulo 2**64, read off one
running sum over the text, so no word becomes a Python object. Two different
words share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

WINDOW = 1 << 18  # bytes hashed at once; bounds the memory of very long texts
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, one for each place in a window."""
    up = np.full(2 * WINDOW, _BASE, np.uint64)
    down = np.full(2 * WINDOW, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _byte_tables(letters_only: bool) -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256)
    if letters_only:
        is_word = (codes >= 128) | np.isin(codes, np.frombuffer(
            b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz'", np.uint8))
    else:
        is_word = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return is_word, mix((lower + 1).astype(np.uint64))


_TABLES = {flag: _byte_tables(flag) for flag in (False, True)}


def hash_words(texts: list[str | None], letters_only: bool = False,
               stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """All words of the texts in order, as 64-bit hashes, and the number of words of each text.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased;
    ``letters_only`` also ends a word at ASCII punctuation. With ``stems`` the
    hashes have a further row for each given number of bytes: the hashes of the
    words' beginnings of that length. A null or empty text has no words.
    """
    is_word, codes = _TABLES[letters_only]
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    bounds = np.cumsum([0] + [len(part) + 1 for part in encoded])
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    hashes, begins, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + WINDOW)
        while end < len(data) and is_word[data[end - 1]]:  # never cut a word
            end += 1
        inside = is_word[data[at:end]]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        if len(first):
            lasts = [last, *(np.minimum(last, first + size) for size in stems)]
            if end - at > 2 * WINDOW:  # one enormous word: hash what does not fit window by window
                hashes.append(np.stack([_long_words(codes, data[at:end], first, x) for x in lasts]))
            else:
                up, down = _powers()
                sums = np.zeros(end - at + 1, np.uint64)
                np.cumsum(codes[data[at:end]] * up[:end - at], out=sums[1:])
                hashes.append(mix(np.stack([(sums[x] - sums[first]) * down[first] for x in lasts])))
            begins.append(first + at)
        at = end
    found = np.concatenate(hashes, axis=1) if hashes else np.zeros((1 + len(stems), 0), np.uint64)
    places = np.searchsorted(np.concatenate(begins) if begins else np.zeros(0, np.int64), bounds)
    return found if stems else found[0], np.diff(places)


def _long_words(codes: np.ndarray, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The same hashes for words of any length, a window at a time."""
    up, _ = _powers()
    step = pow(_BASE, WINDOW, 1 << 64)
    out = np.zeros(len(first), np.uint64)
    for k, (start, stop) in enumerate(zip(first.tolist(), last.tolist())):
        total, factor = 0, 1
        for at in range(start, stop, WINDOW):
            part = codes[data[at:min(stop, at + WINDOW)]]
            total += int((part * up[:len(part)]).sum(dtype=np.uint64)) * factor
            factor = factor * step % (1 << 64)
        out[k] = total % (1 << 64)
    return mix(out)


def in_small_batches(rows: DataFrame) -> DataFrame:
    """The same rows, which Python tasks of the session receive in batches of at most 8 MB.

    Spark's default of 64 MB (or 10,000 rows) suits numbers. Of whole texts a
    task holds several copies of a batch at once, in the executor and in its
    Python worker. A value that the session already sets itself stays.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(name) == "67108864b":
        conf.set(name, "8m")
    return rows


def slices(texts: list[str | None], chars: int = 1 << 19):
    """Ranges of consecutive texts that hold about ``chars`` characters together."""
    start, total = 0, 0
    for k, text in enumerate(texts):
        total += len(text or "")
        if total >= chars:
            yield start, k + 1
            start, total = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The distinct word shingles of each text, as sorted 64-bit hashes.

    A text with fewer than ``size`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words, counts = hash_words(texts)
    sets, at = [], 0
    for count in counts.tolist():
        own = words[at:at + count]
        at += count
        if not count:
            sets.append(own)
            continue
        width = min(size, count)
        total = np.full(count - width + 1, width, np.uint64)
        for k in range(width):
            total = mix(total + own[k:count - width + 1 + k]) * np.uint64(_BASE)
        sets.append(np.unique(total))
    return sets
