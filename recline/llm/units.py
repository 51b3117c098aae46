"""Exact token ids of whole texts through a memory of encoded units.

A unit is a space and what follows up to the next space. Byte-level BPE
tokenizers never merge across such a border, so a text's ids are those of its
units in order, and each distinct unit passes through the tokenizers library
once for each Python worker instead of once for each occurrence.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space inside a run of white space belongs to the run's own token.
_INNER_SPACE = re.compile(r"\s (?=\s|\Z)")
# White space and the characters after it. The separators \x1c-\x1f are white
# space to Python but not to the tokenizer.
_RUN_AND_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# A Latin letter and closing punctuation never share a token, so "word," needs no entry beside "word".
_CLOSED = re.compile(r"(.*[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f])([.,;:!?]+)", re.DOTALL)
_SOLID = re.compile(r"\S+")
AT_ONCE = 1 << 24  # characters encoded together: the more, the fewer units are met again later


class UnitEncoder:
    """Encodes texts without special tokens added, exactly as the tokenizer file defines.

    ``most`` bounds the units kept in memory; what is met after that is encoded
    once for each batch of texts that holds it.
    """

    def __init__(self, path: str, most: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        splitter = self.tokenizer.pre_tokenizer
        self.separable = (type(splitter).__name__ == "ByteLevel" and not splitter.add_prefix_space
                          and self.tokenizer.normalizer is None)
        vocabulary = self.tokenizer.get_vocab()
        self.opening = np.zeros(1 + max(vocabulary.values(), default=0), bool)
        self.opening[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True
        self.most = most
        self.spaced: dict[str, bytes] = {}  # by the text after the leading space
        self.plain: dict[str, bytes] = {}  # by the whole unit
        self.marks: dict[str, bytes] = {}  # closing punctuation

    def _learn(self, memory: dict[str, bytes], units: Iterable[str], lead: str) -> list[str]:
        """Enter the units that are new; return what must be forgotten after this batch."""
        room = max(0, self.most - len(memory))
        new = [unit for unit in units if unit not in memory]
        closed = {unit: match.groups() for unit in new if (match := _CLOSED.fullmatch(unit))} if self.separable else {}
        # In the order in which they were met, so that frequent ones stay.
        words = [word for word in dict.fromkeys(closed[unit][0] if unit in closed else unit for unit in new)
                 if word not in memory]
        joined = lead and self.separable
        for part in batched([word for word in words if joined and _SOLID.fullmatch(word)], 20_000):
            self._enter_joined(memory, part)
        for part in batched([word for word in words if word not in memory], 20_000):
            self._enter(memory, part, lead)
        self._enter(self.marks, {mark for _, mark in closed.values()} - self.marks.keys(), "")
        for unit, (word, mark) in closed.items():
            memory[unit] = memory[word] + self.marks[mark]
        return [*words, *closed][room:]

    def _enter(self, memory: dict[str, bytes], units: Iterable[str], lead: str) -> None:
        units = list(units)
        encoded = self.tokenizer.encode_batch_fast([lead + unit for unit in units], add_special_tokens=False)
        for unit, encoding in zip(units, encoded):
            memory[unit] = self.value(np.array(encoding.ids, self.kind))

    def _enter_joined(self, memory: dict[str, bytes], units: tuple[str, ...]) -> None:
        """The same for units after a space that hold no white space, many in one call.

        A token that begins with a space begins a unit.
        """
        parts = list(batched(units, 100))
        encoded = self.tokenizer.encode_batch_fast(["".join([" " + unit for unit in part]) for part in parts],
                                                   add_special_tokens=False)
        for part, encoding in zip(parts, encoded):
            ids = np.array(encoding.ids, self.kind)
            first = np.flatnonzero(self.opening[ids]).tolist()
            for unit, start, end in zip(part, first, [*first[1:], len(ids)], strict=True):
                memory[unit] = self.value(ids[start:end])

    def value(self, ids: np.ndarray) -> bytes:
        """What is remembered of a unit; the values of neighbours can be added."""
        return ids.tobytes()

    def join(self, values: list[bytes]) -> np.ndarray:
        """The result of a text from the values of its units."""
        return np.frombuffer(b"".join(values), self.kind)

    def gather(self, values: list[bytes], places: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """For each stretch of ``places`` between two bounds, the sum of the values at these places."""
        taken = pa.array(values, pa.large_binary()).take(pa.array(places))
        _, offsets, data = taken.buffers()
        ends = np.frombuffer(offsets, np.int64)[taken.offset + bounds].tolist()
        data = memoryview(data or b"")
        return [data[start:end] for start, end in zip(ends, ends[1:])]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as an array; a null text is an empty one."""
        runs: dict[int, list[str]] = {}  # texts that are not cut at every space
        for k, text in enumerate(texts):
            if text and (not self.separable or any(special in text for special in self.specials)):
                runs[k] = [text]
            elif text and _INNER_SPACE.search(text):
                runs[k] = _RUN_AND_WORD.findall(text)
        cut = pc.split_pattern(pa.array(["" if k in runs else text or "" for k, text in enumerate(texts)],
                                        pa.large_string()), " ")
        bounds, words = cut.offsets.to_numpy(), cut.flatten()
        heads = words.take(pa.array(bounds[:-1])).to_pylist()
        # Each distinct unit is looked up once, however often it occurs.
        rest = np.ones(len(words), bool)
        rest[bounds[:-1]] = False
        coded = words.filter(pa.array(rest)).dictionary_encode()
        units, places = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        bounds = bounds - np.arange(len(bounds))  # without the heads
        plain = {*heads}.union(*runs.values())
        forget = [(memory, self._learn(memory, new, lead)) for memory, new, lead in
                  ((self.spaced, units, " "), (self.plain, plain, ""))]
        tails = self.gather([self.spaced[unit] for unit in units], places, bounds)
        out = [self.join([self.plain[unit] for unit in runs.get(k, [head])] + [tail])
               for k, (head, tail) in enumerate(zip(heads, tails))]
        for memory, old in forget:
            for unit in old:
                memory.pop(unit, None)
        for unit in [unit for unit in plain if len(unit) > 64]:  # whole texts are not worth keeping
            self.plain.pop(unit, None)
        return out


@lru_cache(maxsize=2)
def unit_encoder(path: str) -> UnitEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return UnitEncoder(path)
