"""Token counts by a transducer whose transitions carry the tokens they emit.

The machine reads text unit by unit (a unit is white space and the word after
it). Its state is the text that is still open: what follows the last border
that no later character can move. Reading a unit is one transition, annotated
with the number of tokens that the tokenizer emits for it; transitions are
compiled from the tokenizer on first sight and kept. A special string closes
what is open and emits one token.

What a chunk of text does to the machine is a state map: from any state, the
tokens emitted and the state left behind. Maps compose associatively, so the
chunks of a long text are read independently and joined by a parallel prefix
scan over their maps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recline.llm.units import AT_ONCE, UnitEncoder
from recline.llm.words import slices

CHUNK_CHARS = 1 << 15
_BORDER = re.compile(r"(?<=\S)(?=[ \t\r\n])")


class Transducer(UnitEncoder):
    """The machine's transitions: each unit with the number of tokens that reading it emits.

    ``emitted`` reads stretches of text from border to border. The state of a
    tokenizer that is not ``separable`` never closes before the text's end.
    """

    def __init__(self, path: str, most: int = 250_000):
        super().__init__(path, most)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.separable &= not any(token.lstrip or token.rstrip or token.single_word for token in added)
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def value(self, ids: np.ndarray) -> int:
        return len(ids)

    def join(self, values: list[int]) -> int:
        return sum(values)

    def gather(self, values: list[int], places: np.ndarray, bounds: np.ndarray) -> list[int]:
        sums = np.concatenate([[0], np.cumsum(np.array(values, np.int64)[places])])
        return np.diff(sums[bounds]).tolist()

    emitted = UnitEncoder.encode


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """One machine for each tokenizer file and Python worker."""
    return Transducer(path)


@dataclass(frozen=True)
class StateMap:
    """What a chunk does: close the open text with ``head``, emit ``count`` tokens, leave ``tail`` open.

    ``tail`` is None when the chunk has no border: the open text only grows by ``head``.
    """

    head: str
    count: int = 0
    tail: str | None = None


def cut_chunk(text: str) -> tuple[str, str, str | None]:
    """A chunk as the parts before its first border, up to its last one, and after it."""
    first = _BORDER.search(text)
    if not first:
        return text, "", None
    at = len(text) - 1
    while not _BORDER.match(text, at):
        at -= 1
    return text[:first.start()], text[first.start():at], text[at:]


def compose(pairs: list[tuple[StateMap, StateMap]], machine: Transducer) -> list[StateMap]:
    """For each pair, the map of the first chunk followed by the second."""
    joints = [(a.tail or "") + b.head if a.tail is not None and b.tail is not None else "" for a, b in pairs]
    counts = machine.emitted(joints)
    out = []
    for (a, b), count in zip(pairs, counts):
        if a.tail is None:
            out.append(StateMap(a.head + b.head, b.count, b.tail))
        elif b.tail is None:
            out.append(StateMap(a.head, a.count, a.tail + b.head))
        else:
            out.append(StateMap(a.head, a.count + count + b.count, b.tail))
    return out


def scan(maps: list[StateMap], machine: Transducer) -> StateMap:
    """All maps in order as one; neighbours are joined in rounds, each a parallel step."""
    while len(maps) > 1:
        joined = compose(list(zip(maps[::2], maps[1::2])), machine)
        maps = joined + maps[len(joined) * 2:]
    return maps[0]


def count_tokens_of(texts: list[str | None], machine: Transducer, chunk: int = CHUNK_CHARS) -> list[int]:
    """The number of tokens of each whole text; every text passes through the state maps of its chunks."""
    counts, owners, parts = [0] * len(texts), [], []
    for k, text in enumerate(texts):
        if text and not machine.separable:
            owners.append((k, 1))
            parts.append((text, "", None))
        elif text:
            stretches = machine.special.split(text)
            counts[k] = len(stretches) - 1
            for stretch in filter(None, stretches):
                cut = [cut_chunk(stretch[at:at + chunk]) for at in range(0, len(stretch), chunk)]
                owners.append((k, len(cut)))
                parts += cut
    emitted = machine.emitted([inner for _, inner, _ in parts])
    maps = iter([StateMap(head, count, tail) for (head, _, tail), count in zip(parts, emitted)])
    whole = [scan(list(islice(maps, size)), machine) for _, size in owners]
    heads, tails = machine.emitted([m.head for m in whole]), machine.emitted([m.tail for m in whole])
    for (k, _), done, head, tail in zip(owners, whole, heads, tails):
        counts[k] += head + done.count + tail
    return counts


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row; a null text counts as empty.

    Counts are those of the tokenizers library without added special tokens.
    The job only maps rows: nothing is shuffled, and repeated rows or ids keep
    a row each.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = transducer(tokenizer_path)
        for batch in batches:
            texts = batch.pop("text").tolist()
            batch["n_tokens"] = [n for a, b in slices(texts, AT_ONCE) for n in count_tokens_of(texts[a:b], machine)]
            yield batch

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInPandas(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
