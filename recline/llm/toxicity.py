"""A small convolutional classifier for toxic texts.

Words are looked up by hash in embedding tables, one for the whole word and one
for each of two lengths of its beginning, so no vocabulary is kept, inflected
forms share what is learned about their stem, and a chance collision in one
table is outvoted by the others. Filters over one,
two and three neighbouring words respond to the embeddings, each filter keeps
its strongest response anywhere in the text (max pooling), and a logistic layer
turns the responses into a score. Everything is trained in numpy on a bounded
sample of labelled texts; whole texts are scored in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recline.llm.words import hash_words, in_small_batches, slices

ROWS = 1 << 16  # rows of each embedding table; their numbers fit into two bytes
STEMS = (4, 6)  # bytes of a word's beginning that the further tables see
TABLES = 1 + len(STEMS)
PART = 4  # embedding size taken from each table
WIDTHS = (1, 2, 3)
FILTERS = 6  # for each width
SAMPLE_ROWS, SAMPLE_CHARS = 12_000, 20_000  # labelled texts used, and the longest of them
TEXTS_AT_ONCE = 64  # texts kept back for calibration whose words are embedded together


@dataclass
class ToxicityModel:
    """Trained weights. ``thresholds`` holds the score from which a text counts as toxic, by language."""

    tables: np.ndarray  # (TABLES, ROWS, PART)
    filters: list[np.ndarray]  # for each width: (width * TABLES * PART, FILTERS)
    biases: np.ndarray
    output: np.ndarray
    bias: float
    thresholds: dict[str | None, float]
    threshold: float  # for languages without enough labels
    training: bool = False  # keep track of where responses come from

    def pooled(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's strongest response to each filter, and the word where it begins (-1: none)."""
        best = np.zeros((len(counts), len(WIDTHS) * FILTERS), np.float32)
        where = np.full(best.shape, -1, np.int64)
        vectors = self.embed(words)
        ends = np.cumsum(counts)
        for k, width in enumerate(WIDTHS):
            texts = np.flatnonzero(counts >= width)
            if not len(texts):
                continue
            size = TABLES * PART
            span = words.shape[1] - width + 1
            response = sum(vectors[j:span + j] @ self.filters[k][j * size:(j + 1) * size] for j in range(width))
            starts, stops = ends[texts] - counts[texts], ends[texts] - width + 1
            edges = np.stack([starts, stops], axis=1).ravel()
            if edges[-1] == span:
                edges = edges[:-1]
            top = np.maximum.reduceat(response, edges, axis=0)[::2]
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            best[texts, own] = top
            if self.training:
                for text, start, stop in zip(texts, starts, stops):
                    where[text, own] = start + response[start:stop].argmax(axis=0)
        return best, where

    def embed(self, words: np.ndarray) -> np.ndarray:
        """The embeddings of words given as rows of the embedding tables, ``(TABLES, words)``."""
        return np.concatenate([table[rows] for table, rows in zip(self.tables, words)], axis=1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each whole text is toxic; a text without words scores as one without responses."""
        scores = [np.zeros(0)]
        for a, b in slices(texts):
            words, counts = table_rows(texts[a:b])
            best, _ = self.pooled(words, counts) if words.size else (
                np.zeros((b - a, len(self.output)), np.float32), None)
            active = np.maximum(best + self.biases, 0) * (counts[:, None] > 0)
            scores.append(1 / (1 + np.exp(-(active @ self.output + self.bias))))
        return np.concatenate(scores).astype(float)


def table_rows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's row in each embedding table, and the number of words of each text."""
    words, counts = hash_words(texts, letters_only=True, stems=STEMS)
    return (words & np.uint64(ROWS - 1)).astype(np.uint16), counts


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS,
                    chars: int = SAMPLE_CHARS) -> pd.DataFrame:
    """At most about ``rows`` labelled texts with ``words``, ``lang`` and ``toxic``, drawn by a hash of the id.

    Labels are ``doc_id, toxic``; null labels are ignored and a repeated id
    takes its highest one. Texts longer than ``chars`` are not trained on.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    share = rows / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, counts = table_rows(batch.pop("text").tolist())
            parts = np.split(words, np.cumsum(counts)[:-1], axis=1) if len(counts) else []
            yield batch.assign(words=[part.tobytes() for part in parts])

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    # The drawn labels are bounded by ``rows``, so they can be sent to every task.
    texts = docs.where(F.length("text") <= chars).select("doc_id", lang.alias("lang"), "text") \
        .join(F.broadcast(drawn), "doc_id").select("doc_id", "lang", "toxic", "text")
    return in_small_batches(texts).mapInPandas(read, "doc_id long, lang string, toxic int, words binary").toPandas()


def _first_tables(words: list[np.ndarray], toxic: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Start embeddings: the first number says how much more often a word's row occurs in toxic texts."""
    tables = random.normal(0, 0.05, (TABLES, ROWS, PART)).astype(np.float32)
    for table in range(TABLES):
        seen = np.zeros((2, ROWS))
        for own, label in zip(words, toxic):
            seen[int(label), np.unique(own[table])] += 1
        rate = (seen + 0.5) / (np.array([(~toxic).sum(), toxic.sum()])[:, None] + 1)
        evidence = np.minimum(1, seen.sum(axis=0) / 8)
        tables[table, :, 0] = (np.log(rate[1] / rate[0]) * evidence).clip(-3, 5)
    return tables


def train_toxicity(sample: pd.DataFrame, epochs: int = 6, batch: int = 64, rate: float = 0.3,
                   seed: int = 11) -> ToxicityModel:
    """Train on a sample as ``labelled_sample`` gives it. A quarter of it is kept back to calibrate on.

    An empty sample, or one with a single class, gives a model that scores
    every text with that class's smoothed rate.
    """
    random = np.random.default_rng(seed)
    sample = sample.sort_values("doc_id", kind="stable")
    words = [np.frombuffer(own, np.uint16).reshape(TABLES, -1) for own in sample["words"]]
    toxic = sample["toxic"].to_numpy(dtype=np.int64) > 0
    order = random.permutation(len(words))
    fit, rest = order[len(order) // 4:], order[:len(order) // 4]
    filters = [random.normal(0, 0.1, (width * TABLES * PART, FILTERS)).astype(np.float32) for width in WIDTHS]
    for width, own in zip(WIDTHS, filters):
        own[::PART] += 1 / width
    model = ToxicityModel(np.zeros((TABLES, ROWS, PART), np.float32), filters,
                          np.full(len(WIDTHS) * FILTERS, -3.0, np.float32),
                          np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), 0.0, {}, 0.5)
    prior = (toxic.sum() + 1) / (len(toxic) + 2)
    model.bias = float(np.log(prior / (1 - prior)))
    if toxic[fit].all() or not toxic[fit].any():
        model.output[:] = 0
        return model
    model.tables = _first_tables([words[k] for k in fit], toxic[fit], random)
    model.bias = -2.0
    model.training = True
    size = TABLES * PART
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        fit = random.permutation(fit)
        for at in range(0, len(fit), batch):
            rows = fit[at:at + batch]
            joined = np.concatenate([words[k] for k in rows], axis=1)
            counts = np.array([words[k].shape[1] for k in rows])
            if not joined.size:
                continue
            best, where = model.pooled(joined, counts)
            active = np.maximum(best + model.biases, 0) * (where >= 0)
            error = 1 / (1 + np.exp(-(active @ model.output + model.bias))) - toxic[rows]
            back = error[:, None] * model.output * (active > 0)
            model.output -= step * (active.T @ error / len(rows) + 1e-4 * model.output)
            model.bias -= float(step * error.mean())
            model.biases -= step * back.mean(axis=0)
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                text, unit = np.nonzero(back[:, own])
                gradient = back[:, own][text, unit][:, None]
                begin = where[:, own][text, unit]
                for j in range(width):
                    place = begin + j
                    weights = model.filters[k][j * size:(j + 1) * size]
                    vector = model.embed(joined[:, place])
                    change = gradient * weights[:, unit].T
                    np.add.at(weights.T, unit, -step / len(rows) * gradient * vector)
                    for table, rows_of in enumerate(joined):
                        np.add.at(model.tables[table], rows_of[place],
                                  -step * change[:, table * PART:(table + 1) * PART])
    model.training = False
    _calibrate(model, [words[k] for k in rest], toxic[rest], sample["lang"].to_numpy(dtype=object)[rest])
    return model


def _calibrate(model: ToxicityModel, words: list[np.ndarray], toxic: np.ndarray, langs: np.ndarray,
               least: int = 20) -> None:
    """Fit scores to observed rates, then choose the best threshold (by F1) for each language.

    A language needs ``least`` toxic texts among those kept back; others share
    one threshold, which stays at 0.5 when all languages together have fewer.
    """
    if not len(words) or toxic.all() or not toxic.any():
        return
    counts = np.array([own.shape[1] for own in words])
    # A few texts at a time: the embeddings of all their words together would take hundreds of megabytes.
    best = np.concatenate([model.pooled(np.concatenate(words[at:at + TEXTS_AT_ONCE], axis=1), counts[at:at + TEXTS_AT_ONCE])[0]
                           for at in range(0, len(words), TEXTS_AT_ONCE)])
    active = np.maximum(best + model.biases, 0) * (counts[:, None] > 0)
    raw = active @ model.output + model.bias
    slope, shift = 1.0, 0.0
    for _ in range(500):
        error = 1 / (1 + np.exp(-(slope * raw + shift))) - toxic
        slope -= 0.05 * float((error * raw).mean())
        shift -= 0.05 * float(error.mean())
    model.output, model.bias = model.output * slope, model.bias * slope + shift
    scores = 1 / (1 + np.exp(-(slope * raw + shift)))

    def threshold(own: np.ndarray) -> float:
        order = np.argsort(-scores[own])
        right = np.cumsum(toxic[own][order])
        f1 = 2 * right / (np.arange(1, len(own) + 1) + toxic[own].sum())
        at = int(f1.argmax())
        below = scores[own][order][at + 1] if at + 1 < len(own) else 0.0
        return float((scores[own][order][at] + below) / 2)

    if toxic.sum() >= least:
        model.threshold = threshold(np.arange(len(words)))
    for lang in {lang for lang in langs if isinstance(lang, str)}:
        own = np.flatnonzero(langs == lang)
        if toxic[own].sum() >= least:
            model.thresholds[lang] = threshold(own)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", lang_column: str | None = "lang",
                   score_column: str = "toxicity", toxic_column: str = "is_toxic") -> DataFrame:
    """All rows and columns, with the score of the whole text and whether it reaches its language's threshold.

    Null texts score as empty ones. Columns that already have one of the new
    names are replaced. The job only maps rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by ROWS

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    threshold = F.lit(model.threshold)
    if lang_column in docs.columns:
        for lang, value in sorted(model.thresholds.items()):
            threshold = F.when(F.col(lang_column) == lang, value).otherwise(threshold)
    return in_small_batches(docs).withColumn(score_column, score(F.col(text_column))).withColumn(
        toxic_column, F.col(score_column) >= threshold)
