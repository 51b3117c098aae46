"""Decide which record pairs match, and gather matched records into patients.

Pairs have the columns of parsed linkage records: ``id1, id2``, nine ``scores``
(NULL where a comparison was missing) and, where known, ``matched``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recline.operators.components import connected_components
from recline.operators.parsing import N_SCORES
from recline.session import cut_lineage

BUCKETS = 256  # record contents are dealt to so many buckets; whole buckets are held out


def patient_groups(pairs: DataFrame) -> DataFrame:
    """Every record id with its patient: ``patient_id, group_id, size``.

    Matched pairs link their two ids; ids linked directly or through others are
    one patient, named by its lowest id. An id without a match is a group of
    its own. ``size`` counts the distinct ids of the group.
    """
    ids = pairs.select(F.explode(F.array("id1", "id2")).alias("patient_id")).distinct()
    links = pairs.where("matched").select(F.col("id1").alias("a"), F.col("id2").alias("b"))
    groups = connected_components(links).toDF("patient_id", "group_id")
    named = ids.join(groups, "patient_id", "left").select(
        "patient_id", F.coalesce("group_id", "patient_id").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return named.join(sizes, "group_id").select("patient_id", "group_id", "size")


# ---------------------------------------------------------------- learning from labelled pairs

@dataclass(frozen=True)
class PairClassifier:
    """A logistic model of the nine scores: a weight for each value and one for its absence."""

    intercept: float
    values: list[float]
    absences: list[float]

    def probability(self, scores: str = "scores") -> Column:
        """The chance that a pair with these scores matches, between 0 and 1."""
        total = F.lit(self.intercept)
        for k, (value, absence) in enumerate(zip(self.values, self.absences)):
            total = total + F.coalesce(F.get(scores, F.lit(k)) * F.lit(value), F.lit(absence))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the classifier as one JSON row; an existing path is refused."""
        row = (self.intercept, self.values, self.absences)
        spark.createDataFrame([row], "intercept double, values array<double>, absences array<double>") \
            .coalesce(1).write.mode("errorifexists").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> PairClassifier:
        row = spark.read.schema("intercept double, values array<double>, absences array<double>").json(path).first()
        return PairClassifier(row["intercept"], list(row["values"]), list(row["absences"]))


def hold_out(pairs: DataFrame, share: float = 0.2) -> Column:
    """A condition that keeps about ``share`` of the pairs from training, by their content.

    Equal records always fall on the same side. Whole buckets of contents are
    taken, at most until half of all rows would be held out, so a record
    repeated very often doesn't swallow the training side.
    """
    bucket = F.pmod(F.xxhash64("id1", "id2", "scores", "matched"), F.lit(BUCKETS))
    sizes = pairs.groupBy(bucket.alias("bucket")).count().orderBy("bucket").collect()  # at most BUCKETS rows
    total, held, chosen = sum(r["count"] for r in sizes), 0, []
    for r in sizes:
        if held < share * total and held + r["count"] <= total / 2:
            held += r["count"]
            chosen.append(r["bucket"])
    return bucket.isin(chosen) if chosen else F.lit(False)


def train_pair_classifier(pairs: DataFrame) -> PairClassifier:
    """Fit a logistic model of ``matched`` on the nine scores, missing ones included.

    Pairs with equal scores and label are trained once with their number as
    weight, so repetition costs nothing. Where one label only occurs (or there
    are no pairs), the model gives every pair the same chance.
    """
    weighted = cut_lineage(pairs.groupBy("scores", "matched").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    seen = {r["matched"]: r["n"] for r in weighted.groupBy("matched").agg(F.sum("weight").alias("n")).collect()}
    if len(seen) < 2:
        odds = (seen.get(True, 0.0) + 0.5) / (seen.get(False, 0.0) + 0.5)
        return PairClassifier(float(np.log(odds)), [0.0] * N_SCORES, [0.0] * N_SCORES)
    parts = [F.coalesce(F.get("scores", F.lit(k)), F.lit(0.0)) for k in range(N_SCORES)] \
        + [F.get("scores", F.lit(k)).isNull().cast("double") for k in range(N_SCORES)]
    rows = weighted.select(array_to_vector(F.array(*parts)).alias("features"),
                           F.col("matched").cast("double").alias("label"), "weight")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=100).fit(rows)
    weights = [float(w) for w in fitted.coefficients.toArray()]
    return PairClassifier(float(fitted.intercept), weights[:N_SCORES], weights[N_SCORES:])


# ---------------------------------------------------------------- learning without labels

@dataclass(frozen=True)
class AgreementModel:
    """Fellegi and Sunter's model: the share of matches, and how often either class agrees on each score."""

    matches: float
    agree_if_match: list[float]
    agree_if_not: list[float]

    def probability(self, scores: str = "scores") -> Column:
        """The chance that a pair is a match, given which of its scores agree."""
        total = F.lit(float(np.log(self.matches) - np.log1p(-self.matches)))
        for k, (m, u) in enumerate(zip(self.agree_if_match, self.agree_if_not)):
            score = F.get(scores, F.lit(k))
            total = total + F.when(score >= 1, F.lit(float(np.log(m) - np.log(u)))) \
                .when(score < 1, F.lit(float(np.log1p(-m) - np.log1p(-u)))).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as one JSON row; an existing path is refused."""
        spark.createDataFrame([(self.matches, self.agree_if_match, self.agree_if_not)],
                              "matches double, agree_if_match array<double>, agree_if_not array<double>") \
            .coalesce(1).write.mode("errorifexists").json(path)


def train_agreement_model(pairs: DataFrame, starts: int = 12, turns: int = 20_000) -> AgreementModel:
    """Fit the model by expectation maximisation, without looking at labels.

    A score of 1 agrees, a lower one disagrees, a missing one says nothing, so
    the pairs reduce to at most 3^9 patterns with their counts; only those
    reach the driver. The best of several starts is kept, named so that
    matches agree more often.
    """
    signs = [F.when(F.get("scores", F.lit(k)) >= 1, 1).when(F.get("scores", F.lit(k)) < 1, 0).otherwise(-1)
             .cast("int").alias(f"s{k}") for k in range(N_SCORES)]
    rows = pairs.select(*signs).groupBy(*[f"s{k}" for k in range(N_SCORES)]).count().collect()
    if not rows:
        return AgreementModel(0.5, [0.5] * N_SCORES, [0.5] * N_SCORES)
    table = np.array([tuple(r) for r in rows], dtype=np.float64)
    table = table[np.lexsort(table.T)]
    counts, agree, differ = table[:, -1], table[:, :-1] == 1, table[:, :-1] == 0
    random, best = np.random.default_rng(7), (-np.inf, None)
    tiny = 1e-12
    for start in range(starts):
        p = 10.0 ** random.uniform(-3, -0.5)
        m, u = random.uniform(0.6, 0.99, N_SCORES), random.uniform(0.01, 0.5, N_SCORES)
        for _ in range(turns):
            a = np.log(p) + agree @ np.log(m) + differ @ np.log1p(-m)
            b = np.log1p(-p) + agree @ np.log(u) + differ @ np.log1p(-u)
            both = np.logaddexp(a, b)
            w = np.exp(a - both) * counts
            v = counts - w
            before = np.concatenate(([p], m, u))
            p = np.clip(w.sum() / counts.sum(), tiny, 1 - tiny)
            m = np.clip((w @ agree + tiny) / (w @ (agree | differ) + 2 * tiny), tiny, 1 - tiny)
            u = np.clip((v @ agree + tiny) / (v @ (agree | differ) + 2 * tiny), tiny, 1 - tiny)
            if np.abs(np.concatenate(([p], m, u)) - before).max() < 1e-10:
                break
        likelihood = float(both @ counts)
        if likelihood > best[0]:
            best = (likelihood, (p, m, u))
    p, m, u = best[1]
    if m.mean() < u.mean():
        p, m, u = 1 - p, u, m
    return AgreementModel(float(p), [float(x) for x in m], [float(x) for x in u])
