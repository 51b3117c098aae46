"""User vectors solved from plays alone, and what each play speaks for.

Given the artist vectors, the implicit-feedback model has one best vector for
each user: the solution of ``A x = b`` (Hu, Koren and Volinsky, 2008; see
``models.user_equations``). So users who joined after training get a vector
without retraining, and a score splits into one share for each played artist.

The sums behind ``A`` and ``b`` are compiled aggregates with partial sums in
every task, so a user with very many plays costs no more than others; only the
small systems, one row for each user, are solved in pandas steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recline.functions.vectors import usable
from recline.operators.models import FactorModel, user_equations
from recline.session import cut_lineage

REASONS = "user_id int, rank int, artist_id int, reason_rank int, reason_id int, contribution double"


def _matrices(sums: pd.DataFrame, gram: dict[tuple[int, int], float], reg: float) -> np.ndarray:
    """``A`` of every row, from its sums."""
    rank = max(j for _, j in gram) + 1
    a = np.empty((len(sums), rank, rank))
    for (i, j), base in gram.items():
        a[:, i, j] = a[:, j, i] = base + sums[f"m{i}_{j}"]
    a[:, range(rank), range(rank)] += reg * sums["rows"].to_numpy(float)[:, None]
    return a


def _artists(model: FactorModel) -> DataFrame:
    return model.artists.where(usable(F.col("features"))).select(
        F.col("id").cast("int").alias("artist_id"), F.col("features").alias("y"))


def solve_users(plays: DataFrame, model: FactorModel, alpha: float = 1.0, reg: float = 0.01) -> DataFrame:
    """The best vector (``id, features``) of every user of ``plays``, given the model's artist vectors.

    Only rows with plays above 0 whose artist has a vector count, repeated ones
    each time; users without any give no row.
    """
    found = user_equations(plays.where("plays > 0"), _artists(model), alpha)
    if found is None:
        return plays.sparkSession.createDataFrame([], "id int, features array<double>")
    gram, sums = found

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a = _matrices(batch, gram, reg)
            b = batch[[f"b{i}" for i in range(a.shape[1])]].to_numpy()
            yield pd.DataFrame({"id": batch["user_id"], "features": list(np.linalg.solve(a, b[..., None])[..., 0])})

    return sums.mapInPandas(solve, "id int, features array<double>")


def add_new_users(model: FactorModel, plays: DataFrame, alpha: float = 1.0,
                  reg: float = 0.01) -> tuple[FactorModel, DataFrame]:
    """The model with vectors for the users of ``plays`` that it does not know, and those users' ``id, features``.

    A vector containing NaN counts as absent and is replaced.
    """
    known = model.users.where(usable(F.col("features"))).select(F.col("id").cast("int").alias("user_id"))
    new = cut_lineage(solve_users(plays.join(known, "user_id", "left_anti"), model, alpha, reg))
    kept = model.users.select(F.col("id").cast("int").alias("id"), F.col("features").cast("array<double>").alias("features"))
    users = kept.join(new.select("id"), "id", "left_anti").unionByName(new)
    return FactorModel(model.name, users, model.artists), new


def explain(recommended: DataFrame, plays: DataFrame, model: FactorModel, n: int = 3, alpha: float = 1.0,
            reg: float = 0.01) -> DataFrame:
    """For each recommendation, the up to ``n`` played artists that speak most for it.

    ``recommended`` has ``user_id, rank, artist_id``. A played artist with
    vector ``y`` contributes ``(1 + alpha plays) z' A^-1 y`` for each of the
    user's rows, ``z`` being the recommended artist's vector. Contributions of 0
    or less are no reasons; ties go to the lower ``reason_id``.
    """
    heard, artists = plays.where("plays > 0"), _artists(model)
    found = user_equations(heard, artists, alpha, recommended.select("user_id"))
    if found is None:
        return plays.sparkSession.createDataFrame([], REASONS)
    gram, sums = found
    rank = max(j for _, j in gram) + 1
    # A few recommendations for each user, so they fit into the user's row.
    wanted = recommended.join(artists, "artist_id").groupBy("user_id").agg(
        F.collect_list("rank").alias("ranks"), F.collect_list("artist_id").alias("ids"),
        F.flatten(F.collect_list(F.col("y").cast("array<double>"))).alias("z"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["ids"].map(len).to_numpy()
            if not len(sizes):
                continue
            z = np.concatenate(batch["z"].to_list()).reshape(-1, rank)
            a = np.repeat(_matrices(batch, gram, reg), sizes, axis=0)
            yield pd.DataFrame({
                "user_id": np.repeat(batch["user_id"].to_numpy(), sizes), "rank": np.concatenate(batch["ranks"].to_list()),
                "artist_id": np.concatenate(batch["ids"].to_list()), "w": list(np.linalg.solve(a, z[..., None])[..., 0])})

    weighed = sums.join(wanted, "user_id").mapInPandas(solve, "user_id int, rank int, artist_id int, w array<double>")
    pairs = heard.groupBy("user_id", F.col("artist_id").alias("reason_id")).agg(
        F.sum(1 + F.lit(float(alpha)) * F.col("plays")).alias("weight"))
    pairs = pairs.join(artists.withColumnRenamed("artist_id", "reason_id"), "reason_id")
    dot = sum((F.get("w", F.lit(i)) * F.get("y", F.lit(i)) for i in range(rank)), F.lit(0.0))
    reasons = weighed.join(pairs, "user_id").withColumn("contribution", F.col("weight") * dot).where("contribution > 0")
    best = Window.partitionBy("user_id", "rank").orderBy(F.desc("contribution"), "reason_id")
    return reasons.withColumn("reason_rank", F.row_number().over(best)).where(F.col("reason_rank") <= n).select(
        "user_id", "rank", "artist_id", "reason_rank", "reason_id", "contribution")
