"""Implicit-feedback factor models: train, store, load, inspect and verify.

A model is two factor tables, ``id, features`` for users and for artists.
Stored models live under ``<root>/models/<name>/``. Every save writes the sides
``user`` and ``artist`` into a folder of its own and then a ``_model`` record
that names it, so a half-finished save is never taken for a model and can be
repeated.

Training uses ``pyspark.ml.recommendation.ALS`` with implicit preferences
(Hu, Koren and Volinsky, 2008): preference 1 for every play row, confidence
``1 + alpha * plays``, regularisation scaled by each id's row count.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recline.functions.vectors import has_nan, usable
from recline.sources.tables import exists, is_complete

FACTOR_COLUMNS = ["model", "side", "id", "features"]
MODEL_RECORD = "name string, factors string, elapsed_seconds double"

log = logging.getLogger(__name__)


class ModelNotFoundError(LookupError):
    """No complete model is stored under the requested name."""


@dataclass
class FactorModel:
    """A loaded model: its name and the two factor tables (``id, features``)."""

    name: str
    users: DataFrame
    artists: DataFrame

    def factor_rows(self, name: str | None = None) -> DataFrame:
        """Both sides as ``model, side, id, features`` rows."""
        label = F.lit(name or self.name)
        return self.users.select(label.alias("model"), F.lit("user").alias("side"),
                                 F.col("id").cast("int").alias("id"), "features") \
            .unionByName(self.artists.select(label.alias("model"), F.lit("artist").alias("side"),
                                             F.col("id").cast("int").alias("id"), "features"))


def check_model_name(name: str) -> str:
    """Accept a non-empty name that is a single path segment."""
    if not isinstance(name, str) or not name or name in (".", "..") or "/" in name \
            or "\\" in name or ":" in name:
        raise ValueError(f"model name must be a single path segment, not {name!r}")
    return name


def models_with_both_sides(user_factors: DataFrame, artist_factors: DataFrame) -> DataFrame:
    """Names of models that have rows on both sides (``model``)."""
    return user_factors.select("model").distinct() \
        .join(artist_factors.select("model").distinct(), "model", "left_semi")


def model_from_tables(user_factors: DataFrame, artist_factors: DataFrame, name: str) -> FactorModel:
    """The model ``name`` from archive tables holding a ``model`` column.

    A model counts as saved only when both sides hold rows for it; names
    match exactly.
    """
    users = user_factors.filter(F.col("model") == F.lit(name)).select("id", "features")
    artists = artist_factors.filter(F.col("model") == F.lit(name)).select("id", "features")
    # One job answers both questions: a row from each side, at most two rows.
    sides = users.select(F.lit("user").alias("side")).limit(1) \
        .union(artists.select(F.lit("artist").alias("side")).limit(1))
    if sides.count() < 2:
        raise ModelNotFoundError(f"model {name!r} not found")
    return FactorModel(name, users, artists)


def describe_model(model: FactorModel) -> DataFrame:
    """One row per side: rows, rank (vector length) and rows holding NaN."""
    def side(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"),
                      F.max(F.size("features")).cast("int").alias("rank"),
                      F.count_if(has_nan(F.col("features"))).alias("nan_rows")) \
            .select(F.lit(model.name).alias("model"), F.lit(label).alias("side"),
                    "rows", "rank", "nan_rows")
    return side(model.users, "user").unionByName(side(model.artists, "artist"))


def model_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/models/{check_model_name(name)}"


def save_model(model: FactorModel, root: str, name: str | None = None,
               started: float | None = None) -> str:
    """Store both sides under ``<root>/models/<name>``; refuse a name in use.

    The ``_model`` record is written after both sides, so readers see either a
    complete model or none, and a save that was interrupted may be repeated
    under the same name. With ``started`` (a ``time.monotonic()`` reading) the
    record also holds the seconds spent up to the save.
    """
    spark = model.users.sparkSession
    name = check_model_name(model.name if name is None else name)
    path = model_path(root, name)
    if is_complete(spark, f"{path}/_model"):
        raise FileExistsError(f"model {name!r} already exists at {path}")
    factors = f"factors-{uuid.uuid4().hex}"
    for side, rows in (("user", model.users), ("artist", model.artists)):
        rows.select(F.col("id").cast("int").alias("id"), "features") \
            .write.mode("errorifexists").parquet(f"{path}/{factors}/{side}")
    elapsed = None if started is None else time.monotonic() - started
    # Of two savers at once, the second finds the record and fails. A record without its
    # completion marker is left from an interrupted save and may be replaced.
    writing = "overwrite" if exists(spark, f"{path}/_model") else "errorifexists"
    spark.createDataFrame([(name, factors, elapsed)], MODEL_RECORD).coalesce(1).write.mode(writing).json(f"{path}/_model")
    if elapsed is not None:
        log.info("model %r trained and saved in %.1f seconds", name, elapsed)
    return path


def load_model(spark: SparkSession, root: str, name: str) -> FactorModel:
    """Load a stored model, or raise ``ModelNotFoundError`` for a missing or partial one."""
    path = model_path(root, name)
    if not is_complete(spark, f"{path}/_model"):
        raise ModelNotFoundError(f"model {name!r} not found under {root}")
    factors = spark.read.schema(MODEL_RECORD).json(f"{path}/_model").first()["factors"]
    return FactorModel(name, spark.read.parquet(f"{path}/{factors}/user"), spark.read.parquet(f"{path}/{factors}/artist"))


def load_mllib_factors(spark: SparkSession, path: str, name: str | None = None) -> FactorModel:
    """Read a model saved in the RDD-based MLlib layout (``data/user``, ``data/product``).

    That layout is what ``MatrixFactorizationModel.save`` writes; the
    DataFrame-based ``ALSModel.load`` cannot read it, but its factor tables
    are plain Parquet with ``id`` and ``features`` (doubles), which the
    scoring operators accept as they are.
    """
    root = path.rstrip("/")
    for side in ("user", "product"):
        if not exists(spark, f"{root}/data/{side}"):
            raise ModelNotFoundError(f"no {side} factors under {root}/data")
    label = name or root.rsplit("/", 1)[-1]

    def side(folder: str) -> DataFrame:
        return spark.read.parquet(folder).select(
            F.col("id").cast("int").alias("id"), "features")

    return FactorModel(label, side(f"{root}/data/user"), side(f"{root}/data/product"))


def load_als_model(path: str, name: str | None = None) -> FactorModel:
    """Read a ``pyspark.ml`` ``ALSModel`` folder as a factor model."""
    from pyspark.ml.recommendation import ALSModel
    fitted = ALSModel.load(path)
    return FactorModel(name or path.rstrip("/").rsplit("/", 1)[-1], fitted.userFactors, fitted.itemFactors)


def train_implicit(plays: DataFrame, rank: int = 10, iterations: int = 5, reg: float = 0.01,
                   alpha: float = 1.0, seed: int = 0, name: str = "trained",
                   blocks: int | None = None) -> FactorModel:
    """Fit implicit-feedback ALS on all play rows (repeated pairs stay separate rows).

    Every parameter is set explicitly: Spark's own defaults are explicit
    feedback, 10 iterations and 0.1 regularisation.

    Each ALS iteration solves the item side and then the user side, so only
    the side solved last is exactly optimal for the other. The objective is
    symmetric in users and artists, so artists are given to ALS as its
    "users": the final half-step then solves every artist vector exactly,
    given the user vectors.

    ``blocks`` is the number of blocks of each side, and so of tasks in each
    half-step; by default as many as the cluster runs at once.
    """
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, alpha=alpha, seed=seed,
              implicitPrefs=True, userCol="artist_id", itemCol="user_id", ratingCol="plays",
              nonnegative=False, coldStartStrategy="drop")
    blocks = blocks or plays.sparkSession.sparkContext.defaultParallelism
    als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    fitted = als.fit(plays.select("user_id", "artist_id", "plays"))
    return FactorModel(name, fitted.itemFactors, fitted.userFactors)


def timed_train(plays: DataFrame, **kwargs) -> tuple[FactorModel, float]:
    """``train_implicit`` and the elapsed seconds."""
    start = time.monotonic()
    model = train_implicit(plays, **kwargs)
    model.users.count()
    return model, time.monotonic() - start


def coverage(plays: DataFrame, user_factors: DataFrame, artist_factors: DataFrame) -> DataFrame:
    """Per model: users, artists and rows of ``plays`` that have usable vectors.

    ``user_factors`` / ``artist_factors`` carry a ``model`` column. The plays
    are first reduced to (user, artist, rows), so the joins touch each pair
    once whatever the number of repeated rows.
    """
    pairs = plays.groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.agg(F.countDistinct("user_id").alias("users"),
                       F.countDistinct("artist_id").alias("artists"),
                       F.sum("n").alias("rows"))
    names = models_with_both_sides(user_factors, artist_factors)
    uok = user_factors.filter(usable(F.col("features"))).join(names, "model", "left_semi") \
        .select("model", F.col("id").cast("int").alias("user_id")).distinct()
    aok = artist_factors.filter(usable(F.col("features"))).join(names, "model", "left_semi") \
        .select("model", F.col("id").cast("int").alias("artist_id")).distinct()
    users = pairs.select("user_id").distinct().join(uok, "user_id") \
        .groupBy("model").agg(F.count(F.lit(1)).alias("covered_users"))
    artists = pairs.select("artist_id").distinct().join(aok, "artist_id") \
        .groupBy("model").agg(F.count(F.lit(1)).alias("covered_artists"))
    rows = pairs.join(uok, "user_id").join(aok, ["model", "artist_id"]) \
        .groupBy("model").agg(F.sum("n").alias("covered_rows"))
    # The totals are one row of three numbers; they travel as literals.
    t = totals.first()
    out = names.select("model", F.lit(t["users"]).cast("long").alias("users"),
                       F.lit(t["artists"]).cast("long").alias("artists"),
                       F.lit(t["rows"] or 0).cast("long").alias("rows"))
    out = out.join(users, "model", "left").join(artists, "model", "left").join(rows, "model", "left")
    return out.select(
        "model", "users", F.coalesce("covered_users", F.lit(0)).cast("long").alias("covered_users"),
        "artists", F.coalesce("covered_artists", F.lit(0)).cast("long").alias("covered_artists"),
        F.col("rows").cast("long").alias("rows"),
        F.coalesce("covered_rows", F.lit(0)).cast("long").alias("covered_rows"))


def user_equations(plays: DataFrame, artists: DataFrame, alpha: float = 1.0,
                   users: DataFrame | None = None) -> tuple[dict[tuple[int, int], float], DataFrame] | None:
    """What the least-squares problem ``A x = b`` of each user is made of; None without artists.

    For user u with rows (artist vector y, plays r), n rows in all:
    ``A = Y'Y + sum(alpha r y y') + reg n I`` and ``b = sum((1 + alpha r) y)``.
    Returned are the upper half of ``Y'Y`` by position and, for each user, the
    columns ``user_id, rows, m<i>_<j>`` (the second term of ``A``) and ``b<i>``.

    ``artists`` has ``artist_id, y``; ``users`` (``user_id``) limits the users.
    With the rank known, every entry of the symmetric sums is an ordinary
    aggregate, so the work is compiled code with map-side partial sums: a user
    with very many rows is summed in parallel.
    """
    rank = artists.agg(F.max(F.size("y"))).first()[0]
    if not rank:
        return None
    pairs_ij = [(i, j) for i in range(rank) for j in range(i, rank)]

    def y(i):
        return F.get(F.col("y"), i).cast("double")

    gram_row = artists.agg(*[F.sum(y(i) * y(j)).alias(f"g{i}_{j}") for i, j in pairs_ij]).first()
    gram = {(i, j): float(gram_row[f"g{i}_{j}"] or 0.0) for i, j in pairs_ij}
    # y y' depends on the artist only, so repeated (user, artist) rows are
    # summed first: n rows with total plays R add alpha R y y' to A and
    # (n + alpha R) y to b.
    rows = plays.groupBy("user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("plays").alias("r")).join(artists, "artist_id")
    if users is not None:
        rows = rows.join(users, "user_id", "left_semi")
    weight = F.lit(float(alpha)) * F.col("r")
    return gram, rows.groupBy("user_id").agg(
        F.sum("n").alias("rows"),
        *[F.sum(y(i) * y(j) * weight).alias(f"m{i}_{j}") for i, j in pairs_ij],
        *[F.sum(y(i) * (F.col("n") + weight)).alias(f"b{i}") for i in range(rank)])


def normal_equation_residuals(plays: DataFrame, model: FactorModel, alpha: float = 1.0,
                              reg: float = 0.01, side: str = "user") -> DataFrame:
    """How far each user vector is from its implicit least-squares solution.

    ``side='artist'`` checks the artist vectors against the user vectors
    instead (the result's id column is then still named ``user_id``).

    With ``A`` and ``b`` as in ``user_equations``, the residual is ``|A x - b| / |b|``.
    """
    if side == "artist":
        flipped = FactorModel(model.name, model.artists, model.users)
        swapped = plays.select(F.col("artist_id").alias("user_id"),
                               F.col("user_id").alias("artist_id"), "plays")
        return normal_equation_residuals(swapped, flipped, alpha, reg, "user")
    if side != "user":
        raise ValueError("side must be 'user' or 'artist'")
    spark = plays.sparkSession
    artists = model.artists.filter(usable(F.col("features"))) \
        .select(F.col("id").cast("int").alias("artist_id"), F.col("features").alias("y"))
    users = model.users.filter(usable(F.col("features"))) \
        .select(F.col("id").cast("int").alias("user_id"), F.col("features").alias("x"))
    found = user_equations(plays, artists, alpha, users.select("user_id"))
    if found is None:
        return spark.createDataFrame([], "user_id int, rows bigint, residual double")
    gram, sums = found
    rank = max(j for _, j in gram) + 1

    def x(j):
        return F.get(F.col("x"), j).cast("double")

    joined = sums.join(users, "user_id")

    def a(i, j):
        lo, hi = min(i, j), max(i, j)
        entry = F.lit(gram[(lo, hi)]) + F.col(f"m{lo}_{hi}")
        return entry + F.lit(float(reg)) * F.col("rows") if i == j else entry

    diffs = [sum((a(i, j) * x(j) for j in range(rank)), F.lit(0.0)) - F.col(f"b{i}")
             for i in range(rank)]
    norm_diff = F.sqrt(sum((d * d for d in diffs), F.lit(0.0)))
    norm_b = F.sqrt(sum((F.col(f"b{i}") * F.col(f"b{i}") for i in range(rank)), F.lit(0.0)))
    return joined.select("user_id", F.col("rows").cast("long").alias("rows"),
                         F.try_divide(norm_diff, norm_b).alias("residual"))
