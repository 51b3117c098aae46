"""Per-user rankings: most played artists and factor-model recommendations.

``top_played`` is a ``row_number`` window with a ``<= k`` filter. Spark plans
it with a partial ``WindowGroupLimit`` before the shuffle, so every task
forwards at most k rows per user; a user who owns a large share of all rows
costs k rows per task, not all of their rows in one task.

``top_scored`` finds each user's best-scoring artists through cells of nearby
artist vectors (see ``best_products``): a user meets only the cells that can hold
one of their n best. A ``row_number`` cut merges what the cells give.

``block_pairs`` is for work that needs every score: users and artists are hashed
into bounded blocks, and every user block meets every artist block once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recline.functions.vectors import usable
from recline.operators.best_products import candidates

RANK_COLUMNS = ["user_id", "rank", "artist_id", "score"]
TOP_PLAYED_COLUMNS = ["user_id", "rank", "artist_id", "plays"]

# Users and artists per block. Every user block meets every artist block once,
# so bigger blocks ship fewer copies of each side; a block pair is scored
# CHUNK_ROWS users at a time, which bounds the score matrix in memory.
USER_BLOCK = 4096
ARTIST_BLOCK = 32768
CHUNK_ROWS = 256
ARTIST_CELL = 4096  # artists in a cell of nearby vectors, on average


def top_played(plays: DataFrame, k: int = 5) -> DataFrame:
    """Each user's k rows with most plays, ties by lower artist id; rank 1..k."""
    order = Window.partitionBy("user_id").orderBy(
        F.desc("plays"), F.asc("artist_id"), F.asc("file"), F.asc("line_no"))
    return plays.withColumn("rank", F.row_number().over(order)) \
        .filter(F.col("rank") <= int(k)).select(*TOP_PLAYED_COLUMNS)


def rerank(df: DataFrame, n: int, by: str = "score") -> DataFrame:
    """Keep each user's n best rows by descending ``by``, ties by lower artist id."""
    order = Window.partitionBy("user_id").orderBy(F.desc(by), F.asc("artist_id"))
    return df.withColumn("rank", F.row_number().over(order)) \
        .filter(F.col("rank") <= int(n)).select(*RANK_COLUMNS)


def _blocks(df: DataFrame, count: int, size: int, prefix: str) -> tuple[DataFrame, int]:
    n_blocks = max(1, math.ceil(count / size))
    blocked = df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
    grouped = blocked.groupBy("block").agg(
        F.collect_list(F.struct("id", "features")).alias("members"))
    # Vectors travel as one flat array per block (row-major, one row per id).
    return grouped.select(
        F.col("block").alias(f"{prefix}b"),
        F.col("members.id").alias(f"{prefix}ids"),
        F.flatten(F.col("members.features")).alias(f"{prefix}vecs"),
    ), n_blocks


# User vectors, counted once for each artist block, up to which they may be broadcast.
REPEATED_ROWS = 500_000


def task_count(spark, user_blocks: int, artist_blocks: int) -> int:
    """Tasks for all pairs of blocks: they grow with the data, not with its square."""
    return min(user_blocks * artist_blocks,
               max(8 * spark.sparkContext.defaultParallelism, user_blocks + artist_blocks))


def block_pairs(user_factors: DataFrame, artist_factors: DataFrame, exclude: DataFrame | None = None,
                user_block: int = USER_BLOCK, artist_block: int = ARTIST_BLOCK) -> tuple[DataFrame, int, int] | None:
    """Every block of users beside every block of artists, with the numbers of blocks; None if a side is empty.

    A row has the user block's number ``ub``, ids and vectors of both blocks
    (``uids, uvecs, aids, avecs``) and the excluded pairs among them (``hu, ha``).
    Vectors holding NaN are ignored.
    """
    users = user_factors.filter(usable(F.col("features"))).select(
        F.col("id").cast("int").alias("id"), "features")
    artists = artist_factors.filter(usable(F.col("features"))).select(
        F.col("id").cast("int").alias("id"), "features")
    sizes = users.select(F.lit(1).alias("u"), F.lit(0).alias("a")) \
        .union(artists.select(F.lit(0).alias("u"), F.lit(1).alias("a"))) \
        .agg(F.sum("u").alias("u"), F.sum("a").alias("a")).first()
    n_users, n_artists = sizes["u"] or 0, sizes["a"] or 0
    if n_users == 0 or n_artists == 0:
        return None
    ublocks, nu = _blocks(users, n_users, user_block, "u")
    ablocks, na = _blocks(artists, n_artists, artist_block, "a")
    repeated = ublocks.withColumn("ab", F.explode(F.sequence(F.lit(0), F.lit(na - 1))))
    if n_users * na > REPEATED_ROWS:  # the optimizer's estimate does not see the repetition
        repeated = repeated.hint("merge")
    pairs = repeated.join(ablocks, "ab")
    if exclude is not None:
        heard = exclude.select(F.col("user_id").alias("u"), F.col("artist_id").alias("a")).distinct() \
            .withColumn("ub", F.pmod(F.xxhash64(F.col("u")), F.lit(nu)).cast("int")) \
            .withColumn("ab", F.pmod(F.xxhash64(F.col("a")), F.lit(na)).cast("int")) \
            .groupBy("ub", "ab").agg(F.collect_list(F.struct("u", "a")).alias("heard"))
        pairs = pairs.join(heard, ["ub", "ab"], "left")
    else:
        pairs = pairs.withColumn("heard", F.lit(None).cast("array<struct<u:int,a:int>>"))
    return pairs.select("ub", "uids", "uvecs", "aids", "avecs",
                        F.col("heard.u").alias("hu"), F.col("heard.a").alias("ha")), nu, na


def top_scored(user_factors: DataFrame, artist_factors: DataFrame, n: int,
               exclude: DataFrame | None = None,
               user_block: int = 4 * USER_BLOCK, artist_block: int = ARTIST_CELL,
               chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each user's n artists with the highest dot product, ranked 1..n.

    ``user_factors`` and ``artist_factors`` have ``id, features``; vectors
    holding NaN are ignored. ``exclude`` (``user_id, artist_id``) lists pairs
    that must not be recommended. Ties go to the lower artist id.
    """
    spark = user_factors.sparkSession
    users, artists = (side.filter(usable(F.col("features"))).select(F.col("id").cast("int").alias("id"), "features")
                      for side in (user_factors, artist_factors))
    found = candidates(users, artists, int(n), exclude, user_block, artist_block, int(chunk_rows)) if n > 0 else None
    if found is None:
        return spark.createDataFrame([], "user_id int, rank int, artist_id int, score double")
    return rerank(found, n)


def exclude_known(recs: DataFrame, known: DataFrame) -> DataFrame:
    """Drop recommendations of (user, artist) pairs present in ``known``."""
    return recs.join(known.select("user_id", "artist_id").distinct(), ["user_id", "artist_id"],
                     "left_anti")
