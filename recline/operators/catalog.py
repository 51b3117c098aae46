"""Artist catalog: names, aliases and the replacement of misspelt ids.

All of these reduce or join by artist id. The reductions are order-aware
aggregates (``min_by`` / ``max_by`` over ``(file, line_no)``), which Spark
evaluates map-side first, so a repeated id never gathers its rows in one task.
Joins carry no broadcast hint: the optimizer broadcasts the alias or name
table only while its measured size stays under
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides
(adaptive execution splits the partitions of popular artists).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recline.session import cut_lineage


def _order():
    return F.struct("file", "line_no")


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """One preferred id per misspelt id: the target of its last line in input order.

    Chains are not followed; self mappings are kept.
    """
    return aliases.groupBy("artist_id").agg(
        F.max_by("canonical_id", _order()).alias("canonical_id"))


def canonicalize(plays: DataFrame, resolved: DataFrame | None) -> DataFrame:
    """Replace each aliased artist id by its preferred id, one hop only.

    Every play row is kept exactly once (a left join on a key that is unique
    on the alias side). ``resolved=None`` leaves the plays unchanged.
    """
    if resolved is None:
        return plays
    cols = plays.columns
    joined = plays.join(resolved.withColumnRenamed("canonical_id", "_target"), "artist_id", "left")
    return joined.select(*[
        F.coalesce(F.col("_target"), F.col("artist_id")).alias("artist_id") if c == "artist_id"
        else F.col(c) for c in cols])


def first_names(artists: DataFrame) -> DataFrame:
    """One name per artist id: the name of its first line in input order."""
    return artists.groupBy("artist_id").agg(F.min_by("name", _order()).alias("name"))


def lookup_artist(artists: DataFrame, artist_id: int) -> DataFrame:
    """The first recorded name of one id; no row when the id is unknown."""
    return first_names(artists.filter(F.col("artist_id") == F.lit(int(artist_id))))


def with_artist_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Attach ``name`` to every row by artist id; rows without a name keep NULL."""
    return df.join(names.select("artist_id", "name"), "artist_id", "left") \
        .select(*df.columns, "name")


def alias_chain_report(resolved: DataFrame) -> DataFrame:
    """Aliases whose preferred id is itself aliased, with the id it points to next."""
    nxt = resolved.select(F.col("artist_id").alias("canonical_id"),
                          F.col("canonical_id").alias("next_id"))
    return resolved.filter(F.col("artist_id") != F.col("canonical_id")) \
        .join(nxt, "canonical_id").select("artist_id", "canonical_id", "next_id")


def resolve_alias_chains(resolved: DataFrame) -> DataFrame:
    """Follow every alias chain to its end; flag chains that loop.

    Pointer doubling: after round r each id knows where it stands after up to
    2^r replacements and whether it has stopped, so a chain of length L needs
    about log2(L) self-joins of the alias table. A round in which no walk
    stops proves that every walk still running loops: on a chain that is
    still running, some id is always exactly one round from its end.
    """
    edges = resolved.filter(F.col("artist_id") != F.col("canonical_id")) \
        .select(F.col("artist_id").alias("src"), F.col("canonical_id").alias("dst"))
    sources = edges.select(F.col("src").alias("p"), F.lit(False).alias("p_done"))
    state = resolved.select("artist_id") \
        .join(edges.withColumnRenamed("src", "artist_id"), "artist_id", "left") \
        .select("artist_id",
                F.coalesce("dst", "artist_id").alias("p"),
                F.when(F.col("dst").isNull(), 0).otherwise(1).alias("hops"))
    state = state.join(sources, "p", "left") \
        .select("artist_id", "p", "hops", F.coalesce("p_done", F.lit(True)).alias("done"))
    state = cut_lineage(state)
    running = state.filter(~F.col("done")).count()
    while running:
        ahead = state.select(F.col("artist_id").alias("p"), F.col("p").alias("p2"),
                             F.col("hops").alias("h2"), F.col("done").alias("d2"))
        step = cut_lineage(state.join(ahead, "p", "left").select(
            "artist_id",
            F.when(F.col("done"), F.col("p")).otherwise(F.col("p2")).alias("p"),
            F.when(F.col("done"), F.col("hops")).otherwise(F.col("hops") + F.col("h2")).alias("hops"),
            F.when(F.col("done"), F.lit(True)).otherwise(F.col("d2")).alias("done"),
        ))
        still = step.filter(~F.col("done")).count()
        state = step
        if still == running:
            break
        running = still
    return state.select(
        "artist_id",
        F.when(F.col("done"), F.col("p")).cast("int").alias("final_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
        (~F.col("done")).alias("cyclic"),
    )


def name_key(name) -> Column:
    """What makes names of one artist equal: lower case, single spaces, no leading "the" before another word."""
    spaced = F.regexp_replace(F.lower(name), r"(?U)\s+", " ")
    return F.regexp_replace(spaced, "^the (?=[^ ])", "")


def suggest_aliases(names: DataFrame, resolved: DataFrame, totals: DataFrame) -> DataFrame:
    """``artist_id, name, suggested_id, suggested_name, plays`` for ids that share their artist's name.

    Of the ids with one name, the most played is suggested to the others (ties:
    the lower id). ``names`` has ``artist_id, name``, ``totals`` has ``artist_id,
    plays``. Ids without a name and those that an alias already replaces take no part.
    """
    replaced = resolved.where("artist_id <> canonical_id").select("artist_id")
    artists = names.where(F.col("name") != "").join(replaced, "artist_id", "left_anti").join(totals, "artist_id", "left") \
        .select("artist_id", "name", F.coalesce("plays", F.lit(0.0)).alias("plays"), name_key("name").alias("key"))
    # Reduced in every task first, so that a name held by very many ids never gathers in one.
    best = artists.groupBy("key").agg(
        F.max_by(F.struct("artist_id", "name"), F.struct("plays", -F.col("artist_id"))).alias("best"),
        F.count(F.lit(1)).alias("ids")).where("ids > 1")
    return artists.join(best, "key").where(F.col("artist_id") != F.col("best.artist_id")).select(
        "artist_id", "name", F.col("best.artist_id").alias("suggested_id"), F.col("best.name").alias("suggested_name"), "plays")
