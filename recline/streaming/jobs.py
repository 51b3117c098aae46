"""Continuous versions of the ingest, profile, ranking and catalog jobs.

Input files land in a folder as line tables (``file, modified_at, line_no,
line``, one Parquet file per arriving input file). Every job reads that
folder with Structured Streaming's file source, with the line schema declared
(never inferred), and records its progress in a checkpoint folder, so a stop
and a restart continue after the last committed batch. ``trigger`` decides
how a call runs: ``availableNow`` processes what has landed and returns, a
processing-time interval keeps the query running.

Exactly-once outputs come from two mechanisms:

* typed tables are appended through the Parquet file sink, whose commit log
  lists every file once, whatever the number of restarts;
* state-like results (running profile, top-k per user, name and alias
  tables) are published per micro-batch through ``EpochLog`` as partial
  states that merge associatively, so the current table is a merge of all
  committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recline.operators import catalog, parsing, profiling, ranking
from recline.operators.parsing import KEPT, LINKAGE_COLUMNS, MALFORMED, PLAY_COLUMNS
from recline.session import cut_lineage
from recline.sources.lines import LINE_SCHEMA
from recline.streaming.epochs import EpochLog

PART = "part"


def read_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of line rows from the files landing in ``landing`` (oldest file first)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing)


def start(writer, trigger: str | None) -> StreamingQuery:
    if trigger in (None, "availableNow"):
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def finish(query: StreamingQuery, trigger: str | None) -> StreamingQuery:
    if trigger in (None, "availableNow"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _typed_with_quarantine(classified: DataFrame, columns: list[str]) -> DataFrame:
    status = F.col("status")
    typed = [F.when(status == KEPT, F.col(c)).alias(c) if c not in ("file", "line_no") else F.col(c)
             for c in columns]
    return classified.filter(status != parsing.SKIPPED).select(
        *typed,
        F.when(status == MALFORMED, F.col("line")).alias("line"),
        F.col("reason"),
        F.when(status == KEPT, F.lit("records")).otherwise(F.lit("quarantine")).alias(PART))


def _append_files(df: DataFrame, out: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint).partitionBy(PART).option("path", out)
    return finish(start(writer, trigger), trigger)


def stream_ingest_plays(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None, trigger: str | None = None) -> StreamingQuery:
    """Parse arriving play files into the typed play table (lenient, with quarantine)."""
    classified = parsing.classify_plays(read_line_stream(spark, landing, files_per_batch))
    return _append_files(_typed_with_quarantine(classified, PLAY_COLUMNS), out, checkpoint, trigger)


def stream_ingest_linkage(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None, trigger: str | None = None) -> StreamingQuery:
    """Parse arriving linkage blocks into the typed record table (headers dropped)."""
    classified = parsing.classify_linkage(read_line_stream(spark, landing, files_per_batch))
    return _append_files(_typed_with_quarantine(classified, LINKAGE_COLUMNS), out, checkpoint, trigger)


def stream_canonicalize_plays(spark: SparkSession, landing: str, resolved_aliases: DataFrame,
                              out: str, checkpoint: str, files_per_batch: int | None = None,
                              trigger: str | None = None) -> StreamingQuery:
    """Parse arriving play files, replace aliased artist ids (one hop) and append.

    ``resolved_aliases`` is a static table joined to every micro-batch; it is
    materialised once at the start, so batches do not derive it again.
    """
    aliases = cut_lineage(resolved_aliases)
    classified = parsing.classify_plays(read_line_stream(spark, landing, files_per_batch))
    canonical = catalog.canonicalize(classified, aliases)
    return _append_files(_typed_with_quarantine(canonical, PLAY_COLUMNS), out, checkpoint, trigger)


def read_stream_table(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """Committed typed rows of a stream sink (``part=records``)."""
    return spark.read.parquet(out).filter(F.col(PART) == "records").select(*columns)


def read_stream_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Committed quarantined lines of a stream sink."""
    return spark.read.parquet(out).filter(F.col(PART) == "quarantine") \
        .select("file", "line_no", "line", "reason")


# ---------------------------------------------------------------- running profile

_PROFILE_SCHEMA = ("position int, count bigint, missing bigint, mean double, sum double, "
                   "sum_squares double, min double, max double")


def stream_profile_linkage(spark: SparkSession, landing: str, out: str, checkpoint: str,
                           files_per_batch: int | None = None, trigger: str | None = None) -> StreamingQuery:
    """Keep the nine-position profile of all arrived records up to date.

    The running totals are a streaming aggregation whose state lives in the
    checkpoint; after each micro-batch the complete nine rows are published.
    """
    records = parsing.parse_linkage(read_line_stream(spark, landing, files_per_batch))
    totals = records.agg(F.count(F.lit(1)).alias("_records"), *profiling.profile_aggregates())
    log = EpochLog(spark, out)

    def publish(batch: DataFrame, epoch: int) -> None:
        log.write(epoch, profiling.profile_rows(batch.filter(F.col("_records") > 0)))

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", checkpoint)
    return finish(start(writer, trigger), trigger)


def read_stream_profile(spark: SparkSession, out: str) -> DataFrame:
    """The latest published profile."""
    log = EpochLog(spark, out)
    paths = log.paths()
    if not paths:
        return spark.createDataFrame([], _PROFILE_SCHEMA)
    return spark.read.schema(_PROFILE_SCHEMA).parquet(f"{paths[-1]}/data")


# ---------------------------------------------------------------- mergeable per-batch states

_TOP_SCHEMA = "user_id int, artist_id int, plays double, file string, line_no bigint"


def stream_top_played(spark: SparkSession, landing: str, resolved_aliases: DataFrame, out: str,
                      checkpoint: str, k: int = 5, files_per_batch: int | None = None,
                      trigger: str | None = None) -> StreamingQuery:
    """Keep every user's k most played artists current as play files arrive.

    Each micro-batch publishes its own per-user top k (cut before any shuffle
    by a partial window limit); the top k of all published lists is the top
    k of all plays, because a row outside a batch's top k can never enter
    the overall top k. The static alias table is materialised once at the start.
    """
    plays = parsing.parse_plays(read_line_stream(spark, landing, files_per_batch))
    log = EpochLog(spark, out)
    aliases = cut_lineage(resolved_aliases)

    def publish(batch: DataFrame, epoch: int) -> None:
        canonical = catalog.canonicalize(batch, aliases)
        log.write(epoch, _top_rows(canonical, k))

    writer = plays.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return finish(start(writer, trigger), trigger)


def _top_rows(plays: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("user_id").orderBy(
        F.desc("plays"), F.asc("artist_id"), F.asc("file"), F.asc("line_no"))
    return plays.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= k) \
        .select("user_id", "artist_id", "plays", "file", "line_no")


def read_stream_top_played(spark: SparkSession, out: str, k: int = 5) -> DataFrame:
    """Current top k per user over all committed batches."""
    return ranking.top_played(EpochLog(spark, out).read(_TOP_SCHEMA), k)


_NAME_SCHEMA = "artist_id int, name string, file string, line_no bigint"
_ALIAS_SCHEMA = "artist_id int, canonical_id int, file string, line_no bigint"
_QUARANTINE_SCHEMA = "file string, line_no bigint, line string, reason string"


def upsert_artist_names(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None, trigger: str | None = None) -> StreamingQuery:
    """Merge arriving artist files into the name table; the earliest line of an id wins.

    Batches publish their earliest line per id; the table keeps, per id, the
    earliest over all batches, so the arrival order of files does not matter.
    """
    lines = read_line_stream(spark, landing, files_per_batch)
    log = EpochLog(spark, out)

    def publish(batch: DataFrame, epoch: int) -> None:
        artists = parsing.parse_artists(batch)
        first = artists.groupBy("artist_id").agg(F.min(F.struct("file", "line_no", "name")).alias("w"))
        log.write(epoch, first.select("artist_id", "w.name", "w.file", "w.line_no"))

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return finish(start(writer, trigger), trigger)


def read_artist_names(spark: SparkSession, out: str) -> DataFrame:
    """The merged name table: one name per id, from its earliest line."""
    return catalog.first_names(EpochLog(spark, out).read(_NAME_SCHEMA))


def upsert_aliases(spark: SparkSession, landing: str, out: str, checkpoint: str,
                   files_per_batch: int | None = None, trigger: str | None = None) -> StreamingQuery:
    """Merge arriving alias files into the alias table; the latest line of an id wins.

    Malformed lines of each batch are published to the quarantine.
    """
    lines = read_line_stream(spark, landing, files_per_batch)
    log = EpochLog(spark, out)
    quarantine = EpochLog(spark, f"{out}/_quarantine")

    def publish(batch: DataFrame, epoch: int) -> None:
        classified = parsing.classify_aliases(batch)
        aliases = parsing.kept_rows(classified, parsing.ALIAS_COLUMNS)
        last = aliases.groupBy("artist_id").agg(
            F.max(F.struct("file", "line_no", "canonical_id")).alias("w"))
        quarantine.write(epoch, parsing.quarantine_rows(classified))
        log.write(epoch, last.select("artist_id", "w.canonical_id", "w.file", "w.line_no"))

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return finish(start(writer, trigger), trigger)


def read_aliases(spark: SparkSession, out: str) -> DataFrame:
    """The merged alias table: one target per id, from its latest line."""
    return catalog.resolve_aliases(EpochLog(spark, out).read(_ALIAS_SCHEMA))


def read_alias_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return EpochLog(spark, f"{out}/_quarantine").read(_QUARANTINE_SCHEMA)
