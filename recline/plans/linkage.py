"""Record-linkage jobs: ingest, preview, count, sample and profile comparison records.

Every job takes the session and the input folder (see ``recline.plans.inputs``)
and returns a DataFrame. Jobs that must leave data behind (typed tables,
quarantine, JSON exports, the profile archive) write below the shared folder
named by ``spark.checkpoint.dir`` unless given an explicit ``out`` path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recline.operators import matching, parsing, profiling, sampling
from recline.operators.parsing import KEPT, LENIENT, LINKAGE_COLUMNS, MALFORMED, SKIPPED, STRICT
from recline.plans.inputs import Inputs
from recline.session import run_dir
from recline.sources.tables import exists, is_complete, write_json_lines

LINE_COLUMNS = ["file", "line_no", "line"]
PART = "part"

# Names and types of the observed profile metrics (one wide row).
_WIDE_FIELDS = ["_records"] + [f"{m}_{i}" for i in range(profiling.N_SCORES)
                               for m in ("count", "missing", "sum", "sumsq", "min", "max")]
_WIDE_SCHEMA = ", ".join(
    f"{f} {'bigint' if f == '_records' or f.startswith(('count_', 'missing_')) else 'double'}"
    for f in _WIDE_FIELDS)


# Types of all columns that ingested tables have, so that an empty table can be read back.
_TYPES = {"file": "string", "line_no": "bigint", "id1": "int", "id2": "int", "scores": "array<double>",
          "matched": "boolean", "user_id": "int", "artist_id": "int", "plays": "double",
          "canonical_id": "int", "name": "string"}


def write_ingested(classified: DataFrame, columns: list[str], out: str, mode: str,
                   source: str, sort_by: list[str] | None = None) -> None:
    """Write typed rows and quarantined lines in one pass.

    Rows land in ``<out>/part=records`` and, in lenient mode, malformed lines
    with their reason in ``<out>/part=quarantine``; readers pick a side by
    partition, so neither side is scanned to read the other. ``sort_by``
    orders rows within each task (after the partition column the writer
    needs first), which clusters row groups for data skipping.
    """
    status = F.col("status")
    if mode == STRICT:
        rows = parsing.kept_rows(classified, columns, STRICT, source).withColumn(PART, F.lit("records"))
    elif mode == LENIENT:
        typed = [F.when(status == KEPT, F.col(c)).alias(c) if c not in ("file", "line_no") else F.col(c)
                 for c in columns]
        rows = classified.filter(status != SKIPPED).select(
            *typed,
            F.when(status == MALFORMED, F.col("line")).alias("line"),
            F.col("reason"),
            F.when(status == KEPT, F.lit("records")).otherwise(F.lit("quarantine")).alias(PART))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    if sort_by:
        rows = rows.sortWithinPartitions(PART, *sort_by)
    rows.write.mode("errorifexists").partitionBy(PART).parquet(out)


def read_records(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """Typed rows written by ``write_ingested``; none when nothing was written."""
    schema = ", ".join(f"{c} {_TYPES[c]}" for c in columns)
    return spark.read.schema(f"{schema}, {PART} string").parquet(out).filter(F.col(PART) == "records").select(*columns)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines written by ``write_ingested`` (``file, line_no, line, reason``)."""
    df = spark.read.schema(f"file string, line_no bigint, line string, reason string, {PART} string").parquet(out)
    return df.filter(F.col(PART) == "quarantine").select("file", "line_no", "line", "reason")


def ingest_linkage(spark: SparkSession, folder: str, mode: str = LENIENT,
                   out: str | None = None) -> DataFrame:
    """Parse linkage lines into typed records, write them and the quarantine, return the records."""
    out = out or run_dir(spark, "ingest_linkage")
    classified = parsing.classify_linkage(Inputs(spark, folder).linkage_lines())
    write_ingested(classified, LINKAGE_COLUMNS, out, mode, "linkage")
    return read_records(spark, out, LINKAGE_COLUMNS)


def drop_header_lines(spark: SparkSession, folder: str, marker: str = parsing.HEADER_MARKER) -> DataFrame:
    """Raw linkage lines without the header lines, wherever they occur."""
    return parsing.drop_headers(Inputs(spark, folder).linkage_lines(), marker).select(*LINE_COLUMNS)


def first_line(spark: SparkSession, folder: str) -> DataFrame:
    """The first raw linkage line in input order, header or not."""
    return sampling.first_rows(Inputs(spark, folder).linkage_lines().select(*LINE_COLUMNS), 1)


def first_record(spark: SparkSession, folder: str) -> DataFrame:
    """The first parsed linkage record in input order."""
    return take_records(spark, folder, 1)


def take_lines(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first min(n, 100) raw lines in input order."""
    return sampling.take_rows(Inputs(spark, folder).linkage_lines().select(*LINE_COLUMNS), n)


def take_records(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first min(n, 100) parsed records in input order."""
    return sampling.first_parsed(Inputs(spark, folder).linkage_lines(), parsing.parse_linkage, n)


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw linkage lines, whatever they hold."""
    return profiling.count_rows(Inputs(spark, folder).linkage_lines(), "lines")


def count_records(spark: SparkSession, folder: str, mode: str = LENIENT,
                  out: str | None = None) -> DataFrame:
    """Number of parsed records; every non-header line is validated.

    Strict mode fails on a malformed line. Lenient mode writes malformed lines
    to the quarantine and counts the records in the same scan, by observing
    the count while the quarantine is written.
    """
    classified = parsing.classify_linkage(Inputs(spark, folder).linkage_lines())
    if mode == STRICT:
        return parsing.kept_rows(classified, ["file"], STRICT, "linkage") \
            .agg(F.count(F.lit(1)).alias("records"))
    out = out or run_dir(spark, "linkage_quarantine")
    seen = Observation("linkage_records")
    classified.observe(seen, F.count_if(F.col("status") == KEPT).alias("records")) \
        .filter(F.col("status") == MALFORMED).select("file", "line_no", "line", "reason") \
        .write.mode("errorifexists").parquet(out)
    return spark.createDataFrame([(int(seen.get["records"]),)], "records bigint")


def sample_lines(spark: SparkSession, folder: str, fraction: float = 1e-6, seed: int = 0) -> DataFrame:
    """Repeatable Bernoulli sample of raw lines."""
    return sampling.sample_fraction(Inputs(spark, folder).linkage_lines().select(*LINE_COLUMNS),
                                    fraction, seed)


def sample_records(spark: SparkSession, folder: str, fraction: float = 1e-6, seed: int = 0) -> DataFrame:
    """Repeatable Bernoulli sample of parsed records."""
    return sampling.sample_fraction(Inputs(spark, folder).linkage(), fraction, seed)


def sample_with_replacement(spark: SparkSession, folder: str, fraction: float = 1e-6,
                            seed: int = 0, raw: bool = False) -> DataFrame:
    """Poisson sample of raw lines (``raw=True``) or parsed records."""
    inputs = Inputs(spark, folder)
    df = inputs.linkage_lines().select(*LINE_COLUMNS) if raw else inputs.linkage()
    return sampling.sample_with_replacement(df, fraction, seed)


def score_stats(spark: SparkSession, folder: str, position: int = 0) -> DataFrame:
    """Count, mean, population deviation, max and min of one score position."""
    return profiling.score_stats(Inputs(spark, folder).linkage(), position)


def score_values(spark: SparkSession, folder: str, position: int = 0) -> DataFrame:
    """Present values of one score position."""
    return profiling.score_values(Inputs(spark, folder).linkage(), position)


def score_cells(spark: SparkSession, folder: str) -> DataFrame:
    """All scores in long form."""
    return profiling.score_cells(Inputs(spark, folder).linkage())


def profile_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-aware profile of the nine scores."""
    return profiling.profile_scores(Inputs(spark, folder).linkage())


def profile_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each block file separately."""
    return profiling.profile_by(Inputs(spark, folder).linkage(), ["file"])


def profile_by_match(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of matched and unmatched pairs."""
    return profiling.profile_by(Inputs(spark, folder).linkage(), ["matched"])


def check_profile(spark: SparkSession, folder: str, enforce: bool = False) -> DataFrame:
    """Present + missing against the record count, from one scan.

    The record count is computed in the same aggregate as the profile, as an
    independent ``count(*)`` of records.
    """
    records = Inputs(spark, folder).linkage()
    wide = records.agg(F.count(F.lit(1)).alias("_records"), *profiling.profile_aggregates())
    profile = profiling.profile_rows(wide, ["_records"])
    return profiling.check_profile(profile, F.col("_records"), enforce)


def full_stats(spark: SparkSession, folder: str, mode: str = LENIENT,
               out: str | None = None) -> DataFrame:
    """The whole profiling job.

    One scan of the raw lines writes the quarantine (lenient mode) while the
    nine-position profile and an independent record count are observed on the
    same rows. The job then asserts present + missing = records at every
    position, writes the profile table and its JSON export, and returns the
    profile.
    """
    out = out or run_dir(spark, "linkage_full_stats")
    classified = parsing.classify_linkage(Inputs(spark, folder).linkage_lines())
    kept = F.col("status") == KEPT
    if mode == STRICT:
        kept = F.when(F.col("status") == MALFORMED, F.raise_error(F.concat(
            F.lit("malformed linkage line "), F.col("file"), F.lit(":"),
            F.col("line_no").cast("string")))).otherwise(kept)
    seen = Observation("linkage_profile")
    observed = classified.observe(
        seen, F.count_if(kept).alias("_records"), *profiling.profile_aggregates(keep=kept))
    observed.filter(F.col("status") == MALFORMED).select("file", "line_no", "line", "reason") \
        .write.mode("errorifexists").parquet(f"{out}/quarantine")
    metrics = seen.get
    records = int(metrics["_records"])
    wide = spark.createDataFrame([tuple(metrics[k] for k in _WIDE_FIELDS)], _WIDE_SCHEMA)
    profile = profiling.profile_rows(wide.filter(F.col("_records") > 0))
    checked = profiling.check_profile(profile, records, enforce=True)
    bad = checked.filter(~F.col("ok")).count()
    if bad:
        raise AssertionError("score profile does not add up to the record count")
    profile.write.mode("errorifexists").parquet(f"{out}/profile")
    stored = spark.read.parquet(f"{out}/profile")
    write_json_lines(profiling.profile_json(stored), f"{out}/profile_json")
    return stored.select(*profiling.PROFILE_COLUMNS)


def export_linkage_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each record as ``{id1, id2, scores, matched}`` with null scores kept; written as JSON lines."""
    out = out or run_dir(spark, "export_linkage_json")
    records = Inputs(spark, folder).linkage()
    doc = F.to_json(F.struct("id1", "id2", "scores", "matched"), {"ignoreNullFields": "false"})
    exported = records.select("file", "line_no", doc.alias("json"))
    exported.write.mode("errorifexists").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_json_lines(stored, f"{out}/json")
    return stored


def export_profile_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The nine profiles in the nested JSON shape, written as JSON lines."""
    out = out or run_dir(spark, "export_profile_json")
    exported = profiling.profile_json(profiling.profile_scores(Inputs(spark, folder).linkage()))
    exported.write.mode("errorifexists").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_json_lines(stored, f"{out}/json")
    return stored


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records occurring more than once verbatim, with copies and first occurrence.

    Grouping on the whole record (scores included; NULL equals NULL in
    grouping) with map-side partial counts; a record repeated very often
    costs one partial row per task.
    """
    records = Inputs(spark, folder).linkage()
    grouped = records.groupBy("id1", "id2", "scores", "matched").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("file", "line_no")).alias("first"))
    return grouped.filter(F.col("copies") > 1).select(
        "id1", "id2", "scores", "matched", "copies",
        F.col("first.file").alias("first_file"), F.col("first.line_no").alias("first_line_no"))


def merge_profiles(spark: SparkSession, folder: str, batches: list[str] | None = None) -> DataFrame:
    """Merge archived profiles of the chosen batches (all by default)."""
    stored = Inputs(spark, folder).score_profiles()
    if batches is not None:
        stored = stored.filter(F.col("batch").isin(list(batches)))
    return profiling.merge_profiles(stored)


def incremental_profile(spark: SparkSession, folder: str, name: str = "incoming",
                        archive: str | None = None) -> DataFrame:
    """Profile newly arrived blocks, append them to the archive under ``name``, merge all.

    The archive starts as a copy of the folder's ``score_profiles`` and is
    extended by append, one nine-row batch at a time; an existing batch name
    is refused before anything is written.
    """
    inputs = Inputs(spark, folder)
    if archive is not None and exists(spark, archive):
        if not is_complete(spark, archive):
            raise ValueError(f"the profile archive {archive} was never completed; name another folder")
        base = spark.read.schema(inputs.score_profiles().schema).parquet(archive)
        seeded = True
    else:
        archive = archive or run_dir(spark, "profile_archive")
        base = inputs.score_profiles()
        seeded = False
    if base.filter(F.col("batch") == F.lit(name)).limit(1).count():
        raise ValueError(f"batch {name!r} already exists in the profile archive")
    fresh = profiling.profile_scores(inputs.linkage()).select(
        F.lit(name).alias("batch"), "position", "count", "missing", "sum", "sum_squares", "min", "max")
    if not seeded:
        base.write.mode("errorifexists").parquet(archive)
    fresh.write.mode("append").parquet(archive)
    stored = spark.read.schema(base.schema).parquet(archive)
    return profiling.merge_profiles(stored)


def score_histogram(spark: SparkSession, folder: str, buckets: int = 10) -> DataFrame:
    """Distribution of each score position over equal-width buckets of [0, 1].

    One row per (position, bucket) that holds values; bucket b covers
    [b / buckets, (b + 1) / buckets), the last bucket includes 1, and values
    outside [0, 1] fall into the nearest end bucket. Missing values are not
    counted (``profile_scores`` reports them).
    """
    cells = profiling.score_cells(Inputs(spark, folder).linkage()).filter(F.col("value").isNotNull())
    bucket = F.least(F.greatest(F.floor(F.col("value") * buckets), F.lit(0)), F.lit(buckets - 1))
    return cells.groupBy("position", bucket.cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("values"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def patient_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every record id with the group of ids that belong to the same patient."""
    return matching.patient_groups(Inputs(spark, folder).linkage())


def classify_pairs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A match probability for every record, from a classifier learnt on the labelled ones.

    About a fifth of the records is held out from training. The classifier is
    stored under ``<out>/classifier``, from where ``PairClassifier.load`` reads
    it to score later blocks. The lines are parsed once, into ``<out>/records``.
    """
    out = out or run_dir(spark, "pair_classifier")
    Inputs(spark, folder).linkage().select("file", "line_no", "id1", "id2", "scores", "matched") \
        .write.mode("errorifexists").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    held = matching.hold_out(records)
    matching.train_pair_classifier(records.where(~held)).save(spark, f"{out}/classifier")
    classifier = matching.PairClassifier.load(spark, f"{out}/classifier")
    return records.select("file", "line_no", "id1", "id2", "matched", held.alias("held_out"),
                          classifier.probability().alias("probability"))


def match_without_labels(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A match probability for every record, learnt from the scores alone.

    The share of matches and the agreement rates of both classes are stored
    under ``<out>/agreement``.
    """
    out = out or run_dir(spark, "agreement_model")
    records = Inputs(spark, folder).linkage()
    model = matching.train_agreement_model(records)
    model.save(spark, f"{out}/agreement")
    return records.select("file", "line_no", "id1", "id2", model.probability().alias("probability"))
