"""Music jobs: clean plays, artists and aliases; prepare the training table;
summarise, sample and rank plays; train, store and check recommenders.

Every job takes the session and the input folder (see ``recline.plans.inputs``).
The prepared training table is built once per input folder below the shared
folder and reused by later jobs and reruns.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recline.operators import catalog, closed_form, evaluation, models, parsing, ranking, recommend, sampling, similarity
from recline.operators.parsing import LENIENT, PLAY_COLUMNS
from recline.plans.inputs import Inputs
from recline.plans.linkage import read_records, write_ingested
from recline.session import cut_lineage, run_dir, stable_dir
from recline.sources.lines import LINE_COLUMNS
from recline.sources.tables import exists, is_complete, write_json_lines, write_text_lines
from recline.sources.versioned import VersionedTable


# ---------------------------------------------------------------- ingest

def ingest_plays(spark: SparkSession, folder: str, mode: str = LENIENT,
                 out: str | None = None) -> DataFrame:
    """Parse play lines into typed rows; write them with the quarantine; return the rows."""
    out = out or run_dir(spark, "ingest_plays")
    write_ingested(parsing.classify_plays(Inputs(spark, folder).play_lines()),
                   PLAY_COLUMNS, out, mode, "play")
    return read_records(spark, out, PLAY_COLUMNS)


def ingest_artists(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse artist lines into typed rows (unusable lines dropped); write and return them."""
    out = out or run_dir(spark, "ingest_artists")
    Inputs(spark, folder).artists().write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(*parsing.ARTIST_COLUMNS)


def ingest_aliases(spark: SparkSession, folder: str, mode: str = LENIENT,
                   out: str | None = None) -> DataFrame:
    """Parse alias lines into typed rows; write them with the quarantine; return the rows."""
    out = out or run_dir(spark, "ingest_aliases")
    write_ingested(parsing.classify_aliases(Inputs(spark, folder).alias_lines()),
                   parsing.ALIAS_COLUMNS, out, mode, "alias")
    return read_records(spark, out, parsing.ALIAS_COLUMNS)


# ---------------------------------------------------------------- prepared plays

# The files of the plays and of the aliases as they were when a part was written.
STATE = "plays string, aliases string"


def prepared_table(spark: SparkSession, folder: str, path: str | None = None) -> VersionedTable:
    """The versioned prepared-play table of an input folder."""
    return VersionedTable(spark, path or stable_dir(spark, "prepared_plays", folder.rstrip("/")))


def _input_state(spark: SparkSession, path: str) -> str:
    """One number for the files of an input table as they are now, from their sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.xxhash64("length", "modificationTime").cast("decimal(38,0)").alias("file")).agg(
        F.coalesce(F.sum("file"), F.lit(0)).cast("string")).first()[0]


def _play_files(lines: DataFrame) -> DataFrame:
    """The files of a line table with their time and number of lines."""
    return lines.groupBy("file").agg(F.max("modified_at").alias("modified_at"), F.count(F.lit(1)).alias("lines"))


def _write_prepared(inputs: Inputs, out: str, lines: DataFrame, state: tuple[str, str]) -> None:
    """Write one part of the prepared table: its rows, quarantine, list of files and the state of the inputs."""
    canonical = catalog.canonicalize(parsing.classify_plays(lines), inputs.resolved_aliases())
    write_ingested(canonical, PLAY_COLUMNS, f"{out}/plays", LENIENT, "play", sort_by=["user_id", "artist_id"])
    _play_files(lines).write.parquet(f"{out}/files")
    inputs.spark.createDataFrame([state], STATE).coalesce(1).write.parquet(f"{out}/inputs")


def _arrived_lines(spark: SparkSession, parts: list[str]) -> DataFrame | None:
    """Lines that came to the table from elsewhere than the input folder, with their ``batch``; None without any."""
    paths = [f"{part}/arrived" for part in parts if exists(spark, f"{part}/arrived")]
    return spark.read.parquet(*paths) if paths else None


def prepare_plays(spark: SparkSession, folder: str, refresh: bool = False,
                  path: str | None = None) -> DataFrame:
    """The training table: lenient plays with aliases applied one hop.

    Built once and then reused, also by later applications: while the input
    files stay the same, a committed build is read back without touching the
    raw lines. Play files that arrived since are parsed alone and appended as a
    new part. Changed aliases concern rows already prepared, so they (like a
    changed or missing play file, or ``refresh=True``) trigger a new build.
    Plays added by ``append_arrived_plays`` stay part of the table.

    A build writes the prepared rows together with the malformed play lines
    (one pass over the plays), the malformed alias lines and the list of its
    files. Rows are sorted by user and artist within each task before writing
    (a local sort, no shuffle), so row-group statistics let per-user reads skip
    most of the table.
    """
    table = prepared_table(spark, folder, path)
    inputs = Inputs(spark, folder)
    now = (_input_state(spark, inputs.path("play_lines")), _input_state(spark, inputs.path("alias_lines")))
    parts = table.current_parts()
    arrived = _arrived_lines(spark, parts)

    def build(out: str) -> None:
        lines = inputs.play_lines().select(*LINE_COLUMNS)
        if arrived is not None:
            arrived.write.parquet(f"{out}/arrived")
            elsewhere = spark.read.parquet(f"{out}/arrived").join(lines.select("file").distinct(), "file", "left_anti")
            lines = lines.unionByName(elsewhere.select(*LINE_COLUMNS))
        _write_prepared(inputs, out, lines, now)
        parsing.quarantine_rows(parsing.classify_aliases(inputs.alias_lines())) \
            .write.mode("errorifexists").parquet(f"{out}/alias_quarantine")

    if refresh or not parts:
        return _prepared_rows(spark, [table.build(build)])
    then = spark.read.schema(STATE).parquet(f"{parts[-1]}/inputs").first()
    if then["aliases"] != now[1]:
        return _prepared_rows(spark, [table.build(build)])
    if then["plays"] == now[0]:
        return _prepared_rows(spark, parts)
    known = spark.read.parquet(*[f"{p}/files" for p in parts])
    present = _play_files(inputs.play_lines())
    own = known if arrived is None else known.join(arrived.select("file").distinct(), "file", "left_anti")
    if not own.join(present, own.columns, "left_anti").isEmpty():
        return _prepared_rows(spark, [table.build(build)])
    fresh = inputs.play_lines().join(known.select("file").distinct(), "file", "left_anti").select(*LINE_COLUMNS)
    return _prepared_rows(spark, table.extend(lambda out: _write_prepared(inputs, out, fresh, now)))


def append_arrived_plays(spark: SparkSession, folder: str, lines: DataFrame, batch: str,
                         path: str | None = None) -> None:
    """Add play lines from elsewhere than the input folder to its prepared table, as a part named ``batch``.

    The lines are kept with the table, so later aliases reach them too. A batch
    that the table already holds, also within a later build, is not added
    again. The table must exist (``prepare_plays``) and have one writer at a time.
    """
    table = prepared_table(spark, folder, path)
    parts = table.current_parts()
    arrived = _arrived_lines(spark, parts)
    if arrived is not None and not arrived.where(F.col("batch") == batch).isEmpty():
        return
    state = spark.read.schema(STATE).parquet(f"{parts[-1]}/inputs").first()

    def write(out: str) -> None:
        lines.select(*LINE_COLUMNS, F.lit(batch).alias("batch")).write.parquet(f"{out}/arrived")
        _write_prepared(Inputs(spark, folder), out, spark.read.parquet(f"{out}/arrived").select(*LINE_COLUMNS), tuple(state))

    table.extend(write)


def _prepared_rows(spark: SparkSession, parts: list[str]) -> DataFrame:
    """Prepared rows of all parts of a build (each part is its own partitioned table)."""
    frames = [read_records(spark, f"{p}/plays", PLAY_COLUMNS) for p in parts]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def refresh_prepared_plays(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Bring the prepared table up to date with its inputs and return it.

    Newly arrived play files are appended; new aliases rebuild the table, so the
    result always equals a full build (see ``prepare_plays``).
    """
    return prepare_plays(spark, folder, path=path)


def canonicalize_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed plays with aliased artist ids replaced, one hop, without writing."""
    return Inputs(spark, folder).canonical_plays().select(*PLAY_COLUMNS)


def merge_repeated_plays(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (user, artist) with summed plays and the number of rows merged."""
    return prepare_plays(spark, folder).groupBy("user_id", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("rows"))


def plays_since(spark: SparkSession, folder: str,
                since: dt.datetime | str = "1970-01-01 00:00:00") -> DataFrame:
    """Lenient plays of files modified strictly after ``since``.

    The filter is on ``modified_at``, which is constant per file, so a file
    is taken wholly or not at all, and Parquet statistics skip older files.
    """
    lines = Inputs(spark, folder).play_lines()
    bound = F.lit(since).cast("timestamp")
    return parsing.parse_plays(lines.filter(F.col("modified_at") > bound))


def write_plays_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepared plays as ``user artist count`` lines, written as a text folder."""
    out = out or run_dir(spark, "plays_text")
    plays = prepare_plays(spark, folder)
    lines = plays.select("file", "line_no", F.concat_ws(
        " ", F.col("user_id").cast("string"), F.col("artist_id").cast("string"),
        F.col("plays").cast("bigint").cast("string")).alias("line"))
    lines.write.mode("errorifexists").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_text_lines(stored, f"{out}/text")
    return stored


def export_plays_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepared plays as ``{user, product, rating}`` JSON lines."""
    out = out or run_dir(spark, "export_plays_json")
    recommend.plays_json(prepare_plays(spark, folder)).write.mode("errorifexists").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_json_lines(stored, f"{out}/json")
    return stored


# ---------------------------------------------------------------- catalog

def resolve_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """One preferred id per misspelt id; the last line wins."""
    return Inputs(spark, folder).resolved_aliases()


def alias_chain_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aliases whose target is itself aliased."""
    return catalog.alias_chain_report(Inputs(spark, folder).resolved_aliases())


def resolve_alias_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Final preferred id of every misspelt id, with cycles flagged."""
    return catalog.resolve_alias_chains(Inputs(spark, folder).resolved_aliases())


def artist_first_names(spark: SparkSession, folder: str) -> DataFrame:
    """One name per artist id: the first recorded one."""
    return Inputs(spark, folder).artist_names()


def artist_lookup(spark: SparkSession, folder: str, artist_id: int | None = None) -> DataFrame:
    """The first recorded name of one artist id (no row when unknown).

    Without an id, the id of the first artist line in input order is looked up.
    """
    artists = Inputs(spark, folder).artists()
    if artist_id is None:
        first = sampling.first_rows(artists, 1).select("artist_id").first()
        if first is None:
            return artists.select("artist_id", "name").limit(0)
        artist_id = first[0]
    return catalog.lookup_artist(artists, artist_id)


def export_artists_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Artists as ``{id, name}`` JSON objects (first recorded name), written as JSON lines."""
    out = out or run_dir(spark, "export_artists_json")
    names = Inputs(spark, folder).artist_names()
    doc = F.to_json(F.struct(F.col("artist_id").alias("id"), "name"), {"ignoreNullFields": "false"})
    names.select("artist_id", doc.alias("json")).write.mode("errorifexists").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_json_lines(stored, f"{out}/json")
    return stored


def plays_with_artist_names(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared plays with the first recorded name of their artist (NULL when none).

    Each task holds its share of the names and passes the plays by them. A merge
    join would sort all plays of a popular artist in one task.
    """
    return catalog.with_artist_names(prepare_plays(spark, folder),
                                     Inputs(spark, folder).artist_names().hint("shuffle_hash"))


def unnamed_artist_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Artists of the prepared plays without any name line, with their rows, users and plays."""
    plays = prepare_plays(spark, folder)
    # Aggregated before the join, so a popular artist's rows never meet in one task.
    per_pair = plays.groupBy("artist_id", "user_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("plays").alias("plays"))
    totals = per_pair.groupBy("artist_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("users"), F.sum("plays").alias("plays"))
    named = Inputs(spark, folder).artist_names().select("artist_id")
    return totals.join(named, "artist_id", "left_anti")


def artist_play_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per preferred artist id: listeners, rows, total plays and name.

    Plays are aggregated per (artist, user) first, so the distinct-listener
    count works on pairs, not on raw rows.
    """
    plays = prepare_plays(spark, folder)
    per_pair = plays.groupBy("artist_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("plays").alias("plays"))
    totals = per_pair.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("rows").alias("rows"), F.sum("plays").alias("plays"))
    return catalog.with_artist_names(totals, Inputs(spark, folder).artist_names()) \
        .select("artist_id", "name", "listeners", "rows", "plays")


# ---------------------------------------------------------------- summaries

def play_data_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, users, artists (before and after alias replacement), pairs and total plays.

    Two scans: the raw lines give the line count and the distinct raw artists
    of valid lines in one pass; the prepared table, reduced to (user, artist)
    pairs first, gives the rest.
    """
    classified = parsing.classify_plays(Inputs(spark, folder).play_lines())
    raw = classified.agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(F.when(F.col("status") == parsing.KEPT, F.col("artist_id"))).alias("raw_artists"))
    pairs = prepare_plays(spark, folder).groupBy("user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("plays").alias("p"))
    main = pairs.agg(F.sum("n").alias("rows"), F.countDistinct("user_id").alias("users"),
                     F.countDistinct("artist_id").alias("artists"), F.count(F.lit(1)).alias("pairs"),
                     F.sum("p").alias("total_plays"))
    one = {**raw.first().asDict(), **main.first().asDict()}
    return spark.createDataFrame(
        [(one["lines"], one["rows"] or 0, one["users"], one["raw_artists"], one["artists"],
          one["pairs"], one["total_plays"])],
        "lines bigint, rows bigint, users bigint, raw_artists bigint, artists bigint, "
        "pairs bigint, total_plays double")


def approx_play_summary(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Rows and plays exactly; users, artists and pairs by HyperLogLog++ in one pass."""
    plays = prepare_plays(spark, folder)
    return plays.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.approx_count_distinct("artist_id", rsd).alias("artists"),
        F.approx_count_distinct(F.struct("user_id", "artist_id"), rsd).alias("pairs"),
        F.coalesce(F.sum("plays"), F.lit(0.0)).alias("total_plays"))


# ---------------------------------------------------------------- samples and rankings

def play_sample(spark: SparkSession, folder: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Exactly n prepared rows without replacement, repeatable from the seed."""
    return sampling.sample_exact(prepare_plays(spark, folder), n, seed)


def play_sample_with_replacement(spark: SparkSession, folder: str, n: int = 10,
                                 seed: int = 0) -> DataFrame:
    """Exactly n prepared rows drawn with replacement."""
    return sampling.sample_exact_with_replacement(prepare_plays(spark, folder), n, seed)


def pick_user(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """The user of the prepared row with the smallest keyed draw (weighted by rows)."""
    return recommend.pick_user(prepare_plays(spark, folder), seed)


def plays_of_users(spark: SparkSession, folder: str, users=None) -> DataFrame:
    """Prepared rows of one user or a list of users (the drawn user by default)."""
    plays = prepare_plays(spark, folder)
    if users is None:
        picked = recommend.pick_user(plays).first()
        users = [] if picked is None else [picked[0]]
    return recommend.plays_of(plays, users).select(*PLAY_COLUMNS)


def top_played(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Every user's k prepared rows with most plays."""
    return ranking.top_played(prepare_plays(spark, folder), k)


# ---------------------------------------------------------------- models

def saved_model(spark: SparkSession, folder: str, name: str) -> models.FactorModel:
    """A model of the folder's factor tables, or else one that a job trained on this folder and saved."""
    inputs = Inputs(spark, folder)
    try:
        return models.model_from_tables(inputs.user_factors(), inputs.artist_factors(), name)
    except models.ModelNotFoundError:
        return models.load_model(spark, model_store(spark, folder), name)


def model_store(spark: SparkSession, folder: str) -> str:
    """Where models trained on an input folder are kept, across applications."""
    return stable_dir(spark, "models", folder.rstrip("/"))


def _refuse_taken(inputs: Inputs, name: str) -> None:
    taken = inputs.user_factors().select("model").union(inputs.artist_factors().select("model"))
    if not taken.filter(F.col("model") == F.lit(name)).isEmpty():
        raise FileExistsError(f"model {name!r} already exists")


def load_model(spark: SparkSession, folder: str, name: str = "baseline") -> DataFrame:
    """Rows, rank and NaN rows of both sides of a saved model; no rows when not found."""
    try:
        model = saved_model(spark, folder, name)
    except models.ModelNotFoundError:
        return spark.createDataFrame(
            [], "model string, side string, rows bigint, rank int, nan_rows bigint")
    return models.describe_model(model)


def _new_name(spark: SparkSession, folder: str, root: str, name: str | None, kind: str) -> str:
    """``name`` if no model of the folder or the store has it yet; without one, a fresh name."""
    if name is None:
        return f"{kind}-{uuid.uuid4().hex[:12]}"
    _refuse_taken(Inputs(spark, folder), models.check_model_name(name))
    if is_complete(spark, f"{models.model_path(root, name)}/_model"):
        raise FileExistsError(f"model {name!r} already exists under {root}")
    return name


def save_model(spark: SparkSession, folder: str, source: str = "baseline",
               name: str | None = None, root: str | None = None) -> DataFrame:
    """Store a saved model's factors under a new name; refuses names in use.

    Copies are kept where trained models are, so every job on this folder finds
    them by name. Without a name a new one is made.
    """
    root = root or model_store(spark, folder)
    name = _new_name(spark, folder, root, name, "copy")
    models.save_model(saved_model(spark, folder, source), root, name)
    return models.load_model(spark, root, name).factor_rows()


def train_implicit_als(spark: SparkSession, folder: str, rank: int = 10, iterations: int = 5,
                       reg: float = 0.01, alpha: float = 1.0, seed: int = 0) -> DataFrame:
    """Fit implicit ALS on the prepared plays and return both factor sides."""
    model = models.train_implicit(prepare_plays(spark, folder), rank, iterations, reg, alpha, seed)
    return model.factor_rows()


def train_and_save_model(spark: SparkSession, folder: str, name: str | None = None,
                         rank: int = 10, iterations: int = 5, reg: float = 0.01,
                         alpha: float = 1.0, seed: int = 0, root: str | None = None,
                         blocks: int | None = None) -> DataFrame:
    """Prepare plays (or reuse them), fit implicit ALS, save under ``name``, return the factors.

    Without a name a new one is made. All jobs on this folder find the model by
    its name, also after a restart; a name in use is refused.

    The elapsed seconds of preparation, fitting and saving are logged and kept
    in the stored model's ``_model`` record.
    """
    root = root or model_store(spark, folder)
    name = _new_name(spark, folder, root, name, "trained")
    start = time.monotonic()
    plays = prepare_plays(spark, folder)
    model = models.train_implicit(plays, rank, iterations, reg, alpha, seed, name=name, blocks=blocks)
    models.save_model(model, root, name, started=start)
    return models.load_model(spark, root, name).factor_rows()


def model_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the prepared plays each saved model can score."""
    inputs = Inputs(spark, folder)
    return models.coverage(prepare_plays(spark, folder), inputs.user_factors(), inputs.artist_factors())


def als_normal_equation_check(spark: SparkSession, folder: str, model: str = "baseline",
                              alpha: float = 1.0, reg: float = 0.01) -> DataFrame:
    """Relative residual of each user vector against its implicit least-squares solution."""
    return models.normal_equation_residuals(prepare_plays(spark, folder),
                                            saved_model(spark, folder, model), alpha, reg)


def recommend_top_n(spark: SparkSession, folder: str, model: str = "baseline", n: int = 10,
                    users=None) -> DataFrame:
    """Each listed user's n best artists by dot product; heard artists stay."""
    return recommend.recommend(saved_model(spark, folder, model), users, n)


def model_agreement(spark: SparkSession, folder: str, first: str = "baseline",
                    second: str = "trial_rank5", n: int = 10) -> DataFrame:
    """How far two saved models agree: per user with a usable vector in both,
    the overlap of their top-n artists and the Jaccard index of the two lists."""
    a = saved_model(spark, folder, first)
    b = saved_model(spark, folder, second)
    common = a.users.select("id").join(b.users.select("id"), "id", "left_semi")
    top_a = ranking.top_scored(a.users.join(common, "id", "left_semi"), a.artists, n) \
        .select("user_id", "artist_id")
    top_b = ranking.top_scored(b.users.join(common, "id", "left_semi"), b.artists, n) \
        .select("user_id", "artist_id")
    sizes_a = top_a.groupBy("user_id").agg(F.count(F.lit(1)).alias("first_n"))
    sizes_b = top_b.groupBy("user_id").agg(F.count(F.lit(1)).alias("second_n"))
    shared = top_a.join(top_b, ["user_id", "artist_id"]).groupBy("user_id") \
        .agg(F.count(F.lit(1)).alias("overlap"))
    out = sizes_a.join(sizes_b, "user_id").join(shared, "user_id", "left") \
        .withColumn("overlap", F.coalesce("overlap", F.lit(0)).cast("long"))
    return out.select(
        "user_id", "first_n", "second_n", "overlap",
        (F.col("overlap") / (F.col("first_n") + F.col("second_n") - F.col("overlap"))).alias("jaccard"))


def _plays_users(plays: DataFrame, users) -> DataFrame:
    return plays if users is None else recommend.plays_of(plays, users)


def _listed(spark: SparkSession, users) -> DataFrame | None:
    """The users parameter of a job (an id, ids or a DataFrame) as a table, or None for all."""
    if users is None or isinstance(users, DataFrame):
        return users
    ids = [users] if isinstance(users, int) else users
    return spark.createDataFrame([(int(u),) for u in ids], "user_id int")


def recommend_new(spark: SparkSession, folder: str, model: str = "baseline", users=None) -> DataFrame:
    """Five recommendations per user after removing their five most played artists."""
    plays = _plays_users(prepare_plays(spark, folder), users)
    return recommend.recommend_new(saved_model(spark, folder, model), plays, 5, 10, "top", _listed(spark, users))


def recommend_unheard(spark: SparkSession, folder: str, model: str = "baseline", k: int = 5,
                      users=None) -> DataFrame:
    """Each user's k best artists among those they never played."""
    plays = _plays_users(prepare_plays(spark, folder), users)
    return recommend.recommend_new(saved_model(spark, folder, model), plays, k, exclude="all",
                                   users=_listed(spark, users))


def recommend_to_new_users(spark: SparkSession, folder: str, model: str = "baseline", name: str | None = None,
                           k: int = 5, alpha: float = 1.0, reg: float = 0.01, root: str | None = None) -> DataFrame:
    """The k best unheard artists of every user who joined after a model was trained.

    Their vectors are solved from their plays, without retraining. The model is
    saved with them under ``name`` (refused when in use; without one, a new name
    is made), so later jobs know these users.
    """
    root = root or model_store(spark, folder)
    name = _new_name(spark, folder, root, name, "extended")
    plays = prepare_plays(spark, folder)
    extended, new = closed_form.add_new_users(saved_model(spark, folder, model), plays, alpha, reg)
    models.save_model(extended, root, name)
    heard = recommend.plays_of(plays, new.select(F.col("id").alias("user_id")))
    return ranking.top_scored(new, extended.artists, k, exclude=heard.select("user_id", "artist_id"))


def explain_recommendations(spark: SparkSession, folder: str, model: str = "baseline", k: int = 5, n: int = 3,
                            alpha: float = 1.0, reg: float = 0.01) -> DataFrame:
    """For every user's k best unheard artists, the n played artists that speak most for each, by name."""
    plays, fm = prepare_plays(spark, folder), saved_model(spark, folder, model)
    best = cut_lineage(recommend.recommend_new(fm, plays, k, exclude="all").select("user_id", "rank", "artist_id"))
    names = Inputs(spark, folder).artist_names()
    reasons = catalog.with_artist_names(closed_form.explain(best, plays, fm, n, alpha, reg), names)
    of_reasons = names.select(F.col("artist_id").alias("reason_id"), F.col("name").alias("reason_name"))
    return reasons.join(of_reasons, "reason_id", "left").select(
        "user_id", "rank", "artist_id", "name", "reason_rank", "reason_id", "reason_name", "contribution")


def spot_check_all_users(spark: SparkSession, folder: str, model: str = "baseline") -> DataFrame:
    """Five preferred and up to five predicted artists, with names, for every user."""
    return recommend.spot_check(saved_model(spark, folder, model), prepare_plays(spark, folder),
                                Inputs(spark, folder).artist_names())


def random_spot_check(spark: SparkSession, folder: str, model: str = "baseline", seed: int = 0,
                      out: str | None = None) -> DataFrame:
    """Spot check of one user drawn once from the seed; also written as one JSON line."""
    fm = saved_model(spark, folder, model)
    prepared = prepare_plays(spark, folder)
    picked = recommend.pick_user(prepared, seed).first()
    if picked is None:
        return spark.createDataFrame([], "user_id int, kind string, rank int, artist_id int, name string")
    spot = recommend.spot_check(fm, recommend.plays_of(prepared, picked[0]),
                                Inputs(spark, folder).artist_names())
    out = out or run_dir(spark, "spot_check")
    spot.write.mode("errorifexists").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_json_lines(recommend.spot_check_json(stored), f"{out}/json")
    return stored


def export_spot_check_json(spark: SparkSession, folder: str, model: str = "baseline",
                           users=None, out: str | None = None) -> DataFrame:
    """Spot checks of the listed users (all users by default), one JSON object per user."""
    plays = _plays_users(prepare_plays(spark, folder), users)
    spot = recommend.spot_check(saved_model(spark, folder, model), plays, Inputs(spark, folder).artist_names())
    out = out or run_dir(spark, "spot_check_json")
    recommend.spot_check_json(spot).write.mode("errorifexists").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_json_lines(stored, f"{out}/json")
    return stored


def recommend_with_trained_model(spark: SparkSession, folder: str, n: int = 10, rank: int = 10,
                                 iterations: int = 5, reg: float = 0.01, alpha: float = 1.0,
                                 seed: int = 0) -> DataFrame:
    """Train on the prepared plays and rank n artists for every user, in one job."""
    model = models.train_implicit(prepare_plays(spark, folder), rank, iterations, reg, alpha, seed)
    return ranking.top_scored(model.users, model.artists, n)


def user_play_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per user of the prepared plays: rows, distinct artists, total plays, and the
    share of all prepared rows the user holds (to spot users that dominate the data).

    Rows are first reduced per (user, artist), so the distinct count works on pairs.
    """
    plays = prepare_plays(spark, folder)
    pairs = plays.groupBy("user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("plays").alias("plays"))
    users = pairs.groupBy("user_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("artists"),
        F.sum("plays").alias("plays"), F.max("plays").alias("top_artist_plays"))
    total = plays.count()
    return users.select("user_id", "rows", "artists", "plays", "top_artist_plays",
                        (F.col("rows") / F.lit(max(total, 1))).alias("row_share"))


def similar_artists(spark: SparkSession, folder: str, model: str = "baseline", n: int = 10) -> DataFrame:
    """For every artist of a saved model, the n artists whose vectors point most nearly the same way."""
    artists = Inputs(spark, folder).artist_factors().where(F.col("model") == model).select("id", "features")
    if artists.isEmpty():
        artists = saved_model(spark, folder, model).artists
    return similarity.similar_items(artists, n).withColumnRenamed("id", "artist_id")


def suggest_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Artists recorded under several ids that no alias joins yet, with the most played id of each."""
    inputs = Inputs(spark, folder)
    plays = prepare_plays(spark, folder).groupBy("artist_id").agg(F.sum("plays").alias("plays"))
    return catalog.suggest_aliases(inputs.artist_names(), inputs.resolved_aliases(), plays)


def split_by_time(spark: SparkSession, folder: str, since: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """Prepared plays of files modified up to ``since``, and those of later files."""
    plays = prepare_plays(spark, folder)
    files = spark.read.parquet(*[f"{p}/files" for p in prepared_table(spark, folder).current_parts()])
    late = files.where(F.col("modified_at") > F.lit(since).cast("timestamp")).select("file")
    return plays.join(late, "file", "left_anti"), plays.join(late, "file", "left_semi")


def evaluate_saved_models(spark: SparkSession, folder: str,
                          since: dt.datetime | str = "2005-05-15 00:00:00") -> DataFrame:
    """How well each saved model ranks the artists that users discovered after ``since``."""
    inputs = Inputs(spark, folder)
    pairs = evaluation.discoveries(*split_by_time(spark, folder, since))
    names = models.models_with_both_sides(inputs.user_factors(), inputs.artist_factors()).orderBy("model").collect()
    rows = []
    for name, in names:
        found = evaluation.auc_of_discoveries(saved_model(spark, folder, name), *pairs).first()
        rows.append((name, found["users"], found["hits"], found["auc"]))
    return spark.createDataFrame(rows, "model string, users long, hits long, auc double")


SETTINGS = [(rank, reg, alpha) for rank in (5, 10) for reg in (0.01, 1.0) for alpha in (1.0, 40.0)]


def tune_model(spark: SparkSession, folder: str, name: str | None = None,
               since: dt.datetime | str = "2005-05-15 00:00:00",
               settings: list[tuple[int, float, float]] | None = None, iterations: int = 5, seed: int = 0) -> DataFrame:
    """Try settings (rank, regularisation, alpha), then train the best on all plays and save it under ``name``.

    Each is trained on the plays up to ``since`` alone and measured by how well
    it ranks what users discovered later. Without a name a new one is made.
    """
    name = _new_name(spark, folder, model_store(spark, folder), name, "tuned")
    history, later = split_by_time(spark, folder, since)
    pairs, measured = evaluation.discoveries(history, later), []
    for rank, reg, alpha in SETTINGS if settings is None else settings:
        model = models.train_implicit(history, rank, iterations, reg, alpha, seed)
        found = evaluation.auc_of_discoveries(model, *pairs).first()
        measured.append((rank, reg, alpha, found["users"], found["auc"]))
    best = max(range(len(measured)), key=lambda k: measured[k][4] or 0.0)
    train_and_save_model(spark, folder, name, measured[best][0], iterations, *measured[best][1:3], seed=seed)
    return spark.createDataFrame([(*row, k == best) for k, row in enumerate(measured)],
                                 "rank int, regularization double, alpha double, users long, auc double, best boolean")


def train_and_spot_check(spark: SparkSession, folder: str, name: str | None = None, rank: int = 10,
                         iterations: int = 5, reg: float = 0.01, alpha: float = 1.0, seed: int = 0) -> DataFrame:
    """Train and save a model, find it by its name and show every user's favourites beside its recommendations."""
    trained = train_and_save_model(spark, folder, name, rank, iterations, reg, alpha, seed)
    row = trained.select("model").first()
    plays, names = prepare_plays(spark, folder), Inputs(spark, folder).artist_names()
    columns = [*recommend.SPOT_COLUMNS, "score"]
    if row is None:
        return spark.createDataFrame([], "user_id int, kind string, rank int, artist_id int, name string, score double")
    return recommend.spot_check(saved_model(spark, folder, row["model"]), plays, names, scores=True).select(*columns)
