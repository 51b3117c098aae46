"""Parsers for the four raw inputs.

Each parser *classifies* every line once: ``status`` is ``kept`` (the line
gives a typed row), ``skipped`` (dropped by rule without error, such as a
header) or ``malformed``; ``reason`` says why a line was not kept. Strict
parsing, lenient parsing, quarantine tables and the validation report are all
views of that one classification, so they cannot disagree.

Validation lives in ``status``, which every consumer filters on. Catalyst
therefore keeps the checks even when only a count is asked for, while unused
typed columns are pruned away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recline.functions.text import (
    DECIMAL_TOKEN, INT_TOKEN, MISSING_TOKEN, int32, is_int32, strip_trailing, trim_control,
)

KEPT, SKIPPED, MALFORMED = "kept", "skipped", "malformed"
STRICT, LENIENT = "strict", "lenient"

HEADER_MARKER = "id_1"
N_SCORES = 9

LINKAGE_COLUMNS = ["file", "line_no", "id1", "id2", "scores", "matched"]
PLAY_COLUMNS = ["file", "line_no", "user_id", "artist_id", "plays"]
ARTIST_COLUMNS = ["file", "line_no", "artist_id", "name"]
ALIAS_COLUMNS = ["file", "line_no", "artist_id", "canonical_id"]

_SCORE = f"(?:{MISSING_TOKEN}|{DECIMAL_TOKEN})"
# A well-formed linkage record once trailing empty fields are gone: two ids,
# nine scores, a true/false flag in any case, then anything (ignored).
_LINKAGE_SHAPE = rf"^{INT_TOKEN},{INT_TOKEN}(?:,{_SCORE}){{{N_SCORES}}},(?i:true|false)(?s:,.*)?\z"
_PLAY_SHAPE = rf"^{INT_TOKEN} {INT_TOKEN} {INT_TOKEN}\z"


def _case(*branches: tuple[Column, str]) -> Column:
    expr = None
    for cond, value in branches:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def drop_headers(lines: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Lines that do not contain ``marker`` anywhere (case-sensitive)."""
    return lines.filter(~F.col("line").contains(marker))


def mark_missing(df: DataFrame, columns: list[str], token: str = "?") -> DataFrame:
    """Turn string columns into doubles, with ``token`` (and NaN) as the missing value.

    Any other text that is not a decimal number fails the job, an empty
    field included: an empty field is an error, not a missing value.
    """
    out = []
    for c in df.columns:
        if c not in columns:
            out.append(F.col(c))
            continue
        x = F.col(c)
        value = F.when((x == F.lit(token)) | x.rlike(rf"^[+-]?NaN\z"), F.lit(None).cast("double")) \
            .when(x.rlike(rf"^{DECIMAL_TOKEN}\z"), x.try_cast("double")) \
            .otherwise(F.raise_error(F.concat(F.lit(f"not a number in {c}: '"), x, F.lit("'")))
                       .cast("double"))
        out.append(value.alias(c))
    return df.select(*out)


def classify_linkage(lines: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Classify linkage CSV lines and parse the kept ones.

    A line containing the header marker is skipped wherever it occurs. Other
    lines split on commas without quoting, after trailing empty fields are
    dropped; fields beyond the twelfth are ignored. ``?`` and ``NaN`` scores
    become NULL, so one spelling of missing remains.

    One regular expression validates the shape of the whole line, so the
    fields are then cast without further checks. The split runs once per
    line: it is a column of its own, and Catalyst does not copy a costly
    expression into every place that reads it.
    """
    staged = lines.select("file", "line_no", "line",
                          strip_trailing(F.col("line"), ",").alias("_body"))
    staged = staged.select("*", F.split("_body", ",").alias("_f"),
                           F.col("line").contains(marker).alias("_header"),
                           F.col("_body").rlike(_LINKAGE_SHAPE).alias("_shape"))
    staged = staged.select("*", F.get("_f", 0).try_cast("int").alias("id1"),
                           F.get("_f", 1).try_cast("int").alias("id2"))
    f = F.col("_f")
    status = F.when(F.col("_header"), F.lit(SKIPPED)) \
        .when(~F.col("_shape") | F.col("id1").isNull() | F.col("id2").isNull(), F.lit(MALFORMED)) \
        .otherwise(F.lit(KEPT))
    reason = _case(
        (F.col("_header"), "header line"),
        (F.col("line") == "", "blank line"),
        (F.size(f) < 12, "fewer than twelve fields"),
        (~F.get(f, 0).rlike(rf"^{INT_TOKEN}\z") | ~F.get(f, 1).rlike(rf"^{INT_TOKEN}\z"),
         "id is not an integer"),
        (F.col("_shape"), "id beyond 32 bits"),
        (~F.lower(F.get(f, 11)).isin("true", "false"), "match flag is not true or false"),
    ).otherwise(F.lit("score is not a number"))
    # Nine explicit elements rather than a lambda over the slice: lambdas are
    # interpreted, and would take the whole projection out of code generation.
    scores = F.array(*[_score_value(F.get(f, 2 + i)) for i in range(N_SCORES)])
    return staged.select(
        "file", "line_no", "line",
        status.alias("status"),
        F.when(status != KEPT, reason).alias("reason"),
        "id1", "id2",
        scores.alias("scores"),
        (F.lower(F.get(f, 11)) == "true").alias("matched"),
    )


def _score_value(token: Column) -> Column:
    """A score field of a line whose shape is valid: NULL for '?' or NaN, else the number."""
    return F.when((token == "?") | token.endswith("NaN"), F.lit(None).cast("double")) \
        .otherwise(token.try_cast("double"))


def classify_plays(lines: DataFrame) -> DataFrame:
    """Classify ``user artist count`` lines; trailing spaces are ignored."""
    staged = lines.select("file", "line_no", "line",
                          F.regexp_replace(F.col("line"), r" +\z", "").alias("_body"))
    staged = staged.select("*", F.split("_body", " ").alias("_f"),
                           F.col("_body").rlike(_PLAY_SHAPE).alias("_shape"))
    staged = staged.select("*", *[F.get("_f", i).try_cast("int").alias(c)
                                  for i, c in enumerate(["user_id", "artist_id", "_count"])])
    in_range = F.col("user_id").isNotNull() & F.col("artist_id").isNotNull() & F.col("_count").isNotNull()
    status = F.when(F.col("_shape") & in_range, F.lit(KEPT)).otherwise(F.lit(MALFORMED))
    reason = _case(
        (F.col("line") == "", "blank line"),
        (F.size("_f") != 3, "not three space-separated fields"),
        (~F.col("_shape"), "field is not an integer"),
    ).otherwise(F.lit("value beyond 32 bits"))
    return staged.select(
        "file", "line_no", "line",
        status.alias("status"),
        F.when(status != KEPT, reason).alias("reason"),
        "user_id", "artist_id",
        F.col("_count").cast("double").alias("plays"),
    )


def classify_artists(lines: DataFrame) -> DataFrame:
    """Classify ``id<TAB>name`` lines. Unusable lines are skipped, never malformed.

    The line splits at its first tab; the name keeps inner tabs and is trimmed
    of characters up to U+0020 at both ends. An empty name is kept as ''.
    """
    parts = F.split(F.col("line"), "\t", 2)
    artist_id = int32(F.get(parts, 0))
    status = F.when((F.size(parts) == 2) & artist_id.isNotNull(), F.lit(KEPT)) \
        .otherwise(F.lit(SKIPPED))
    reason = F.when(F.size(parts) < 2, F.lit("no tab")).otherwise(F.lit("id is not a 32-bit integer"))
    return lines.select(
        "file", "line_no", "line",
        status.alias("status"),
        F.when(status != KEPT, reason).alias("reason"),
        artist_id.alias("artist_id"),
        trim_control(F.get(parts, 1)).alias("name"),
    )


def classify_aliases(lines: DataFrame) -> DataFrame:
    """Classify ``bad<TAB>good`` lines.

    Trailing empty fields are dropped first. A line whose first field is empty
    (blank, leading tab, lone tab) is skipped; otherwise the first two fields
    must be 32-bit integers and later fields are ignored.
    """
    fields = F.split(strip_trailing(F.col("line"), "\t"), "\t")
    first = F.get(fields, 0)
    artist_id = int32(first)
    canonical_id = int32(F.get(fields, 1))
    status = _case(
        (first == "", SKIPPED),
        (F.size(fields) < 2, MALFORMED),
        (artist_id.isNull() | canonical_id.isNull(), MALFORMED),
    ).otherwise(F.lit(KEPT))
    reason = _case(
        (first == "", "empty first field"),
        (F.size(fields) < 2, "one field only"),
        (~is_int32(first), "alias id is not a 32-bit integer"),
    ).otherwise(F.lit("preferred id is not a 32-bit integer"))
    return lines.select(
        "file", "line_no", "line",
        status.alias("status"),
        F.when(status != KEPT, reason).alias("reason"),
        artist_id.alias("artist_id"), canonical_id.alias("canonical_id"),
    )


def kept_rows(classified: DataFrame, columns: list[str], mode: str = LENIENT,
              source: str = "input") -> DataFrame:
    """Typed rows of a classification.

    ``mode='strict'`` fails the job on the first malformed line it meets;
    ``mode='lenient'`` leaves malformed lines out (see ``quarantine_rows``).
    """
    if mode not in (STRICT, LENIENT):
        raise ValueError(f"mode must be '{STRICT}' or '{LENIENT}', not {mode!r}")
    status = F.col("status")
    if mode == STRICT:
        message = F.concat(F.lit(f"malformed {source} line "), F.col("file"), F.lit(":"),
                           F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"),
                           F.lit("): "), F.col("line"))
        keep = F.when(status == MALFORMED, F.raise_error(message)).otherwise(status == KEPT)
    else:
        keep = status == KEPT
    return classified.filter(keep).select(*columns)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Malformed lines with their provenance and the reason they failed."""
    return classified.filter(F.col("status") == MALFORMED) \
        .select("file", "line_no", "line", "reason")


def parse_linkage(lines: DataFrame, mode: str = LENIENT) -> DataFrame:
    """Typed linkage records ``file, line_no, id1, id2, scores, matched``."""
    return kept_rows(classify_linkage(lines), LINKAGE_COLUMNS, mode, "linkage")


def parse_plays(lines: DataFrame, mode: str = LENIENT) -> DataFrame:
    """Typed plays ``file, line_no, user_id, artist_id, plays``."""
    return kept_rows(classify_plays(lines), PLAY_COLUMNS, mode, "play")


def parse_artists(lines: DataFrame) -> DataFrame:
    """Typed artists ``file, line_no, artist_id, name``; never fails on content."""
    return kept_rows(classify_artists(lines), ARTIST_COLUMNS, LENIENT, "artist")


def parse_aliases(lines: DataFrame, mode: str = LENIENT) -> DataFrame:
    """Typed aliases ``file, line_no, artist_id, canonical_id``."""
    return kept_rows(classify_aliases(lines), ALIAS_COLUMNS, mode, "alias")
