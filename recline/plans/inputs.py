"""The library's inputs, read from one folder of tables.

A folder holds the raw line tables ``linkage_lines``, ``play_lines``,
``artist_lines`` and ``alias_lines`` (``file, modified_at, line_no, line``),
the saved factor tables ``user_factors`` and ``artist_factors``
(``model, id, features``) and the profile archive ``score_profiles``, each
stored as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recline.operators import catalog, parsing
from recline.sources.lines import read_line_table

FACTOR_SCHEMA = "model string, id bigint, features array<float>"
PROFILE_SCHEMA = ("batch string, position int, count bigint, missing bigint, sum double, "
                  "sum_squares double, min double, max double")


class Inputs:
    """Lazy readers for the tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def lines(self, name: str) -> DataFrame:
        return read_line_table(self.spark, self.path(name))

    # raw lines
    def linkage_lines(self) -> DataFrame:
        return self.lines("linkage_lines")

    def play_lines(self) -> DataFrame:
        return self.lines("play_lines")

    def artist_lines(self) -> DataFrame:
        return self.lines("artist_lines")

    def alias_lines(self) -> DataFrame:
        return self.lines("alias_lines")

    # parsed tables (lenient unless asked otherwise)
    def linkage(self, mode: str = parsing.LENIENT) -> DataFrame:
        return parsing.parse_linkage(self.linkage_lines(), mode)

    def plays(self, mode: str = parsing.LENIENT) -> DataFrame:
        return parsing.parse_plays(self.play_lines(), mode)

    def artists(self) -> DataFrame:
        return parsing.parse_artists(self.artist_lines())

    def aliases(self, mode: str = parsing.LENIENT) -> DataFrame:
        return parsing.parse_aliases(self.alias_lines(), mode)

    def resolved_aliases(self) -> DataFrame:
        return catalog.resolve_aliases(self.aliases())

    def artist_names(self) -> DataFrame:
        return catalog.first_names(self.artists())

    def canonical_plays(self) -> DataFrame:
        """Parsed plays with aliases applied one hop, not materialised."""
        return catalog.canonicalize(self.plays(), self.resolved_aliases())

    # saved models and profiles
    def user_factors(self) -> DataFrame:
        return self.spark.read.schema(FACTOR_SCHEMA).parquet(self.path("user_factors"))

    def artist_factors(self) -> DataFrame:
        return self.spark.read.schema(FACTOR_SCHEMA).parquet(self.path("artist_factors"))

    def score_profiles(self) -> DataFrame:
        return self.spark.read.schema(PROFILE_SCHEMA).parquet(self.path("score_profiles"))


def first_of(df: DataFrame, column: str):
    """The value of ``column`` in the first row of ``df`` in input order, or None."""
    row = df.orderBy("file", "line_no").select(F.col(column)).first()
    return None if row is None else row[0]
