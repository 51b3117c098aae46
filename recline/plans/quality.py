"""Data-quality jobs over all four raw inputs: what was kept, skipped and why not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recline.operators import parsing
from recline.plans.inputs import Inputs


def _classified(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame]]:
    inputs = Inputs(spark, folder)
    return [
        ("linkage", parsing.classify_linkage(inputs.linkage_lines())),
        ("plays", parsing.classify_plays(inputs.play_lines())),
        ("artists", parsing.classify_artists(inputs.artist_lines())),
        ("aliases", parsing.classify_aliases(inputs.alias_lines())),
    ]


def input_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and file: lines, kept, skipped by rule, and malformed."""
    parts = [c.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == parsing.KEPT).alias("kept"),
        F.count_if(F.col("status") == parsing.SKIPPED).alias("skipped"),
        F.count_if(F.col("status") == parsing.MALFORMED).alias("malformed"),
    ).select(F.lit(name).alias("source"), "file", "lines", "kept", "skipped", "malformed")
        for name, c in _classified(spark, folder)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def input_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed line of the four inputs with its source and the reason it failed."""
    parts = [parsing.quarantine_rows(c).select(F.lit(name).alias("source"), "*")
             for name, c in _classified(spark, folder)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
