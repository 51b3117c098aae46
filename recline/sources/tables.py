"""Sinks with an explicit completion marker.

Spark's file commit protocol writes ``_SUCCESS`` only after every task has
committed, so a folder that holds that marker is a complete table; one without
it is a partial write from a crashed job and is rebuilt, never trusted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names an existing file or folder."""
    try:
        spark.read.format("binaryFile").option("pathGlobFilter", "_nothing_").load(path)
        return True
    except AnalysisException:
        return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write committed fully."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; ``mode='errorifexists'`` refuses to overwrite."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str, column: str = "json",
                     mode: str = "errorifexists") -> None:
    """Write one JSON document per row from a string column, as a text folder."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_text_lines(df: DataFrame, path: str, column: str = "line",
                     mode: str = "errorifexists") -> None:
    """Write one text line per row from a string column."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def export_json(df: DataFrame, path: str, columns: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write rows as JSON lines; NULL fields are written as null, never dropped."""
    selected = df.select(*(columns or df.columns))
    selected.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_plays(plays: DataFrame, path: str, format: str = "parquet",
                mode: str = "errorifexists") -> None:
    """Write prepared plays as Parquet, or as ``user artist count`` text lines.

    Text keeps the input layout: whole decimal integers separated by single
    spaces, so the lines parse back to the same rows.
    """
    if format == "parquet":
        plays.write.mode(mode).parquet(path)
    elif format == "text":
        line = F.concat_ws(" ", F.col("user_id").cast("string"), F.col("artist_id").cast("string"),
                           F.col("plays").cast("bigint").cast("string"))
        plays.select(line.alias("value")).write.mode(mode).text(path)
    else:
        raise ValueError("format must be 'parquet' or 'text'")

