"""Raw line tables: one row per physical line of an input file.

A line table has the columns ``file, modified_at, line_no, line``. Input order
is ``file`` (byte-wise) and then ``line_no``; every order-dependent result of
the library (first line, previews, first name of an artist, last alias of an
id) is defined on it, so the columns are captured at the scan and carried
through every operator.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored line table (Parquet) with its declared schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a text file or folder, with its subfolders, into a line table.

    ``file`` is the name below the folder, as it is there. A line feed, a
    carriage return or both together end a line.

    ``line_no`` is the 1-based position of the line in its file. It is derived
    without moving lines between tasks: each file split reports how many lines
    it holds, the small per-split table gets running offsets per file, and
    every line adds its position within the split to its split's offset.
    """
    root = re.sub(r"^[a-zA-Z]+:/*", "/", path.rstrip("/"))
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("path", "block").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    by_file = Window.partitionBy("path").orderBy("block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(by_file), F.lit(0)))
    # Paths come percent-encoded; a plus sign stands for itself in them.
    named = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    relative = F.regexp_extract(named, "^.*?" + re.escape(root) + "/((?s).*)$", 1)
    splits = splits.select("path", "block", "first_id", "offset",
                           F.when(relative == "", named).otherwise(relative).alias("file"))
    # Every line has its split; as a left join, only the small side can be broadcast.
    return raw.join(splits, ["path", "block"], "left").select(
        "file",
        F.col("modified_at"),
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        F.col("line"),
    )


def read_line_sources(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The lines of several text folders: ``source, file, line_no, line``, named by the keys."""
    parts = [read_lines(spark, path).select(F.lit(source).alias("source"), "file", "line_no", "line")
             for source, path in folders.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_line_table(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """Turn a text file or folder into a stored line table and return it.

    This is how raw input files become the ``<name>.parquet`` tables that the
    jobs read; the write refuses to overwrite an existing table.
    """
    read_lines(spark, text_path).write.mode("errorifexists").parquet(out_path)
    return read_line_table(spark, out_path)


def input_order(df: DataFrame) -> DataFrame:
    """Sort rows into input order (file byte-wise, then line number)."""
    return df.orderBy("file", "line_no")
