"""Exactly-once outputs of ``foreachBatch`` through an epoch manifest.

A streaming query may run a micro-batch again after a failure. Each batch
therefore writes its output into a fresh folder and only then appends one row
``(epoch, path)`` to the manifest ``<root>/_epochs``. Readers take, for every
epoch, the first attempt that was listed, so a batch that ran twice counts
once and a batch that crashed mid-write counts not at all. Nothing is ever
deleted or overwritten.

The outputs are partial states that merge associatively (per-batch top-k
lists, first or last values per key, profiles), so the current result is a
merge over all listed epochs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recline.sources.tables import exists

MANIFEST_SCHEMA = "epoch bigint, path string, built_at double"


class EpochLog:
    """Per-epoch outputs of one streaming job below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = f"{self.root}/_epochs"
        if not exists(spark, self.manifest):
            # An empty commit creates the manifest, so readers inside a
            # micro-batch never probe a missing folder.
            spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("append").json(self.manifest)
        # Epochs committed so far. Read once: a batch can only run again after
        # a restart, and a restart builds a new log from the manifest.
        listed = self._listed()
        self._done = {r["epoch"] for r in listed.select("epoch").collect()} if listed is not None else set()

    def _listed(self) -> DataFrame | None:
        if not exists(self.spark, self.manifest):
            return None
        rows = self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest)
        first = Window.partitionBy("epoch").orderBy("built_at", "path")
        return rows.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1).drop("_n")

    def has(self, epoch: int) -> bool:
        return epoch in self._done

    def paths(self) -> list[str]:
        listed = self._listed()
        if listed is None:
            return []
        return [r["path"] for r in listed.orderBy("epoch").select("path").collect()]

    def write(self, epoch: int, df: DataFrame, name: str = "data") -> None:
        """Write ``df`` for ``epoch`` unless that epoch is already listed."""
        if self.has(epoch):
            return
        path = f"{self.root}/epoch={epoch}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
        self.spark.createDataFrame([(int(epoch), path, time.time())], MANIFEST_SCHEMA) \
            .coalesce(1).write.mode("append").json(self.manifest)
        self._done.add(int(epoch))

    def read(self, schema, name: str = "data") -> DataFrame:
        """Union of all listed epochs' outputs (empty with ``schema`` when none)."""
        paths = [f"{p}/{name}" for p in self.paths()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
