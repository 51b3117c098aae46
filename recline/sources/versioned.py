"""Tables that are rebuilt without ever deleting or overwriting files.

Every build goes into a fresh folder ``<root>/build-<id>``. Only after the
build has committed is one row appended to the manifest ``<root>/_builds``
(an append creates a new file; nothing is rewritten). Readers take the
latest build listed in the manifest, so a crash mid-build leaves the previous
build in place, a rerun reuses a listed build, and a refresh simply lists a
newer one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recline.sources.tables import exists


MANIFEST_SCHEMA = "build string, built_at double, parts array<string>"


class VersionedTable:
    """A table under ``root`` whose current build is named by a manifest.

    A build is a list of part folders: a full build has one, and
    ``extend`` lists the current parts plus one new folder, so an increment
    is published without rewriting what is already there.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = f"{self.root}/_builds"

    def _latest(self):
        if not exists(self.spark, self.manifest):
            return None
        return self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest) \
            .orderBy(F.desc("built_at"), F.desc("build")).first()

    def current_parts(self) -> list[str]:
        """Folders of the latest committed build (empty when there is none)."""
        latest = self._latest()
        if latest is None:
            return []
        return [f"{self.root}/{p}" for p in (latest["parts"] or [latest["build"]])]

    def current(self) -> str | None:
        """The first folder of the latest committed build, or None."""
        parts = self.current_parts()
        return parts[0] if parts else None

    def _publish(self, name: str, parts: list[str]) -> None:
        self.spark.createDataFrame([(name, time.time(), parts)], MANIFEST_SCHEMA) \
            .coalesce(1).write.mode("append").json(self.manifest)

    @staticmethod
    def _new_name(kind: str) -> str:
        return f"{kind}-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"

    def build(self, write: Callable[[str], None]) -> str:
        """Run ``write(path)`` into a fresh folder, then list it in the manifest."""
        name = self._new_name("build")
        path = f"{self.root}/{name}"
        write(path)
        self._publish(name, [name])
        return path

    def extend(self, write: Callable[[str], None]) -> list[str]:
        """Write an increment into a fresh folder and publish current parts plus it."""
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"no committed build under {self.root} to extend")
        name = self._new_name("part")
        write(f"{self.root}/{name}")
        parts = list(latest["parts"] or [latest["build"]]) + [name]
        self._publish(name, parts)
        return [f"{self.root}/{p}" for p in parts]
