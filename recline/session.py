"""Session settings and the shared work folder.

Jobs that materialise data (prepared plays, ingested tables, models, stream
state) write below one shared folder that every executor can reach. The
cluster names it in ``spark.checkpoint.dir``; the library reads that setting
from the session and never invents a machine-local folder on its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job of this library: adaptive execution re-plans
# joins and shuffle sizes at run time and splits skewed join partitions, and
# timestamps are compared in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "recline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster an unset value is an error: a folder that only one machine
    can see would lose data as soon as an executor moves. A local-mode
    session (one machine, as in tests) without the setting gets a fresh
    folder of its own.
    """
    value = spark.sparkContext.getCheckpointDir()
    if not value:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if named:
            value = ensure_checkpoint_dir(spark, named)
        elif not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that all executors share")
        else:
            value = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="recline-"))
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the shared folder only when the session names none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
        return spark.sparkContext.getCheckpointDir() or named
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/recline/runs/{job}/{uuid.uuid4().hex}"


def stable_root(spark: SparkSession) -> str:
    """The shared folder as configured, the same for every application.

    ``getCheckpointDir`` ends in an id that Spark adds for each application;
    what must survive a restart lies beside that id, not below it.
    """
    own = shared_dir(spark)
    named = spark.conf.get("spark.checkpoint.dir", None)
    return (named or own.rsplit("/", 1)[0]).rstrip("/")


def stable_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder below the shared folder that is the same for every run and application with ``key``."""
    digest = uuid.uuid5(uuid.NAMESPACE_URL, key).hex
    return f"{stable_root(spark)}/recline/{job}/{digest}"


def cut_lineage(df):
    """Materialise ``df`` in the shared folder (``checkpoint``) and return the copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
