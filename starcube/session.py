"""Session settings the warehouse relies on, and the shared working folder.

Dates are taken in UTC and casts must fail loudly, so every entry point calls
:func:`configure` on the session it is given.  Intermediate tables that cut
lineage go to the cluster-shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC dates, ANSI casts, adaptive execution with
# skew handling for hot stations, and Zstandard for tables, whose many keys are
# hex text that Snappy can't make smaller.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`REQUIRED_CONF` and make sure a checkpoint folder exists."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    shared_dir(spark)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own; a cluster session
    without it is a configuration error, since a machine-local folder would
    not be visible to the executors.
    """
    configured = _configured_checkpoint_dir(spark)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="starcube-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, one per run."""
    return f"{shared_dir(spark)}/starcube/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "starcube", cores: str | None = None) -> SparkSession:
    """A local session for tests, benchmarks and trying things out."""
    master = f"local[{cores or os.environ.get('STARCUBE_CORES', '*')}]"
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def materialize(df, name: str):
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan), computes the input once for every later use, and
    gives the optimizer a plain columnar scan to prune and filter.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
