"""Session-level helpers: where jobs keep intermediate and published data.

Jobs never invent machine-local folders on a cluster. Everything they write
lives under the shared folder the cluster names in ``spark.checkpoint.dir``;
a cluster session without that setting is refused. Only a local-mode session
(a laptop or a test) without it gets a private temporary folder, registered
as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Delete checkpoint files once nothing refers to the checkpointed data any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, creating a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        # A single-machine session: a private temporary folder is as shared as it gets.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="recengine-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever storage its path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def run_database(spark: SparkSession, purpose: str) -> str:
    """Create a fresh catalog database whose tables live under the shared folder."""
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    location = f"{shared_folder(spark)}/db-{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def local_session(app: str = "recengine", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in _LOCAL_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_folder(spark)
    return spark
