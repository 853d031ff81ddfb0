"""Spark session settings and the shared working folder.

Jobs that write intermediate tables, stream checkpoints or cut long lineage
keep that data under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system or object store). It is read from the session. Only a
local-mode session without the setting gets a fresh local folder, so that
tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package expects; all of them are ordinary Spark SQL
# options and can be overridden at submit time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stream state (groups, distinct medals, payload digests) can outgrow
    # executor memory at scale: keep it in RocksDB with changelog checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "lakestats", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. When it is unset and the session runs
    in local mode, a new local folder is made and set; on a cluster an unset
    value is an error, because a machine-local folder would be lost with its
    executor.
    """
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if named:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(named)
        return named.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running lakestats jobs on a cluster")
    local = tempfile.mkdtemp(prefix="lakestats-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/lakestats-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a setting of the session while the block runs."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def write_stored(df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate table under the shared root and read it from there. Its
    shuffle files go once it is written; else they stay until Spark's driver happens
    to collect garbage, and the steps of a long job pile up on the disks."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    with session_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reaches."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
