"""Session construction and settings shared by all jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution (partition
# coalescing and skew-join splitting at run time) and Arrow transfer for the
# few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Page jobs build deep plans. The driver keeps the plans of past queries for a
    # web page that is off; a session of many jobs would fill its memory with them.
    "spark.sql.maxPlanStringLength": "20000",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
    "spark.ui.retainedTasks": "2000",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fletch", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster, pass the cluster's master and a shuffle partition count
    sized so that one partition holds roughly 128-256 MB of shuffle data.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by spark.checkpoint.dir.

    The cluster names a shared folder in that setting. Only a local session,
    whose executors share this machine's disk, gets a fresh folder without it.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        current = tempfile.mkdtemp(prefix="fletch-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def table_path(base_dir: str, name: str) -> str:
    """Path of one stored table under a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def path_status(spark: SparkSession, path: str) -> dict:
    """Whether a path of any file system is a folder and when it was last
    modified; empty if there is nothing."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = there.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(there):
        return {}
    status = files.getFileStatus(there)
    return {"folder": status.isDirectory(), "modified": status.getModificationTime()}


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Steps that run Python on executors (tokenizing pages, per-table span
    placement, URL resolution) need the package there; it is zipped once
    per application and distributed with addPyFile.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    import fletch
    pkg_dir = os.path.dirname(os.path.abspath(fletch.__file__))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="fletch-pkg-"), "fletch.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, root))
    sc.addPyFile(out)
    _SHIPPED.add(key)


def materialize(df, label: str):
    """Write a DataFrame once as Parquet under the shared checkpoint folder
    and read it back: later steps start from the written table (short
    lineage, no recomputation, nothing lost with an executor). Unlike an RDD
    checkpoint, the plan runs only once."""
    return df.sparkSession.read.parquet(materialize_path(df, label))


def materialize_path(df, label: str, partition_by: str | None = None, **options: str) -> str:
    """Write a DataFrame as Parquet under the shared checkpoint folder, in a
    folder per value of `partition_by` if given, and return the folder."""
    import uuid
    path = os.path.join(checkpoint_dir(df.sparkSession), f"{label}-{uuid.uuid4().hex[:12]}")
    df.write.options(**options).parquet(path, partitionBy=partition_by)
    return path


_SHARED: dict = {}


def shared_table(spark: SparkSession, label: str, sources: list[str], build, **options: str):
    """A table that several jobs of an application need: built and written by
    the first of them, and again once a source (a path) has changed."""
    key = (spark.sparkContext.applicationId, label, *((s, path_status(spark, s).get("modified")) for s in sources))
    if key not in _SHARED or not path_status(spark, _SHARED[key]):
        _SHARED[key] = materialize_path(build(), label, **options)
    return spark.read.parquet(_SHARED[key])
