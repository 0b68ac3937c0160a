"""Session helpers: a local session for tests and tools, and the work folder.

Jobs that cut lineage or stage intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent
(a laptop or a test) is a private folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "kargo") -> SparkSession:
    """Build (or reuse) a local session tuned for small inputs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering a private one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="kargo-ckpt-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_join(base: str, *parts: str) -> str:
    """Join path pieces for local paths and URIs alike."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def materialize(df):
    """Cut lineage: write ``df`` as Parquet under the shared checkpoint folder now and read it back.

    Used for intermediate tables that several later steps read, so the plan
    above them runs once instead of once per reader, and a lost executor
    never forces a recomputation from the source tables.  Writing a table
    (rather than an RDD checkpoint) computes the plan exactly once and keeps
    file statistics, so the planner can size later joins.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and whose write has finished, oldest first.

    A write that was stopped leaves a folder without the success marker.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker) or []
    return [f.getPath().getParent().toString() for f in sorted(found, key=lambda f: f.getModificationTime())]
