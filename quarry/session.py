"""Session construction and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app: str = "quarry", master: str | None = None,
                shuffle_partitions: int | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings every job relies on.

    Timestamps are interpreted in UTC so hour-of-day and date results do not
    depend on the machine running the job.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage; it is read from the
    session.  Only a local-mode session without the setting (tests, laptops)
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="quarry-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, for results that several later steps read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def local_path(path: str) -> str:
    """A local filesystem path for ``path`` ('file:' URIs are unwrapped; others are refused)."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        raise ValueError(f"{path} is not on the local filesystem")
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job.

    Local roots are returned as plain paths, so the same string works for
    Spark and for Python file access; other filesystems keep their URI.
    """
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/quarry/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:") or path.startswith("/"):
        path = local_path(path)
        os.makedirs(path, exist_ok=True)
    return path
