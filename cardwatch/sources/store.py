"""Location of the shared work store (models, run records, quarantines).

On a cluster the store lives in the shared folder the cluster names in
``spark.checkpoint.dir`` (or in ``spark.cardwatch.store`` when set), so
every executor and later job sees it.  A session with neither setting gets
a private temporary folder only when it runs in local mode, as in tests;
on a cluster that is an error rather than a silent machine-local path.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "spark.cardwatch.store"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a temporary one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cardwatch-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, reading the session's setting."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def store_root(spark: SparkSession) -> str:
    """Root folder of the work store."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured
    return os.path.join(checkpoint_root(spark), "cardwatch")


def store_path(spark: SparkSession, *parts: str) -> str:
    """A path inside the work store."""
    return os.path.join(store_root(spark), *parts)


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder in the store for one run's outputs."""
    import uuid

    return store_path(spark, kind, uuid.uuid4().hex)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder of the store that the caller made in this run and no longer reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
