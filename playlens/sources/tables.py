"""Reading the Parquet tables a job works on, and where jobs write.

Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the Parquet scan.  Jobs that publish datasets write below a shared folder
taken from the session: ``spark.playlens.work.dir`` when set, else the folder the
cluster names as its checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.playlens.work.dir"


def table_path(base_dir: str, name: str) -> str:
    """The path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(base_dir, name))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is set."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only in local mode.

    On a cluster the folder must be shared by every executor, so it has to
    come from the session's configuration.  A ``local[...]`` session runs
    on one machine, where a fresh temporary folder is shared by definition.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the session's shared work folder.

    ``spark.playlens.work.dir`` wins when set; otherwise the checkpoint folder the
    cluster names is used.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or ensure_checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or "
            f"{WORK_DIR_CONF}) to a folder every executor can reach"
        )
    return os.path.join(root, "playlens", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared work folder for one run."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)


def local_path(path: str) -> str:
    """A filesystem path for a ``file:`` URI or a plain path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
