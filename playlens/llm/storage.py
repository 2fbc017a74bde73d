"""Intermediate tables of the corpus jobs, kept in the shared work folder.

A table that several plan branches read is written once as Parquet and read
back.  That also cuts lineage: after the loss of an executor the files are
read again instead of recomputing from the source.
"""

from __future__ import annotations

import atexit
import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from playlens.sources.tables import fresh_dir

#: Lets Spark delete a write's shuffle files when the write has ended.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_made: dict[str, SparkSession] = {}


@contextlib.contextmanager
def _without_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Nothing reads a stored table's shuffles again, so they need not fill the disks until the job ends."""
    before = spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_CONF)
        else:
            spark.conf.set(CLEANUP_CONF, before)


def save(df: DataFrame) -> DataFrame:
    """Writes ``df`` to a new folder below the shared work folder and reads it back."""
    return read(df.sparkSession, write(df), df)


def write(df: DataFrame, options: dict[str, str] | None = None) -> str:
    """Writes ``df`` to a new folder and returns its path."""
    path = fresh_dir(df.sparkSession, "corpus")
    _made[path] = df.sparkSession
    with _without_old_shuffles(df.sparkSession):
        df.write.options(**(options or {})).parquet(path)
    return path


def read(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Reads with the schema that was written, so an empty table reads too."""
    return spark.read.schema(like.schema).parquet(path)


def discard(path: str) -> None:
    """Deletes a folder that :func:`write` made in this process."""
    spark = _made.pop(path, None)
    if spark is None:
        return
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def save_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Saves what ``build`` returns and deletes the tables that it saved on the way."""
    before = set(_made)
    result = build()
    path = write(result)
    for other in set(_made) - before - {path}:
        discard(other)
    return read(result.sparkSession, path, result)


@atexit.register
def _discard_all() -> None:
    for path in list(_made):
        try:
            discard(path)
        except Exception:  # the JVM has already gone; nothing can be deleted through it
            return
