"""Intermediate tables that several jobs read, kept below the shared work folder."""

from __future__ import annotations

import atexit
import contextlib
from collections.abc import Sequence
from itertools import accumulate

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.sources.sinks import filesystem
from playlens.sources.tables import fresh_dir


def _discard(fs: JavaObject, path: JavaObject) -> None:
    with contextlib.suppress(Py4JError, OSError):  # the JVM may have gone first
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet below the shared work folder and reads it back.

    Used where several jobs read one intermediate, so it is computed once, and
    to cut lineage: a lost executor re-reads the files instead of recomputing
    from the source.  One job computes and writes the table (an RDD checkpoint
    would compute it twice), and the read-back carries file statistics for the
    planner.  The files are deleted when the process ends.
    """
    path = fresh_dir(df.sparkSession, "materialized")
    atexit.register(_discard, *filesystem(df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered_in_order(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Adds ``name``: each row's place, from 1, when all rows are sorted by ``order``.

    The sort deals rows out by range, so no task sorts them all.  A row's id
    holds its partition and its place there; the rows in the partitions before
    are added to that.
    """
    placed = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    sizes = placed.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    before = accumulate((r["count"] for r in sizes), initial=0)
    offsets = df.sparkSession.createDataFrame([(r["_part"], n) for r, n in zip(sizes, before)], "_part long, _before long")
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_before") + place + 1)
        .drop("_id", "_part", "_before")
    )
