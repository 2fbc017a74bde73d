"""Merging newly landed log lines into a listening log that is in use.

The log is a folder of Parquet datasets, one for what each merge added.  A merge
writes its additions beside the log and moves them in with one rename, so
readers see all of them or none, a stopped merge leaves the log as it was, and
rows already there are never rewritten.  The quarantine of bad lines grows in
the same way.  Rows that the log holds are not added again, so merging the same
lines twice, or in several lots in any order, gives the same log.

Two merges into one log must not run at the same time: each would miss what the
other adds.  The log's file system must rename a folder as one step.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.sessions import join_null_safe
from playlens.plans.ingest import validated_plays
from playlens.plans.listening import PLAY_COLUMNS, PLAYS_SCHEMA, TS
from playlens.sources.lines import read_numbered_lines
from playlens.sources.playlog import validate_plays
from playlens.sources.sinks import filesystem

QUARANTINE_SCHEMA = "file string, line_no bigint, reason string"


def read_added(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All rows that were ever added below ``folder``; none if it doesn't exist yet."""
    fs, path = filesystem(spark, folder)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def add_rows(rows: DataFrame, folder: str) -> None:
    """Makes ``rows`` part of ``folder``, all at once."""
    name = uuid.uuid4().hex
    staged = f"{folder.rstrip('/')}_staged_{name}"
    rows.write.parquet(staged)
    fs, source = filesystem(rows.sparkSession, staged)
    _, parent = filesystem(rows.sparkSession, folder)
    fs.mkdirs(parent)
    _, target = filesystem(rows.sparkSession, os.path.join(folder, name))
    if not fs.rename(source, target):
        raise RuntimeError(f"could not move {staged} into {folder}")


def missing_rows(rows: DataFrame, have: DataFrame) -> DataFrame:
    """The distinct ``rows`` that equal no row of ``have``, nulls being equal."""
    return join_null_safe(rows.distinct(), have.select(*rows.columns), rows.columns, "left_anti")


def read_play_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return read_added(spark, os.path.join(log_dir, "plays"), PLAYS_SCHEMA).select(*PLAY_COLUMNS)


def merge_play_lines(lines: DataFrame, log_dir: str) -> DataFrame:
    """Adds the good lines that the log at ``log_dir`` lacks; returns the log.

    Bad lines go to ``<log_dir>/quarantine``.  Of the log only the time range of
    the new lines is compared, so older files are skipped by their statistics.
    The lines are read and parsed once and kept on disk until they are merged.
    """
    spark = lines.sparkSession
    # Spark uses kept rows wherever the same plan occurs, so in both of validated_plays' tables.
    checked = validate_plays(lines).persist(StorageLevel.DISK_ONLY)
    try:
        good, bad = validated_plays(lines)
        quarantine = os.path.join(log_dir, "quarantine")
        add_rows(missing_rows(bad, read_added(spark, quarantine, QUARANTINE_SCHEMA)), quarantine)

        first, last = good.agg(F.min(TS), F.max(TS)).first()
        if first is not None:
            near = read_play_log(spark, log_dir).where(F.col(TS).between(F.lit(first), F.lit(last)))
            add_rows(missing_rows(good.select(*PLAY_COLUMNS), near), os.path.join(log_dir, "plays"))
    finally:
        checked.unpersist()
    return read_play_log(spark, log_dir)


def merge_play_files(spark: SparkSession, paths: Sequence[str] | str, log_dir: str) -> DataFrame:
    """Merges landed log files, read as numbered lines."""
    return merge_play_lines(read_numbered_lines(spark, paths), log_dir)
