"""Landing raw play-log files: lenient scans and validated, partitioned loads.

Log files are read as numbered lines (split-safe), so the byte-order mark of
line 1 is recognised however a file is split.  The validated load writes good
rows as Parquet partitioned by ``play_date`` and every rejected line, with
its file, line number and reason, to a quarantine table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.sources.lines import read_numbered_lines
from playlens.sources.playlog import PLAY_FIELDS, parse_plays, validate_plays

SCAN_COLUMNS = ["userid", "timestamp", "artistname", "trackname"]
GOOD_COLUMNS = [*PLAY_FIELDS, "play_date"]
QUARANTINE_COLUMNS = ["file", "line_no", "reason"]


def scan_tsv_of(lines: DataFrame) -> DataFrame:
    """Plays from numbered log lines, malformed lines kept with nulls.

    The two id columns are dropped after parsing, as the listening queries
    never use them.
    """
    return parse_plays(lines).select(*SCAN_COLUMNS)


def scan_tsv_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    return scan_tsv_of(read_numbered_lines(spark, paths))


def validated_plays(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows with ``play_date``, quarantined lines with ``reason``)."""
    checked = validate_plays(lines)
    good = checked.where(F.col("reason").isNull()).select(*GOOD_COLUMNS)
    bad = checked.where(F.col("reason").isNotNull()).withColumnRenamed("path", "file").select(*QUARANTINE_COLUMNS)
    return good, bad


def ingest_play_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Validates lines, writes good rows and quarantine, returns good rows.

    Good rows go to ``<out_dir>/plays`` partitioned by ``play_date`` and the
    quarantine to ``<out_dir>/quarantine``; both replace earlier output (the
    whole dataset, not only the partitions written).
    """
    spark = lines.sparkSession
    good, bad = validated_plays(lines)
    plays_path = os.path.join(out_dir, "plays")
    # Rows of one date meet in few tasks, so a date gets few files.
    good.hint("rebalance", F.col("play_date")).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "play_date"
    ).parquet(plays_path)
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.schema(good.schema).parquet(plays_path).select(*GOOD_COLUMNS)


def ingest_play_files(spark: SparkSession, paths: Sequence[str] | str, out_dir: str) -> DataFrame:
    return ingest_play_lines(read_numbered_lines(spark, paths), out_dir)
