"""Text files as numbered lines, however Spark splits them.

``spark.read.text`` returns lines without their position, and a large file
is read as several splits by different tasks.  Each row gets
``monotonically_increasing_id()`` right at the scan; within one split the
ids of its lines are consecutive, so a line's number is the number of lines
in the earlier splits of its file plus its offset inside its split.  The
per-split line counts form a small table (one row per split), prefix-summed
per file.  Tasks look their lines up in it right at the scan, so no text is
shuffled, and no file is ever read by one task as a whole.

Lines end at line feeds only (``lineSep='\\n'``); one trailing carriage
return is dropped, blank lines are kept, a final line feed does not start an
extra line and an empty file has no lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Raw text lines with their file path, split start and scan id.

    Folders are read recursively, so a landing folder with nested
    subfolders is one input.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    raw = reader.text(list(paths))
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )


# Largest table of splits, in bytes, that every task gets a copy of.
SPLITS_MAX_BYTES = 200_000_000


def _splits_fit(raw: DataFrame) -> bool:
    """Whether the table of splits is sure to fit, judged by the files' names alone.

    A task reads part of one file or several small ones, so there are at most
    as many splits as files and tasks together.
    """
    files = raw.inputFiles()
    longest = max(map(len, files), default=0)
    return (len(files) + raw.rdd.getNumPartitions()) * (longest + 64) <= SPLITS_MAX_BYTES


def number_lines(raw: DataFrame) -> DataFrame:
    """``path, line_no, line`` from :func:`read_lines` output.

    ``raw`` is scanned twice (split counts, then the lines).  A file scan
    assigns the same splits to the same partitions every time, so both passes,
    and any task re-run after a lost executor, see the same ids.
    """
    splits = raw.groupBy("path", "_block").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    splits = splits.select("path", "_block", "_first_id", "_before")
    numbered = raw.join(F.broadcast(splits) if _splits_fit(raw) else splits, ["path", "_block"])
    return numbered.select(
        "path",
        (F.col("_before") + F.col("_id") - F.col("_first_id") + 1).cast("long").alias("line_no"),
        F.regexp_replace("line", F.lit("\r\\z"), F.lit("")).alias("line"),
    )


def read_numbered_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Lines of text files with their 1-based number in each file."""
    return number_lines(read_lines(spark, paths))
