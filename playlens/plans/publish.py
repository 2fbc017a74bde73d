"""Publishing jobs: the three-result activity report and dated exports.

The activity report reads the listening log, a table or landed text files, once
(persisted for its three consumers), builds distinct songs per user, the 100 most played songs and
the 10 longest sessions with their track lists, and writes each as Parquet.
The export variant writes each result as one ordered Parquet file and
registers it as a catalog table.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.time import utc_date
from playlens.plans import listening as L
from playlens.plans.ingest import scan_tsv_files
from playlens.plans.listening import PLAYS_SCHEMA
from playlens.sources.intermediate import numbered_in_order
from playlens.sources.sinks import (
    parquet_data_files,
    register_parquet_table,
    write_parquet,
    write_single_parquet,
)
from playlens.sources.tables import fresh_dir, table_path

LOG = logging.getLogger("playlens.publish")

RESULT_NAMES = ("distinct_songs", "popular_songs", "df_sessions")


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listening log with its declared schema, without the id columns."""
    log = spark.read.schema(PLAYS_SCHEMA).parquet(table_path(tables_dir, "plays"))
    return log.drop("artistid", "trackid")


def activity_results(log: DataFrame) -> dict[str, DataFrame]:
    """The three results, each in its defined order."""
    return {
        "distinct_songs": L.distinct_items_per_user_of(log),
        "popular_songs": L.top_items_of(log, 100),
        "df_sessions": L.longest_sessions_with_items_of(log, 10),
    }


def _orders() -> dict[str, list[Column]]:
    """The order of each result's rows."""
    user, artist, track = (F.col(c).asc_nulls_first() for c in (L.USER, L.ARTIST, L.TRACK))
    return {
        "distinct_songs": [F.desc("distinct_songs"), user],
        "popular_songs": [F.desc("plays"), artist, track],
        "df_sessions": [F.col("duration_s").desc_nulls_last(), user, F.asc("session_id")],
    }


_MEASURES = {"distinct_songs": "distinct_songs", "popular_songs": "plays", "df_sessions": "duration_s"}


def _summary(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(_MEASURES[name]).cast("long").alias("measure_total"))
        .select(F.lit(name).alias("result_name"), "n_rows", "measure_total")
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _publish(spark: SparkSession, log: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Writes the three results under ``out_dir`` and reads them back.

    The log is kept while they are built, so its source is read once.  Each
    result replaces ``<out_dir>/<name>`` from any earlier run, so a re-run after
    a stop gives the same datasets.
    """
    log = log.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in activity_results(log).items():
            path = os.path.join(out_dir, name)
            write_parquet(df, path)
            LOG.info("%s: first rows %s", name, spark.read.parquet(path).limit(10).collect())
    finally:
        log.unpersist()
    return {name: spark.read.parquet(os.path.join(out_dir, name)) for name in RESULT_NAMES}


def activity_report_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes the three results under ``out_dir``; returns their summary."""
    return _summary(spark, _publish(spark, read_log(spark, tables_dir), out_dir))


def text_log_report_to(spark: SparkSession, paths: Sequence[str] | str, out_dir: str) -> DataFrame:
    """The activity report straight from headerless tab-separated log files.

    Lines that are not plays stay in the log as rows with nulls.  Returns the
    rows of all three results with their ``position`` in each; columns that a
    result lacks are null.
    """
    results = _publish(spark, scan_tsv_files(spark, paths), out_dir)
    orders = _orders()
    columns = {
        L.USER: "string", L.ARTIST: "string", L.TRACK: "string",
        "session_start": "timestamp", "session_end": "timestamp", "tracklist": "array<string>",
    }
    parts = []
    for name, df in results.items():
        placed = numbered_in_order(df, orders[name], "position")
        filled = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()]
        value = F.col(_MEASURES[name]).cast("long").alias("value")
        parts.append(placed.select(F.lit(name).alias("result_name"), "position", *filled, value))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def activity_report_export_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """One ordered Parquet file per result, each registered as a table.

    Files land at ``<out_dir>/results/<name>/<name>.parquet``.  Returns
    ``table_name, n_rows, file_count`` with the count taken by querying the
    registered table.
    """
    log = read_log(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for name, df in activity_results(log).items():
            folder = os.path.join(out_dir, "results", name)
            write_single_parquet(df, folder, f"{name}.parquet", _orders()[name])
            n = register_parquet_table(spark, name, folder).count()
            rows.append((name, n, len(parquet_data_files(spark, folder))))
    finally:
        log.unpersist()
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, file_count bigint")


def plays_by_date_export_to(spark: SparkSession, plays: DataFrame, out_dir: str, table: str = "plays_by_date") -> DataFrame:
    """Writes plays partitioned by UTC ``play_date`` and registers the table.

    A null timestamp goes to the null partition.  The whole dataset is
    replaced on every run, partitions the new data lacks included.  Returns
    the row count per partition, read back through the registered table.
    """
    dated = plays.withColumn("play_date", utc_date(F.unix_seconds("timestamp")))
    # Rows of one date meet in few tasks, so a date gets few files.
    write_parquet(dated.hint("rebalance", F.col("play_date")), out_dir, ["play_date"])
    registered = register_parquet_table(spark, table, out_dir, partitioned=True)
    return registered.groupBy("play_date").agg(F.count(F.lit(1)).alias("n_rows"))


def activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct songs per user, top songs and longest sessions, published."""
    return activity_report_to(spark, tables_dir, fresh_dir(spark, "activity_report"))


def activity_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity report as single files registered as catalog tables."""
    return activity_report_export_to(spark, tables_dir, fresh_dir(spark, "activity_report_export"))


def plays_by_date_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listening log published with one folder per play date."""
    plays = L.read_plays(spark, tables_dir)
    return plays_by_date_export_to(spark, plays, fresh_dir(spark, "plays_by_date"))
