"""Data-quality reports on the listening log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.rows import dealt_by
from playlens.plans.listening import ARTIST, PLAY_COLUMNS, TRACK, TS, USER, read_plays

# Bounds of plausible play times, as epoch seconds: 2000-01-01 and
# 2030-01-01, both 00:00:00 UTC.
EARLIEST_PLAUSIBLE_S = 946_684_800
LATEST_PLAUSIBLE_S = 1_893_456_000


def artist_name_variants_of(plays: DataFrame) -> DataFrame:
    """Artist ids seen under two or more exact spellings of the name.

    ``collect_set`` is partially aggregated in every task, so an artist with a
    huge number of plays still sends only its few distinct names per task.
    """
    named = plays.where(F.col("artistid").isNotNull() & F.col(ARTIST).isNotNull())
    grouped = named.groupBy("artistid").agg(
        F.array_sort(F.collect_set(ARTIST)).alias("names"), F.count(F.lit(1)).alias("plays")
    )
    return grouped.where(F.size("names") >= 2).select(
        "artistid", F.size("names").cast("long").alias("n_names"), "names", "plays"
    )


def missing_ids_report_of(plays: DataFrame) -> DataFrame:
    def nulls(c):
        return F.count(F.when(F.col(c).isNull(), 1)).alias(f"no_{c}")

    return plays.groupBy(USER).agg(
        F.count(F.lit(1)).alias("plays"),
        nulls("artistid"),
        nulls("trackid"),
        nulls(ARTIST),
        nulls(TRACK),
        F.count(F.when(F.col(TS).isNull(), 1)).alias("no_timestamp"),
    )


def play_quality_report_of(plays: DataFrame) -> DataFrame:
    """One row per defect check with failing and total row counts.

    Three passes: row-level checks over the log, repeated rows over full-row
    groups, and tied times over ``(userid, timestamp)`` groups.  The groups are
    nearly as many as the plays, so they are dealt out in parts of bounded size.
    """
    secs = F.unix_seconds(F.col(TS))
    per_row = plays.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col(TS).isNull(), 1)).alias("null_timestamp"),
        F.count(F.when(secs < EARLIEST_PLAUSIBLE_S, 1)).alias("before_2000"),
        F.count(F.when(secs >= LATEST_PLAUSIBLE_S, 1)).alias("after_2030"),
        F.count(F.when(F.col(ARTIST).isNull() | F.col(TRACK).isNull(), 1)).alias("null_song"),
    )
    row_checks = per_row.select(
        "total",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failing"))
                    for n in ("null_timestamp", "before_2000", "after_2030", "null_song")
                ]
            )
        ).alias("c"),
    ).select("c.check_name", "c.failing", "total")
    copies = dealt_by(plays.select(*PLAY_COLUMNS), PLAY_COLUMNS).groupBy(*PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    repeated = copies.agg(
        F.sum(F.col("_c") - 1).cast("long").alias("failing"), F.sum("_c").cast("long").alias("total")
    ).select(F.lit("repeated_row").alias("check_name"), "failing", "total")
    ties = dealt_by(plays.select(USER, TS), [USER, TS]).groupBy(USER, TS).agg(F.count(F.lit(1)).alias("_c"))
    tied = ties.agg(
        F.coalesce(F.sum(F.when(F.col(TS).isNotNull() & (F.col("_c") > 1), F.col("_c"))), F.lit(0))
        .cast("long")
        .alias("failing"),
        F.sum("_c").cast("long").alias("total"),
    ).select(F.lit("tied_time").alias("check_name"), "failing", "total")
    return row_checks.unionByName(repeated).unionByName(tied)


def artist_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artist_name_variants_of(read_plays(spark, tables_dir))


def missing_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_ids_report_of(read_plays(spark, tables_dir))


def play_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return play_quality_report_of(read_plays(spark, tables_dir))
