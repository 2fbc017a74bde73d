"""Game roster queries: players per rank and level, key checks, batch loads.

Tables: ``players(player_id, player_name, rank, level_id)`` keyed by
``player_id``; ``levels(level_id, level_name)`` keyed by ``level_id``; and
``player_inserts`` with the same columns plus ``batch_id`` and
``received_at``, holding rows received in insert batches.

Ranks and level names are compared exactly as stored and null is a group of
its own.  The level catalogue is joined as a broadcast only after its row
count is checked against a bound.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.checks import (
    broadcast_if_small,
    multiset_diff,
    primary_key_violations,
    require_primary_key,
)
from playlens.operators.inserts import apply_batches, decide_batches
from playlens.sources.sinks import create_table, insert_rows, register_parquet_table
from playlens.sources.tables import fresh_dir, read_table, table_path

PLAYER_COLUMNS = ["player_id", "player_name", "rank", "level_id"]
PLAYER_DDL = "player_id bigint, player_name string, rank string, level_id bigint"

# The report as SQL text over tables registered by name; identifiers are
# case-insensitive, so it runs against lower-case column names as written.
PLAYER_LEVEL_REPORT_SQL = """
SELECT Rank, Level_Name, count(*) AS num_players
FROM Players JOIN Levels ON (Players.Level_ID = Levels.Level_ID)
GROUP BY Rank, Level_Name
"""


def player_level_report_of(players: DataFrame, levels: DataFrame, check_keys: bool = True) -> DataFrame:
    """Players per (rank, level name) over an inner join on ``level_id``."""
    if check_keys:
        require_primary_key(players, ["player_id"], "players")
        require_primary_key(levels, ["level_id"], "levels")
    lv = broadcast_if_small(levels.select("level_id", "level_name"))
    joined = players.select("rank", "level_id").join(lv, "level_id")
    return joined.groupBy("rank", "level_name").agg(F.count(F.lit(1)).alias("num_players"))


def sql_player_level_report_of(spark: SparkSession, players_path: str, levels_path: str) -> DataFrame:
    """The same report answered by SQL over catalog tables named Players and Levels.

    The tables stay in the catalog, for other sessions to query by name.
    """
    register_parquet_table(spark, "Players", players_path)
    register_parquet_table(spark, "Levels", levels_path)
    return spark.sql(PLAYER_LEVEL_REPORT_SQL).toDF("rank", "level_name", "num_players")


def players_per_level_of(players: DataFrame, levels: DataFrame) -> DataFrame:
    """Every level with its player count, 0 for empty levels.

    Players are counted per ``level_id`` first (a partial aggregate), so the
    join sees one row per level whatever the skew.
    """
    counts = players.where(F.col("level_id").isNotNull()).groupBy("level_id").agg(
        F.count(F.lit(1)).alias("num_players")
    )
    joined = levels.select("level_id", "level_name").join(counts, "level_id", "left")
    return joined.select("level_id", "level_name", F.coalesce("num_players", F.lit(0)).cast("long").alias("num_players"))


def unknown_level_players_of(players: DataFrame, levels: DataFrame) -> DataFrame:
    lv = broadcast_if_small(levels.select("level_id").distinct())
    missing = players.select("player_id", "level_id").join(lv, "level_id", "left_anti")
    return missing.select(
        "player_id",
        "level_id",
        F.when(F.col("level_id").isNull(), F.lit("null_level")).otherwise(F.lit("unknown_level")).alias("reason"),
    )


def duplicate_level_names_of(levels: DataFrame) -> DataFrame:
    named = levels.where(F.col("level_name").isNotNull())
    grouped = named.groupBy("level_name").agg(
        F.count(F.lit(1)).alias("n_levels"), F.array_sort(F.collect_list("level_id")).alias("level_ids")
    )
    return grouped.where(F.col("n_levels") >= 2)


def player_key_violations_of(players: DataFrame, inserts: DataFrame) -> DataFrame:
    keys = players.select("player_id").unionByName(inserts.select("player_id"))
    return primary_key_violations(keys, ["player_id"]).select("player_id", "occurrences")


def diff_tables_of(left: DataFrame, right: DataFrame) -> DataFrame:
    return multiset_diff(left, right, PLAYER_COLUMNS)


def player_inserts_load_of(players: DataFrame, inserts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch decisions and the updated roster, both as DataFrames."""
    decisions = decide_batches(players, inserts, "player_id", "batch_id")
    roster = apply_batches(players.select(*PLAYER_COLUMNS), inserts, decisions, "batch_id")
    return decisions, roster


def load_player_inserts(
    spark: SparkSession, players: DataFrame, inserts: DataFrame, out_dir: str, table: str = "players_loaded"
) -> tuple[DataFrame, DataFrame]:
    """Applies the batches and publishes the results under ``out_dir``.

    The updated roster is a catalog table ``table`` declared with the roster
    schema at ``<out_dir>/players``: the original rows go in first, then the
    accepted batches' rows are inserted, both by column position.  Every
    batch, refused ones included, is written with its decision and reason
    to ``<out_dir>/batches``.  Both replace an earlier run's output, and
    running again on the published roster applies nothing twice, as every
    batch's keys are then present.
    """
    decisions = decide_batches(players, inserts, "player_id", "batch_id")
    decisions.write.mode("overwrite").parquet(os.path.join(out_dir, "batches"))
    decisions = spark.read.parquet(os.path.join(out_dir, "batches"))
    create_table(spark, table, PLAYER_DDL, os.path.join(out_dir, "players"))
    insert_rows(players.select(*PLAYER_COLUMNS), table, overwrite=True)
    accepted = decisions.where(F.col("accepted")).select("batch_id")
    insert_rows(inserts.join(accepted, "batch_id", "left_semi").select(*PLAYER_COLUMNS), table)
    spark.catalog.refreshTable(table)
    return decisions, spark.table(table)


# --------------------------------------------------------------------------
# Entry points over a table folder
# --------------------------------------------------------------------------


def _players(spark, d):
    return read_table(spark, d, "players")


def _levels(spark, d):
    return read_table(spark, d, "levels")


def _inserts(spark, d):
    return read_table(spark, d, "player_inserts")


def player_level_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per rank and level name, after checking both keys."""
    return player_level_report_of(_players(spark, tables_dir), _levels(spark, tables_dir))


def sql_player_level_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_player_level_report_of(spark, table_path(tables_dir, "players"), table_path(tables_dir, "levels"))


def players_per_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players_per_level_of(_players(spark, tables_dir), _levels(spark, tables_dir))


def unknown_level_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_level_players_of(_players(spark, tables_dir), _levels(spark, tables_dir))


def duplicate_level_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_level_names_of(_levels(spark, tables_dir))


def player_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_key_violations_of(_players(spark, tables_dir), _inserts(spark, tables_dir))


def diff_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diff_tables_of(_players(spark, tables_dir), _inserts(spark, tables_dir))


def player_inserts_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the received batches; returns one decision row per batch."""
    out = fresh_dir(spark, "player_inserts_load")
    decisions, _ = load_player_inserts(spark, _players(spark, tables_dir), _inserts(spark, tables_dir), out)
    return decisions


def roster_report_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per rank and level on the roster after the batch load."""
    out = fresh_dir(spark, "roster_report_after_load")
    _, roster = load_player_inserts(spark, _players(spark, tables_dir), _inserts(spark, tables_dir), out)
    return player_level_report_of(roster, _levels(spark, tables_dir), check_keys=False)
