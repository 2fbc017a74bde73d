"""Batch inserts against a sequential brute-force application."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from playlens.plans import roster


def brute_force(players: pd.DataFrame, inserts: pd.DataFrame) -> dict[int, tuple[bool, str | None]]:
    keys = set(players["player_id"].dropna().astype("int64"))
    out = {}
    for batch_id, rows in sorted(inserts.groupby("batch_id"), key=lambda kv: kv[0]):
        ids = rows["player_id"]
        if ids.isna().any():
            out[batch_id] = (False, "null_key")
        elif ids.duplicated().any():
            out[batch_id] = (False, "repeated_key")
        elif any(int(k) in keys for k in ids):
            out[batch_id] = (False, "existing_key")
        else:
            keys.update(int(k) for k in ids)
            out[batch_id] = (True, None)
    return out


SCHEMA_P = "player_id bigint, player_name string, rank string, level_id bigint"
SCHEMA_I = "batch_id bigint, player_id bigint, player_name string, rank string, level_id bigint"


def test_chained_batches(spark):
    players = spark.createDataFrame([(1, "a", "Cadet", 1), (2, "b", "Cadet", 1)], SCHEMA_P)
    rows = [
        (10, 5, "x", "Cadet", 1), (10, 6, "y", "Cadet", 1),   # accepted
        (11, 6, "y", "Cadet", 1), (11, 7, "z", "Cadet", 1),   # 6 taken by 10
        (12, 7, "z", "Cadet", 1),                              # 7 free: 11 was refused
        (13, 8, "w", "Cadet", 1), (13, 8, "w", "Cadet", 1),   # exact repeat
        (14, None, "n", "Cadet", 1), (14, 9, "m", "Cadet", 1),  # null key
        (15, 2, "b", "Cadet", 1),                              # in players
        (16, 5, "x", "Cadet", 1), (16, 6, "y", "Cadet", 1),   # batch 10 sent again
        (9, 7, "q", "Cadet", 1),                               # lower id takes 7 first
    ]
    inserts = spark.createDataFrame(rows, SCHEMA_I)
    decisions, roster_df = roster.player_inserts_load_of(players, inserts)
    got = {r.batch_id: (r.accepted, r.reason) for r in decisions.collect()}
    assert got == {
        9: (True, None),
        10: (True, None),
        11: (False, "existing_key"),
        12: (False, "existing_key"),
        13: (False, "repeated_key"),
        14: (False, "null_key"),
        15: (False, "existing_key"),
        16: (False, "existing_key"),
    }
    ids = [r.player_id for r in roster_df.collect()]
    assert sorted(ids) == [1, 2, 5, 6, 7]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sequential_application(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    players = spark.read.parquet(os.path.join(d, "players.parquet"))
    inserts = spark.read.parquet(os.path.join(d, "player_inserts.parquet"))
    expected = brute_force(players.toPandas(), inserts.toPandas())
    decisions, roster_df = roster.player_inserts_load_of(players, inserts)
    got = {r.batch_id: (r.accepted, r.reason) for r in decisions.collect()}
    assert got == expected
    assert roster_df.count() == roster_df.select("player_id").distinct().count()


def test_report_refuses_repeated_keys(spark):
    players = spark.createDataFrame([(1, "a", "Cadet", 1), (1, "b", "Cadet", 1)], SCHEMA_P)
    levels = spark.createDataFrame([(1, "Hall")], "level_id bigint, level_name string")
    with pytest.raises(ValueError, match="null or repeated"):
        roster.player_level_report_of(players, levels)


def test_loaded_roster_is_a_queryable_table(spark, sf_small, scratch):
    import tempfile

    out = tempfile.mkdtemp(prefix="roster-", dir=scratch)
    players = spark.read.parquet(os.path.join(sf_small, "players.parquet"))
    inserts = spark.read.parquet(os.path.join(sf_small, "player_inserts.parquet"))
    decisions, table = roster.load_player_inserts(spark, players, inserts, out, "roster_test")
    accepted = decisions.where("accepted").agg({"n_rows": "sum"}).first()[0] or 0
    assert spark.sql("SELECT count(*) FROM roster_test").first()[0] == players.count() + accepted
    assert table.count() == table.select("player_id").distinct().count()
    again, table2 = roster.load_player_inserts(spark, table, inserts, tempfile.mkdtemp(prefix="roster-", dir=scratch), "roster_again")
    assert again.where("accepted").count() == 0
    assert table2.count() == table.count()
