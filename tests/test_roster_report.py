"""The roster report on a small roster whose result is known."""

from __future__ import annotations

from playlens.plans import roster

PLAYERS = [
    (13, "Raven", "Cadet", 48),
    (25, "CryHavoc", "Lieutenant", 51),
    (37, "oolala", "Lieutenant", 17),
    (443, "TheSquid", "Colonel", 89),
    (509, "meh", "Cadet", 48),
]
LEVELS = [
    (48, "Caverns of Doom"),
    (51, "Lake of the Undead"),
    (17, "Forest of Evil Things"),
    (89, "Island of Darkness"),
]


def test_players_by_rank_and_level(spark):
    players = spark.createDataFrame(PLAYERS, "player_id long, player_name string, rank string, level_id long")
    levels = spark.createDataFrame(LEVELS, "level_id long, level_name string")
    assert sorted(map(tuple, roster.player_level_report_of(players, levels).collect())) == [
        ("Cadet", "Caverns of Doom", 2),
        ("Colonel", "Island of Darkness", 1),
        ("Lieutenant", "Forest of Evil Things", 1),
        ("Lieutenant", "Lake of the Undead", 1),
    ]
