"""Approximate queries against exact answers; transition rank against numpy."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.plans import listening, sketches, songgraph


def _within(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 2 if exact < 40 else 0)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def plays(request, spark, data_root):
    return spark.read.parquet(os.path.join(data_root, request.param, "plays.parquet"))


def test_approx_distinct_songs_per_user(plays):
    exact = {r.userid: r.distinct_songs for r in listening.distinct_items_per_user_of(plays).collect()}
    est = {r.userid: r.approx_distinct_songs for r in sketches.approx_distinct_items_per_user_of(plays).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[u], exact[u]) for u in exact)


def test_approx_song_listeners(plays):
    exact = {
        (r.artistname, r.trackname): (r.plays, r.listeners) for r in listening.song_stats_of(plays).collect()
    }
    est = {(r.artistname, r.trackname): (r.plays, r.approx_listeners) for r in sketches.approx_song_listeners_of(plays).collect()}
    assert set(est) == set(exact)
    assert all(est[k][0] == exact[k][0] and _within(est[k][1], exact[k][1]) for k in exact)


def test_approx_daily_active_users(plays):
    exact = {r.play_date: (r.plays, r.active_users) for r in listening.daily_active_users_of(plays).collect()}
    est = {r.play_date: (r.plays, r.approx_users) for r in sketches.approx_daily_active_users_of(plays).collect()}
    assert set(est) == set(exact)
    assert all(est[d][0] == exact[d][0] and _within(est[d][1], exact[d][1]) for d in exact)
    weekly = sketches.merge_weekly(sketches.daily_user_sketches(plays)).collect()
    assert all(r.approx_users >= 1 for r in weekly)


def _check_heavy(found, exact, n, share, err):
    for song, c in exact.items():
        if c >= share * n:
            assert song in found, song
    for song, c in found.items():
        assert exact[song] >= share / 2 * n
        assert abs(c - exact[song]) <= err * n


def test_approx_top_songs(plays):
    n = plays.count()
    exact = {(r.artistname, r.trackname): r.plays for r in listening.song_stats_of(plays).collect()}
    found = {(r.artistname, r.trackname): r.approx_plays for r in sketches.approx_top_songs_of(plays).collect()}
    _check_heavy(found, exact, n, 0.001, 0.0001)


def test_heavy_hitters_with_few_counters(spark):
    rng = random.Random(7)
    # Made-up skewed play list: a few hot songs among many rare ones.
    songs = [("hot", f"h{i}") for i in range(5) for _ in range(400 - 60 * i)]
    songs += [(None if i % 11 == 0 else "a", f"r{i}") for i in range(6000)]
    rng.shuffle(songs)
    df = spark.createDataFrame(songs, "artistname string, trackname string").repartition(5)
    exact = {}
    for s in songs:
        exact[s] = exact.get(s, 0) + 1
    n = len(songs)
    found = {(r.artistname, r.trackname): r.approx_plays for r in sketches.approx_top_songs_of(df, 0.02, 0.005).collect()}
    _check_heavy(found, exact, n, 0.02, 0.005)
    assert {("hot", f"h{i}") for i in range(5)} <= set(found)


def test_session_duration_quantiles(plays):
    durations = sorted(
        r.duration_s for r in listening.session_tracklists_of(plays).collect() if r.duration_s is not None
    )
    s = len(durations)
    for r in sketches.session_duration_quantiles_of(plays).collect():
        assert r.n_sessions == s
        ranks = [i + 1 for i, d in enumerate(durations) if d == r.duration_s]
        assert any(abs(k - r.q * s) <= 0.001 * s + 1 for k in ranks)


def test_transition_rank_matches_power_iteration(spark, sf_small):
    plays = spark.read.parquet(os.path.join(sf_small, "plays.parquet"))
    edges = songgraph.track_transitions_of(plays).collect()
    nodes = sorted({(e.from_artist, e.from_track) for e in edges} | {(e.to_artist, e.to_track) for e in edges},
                   key=lambda x: (str(x[0]), str(x[1])))
    index = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for e in edges:
        w[index[(e.from_artist, e.from_track)], index[(e.to_artist, e.to_track)]] += e.transitions
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        new = (1 - 0.85) / n + 0.85 * (flow + r[out == 0].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            break
        r = new
    got = {(x.artistname, x.trackname): x.rank for x in songgraph.song_transition_rank_of(plays).collect()}
    assert set(got) == set(index)
    for song, i in index.items():
        assert abs(got[song] - r[i]) <= 0.001 * r[i]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_transition_rank_settles_in_few_rounds(spark):
    # Made-up plays: many songs, most of them sent twice, so that they mainly follow themselves.
    song = F.pmod(F.xxhash64("id"), F.lit(500)).cast("string")
    plays = spark.range(3_000).select(
        F.lit("u").alias("userid"), F.timestamp_seconds(F.col("id") * 600).alias("timestamp"),
        F.lit("A").alias("artistname"), song.alias("trackname"), F.explode(F.sequence(F.lit(0), F.col("id") % 3)),
    )
    ranks = songgraph.song_transition_rank_of(plays, max_rounds=25)
    assert ranks.count() == plays.select("trackname").distinct().count()
    assert abs(ranks.agg(F.sum("rank")).first()[0] - 1) < 1e-9


def test_transition_rank_of_plays_without_transitions(spark):
    plays = spark.sql("SELECT 'u' userid, TIMESTAMP '2025-01-01 00:00:00' timestamp, 'A' artistname, 'T' trackname")
    assert songgraph.song_transition_rank_of(plays).collect() == []


def test_transitions_count_consecutive_pairs(spark):
    rows = [
        ("u", "2024-01-01 00:00:00", "A", "x"),
        ("u", "2024-01-01 00:00:00", "A", "x"),
        ("u", "2024-01-01 00:00:00", None, "y"),
        ("u", "2024-01-01 00:20:29", "B", "z"),
        ("u", "2024-01-01 00:41:00", "A", "x"),
    ]
    df = spark.createDataFrame(rows, "userid string, ts string, artistname string, trackname string").select(
        "userid", F.to_timestamp("ts").alias("timestamp"), "artistname", "trackname"
    )
    got = {(r.from_artist, r.from_track, r.to_artist, r.to_track): r.transitions
           for r in songgraph.track_transitions_of(df).collect()}
    assert got == {(None, "y", "A", "x"): 1, ("A", "x", "A", "x"): 1, ("A", "x", "B", "z"): 1}
