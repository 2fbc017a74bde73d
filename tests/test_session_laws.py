"""Laws of sessionization on the real plays table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from playlens.plans import listening


def test_cutoff_laws(spark, sf_small):
    plays = spark.read.parquet(os.path.join(sf_small, "plays.parquet"))
    rows = sorted(listening.session_count_by_cutoff_of(plays).collect(), key=lambda r: r.cutoff_minutes)
    assert [r.cutoff_minutes for r in rows] == list(listening.SESSION_CUTOFFS)
    for a, b in zip(rows, rows[1:]):
        assert b.sessions <= a.sessions
        assert b.longest_s >= a.longest_s


def test_exact_sessions_nest_in_rounded_ones(spark, sf_small):
    plays = spark.read.parquet(os.path.join(sf_small, "plays.parquet")).withColumn("_row", F.monotonically_increasing_id())
    plays = plays.checkpoint()
    rounded = listening.sessionize_of(plays).select("_row", F.col("session_id").alias("r"), "userid")
    exact = listening.sessionize_of(plays, rule="exact").select("_row", F.col("session_id").alias("e"))
    pairs = rounded.join(exact, "_row")
    assert pairs.count() == plays.count()
    spread = pairs.groupBy("userid", "e").agg(F.count_distinct("r").alias("n")).where("n > 1").count()
    assert spread == 0
    per_user = pairs.groupBy("userid").agg(F.max("r").alias("r"), F.max("e").alias("e")).where("e < r").count()
    assert per_user == 0


def test_partitioning_never_changes_sessions(spark, sf_small):
    plays = spark.read.parquet(os.path.join(sf_small, "plays.parquet"))
    base = sorted(map(tuple, listening.sessionize_of(plays).collect()), key=repr)
    shuffled = sorted(map(tuple, listening.sessionize_of(plays.repartition(7)).collect()), key=repr)
    assert base == shuffled


def _brute_force_sessions(rows):
    """Session number per row index, computed directly from the rule."""
    by_user = {}
    for i, (user, sec) in enumerate(rows):
        by_user.setdefault(user, []).append((sec, i))
    out = {}
    for user, items in by_user.items():
        nulls = [i for sec, i in items if sec is None]
        for i in nulls:
            out[i] = len(nulls)
        secs = sorted({sec for sec, _ in items if sec is not None})
        number, prev, numbering = len(nulls), None, {}
        for sec in secs:
            if prev is None or sec - prev >= 1230:
                number += 1
            numbering[sec] = number
            prev = sec
        for sec, i in items:
            if sec is not None:
                out[i] = numbering[sec]
    return out


def test_hot_listener_matches_brute_force(spark):
    import datetime as dt
    import random

    rng = random.Random(11)
    # Made-up log: one listener holds a third of the rows, including a pile of
    # copies in one second and null times; gaps straddle the 1,230 s rule.
    rows = []
    t = 1_700_000_000
    for _ in range(3000):
        t += rng.choice([5, 60, 1229, 1230, 1231, 4000, 90_000])
        rows.append(("hot", t))
    rows += [("hot", t)] * 300 + [("hot", None)] * 3
    for u in range(60):
        s = 1_700_000_000 + u * 1000
        for _ in range(110):
            s += rng.choice([30, 1200, 1300, 86_400])
            rows.append((f"u{u}", s))
    rng.shuffle(rows)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    data = [
        (i, user, None if sec is None else epoch + dt.timedelta(seconds=sec)) for i, (user, sec) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, "i long, userid string, timestamp timestamp").repartition(9)
    from playlens.operators import sessions as S

    got = {r.i: r.session_id for r in S.sessionize(df, "userid", "timestamp", 20, "rounded", 3600).collect()}
    assert got == _brute_force_sessions(rows)


def test_building_session_plans_starts_no_job(spark, sf_small):
    plays = spark.read.parquet(os.path.join(sf_small, "plays.parquet"))
    context = spark.sparkContext
    context.setJobGroup("session plans", "only building plans")
    try:
        for build in (
            listening.sessionize_of, listening.sessionize_with_gaps_of, listening.longest_sessions_with_items_of,
            listening.session_tracklists_of, listening.play_gaps_of, listening.session_count_by_cutoff_of,
        ):
            build(plays).explain()
        assert not context.statusTracker().getJobIdsForGroup("session plans")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_stretches_stay_few_for_a_hot_listener(spark):
    times = spark.range(0, 200_000).selectExpr("'hot' AS userid", "timestamp_seconds(id * 3 % 172800) AS timestamp")
    from playlens.operators import sessions as S

    assert S.stretches(times, "userid", "timestamp", 1230).count() == 2
