"""Daily sessions when days come late, out of order or with a wrong date."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from playlens.plans import incremental

GAP = dt.timedelta(seconds=incremental.GAP_S)


def land(spark, daily, times):
    rows = spark.createDataFrame([("u", t) for t in times], "userid string, timestamp string")
    rows = rows.withColumn("timestamp", F.to_timestamp("timestamp")).withColumn("play_date", F.to_date("timestamp"))
    rows.coalesce(1).write.mode("append").partitionBy("play_date").parquet(daily)


def whole_log(times):
    sessions = []
    for t in sorted(map(dt.datetime.fromisoformat, times)):
        if sessions and t - sessions[-1][1] < GAP:
            sessions[-1][1:] = t, sessions[-1][2] + 1
        else:
            sessions.append([t, t, 1])
    return sessions


def test_late_and_misdated_plays(spark, scratch):
    root = tempfile.mkdtemp(dir=scratch)
    daily, state = os.path.join(root, "daily"), os.path.join(root, "state")
    # Made-up loads: a wrong future date, ordinary days, a missing day between two, late plays.
    loads = [
        (["2024-03-01 23:50:00", "2091-01-01 10:00:00"], 2),
        (["2024-03-03 00:05:00", "2024-03-03 12:00:00"], 1),
        (["2024-03-02 00:01:00", "2024-03-02 23:55:00"], 2),
        (["2024-03-01 23:35:00", "2024-03-01 08:00:00"], 2),
        (["2024-03-01 09:00:00"], 1),
        ([], 0),
    ]
    times = []
    for load, n_processed in loads:
        if load:
            land(spark, daily, load)
        times += load
        assert len(incremental.advance_days(spark, daily, state)) == n_processed
        rows = incremental.current_sessions(spark, state).orderBy("session_start")
        got = rows.select(F.col("session_start").cast("string"), F.col("session_end").cast("string"), "n_plays").collect()
        assert [tuple(r) for r in got] == [(str(a), str(b), n) for a, b, n in whole_log(times)]


def test_waiting_days_share_a_job(spark, scratch, monkeypatch):
    root = tempfile.mkdtemp(dir=scratch)
    daily = os.path.join(root, "daily")
    # Made-up plays: a session over three midnights' worth of days, one that ends just before midnight, a gap of a day.
    start = dt.datetime(2024, 3, 1, 22)
    times = [str(start + dt.timedelta(minutes=20 * i)) for i in range(160)]
    times += ["2024-03-04 12:00:00", "2024-03-04 23:50:00", "2024-03-05 09:00:00", "2024-03-07 00:00:00"]
    land(spark, daily, times)
    runs = []
    whole = incremental.advance_stretch
    monkeypatch.setattr(incremental, "advance_stretch", lambda *a: (runs.append(list(a[3])), whole(*a)))
    for most, n_runs in ((28, 2), (2, 4), (1, 6)):
        runs.clear()
        monkeypatch.setattr(incremental, "STRETCH_DAYS", most)
        state = os.path.join(root, f"state{most}")
        assert len(incremental.advance_days(spark, daily, state)) == 6 and len(runs) == n_runs
        assert incremental.advance_days(spark, daily, state) == []
        rows = incremental.current_sessions(spark, state).orderBy("session_start")
        got = rows.select(F.col("session_start").cast("string"), F.col("session_end").cast("string"), "n_plays").collect()
        assert [tuple(r) for r in got] == [(str(a), str(b), n) for a, b, n in whole_log(times)]
