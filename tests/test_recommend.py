"""Recommendations: ten unplayed songs each, at least as good as popularity on June."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from playlens.plans import recommend as R


def test_recommendations_hold_up_on_the_next_month(spark, sf_mid):
    plays = spark.read.parquet(os.path.join(sf_mid, "plays.parquet"))
    train = R._plays_between(plays, None, R.TRAIN_END)
    june = R._plays_between(plays, R.TRAIN_END, dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc))
    recs = R.song_recommendations_of(plays)
    per_user = recs.groupBy("userid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct("artistname", "trackname")).alias("d"),
        F.min("rank").alias("lo"),
        F.max("rank").alias("hi"),
    ).collect()
    assert {r.userid for r in per_user} == {r.userid for r in train.select("userid").distinct().collect()}
    assert all((r.n, r.d, r.lo, r.hi) == (10, 10, 1, 10) for r in per_user)
    played = train.select("userid", "artistname", "trackname").distinct()
    overlap = recs.join(
        played.select(F.col("userid").alias("_u"), F.col("artistname").alias("_a"), F.col("trackname").alias("_t")),
        (F.col("userid") == F.col("_u")) & F.col("artistname").eqNullSafe(F.col("_a")) & F.col("trackname").eqNullSafe(F.col("_t")),
    )
    assert overlap.count() == 0
    ranked = recs.orderBy("userid", "rank").collect()
    for a, b in zip(ranked, ranked[1:]):
        if a.userid == b.userid:
            assert a.score >= b.score
    baseline = R.recommend(train, 0.0)
    assert R.hit_rate(recs, train, june) >= R.hit_rate(baseline, train, june)


def _log(spark, rows):
    """Plays made up for the test: (listener, artist, track, month, times)."""
    return spark.createDataFrame(
        [(u, dt.datetime(2025, m, 3, 12, i % 60), a, t) for u, a, t, m, n in rows for i in range(n)],
        "userid string, timestamp timestamp, artistname string, trackname string",
    )


def test_equals_scoring_every_song(spark):
    rng = random.Random(4)
    names = [(rng.choice(["a", "b", "c", None]), f"t{i}") for i in range(60)] + [("a", None)]
    rows = [(f"u{u}", *rng.choice(names[: 61 - 9 * u]), 3, rng.randint(1, 4)) for u in range(5) for _ in range(30)]
    plays, pop, by_user = Counter(), Counter(), Counter()
    artists = Counter()
    for u, a, t, _, n in rows:
        plays[u, a, t] += n
        pop[a, t] += n
        by_user[u] += n
        artists[u, a] += n
    total = sum(pop.values())
    expected = {}
    for u in by_user:
        scored = [
            (-(n / total) * (1 + 10.0 * (artists[u, a] / by_user[u])), -n, a or "", t or "")
            for (a, t), n in pop.items()
            if (u, a, t) not in plays
        ]
        expected[u] = [(a, t) for *_, a, t in sorted(scored)[:7]]
    got = {}
    for r in R.recommend(_log(spark, rows), 10.0, 7).orderBy("userid", "rank").collect():
        got.setdefault(r.userid, []).append((r.artistname or "", r.trackname or ""))
    assert got == expected


def test_taste_for_artists_is_learned(spark):
    """Listeners stay with one artist each, while hits by others are more popular."""
    rows = [(f"crowd{i}", "hits", f"h{j}", 3, 3) for i in range(4) for j in range(15)]
    for u in range(12):
        own = f"artist{u % 3}"
        rows += [(f"u{u}", own, f"s{(u + j) % 20}", 3, 2) for j in range(8)]
        rows += [(f"u{u}", own, f"s{(u + j) % 20}", 5, 1) for j in range(8, 12)]
    plays = _log(spark, rows)
    weight = R.learn_weight(plays)
    assert weight > 0
    fit = plays.where("month(timestamp) = 3")
    may = plays.where("month(timestamp) = 5")
    assert R.hit_rate(R.recommend(fit, weight), fit, may) > R.hit_rate(R.recommend(fit, 0.0), fit, may)


def test_equally_popular_songs_are_ranked_in_many_tasks(spark):
    songs = [(f"artist {i % 7}" if i % 7 else None, f"song {i}", 1 + (i % 50 == 0)) for i in range(4000)]
    rows = spark.createDataFrame(songs, "artistname string, trackname string, _pop long").repartition(8)
    ranked = R._ranked_overall(rows)
    assert "row_number" not in ranked._jdf.queryExecution().toString()
    got = [(r.artistname, r.trackname, r._pop) for r in ranked.orderBy("_rank").collect()]
    assert got == sorted(songs, key=lambda s: (-s[2], s[0] or "", s[1]))
    assert ranked.agg({"_rank": "max"}).first()[0] == len(songs)


def test_songs_are_scored_by_number_and_named_at_the_end(spark, monkeypatch):
    # Plays made up for the test; one song lacks its name.
    when = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(f"u{i % 3}", when + dt.timedelta(days=i), "band", None if i % 14 == 0 else f"t{i % 14}") for i in range(40)]
    plays = spark.createDataFrame(rows, "userid string, timestamp timestamp, artistname string, trackname string")
    seen = []
    found = R.candidates
    monkeypatch.setattr(R, "candidates", lambda train, *k: seen.append(dict(train.dtypes)) or found(train, *k))
    recs = R.song_recommendations_of(plays).collect()
    assert {r.trackname for r in recs} <= {r[3] for r in rows}
    assert {types["trackname"] for types in seen} == {"bigint"}
