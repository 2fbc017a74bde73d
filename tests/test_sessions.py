"""Session numbering, bounds and ordered item lists on hand-built plays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlens.operators import sessions as S
from playlens.plans import listening

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "id int, userid string, timestamp timestamp, artistname string, trackname string"

# (id, user, offset seconds or None, artist, track, rounded session, exact session)
CASES = [
    (1, "u1", 0, "A", "x", 1, 1),
    (2, "u1", 1200, "A", "y", 1, 1),
    (3, "u1", 2429, "A", "x", 1, 2),
    (4, "u1", 3659, "B", "x", 2, 3),
    (5, "u1", 3659, "B", None, 2, 3),
    (6, "u2", 0, "A", "x", 1, 1),
    (7, "u2", 900, "A", "y", 1, 1),
    (8, "u2", 1800, "A", "x", 1, 1),
    (9, "u3", None, "A", "x", 2, 2),
    (10, "u3", None, "A", "y", 2, 2),
    (11, "u3", 0, None, None, 3, 3),
    (12, "u4", 0, "B", "x", 1, 1),
    (13, "u4", 900, "B", "x", 1, 1),
    (14, "u4", 1799, "B", "x", 1, 1),
]


@pytest.fixture(scope="module")
def plays(spark):
    rows = [
        (i, u, None if off is None else BASE + dt.timedelta(seconds=off), a, t)
        for i, u, off, a, t, _, _ in CASES
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("rule, pos", [("rounded", 5), ("exact", 6)])
def test_session_numbers(plays, rule, pos):
    out = S.sessionize(plays, "userid", "timestamp", 20, rule).select("id", "session_id").collect()
    got = {r.id: r.session_id for r in out}
    assert got == {c[0]: c[pos] for c in CASES}


@pytest.mark.parametrize("bucket", [60, 1200, 86400])
def test_bucket_width_never_changes_numbers(plays, bucket):
    out = S.sessionize(plays, "userid", "timestamp", 20, "rounded", bucket).collect()
    assert {r.id: r.session_id for r in out} == {c[0]: c[5] for c in CASES}


def test_longest_sessions_with_items(plays):
    rows = listening.longest_sessions_with_items_of(plays, limit=10).collect()
    got = [(r.userid, r.session_id, r.duration_s, r.length_hours, r.tracklist) for r in rows]
    assert got == [
        ("u1", 1, 2429, 1.0, ["x", "y", "x"]),
        ("u2", 1, 1800, 1.0, ["x", "y", "x"]),
        ("u4", 1, 1799, 0.0, ["x", "x", "x"]),
        ("u1", 2, 0, 0.0, ["x"]),
        ("u3", 3, 0, 0.0, []),
        ("u3", 2, None, None, ["x", "y"]),
    ]


def test_session_tracklists_cover_every_row(plays):
    out = listening.session_tracklists_of(plays)
    assert out.agg(F.sum("n_plays")).first()[0] == plays.count()
    assert out.count() == out.select("userid", "session_id").distinct().count()


def test_distinct_and_top_items(plays):
    got = [(r.userid, r.distinct_songs) for r in listening.distinct_items_per_user_of(plays).collect()]
    assert got == [("u1", 4), ("u3", 3), ("u2", 2), ("u4", 1)]
    top = [(r.artistname, r.trackname, r.plays) for r in listening.top_items_of(plays, 100).collect()]
    assert top == [("A", "x", 5), ("B", "x", 4), ("A", "y", 3), (None, None, 1), ("B", None, 1)]
