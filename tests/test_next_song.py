"""Suggestions of what to play next, on a small made-up log."""

from __future__ import annotations

import datetime as dt

from playlens.plans import next_song

START = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
SCHEMA = "userid string, timestamp timestamp, artistname string, trackname string"


def _log(spark, months: int):
    # Made-up listening: an album always in the same order, a hit in between, and a song played once.
    rows = []
    for day in range(30 * months):
        for i, track in enumerate(["one", "two", "three", None]):
            rows.append((f"u{day % 7}", START + dt.timedelta(days=day, minutes=4 * i), "band", track))
        rows += [(f"v{day % 5}", START + dt.timedelta(days=day, hours=6 + i), "star", "hit") for i in range(3)]
    rows += [("w", START, "band", "rare"), ("w", None, "no", "time")]
    return spark.createDataFrame(rows, SCHEMA)


def test_learns_an_album_and_fills_every_rank(spark):
    found = next_song.next_song_model_of(_log(spark, 2), k=4).collect()
    by_song = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_song.setdefault((r.artistname, r.trackname), []).append(r)
    assert set(by_song) == {("star", "hit"), ("band", "rare"), *[("band", t) for t in ("one", "two", "three", None)]}
    for rows in by_song.values():
        assert [r["rank"] for r in rows] == [1, 2, 3, 4]
        assert len({(r.next_artistname, r.next_trackname) for r in rows}) == 4
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    for song, after in (("one", "two"), ("two", "three"), ("three", None)):
        assert ("band", after) in [(r.next_artistname, r.next_trackname) for r in by_song["band", song]]


def test_no_plays_before_the_cut(spark):
    assert next_song.next_song_model_of(_log(spark, 1), end=START).count() == 0


def test_transitions_are_counted_once_and_on_numbers(spark, monkeypatch):
    seen = []
    steps = next_song.song_steps
    monkeypatch.setattr(next_song, "song_steps", lambda plays, song: seen.append(plays.dtypes) or steps(plays, song))
    assert next_song.next_song_model_of(_log(spark, 2), k=4).count() == 6 * 4
    assert [dict(types)["song"] for types in seen] == ["bigint"]
    assert "trackname" not in dict(seen[0])
