"""Numbers in place of song names, for plans that move songs around many times.

Songs are numbered in the order of their names, nulls first, and artists by their
first song.  Ordering by number is therefore ordering by name, and a plan can work
on numbers alone and look the names up at its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.checks import broadcast_if_small
from playlens.operators.sessions import join_null_safe
from playlens.plans.listening import ARTIST, TRACK
from playlens.sources.intermediate import materialize, numbered_in_order

SONG = "song"
BY = "artist"


def numbered_songs(plays: DataFrame, /, **counts: Column) -> DataFrame:
    """``artistname, trackname, song, artist`` and aggregates of each song's plays, stored."""
    found = [column.alias(name) for name, column in (counts or {"plays": F.count(F.lit(1))}).items()]
    songs = plays.groupBy(ARTIST, TRACK).agg(*found)
    placed = numbered_in_order(songs, [F.col(ARTIST).asc_nulls_first(), F.col(TRACK).asc_nulls_first()], SONG)
    return materialize(placed.withColumn(BY, F.min(SONG).over(Window.partitionBy(ARTIST))))


def with_song_ids(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays with ``song`` and ``artist`` in place of their names."""
    names = broadcast_if_small(songs.select(ARTIST, TRACK, SONG, BY))
    return join_null_safe(plays, names, [ARTIST, TRACK]).drop(ARTIST, TRACK)
