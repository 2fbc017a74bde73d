"""What to play next: for every song, the songs most likely to follow it in a session.

How often one song followed another is the best evidence, but most songs are
followed by few others and many by none.  Their counts are therefore mixed with
what follows the artist's songs in general, and those with what is played most:

    follows(t | song)   = (transitions(song, t) + own * follows(t | artist)) / (all of song + own)
    follows(t | artist) = (transitions(artist, t) + artist * plays(t)) / (all of artist + artist)

where ``plays(t)`` is the song's share of all plays.  The two weights say how many
transitions the more general guess is worth.  They are chosen on the last month
before the cut, with a model of everything before that month; very large weights
suggest the most played songs after every song, so the choice can fall back on that.

A song is never scored against all others.  A song that did not follow can only be
among the best ``k`` if it is among the artist's best ``k``, and one that did not
follow the artist's either only if it is among the ``k`` most played.  Transitions are
counted once for all months, on numbered songs, and all weights are tried together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.operators.checks import broadcast_if_small
from playlens.operators.rows import top_k_per_group
from playlens.plans.listening import ARTIST, TRACK, TS, read_plays
from playlens.plans.song_ids import SONG, numbered_songs, with_song_ids
from playlens.plans.songgraph import song_steps
from playlens.sources.intermediate import materialize

SCHEMA = (
    f"{ARTIST} string, {TRACK} string, rank int, next_artistname string, next_trackname string, score double"
)
SUGGESTIONS = 10
TRAIN_END = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
POPULAR_ONLY = (1e12, 1e12)
#: Weights ``(own, artist)`` that are tried; of equally good ones the first is taken.
WEIGHTS = (POPULAR_ONLY, (1000.0, 1e12), (100.0, 1000.0), (10.0, 1000.0), (10.0, 100.0), (1.0, 100.0))


def follows(plays: DataFrame, songs: DataFrame, month: dt.datetime) -> DataFrame:
    """``song, next`` and how often one followed the other.

    ``n`` counts all of ``plays``, ``n_before`` those before ``month`` and ``n_month``
    those since.  A step across that date is in ``n`` alone.
    """
    cut = F.unix_micros(F.lit(month))
    steps = song_steps(with_song_ids(plays, songs), {SONG: SONG})
    return steps.groupBy(F.col("from_song").alias("song"), F.col("to_song").alias("next")).agg(
        F.sum("steps").alias("n"),
        F.sum(F.when(F.col("to_us") < cut, F.col("steps")).otherwise(0)).alias("n_before"),
        F.sum(F.when(F.col("from_us") >= cut, F.col("steps")).otherwise(0)).alias("n_month"),
    )


def _with_general(pairs: DataFrame, songs: DataFrame, k: int) -> DataFrame:
    """Pairs with the artist, ``n_artist`` (how often ``next`` followed the artist's songs) and ``share``.

    Every artist also has pairs without a song for the ``k`` most played songs.
    ``first`` marks one row for each artist and next song.
    """
    total = songs.agg(F.sum("plays")).first()[0]
    popular = [F.lit(r["song"]) for r in songs.orderBy(F.desc("plays"), "song").limit(k).collect()]
    every_artist = songs.select("artist").distinct().select("artist", F.explode(F.array(*popular)).alias("next"))
    known = broadcast_if_small(songs.select("song", "artist"))
    played = broadcast_if_small(songs.select(F.col("song").alias("next"), (F.col("plays") / total).alias("share")))
    same = Window.partitionBy("artist", "next")
    return (
        pairs.join(known, "song")
        .unionByName(every_artist, allowMissingColumns=True)
        .withColumn("n_artist", F.coalesce(F.sum("n").over(same), F.lit(0)))
        .withColumn("first", F.row_number().over(same.orderBy("song")) == 1)
        .join(played, "next")
    )


def suggest(pairs: DataFrame, songs: DataFrame, weights: Sequence[tuple[float, float]], k: int = SUGGESTIONS) -> DataFrame:
    """``song, next, held_out`` with ``score_i`` and ``rank_i`` for each of ``weights``.

    Holds the ``k`` likeliest songs after each of ``songs`` under any of the weights.
    ``pairs`` has ``song, next, n, held_out`` and ``songs`` has ``song, artist, plays``.
    """
    leaving = songs.join(pairs.groupBy("song").agg(F.sum("n").alias("all")), "song", "left").select(
        "song", "artist", F.coalesce("all", F.lit(0)).alias("all")
    )
    of_artists = leaving.groupBy("artist").agg(F.sum("all").alias("all_artist"))
    totals = materialize(leaving.join(of_artists, "artist"))
    pairs = materialize(_with_general(pairs, songs, k))

    def guess(artist: float) -> Column:
        return (F.col("n_artist") + artist * F.col("share")) / (F.col("all_artist") + artist)

    general = pairs.where("first").select("artist", "next", "n_artist", "share")
    general = general.join(broadcast_if_small(of_artists), "artist")
    best = [
        top_k_per_group(general.withColumn("guess", guess(artist)), ["artist"], [F.desc("guess"), F.asc("next")], k)
        for artist in sorted({artist for _, artist in weights})
    ]
    columns = ["artist", "next", "n_artist", "share"]
    best = reduce(DataFrame.unionByName, [found.select(*columns) for found in best]).distinct()
    others = songs.select("song", "artist").join(best, "artist")
    after = pairs.where(F.col("song").isNotNull()).select("song", "next", "n_artist", "share", "n", "held_out")
    every = (
        after.unionByName(others.drop("artist"), allowMissingColumns=True)
        .repartition("song")
        .groupBy("song", "next")
        .agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("n", "held_out", "n_artist", "share")])
        .join(broadcast_if_small(totals), "song")
    )
    for i, (own, artist) in enumerate(weights):
        order = Window.partitionBy("song").orderBy(F.desc(f"score_{i}"), F.asc("next"))
        every = every.withColumn(f"score_{i}", (F.col("n") + own * guess(artist)) / (F.col("all") + own))
        every = every.withColumn(f"rank_{i}", F.row_number().over(order))
    ranks = [f"rank_{i}" for i in range(len(weights))]
    return every.where(F.least(F.lit(k + 1), *ranks) <= k).select(
        "song", "next", "held_out", *ranks, *[f"score_{i}" for i in range(len(weights))]
    )


def best_weights(pairs: DataFrame, songs: DataFrame, k: int = SUGGESTIONS) -> tuple[float, float]:
    """The weights that suggest most of the last month's transitions, learned from those before it."""
    songs = songs.where("plays_before > 0").select("song", "artist", F.col("plays_before").alias("plays"))
    if songs.isEmpty():
        return POPULAR_ONLY
    pairs = pairs.select("song", "next", F.col("n_before").alias("n"), F.col("n_month").alias("held_out"))
    hits = suggest(pairs, songs, WEIGHTS, k).agg(
        *[F.sum(F.when(F.col(f"rank_{i}") <= k, F.col("held_out"))) for i in range(len(WEIGHTS))]
    ).first()
    return WEIGHTS[max(range(len(WEIGHTS)), key=lambda i: hits[i] or 0)]


def next_song_model_of(plays: DataFrame, end: dt.datetime = TRAIN_END, k: int = SUGGESTIONS) -> DataFrame:
    """For every song played before ``end`` the ``k`` songs to suggest after it."""
    train = plays.where(F.col(TS) < F.lit(end))
    month = (end - dt.timedelta(days=1)).replace(day=1)
    songs = numbered_songs(train, plays=F.count(F.lit(1)), plays_before=F.count_if(F.col(TS) < F.lit(month)))
    if songs.isEmpty():
        return plays.sparkSession.createDataFrame([], SCHEMA)
    pairs = materialize(follows(train, songs, month))
    counted = pairs.select("song", "next", "n", F.lit(0).cast("long").alias("held_out"))
    found = suggest(counted, songs.select("song", "artist", "plays"), [best_weights(pairs, songs, k)], k)
    names = songs.select("song", ARTIST, TRACK)
    following = broadcast_if_small(names.toDF("next", "next_artistname", "next_trackname"))
    return found.join(broadcast_if_small(names), "song").join(following, "next").select(
        ARTIST, TRACK, F.col("rank_0").alias("rank"), "next_artistname", "next_trackname", F.col("score_0").alias("score")
    )


def next_song_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten songs to suggest after every song, learned from the log before June 2025."""
    return next_song_model_of(read_plays(spark, tables_dir))
