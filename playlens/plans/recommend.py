"""Song recommendations learned from listener play counts.

Model: a song's score for a listener is its share of all training plays,
lifted by the listener's affinity for the song's artist:

    score(u, s) = popularity(s) * (1 + lam * artist_share(u, artist(s)))

where ``artist_share`` is the listener's share of plays on that artist.  The
weight ``lam`` is learned: the last training month is held out, each value of
a small grid is scored by the share of listeners who then play one of their
ten songs, and the best one is refitted on all training plays (``lam = 0`` is
plain popularity, so the choice never trails it on the held-out month).

Not every listener is scored against every song, yet the result is exact.
Within one artist the score rises with popularity, so a listener's ten best
songs are among the ten most popular unplayed ones of each artist they play and
the ten most popular unplayed ones overall.  Someone who has played p songs of a
list finds ten unplayed ones in its first p + 10 places, so the candidates grow
with the plays, not with listeners times songs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.operators.checks import broadcast_if_small
from playlens.operators.sessions import join_null_safe
from playlens.sources.intermediate import materialize, numbered_in_order
from playlens.operators.rows import top_k_per_group
from playlens.plans.listening import ARTIST, TRACK, TS, USER, read_plays
from playlens.plans.song_ids import BY, SONG, numbered_songs, with_song_ids

RECOMMENDATIONS = 10
LAMBDAS = (0.0, 1.0, 3.0, 10.0, 30.0)
TRAIN_END = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _epoch(t: dt.datetime) -> int:
    return int(t.timestamp())


def _month_before(t: dt.datetime) -> dt.datetime:
    return (t.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def _plays_between(plays: DataFrame, start: dt.datetime | None, end: dt.datetime) -> DataFrame:
    secs = F.unix_seconds(TS)
    cond = F.col(TS).isNotNull() & (secs < _epoch(end))
    if start is not None:
        cond = cond & (secs >= _epoch(start))
    return plays.where(cond)


def _ranked_overall(songs: DataFrame) -> DataFrame:
    """Adds ``_rank``: a song's place by popularity, then name, among all songs."""
    order = [F.col("_pop").desc(), F.col(ARTIST).asc_nulls_first(), F.col(TRACK).asc_nulls_first()]
    return numbered_in_order(songs, order, "_rank")


def _ranked(songs: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``_rank``: a song's place by popularity, then name, within ``keys``.

    Songs are numbered among those with equally many plays, after the number of
    songs with more plays.  That number comes from a table with one row for each
    play count, so no task sorts all songs.
    """
    higher = Window.partitionBy(*keys).orderBy(F.col("_pop").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = songs.groupBy(*keys, "_pop").count()
    levels = levels.select(*keys, "_pop", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("_above"))
    equal = Window.partitionBy(*keys, "_pop").orderBy(F.col(ARTIST).asc_nulls_first(), F.col(TRACK).asc_nulls_first())
    placed = join_null_safe(songs, levels, [*keys, "_pop"])
    return placed.withColumn("_rank", F.col("_above") + F.row_number().over(equal)).drop("_above")


def candidates(train: DataFrame, k: int = RECOMMENDATIONS) -> DataFrame:
    """Unplayed songs that hold each listener's ``k`` best for any artist weight.

    Columns: the listener, the song, ``_pop`` (its plays), ``_popularity`` (its
    share of all plays) and ``_share`` (the artist's share of the listener's plays).
    """
    counts = materialize(train.groupBy(USER, ARTIST, TRACK).agg(F.count(F.lit(1)).alias("_c")))
    songs = materialize(counts.groupBy(ARTIST, TRACK).agg(F.sum("_c").alias("_pop")))
    total = songs.agg(F.sum("_pop")).first()[0] or 1
    artists = counts.groupBy(USER, ARTIST).agg(F.sum("_c").alias("_ac"), F.count(F.lit(1)).alias("_played"))
    users = counts.groupBy(USER).agg(F.sum("_c").alias("_uc"), F.count(F.lit(1)).alias("_played"))
    widest = users.agg(F.max("_played")).first()[0] or 0

    places = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_played") + k)).alias("_rank")
    overall = broadcast_if_small(_ranked_overall(songs).where(F.col("_rank") <= widest + k))
    of_all = users.select(USER, places).join(overall, "_rank")
    of_artists = join_null_safe(artists.select(USER, ARTIST, places), _ranked(songs, [ARTIST]), [ARTIST, "_rank"])
    song = [USER, ARTIST, TRACK, "_pop"]
    pool = of_all.select(*song).unionByName(of_artists.select(*song)).repartition(USER, ARTIST, TRACK).distinct()
    pool = join_null_safe(pool, counts.select(USER, ARTIST, TRACK), [USER, ARTIST, TRACK], "left_anti")

    shares = join_null_safe(artists.drop("_played"), users.drop("_played"), [USER])
    shares = shares.select(USER, ARTIST, (F.col("_ac") / F.col("_uc")).alias("_share"))
    return join_null_safe(pool, shares, [USER, ARTIST], "left").select(
        *song,
        (F.col("_pop") / F.lit(float(total))).alias("_popularity"),
        F.coalesce("_share", F.lit(0.0)).alias("_share"),
    )


def best_songs(pool: DataFrame, lam: float, k: int = RECOMMENDATIONS) -> DataFrame:
    """``userid, rank, artistname, trackname, score``: the ``k`` best of :func:`candidates`."""
    scored = pool.withColumn("score", F.col("_popularity") * (1 + lam * F.col("_share")))
    order = [F.col("score").desc(), F.col("_pop").desc(), F.col(ARTIST).asc_nulls_first(), F.col(TRACK).asc_nulls_first()]
    return top_k_per_group(scored, [USER], order, k).select(USER, F.col("rank").cast("int"), ARTIST, TRACK, "score")


def recommend(train: DataFrame, lam: float, k: int = RECOMMENDATIONS) -> DataFrame:
    """``userid, rank, artistname, trackname, score`` from training plays."""
    return best_songs(candidates(train, k), lam, k)


def hit_rate(recs: DataFrame, train: DataFrame, target: DataFrame) -> float:
    """Share of listeners with a new song in ``target`` who play one of theirs."""
    seen = train.select(USER, ARTIST, TRACK).distinct()
    new = target.select(USER, ARTIST, TRACK).distinct().alias("t").join(
        seen.alias("s"),
        (F.col(f"t.{USER}") == F.col(f"s.{USER}"))
        & F.col(f"t.{ARTIST}").eqNullSafe(F.col(f"s.{ARTIST}"))
        & F.col(f"t.{TRACK}").eqNullSafe(F.col(f"s.{TRACK}")),
        "left_anti",
    )
    eligible = new.select(USER).distinct()
    hits = recs.alias("r").join(
        new.alias("n"),
        (F.col(f"r.{USER}") == F.col(f"n.{USER}"))
        & F.col(f"r.{ARTIST}").eqNullSafe(F.col(f"n.{ARTIST}"))
        & F.col(f"r.{TRACK}").eqNullSafe(F.col(f"n.{TRACK}")),
        "left_semi",
    ).select(USER).distinct()
    n = eligible.count()
    return hits.join(eligible, USER, "left_semi").count() / n if n else 0.0


def learn_weight(plays: DataFrame, train_end: dt.datetime = TRAIN_END, lambdas=LAMBDAS) -> float:
    """The artist weight with the best hit rate on the last training month."""
    holdout_start = _month_before(train_end)
    fit = _plays_between(plays, None, holdout_start)
    holdout = _plays_between(plays, holdout_start, train_end)
    pool = materialize(candidates(fit))
    scores = [(hit_rate(best_songs(pool, lam), fit, holdout), -lam, lam) for lam in lambdas]
    return max(scores)[2]


def song_recommendations_of(plays: DataFrame, train_end: dt.datetime = TRAIN_END) -> DataFrame:
    """Ten songs for each listener, found on song numbers and named at the end."""
    train = _plays_between(plays, None, train_end)
    songs = numbered_songs(train)
    numbered = with_song_ids(train, songs).select(USER, TS, F.col(BY).alias(ARTIST), F.col(SONG).alias(TRACK))
    numbered = materialize(numbered)
    found = recommend(numbered, learn_weight(numbered, train_end)).select(USER, "rank", F.col(TRACK).alias(SONG), "score")
    names = broadcast_if_small(songs.select(SONG, ARTIST, TRACK))
    return found.join(names, SONG).select(USER, "rank", ARTIST, TRACK, "score")


def song_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unplayed songs per listener from plays before June 2025."""
    return song_recommendations_of(read_plays(spark, tables_dir))
