"""Listening-log queries over the ``plays`` table.

A play is one row ``(userid, timestamp, artistid, artistname, trackid,
trackname)``; a song is the pair ``(artistname, trackname)`` compared exactly
as stored, a null part being a value of its own.  Each query has a
DataFrame-level form ``<name>_of(plays, ...)`` and an entry point
``<name>(spark, tables_dir)`` that reads ``<tables_dir>/plays.parquet``.

Counting queries rely on Spark's partial (map-side) aggregation, so a hot
listener or song is pre-aggregated in every task before the shuffle.
Per-group top-k uses ``row_number() <= k``, which Spark turns into a partial
per-task limit ahead of the shuffle.  Global top-k is ``orderBy().limit()``,
planned as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions.time import floor_div, utc_date, utc_hour
from playlens.operators import sessions as S
from playlens.operators.rows import dealt_by, top_k_per_group
from playlens.sources.tables import read_table

USER, TS, ARTIST, TRACK = "userid", "timestamp", "artistname", "trackname"
PLAY_COLUMNS = [USER, TS, "artistid", ARTIST, "trackid", TRACK]
SONG = [ARTIST, TRACK]

# Declared schema of the listening log.
PLAYS_SCHEMA = T.StructType(
    [
        T.StructField(USER, T.StringType(), False),
        T.StructField(TS, T.TimestampType(), True),
        T.StructField("artistid", T.StringType(), True),
        T.StructField(ARTIST, T.StringType(), True),
        T.StructField("trackid", T.StringType(), True),
        T.StructField(TRACK, T.StringType(), True),
    ]
)

DEFAULT_CUTOFF_MINUTES = 20
SESSION_CUTOFFS = (5, 10, 20, 30, 60, 120, 720)


def read_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plays")


def _song_order():
    return [F.col(ARTIST).asc_nulls_first(), F.col(TRACK).asc_nulls_first()]


# --------------------------------------------------------------------------
# Sessions
# --------------------------------------------------------------------------


def sessionize_of(plays: DataFrame, cutoff_minutes: int = DEFAULT_CUTOFF_MINUTES, rule: str = "rounded") -> DataFrame:
    """Every play with its ``session_id``; repeats kept."""
    return S.sessionize(plays, USER, TS, cutoff_minutes, rule)


def sessionize_with_gaps_of(plays: DataFrame, cutoff_minutes: int = DEFAULT_CUTOFF_MINUTES) -> DataFrame:
    """Every play with the time before it, the rounded gap, the opener flag and the session."""
    return S.sessionize_with_gaps(plays, USER, TS, [ARTIST, TRACK, "artistid", "trackid"], cutoff_minutes)


def _bounds(plays: DataFrame, cutoff_minutes: int = DEFAULT_CUTOFF_MINUTES) -> DataFrame:
    return S.session_bounds(plays, USER, TS, cutoff_minutes)


def _longest(plays: DataFrame, limit: int, cutoff_minutes: int) -> DataFrame:
    return S.with_length_hours(S.rank_longest(_bounds(plays, cutoff_minutes), limit))


def _longest_order():
    return [F.col("duration_s").desc_nulls_last(), F.col(USER).asc_nulls_first(), F.col("session_id").asc()]


def longest_sessions_of(plays: DataFrame, limit: int = 10, cutoff_minutes: int = DEFAULT_CUTOFF_MINUTES) -> DataFrame:
    """The ``limit`` longest sessions with their bounds and rounded hours."""
    top = _longest(plays, limit, cutoff_minutes)
    return top.select(
        F.col(S.U).alias(USER), "session_id", "session_start", "session_end", "duration_s", "length_hours"
    )


def longest_sessions_with_items_of(
    plays: DataFrame, limit: int = 10, cutoff_minutes: int = DEFAULT_CUTOFF_MINUTES
) -> DataFrame:
    """The ``limit`` longest sessions plus their track titles in play order.

    Only the winners' plays are read back, through a broadcast join on the
    user and the session's time range, so no list is built for the other
    sessions.
    """
    top = _longest(plays, limit, cutoff_minutes)
    with_items = S.items_of_selected_sessions(plays, top, USER, TS, TRACK, [S.SEC, TRACK], "tracklist")
    return with_items.select(
        F.col(S.U).alias(USER),
        "session_id",
        "session_start",
        "session_end",
        "duration_s",
        "length_hours",
        "tracklist",
    ).orderBy(*_longest_order())


def session_tracklists_of(plays: DataFrame, cutoff_minutes: int = DEFAULT_CUTOFF_MINUTES) -> DataFrame:
    """Every session with bounds, play count and ordered track list."""
    rows = S.with_sessions(plays, USER, TS, cutoff_minutes)
    entry = F.when(F.col(TRACK).isNotNull(), F.struct(F.col(S.SEC).alias("k"), F.col(TRACK).alias("v")))
    agg = rows.groupBy(S.U, S.SID).agg(
        F.min(S.MIC).alias("_start_mic"),
        F.max(S.MIC).alias("_end_mic"),
        F.min(S.SEC).alias("_start_sec"),
        F.max(S.SEC).alias("_end_sec"),
        F.count(F.lit(1)).alias("n_plays"),
        F.array_sort(F.collect_list(entry)).alias("_entries"),
    )
    return agg.select(
        F.col(S.U).alias(USER),
        S.SID,
        F.timestamp_micros("_start_mic").alias("session_start"),
        F.timestamp_micros("_end_mic").alias("session_end"),
        (F.col("_end_sec") - F.col("_start_sec")).alias("duration_s"),
        "n_plays",
        F.transform("_entries", lambda e: e["v"]).alias("tracklist"),
    )


def play_gaps_of(plays: DataFrame) -> DataFrame:
    """Each play's previous play time for the same user, and the gap.

    Plays at one time follow each other with no gap; a play without a time has
    no previous one and is none.
    """
    keyed = S.time_keys(plays, USER, TS).select(S.U, S.MIC)
    before = f"_prev_{S.MIC}"
    timed = S.previous_row(keyed.where(F.col(S.MIC).isNotNull()), [S.U], [S.MIC], [S.MIC])
    rows = timed.unionByName(keyed.where(F.col(S.MIC).isNull()), allowMissingColumns=True)
    return rows.select(
        F.col(S.U).alias(USER),
        F.timestamp_micros(S.MIC).alias(TS),
        F.timestamp_micros(before).alias("previous_ts"),
        (floor_div(F.col(S.MIC), 1_000_000) - floor_div(F.col(before), 1_000_000)).alias("gap_s"),
    )


def session_count_by_cutoff_of(plays: DataFrame, cutoffs=SESSION_CUTOFFS) -> DataFrame:
    """Session count, multi-play sessions and longest session per cutoff."""
    return S.session_counts(plays, USER, TS, cutoffs)


def session_stats_per_user_of(plays: DataFrame) -> DataFrame:
    bounds = _bounds(plays)
    return bounds.groupBy(S.U).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n_plays").cast("long").alias("plays"),
        F.max("duration_s").alias("longest_s"),
        F.avg("duration_s").alias("mean_s"),
        F.sum("duration_s").cast("long").alias("total_listening_s"),
    ).withColumnRenamed(S.U, USER)


def top_sessions_per_user_of(plays: DataFrame, k: int = 5) -> DataFrame:
    bounds = _bounds(plays)
    ranked = top_k_per_group(
        bounds, [S.U], [F.col("duration_s").desc_nulls_last(), F.col(S.SID).asc()], k
    )
    return ranked.select(
        F.col(S.U).alias(USER), "rank", S.SID, "session_start", "session_end", "duration_s", "n_plays"
    )


def longest_session_owners_of(plays: DataFrame) -> DataFrame:
    """How many of the 10 and 100 longest sessions each user owns."""
    top = S.rank_longest(_bounds(plays), 100)
    ranked = top.withColumn(
        "_rank",
        F.row_number().over(
            S.Window.orderBy(F.col("duration_s").desc_nulls_last(), F.col(S.U).asc_nulls_first(), F.col(S.SID).asc())
        ),
    )
    return ranked.groupBy(S.U).agg(
        F.count(F.when(F.col("_rank") <= 10, 1)).alias("in_top_10"),
        F.count(F.lit(1)).alias("in_top_100"),
        F.max("duration_s").alias("longest_s"),
    ).withColumnRenamed(S.U, USER)


def listening_time_per_day_of(plays: DataFrame) -> DataFrame:
    bounds = _bounds(plays).where(F.col("_start_sec").isNotNull())
    return bounds.groupBy(F.col(S.U).alias(USER), utc_date(F.col("_start_sec")).alias("play_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n_plays").cast("long").alias("plays"),
        F.sum("duration_s").cast("long").alias("listening_s"),
    )


def repeat_play_share_of(plays: DataFrame) -> DataFrame:
    """Per user, plays that repeat a song already heard in the same session."""
    rows = S.with_sessions(plays, USER, TS)
    per_song = rows.groupBy(S.U, S.SID, ARTIST, TRACK).agg(F.count(F.lit(1)).alias("_c"))
    per_session = per_song.groupBy(S.U, S.SID).agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_songs")
    )
    per_user = per_session.groupBy(S.U).agg(
        F.sum("_rows").cast("long").alias("plays"),
        F.sum(F.col("_rows") - F.col("_songs")).cast("long").alias("repeat_plays"),
    )
    return per_user.select(
        F.col(S.U).alias(USER),
        "plays",
        "repeat_plays",
        (F.col("repeat_plays") / F.col("plays")).cast("double").alias("repeat_share"),
    )


# --------------------------------------------------------------------------
# Songs and listeners
# --------------------------------------------------------------------------


def distinct_items_per_user_of(plays: DataFrame) -> DataFrame:
    """Exact distinct songs per user, highest first.

    Pairs are deduplicated first and then counted, so pairs with a null part
    count (a plain ``count(DISTINCT a, b)`` would drop them).
    """
    pairs = plays.select(USER, ARTIST, TRACK).distinct()
    return (
        pairs.groupBy(USER)
        .agg(F.count(F.lit(1)).alias("distinct_songs"))
        .orderBy(F.col("distinct_songs").desc(), F.col(USER).asc_nulls_first())
    )


def top_items_of(plays: DataFrame, limit: int = 100) -> DataFrame:
    return (
        plays.groupBy(ARTIST, TRACK)
        .agg(F.count(F.lit(1)).alias("plays"))
        .orderBy(F.col("plays").desc(), *_song_order())
        .limit(limit)
    )


def top_items_per_user_of(plays: DataFrame, k: int = 10) -> DataFrame:
    counts = plays.groupBy(USER, ARTIST, TRACK).agg(F.count(F.lit(1)).alias("plays"))
    ranked = top_k_per_group(counts, [USER], [F.col("plays").desc(), *_song_order()], k)
    return ranked.select(USER, "rank", ARTIST, TRACK, "plays")


def top_artists_of(plays: DataFrame, limit: int = 100) -> DataFrame:
    return (
        plays.groupBy(ARTIST)
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(USER).alias("listeners"))
        .orderBy(F.col("plays").desc(), F.col(ARTIST).asc_nulls_first())
        .limit(limit)
    )


def song_stats_of(plays: DataFrame) -> DataFrame:
    return plays.groupBy(ARTIST, TRACK).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(USER).alias("listeners"),
        F.min(TS).alias("first_played"),
        F.max(TS).alias("last_played"),
    )


def top_listeners_per_song_of(plays: DataFrame, songs: int = 100, k: int = 5) -> DataFrame:
    """The top ``k`` listeners of each of the ``songs`` most played songs.

    The top songs are a bounded list, so they are broadcast into a semi-join
    that trims the log before the per-listener count.
    """
    top = top_items_of(plays, songs).select(ARTIST, TRACK)
    cond = plays[ARTIST].eqNullSafe(F.col("_ta")) & plays[TRACK].eqNullSafe(F.col("_tt"))
    wanted = plays.join(
        F.broadcast(top.select(F.col(ARTIST).alias("_ta"), F.col(TRACK).alias("_tt"))), cond, "left_semi"
    )
    counts = wanted.groupBy(ARTIST, TRACK, USER).agg(F.count(F.lit(1)).alias("plays"))
    ranked = top_k_per_group(counts, SONG, [F.col("plays").desc(), F.col(USER).asc_nulls_first()], k)
    return ranked.select(ARTIST, TRACK, "rank", USER, "plays")


def dedupe_plays_of(plays: DataFrame) -> DataFrame:
    return dealt_by(plays.select(*PLAY_COLUMNS), PLAY_COLUMNS).distinct()


# --------------------------------------------------------------------------
# Activity over time
# --------------------------------------------------------------------------


def _timed(plays: DataFrame) -> DataFrame:
    return S.time_keys(plays, USER, TS).where(F.col(S.SEC).isNotNull())


def user_activity_span_of(plays: DataFrame) -> DataFrame:
    keyed = S.time_keys(plays, USER, TS)
    return keyed.groupBy(USER).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col(TS).isNull(), 1)).alias("null_time_plays"),
        F.min(TS).alias("first_play"),
        F.max(TS).alias("last_play"),
        F.count_distinct(utc_date(F.col(S.SEC))).alias("active_days"),
    )


def daily_active_users_of(plays: DataFrame) -> DataFrame:
    days = _timed(plays).withColumn("play_date", utc_date(F.col(S.SEC)))
    return days.groupBy("play_date").agg(
        F.count_distinct(USER).alias("active_users"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.struct(ARTIST, TRACK)).alias("distinct_songs"),
    )


def hourly_play_profile_of(plays: DataFrame) -> DataFrame:
    hours = _timed(plays).withColumn("hour_of_day", utc_hour(F.col(S.SEC)))
    per_hour = hours.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(USER).alias("listeners")
    )
    total = F.sum("plays").over(S.Window.partitionBy())
    return per_hour.withColumn("share", (F.col("plays") / total).cast("double"))


def _month(sec_col):
    return F.trunc(utc_date(sec_col), "month")


def new_songs_per_month_of(plays: DataFrame) -> DataFrame:
    timed = _timed(plays)
    per_month = timed.groupBy(USER, _month(F.col(S.SEC)).alias("play_month")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    first = timed.groupBy(USER, ARTIST, TRACK).agg(F.min(S.SEC).alias("_first"))
    new = first.groupBy(USER, _month(F.col("_first")).alias("play_month")).agg(
        F.count(F.lit(1)).alias("new_songs")
    )
    joined = S.join_null_safe(per_month, new, [USER, "play_month"], "left")
    return joined.select(USER, "play_month", "plays", F.coalesce("new_songs", F.lit(0)).alias("new_songs"))


def monthly_cohort_retention_of(plays: DataFrame) -> DataFrame:
    months = _timed(plays).select(USER, _month(F.col(S.SEC)).alias("active_month")).distinct()
    cohorts = months.groupBy(USER).agg(F.min("active_month").alias("cohort"))
    tagged = S.join_null_safe(months, cohorts, [USER])
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = tagged.groupBy("cohort", "active_month").agg(F.count(F.lit(1)).alias("active_users"))
    out = active.join(sizes, "cohort")
    months_since = (F.year("active_month") - F.year("cohort")) * 12 + (F.month("active_month") - F.month("cohort"))
    return out.select(
        "cohort", "active_month", months_since.cast("int").alias("months_since"), "cohort_size", "active_users"
    )


# --------------------------------------------------------------------------
# Entry points over a table folder
# --------------------------------------------------------------------------


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session numbers under the rounded 20-minute rule, every play kept."""
    return sessionize_of(read_plays(spark, tables_dir))


def sessionize_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session numbers splitting only when the true gap exceeds 20 minutes."""
    return sessionize_of(read_plays(spark, tables_dir), rule="exact")


def sessionize_with_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session numbers together with the gaps that they come from."""
    return sessionize_with_gaps_of(read_plays(spark, tables_dir))


def longest_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_sessions_of(read_plays(spark, tables_dir))


def longest_sessions_with_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_sessions_with_items_of(read_plays(spark, tables_dir))


def session_tracklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_tracklists_of(read_plays(spark, tables_dir))


def play_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return play_gaps_of(read_plays(spark, tables_dir))


def session_count_by_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_count_by_cutoff_of(read_plays(spark, tables_dir))


def session_stats_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_stats_per_user_of(read_plays(spark, tables_dir))


def top_sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_sessions_per_user_of(read_plays(spark, tables_dir))


def longest_session_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_session_owners_of(read_plays(spark, tables_dir))


def listening_time_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening_time_per_day_of(read_plays(spark, tables_dir))


def repeat_play_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_play_share_of(read_plays(spark, tables_dir))


def distinct_items_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_items_per_user_of(read_plays(spark, tables_dir))


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_items_of(read_plays(spark, tables_dir))


def top_items_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_items_per_user_of(read_plays(spark, tables_dir))


def top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_artists_of(read_plays(spark, tables_dir))


def song_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return song_stats_of(read_plays(spark, tables_dir))


def top_listeners_per_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_listeners_per_song_of(read_plays(spark, tables_dir))


def dedupe_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_plays_of(read_plays(spark, tables_dir))


def user_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity_span_of(read_plays(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_users_of(read_plays(spark, tables_dir))


def hourly_play_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_play_profile_of(read_plays(spark, tables_dir))


def new_songs_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_songs_per_month_of(read_plays(spark, tables_dir))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_cohort_retention_of(read_plays(spark, tables_dir))
