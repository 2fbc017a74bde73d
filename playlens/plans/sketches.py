"""Approximate answers with bounded memory: distinct counts, quantiles, heavy hitters.

* Distinct counts use HyperLogLog (``approx_count_distinct`` at 1% relative
  standard error, or Datasketches HLL where the sketches themselves are kept
  so days merge into weeks).  Small counts are exact in both.
* Session-length quantiles use ``percentile_approx`` with a rank error of
  1/10,000 of the sessions.
* Heavy hitters use Misra-Gries summaries: each task keeps at most ``k``
  counters, summaries merge by adding counters, and every count is
  underestimated by at most N / (k + 1) in total.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.time import utc_date
from playlens.plans.listening import ARTIST, TRACK, USER, _bounds, read_plays

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RSD = 0.01
HLL_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99, 0.999)
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.001
COUNTER_ERROR_SHARE = 0.0001


def song_key(artist: Column, track: Column) -> Column:
    """An unambiguous string for a (artist, track) pair, nulls included.

    Each part is written as ``<length>:<text>`` or ``~`` for null, so no two
    different pairs share a key (hashing a struct would not tell
    ``(null, x)`` from ``(x, null)``).
    """

    def part(c: Column) -> Column:
        return F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("~"))

    return F.concat(part(artist), part(track))


def approx_distinct_items_per_user_of(plays: DataFrame) -> DataFrame:
    return plays.groupBy(USER).agg(
        F.approx_count_distinct(song_key(F.col(ARTIST), F.col(TRACK)), RSD).cast("long").alias("approx_distinct_songs")
    )


def approx_song_listeners_of(plays: DataFrame) -> DataFrame:
    return plays.groupBy(ARTIST, TRACK).agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct(USER, RSD).cast("long").alias("approx_listeners"),
    )


def daily_user_sketches(plays: DataFrame) -> DataFrame:
    """Per UTC day: exact plays and a mergeable HLL sketch of the listeners."""
    timed = plays.where(F.col("timestamp").isNotNull())
    return timed.groupBy(utc_date(F.unix_seconds("timestamp")).alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"), F.hll_sketch_agg(USER, HLL_LG_K).alias("user_sketch")
    )


def merge_weekly(sketches: DataFrame) -> DataFrame:
    """Distinct listeners per week from daily sketches, without the raw log."""
    weeks = sketches.groupBy(F.date_trunc("week", "play_date").cast("date").alias("week")).agg(
        F.hll_union_agg("user_sketch").alias("user_sketch")
    )
    return weeks.select("week", F.hll_sketch_estimate("user_sketch").alias("approx_users"))


def approx_daily_active_users_of(plays: DataFrame) -> DataFrame:
    sketches = daily_user_sketches(plays)
    return sketches.select("play_date", "plays", F.hll_sketch_estimate("user_sketch").alias("approx_users"))


def session_duration_quantiles_of(plays: DataFrame, quantiles=QUANTILES) -> DataFrame:
    bounds = _bounds(plays).where(F.col("duration_s").isNotNull())
    agg = bounds.agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.percentile_approx("duration_s", list(quantiles), QUANTILE_ACCURACY).alias("_values"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_values").alias("v"))
    return agg.select("n_sessions", F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), "n_sessions", F.col("_p.v").cast("long").alias("duration_s")
    )


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary over ``(_key, artist, track)`` batches."""

    def run(batches):
        counters = pd.Series(dtype="int64")
        names: dict[str, tuple] = {}
        for pdf in batches:
            counts = pdf["_key"].value_counts()
            first = pdf.drop_duplicates("_key").set_index("_key")
            for key in counts.index.difference(counters.index):
                names[key] = (first.at[key, ARTIST], first.at[key, TRACK])
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
                names = {key: names[key] for key in counters.index}
        keys = list(counters.index)
        yield pd.DataFrame(
            {
                ARTIST: [names[x][0] for x in keys],
                TRACK: [names[x][1] for x in keys],
                "_c": counters.to_numpy(dtype="int64"),
            }
        )

    return run


def approx_top_songs_of(plays: DataFrame, share: float = HEAVY_SHARE, error_share: float = COUNTER_ERROR_SHARE) -> DataFrame:
    """Every song with at least ``share`` of all plays, counts within ``error_share``.

    With ``k = ceil(1 / error_share)`` counters per task the merged counters
    undercount by less than ``error_share * N``, so keeping counters of at
    least ``(share - error_share) * N`` finds every heavy song and no song
    below half the share.  Each task ships at most ``k`` rows to the merge.
    """
    k = int(round(1 / error_share))
    n = plays.count()
    keyed = plays.select(song_key(F.col(ARTIST), F.col(TRACK)).alias("_key"), ARTIST, TRACK)
    summaries = keyed.mapInPandas(_misra_gries(k), f"{ARTIST} string, {TRACK} string, _c long")
    merged = summaries.groupBy(ARTIST, TRACK).agg(F.sum("_c").alias("approx_plays"))
    return merged.where(F.col("approx_plays") >= F.lit((share - error_share) * n)).select(
        ARTIST, TRACK, F.col("approx_plays").cast("long")
    )


def approx_distinct_items_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_items_per_user_of(read_plays(spark, tables_dir))


def approx_song_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_song_listeners_of(read_plays(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_users_of(read_plays(spark, tables_dir))


def approx_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_songs_of(read_plays(spark, tables_dir))


def session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_duration_quantiles_of(read_plays(spark, tables_dir))


def weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listeners per week (weeks start on Monday), merged from daily sketches."""
    return weekly_active_users_of(read_plays(spark, tables_dir))


def weekly_active_users_of(plays: DataFrame) -> DataFrame:
    return merge_weekly(daily_user_sketches(plays))
