"""Song-to-song structure: transitions, co-played pairs and transition rank.

All three work inside listening sessions (rounded 20-minute rule).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import sessions as S
from playlens.operators.checks import broadcast_if_small
from playlens.operators.rows import less_nulls_first
from playlens.plans.listening import ARTIST, TRACK, TS, USER, read_plays
from playlens.plans.song_ids import SONG, numbered_songs, with_song_ids
from playlens.sources.intermediate import materialize
from playlens.sources.tables import ensure_checkpoint_dir

DAMPING = 0.85


def song_steps(plays: DataFrame, song: dict[str, str], cutoff_minutes: int = 20) -> DataFrame:
    """Every step from one play to the next within a session.

    ``song`` maps the columns that make up a song to short names ``x``; a step has
    ``from_x`` and ``to_x`` for each, the times ``from_us`` and ``to_us``, and
    ``steps``, how often it occurs.

    Identical ``(user, time, song)`` rows are collapsed first (a map-side
    aggregate): k copies contribute k - 1 steps from the song to itself.  The
    previous row of each collapsed row comes from a window per (user, day)
    stitched across days, and links two rows when their gap keeps them in
    one session.
    """
    thr = S.gap_threshold(cutoff_minutes, "rounded")
    keyed = S.time_keys(plays, USER, TS).where(F.col(S.MIC).isNotNull())
    collapsed = keyed.groupBy(S.U, S.MIC, *song).agg(F.count(F.lit(1)).alias(S.N))
    prev = S.previous_row(collapsed, [S.U], [S.MIC, *song], [S.MIC, *song])
    sec = S.floor_div(F.col(S.MIC), 1_000_000)
    prev_sec = S.floor_div(F.col(f"_prev_{S.MIC}"), 1_000_000)

    def step(before: str, steps: Column) -> Column:
        names = [F.col(f"{before}{c}").alias(f"from_{x}") for c, x in song.items()]
        names += [F.col(c).alias(f"to_{x}") for c, x in song.items()]
        times = [F.col(f"{before}{S.MIC}").alias("from_us"), F.col(S.MIC).alias("to_us")]
        return F.struct(*names, *times, steps.cast("long").alias("steps"))

    follows = F.when((sec - prev_sec) < thr, step("_prev_", F.lit(1)))
    repeats = F.when(F.col(S.N) > 1, step("", F.col(S.N) - 1))
    return prev.select(F.inline(F.filter(F.array(follows, repeats), lambda link: link.isNotNull())))


def track_transitions_of(plays: DataFrame, cutoff_minutes: int = 20) -> DataFrame:
    """How often each song directly follows another within a session."""
    steps = song_steps(plays, {ARTIST: "artist", TRACK: "track"}, cutoff_minutes)
    return steps.groupBy("from_artist", "from_track", "to_artist", "to_track").agg(F.sum("steps").alias("transitions"))


def co_played_songs_of(plays: DataFrame, limit: int = 100, first_guess: int = 256) -> DataFrame:
    """The ``limit`` song pairs that share the most sessions, exactly.

    Pairs are never formed between all songs of a session.  A pair shared by
    T sessions only involves songs each in at least T sessions, so with T set
    to the session count of the M-th most widespread song, only pairs of
    those frequent songs are formed (a bounded set).  If fewer than
    ``limit`` of them reach T, M grows and the step repeats; once
    ``limit`` pairs reach T, every pair of the true top ``limit`` is among
    the counted ones, so the answer is exact.
    """
    ensure_checkpoint_dir(plays.sparkSession)
    rows = S.with_sessions(plays, USER, TS)
    song_sessions = rows.select(S.U, S.SID, ARTIST, TRACK).distinct().checkpoint()
    support = song_sessions.groupBy(ARTIST, TRACK).agg(F.count(F.lit(1)).alias("_s"))
    support = support.persist(StorageLevel.MEMORY_AND_DISK)
    n_songs = support.count()
    m = first_guess
    while True:
        threshold = (
            support.orderBy(F.col("_s").desc()).limit(m).agg(F.min("_s")).first()[0] if n_songs else 1
        ) or 1
        # About ``m`` songs, but ties at the cut can add more: broadcast only
        # after a size check.
        frequent = support.where(F.col("_s") >= threshold).select(ARTIST, TRACK)
        if threshold > 1:
            keep = broadcast_if_small(frequent.select(F.col(ARTIST).alias("_fa"), F.col(TRACK).alias("_ft")))
            members = song_sessions.join(
                keep, F.col(ARTIST).eqNullSafe(F.col("_fa")) & F.col(TRACK).eqNullSafe(F.col("_ft")), "left_semi"
            )
        else:
            members = song_sessions
        a = members.select(S.U, S.SID, F.col(ARTIST).alias("a_artist"), F.col(TRACK).alias("a_track"))
        b = members.select(
            F.col(S.U).alias("_bu"), F.col(S.SID).alias("_bs"), F.col(ARTIST).alias("b_artist"), F.col(TRACK).alias("b_track")
        )
        pairs = a.join(
            b,
            F.col(S.U).eqNullSafe(F.col("_bu"))
            & (F.col(S.SID) == F.col("_bs"))
            & less_nulls_first([F.col("a_artist"), F.col("a_track")], [F.col("b_artist"), F.col("b_track")]),
        )
        counts = pairs.groupBy("a_artist", "a_track", "b_artist", "b_track").agg(
            F.count(F.lit(1)).alias("sessions")
        ).where(F.col("sessions") >= threshold)
        counts = counts.checkpoint()
        if threshold <= 1 or counts.limit(limit).count() >= limit:
            break
        m *= 4
    support.unpersist()
    return counts.orderBy(
        F.col("sessions").desc(),
        *[F.col(c).asc_nulls_first() for c in ("a_artist", "a_track", "b_artist", "b_track")],
    ).limit(limit)


def song_transition_rank_of(
    plays: DataFrame, damping: float = DAMPING, rel_tol: float = 5e-4, max_rounds: int = 500
) -> DataFrame:
    """Stationary rank of songs over the weighted transition graph.

    Each round sends every song's rank along its transitions in proportion to
    their number, spreads the rank of songs that nothing follows evenly, and
    adds the teleport share.  What a song sends to itself is solved for, not
    iterated: repeated plays would otherwise settle slowest of all.

    Rounds stop once no rank misses its own equation by more than a third of
    ``rel_tol`` of the teleport share.  Ranks scaled up (down) by that third then
    lie above (below) what a further round makes of them, so the exact ranks lie
    between the two, and every rank is within ``rel_tol`` (relative) of the exact
    one.  This doesn't depend on the number of songs, and so neither do the rounds.
    """
    songs = numbered_songs(plays)
    steps = song_steps(with_song_ids(plays, songs), {SONG: SONG})
    links = materialize(steps.groupBy("from_song", "to_song").agg(F.sum("steps").alias("_w")))
    to_self = F.col("from_song") == F.col("to_song")
    ends = links.select(F.col("from_song").alias("node"), F.col("_w").alias("_out"), F.when(to_self, F.col("_w")).alias("_own"))
    ends = ends.unionByName(links.select(F.col("to_song").alias("node")), allowMissingColumns=True)
    nodes = ends.groupBy("node").agg(F.sum("_out").alias("_out"), (F.sum("_own") / F.sum("_out")).alias("_own"))
    nodes = materialize(nodes.select("node", "_out", F.coalesce("_own", F.lit(0.0)).alias("_own")))
    n = nodes.count()
    if n == 0:
        return songs.select(ARTIST, TRACK, F.lit(None).cast("double").alias("rank")).limit(0)
    others = links.where(~to_self)
    stuck = F.sum(F.when(F.col("_out").isNull(), F.col("rank")))
    rank = nodes.withColumn("rank", F.lit(1.0 / n))
    total, dangling = 1.0, rank.agg(stuck).first()[0] or 0.0
    for _ in range(max_rounds):
        # Ranks are stored as a round leaves them; divided by ``total`` they sum to 1.
        each = rank.select(F.col("node").alias("from_song"), (F.col("rank") / F.col("_out") / total).alias("_each"))
        flow = others.join(each, "from_song").groupBy(F.col("to_song").alias("node")).agg(
            F.sum(F.col("_w") * F.col("_each")).alias("_in")
        )
        base = (1 - damping) / n + damping * dangling / total / n
        left = 1 - damping * F.col("_own")
        settled = (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))) / left
        rank = materialize(
            rank.join(flow, "node", "left").select(
                "node", "_out", "_own", settled.alias("rank"), (left * F.abs(settled - F.col("rank") / total)).alias("_miss")
            )
        )
        miss, total, dangling = rank.agg(F.max("_miss"), F.sum("rank"), F.coalesce(stuck, F.lit(0.0))).first()
        if miss <= rel_tol / 3 * (1 - damping) / n:
            break
    else:
        raise RuntimeError(f"the ranks did not settle in {max_rounds} rounds")
    ranks = rank.select(F.col("node").alias(SONG), (F.col("rank") / total).alias("rank"))
    return songs.join(ranks, SONG).select(ARTIST, TRACK, "rank")


def track_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track_transitions_of(read_plays(spark, tables_dir))


def co_played_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co_played_songs_of(read_plays(spark, tables_dir))


def song_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return song_transition_rank_of(read_plays(spark, tables_dir))
