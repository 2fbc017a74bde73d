"""Sessionization of per-user event logs, and session tables built on it.

A user's session starts at the user's earliest time and again after every gap
to the next-earlier distinct time that reaches a threshold.  Two gap rules are
offered for a cutoff of C minutes:

* ``rounded``: the gap in whole seconds, divided by 60 and rounded half up,
  exceeds C.  That is ``gap >= 60 * C + 30``.
* ``exact``: the gap exceeds C minutes, ``gap >= 60 * C + 1`` whole seconds.

Rows with a null time all count as openers and share one session, numbered
by how many there are; the user's timed sessions are numbered after them.

Scale design.  A plain ``Window.partitionBy(user)`` sends a user's whole
history through one task, and one listener can hold a large share of a log.
Here only the users and times are dealt by ``(user, day)``, and each day is cut
into *stretches* at its long gaps.  Stretches of one user are at least a
threshold apart, so a day has at most 86,400 / threshold of them (70 for twenty
minutes) however much is played.  That small table is ordered by user, which
joins stretches across midnight and numbers the sessions.  Session tables are
one more aggregation of it; plays get their number by joining on their day and
counting the stretches that have begun.  Everything is one lazy plan: nothing
runs or is stored before the result is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.time import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_micros,
    floor_div,
    rounded_units,
    timestamp_of_micros,
)

# Internal column names; the leading underscore keeps them apart from data.
U = "_user"
SEC = "_sec"
MIC = "_mic"
BKT = "_bucket"
N = "_n"
SID = "session_id"

RULES = ("rounded", "exact")


def gap_threshold(cutoff_minutes: int, rule: str = "rounded") -> int:
    """Smallest whole-second gap that opens a new session."""
    if rule == "rounded":
        return 60 * cutoff_minutes + 30
    if rule == "exact":
        return 60 * cutoff_minutes + 1
    raise ValueError(f"rule must be one of {RULES}, got {rule!r}")


def time_keys(df: DataFrame, user: str, ts: str) -> DataFrame:
    """Adds the user key, epoch microseconds and whole epoch seconds."""
    dtype = df.schema[ts].dataType
    mic = epoch_micros(F.col(ts), dtype)
    return df.withColumns(
        {U: F.col(user), MIC: mic, SEC: floor_div(mic, MICROS_PER_SECOND)}
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where null matches null.

    The right side's keys are renamed first, so frames that share lineage
    (a table joined with an aggregate of itself) never resolve to the same
    attribute.  The result keeps the left side's key columns.
    """
    renamed = right.select(
        *[F.col(c).alias(f"_r{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"_r{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r{c}" for c in keys])


def stretches(
    df: DataFrame, user: str, ts: str, threshold: int, bucket_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Each user's times cut at gaps of ``threshold`` seconds and at midnight.

    Returns ``_user, _bucket, _first, _last`` (seconds), ``_n`` (rows) and
    ``_min_mic, _max_mic``.  Rows with a null time make one more stretch for
    each user, with only ``_n`` filled.
    """
    times = time_keys(df.select(user, ts), user, ts).select(U, MIC, SEC)
    day = Window.partitionBy(U, BKT).orderBy(SEC)
    gap = F.col(SEC) - F.lag(SEC).over(day)
    cut = (
        times.where(F.col(SEC).isNotNull())
        .withColumn(BKT, floor_div(F.col(SEC), bucket_seconds))
        .withColumn("_cut", F.when(gap >= threshold, 1).otherwise(0))
        .withColumn("_run", F.sum("_cut").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    timed = cut.groupBy(U, BKT, "_run").agg(
        F.min(SEC).alias("_first"),
        F.max(SEC).alias("_last"),
        F.count(F.lit(1)).alias(N),
        F.min(MIC).alias("_min_mic"),
        F.max(MIC).alias("_max_mic"),
    )
    untimed = times.where(F.col(SEC).isNull()).groupBy(U).agg(F.count(F.lit(1)).alias(N))
    return timed.drop("_run").unionByName(untimed, allowMissingColumns=True)


def in_user_order() -> Window:
    """A user's stretches by time, the one without times first."""
    return Window.partitionBy(U).orderBy(F.col("_first").asc_nulls_first())


def numbered_stretches(
    df: DataFrame,
    user: str,
    ts: str,
    cutoff_minutes: int = 20,
    rule: str = "rounded",
    bucket_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """:func:`stretches` with their ``session_id`` and ``_prev_mic``, the user's time before."""
    threshold = gap_threshold(cutoff_minutes, rule)
    order = in_user_order()
    gap = F.col("_first") - F.lag("_last").over(order)
    opens = F.when(F.col("_first").isNull(), F.col(N)).when(gap < threshold, 0).otherwise(1)
    return (
        stretches(df, user, ts, threshold, bucket_seconds)
        .withColumns({"_opens": opens, "_prev_mic": F.lag("_max_mic").over(order)})
        .withColumn(SID, F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .drop("_opens")
    )


def with_sessions(
    df: DataFrame,
    user: str,
    ts: str,
    cutoff_minutes: int = 20,
    rule: str = "rounded",
    bucket_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Every input row with ``session_id`` and its keys ``_user, _mic, _sec, _bucket``.

    ``_day_prev_mic`` is the user's last time before that day.
    """
    days = (
        numbered_stretches(df, user, ts, cutoff_minutes, rule, bucket_seconds)
        .groupBy(U, BKT)
        .agg(
            F.min(SID).alias("_base"),
            F.collect_list("_first").alias("_starts"),
            F.min_by("_prev_mic", "_first").alias("_day_prev_mic"),
        )
    )
    keyed = time_keys(df, user, ts).withColumn(BKT, floor_div(F.col(SEC), bucket_seconds))
    begun = F.size(F.filter("_starts", lambda start: start <= F.col(SEC)))
    return (
        join_null_safe(keyed, days, [U, BKT])
        .withColumn(SID, F.col("_base") + F.greatest(begun - 1, F.lit(0)))
        .drop("_base", "_starts")
    )


def sessionize(
    df: DataFrame,
    user: str = "userid",
    ts: str = "timestamp",
    cutoff_minutes: int = 20,
    rule: str = "rounded",
    bucket_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Every input row with its ``session_id`` (bigint); repeats are kept."""
    return with_sessions(df, user, ts, cutoff_minutes, rule, bucket_seconds).select(*df.columns, SID)


def sessionize_with_gaps(
    df: DataFrame,
    user: str = "userid",
    ts: str = "timestamp",
    ties: Sequence[str] = (),
    cutoff_minutes: int = 20,
    bucket_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Every input row with the steps that lead to its session number.

    ``previous_ts`` is the time of the user's row just before, in the order of
    ``ts`` and then ``ties`` (nulls first); ``delta_mins`` is the gap in minutes,
    rounded half up; ``session_flag`` is 1 where it is unknown or above the cutoff.
    """
    rows = with_sessions(df, user, ts, cutoff_minutes, "rounded", bucket_seconds)
    day = Window.partitionBy(U, BKT).orderBy(MIC, *ties)
    timed = rows.where(F.col(MIC).isNotNull()).withColumn(
        "_before", F.coalesce(F.lag(MIC).over(day), F.col("_day_prev_mic"))
    )
    untimed = rows.where(F.col(MIC).isNull()).withColumn("_before", F.lit(None).cast("long"))
    gap = F.col(SEC) - floor_div(F.col("_before"), MICROS_PER_SECOND)
    return (
        timed.unionByName(untimed)
        .withColumns({"previous_ts": timestamp_of_micros(F.col("_before")), "delta_mins": rounded_units(gap, 60)})
        .withColumn("session_flag", F.when(F.col("delta_mins") <= cutoff_minutes, 0).otherwise(1))
        .select(*df.columns, "previous_ts", "delta_mins", "session_flag", SID)
    )


def session_bounds(
    df: DataFrame, user: str = "userid", ts: str = "timestamp", cutoff_minutes: int = 20, rule: str = "rounded"
) -> DataFrame:
    """One row per session of a log.

    Columns: ``_user, session_id, session_start, session_end, duration_s,
    n_plays`` plus ``_start_sec``/``_end_sec``.  A null-time session has null
    bounds and duration.
    """
    agg = numbered_stretches(df, user, ts, cutoff_minutes, rule).groupBy(U, SID).agg(
        F.min("_min_mic").alias("_start_mic"),
        F.max("_max_mic").alias("_end_mic"),
        F.min("_first").alias("_start_sec"),
        F.max("_last").alias("_end_sec"),
        F.sum(N).alias("n_plays"),
    )
    return agg.select(
        U,
        SID,
        timestamp_of_micros(F.col("_start_mic")).alias("session_start"),
        timestamp_of_micros(F.col("_end_mic")).alias("session_end"),
        (F.col("_end_sec") - F.col("_start_sec")).alias("duration_s"),
        "n_plays",
        "_start_sec",
        "_end_sec",
    )


def session_counts(df: DataFrame, user: str, ts: str, cutoffs: Sequence[int]) -> DataFrame:
    """``cutoff_minutes, sessions, multi_play_sessions, longest_s`` for each cutoff.

    Sessions of a longer cutoff are made of those of the shortest, so the log is
    cut once and all cutoffs are counted in one pass over its stretches.
    """
    order = in_user_order()
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = stretches(df, user, ts, gap_threshold(min(cutoffs))).withColumns(
        {
            "_gap": F.col("_first") - F.lag("_last").over(order),
            "_next_gap": F.lead("_first").over(order) - F.col("_last"),
        }
    )

    def ends(gap: str, cutoff: int) -> Column:
        return F.coalesce(F.col(gap) >= gap_threshold(cutoff), F.lit(True))

    rows = rows.withColumns(
        {f"_start_{c}": F.max(F.when(ends("_gap", c), F.col("_first"))).over(so_far) for c in cutoffs}
    )
    counts = rows.agg(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("cutoff_minutes"),
                    F.count_if(ends("_gap", c)).alias("sessions"),
                    F.count_if(ends("_gap", c) & ~(ends("_next_gap", c) & (F.col(N) == 1))).alias("multi_play_sessions"),
                    F.max(F.col("_last") - F.col(f"_start_{c}")).alias("longest_s"),
                )
                for c in cutoffs
            ]
        ).alias("_counts")
    )
    return counts.select(F.inline("_counts"))


def rank_longest(bounds: DataFrame, n: int) -> DataFrame:
    """The first ``n`` sessions by duration desc (nulls last), user, session."""
    return bounds.orderBy(
        F.col("duration_s").desc_nulls_last(), F.col(U).asc_nulls_first(), F.col(SID).asc()
    ).limit(n)


def with_length_hours(df: DataFrame) -> DataFrame:
    return df.withColumn("length_hours", rounded_units(F.col("duration_s"), 3600))


def items_of_selected_sessions(
    df: DataFrame,
    selected: DataFrame,
    user: str,
    ts: str,
    item: str,
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """A few chosen sessions with their item lists, without sessionizing every row.

    ``selected`` holds rows of :func:`session_bounds` for a bounded number of
    sessions (a top-k), so it is broadcast.  A user's sessions cover disjoint
    time ranges, so a row belongs to a selected session exactly when its second
    lies in that range (or both are null).  Lists hold the non-null values of
    ``item``, sorted by ``order`` and then ``item``; repeats are kept.
    """
    keyed = time_keys(df, user, ts)
    chosen = selected.withColumnRenamed(U, "_owner")
    member = F.col(U).eqNullSafe(F.col("_owner")) & (
        F.col(SEC).between(F.col("_start_sec"), F.col("_end_sec"))
        | (F.col(SEC).isNull() & F.col("_start_sec").isNull())
    )
    entry = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)], F.col(item).alias("v"))
    return (
        keyed.select(U, SEC, item, *[c for c in order if c not in (SEC, item)])
        .join(F.broadcast(chosen), member)
        .groupBy(*chosen.columns)
        .agg(F.array_sort(F.collect_list(F.when(F.col(item).isNotNull(), entry))).alias("_entries"))
        .withColumn(name, F.transform("_entries", lambda e: e["v"]))
        .withColumnRenamed("_owner", U)
        .drop("_entries")
    )


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Adds ``_prev_<c>`` for each ``carry`` column: that of the previous row.

    Rows are ordered by ``order`` (ascending, nulls first; the first order
    column is epoch seconds or micros that are never null, and rows equal in all
    of ``order`` are interchangeable).  The window runs per ``(keys, time
    bucket)`` so no group grows with a key's history.  Only the first and last
    row of each bucket are then ordered by ``keys``, which gives each first row
    the last one before it.  Both parts read the same exchange.
    """
    keys = list(keys)
    scale = bucket_seconds * (MICROS_PER_SECOND if order[0] == MIC else 1)
    bucket = Window.partitionBy(*keys, BKT).orderBy(*order)
    carried = F.struct(*[F.col(c).alias(f"c_{c}") for c in carry])
    rows = df.withColumn(BKT, floor_div(F.col(order[0]), scale)).withColumns(
        {"_prev": F.lag(carried).over(bucket), "_is_last": F.lead(F.lit(False), 1, True).over(bucket)}
    )
    edges = rows.where(F.col("_prev").isNull() | F.col("_is_last"))
    # A bucket's only row is both; its first row comes before its last.
    across = F.lag(carried).over(Window.partitionBy(*keys).orderBy(BKT, F.col("_prev").isNotNull()))
    firsts = edges.withColumn("_across", across).where(F.col("_prev").isNull())
    firsts = firsts.withColumn("_prev", F.col("_across")).drop("_across")
    return (
        rows.where(F.col("_prev").isNotNull())
        .unionByName(firsts)
        .withColumns({f"_prev_{c}": F.col("_prev")[f"c_{c}"] for c in carry})
        .drop(BKT, "_prev", "_is_last")
    )
