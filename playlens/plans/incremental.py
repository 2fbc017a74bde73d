"""Sessions maintained one UTC day at a time, resumable after any finished day.

Input is the play log partitioned by ``play_date`` (one folder per day, as
daily loads land it).  A job reads the partitions of one day, or of some weeks
when more days are waiting: each day's distinct seconds per listener (at most
86,400 rows per listener, so no group grows with history) are cut into sessions,
which are then joined across midnight, starting from the one session per
listener still open at the end of the day before.  Sessions are cut with the
rounded 20-minute rule (a gap of 1,230 s or more starts a new one).

A session is open when a play on the next day could still extend it: its last
play is less than the gap before midnight.  Per day the job writes
``<state>/days/day=D/run=R/state=open|closed`` and then a marker in
``<state>/done`` whose name says which run counts, which files of the day it
read, which open sessions it took over and which it left.

Days may come in any order, and finished days may gain files.  A day is
processed if it has no marker, if its files have changed, or if the day before
now leaves other open sessions than it took over; so a late play reaches the
days after it only as far as it changes their sessions.  Nothing is overwritten:
a stopped run leaves no marker and is simply done again, and the folders of
earlier runs stay.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
import zlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.functions.time import SECONDS_PER_DAY, floor_div
from playlens.sources.sinks import filesystem

GAP_S = 1_230
SESSION_COLUMNS = ["userid", "session_start", "session_end", "n_plays"]
STATE_SCHEMA = "userid string, _start_mic bigint, _end_mic bigint, _end_sec bigint, _n bigint"
DAY_SCHEMA = "userid string, timestamp timestamp"
#: Stands in a marker for no open sessions.
NONE_OPEN = "0"
#: Most days that one job processes.
STRETCH_DAYS = 28


def _day_seconds(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


class Finished(NamedTuple):
    """What the marker of a finished day says; the last of a day's markers counts."""

    day: str
    number: str
    run: str
    files: str
    taken: str
    left: str


def finished_days(spark: SparkSession, state_dir: str) -> dict[dt.date, Finished]:
    fs, path = filesystem(spark, os.path.join(state_dir, "done"))
    if not fs.exists(path):
        return {}
    names = sorted(st.getPath().getName().split(".") for st in fs.listStatus(path))
    return {dt.date.fromisoformat(n[0]): Finished(*n) for n in names if len(n) == len(Finished._fields)}


def _mark_done(spark: SparkSession, state_dir: str, finished: Finished) -> None:
    fs, path = filesystem(spark, os.path.join(state_dir, "done", ".".join(finished)))
    fs.create(path, False).close()


def _run_folder(state_dir: str, day: dt.date, run: str) -> str:
    return os.path.join(state_dir, "days", f"day={day.isoformat()}", f"run={run}")


def _day_input(daily_dir: str, day: dt.date) -> str:
    return os.path.join(daily_dir, f"play_date={day.isoformat()}")


def _files(spark: SparkSession, folder: str) -> str:
    """A short print of the names, sizes and times of a folder's files."""
    fs, path = filesystem(spark, folder)
    files = sorted((st.getPath().getName(), st.getLen(), st.getModificationTime()) for st in fs.listStatus(path))
    return f"{zlib.crc32(repr(files).encode()):08x}"


def _open_state(spark: SparkSession, state_dir: str, previous: Finished | None) -> DataFrame | None:
    if previous is None or previous.left == NONE_OPEN:
        return None
    folder = _run_folder(state_dir, dt.date.fromisoformat(previous.day), previous.run)
    return spark.read.schema(STATE_SCHEMA).parquet(os.path.join(folder, "state=open"))


def _day_pieces(plays: DataFrame) -> DataFrame:
    """Each day's sessions by themselves, as if nothing was played on other days."""
    mic = F.unix_micros("timestamp")
    seconds = (
        plays.where(F.col("timestamp").isNotNull())
        .groupBy("userid", "day", floor_div(mic, 1_000_000).alias("_sec"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min(mic).alias("_start_mic"), F.max(mic).alias("_end_mic"))
    )
    w = Window.partitionBy("userid", "day").orderBy("_sec")
    gap = F.col("_sec") - F.lag("_sec").over(w)
    seconds = seconds.withColumn("_opens", F.when(gap < GAP_S, 0).otherwise(1))
    seconds = seconds.withColumn("_grp", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return seconds.groupBy("userid", "day", "_grp").agg(
        F.min("_sec").alias("_sec"),
        F.min("_start_mic").alias("_start_mic"),
        F.max("_end_mic").alias("_end_mic"),
        F.max("_sec").alias("_end_sec"),
        F.sum("_n").alias("_n"),
    ).drop("_grp")


def advance_stretch(
    spark: SparkSession, daily_dir: str, state_dir: str, days: Sequence[dt.date], done: dict[dt.date, Finished]
) -> None:
    """Processes consecutive days in one job, from the sessions left open before them; adds them to ``done``."""
    first, last = days[0], days[-1]
    previous = done.get(first - dt.timedelta(days=1)) if first > dt.date.min else None
    files = [_files(spark, _day_input(daily_dir, day)) for day in days]
    plays = spark.read.schema(DAY_SCHEMA + ", play_date date").option("basePath", daily_dir)
    plays = plays.parquet(*[_day_input(daily_dir, day) for day in days]).withColumnRenamed("play_date", "day")
    pieces = _day_pieces(plays)
    carried = _open_state(spark, state_dir, previous)
    if carried is not None:
        before = F.lit(first - dt.timedelta(days=1)).alias("day")
        pieces = pieces.unionByName(carried.select("*", before, F.col("_end_sec").alias("_sec")))

    # A session has one piece a day; each day is left with the session as far as it had come.
    w = Window.partitionBy("userid").orderBy("_sec")
    joins = F.coalesce(F.col("_sec") - F.lag("_end_sec").over(w) < GAP_S, F.lit(False))
    goes_on = F.coalesce(F.lead("_sec").over(w) - F.col("_end_sec") < GAP_S, F.lit(False))
    pieces = pieces.withColumns({"_opens": F.when(joins, 0).otherwise(1), "_goes_on": goes_on})
    pieces = pieces.withColumn("_grp", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    so_far = Window.partitionBy("userid", "_grp").orderBy("_sec").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = pieces.withColumns(
        {
            "_start_mic": F.min("_start_mic").over(so_far),
            "_end_mic": F.max("_end_mic").over(so_far),
            "_n": F.sum("_n").over(so_far).cast("long"),
        }
    )
    is_open = F.col("_end_sec") > (F.unix_date("day").cast("long") + 1) * SECONDS_PER_DAY - GAP_S
    # An open session that doesn't go on is closed by the day after.
    closes_later = is_open & ~F.col("_goes_on") & (F.col("day") < F.lit(last))
    in_days = F.when(closes_later, F.array("day", F.date_add("day", 1))).otherwise(F.array("day"))
    run, columns = uuid.uuid4().hex, ["userid", "_start_mic", "_end_mic", "_end_sec", "_n"]
    sessions = pieces.select(*columns, F.explode(in_days).alias("day")).where(F.col("day") >= F.lit(first))
    sessions = sessions.select(*columns, "day", F.lit(run).alias("run"), F.when(is_open, "open").otherwise("closed").alias("state"))
    # Rows of one day meet in few tasks, so a day gets few files.
    sessions.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day", "run", "state").parquet(
        os.path.join(state_dir, "days")
    )
    folders = [_run_folder(state_dir, day, run) for day in days]
    for folder in folders:  # a day without sessions has none yet
        fs, path = filesystem(spark, folder)
        fs.mkdirs(path)
    written = spark.read.schema(STATE_SCHEMA + ", day date, state string")
    written = written.option("basePath", os.path.join(state_dir, "days")).parquet(*folders).where("state = 'open'")
    prints = written.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*columns)).alias("print"))
    left = {r["day"]: f"{r['n']}_{r['print']}" for r in prints.collect()}
    taken = previous.left if previous else NONE_OPEN
    for day, seen in zip(days, files):
        number = int(done[day].number) + 1 if day in done else 0
        done[day] = Finished(day.isoformat(), f"{number:09d}", run, seen, taken, left.get(day, NONE_OPEN))
        _mark_done(spark, state_dir, done[day])
        taken = done[day].left


def advance_days(spark: SparkSession, daily_dir: str, state_dir: str, until: dt.date | None = None) -> list[dt.date]:
    """Processes every day that is new (up to ``until``), has changed, or follows one whose open sessions have.

    The days are the ``play_date=...`` folders of ``daily_dir``; the folder of
    plays without a time is no day.  Up to ``STRETCH_DAYS`` days in a row that are new
    or have changed are processed together.
    """
    fs, hpath = filesystem(spark, daily_dir)
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    days = sorted(dt.date.fromisoformat(n.split("=", 1)[1]) for n in names if re.fullmatch(r"play_date=\d{4}-\d\d-\d\d", n))
    done = finished_days(spark, state_dir)
    processed, stretch = [], []

    def process_stretch() -> None:
        if stretch:
            advance_stretch(spark, daily_dir, state_dir, stretch, done)
            processed.extend(stretch)
            stretch.clear()

    for day in days:
        old = done.get(day)
        if old is None and until is not None and day > until:
            continue
        changed = old is None or old.files != _files(spark, _day_input(daily_dir, day))
        follows = bool(stretch) and (day - stretch[-1]).days == 1
        if not (changed and follows and len(stretch) < STRETCH_DAYS):
            process_stretch()
        if not changed:
            previous = done.get(day - dt.timedelta(days=1)) if day > dt.date.min else None
            if old.taken == (previous.left if previous else NONE_OPEN):
                continue
        stretch.append(day)
    process_stretch()
    return processed


def current_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Closed sessions of every finished day, and open ones that no finished day has taken over."""
    done = finished_days(spark, state_dir)
    schema = STATE_SCHEMA + ", state string, day date"
    if done:
        folders = [_run_folder(state_dir, day, finished.run) for day, finished in done.items()]
        days = spark.read.schema(schema).option("basePath", os.path.join(state_dir, "days")).parquet(*folders)
    else:
        days = spark.createDataFrame([], schema)
    last = [day for day in done if day == dt.date.max or day + dt.timedelta(days=1) not in done]
    both = days.where((F.col("state") == "closed") | F.col("day").isin(last))
    return both.select(
        "userid",
        F.timestamp_micros("_start_mic").alias("session_start"),
        F.timestamp_micros("_end_mic").alias("session_end"),
        F.col("_n").alias("n_plays"),
    )
