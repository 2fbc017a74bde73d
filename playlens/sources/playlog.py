"""Headerless tab-separated play logs: parsing, validation and quarantine.

A log line holds ``userid, timestamp, artistid, artistname, trackid,
trackname`` separated by tabs, the time written ``YYYY-MM-DDTHH:MM:SSZ``
(UTC).  Quotes carry no meaning, an empty field is null, a trailing carriage
return and a byte-order mark opening a file are not data, and blank lines are
skipped.

Parsing is built-in expressions only (``split``, a regular expression and
``try_make_timestamp``), so it runs in whole-stage code generation; an
invalid calendar time becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.time import utc_date

PLAY_FIELDS = ["userid", "timestamp", "artistid", "artistname", "trackid", "trackname"]
# Accepted shape of a play time, e.g. 2025-03-01T12:00:05Z.
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z\z"
BYTE_ORDER_MARK = "\ufeff"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drops one trailing carriage return, and a byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, F.lit("\r\\z"), F.lit(""))
    return F.when(
        (line_no == 1) & no_cr.startswith(BYTE_ORDER_MARK), F.substring(no_cr, 2, 1 << 30)
    ).otherwise(no_cr)


def parse_time(text: Column) -> Column:
    """UTC timestamp of ``YYYY-MM-DDTHH:MM:SSZ`` text, null if not a valid time."""
    part = [F.regexp_extract(text, TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    valid_shape = text.rlike(TIME_PATTERN)
    made = F.try_make_timestamp(part[0], part[1], part[2], part[3], part[4], part[5].cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(valid_shape & (part[5] < 60), made)


def _null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def split_fields(line: Column) -> Column:
    return F.split(line, F.lit("\t"), -1)


def parse_plays(lines: DataFrame) -> DataFrame:
    """Typed plays from ``(path, line_no, line)``; lenient like a CSV read.

    Missing fields are null and fields past the sixth are ignored.  Returns
    the six play columns.
    """
    cleaned = lines.select(clean_line(F.col("line"), F.col("line_no")).alias("_line"))
    fields = cleaned.where(F.col("_line") != "").select(split_fields(F.col("_line")).alias("_f"))
    cols = []
    for i, name in enumerate(PLAY_FIELDS):
        raw = _null_if_empty(F.get(F.col("_f"), i))
        cols.append((parse_time(raw) if name == "timestamp" else raw).alias(name))
    return fields.select(*cols)


def validate_plays(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its parsed fields and a rejection reason.

    ``reason`` is null for a good line, else ``field_count`` (not exactly six
    fields), ``no_user`` (empty first field) or ``bad_time`` (second field not
    a valid time), checked in that order.  Also returns ``path``, ``line_no``
    and ``play_date`` (UTC date of the time).
    """
    cleaned = lines.select("path", "line_no", clean_line(F.col("line"), F.col("line_no")).alias("_line"))
    split = cleaned.where(F.col("_line") != "").withColumn("_f", split_fields(F.col("_line")))
    cols = {}
    for i, name in enumerate(PLAY_FIELDS):
        raw = _null_if_empty(F.get(F.col("_f"), i))
        cols[name] = parse_time(raw) if name == "timestamp" else raw
    checked = split.withColumns(cols).withColumn(
        "reason",
        F.when(F.size("_f") != 6, F.lit("field_count"))
        .when(F.col("userid").isNull(), F.lit("no_user"))
        .when(F.col("timestamp").isNull(), F.lit("bad_time")),
    )
    return checked.select(
        "path",
        "line_no",
        *PLAY_FIELDS,
        utc_date(F.unix_seconds("timestamp")).alias("play_date"),
        "reason",
    )
