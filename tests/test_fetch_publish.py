"""Resumable fetches from a mirror folder, single-file exports, dated exports."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import os
import tempfile
import urllib.error
import urllib.request

import pyarrow.parquet as pq
import pytest

from playlens.plans import listening, publish
from playlens.sources.sinks import parquet_data_files, write_single_parquet


def test_single_file_export_keeps_order(spark, scratch):
    folder = os.path.join(tempfile.mkdtemp(prefix="export-", dir=scratch), "results", "top")
    df = spark.range(0, 5000, numPartitions=7).selectExpr("id", "(id * 7919) % 1000 AS v")
    write_single_parquet(df, folder, "top.parquet", ["v", "id"])
    write_single_parquet(df, folder, "top.parquet", ["v", "id"])
    assert parquet_data_files(spark, folder) == ["top.parquet"]
    table = pq.read_table(os.path.join(folder, "top.parquet")).to_pydict()
    pairs = list(zip(table["v"], table["id"]))
    assert pairs == sorted(pairs) and len(pairs) == 5000


def test_dated_export_writes_few_files_for_each_date(spark, scratch):
    out = os.path.join(tempfile.mkdtemp(prefix="dated-", dir=scratch), "plays")
    plays = spark.range(0, 2000, numPartitions=16).selectExpr(
        "'u' AS userid", "timestamp_seconds(1735689600 + 86400 * (id % 5)) AS timestamp", "'a' AS artistid",
        "'a' AS artistname", "'t' AS trackid", "string(id) AS trackname",
    )
    assert publish.plays_by_date_export_to(spark, plays, out, "few_files").agg({"n_rows": "sum"}).first()[0] == 2000
    for day in (d for d in os.listdir(out) if d.startswith("play_date")):
        assert len(parquet_data_files(spark, os.path.join(out, day))) == 1


def test_dated_export_replaces_every_partition(spark, scratch):
    out = os.path.join(tempfile.mkdtemp(prefix="dated-", dir=scratch), "plays")
    schema = "userid string, timestamp timestamp, artistid string, artistname string, trackid string, trackname string"
    t = dt.datetime(2025, 1, 1, 23, 59, 59, tzinfo=dt.timezone.utc)
    first = spark.createDataFrame([("u", t, None, "a", None, "x"), ("u", None, None, "a", None, "y")], schema)
    publish.plays_by_date_export_to(spark, first, out, "dated_test").collect()
    second = spark.createDataFrame([("u", t + dt.timedelta(seconds=1), None, "a", None, "x")], schema)
    got = {r.play_date: r.n_rows for r in publish.plays_by_date_export_to(spark, second, out, "dated_test").collect()}
    assert got == {dt.date(2025, 1, 2): 1}
    assert spark.sql("SELECT count(*) FROM dated_test").first()[0] == 1


def test_activity_report_summary(spark, sf_small, scratch):
    out = tempfile.mkdtemp(prefix="report-", dir=scratch)
    rows = {r.result_name: r for r in publish.activity_report_to(spark, sf_small, out).collect()}
    plays = listening.read_plays(spark, sf_small)
    assert rows["distinct_songs"].n_rows == plays.select("userid").distinct().count()
    assert rows["popular_songs"].n_rows == min(100, plays.select("artistname", "trackname").distinct().count())
    assert rows["df_sessions"].n_rows == 10
    exported = {r.table_name: r for r in publish.activity_report_export_to(spark, sf_small, out).collect()}
    assert {k: (v.n_rows, v.file_count) for k, v in exported.items()} == {
        k: (rows[k].n_rows, 1) for k in rows
    }


class _Reply(io.BytesIO):
    """A made-up HTTP reply."""

    def __init__(self, body: bytes, status: int = 200, length: int | None = None):
        super().__init__(body)
        self.status = status
        self.headers = {} if length is None else {"Content-Length": str(length)}


def _replies(monkeypatch, body: bytes, length: int | None, ranges: bool = True):
    def urlopen(req, timeout):
        if req.full_url.endswith("gone"):
            raise urllib.error.HTTPError(req.full_url, 404, "Not Found", {}, None)
        if req.get_method() == "HEAD":
            return _Reply(b"", length=length)
        start = int(req.get_header("Range", "bytes=0-")[6:-1]) if ranges else 0
        return _Reply(body[start:], 206 if start else 200)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
