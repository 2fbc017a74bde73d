"""Manifests, numbered lines across splits, and play-log parsing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from playlens.sources.lines import read_numbered_lines
from playlens.plans import ingest


def _manifests(spark, rows):
    return spark.createDataFrame(rows, "path string, content string")


def test_numbered_lines_hold_across_splits(spark, scratch):
    folder = tempfile.mkdtemp(prefix="lines-", dir=scratch)
    expected = {}
    for f in range(3):
        lines = [("" if i % 7 == 0 else f"file{f} line {i} " + "x" * (i % 50)) for i in range(1, 20001)]
        ending = "\r\n" if f == 1 else "\n"
        with open(os.path.join(folder, f"f{f}.txt"), "w", newline="") as h:
            h.write(ending.join(lines) + ending)
        expected[f"f{f}.txt"] = lines
    open(os.path.join(folder, "empty.txt"), "w").close()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_numbered_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 3
        got = {}
        for r in df.collect():
            got.setdefault(os.path.basename(r.path), {})[r.line_no] = r.line
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert set(got) == set(expected)
    for name, lines in expected.items():
        assert got[name] == {i + 1: line for i, line in enumerate(lines)}


def test_play_log_validation(spark, scratch):
    folder = tempfile.mkdtemp(prefix="log-", dir=scratch)
    # Made-up log lines covering each defect.
    lines = [
        "\ufeffu1\t2025-03-01T12:00:05Z\ta1\tArtist\tt1\tTitle\r",
        "",
        "\t2025-03-01T12:00:05Z\ta1\tArtist\tt1\tTitle",
        "u2\t2025-02-30T12:00:05Z\ta1\tArtist\tt1\tTitle",
        "u3\t2025-03-01T12:00:05Z\ta1\tArtist",
        "u4\t2025-03-01T12:00:05Z\ta1\tArt\tt1\tTitle\textra",
        'u5\t2025-03-01T23:59:59Z\t\t"Quoted\t\tT',
        "u6\t2025-03-01 12:00:05\ta\tb\tc\td",
    ]
    with open(os.path.join(folder, "part-0.tsv"), "w", newline="") as h:
        h.write("\n".join(lines) + "\n")
    out = tempfile.mkdtemp(prefix="ingest-", dir=scratch)
    good = ingest.ingest_play_files(spark, folder, out)
    rows = sorted(good.collect(), key=lambda r: r.userid)
    assert [r.userid for r in rows] == ["u1", "u5"]
    assert rows[0].timestamp == dt.datetime(2025, 3, 1, 12, 0, 5)
    assert rows[0].trackname == "Title" and rows[0].play_date == dt.date(2025, 3, 1)
    assert rows[1].artistid is None and rows[1].artistname == '"Quoted' and rows[1].trackid is None
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    assert bad.columns == ["file", "line_no", "reason"]
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {3: "no_user", 4: "bad_time", 5: "field_count", 6: "field_count", 8: "bad_time"}
    lenient = {r.userid: r for r in ingest.scan_tsv_files(spark, folder).collect()}
    assert set(lenient) == {"u1", None, "u2", "u3", "u4", "u5", "u6"}
    assert lenient["u2"].timestamp is None and lenient["u3"].trackname is None
    assert lenient["u4"].trackname == "Title"


def test_numbering_lines_shuffles_no_text(spark, scratch):
    folder = tempfile.mkdtemp(prefix="lines-", dir=scratch)
    for name in "ab":
        with open(os.path.join(folder, name), "w") as h:
            h.write("x\ty\n" * 10)
    lines = read_numbered_lines(spark, folder)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    text_side = plan.split("BroadcastExchange")[0]
    assert "value" in text_side and "Exchange hashpartitioning" not in text_side
    assert sorted(r.line_no for r in lines.collect()) == sorted([*range(1, 11)] * 2)
