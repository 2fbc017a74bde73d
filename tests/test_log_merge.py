"""Merging log lines: reruns, lots in any order, and a merge that stops midway."""

from __future__ import annotations

import os

import pytest

from playlens.plans import merge

# Made-up log lines: good, repeated, bad, already in the log, and with empty fields.
LINES = [
    "u1\t2025-01-01T00:00:00Z\ta\tA\tt\tT",
    "u1\t2025-01-01T00:00:00Z\ta\tA\tt\tT",
    "u1\t2025-01-01T00:00:00Z\t\tA\tt\tT",
    "u2\t2025-03-01T00:00:00Z\t\t\t\t",
    "u2\tyesterday\ta\tA\tt\tT",
    "\t2025-03-01T00:00:00Z\ta\tA\tt\tT",
    "u3\t2025-03-01T00:00:00Z\ta",
    "",
]


@pytest.fixture
def log_dir(spark, scratch, request):
    path = os.path.join(scratch, f"merge-{request.node.name}")
    old = spark.sql(
        "SELECT * FROM VALUES ('u1', TIMESTAMP '2025-01-01 00:00:00', 'a', 'A', 't', 'T'), ('u0', NULL, 'a', 'A', 't', 'T') "
        "AS t(userid, timestamp, artistid, artistname, trackid, trackname)"
    )
    merge.add_rows(old.unionAll(old), os.path.join(path, "plays"))
    return path


def _lines(spark, rows):
    return spark.createDataFrame([("f", i, line) for i, line in rows], "path string, line_no long, line string")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_lots_and_reruns_give_one_log(spark, log_dir):
    numbered = list(enumerate(LINES, 1))
    for lot in (numbered[4:], numbered[:3], numbered, numbered[2:6], numbered[-1:]):
        merged = merge.merge_play_lines(_lines(spark, lot), log_dir)
    users = [r[0] for r in _rows(merged)]
    assert users == ["u0", "u0", "u1", "u1", "u1", "u2"]
    bad = merge.read_added(spark, os.path.join(log_dir, "quarantine"), merge.QUARANTINE_SCHEMA)
    assert _rows(bad) == [("f", 5, "bad_time"), ("f", 6, "no_user"), ("f", 7, "field_count")]


def test_a_stopped_merge_leaves_the_log_as_it_was(spark, log_dir, monkeypatch):
    before = _rows(merge.read_play_log(spark, log_dir))
    whole = merge.missing_rows
    calls = []

    def stops_while_writing(rows, have):
        calls.append(1)
        missing = whole(rows, have)
        return missing if len(calls) == 1 else missing.selectExpr("raise_error('stopped') AS userid")

    monkeypatch.setattr(merge, "missing_rows", stops_while_writing)
    lines = _lines(spark, list(enumerate(LINES, 1)))
    with pytest.raises(Exception, match="stopped"):
        merge.merge_play_lines(lines, log_dir)
    assert _rows(merge.read_play_log(spark, log_dir)) == before
    monkeypatch.undo()
    assert len(_rows(merge.merge_play_lines(lines, log_dir))) == 6


def test_landed_lines_are_read_once(spark, log_dir):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    lines = _lines(spark, [*enumerate(LINES, 1), (len(LINES) + 1, None)])
    merged = merge.merge_play_lines(lines.mapInPandas(count, lines.schema), log_dir)
    assert [r[0] for r in _rows(merged)] == ["u0", "u0", "u1", "u1", "u1", "u2"]
    assert seen.value == len(LINES) + 1
    assert _rows(merge.merge_play_lines(lines.limit(0), log_dir)) == _rows(merged)
