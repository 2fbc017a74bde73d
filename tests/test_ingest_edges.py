"""Log ingest at its edges: no good line at all, a carriage return, few files for a date."""

from __future__ import annotations

import glob
import os

from playlens.plans.ingest import ingest_play_lines

GOOD = "user_1\t2025-03-0{}T12:00:05{}\tid\tartist\tid\ttrack"


def test_all_lines_bad(spark, scratch):
    lines = spark.createDataFrame([("f", 1, "nonsense"), ("f", 2, GOOD.format(1, "Z\r"))], "path string, line_no long, line string")
    out = os.path.join(scratch, "all-bad")
    assert ingest_play_lines(lines, out).count() == 0
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 2


def test_few_files_for_each_date(spark, scratch):
    rows = [("f", i, GOOD.format(i % 3 + 1, "Z")) for i in range(300)]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string").repartition(20)
    out = os.path.join(scratch, "dates")
    assert ingest_play_lines(lines, out).count() == 300
    assert len(glob.glob(os.path.join(out, "plays", "play_date=*", "*.parquet"))) == 3
