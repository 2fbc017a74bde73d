"""Grouping nearly distinct rows: the rows of one task stay bounded as a table grows."""

from __future__ import annotations

from pyspark.sql import functions as F

from playlens.operators.rows import dealt_by
from playlens.plans import listening, quality


def _plays(spark, n: int):
    """Plays made up for the test, each row twice."""
    ids = spark.range(n).unionByName(spark.range(n))
    text = F.col("id").cast("string")
    columns = {c: text for c in listening.PLAY_COLUMNS} | {"timestamp": F.timestamp_seconds("id")}
    return ids.select(*[column.alias(c) for c, column in columns.items()])


def test_larger_tables_are_dealt_to_more_tasks(spark):
    dealt = dealt_by(spark.range(20_000), ["id"], rows_per_task=1_000)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 1_300


def _count_deals(monkeypatch, plan) -> list[list[str]]:
    """Has ``plan`` deal 100 rows to a task, and notes by which columns it deals."""
    dealt = []
    monkeypatch.setattr(plan, "dealt_by", lambda df, keys: dealt.append(list(keys)) or dealt_by(df, keys, 100))
    return dealt


def test_repeated_plays_are_dropped_in_dealt_out_rows(spark, monkeypatch):
    dealt = _count_deals(monkeypatch, listening)
    assert listening.dedupe_plays_of(_plays(spark, 1_000)).count() == 1_000
    assert dealt == [listening.PLAY_COLUMNS]


def test_defects_are_counted_in_dealt_out_rows(spark, monkeypatch):
    dealt = _count_deals(monkeypatch, quality)
    found = quality.play_quality_report_of(_plays(spark, 1_000)).collect()
    report = {r.check_name: (r.failing, r.total) for r in found}
    assert report["repeated_row"] == (1_000, 2_000)
    assert report["tied_time"] == (2_000, 2_000)
    assert dealt == [listening.PLAY_COLUMNS, ["userid", "timestamp"]]
