"""Idempotent micro-batch sinks and the tables read back from them.

``foreachBatch`` may run a micro-batch again after a failure, so every batch
writes (overwrites) its own folder ``<out>/batch_id=<n>``; a replay replaces
the earlier attempt instead of adding to it.  A changelog table holds the
rows each batch emitted; the current state is the latest row per key.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_folder(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"batch_id={batch_id}")


def changelog_sink(out_dir: str, partition_by: Sequence[str] = ()):
    """A ``foreachBatch`` function writing each batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(batch_folder(out_dir, batch_id))

    return write


def read_batches(spark: SparkSession, out_dir: str, schema: str | None = None) -> DataFrame:
    """Every batch folder under ``out_dir`` as one table with ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(out_dir)


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for each key (nulls are a key)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_latest", F.row_number().over(w)).where(F.col("_latest") == 1).drop("_latest")
