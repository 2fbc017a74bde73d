"""Continuous ingest of landed play-log files.

A file stream watches the landing folder; each micro-batch holds whole new
files.  Lines are numbered and validated exactly as the batch load does
(``playlens.plans.ingest``), and every batch writes its good rows
(partitioned by ``play_date``) and its quarantined lines to folders named
after the batch id.  Progress lives in the checkpoint, so a restart picks up
only files not yet committed, and a replayed batch overwrites its own output:
each line lands once however often the job stops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.plans.ingest import GOOD_COLUMNS, QUARANTINE_COLUMNS, validated_plays
from playlens.sources.lines import number_lines
from playlens.streaming.sinks import batch_folder


def _ingest_batch(out_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch.withColumn("_id", F.monotonically_increasing_id()))
        good, bad = validated_plays(lines)
        # Rows of one date meet in few tasks, so a date gets few files.
        good.hint("rebalance", F.col("play_date")).write.mode("overwrite").partitionBy("play_date").parquet(
            batch_folder(os.path.join(out_dir, "plays"), batch_id)
        )
        bad.write.mode("overwrite").parquet(batch_folder(os.path.join(out_dir, "quarantine"), batch_id))

    return run


def start_play_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the ingest stream; with ``available_now`` it stops when caught up."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(landing_dir).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )
    writer = raw.writeStream.foreachBatch(_ingest_batch(out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    """Good rows written so far."""
    path = os.path.join(out_dir, "plays")
    return spark.read.parquet(path).select(*GOOD_COLUMNS)


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "quarantine")).select(*QUARANTINE_COLUMNS)
