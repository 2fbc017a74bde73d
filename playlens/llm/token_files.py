"""Tokenized corpora as Parquet files that can be read selectively.

A file holds documents in ascending id order: ``doc_id``, ``part`` (the number
of the file), ``start`` (ids before it in its part), ``n_tokens`` and the list
column ``tokens``.  Token ids have few distinct values, so their pages hold a
dictionary and packed indexes; the ascending number columns are stored as
deltas.  Row groups and pages have bounded sizes, and the page indexes let a
reader skip to the documents or columns it needs: lengths and positions are
read without touching a token.

Null texts count as empty and hold the end id alone.  Rows repeated under one
id are all written, ordered by text; null ids come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.storage import read, write
from playlens.llm.tokenize import encoder, load_definition, tokenizer_file
from playlens.sources.tables import read_table

SCHEMA = "doc_id long, part int, start long, n_tokens long, tokens array<int>"
#: Bytes of a row group and of a page, and rows of a page at most.
ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1000
#: Texts whose ids are held at once.
TEXTS_AT_ONCE = 256


def file_options(row_group: int = ROW_GROUP_BYTES, page: int = PAGE_BYTES, rows: int = PAGE_ROWS) -> dict:
    """Parquet writer options for the layout described above."""
    plain = {f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "part", "start", "n_tokens")}
    return plain | {
        "compression": "zstd",
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "true",
        "parquet.block.size": str(row_group),
        "parquet.page.size": str(page),
        "parquet.page.row.count.limit": str(rows),
    }


def token_rows(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of the token files, ordered by id over all partitions."""
    definition = load_definition(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, part, before = encoder(definition.value).encode_all, TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                ids = [i + end for i in encode_all([t or "" for t in some.column(1).to_pylist()])]
                ends = np.cumsum([0, *[len(i) // 4 for i in ids]])
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0),
                        pa.array(np.full(len(some), part, dtype=np.int32)),
                        pa.array(ends[:-1] + before),
                        pa.array(np.diff(ends)),
                        pa.ListArray.from_arrays(
                            pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
                        ),
                    ],
                    names=["doc_id", "part", "start", "n_tokens", "tokens"],
                )
                before += int(ends[-1])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, SCHEMA)


def positions(files: DataFrame) -> DataFrame:
    """Adds ``corpus_start``: the ids of all documents before each one.

    Reads only the number columns; the running sum is over one row for each
    file.
    """
    parts = files.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens")).alias("_ids"))
    before = F.sum("_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("_before"))
    return files.join(F.broadcast(parts), "part").withColumn("corpus_start", F.col("start") + F.col("_before"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column(3)
        ids = memoryview(np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False), dtype="<u4")).cast("B")
        ends = tokens.offsets.to_numpy().astype(np.int64) * 4
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
        )


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the documents as token files and describes each from what the files hold."""
    rows = token_rows(read_table(spark, tables_dir, "documents"), tokenizer or tokenizer_file(), end_id=2)
    path = write(rows, file_options())
    files = positions(read(spark, path, rows))
    return files.select("doc_id", F.col("corpus_start").alias("start"), "n_tokens", "tokens").mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
