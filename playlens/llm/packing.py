"""Packing documents into training sequences of a fixed length.

Documents are dealt at random into groups, and each group is packed on its own
by first-fit decreasing: pieces from longest to shortest, each into the first
sequence with room.  A tournament tree over the sequences' free space finds
that sequence in logarithmic time.  A document longer than a sequence is cut;
its full pieces are sequences of their own, and only its rest is packed.

Groups are independent, so packing needs one shuffle and no step that sees the
whole corpus.  The deal is by a hash of the document's id and the rows are
sorted before packing, so a task that runs again makes the same sequences.

Null texts count as empty: they hold the separator id alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.tokenize import encoder, load_definition, tokenizer_file
from playlens.sources.tables import read_table

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: Pieces packed together; sequences left open at a group's end are the padding.
GROUP_PIECES = 16384


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int], int]:
    """The bin and offset of each length, and the number of bins used."""
    size = 1 << max(0, (len(lengths) - 1).bit_length())
    free = [capacity] * (2 * size)  # node i is the larger of 2i and 2i + 1
    bins, offsets, used = [0] * len(lengths), [0] * len(lengths), 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length, node = lengths[item], 1
        if length > capacity:
            raise ValueError(f"a piece of {length} does not fit in {capacity}")
        while node < size:
            node *= 2
            if free[node] < length:
                node += 1
        bins[item], offsets[item] = node - size, capacity - free[node]
        used = max(used, node - size + 1)
        free[node] -= length
        while node > 1:
            node //= 2
            left, right = free[2 * node], free[2 * node + 1]
            free[node] = left if left > right else right
    return bins, offsets, used


def pieces(
    docs: DataFrame, tokenizer: str, length: int, separator: int, with_ids: bool = False,
    text: str = "text", key: str = "doc_id",
) -> DataFrame:
    """Documents cut into pieces of at most ``length`` ids, the rest last."""
    definition = load_definition(docs.sparkSession, tokenizer)
    end, step = separator.to_bytes(4, "little"), 4 * length
    names = [c.split()[0] for c in PIECE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(definition.value).encode_all
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows, cut = [], []
                some = batch.slice(at, 256)
                texts = [text or "" for text in some.column(1).to_pylist()]
                for doc, ids in zip(some.column(0).to_pylist(), encode_all(texts)):
                    ids += end
                    for a in range(0, len(ids), step):
                        piece = ids[a : a + step]
                        rows.append((doc, a // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                        if with_ids:
                            cut.append(np.frombuffer(piece, dtype=np.int32))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                if with_ids:
                    columns.append(pa.array(cut, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names + ["ids"] * with_ids)

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, PIECE + ", ids array<int>" * with_ids)


def pack(cut: DataFrame, length: int, seed: int = 0, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces; each sequence has one task and group."""

    def packed(group: pa.Table, first: int) -> tuple[pa.Table, int]:
        bins, offsets, used = first_fit_decreasing(group.column("length").to_pylist(), length)
        ids = pa.array(np.asarray(bins, dtype=np.int64) + first)
        return group.append_column("sequence_id", ids).append_column("offset", pa.array(offsets, pa.int64())), used

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, held, count = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            while count >= group_pieces:
                table = pa.Table.from_batches(held)
                out, used = packed(table.slice(0, group_pieces), sequence)
                yield from out.to_batches()
                sequence += used
                held, count = table.slice(group_pieces).to_batches(), count - group_pieces
        if count:
            yield from packed(pa.Table.from_batches(held), sequence)[0].to_batches()

    deal = F.xxhash64(F.lit(seed), "doc_id", "start")
    schema = cut.schema.add("sequence_id", "long").add("offset", "long")
    dealt = cut.repartition(deal).withColumn("_deal", deal)
    return dealt.sortWithinPartitions("_deal", "doc_id", "start", "ids_crc32").drop("_deal").mapInArrow(run, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence: ``sequence_id, ids``, from pieces that hold their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, length: int = 1024, separator: int = 0,
    seed: int = 0, with_ids: bool = True,
) -> DataFrame:
    """Every piece of every document with its place, and its ids if wanted."""
    cut = pieces(docs, tokenizer or tokenizer_file(), length, separator, with_ids)
    return pack(cut, length, seed)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 ids."""
    return pack_documents(read_table(spark, tables_dir, "documents"), with_ids=False)
