"""Mixing sources to target weights by capped water-filling.

Every source has a weight and a size in words.  The sources share the wanted
total by weight; no source may be read more than ``max_epochs`` times, so one
whose share is larger is clamped there and its excess goes to the others by
weight, until no share exceeds its clamp.

A source's share of, say, 2.4 epochs takes every document twice and 0.4 of the
words once more: documents in the order of a seeded hash, up to the one that
completes the share, which gives only the words still missing.  The same seed
and rows give the same mix, whatever the partitioning.

Null is a source like any other; documents without words take nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.llm.storage import save
from playlens.llm.textbatch import text_bytes, words
from playlens.sources.tables import read_table

#: Hash ranges by which a source's documents are summed before any is ordered.
RANGES = 1 << 16
WORD = r"[^ \t-\r]+"


def with_sizes(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds ``_size``, the number of words of ``text``; null has none."""
    kept = [c for c in docs.columns if keep_text or c != text]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField("_size", T.LongType())])
    at, drop = docs.columns.index(text), not keep_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, counts = words(*text_bytes(batch.column(at)), hashed=False)
            columns = [c for i, c in enumerate(batch.columns) if not (drop and i == at)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.diff(counts), pa.int64())], names=[*kept, "_size"]
            )

    return docs.mapInArrow(run, schema)


def water_fill(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Adds ``target`` to rows of ``source, weight, source_size``.

    Each round clamps every source above its limit at once and shares the rest
    again.  Only sums over all sources reach the driver.
    """
    limit = F.col("source_size") * float(max_epochs)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        clamped = F.col("weight") * F.lit(level) >= limit
        free, used = sources.agg(
            F.sum(F.when(~clamped, F.col("weight"))), F.sum(F.when(clamped, limit))
        ).first()
        if not free:
            break
        risen = (total - (used or 0.0)) / free
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """One row per source: weights 1, 2, ... ``cycle``, repeating, in code point order, null last."""
    sources = sizes.groupBy("source").agg(F.sum("_size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def _place(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def mixture(sized: DataFrame, plan: DataFrame, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """Adds ``source_size, target, _taken`` to rows with ``source`` and ``_size``.

    ``plan`` is :func:`water_fill`'s result.  ``sized`` is read twice: once
    summed by hash range, once joined with the few sums that matter.
    """
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumns({"_whole": F.floor(share + 1e-9), "source_size": F.col("source_size").cast("long")})
    plan = plan.withColumn(
        "_rest", F.greatest(F.lit(0), F.round(F.col("target") - F.col("_whole") * F.col("source_size"))).cast("long")
    )
    bits = 64 - (RANGES - 1).bit_length()
    by_range = F.shiftrightunsigned(_place(key, seed), bits)
    keyed = sized.withColumns({"_range": by_range, "_hash": _place(key, seed)})

    # The hash range in which each source's share is completed.
    sums = keyed.groupBy("source", "_range").agg(F.sum("_size").alias("_sum"))
    up_to = F.sum("_sum").over(
        Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    )
    cuts = (
        sums.withColumn("_up_to", up_to)
        .join(F.broadcast(plan.select(F.col("source").alias("_s"), "_rest")), F.col("source").eqNullSafe(F.col("_s")))
        .where("_up_to > _rest")
        .groupBy("source")
        .agg(F.min(F.struct("_range", (F.col("_up_to") - F.col("_sum")).alias("_before"))).alias("_cut"))
        .select(F.col("source").alias("_cs"), F.col("_cut._range").alias("_cut"), F.col("_cut._before").alias("_before"))
    )
    plan = save(
        plan.join(cuts, F.col("source").eqNullSafe(F.col("_cs")), "left")
        .drop("_cs", "weight")
        .withColumnRenamed("source", "_source")
    )
    rows = keyed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))

    # Only documents of that range are put in order.
    inside = F.coalesce(F.col("_range") == F.col("_cut"), F.lit(False))
    edge = rows.where(inside)
    before = F.sum("_size").over(
        Window.partitionBy("source").orderBy("_hash", "_size").rowsBetween(Window.unboundedPreceding, -1)
    )
    missing = F.col("_rest") - F.col("_before") - F.coalesce(before, F.lit(0))
    edge = edge.withColumn("_more", F.greatest(F.lit(0), F.least(F.col("_size"), missing)))
    others = rows.where(~inside).withColumn(
        "_more", F.when(F.col("_cut").isNull() | (F.col("_range") < F.col("_cut")), F.col("_size")).otherwise(0)
    )
    others = others.withColumn("_more", F.when(F.col("_rest") > 0, F.col("_more")).otherwise(0))
    taken = (F.col("_whole") * F.col("_size") + F.col("_more")).cast("long")
    names = [c for c in sized.columns if c != "_more"]
    return others.unionByName(edge).select(*names, "source_size", "target", taken.alias("_taken"))


def mix_documents(docs: DataFrame, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs`` repeated as often as the mix takes them.

    The document that completes a source's share gives its first words only,
    joined by spaces.  Documents without words are left out.
    """
    sizes = save(with_sizes(docs.select("doc_id", "source", "text"), keep_text=False))
    plan = water_fill(save(cyclic_weights(sizes)), max_epochs)
    clash = {c for c in docs.columns if c.lower() in ("source_size", "target")}
    renamed = docs.withColumnsRenamed({c: f"_own_{c}" for c in clash})
    mixed = mixture(with_sizes(renamed), plan, seed).where("_taken > 0")
    times = F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))
    mixed = mixed.withColumn("_nth", F.explode(times))
    words_left = F.col("_taken") - (F.col("_nth") - 1) * F.col("_size")
    text = F.when(words_left >= F.col("_size"), F.col("text")).otherwise(
        F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), F.lit(1), words_left.cast("int")), " ")
    )
    return mixed.withColumn("text", text).select(
        *[F.col(f"_own_{c}" if c in clash else c).alias(c) for c in docs.columns]
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the documents by source takes from each."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    sizes = save(with_sizes(docs, keep_text=False))
    plan = water_fill(save(cyclic_weights(sizes)))
    return mixture(sizes, plan).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", F.col("_taken").alias("taken")
    )
