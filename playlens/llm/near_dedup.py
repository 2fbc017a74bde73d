"""Near-duplicate documents from bottom-k sketches with one hash function.

A document's set holds the hashes of its word shingles; its sketch is the k
lowest of them.  Sketches answer three questions in turn:

1. **Who could be alike?**  Inverted lists of retained values bring together
   documents that share one.  Two similar documents share at least ``t`` of
   their k values, so it is enough to list each document under its first
   ``k - t + 1``, and values that very many documents hold are put last.  A
   phrase found everywhere so brings together only texts that it dominates.
2. **How alike?**  The k lowest values of both sketches are a sketch of the
   union; the share of them found in both estimates the similarity.
3. **Really?**  What passes is compared on the full sets.

Documents with equal sets are one node from the start.  Each list has a head
that everybody in it meets first; documents linked to it are in one component
already and need not meet.  What is left of a long list meets by the rarest of
its full sets' shingles.  A thousand near copies so cost about a thousand
comparisons, not half a million.

Sketches decide with a chance of about one in a million per pair to miss a pair
right at the threshold.  Texts without words (or null) have an empty set and are
linked with nothing; ids must not be null to be linked.  Rows that repeat an id
count as one document whose set is that of its first text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.components import connected_components
from playlens.llm.storage import save, save_result
from playlens.llm.textbatch import shingles, text_bytes, words
from playlens.sources.tables import read_table

SKETCH = 32
#: A value held by more sketches than this is common; texts are listed under common ones last.
LONG_LIST = 50
#: Chance to miss a pair at the threshold.
MISSED = 1e-6


def least_shared(k: int, threshold: float, missed: float = MISSED) -> int:
    """Retained values that similar documents share, but for a chance of ``missed``."""
    chance = 0.0
    for shared in range(k + 1):
        chance += math.comb(k, shared) * threshold**shared * (1 - threshold) ** (k - shared)
        if chance > missed:
            return max(1, shared)
    return k


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    hashes, counts = words(*text_bytes(batch.column(1)))
    for a, b in zip(counts[:-1].tolist(), counts[1:].tolist()):
        yield np.unique(shingles(hashes[a:b], width).view(np.int64))


def _sketches(width: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch, width))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(np.bitwise_xor.reduce(s * 3 + (s >> 7))) if len(s) else 0 for s in sets], pa.int64()),
                    pa.array([int(s.sum()) for s in sets], pa.int64()),
                    pa.array([s[:k] for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n", "mark", "total", "sketch"],
            )

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array(list(_sets(batch, width)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["id", "set"])

    return run


def _estimate(left: str, right: str, k: int) -> Column:
    """The share of the union's k lowest values that both sketches hold."""
    union = F.slice(F.sort_array(F.array_union(left, right)), 1, k)
    return F.size(F.array_intersect(F.array_intersect(left, right), union)) / F.size(union)


def _lists(nodes: DataFrame, k: int, threshold: float, long_list: int) -> DataFrame:
    """``value, id, head`` for every value that two or more nodes are listed under.

    A list's head is the member whose sketch holds the most common values: of
    many copies with changes here and there, the one without changes.
    """
    held = nodes.select("id", F.explode("sketch").alias("value"))
    common = save(held.groupBy("value").count().where(F.col("count") > long_list))
    last = held.join(common, "value").groupBy("id").agg(
        F.sum("count").alias("fame"),
        F.transform(F.sort_array(F.collect_list(F.struct("count", "value"))), lambda v: v["value"]).alias("last"),
    )
    ordered = F.when(F.col("last").isNull(), F.col("sketch")).otherwise(
        F.concat(F.array_except("sketch", "last"), "last")
    )
    shared = F.least(F.lit(least_shared(k, threshold)), F.ceil(F.size("sketch") * threshold - 1e-9).cast("int"))
    listed = nodes.join(last, "id", "left").select(
        "id", F.coalesce("fame", F.lit(0)).alias("fame"),
        F.explode(F.slice(ordered, F.lit(1), F.size("sketch") - shared + 1)).alias("value"),
    )
    heads = (
        listed.groupBy("value")
        .agg(F.count(F.lit(1)).alias("members"), F.max(F.struct("fame", -F.col("id"), "id")).alias("head"))
        .where("members > 1")
        .select("value", F.col("head.id").alias("head"))
    )
    return listed.drop("fame").join(heads, "value")


def _sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id, set``: the full shingle sets of the documents with the given ids."""
    found = docs.join(ids.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    return save(found.mapInArrow(_full_sets(width), "id long, set array<long>").dropDuplicates(["id"]))


def _confirmed(docs: DataFrame, pairs: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs ``a, b`` that are similar on their full sets."""
    return _similar(pairs, _sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), width), threshold)


def _similar(pairs: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose sets in ``full`` are similar."""
    left = full.select(F.col("id").alias("a"), F.col("set").alias("set_a"))
    right = full.select(F.col("id").alias("b"), F.col("set").alias("set_b"))
    both, total = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    similar = 100 * both >= round(100 * threshold) * (total - both)
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b")


def _to_centres(sets: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` from members of long lists to the most typical member of each.

    That is the one whose full set holds the most common shingles.  Sketches
    tell it only roughly, and a head with changes of its own misses copies that
    the typical one reaches.
    """
    held = sets.select("id", F.explode("set").alias("shingle"))
    typical = held.join(held.groupBy("shingle").count(), "shingle").groupBy("id").agg(F.avg("count").alias("fame"))
    centres = (
        members.join(typical, "id")
        .groupBy("value")
        .agg(F.max(F.struct("fame", -F.col("id"), "id", "group")).alias("centre"))
        .select("value", F.col("centre.id").alias("b"), F.col("centre.group").alias("group_b"))
    )
    pairs = members.join(centres, "value").where("group != group_b").select(F.col("id").alias("a"), "b").distinct()
    return _similar(pairs, sets, threshold)


def _by_rare_shingles(sets: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` from different groups that can be similar, by their rarest shingles.

    With every set in order of rarity, two sets whose first common shingle comes
    after i others in one and j others in the other share at most what follows.
    Copies with many changes of their own so never meet.
    """
    held = sets.select("id", F.size("set").alias("n"), F.explode("set").alias("value"))
    held = held.join(held.groupBy("value").count(), "value")
    place = F.row_number().over(Window.partitionBy("id").orderBy("count", "value")) - 1
    first = held.withColumn("left", F.col("n") - place).where(
        (F.col("left") >= threshold * F.col("n") - 1e-9) & (F.col("count") > 1)
    )
    first = save(first.join(groups, "id").select("value", "id", "n", "left", "group"))
    other = first.select("value", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "left", "group")])
    needed = threshold / (1 + threshold) * (F.col("n") + F.col("n_b")) - 1e-9
    return (
        first.join(
            other,
            (first["value"] == other["value"])
            & (F.col("id") < F.col("id_b"))
            & (F.col("group") != F.col("group_b"))
            & (F.least("left", "left_b") >= needed),
        )
        .select(F.col("id").alias("a"), F.col("id_b").alias("b"))
        .distinct()
    )


def similar_pairs(
    docs: DataFrame, sketches: DataFrame, width: int, threshold: float, k: int = SKETCH, long_list: int = LONG_LIST
) -> DataFrame:
    """Links ``a, b`` that join all similar documents with different sets.

    First every node meets the heads of its lists.  Links within the groups this
    makes add nothing, so only pairs from different groups are looked at next:
    all of a short list; in a long one those with its most typical member, then
    those with rare shingles in common.
    """
    nodes = sketches.groupBy("n", "mark", "total").agg(F.min(F.struct("doc_id", "sketch")).alias("s"))
    nodes = save(nodes.select(F.col("s.doc_id").alias("id"), "n", F.col("s.sketch").alias("sketch")))
    lists = save(_lists(nodes, k, threshold, long_list))
    near = least_shared(k, threshold) / k - 1e-9  # an estimate below it has a chance of MISSED at most

    stars = lists.select("id", "head").where("id != head").distinct().join(nodes, "id")
    heads = nodes.select(F.col("id").alias("head"), F.col("n").alias("n_h"), F.col("sketch").alias("sketch_h"))
    similar_size = F.least("n", "n_h") >= threshold * F.greatest("n", "n_h")
    stars = stars.join(heads, "head").where(similar_size & (_estimate("sketch", "sketch_h", k) >= near))
    stars = stars.select(F.col("id").alias("a"), F.col("head").alias("b"))
    first = save_result(lambda: _confirmed(docs, save(stars), width, threshold))

    groups = connected_components(first).withColumnRenamed("component", "group")
    members = lists.join(groups, "id", "left").select("value", "id", F.coalesce("group", "id").alias("group"))
    mixed = members.groupBy("value").agg(
        F.count(F.lit(1)).alias("members"), (F.min("group") < F.max("group")).alias("mixed")
    )
    members = save(members.join(mixed.where("mixed"), "value").drop("mixed"))
    short = members.where(F.col("members") <= long_list).drop("members")
    # A pair meets in the first list that both are in, not once in each.
    short = short.join(short.groupBy("id").agg(F.collect_list("value").alias("listed")), "id").join(nodes, "id")
    other = short.select(*[F.col(c).alias(f"{c}_b") for c in ("value", "id", "n", "sketch", "group", "listed")])
    pairs = short.join(
        other,
        (F.col("value") == F.col("value_b"))
        & (F.col("id") < F.col("id_b"))
        & (F.col("group") != F.col("group_b"))
        & (F.least("n", "n_b") >= threshold * F.greatest("n", "n_b"))
        & (F.size(F.array_intersect("sketch", "sketch_b")) >= F.least(F.size("sketch"), F.size("sketch_b")) * near)
        & (F.col("value") == F.array_min(F.array_intersect("listed", "listed_b"))),
    )
    pairs = pairs.where(_estimate("sketch", "sketch_b", k) >= near).select(F.col("id").alias("a"), F.col("id_b").alias("b"))

    long = members.where(F.col("members") > long_list).drop("members")
    sets = _sets_of(docs, long, width)
    first = save(first.unionAll(_to_centres(sets, long, threshold)))
    groups = connected_components(first).withColumnRenamed("component", "group")
    many = save(sets.select("id").join(groups, "id", "left").select("id", F.coalesce("group", "id").alias("group")))
    pairs = save(pairs.unionAll(_by_rare_shingles(sets, many, threshold)).distinct())
    return first.unionAll(_confirmed(docs, pairs, width, threshold))


def near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, k: int = SKETCH, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the least id reachable over links, and the document
    with that id is the one to keep.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = save(
        rows.mapInArrow(_sketches(width, k), "doc_id long, n long, mark long, total long, sketch array<long>")
    )
    filled = sketches.where("n > 0 AND doc_id IS NOT NULL")
    links = save_result(lambda: similar_pairs(rows, filled, width, threshold, k))

    # Equal sets are linked to the least id that has them, then components join sets.
    same = filled.groupBy("n", "mark", "total").agg(F.min("doc_id").alias("node"))
    groups = connected_components(links).withColumnRenamed("id", "node")
    labelled = same.join(groups, "node", "left").select(
        "n", "mark", "total", F.coalesce("component", "node").alias("component_id")
    )
    keys = ["n", "mark", "total"]
    component = F.when(F.col("n") > 0, F.col("component_id"))
    return sketches.join(labelled, keys, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce(component, F.col("doc_id")).alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stand for their group, with all their columns."""
    gone = near_duplicates(docs, width, threshold, key=key).where("NOT kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(save(gone.distinct()), F.col(key).cast("long") == F.col("_gone"), "left_anti")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=3, threshold=0.85)
