"""Pairs of listeners whose song sets are alike, found without comparing everybody.

Each listener's songs are put in one order for all, the most widespread ones
last.  If two sets are alike enough, they already share a song among the first
few of each (a *prefix*, whose length follows from the threshold), so only
listeners with a common prefix song are paired.  A song that everyone plays
comes last and is in hardly any prefix.  Sizes and the places of a shared song
bound how much two sets can still have in common, which rules out most pairs
before their sets are compared.

Any order gives the same result; only songs common enough to matter are ranked
by their listeners, so that the ranking stays a small table.  The listeners of
a song that is common in prefixes too are dealt over several tasks.

Where neighbours may be a little less near than the nearest, signatures do most
of the search: whoever is clearly nearer than those found first has many equal
values in them, and is met without going through the songs.

Where tastes are so mixed that most listeners meet anyway, whole sets would be sent
to each of those meetings.  Then listeners are compared all with all in tiles
(``playlens.operators.set_tiles``), which sends a set only to every block of others.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.rows import top_k_per_group
from playlens.operators.set_tiles import alike_in_tiles, nearest_in_tiles
from playlens.plans.listening import ARTIST, TRACK, USER, read_plays
from playlens.plans.sketches import song_key
from playlens.sources.intermediate import materialize
from playlens.sources.tables import read_table

# Executors unpickle this module's functions by value, so they need not
# import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Songs ranked by their listeners; all others count as rare.
RANKED_SONGS = 100_000
#: Listeners of one song that one task pairs with the others.
LISTENERS_PER_TASK = 2_000
#: Equal signature values to expect of a neighbour worth finding, and to ask for.
#: By Poisson's law one in 14,000 such neighbours has fewer.
EXPECTED_EQUAL, LEAST_EQUAL = 20, 6
#: How many times over all sets may be sent to the listeners they might be like.
MOST_COPIES = 10
# Smaller than any difference between two shares of whole numbers of songs.
_EPSILON = 1e-9


def song_sets(plays: DataFrame) -> DataFrame:
    """``userid, size, songs``: each listener's distinct songs, widespread ones last.

    A song is ``(n, id)``: its listeners if it is ranked, else 0, and a 64-bit
    hash of its names.  Plays without a ``userid`` are left out.
    """
    songs = plays.where(F.col(USER).isNotNull()).select(USER, F.xxhash64(song_key(F.col(ARTIST), F.col(TRACK))).alias("id"))
    held = songs.distinct()
    ranked = held.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").orderBy(F.desc("n"), "id")
    placed = held.join(F.broadcast(ranked.limit(RANKED_SONGS)), "id", "left")
    song = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "id")
    return placed.groupBy(USER).agg(F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list(song)).alias("songs"))


def _least_shared(a: Column, b: Column, threshold: float) -> Column:
    """How many songs sets of two sizes must share to reach the threshold."""
    return F.ceil((a + b) * (threshold / (1 + threshold)) - _EPSILON)


def _by_song(sets: DataFrame, name: str, songs: Column, *more: str) -> tuple[DataFrame, dict[str, Column]]:
    """A row for each of ``songs`` with its place ``pos`` from 0, and the row's columns by name."""
    columns = [USER, "size", *more]
    rows = sets.select(*columns, F.posexplode(songs).alias("pos", "song"))
    rows = rows.select("song", *[F.col(c).alias(f"{name}_{c}") for c in (*columns, "pos")])
    return rows, {c: F.col(f"{name}_{c}") for c in (*columns, "pos")}


def _meet(one: DataFrame, key: Column, other: DataFrame, alike: Column, per_task: int) -> DataFrame:
    """Pairs of rows with one song that are ``alike``; a widespread song takes several tasks."""
    parts = F.ceil(F.greatest(F.col("song.n"), F.lit(1)) / per_task)
    one = one.withColumns({"id": F.col("song.id"), "part": F.pmod(F.xxhash64(key), parts)}).drop("song")
    every = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    other = other.select(F.col("song.id").alias("id"), every.alias("part"), *[c for c in other.columns if c != "song"])
    return one.join(other, ["id", "part"]).where(alike)


def _at_most(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """How many songs two sets can share, from the places of one that they do share."""
    return F.least(a["pos"], b["pos"]) + F.least(a["size"] - a["pos"], b["size"] - b["pos"])


def _few_meetings(sets: DataFrame, songs: Column) -> bool:
    """Whether comparing whole sets of all who meet at ``songs`` moves each set only a few times."""
    met = F.aggregate(songs, F.lit(0.0), lambda n, song: n + F.greatest(song["n"], F.lit(1)))
    moved, held = sets.agg(F.sum(met * F.col("size")), F.sum("size")).first()
    return held is None or moved <= MOST_COPIES * held


def _keyed(sets: DataFrame) -> DataFrame:
    return sets.select(F.col(USER).alias("key"), F.transform("songs", lambda song: song["id"]).alias("items"))


def _prefix(threshold: float) -> Column:
    length = F.col("size") - F.ceil(F.col("size") * threshold - _EPSILON) + 1
    return F.slice("songs", F.lit(1), length.cast("int"))


def candidate_pairs(sets: DataFrame, threshold: float, per_task: int = LISTENERS_PER_TASK) -> DataFrame:
    """``a, b``: every pair of listeners that can reach ``threshold``, and few others."""
    (one, a), (other, b) = (_by_song(sets, name, _prefix(threshold)) for name in "ab")
    alike = (
        (F.struct(a["size"], a[USER]) < F.struct(b["size"], b[USER]))
        & (a["size"] >= b["size"] * threshold - _EPSILON)
        & (_at_most(a, b) >= _least_shared(a["size"], b["size"], threshold))
    )
    return _meet(one, a[USER], other, alike, per_task).select(a[USER].alias("a"), b[USER].alias("b")).distinct()


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, shared, jaccard`` of pairs of listeners, from their whole sets."""
    ids = F.transform("songs", lambda song: song["id"])
    one, other = (sets.select(F.col(USER).alias(n), F.col("size").alias(f"{n}_size"), ids.alias(f"{n}_ids")) for n in "ab")
    shared = F.size(F.array_intersect("a_ids", "b_ids")).cast("long").alias("shared")
    found = pairs.join(one, "a").join(other, "b").select("a", "b", "a_size", "b_size", shared)
    return found.select(
        "a", "b", "shared", (F.col("shared") / (F.col("a_size") + F.col("b_size") - F.col("shared"))).alias("jaccard")
    )


def similar_listeners_threshold_of(plays: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every pair of listeners with a Jaccard similarity of at least ``threshold``."""
    sets = materialize(song_sets(plays))
    if _few_meetings(sets, _prefix(threshold)):
        pairs = _compared(candidate_pairs(sets, threshold), sets).where(F.col("jaccard") >= threshold)
    else:
        pairs = alike_in_tiles(_keyed(sets), threshold)
    return pairs.select(F.least("a", "b").alias("userid_a"), F.greatest("a", "b").alias("userid_b"), "shared", "jaccard")


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pairs, ["a"], [F.desc("jaccard"), F.desc("shared"), F.asc("b")], k)


def _neighbours(found: DataFrame) -> DataFrame:
    return found.select(F.col("a").alias(USER), "rank", F.col("b").alias("other_userid"), "shared", "jaccard")


def first_guesses(sets: DataFrame, k: int, per_task: int = LISTENERS_PER_TASK) -> DataFrame:
    """``a, b``: listeners who share one of the rarest songs that each has in common with anybody."""
    common = F.slice(F.filter("songs", lambda song: song["n"] > 1), 1, 2 * k)
    (one, a), (other, b) = (_by_song(sets, name, common) for name in "ab")
    return _meet(one, a[USER], other, a[USER] != b[USER], per_task).select(a[USER].alias("a"), b[USER].alias("b")).distinct()


def candidates_above(sets: DataFrame, per_task: int = LISTENERS_PER_TASK) -> DataFrame:
    """``a, b``: for each listener all others who can reach the listener's own ``floor``."""
    floor = F.col("floor")
    length = F.col("size") - F.greatest(F.ceil(F.col("size") * floor - _EPSILON), F.lit(1)) + 1
    one, a = _by_song(sets, "a", F.slice("songs", F.lit(1), length.cast("int")), "floor")
    other, b = _by_song(sets, "b", F.col("songs"))
    alike = (
        (a[USER] != b[USER])
        & (F.least(a["size"], b["size"]) >= F.greatest(a["size"], b["size"]) * a["floor"] - _EPSILON)
        & (_at_most(a, b) >= F.ceil((a["size"] + b["size"]) * a["floor"] / (1 + a["floor"]) - _EPSILON))
    )
    return _meet(one, a[USER], other, alike, per_task).select(a[USER].alias("a"), b[USER].alias("b")).distinct()


def similar_listeners_of(plays: DataFrame, k: int = 10) -> DataFrame:
    """Each listener's ``k`` most similar others, by Jaccard similarity of their songs.

    Listeners who share rare songs are compared first.  The similarity of the
    ``k``-th best of them is a floor for the listener: whoever is to come before
    has to reach it, which keeps most others out of the exact search that
    follows.  The closer a listener's neighbours, the higher the floor.  In a log
    where most listeners have songs in common, all are compared in tiles instead.
    """
    sets = materialize(song_sets(plays))
    if not _few_meetings(sets, F.col("songs")):
        return _neighbours(_nearest(nearest_in_tiles(_keyed(sets), k), k))
    guessed = _nearest(_compared(first_guesses(sets, k), sets), k).where(F.col("rank") == k)
    floors = guessed.select(F.col("a").alias(USER), F.col("jaccard").alias("floor"))
    sets = materialize(sets.join(floors, USER, "left").fillna(0.0, ["floor"]))
    return _neighbours(_nearest(_compared(candidates_above(sets), sets), k))


def _signatures(length: int):
    """For each set of 64-bit ids, the lowest value that each of ``length`` hash functions gives."""
    seeds = np.random.default_rng(length).integers(0, 1 << 63, length, dtype=np.uint64)

    def lowest(ids: np.ndarray) -> np.ndarray:
        x = ids[:, None] ^ seeds
        for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xD6E8FEB86659FD93)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return (x ^ (x >> np.uint64(32))).min(axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ids in batch.column(0):
                ids = ids.values.to_numpy(zero_copy_only=False).view(np.uint64)
                parts = [lowest(ids[at : at + 1024]) for at in range(0, len(ids), 1024)]
                rows.append(np.min(parts, axis=0).view(np.int64))
            values = pa.array(rows, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([values, *batch.columns[1:]], names=["signature", USER, "size", "floor"])

    return run


def clearly_nearer(sets: DataFrame, tolerance: float, per_task: int = LISTENERS_PER_TASK) -> DataFrame:
    """``a, b``: for each listener the others who exceed the listener's ``floor`` by ``tolerance``, and few more.

    Two signatures agree in a value with a chance equal to the similarity of the
    sets.  The higher the floor, the fewer values a listener has to look up.
    """
    length = round(EXPECTED_EQUAL / tolerance)
    ids = F.transform("songs", lambda song: song["id"]).alias("ids")
    signed = sets.select(ids, USER, "size", "floor").mapInArrow(
        _signatures(length), f"signature array<long>, {USER} string, size long, floor double"
    )
    values = signed.select(USER, "size", "floor", F.posexplode("signature").alias("pos", "value"))
    values = materialize(values.select(USER, "size", "floor", "pos", F.xxhash64("pos", "value").alias("id")))
    held = values.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    values = values.join(held, "id").withColumn("song", F.struct("n", "id"))
    one, other = (values.select("song", *[F.col(c).alias(f"{n}_{c}") for c in (USER, "size", "floor", "pos")]) for n in "ab")
    one = one.where(F.col("a_pos") < EXPECTED_EQUAL / (F.col("a_floor") + tolerance))
    alike = (F.col(f"a_{USER}") != F.col(f"b_{USER}")) & (
        F.least("a_size", "b_size") >= F.greatest("a_size", "b_size") * (F.col("a_floor") + tolerance) - _EPSILON
    )
    met = _meet(one, F.col(f"a_{USER}"), other.drop("b_floor", "b_pos"), alike, per_task)
    equal = met.groupBy(F.col(f"a_{USER}").alias("a"), F.col(f"b_{USER}").alias("b")).count()
    return equal.where(F.col("count") >= LEAST_EQUAL).select("a", "b")


def anybody_in_common(sets: DataFrame, wanting: DataFrame, k: int) -> DataFrame:
    """``a, b``: ``k`` or more others who share a song with each ``wanting`` listener; all, if there are fewer.

    The first ``k + 1`` listeners of each song are enough for that.
    """
    held = sets.select(USER, F.explode("songs").alias("song")).select(USER, F.col("song.id").alias("id"))
    some = top_k_per_group(held, ["id"], [F.asc(USER)], k + 1).select("id", F.col(USER).alias("b"))
    return held.join(wanting, USER).join(some, "id").where(F.col(USER) != F.col("b")).select(F.col(USER).alias("a"), "b").distinct()


def approx_similar_listeners_of(plays: DataFrame, k: int = 10, tolerance: float = 0.05) -> DataFrame:
    """``k`` near neighbours of each listener, none more than ``tolerance`` less similar than the true one of its rank.

    Listeners who share rare songs are compared first, which gives everybody a
    floor.  Then only those can matter who exceed it by the tolerance.  Where most
    listeners have songs in common that would be nearly everybody, and tiles give
    the exact similarities for less.
    """
    sets = materialize(song_sets(plays))
    if not _few_meetings(sets, F.col("songs")):
        return _neighbours(_nearest(nearest_in_tiles(_keyed(sets), k), k)).select(
            USER, "rank", "other_userid", F.col("jaccard").alias("est_jaccard")
        )
    guessed = materialize(_nearest(_compared(first_guesses(sets, k), sets), k))
    floors = guessed.where(F.col("rank") == k).select(F.col("a").alias(USER), F.col("jaccard").alias("floor"))
    nearer = clearly_nearer(sets.join(floors, USER, "left").fillna(0.0, ["floor"]), tolerance)
    wanting = sets.select(USER).join(floors, USER, "left_anti")
    more = nearer.unionByName(anybody_in_common(sets, wanting, k)).distinct().join(guessed, ["a", "b"], "left_anti")
    found = _nearest(guessed.drop("rank").unionByName(_compared(more, sets).where("shared > 0")), k)
    return found.select(F.col("a").alias(USER), "rank", F.col("b").alias("other_userid"), F.col("jaccard").alias("est_jaccard"))


def all_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listening log together with the imported histories."""
    return read_plays(spark, tables_dir).unionByName(read_table(spark, tables_dir, "imported_plays"))


def similar_listeners_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners who share at least half of their songs, such as one person's accounts."""
    return similar_listeners_threshold_of(all_plays(spark, tables_dir))


def similar_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's ten nearest neighbours in taste."""
    return similar_listeners_of(read_plays(spark, tables_dir))


def approx_similar_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten near neighbours in taste of each listener, for logs too large for the exact search."""
    return approx_similar_listeners_of(read_plays(spark, tables_dir))
