"""Sets compared all with all, one tile of two blocks at a time.

Sets are dealt into blocks of bounded size, those of like sizes together, and
every two blocks that can hold an alike pair meet in one task.  Memory stays
bounded by the blocks and no pair is ever shuffled, only each set once for every
block it meets.  The work grows with the square of the number of sets, at a few
nanoseconds a pair.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors unpickle this module's functions by value, so they need not
# import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Most sets and most items of one block, as far as its sets are not larger themselves.
BLOCK_SETS, BLOCK_ITEMS = 4_096, 4_000_000
#: Items that are looked at together, and sets whose pairs are ranked together.
STRIP_ITEMS, STRIP_SETS = 2_048, 256
#: Multiplying two dense cells takes about so much less time than counting one pair.
DENSE_GAIN = 1_000
PAIRS = "a string, b string, shared long, jaccard double"

Sets = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _dealt(sets: DataFrame, similarity: float, block_sets: int, block_items: int) -> DataFrame:
    """``tile, side, key, items``: each set once for every tile it is in.

    Side 0 meets side 1; in the tile of one block with itself all rows have side 2.
    """
    scale = F.floor(F.log2(F.size("items"))).cast("int")
    sized = sets.withColumn("scale", scale)
    totals = sized.groupBy("scale").agg(F.count("key").alias("n"), F.sum(F.size("items")).alias("items")).collect()
    parts = {r["scale"]: max(-(-r["n"] // block_sets), -(-r["items"] // block_items)) for r in totals}
    blocks = [(scale, part) for scale in sorted(parts) for part in range(parts[scale])]
    # The largest of the smaller sets must have the wanted share of the smallest of the others.
    met = [(x, y) for x, y in combinations_with_replacement(blocks, 2) if 2 ** (x[0] + 1) > similarity * 2 ** y[0]]
    places = [(*x, tile, 2 if x == y else 0) for tile, (x, y) in enumerate(met)]
    places += [(*y, tile, 1) for tile, (x, y) in enumerate(met) if x != y]
    spark = sets.sparkSession
    tiles = F.broadcast(spark.createDataFrame(places, "scale int, part long, tile int, side int"))
    n_parts = F.broadcast(spark.createDataFrame(list(parts.items()), "scale int, parts long"))
    placed = sized.join(n_parts, "scale").withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
    return placed.join(tiles, ["scale", "part"]).select("tile", "side", "key", "items").repartition(2 * len(met) or 1, "tile")


def _side(table: pa.Table, side: int) -> tuple[list[str], Sets]:
    """Keys in order, and ``items, row, sizes, starts`` of the sets on one side."""
    there = np.isin(table["side"].to_numpy(), (side, 2))
    rows = table.select(["key", "items"]).filter(pa.array(there)).sort_by("key").combine_chunks()
    sizes = np.array([len(v) for c in rows["items"].chunks for v in c], dtype=np.int64)
    items = np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in rows["items"].chunks)])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    return rows["key"].to_pylist(), (items, np.repeat(np.arange(len(sizes)), sizes), sizes, starts)


def shared_counts(one: Sets, other: Sets) -> np.ndarray:
    """How many items each set of one side shares with each of the other.

    Widespread items are multiplied as dense columns, the others counted pair by pair.
    """
    counts = np.zeros((len(one[2]), len(other[2])), dtype=np.float32)
    _, code = np.unique(np.concatenate((one[0], other[0])), return_inverse=True)
    sides, codes = [], (code[: len(one[0])], code[len(one[0]) :])
    n_codes = int(code.max()) + 1 if len(code) else 0
    n = [np.bincount(c, minlength=n_codes) for c in codes]
    dense, both = n[0] * n[1] * DENSE_GAIN > counts.size, (n[0] > 0) & (n[1] > 0)
    for wanted in (dense, both & ~dense):
        place = np.cumsum(wanted) - 1
        for c, (_, row, _, _) in zip(codes, (one, other)):
            kept = wanted[c]
            order = np.argsort(place[c[kept]], kind="stable")
            sides.append((place[c[kept]][order], row[kept][order]))
    (a, a_row), (b, b_row) = sides[:2]
    for first in range(0, int(dense.sum()), STRIP_ITEMS):
        strips = []
        for c, row, sets in ((a, a_row, one), (b, b_row, other)):
            low, high = np.searchsorted(c, (first, first + STRIP_ITEMS))
            strip = np.zeros((len(sets[2]), STRIP_ITEMS), dtype=np.float32)
            strip[row[low:high], c[low:high] - first] = 1
            strips.append(strip)
        counts += strips[0] @ strips[1].T
    (a, a_row), (b, b_row) = sides[2:]
    low, high = np.searchsorted(b, a), np.searchsorted(b, a, side="right")
    ends = np.cumsum(high - low)
    cells, at = counts.reshape(-1), 0
    while at < len(a):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_ITEMS, side="right")))
        times = (high - low)[at:stop]
        partner = np.arange(times.sum()) + np.repeat(low[at:stop] - np.cumsum(times) + times, times)
        np.add.at(cells, np.repeat(a_row[at:stop], times) * counts.shape[1] + b_row[partner], np.float32(1))
        at = stop
    return counts


def _best(shared: np.ndarray, sizes: np.ndarray, others: np.ndarray, k: int, itself: bool) -> Iterator[np.ndarray]:
    """``row, column, shared`` of each row's ``k`` nearest columns; of equal ones the first."""
    for first in range(0, len(sizes), STRIP_SETS):
        common = shared[first : first + STRIP_SETS].astype(np.float64)
        if itself:
            common[np.arange(len(common)), np.arange(first, first + len(common))] = 0
        alike = common / (sizes[first : first + STRIP_SETS, None] + others - common)
        least = np.partition(alike, -k, axis=1)[:, -k, None] if alike.shape[1] > k else 0
        row, column = np.nonzero((alike >= least) & (common > 0))
        order = np.lexsort((column, -common[row, column], -alike[row, column], row))
        row, column = row[order], column[order]
        top = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield np.stack([row[top] + first, column[top], common[row[top], column[top]].astype(np.int64)])


def _pairs(keys: list[str], others: list[str], sizes: np.ndarray, other_sizes: np.ndarray, found: np.ndarray) -> pa.Table:
    row, column, shared = found.astype(np.int64)
    alike = shared / (sizes[row] + other_sizes[column] - shared)
    names = [pa.array(k, pa.string()).take(pa.array(i)) for k, i in ((keys, row), (others, column))]
    return pa.table([*names, pa.array(shared), pa.array(alike, pa.float64())], names=["a", "b", "shared", "jaccard"])


def _nearest(k: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        (keys, one), (others, other) = _side(table, 0), _side(table, 1)
        itself = table["side"][0].as_py() == 2
        shared = shared_counts(one, other)
        tables = [_pairs(keys, others, one[2], other[2], f) for f in _best(shared, one[2], other[2], k, itself)]
        if not itself:
            tables += [_pairs(others, keys, other[2], one[2], f) for f in _best(shared.T, other[2], one[2], k, False)]
        return pa.concat_tables(tables) if tables else _pairs([], [], one[2], other[2], np.zeros((3, 0)))

    return run


def _marks(sets: Sets, width: int) -> np.ndarray:
    marks = np.zeros((len(sets[2]), width), dtype=np.float32)
    marks[sets[1], sets[0] & (width - 1)] = 1
    return marks


def _alike(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Pairs of a tile that reach ``similarity``.

    Each item marks one of a few places.  Two sets differ in at least as many items
    as marked places, which rules out nearly all pairs before sets are compared.
    """

    def run(table: pa.Table) -> pa.Table:
        (keys, one), (others, other) = _side(table, 0), _side(table, 1)
        itself = table["side"][0].as_py() == 2
        largest = int(max(one[2].max(initial=1), other[2].max(initial=1)))
        width = max(256, 1 << (4 * largest - 1).bit_length())
        marks, other_marks = _marks(one, width), _marks(other, width)
        unmarked, other_unmarked = one[2] - marks.sum(axis=1), other[2] - other_marks.sum(axis=1)
        found = [np.zeros((3, 0), dtype=np.int64)]
        for first in range(0, len(keys), STRIP_SETS):
            rows = slice(first, first + STRIP_SETS)
            most = marks[rows] @ other_marks.T + (unmarked[rows, None] + other_unmarked) / 2
            union = one[2][rows, None] + other[2] - most
            row, column = np.nonzero(most >= similarity * union - 1e-3)
            row += first
            if itself:
                row, column = row[row < column], column[row < column]
            shared = [
                len(np.intersect1d(one[0][one[3][i] : one[3][i + 1]], other[0][other[3][j] : other[3][j + 1]], assume_unique=True))
                for i, j in zip(row.tolist(), column.tolist())
            ]
            found.append(np.stack([row, column, np.array(shared, dtype=np.int64)]))
        pairs = _pairs(keys, others, one[2], other[2], np.concatenate(found, axis=1))
        return pairs.filter(pa.array(pairs["jaccard"].to_numpy() >= similarity))

    return run


def nearest_in_tiles(sets: DataFrame, k: int, block_sets: int = BLOCK_SETS, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``a, b, shared, jaccard``: each set's ``k`` nearest of every block, the ``k`` nearest of all among them.

    ``sets`` has ``key`` and ``items``, an array of different 64-bit hashes.
    """
    return _dealt(sets, 0.0, block_sets, block_items).groupBy("tile").applyInArrow(_nearest(k), PAIRS)


def alike_in_tiles(
    sets: DataFrame, similarity: float, block_sets: int = BLOCK_SETS, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """``a, b, shared, jaccard``: every two sets with a Jaccard similarity of at least ``similarity``, once."""
    return _dealt(sets, similarity, block_sets, block_items).groupBy("tile").applyInArrow(_alike(similarity), PAIRS)
