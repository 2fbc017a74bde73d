"""Hard negatives for contrastive training, from an inverted multi-index.

For an anchor and one of its positives (its nearest rows of the same label), a
hard negative has another label and a score that is high but stays a margin
below the positive's.  Scores are inner products, and the result is exact.

Vectors are cut in half, and each half has its own codebook.  A pair of
codewords is a cell of the index.  By how far a codeword's rows lie from it at
most, no half of a row can score above ``q . codeword + |q| * radius``; the sum
of both halves bounds a whole cell.  A search visits cells by falling bound (the
multi-sequence algorithm: a heap over the two sorted lists of half bounds) and
stops once no cell left can reach what it has found, so the best rows of a score
window are certain without scoring every row.

The index lies in tiles of bounded size that hold neighbouring cells; a cell
with very many rows, such as copies of one vector, takes several.  Anchors are
sent only to tiles that their bounds cannot rule out.  The sample that trains
the codebooks also gives each anchor scores to beat before it is sent.  On
vectors without any clusters no bound rules out much, and the work approaches
that of comparing each anchor with all rows.

Rows without an id, a label or a vector, or with a component that is null or not
finite, take no part.  Of rows with one id the first by label and vector counts.
Shorter vectors are filled up with zeros.  Components are rounded down after
scaling; scores are exact below 2**53.  Equal scores are ordered by id.  An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.sampling import bounded_sample
from playlens.llm.storage import save
from playlens.operators.rows import top_k_per_group

#: Rows that train the codebooks.
SAMPLE_ROWS = 20_000
CODEWORDS = 16
#: Components in a tile: 16 MB, and as much for the anchors that meet it.
TILE_VALUES = 1 << 21

HITS = "anchor long, about long, score long, id long"
FOUND = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a list column as rows, filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.zeros((len(column), width))
    out[np.arange(width) < column.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = column.flatten()
    return out


def codebook(rows: np.ndarray, size: int, seed: int, rounds: int = 10) -> np.ndarray:
    """At most ``size`` centres of ``rows`` by k-means."""
    rows = np.unique(rows, axis=0)
    centres = np.random.default_rng(seed).permutation(rows)[:size]
    for _ in range(rounds):
        nearest = _nearest(rows, centres)[0]
        for i in np.unique(nearest):
            centres[i] = rows[nearest == i].mean(axis=0)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre and its distance to it."""
    best = np.argmax(rows @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
    return best, np.linalg.norm(rows - centres[best], axis=1)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """``bound, i, j`` for all pairs of half bounds, the largest sum first."""
    one, two = np.argsort(-first), np.argsort(-second)
    heap = [(-first[one[0]] - second[two[0]], 0, 0)]
    while heap:
        bound, a, b = heappop(heap)
        yield -bound, int(one[a]), int(two[b])
        if b + 1 < len(two):
            heappush(heap, (-first[one[a]] - second[two[b + 1]], a, b + 1))
        if not b and a + 1 < len(one):
            heappush(heap, (-first[one[a + 1]] - second[two[0]], a + 1, 0))


class Window:
    """The best ``k`` rows whose score lies from ``low`` to ``high``."""

    def __init__(self, about: int, low: float, high: float, k: int) -> None:
        self.about, self.low, self.high, self.k = about, low, high, k
        self.scores, self.ids = np.zeros(0), np.zeros(0, dtype=np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes rows in; once it has ``k``, ``low`` rises to the last one's score."""
        fits = (scores >= self.low) & (scores <= self.high)
        if fits.any():
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[best], ids[best]
            if len(best) == self.k:
                self.low = self.scores[-1]


@dataclass
class Index:
    """What every task knows of the index; its size does not depend on the rows'."""

    books: list[np.ndarray]
    width: int
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]
    radii: list[np.ndarray]
    #: The first place of each cell, and one past the last, in the order of cells.
    places: np.ndarray
    tile_rows: int

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, [self.width // 2], axis=-1)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's cell, and its distance to the codeword in both halves."""
        (a, far_a), (b, far_b) = (_nearest(h, book) for h, book in zip(self.halves(vectors), self.books))
        return a * len(self.books[1]) + b, np.stack([far_a, far_b], axis=1)

    def half_bounds(self, anchor: np.ndarray) -> list[np.ndarray]:
        """The highest score that a half of any row can have, by codeword."""
        bounds = [
            book @ q + np.linalg.norm(q) * radius
            for q, book, radius in zip(self.halves(anchor), self.books, self.radii)
        ]
        return [b + 1e-9 * np.abs(b) + 1e-3 for b in bounds]  # more than rounding can lose

    def tiles(self, anchor: np.ndarray, score: float) -> np.ndarray:
        """The tiles with a cell that may hold a row of at least ``score``."""
        first, second = self.half_bounds(anchor)
        cells = np.flatnonzero((first[:, None] + second >= score).ravel() & (np.diff(self.places) > 0))
        starts, stops = self.places[cells] // self.tile_rows, (self.places[cells + 1] - 1) // self.tile_rows
        return np.unique(np.concatenate([np.zeros(0, np.int64), *map(np.arange, starts, stops + 1)]))


def prepared(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id, label, v`` of the rows that take part, one for each id."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    one = rows.groupBy(F.col(key).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label).cast("long").alias("label"), scaled.alias("v"))).alias("row")
    )
    return one.select("id", "row.label", "row.v")


def build_index(rows: DataFrame, sample_rows: int, codewords: int, tile_values: int, seed: int) -> Index | None:
    """Codebooks from a bounded sample; radii and the places of cells from all rows."""
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    if not n:
        return None
    width = max(width, 2)
    sample = bounded_sample(rows, "id", sample_rows, seed).toArrow()
    vectors = matrix(sample["v"], width)
    halves = np.split(vectors, [width // 2], axis=1)
    books = [codebook(half, codewords, seed + i) for i, half in enumerate(halves)]
    index = Index(
        books, width, (vectors, sample["id"].to_numpy(), sample["label"].to_numpy()),
        [np.zeros(len(book)) for book in books], np.zeros(1), 1,
    )
    found = (
        _with_cells(rows, index)
        .groupBy("cell")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.col("far")[0]).alias("a"), F.max(F.col("far")[1]).alias("b"))
        .toPandas()
    )
    counts = np.zeros(len(books[0]) * len(books[1]), dtype=np.int64)
    counts[found["cell"]] = found["n"]
    np.maximum.at(index.radii[0], found["cell"] // len(books[1]), found["a"])
    np.maximum.at(index.radii[1], found["cell"] % len(books[1]), found["b"])
    index.places = np.append(0, np.cumsum(counts))
    # Small tables are cut finer, so that every core has a tile to search.
    spread = n // (2 * rows.sparkSession.sparkContext.defaultParallelism) + 1
    index.tile_rows = max(1, min(tile_values // width, max(spread, 1024)))
    return index


def _with_cells(rows: DataFrame, index: Index) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, far = index.cells(matrix(batch["v"], index.width))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells.astype(np.int32)), pa.array(list(far), pa.list_(pa.float64()))],
                names=["id", "label", "v", "cell", "far"],
            )

    return rows.mapInArrow(run, "id long, label long, v array<double>, cell int, far array<double>")


def _windows(anchors: pa.RecordBatch | pa.Table, k: int) -> Iterator[tuple[int, int, list[Window]]]:
    for one, label, windows in zip(*(anchors[c].to_pylist() for c in ("id", "label", "windows"))):
        yield one, label, [Window(w["about"], w["low"], w["high"], k) for w in windows]


def _to_tiles(index: Index, k: int, same_label: bool):
    """Raises the windows' lower ends by the sample and finds the tiles to search."""
    vectors, ids, labels = index.sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles, raised = [], []
            for q, (one, label, windows) in zip(matrix(batch["v"], index.width), _windows(batch, k)):
                scores, may = vectors @ q, ((labels == label) == same_label) & (ids != one)
                for w in windows:
                    w.offer(scores[may], ids[may])
                tiles.append(index.tiles(q, min(w.low for w in windows)))
                raised.append([{"about": w.about, "low": w.low, "high": w.high} for w in windows])
            at = batch.schema.get_field_index("windows")
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:at],
                    pa.array(raised, batch.schema.field(at).type),
                    pa.array(tiles, pa.list_(pa.int64())),
                ],
                names=["id", "label", "v", "windows", "tiles"],
            )

    return run


def _search_tile(index: Index, k: int, same_label: bool):
    """The best rows of one tile in each window of the anchors sent to it."""

    def run(_key: tuple, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("cell")
        vectors, ids, labels = matrix(rows["v"], index.width), rows["id"].to_numpy(), rows["label"].to_numpy()
        cells, starts = np.unique(rows["cell"].to_numpy(), return_index=True)
        ranges = dict(zip(cells.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])))
        inner = len(index.books[1])
        firsts, seconds = np.unique(cells // inner), np.unique(cells % inner)
        hits = []
        for q, (one, label, windows) in zip(matrix(anchors["v"], index.width), _windows(anchors, k)):
            a, b = index.half_bounds(q)
            for bound, i, j in cells_by_bound(a[firsts], b[seconds]):
                enough = min(w.low for w in windows)
                if bound < enough:
                    break
                start, stop = ranges.get(int(firsts[i] * inner + seconds[j]), (0, 0))
                scores = vectors[start:stop] @ q
                may = np.flatnonzero(scores >= enough) + start
                may = may[((labels[may] == label) == same_label) & (ids[may] != one)]
                if len(may):
                    for w in windows:
                        w.offer(scores[may - start], ids[may])
            hits += [(one, w.about, s, i) for w in windows for s, i in zip(w.scores.tolist(), w.ids.tolist())]
        columns = zip(*hits) if hits else [()] * 4
        return pa.table([pa.array(map(int, c), pa.int64()) for c in columns], names=["anchor", "about", "score", "id"])

    return run


def search(anchors: DataFrame, rows: DataFrame, index: Index, k: int, same_label: bool) -> DataFrame:
    """``anchor, about, rank, score, id``: the best ``k`` rows in each window of each anchor.

    ``anchors`` has ``id, label, v`` and ``windows``, an array of structs
    ``about, low, high``.  Only rows whose label is the anchor's count, or with
    ``same_label`` false only the others.
    """
    schema = "id long, label long, v array<double>, windows array<struct<about: long, low: double, high: double>>"
    waves = anchors.count() // index.tile_rows + 1
    sent = anchors.select("id", "label", "v", "windows").mapInArrow(
        _to_tiles(index, k, same_label), schema + ", tiles array<long>"
    )
    sent = sent.select(
        F.explode("tiles").alias("tile"), F.pmod(F.xxhash64("id"), F.lit(waves)).alias("wave"), *anchors.columns
    )
    # A cell's rows are dealt evenly over the places that it has among all rows.
    start, n = (F.get(F.lit(x.tolist()), F.col("cell")) for x in (index.places[:-1], np.diff(index.places)))
    zero = F.lit(0).cast("long")
    tile = F.floor((start + F.pmod(F.xxhash64("id"), n)) / index.tile_rows)
    tiled = _with_cells(rows, index).select(
        tile.alias("tile"), F.explode(F.sequence(zero, zero + (waves - 1))).alias("wave"),
        "id", "label", "v", "cell",
    )
    hits = (
        sent.groupBy("tile", "wave")
        .cogroup(tiled.groupBy("tile", "wave"))
        .applyInArrow(_search_tile(index, k, same_label), HITS)
    )
    return top_k_per_group(hits, ["anchor", "about"], [F.desc("score"), F.asc("id")], k)


def mine_hard_negatives(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    anchor_step: int = 50,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
    sample_rows: int = SAMPLE_ROWS,
    codewords: int = CODEWORDS,
    tile_values: int = TILE_VALUES,
    seed: int = 0,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose id is divisible by ``anchor_step``.  A negative
    scores from ``low_percent`` to ``high_percent`` of the positive.
    """
    rows = save(prepared(vectors, key, vector, label, scale))
    index = build_index(rows, sample_rows, codewords, tile_values, seed)
    if index is None:
        return vectors.sparkSession.createDataFrame([], FOUND)
    anchors = rows.where(F.col("id") % anchor_step == 0)
    every = F.expr("array(named_struct('about', 0L, 'low', double('-infinity'), 'high', double('infinity')))")
    found = save(search(anchors.withColumn("windows", every), rows, index, positives, True))
    found = found.select("anchor", F.col("id").alias("positive"), F.col("score").alias("worth"))

    # Whole scores from low to high percent; below 0 there are none.
    low, high = F.ceil(F.col("worth") * low_percent / 100), F.floor(F.col("worth") * high_percent / 100)
    ends = found.select(
        "anchor", F.col("positive").alias("about"), low.cast("double").alias("low"), high.cast("double").alias("high")
    )
    windows = (
        ends.where("low <= high").groupBy("anchor").agg(F.collect_list(F.struct("about", "low", "high")).alias("windows"))
    )
    windowed = anchors.join(windows, F.col("id") == F.col("anchor")).drop("anchor")
    return (
        search(windowed, rows, index, negatives, False)
        .withColumnRenamed("about", "positive")
        .join(found, ["anchor", "positive"])
        .select(
            F.col("anchor").alias("anchor_id"),
            F.col("positive").alias("positive_id"),
            "rank",
            F.col("id").alias("negative_id"),
            F.col("worth").alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
    )
