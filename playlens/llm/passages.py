"""Passages that repeat across documents, by runs of equal shingles.

Every text is a row of word shingles.  However a passage's changed words lie, some
run of its shingles is equal in both texts.  Each text therefore gives as seeds the
lowest of every few neighbouring short runs, about one shingle in six: an equal run
of that length has a seed that is the same in both texts.

1. Documents with the same seed are grouped, and each meets the first document of
   its group, never all others: a passage found in a million documents gives a
   million rows.
2. For each pair of documents the shingles are compared where a seed lines them up.
3. The first document of a group may quote only a part of the passage.  Seeds that
   three or more places share and that lie in no passage by then are looked at
   again: around them, texts meet the first document that has the same lowest
   shingles in the outer thirds of a stretch of the least length, or that whole
   stretch.  Short quotes have neither.  A whole stretch is tried only where its own
   lowest seed is among these.

So whatever stretch of the least length two documents have in common word for
word, the later one has a passage there, also when phrases repeat within it.

Null and short texts have no passages.  A passage that repeats only within one
document is not reported.  Documents without an id are left out.  Rows that repeat
an id count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.storage import discard, save, save_result, write
from playlens.llm.textbatch import mix, shingles, text_bytes, words
from playlens.sources.tables import read_table

WIDTH = 5
#: Shortest passage in words, and the share of its shingles that must be equal.
WORDS = 50
SIMILARITY = 0.8

#: Shingles of a run that makes up a seed: shorter phrases bring together texts without passages.
SEED_RUN = 5
#: Hash functions under which changed stretches are looked for again.
FUNCTIONS = 4

#: Texts whose seeds are looked for at once.
TEXTS_AT_ONCE = 256

RESULT = "doc_id long, start_word long, n_words long, first_doc_id long, first_start_word long"
SEEDS = "seed long, doc_id long, at int"


def _slide(values: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """Joins every ``width`` neighbouring values into one, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = join(values[:-step], values[step:])
        done += step
    return values


def _placed(values: np.ndarray) -> np.ndarray:
    """Values made unique by their places; of equal ones the first is lowest."""
    return (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)


def lowest_places(placed: np.ndarray, span: int) -> np.ndarray:
    """Where the lowest of ``span`` neighbours stands, for all neighbours in order."""
    if len(placed) < span:
        return np.zeros(0, dtype=np.int64)
    return (_slide(placed, span, np.minimum) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``at, start, end`` of the Cartesian tree's nodes that span ``least`` places or more.

    What ends a node's span on either side spans more itself, so the tree can be
    built from these nodes alone.
    """
    placed = _placed(values)
    at = lowest_places(placed, least)
    at = at[np.concatenate(([True], at[1:] != at[:-1]))] if len(at) else at
    lows, places = placed[at].tolist(), at.tolist()
    start, end, open_nodes = [0] * len(at), [len(values) - 1] * len(at), []
    for i, low in enumerate(lows):
        while open_nodes and lows[open_nodes[-1]] > low:
            end[open_nodes.pop()] = places[i] - 1
        if open_nodes:
            start[i] = places[open_nodes[-1]] + 1
        open_nodes.append(i)
    return at, np.array(start, dtype=np.int64), np.array(end, dtype=np.int64)


def _hashed(values: np.ndarray, function: int) -> np.ndarray:
    return mix(values ^ mix(np.array([function + 1], dtype=np.uint64)))


def _halves(row: np.ndarray) -> np.ndarray:
    """New hashes from the upper half of each shingle's, which is what texts are compared by."""
    return mix(row >> np.uint64(32))


def _seed_batch(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Rows of ``SEEDS``: each value of a document once, where it comes first."""
    seeds, docs, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for doc, values, at in parts:
        values, first = np.unique(values, return_index=True)
        seeds.append(values.view(np.int64))
        docs.append(np.full(len(first), doc))
        places.append(at[first])
    columns = [pa.array(np.concatenate(c)) for c in (seeds, docs, places)]
    return pa.RecordBatch.from_arrays([*columns[:2], columns[2].cast(pa.int32())], names=["seed", "doc_id", "at"])


def equal_run(least: int, similarity: float, width: int) -> int:
    """Neighbouring shingles that are equal somewhere in every passage with replaced words.

    A replaced word changes ``width`` shingles, so a passage with ``n`` of them has
    ``n + 1`` runs at most, and the shortest passages with ``n`` have the shortest runs.
    """
    changed = 1 - similarity
    most = round(changed * 8 * least) // width + 1
    lengths = [max(least, math.ceil(round(n * width / changed, 6))) for n in range(most)] if changed > 0 else [least]
    return max(1, min(math.ceil(round(length * similarity, 6) / (n + 1)) for n, length in enumerate(lengths)))


def _runs(row: np.ndarray, length: int) -> np.ndarray:
    """A hash for each ``length`` neighbouring shingles."""
    return _slide(row, length, lambda a, b: mix(a * np.uint64(3) + b)) if len(row) >= length else row[:0]


def _seeds(n_words: int, width: int, run_length: int, seed_run: int):
    """Rows of ``SEEDS``: the lowest of the short runs in each run of ``run_length`` shingles."""

    words_of_run = run_length + width - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, len(batch), TEXTS_AT_ONCE)):
            found, counts = words(*text_bytes(some.column(1)))
            values = _runs(_halves(shingles(found, width)), seed_run)
            at = lowest_places(_placed(values), run_length - seed_run + 1)
            # The texts stand in one row here; runs that reach into the next text are left out.
            length = np.diff(counts)
            text = np.repeat(np.arange(len(some)), length)[: len(at)]
            whole = (length[text] >= n_words) & (np.arange(len(at)) + words_of_run <= counts[1:][text])
            at, text = at[whole], text[whole]
            new = np.concatenate(([True], at[1:] != at[:-1]))[: len(at)]
            at, text = at[new], text[new]
            columns = [pa.array(values[at].view(np.int64)), some.column(0).take(pa.array(text)), pa.array((at - counts[text]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["seed", "doc_id", "at"])

    return run


def _outer_lows(row: np.ndarray, least: int, function: int) -> np.ndarray:
    """The lowest shingles in the first and last third of each stretch of ``least``, as one value."""
    values, third = _hashed(row, function), least // 3
    lows = values[lowest_places(_placed(values), third)]
    n = len(row) - least + 1
    return mix(lows[:n] * np.uint64(3) + lows[least - third : least - third + n])


def _around(places: np.ndarray, least: int, n: int) -> np.ndarray:
    """Starts, of ``n`` in all, of the stretches of ``least`` that hold one of the places."""
    edge = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edge, np.clip(places - least + 1, 0, n), 1)
    np.add.at(edge, np.clip(places + 1, 0, n), -1)
    return np.flatnonzero(np.cumsum(edge[:-1]) > 0)


def _stretches(least: int, seed_run: int):
    """Stretches of ``least`` shingles around given seeds: whole ones, and others by their outer thirds."""
    span = least - seed_run + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, *columns in zip(*(batch.column(i) for i in range(3))):
                places, row = (c.values.to_numpy(zero_copy_only=False) for c in columns)
                row = mix(row.view(np.uint32).astype(np.uint64))
                windows, known = compact_windows(_runs(row, seed_run), span), set(places.tolist())
                at = [np.arange(max(a, p - span + 1), min(p, b - span + 1) + 1) for p, a, b in zip(*windows) if p in known]
                at = np.concatenate([np.zeros(0, dtype=np.int64), *at])
                parts.append((doc.as_py(), _runs(row, least)[at], at))
                at = _around(places.astype(np.int64), least, len(row) - least + 1)
                for function in range(FUNCTIONS):
                    lows = _outer_lows(row, least, function)[at]
                    new = np.concatenate(([True], lows[1:] != lows[:-1]))[: len(lows)]
                    parts.append((doc.as_py(), lows[new], at[new]))
            yield _seed_batch(parts)

    return run


def _shingle_rows(width: int):
    """Each text's shingles in order, as half of their hashes: enough to compare two texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = words(*text_bytes(batch.column(1)))
            rows = [(shingles(found[a:b], width) >> np.uint64(32)).astype(np.uint32).view(np.int32) for a, b in zip(counts[:-1], counts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], names=["id", "row"])

    return run


def shared_places(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The places of ``left`` whose shingle ``right`` has anywhere."""
    if not len(right):
        return np.zeros(0, dtype=np.int64)
    known = np.sort(right)
    return np.flatnonzero(known.take(np.searchsorted(known, left), mode="clip") == left)


def alike_stretches(
    left: np.ndarray, right: np.ndarray, shift: int, least: int, similarity: float
) -> list[tuple[int, int, int]]:
    """All stretches of ``left`` that ``right`` has about ``shift`` places before: start, end, start in ``right``.

    A few words more or less on one side move what follows, so a shingle may also
    stand a few places off.  Runs of equal shingles are joined over what differs
    between them if that is little beside them, or if neither is long enough alone,
    and only while the wanted share of the whole is equal.
    """
    slack = int(least * (1 - similarity))
    a, b = max(0, shift - slack), min(len(left), len(right) + shift + slack)
    if b <= a:
        return []
    moves = sorted(range(-slack, slack + 1), key=abs)
    move = np.full(b - a, slack + 1)
    for m in reversed(moves):
        # left[i] beside right[i - shift + m]
        c, d = max(a, shift - m), min(b, len(right) + shift - m)
        if c < d:
            move[c - a : d - a][left[c:d] == right[c - shift + m : d - shift + m]] = m
    equal = np.concatenate(([False], move <= slack, [False]))
    edges = np.flatnonzero(equal[1:] != equal[:-1]).tolist()
    joined: list[tuple[int, int, int]] = []
    for start, end in zip(edges[::2], edges[1::2]):
        n = end - start
        while joined:
            before, stop, m = joined[-1]
            gap, short = start - stop, max(stop - before, end - start) < least
            near = gap <= slack or gap * similarity <= min(m, n) * (1 - similarity)
            if not (short or near) or m + n < similarity * (end - before):
                break
            joined.pop()
            start, n = before, m + n
        joined.append((start, end, n))
    return [(a + s, a + e, a + s - shift + int(move[s])) for s, e, _ in joined if e - s >= least]


def _outermost(found: list[tuple[int, int, int]], slack: int) -> list[tuple[int, int, int]]:
    """Joins overlapping stretches at neighbouring shifts and drops those inside another."""
    out: list[tuple[int, int, int]] = []
    for start, end, other in sorted(found, key=lambda s: (s[0], -s[1])):
        if out and end <= out[-1][1]:
            continue
        if out and start < out[-1][1] and abs((start - other) - (out[-1][0] - out[-1][2])) <= slack:
            out[-1] = (out[-1][0], end, out[-1][2])
        else:
            out.append((start, end, other))
    return out


def _alike(left: np.ndarray, right: np.ndarray, shifts: np.ndarray, least: int, similarity: float) -> list[tuple[int, int, int]]:
    """The outermost stretches that are alike at any of the shifts.

    Texts that repeat themselves line up in many ways.  The shifts that most seeds
    have come first, and one that can only add what lies inside a stretch found
    before is left out.
    """
    shared, slack = shared_places(left, right), int(least * (1 - similarity))
    if len(shared) < least * similarity:
        return []
    first, last = int(shared[0]), int(shared[-1]) + 1
    values, seeds = np.unique(shifts, return_counts=True)
    found: list[tuple[int, tuple[int, int, int]]] = []
    for shift in values[np.argsort(-seeds, kind="stable")].tolist():
        a, b = max(first, shift - slack), min(last, len(right) + shift + slack)
        # Of equal stretches the one at the lowest shift counts.
        if b - a < least or any(s <= a and b <= e and ((s, e) != (a, b) or at < shift) for at, (s, e, _) in found):
            continue
        found += [(shift, stretch) for stretch in alike_stretches(left, right, shift, least, similarity)]
    return _outermost([stretch for _, stretch in sorted(found, key=lambda f: f[0])], least)


def _compare(width: int, least: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, first, shifts, left, right in zip(*(batch.column(i) for i in range(5))):
                x = left.values.to_numpy(zero_copy_only=False)
                y = right.values.to_numpy(zero_copy_only=False)
                for start, end, other in _alike(x, y, shifts.values.to_numpy(), least, similarity):
                    out.append((doc.as_py(), start, end - start + width - 1, first.as_py(), other))
            names = ["doc_id", "start_word", "n_words", "first_doc_id", "first_start_word"]
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return run


def _meetings(seeds: DataFrame) -> DataFrame:
    """Each seed of a document with the first document that has it, how the two line up, and how many places have it."""
    firsts = (
        seeds.groupBy("seed")
        .agg(F.min(F.struct("doc_id", "at")).alias("f"), F.count("at").alias("n"))
        .where("n > 1")
        .select("seed", "f", "n")
    )
    met = seeds.join(firsts, "seed").where(F.col("doc_id") != F.col("f.doc_id"))
    return met.select("seed", "doc_id", "at", F.col("f.doc_id").alias("first_id"), (F.col("at") - F.col("f.at")).alias("shift"), "n")


def _shifts(meetings: DataFrame) -> DataFrame:
    return meetings.groupBy("doc_id", "first_id").agg(F.collect_list("shift").alias("shifts"))


def _compared(pairs: DataFrame, full: DataFrame, width: int, least: int, similarity: float) -> DataFrame:
    left = full.select(F.col("id").alias("doc_id"), F.col("row").alias("left"))
    right = full.select(F.col("id").alias("first_id"), F.col("row").alias("right"))
    both = pairs.join(left, "doc_id").join(right, "first_id").select("doc_id", "first_id", "shifts", "left", "right")
    return both.mapInArrow(_compare(width, least, similarity), RESULT)


def _passages(rows: DataFrame, n_words: int, similarity: float, width: int) -> DataFrame:
    least = n_words - width + 1
    run_length = equal_run(least, similarity, width)
    seed_run = min(SEED_RUN, run_length)
    seeds = write(rows.mapInArrow(_seeds(n_words, width, run_length, seed_run), SEEDS))
    meetings = save(_meetings(rows.sparkSession.read.schema(SEEDS).parquet(seeds)))
    discard(seeds)
    wanted = meetings.select(F.explode(F.array("doc_id", "first_id")).alias("doc_id")).distinct()
    texts = rows.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    full = save(texts.mapInArrow(_shingle_rows(width), "id long, row array<int>"))
    found = save(_compared(_shifts(meetings), full, width, least, similarity))

    # Seeds outside every passage found: all texts that have them meet again by stretches.
    # Where only two places have a seed, those two have been compared already.
    passages = found.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "n_words")).alias("passages"))
    inside = F.expr("exists(passages, p -> at >= p.start_word AND at < p.start_word + p.n_words)")
    shared = meetings.where("n > 2")
    unsettled = shared.join(passages, "doc_id", "left").where(~F.coalesce(inside, F.lit(False))).select("seed").distinct()
    holders = F.array(
        F.struct(F.col("doc_id").alias("id"), "at"), F.struct(F.col("first_id").alias("id"), (F.col("at") - F.col("shift")).alias("at"))
    )
    held = shared.join(unsettled, "seed", "left_semi").select(F.inline(holders))
    places = held.groupBy("id").agg(F.collect_set("at").alias("places"))
    stretches = places.join(full, "id").select("id", "places", "row").mapInArrow(_stretches(least, seed_run), SEEDS)
    again = save_result(lambda: _shifts(_meetings(save(stretches))))
    return found.unionByName(_compared(again, full, width, least, similarity)).distinct()


def repeated_passages(
    docs: DataFrame, n_words: int = WORDS, similarity: float = SIMILARITY, width: int = WIDTH,
    text: str = "text", key: str = "doc_id",
) -> DataFrame:
    """A row for each passage a document shares with the first document that has it."""
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    return save_result(lambda: _passages(rows, n_words, similarity, width))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
