"""Repeated lines, filter audits and hard negatives against brute force on small made-up rows."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.llm import filter_audit, hard_negatives, line_dedup

SCHEMA = "doc_id long, text string, source string, N_Lines int, id string"
MENU = "Home | About us | Contact | Terms and conditions"
NOTE = "é" * 39 + "!"

# Made-up documents: nulls, empty texts, blank lines, a repeated row, lines just long enough and in other case.
TEXTS = (
    [(i, f"{MENU}\n text {i} \n{' ' * (i % 3)}{MENU.upper() if i % 2 else MENU}\r", "a") for i in range(7)]
    + [(i, f"{NOTE}\n{NOTE[1:]}\nonly here {i}", None) for i in range(10, 16)]
    + [(20, None, "b"), (21, "", "b"), (22, "\n\n", ""), (None, MENU, "b"), (23, "word " * 60, "a"), (24, "word " * 60, "b")]
    + [(25, " ".join(f"W{i}" for i in range(30000)), "b"), (26, f"{NOTE}\n" * 3, "a"), (26, f"{NOTE}\n" * 3, "a")]
    + [(27, " ".join(f"w{i}" for i in range(70)), "a"), (28, " ".join(f"w{i}" for i in range(70)), "a")]
)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, s, 7, "x") for i, t, s in TEXTS], SCHEMA).repartition(5)


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


# The small filter is so full that nearly every line is a suspect.
@pytest.mark.parametrize("bits", [1 << 24, 64])
def test_repeated_lines(docs, bits):
    holders = defaultdict(list)
    for i, text, _ in TEXTS:
        for key in {_key(x) for x in (text or "").split("\n")}:
            holders[key].append(i)
    keeper = {k: max(i for i in h if i is not None) for k, h in holders.items() if len(k) >= 40 and len(h) >= 5}
    assert len(keeper) == 2
    expected = []
    for i, text, _ in TEXTS:
        lines = (text or "").split("\n")
        left = [x for x in lines if keeper.get(_key(x), i) == i]
        expected.append((i, None if text is None else "\n".join(left), len(lines), len(lines) - len(left), "x"))
    got = line_dedup.drop_repeated_lines(docs, filter_bits=bits)
    assert sorted(got.columns) == ["doc_id", "id", "n_dropped", "n_lines", "source", "text"]
    rows = got.select("doc_id", "text", "n_lines", "n_dropped", "id").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_filter_audit(spark, docs):
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 28)] + [(5, 1, None), (99, 1, 1), (None, 1, 1)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good = {i for i, q, _ in labels if q and i is not None}
    toxic = {i for i, _, t in labels if t and i is not None}
    rows, seen = [], set()
    for i, text, part in sorted(TEXTS, key=lambda r: -1 if r[0] is None else r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        rows.append((part or "", {k for k, v in fails.items() if v}, i in good, i in toxic))
    counts = filter_audit.failure_counts(filter_audit.text_failures(docs), marks)
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_orders(counts, "ABCDE").collect()}
    parts = {r[0] for r in rows}
    assert len(got) == 600 * len(parts)
    for part in parts:
        mine, worth = [r for r in rows if r[0] == part], defaultdict(int)
        for order in permutations("ABCDE"):
            left = mine
            for step, one in enumerate(order, 1):
                gone = [r for r in left if one in r[1]]
                left = [r for r in left if one not in r[1]]
                worth[one] += len(gone)
                r = got[part, "".join(order), step]
                assert (r.kept, r.removed) == (len(left), len(gone))
                assert r.redundant == sum(one in m[1] for m in mine) - len(gone)
                assert r.unique_fails == sum(m[1] == {one} for m in mine)
                assert (r.good_lost, r.toxic_lost) == (sum(m[2] for m in gone), sum(m[3] for m in gone))
        assert all(r.shapley == worth[r.filter_order[r.step - 1]] for k, r in got.items() if k[0] == part)


def test_removal_intervals_cover_every_order_once():
    for mask in range(1, 16):
        covered = [r for _, start, stop in filter_audit.removal_intervals(mask, 4) for r in range(start, stop)]
        assert sorted(covered) == list(range(24))


def _vectors(clusters):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(clusters, 9)) * 4
    rows = [(i, (centres[i % clusters] + rng.normal(size=9) * 0.3).tolist(), i % 3) for i in range(600)]
    # Made-up oddities: copies of one vector, an anchor among them, and rows that take no part.
    rows += [(i, rows[50][1], i % 3) for i in range(600, 1200)]
    rows += [(1200, None, 1), (1201, [1.0, None], 1), (1202, [float("nan")] * 9, 1), (1250, [float("inf")], 1)]
    return rows + [(1203, rows[0][1], None), (None, rows[0][1], 1), (1300, [], 1), (1204, [3.0, 2.0], 2), rows[7]]


# Small tiles cut the index and the anchors in many pieces.
@pytest.mark.parametrize("clusters, tile_values", [(5, 900), (600, 1 << 21)])
def test_hard_negatives(spark, clusters, tile_values):
    rows = _vectors(clusters)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("x"))
    used = {
        i: (np.floor(256 * np.pad(np.float32(v).astype(float), (0, 9 - len(v)))), y)
        for i, v, y in rows
        if i is not None and v is not None and y is not None and all(x is not None and np.isfinite(x) for x in v)
    }
    ids, labels = np.array(list(used)), np.array([y for _, y in used.values()])
    x = np.array([v for v, _ in used.values()])
    expected = set()
    for a in np.flatnonzero(ids % 50 == 0):
        s = (x @ x[a]).astype(int)
        order = [i for i in np.lexsort((ids, -s)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * s[p] <= 100 * s[i] <= 95 * s[p]][:3]
            expected |= {(ids[a], ids[p], k, ids[i], s[p], s[i]) for k, i in enumerate(fits, 1)}
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, tile_values=tile_values).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_cells_come_by_falling_bound():
    first, second = np.array([3.0, 9.0, 1.0]), np.array([2.0, 8.0])
    cells = list(hard_negatives.cells_by_bound(first, second))
    assert [c[0] for c in cells] == sorted((a + b for a in first for b in second), reverse=True)
    assert len({c[1:] for c in cells}) == 6


def test_bounds_hold_and_rule_out_cells(spark):
    rows = spark.createDataFrame(_vectors(5), "vec_id long, embedding array<float>, label int")
    rows = hard_negatives.prepared(rows, "vec_id", "embedding", "label", 256).cache()
    index = hard_negatives.build_index(rows, 400, 8, 900, 0)
    vectors, _, _ = index.sample
    cells, _ = index.cells(vectors)
    for q in vectors[::40]:
        first, second = index.half_bounds(q)
        assert (vectors @ q <= (first[:, None] + second).ravel()[cells]).all()
    assert len(index.tiles(vectors[0], float((vectors @ vectors[0]).max()))) < -(-rows.count() // index.tile_rows)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert line_dedup.drop_repeated_lines(none, filter_bits=1 << 10).count() == 0
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = filter_audit.failure_counts(filter_audit.text_failures(none), marks)
    assert filter_audit.audit_orders(counts, "ABCDE").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(vectors).count() == 0
