"""Listeners with similar song sets on small made-up logs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from playlens.operators import set_tiles
from playlens.plans import similarity

SCHEMA = "userid string, artistname string, trackname string"


def _log(spark, sets):
    rows = [(user, *song) for user, songs in sets.items() for song in songs for _ in range(1 + len(song[1] or "") % 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_equals_comparing_every_pair(spark, threshold):
    rng = random.Random(3)
    # Made-up accounts: skewed tastes, near copies of other accounts, songs with a missing name.
    songs = [(f"a{i % 7}", f"t{i}") for i in range(40)] + [(None, "t0"), ("t0", None), (None, None)]
    sets = {f"u{i}": {songs[min(42, int(rng.expovariate(0.1)))] for _ in range(rng.choice([1, 2, 5, 20, 60]))} for i in range(70)}
    sets |= {f"copy{i}": (sets[f"u{i}"] | {songs[i]}) - {songs[i + 1]} or {songs[0]} for i in range(20)}
    expected = {}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared / len(sets[a] | sets[b]) >= threshold:
            expected[a, b] = (shared, shared / len(sets[a] | sets[b]))
    got = similarity.similar_listeners_threshold_of(_log(spark, sets), threshold).collect()
    assert {(r.userid_a, r.userid_b): (r.shared, r.jaccard) for r in got} == expected
    assert len(got) == len(expected)


def test_a_song_that_everyone_plays_pairs_nobody(spark):
    hits = {("hit", str(i)) for i in range(3)}
    sets = {f"u{i}": hits | {(f"own {i}", str(k)) for k in range(5)} for i in range(300)}
    sets |= {"v": sets["u7"] | {("one", "more")}}
    pairs = similarity.candidate_pairs(similarity.song_sets(_log(spark, sets)), 0.5, per_task=50)
    assert [tuple(sorted(r)) for r in pairs.collect()] == [("u7", "v")]


def test_nearest_neighbours_rule_out_other_tastes(spark):
    rng = random.Random(8)
    # Made-up scenes: listeners mostly play songs of their own scene, and everyone plays the hits.
    sets = {
        f"s{scene}u{i}": {(f"scene{scene}", str(n)) for n in rng.sample(range(30), 22)} | {("hit", str(n)) for n in range(6)}
        for scene in range(6)
        for i in range(15)
    }
    expected = {}
    for a in sets:
        near = sorted((-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), -len(sets[a] & sets[b]), b) for b in sets if b != a)
        expected[a] = [(b, -shared) for _, shared, b in near[:5]]
    log = _log(spark, sets)
    got = {}
    for r in sorted(similarity.similar_listeners_of(log, 5).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.userid, []).append((r.other_userid, r.shared))
    assert got == expected
    floored = similarity.song_sets(log).selectExpr("*", "0.4D AS floor")
    pairs = similarity.candidates_above(floored).collect()
    assert len(pairs) == 6 * 15 * 14 and all(a[:2] == b[:2] for a, b in pairs)


def test_approximate_neighbours_keep_within_the_tolerance(spark):
    rng = random.Random(5)
    # Made-up accounts: everyone plays hits, some are near copies, some share songs with few others or nobody.
    sets = {f"u{i}": {("hit", str(n)) for n in rng.sample(range(60), 12)} | {(f"own {i}", str(n)) for n in range(i % 40)} for i in range(120)}
    sets |= {f"copy{i}": {*sorted(sets[f"u{i}"])[: 6 + i], ("new", str(i))} for i in range(30)}
    sets |= {f"pair{i}": {("pair", str(i // 2)), ("alone", str(i))} for i in range(6)} | {"alone": {("alone", "x")}}
    got = {}
    for r in sorted(similarity.approx_similar_listeners_of(_log(spark, sets), 5).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.userid, []).append((r["rank"], r.other_userid, r.est_jaccard))
    for a, songs in sets.items():
        exact = {b: len(songs & other) / len(songs | other) for b, other in sets.items() if b != a and songs & other}
        best = sorted(exact.values(), reverse=True)[:5]
        found = got.get(a, [])
        assert [rank for rank, *_ in found] == list(range(1, len(best) + 1)) and len({b for _, b, _ in found}) == len(best)
        for (_, b, estimate), wanted in zip(found, best):
            assert abs(estimate - exact[b]) < 0.05 and exact[b] >= wanted - 0.05


def test_signatures_find_those_clearly_nearer(spark):
    # Made-up listeners: 40 with half of their songs in common, among 300 who share a hit.
    sets = {f"u{i}": {("hit", "1")} | {(f"own {i}", str(n)) for n in range(30)} for i in range(300)}
    sets |= {f"fan{i}": {("band", str(n)) for n in range(40)} | {(f"fan {i}", str(n)) for n in range(20)} for i in range(40)}
    floored = similarity.song_sets(_log(spark, sets)).selectExpr("*", "0.3D AS floor")
    pairs = {tuple(r) for r in similarity.clearly_nearer(floored, 0.05, per_task=50).collect()}
    assert pairs == {(a, b) for a in sets for b in sets if a != b and a[:3] == b[:3] == "fan"}


def _no_whole_sets_per_pair(*_):
    raise AssertionError("whole sets are sent to every pair")


def test_mixed_tastes_are_compared_in_tiles(spark, monkeypatch):
    rng = random.Random(11)
    # Made-up accounts with one taste, so that nearly everybody has songs in common with everybody.
    sets = {f"u{i}": {("hit", str(min(199, int(rng.expovariate(0.03))))) for _ in range(rng.choice([3, 30, 90]))} for i in range(90)}
    sets |= {f"copy{i}": sets[f"u{i}"] | {("new", str(i))} for i in range(10)}
    likeness = {a: {b: (len(sets[a] & sets[b]) / len(sets[a] | sets[b]), len(sets[a] & sets[b])) for b in sets if b != a} for a in sets}
    monkeypatch.setattr(similarity, "_compared", _no_whole_sets_per_pair)
    log = _log(spark, sets)

    pairs = {(r.userid_a, r.userid_b): (r.jaccard, r.shared) for r in similarity.similar_listeners_threshold_of(log).collect()}
    assert pairs == {(a, b): v for a in sets for b, v in likeness[a].items() if a < b and v[0] >= 0.5}
    nearest = {(r.userid, r["rank"]): r.other_userid for r in similarity.similar_listeners_of(log, 4).collect()}
    about = {(r.userid, r["rank"]): r.other_userid for r in similarity.approx_similar_listeners_of(log, 4).collect()}
    best = {a: sorted((-j, -n, b) for b, (j, n) in likeness[a].items() if n)[:4] for a in sets}
    assert nearest == about == {(a, rank): b for a in sets for rank, (*_, b) in enumerate(best[a], 1)}


def test_tiles_do_not_depend_on_the_size_of_blocks(spark):
    rng = random.Random(12)
    rows = [(f"k{i}", rng.sample(range(-60, 60), rng.choice([1, 4, 9, 50]))) for i in range(80)]
    sets = spark.createDataFrame(rows, "key string, items array<long>")

    def found(**size):
        alike = {(*sorted((r.a, r.b)), r.shared) for r in set_tiles.alike_in_tiles(sets, 0.3, **size).collect()}
        near = similarity._nearest(set_tiles.nearest_in_tiles(sets, 3, **size), 3)
        return alike, {(r.a, r["rank"], r.b, r.shared) for r in near.collect()}

    assert found() == found(block_sets=7) == found(block_items=100)
