"""Taste clusters: every listener once, each at its nearest centre, better than chance."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from playlens.plans import clusters


def test_clusters_assign_nearest_centre(spark, sf_small):
    plays = spark.read.parquet(os.path.join(sf_small, "plays.parquet"))
    out = {r.userid: r.cluster for r in clusters.listener_taste_clusters_of(plays).collect()}
    timed_users = {r.userid for r in plays.where("timestamp IS NOT NULL").select("userid").distinct().collect()}
    assert set(out) == timed_users
    assert len(set(out.values())) <= clusters.CLUSTERS
    features, names = clusters.listener_features(plays)
    rows = features.collect()
    x = np.array([[r[c] for c in names] for r in rows])
    users = [r.userid for r in rows]
    labels = np.array([out[u] for u in users])
    centres = np.array([x[labels == c].mean(axis=0) for c in sorted(set(labels))])
    index = {c: i for i, c in enumerate(sorted(set(labels)))}
    cost = sum(((x[i] - centres[index[labels[i]]]) ** 2).sum() for i in range(len(users)))
    rng = random.Random(3)
    shuffled = labels.copy()
    rng.shuffle(shuffled)
    chance = sum(((x[i] - x[shuffled == shuffled[i]].mean(axis=0)) ** 2).sum() for i in range(len(users)))
    assert cost < chance
    model = KMeans(k=len(index), seed=clusters.SEED, featuresCol="features").fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(features)
    )
    fitted = np.array(model.clusterCenters())
    for i, u in enumerate(users):
        d = ((fitted - x[i]) ** 2).sum(axis=1)
        assert d[out[u]] <= d.min() + 1e-9


def test_every_artist_counts(spark):
    """Made-up plays: each listener has one artist of their own, one has none, one has no times."""
    rows = [(f"u{i}", "2025-03-01 02:00:00", f"artist{i}") for i in range(40)]
    rows += [("nobody", "2025-03-03 05:00:00", None), ("timeless", None, "artist1")]
    plays = spark.createDataFrame(rows, "userid string, t string, artistname string").selectExpr(
        "userid", "CAST(t AS timestamp) AS timestamp", "artistname"
    )
    features, names = clusters.listener_features(plays)
    found = {r.userid: r for r in features.collect()}
    groups = [c for c in names if c[0] == "a"]
    assert len(found) == 42
    assert all(sum(found[f"u{i}"][c] for c in groups) == 1 for i in range(40))
    assert len({next(c for c in groups if found[f"u{i}"][c]) for i in range(40)}) > 20
    assert (found["u3"].h02, found["u3"].weekend, found["nobody"].no_artist, found["nobody"].weekend) == (1, 1, 1, 0)
    assert sum(found["timeless"][c] for c in names) == 1
