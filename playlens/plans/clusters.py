"""Listener taste clusters: k-means over what and when each listener plays.

Each listener becomes a feature vector of shares of their plays:

* per UTC hour of day (24 values) and on weekends (1 value): *when*;
* per group of artists: *what*.  A hash puts every artist in one of
  ``ARTIST_GROUPS`` groups, so all artists count and the vector's width does
  not grow with the catalogue.  Plays without an artist have their own share.

Features are aggregated with partial aggregation per listener and
clustered with Spark ML's distributed k-means (k-means|| initialisation,
fixed seed).
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.time import utc_date, utc_hour
from playlens.plans.listening import ARTIST, TS, USER, read_plays

CLUSTERS = 5
ARTIST_GROUPS = 64
SEED = 42


def listener_features(plays: DataFrame, artist_groups: int = ARTIST_GROUPS) -> tuple[DataFrame, list[str]]:
    """Per listener: hour-of-day, weekend and artist-group play shares.

    Plays without a time count towards the artist shares only.
    """
    seconds = F.unix_seconds(TS)
    group = F.when(F.col(ARTIST).isNotNull(), F.pmod(F.xxhash64(ARTIST), F.lit(artist_groups)))
    tagged = plays.select(
        USER,
        utc_hour(seconds).alias("_hour"),
        F.dayofweek(utc_date(seconds)).isin(1, 7).alias("_weekend"),
        group.alias("_group"),
    )
    features = {f"h{h:02d}": F.col("_hour") == h for h in range(24)}
    features |= {"weekend": F.col("_weekend"), "no_artist": F.col("_group").isNull()}
    features |= {f"a{g:02d}": F.col("_group") == g for g in range(artist_groups)}
    shares = tagged.groupBy(USER).agg(
        *[(F.count_if(held) / F.count(F.lit(1))).alias(name) for name, held in features.items()]
    )
    return shares, list(features)


def listener_taste_clusters_of(plays: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """``userid, cluster`` for every listener."""
    features, names = listener_features(plays)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(features)
    n_users = vectors.count()
    model = KMeans(k=max(1, min(k, n_users)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(USER, F.col("cluster").cast("int").alias("cluster"))


def listener_taste_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listener_taste_clusters_of(read_plays(spark, tables_dir))
