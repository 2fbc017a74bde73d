"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.storage import discard, read, write


def _toward_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of each node to the least of them and the node.

    With ``larger_only`` the larger neighbours are linked, else the smaller
    ones and the node itself.  Least neighbours are found by an aggregation, so
    a node with very many neighbours is never gathered in one place.
    """
    if larger_only:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        linked = both.where("b > a").join(least, "a").select("b", F.least("a", "m").alias("m"))
    else:
        least = edges.groupBy("b").agg(F.min("a").alias("m"))
        linked = edges.join(least, "b").select(F.col("a").alias("b"), "m").unionAll(least.select("b", "m"))
    return linked.where("b > m").select(F.col("m").alias("a"), "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component``: for every node of ``edges(a, b)`` the least node it reaches.

    Alternates linking larger and smaller neighbours to the least one, which
    turns every component into a star in a logarithmic number of rounds.  Each
    round is stored and the one before it deleted.
    """
    spark = edges.sparkSession
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    path, state = write(edges), None
    while True:
        now = read(spark, path, edges)
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return now.select(F.col("b").alias("id"), F.col("a").alias("component")).unionAll(
                now.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
            )
        state = found
        following = write(_toward_least(_toward_least(now, True), False))
        discard(path)
        path = following
