"""Bounded, repeatable samples of rows for fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, rows: int, seed: int = 0) -> DataFrame:
    """About ``rows`` rows of ``df``: those whose key hashes lowest.

    The same rows are chosen whatever the partitioning.  Only the key column is
    read to find the highest hash that belongs to the sample.
    """
    place = F.xxhash64(F.lit(seed), F.col(key))
    last = df.select(place.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(place <= F.lit(last)) if last is not None else df.limit(0)
