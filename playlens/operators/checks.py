"""Table checks: primary keys, multiset differences, and bounded broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table that joins broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 100_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """``broadcast(df)`` when it is within ``max_rows`` and ``max_bytes``, else ``df``.

    The check is one cheap job over a dimension table; beyond the bounds the
    join is left to a shuffle join (which adaptive execution may still turn
    into a broadcast at run time if the data turns out small).
    """
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
    head = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(size + 16 * len(df.columns)))
    n, n_bytes = head.first()
    return F.broadcast(df) if n <= max_rows and (n_bytes or 0) <= max_bytes else df


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that repeat, and every key value with a null part.

    Returns the key columns, ``occurrences`` (rows with that value) and
    ``is_null``.  An empty result means the key is unique and non-null.
    """
    key = list(key)
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.withColumn("is_null", any_null).where(
        (F.col("occurrences") > 1) | F.col("is_null")
    )


def require_primary_key(df: DataFrame, key: Sequence[str], name: str) -> None:
    """Raises ``ValueError`` if ``key`` is not a primary key of ``df``."""
    bad = primary_key_violations(df, key).limit(5).collect()
    if bad:
        raise ValueError(f"{name}: key {list(key)} is null or repeated, e.g. {bad}")


def multiset_diff(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that occur more often on one side, with how many extra copies.

    Rows are compared on ``columns`` with nulls equal.  Output: ``side``
    ('left_only' or 'right_only'), the columns, and ``copies``.  Both sides are
    tagged, unioned and counted in one aggregation, so the work is a single
    shuffle however large the tables are.
    """
    cols = list(columns)
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = tagged.groupBy(*cols).agg(F.sum("_l").alias("_lc"), F.sum("_r").alias("_rc"))
    diff = counts.where(F.col("_lc") != F.col("_rc"))
    return diff.select(
        F.when(F.col("_lc") > F.col("_rc"), F.lit("left_only")).otherwise(F.lit("right_only")).alias("side"),
        *cols,
        F.abs(F.col("_lc") - F.col("_rc")).cast("long").alias("copies"),
    )
