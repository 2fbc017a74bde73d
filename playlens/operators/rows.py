"""Small row-level operators shared by several queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows that one task groups at a time.
ROWS_PER_TASK = 1_000_000


def dealt_by(df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt out by ``keys`` into parts of about ``rows_per_task`` rows.

    Grouping by ``keys`` then needs no further shuffle.  Where nearly every row is a
    group of its own, a task holds as many groups as it has rows; here that number
    stays the same however large the table is.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-df.count() // rows_per_task)), *keys)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so each map task sends at most ``k`` rows per group
    and a hot group costs no more than a cold one.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def less_nulls_first(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """``left < right`` comparing tuples field by field, nulls first."""
    result = F.lit(False)
    equal_so_far = F.lit(True)
    for a, b in zip(left, right):
        lt = (a.isNull() & b.isNotNull()) | (a.isNotNull() & b.isNotNull() & (a < b))
        result = result | (equal_so_far & lt)
        equal_so_far = equal_so_far & a.eqNullSafe(b)
    return result
