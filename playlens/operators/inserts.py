"""All-or-nothing batch inserts that keep a primary key unique.

Batches are applied in ascending ``batch_id``.  A batch is refused whole if
a row has a null key (``null_key``), else if a key occurs twice in it
(``repeated_key``), else if a key is already in the table or in an earlier
accepted batch (``existing_key``).

The last rule chains batches together: whether batch 7 may take key k
depends on whether batch 3, which also holds k, was accepted.  Instead of a
sequential loop over batches, decisions are reached in rounds over the
(key, batch) incidence table, each round a few Spark aggregations:

* per key, the first batch that is not refused;
* a batch that is first for all of its keys is accepted;
* a batch with a key whose first batch is accepted (and is another batch)
  is refused.

The lowest undecided batch is always decided in a round, and in practice
whole waves of independent batches are, so the number of rounds follows the
longest chain of batches competing for keys.  Lineage is cut every round
with ``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.sources.tables import ensure_checkpoint_dir

UNDECIDED, ACCEPTED, REFUSED = 0, 1, 2


def batch_local_checks(rows: DataFrame, key: str, batch: str) -> DataFrame:
    """Per batch: row count and the reason a batch fails on its own rows."""
    per_key = rows.groupBy(batch, key).agg(F.count(F.lit(1)).alias("_c"))
    per_batch = per_key.groupBy(batch).agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.max(F.when(F.col(key).isNull(), 1).otherwise(0)).alias("_has_null"),
        F.max(F.when(F.col(key).isNotNull() & (F.col("_c") > 1), 1).otherwise(0)).alias("_has_repeat"),
    )
    return per_batch.withColumn(
        "reason",
        F.when(F.col("_has_null") == 1, F.lit("null_key"))
        .when(F.col("_has_repeat") == 1, F.lit("repeated_key")),
    ).drop("_has_null", "_has_repeat")


def decide_batches(
    existing: DataFrame, rows: DataFrame, key: str, batch: str, max_rounds: int = 10_000
) -> DataFrame:
    """One row per batch: ``batch_id, n_rows, accepted, reason``."""
    ensure_checkpoint_dir(rows.sparkSession)
    local = batch_local_checks(rows, key, batch)
    keys_in_table = existing.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    incidence = rows.where(F.col(key).isNotNull()).select(batch, F.col(key).alias("_k")).distinct()
    clash = incidence.join(keys_in_table, "_k", "left_semi").select(batch).distinct().withColumn("_clash", F.lit(1))
    status = (
        local.join(clash, batch, "left")
        .withColumn(
            "reason",
            F.coalesce(F.col("reason"), F.when(F.col("_clash") == 1, F.lit("existing_key"))),
        )
        .withColumn("_state", F.when(F.col("reason").isNull(), UNDECIDED).otherwise(REFUSED))
        .select(batch, "n_rows", "reason", "_state")
    )
    live = incidence.join(status.where(F.col("_state") == UNDECIDED).select(batch), batch, "left_semi")
    live = live.checkpoint()
    status = status.checkpoint()
    for _ in range(max_rounds):
        undecided = status.where(F.col("_state") == UNDECIDED).limit(1).count()
        if undecided == 0:
            break
        states = status.select(batch, "_state")
        inc = live.join(states, batch).where(F.col("_state") != REFUSED)
        first = inc.groupBy("_k").agg(
            F.min(F.struct(F.col(batch).alias("b"), F.col("_state").alias("s"))).alias("_first")
        )
        votes = inc.join(first, "_k").groupBy(batch).agg(
            F.min(F.when(F.col("_first.b") == F.col(batch), 1).otherwise(0)).alias("_first_everywhere"),
            F.max(
                F.when((F.col("_first.b") != F.col(batch)) & (F.col("_first.s") == ACCEPTED), 1).otherwise(0)
            ).alias("_blocked"),
        )
        status = (
            status.join(votes, batch, "left")
            .withColumn(
                "_state",
                F.when(F.col("_state") != UNDECIDED, F.col("_state"))
                .when(F.col("_blocked") == 1, REFUSED)
                .when(F.col("_first_everywhere") == 1, ACCEPTED)
                .otherwise(UNDECIDED),
            )
            .withColumn(
                "reason",
                F.when((F.col("_state") == REFUSED) & F.col("reason").isNull(), F.lit("existing_key")).otherwise(
                    F.col("reason")
                ),
            )
            .select(batch, "n_rows", "reason", "_state")
            .checkpoint()
        )
    else:
        raise RuntimeError("batch decisions did not settle")
    return status.select(
        batch, "n_rows", (F.col("_state") == ACCEPTED).alias("accepted"), "reason"
    )


def apply_batches(existing: DataFrame, rows: DataFrame, decisions: DataFrame, batch: str) -> DataFrame:
    """The table after appending every accepted batch's rows."""
    accepted = decisions.where(F.col("accepted")).select(batch)
    added = rows.join(accepted, batch, "left_semi").select(*existing.columns)
    return existing.unionByName(added)
