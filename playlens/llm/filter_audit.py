"""How the filters of a cleaning step interact, for every order they can run in.

A filter that runs late removes little if earlier ones already took its
documents, so what each filter is worth depends on the order.  The audit counts
every order without running any: documents are first summed by the set of
filters they fail.  In the lexicographic list of all orders, those that begin
with the same filters stand side by side, and their first place follows from
the Lehmer code of that beginning.  A set of failures is therefore removed at a
given step in a few intervals of that list.  Its count is added where an
interval starts and taken off where it ends, and one running sum over the
orders gives the documents removed at each step of each.

The filters look at words (runs of characters other than space and tab to
carriage return), capitals and symbols; the last one rejects a text that a row
with a smaller id has too.  A null text counts as empty, a null source as the
empty string and a null id as smaller than all others; of rows with one id and
one text, all but one count as copies.  Labels that are missing or null count
as 0.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.storage import save
from playlens.sources.tables import read_table

#: Filters by letter: a document is removed when its condition is true.
TEXT_FILTERS: dict[str, str] = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "has_symbol",
}
#: The filter for texts that an earlier document has.
REPEATED = "E"

COUNTS = ["n", "good", "toxic"]


def text_failures(docs: DataFrame, text: str = "text", key: str = "doc_id", part: str = "source") -> DataFrame:
    """``doc_id, part, print, failed``: bit i is set if the i-th text filter removes the document.

    ``print`` is the SHA-256 of the text, so texts themselves are never shuffled.
    """
    rows = docs.select(
        F.col(key).alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
    )
    measured = rows.select(
        "doc_id",
        "part",
        F.unhex(F.sha2("_text", 256)).alias("print"),
        F.array_remove(F.split("_text", r"[ \t-\r]+"), "").alias("_words"),
        F.length("_text").alias("n_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", "[A-Z]+", ""))).alias("n_capitals"),
        F.col("_text").rlike(r"[#$%&*|]").alias("has_symbol"),
    ).withColumns({"n_words": F.size("_words"), "n_distinct": F.size(F.array_distinct("_words"))})
    failed = F.lit(0)
    for i, condition in enumerate(TEXT_FILTERS.values()):
        failed = failed + F.when(F.expr(condition), 1 << i).otherwise(0)
    return measured.select("doc_id", "part", "print", failed.alias("failed"))


def failure_counts(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents by the set of all filters they fail.

    All copies of a text fail the same text filters.  They are summed by text
    and part before they meet, and only the first of them escapes the filter for
    repeated texts, so no copy has to be told about the others.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    marked = failures.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    texts = save(
        marked.groupBy("print", "part", "failed").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("good").alias("good"),
            F.sum("toxic").alias("toxic"),
            F.min(F.struct("doc_id", "good", "toxic")).alias("first"),
        )
    )
    repeated = F.col("failed") + F.lit(1 << len(TEXT_FILTERS))
    first = texts.groupBy("print").agg(F.min(F.struct("first", "part", "failed")).alias("f"))
    first = first.select("f.part", "f.failed", F.lit(1).alias("n"), "f.first.good", "f.first.toxic")
    moved = [
        texts.select("part", repeated.alias("failed"), *COUNTS),
        first.select("part", "failed", *COUNTS),
        first.select("part", repeated.alias("failed"), *[(-F.col(c)).alias(c) for c in COUNTS]),
    ]
    every = moved[0].unionByName(moved[1]).unionByName(moved[2])
    return every.groupBy("part", "failed").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])


def removal_intervals(failed: int, n_filters: int) -> Iterator[tuple[int, int, int]]:
    """Where the failures ``failed`` are removed: ``step, first rank, rank after the last``.

    Ranks number the orders of ``n_filters`` filters lexicographically from 0.
    The intervals of one set of failures cover each rank once.
    """

    def below(step: int, start: int, left: tuple[int, ...]) -> Iterator[tuple[int, int, int]]:
        width = factorial(len(left) - 1) if left else 0
        for place, one in enumerate(left):
            at = start + place * width
            if failed >> one & 1:
                yield step, at, at + width
            else:
                yield from below(step + 1, at, left[:place] + left[place + 1 :])

    return below(0, 0, tuple(range(n_filters)))


def _every_order(letters: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    k = len(letters)
    orders = np.array(list(permutations(range(k))))
    names = np.array(["".join(letters[i] for i in order) for order in orders])
    intervals = [(m, *ends) for m in range(1 << k) for ends in removal_intervals(m, k)]
    mask, step, start, stop = np.array(intervals).T
    has = np.arange(1 << k)[:, None] >> np.arange(k) & 1

    def run(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << k, len(COUNTS)), dtype=np.int64)
        counts[part["failed"]] = part[COUNTS]
        ends = np.zeros((k, len(orders) + 1, len(COUNTS)), dtype=np.int64)
        np.add.at(ends, (step, start), counts[mask])
        np.subtract.at(ends, (step, stop), counts[mask])
        removed, good, toxic = ends.cumsum(axis=1)[:, :-1].transpose(2, 1, 0)
        fails = counts[:, 0] @ has
        worth = np.bincount(orders.ravel(), removed.ravel(), k).astype(np.int64)
        return pd.DataFrame(
            {
                "part": part["part"].iloc[0],
                "filter_order": np.repeat(names, k),
                "step": np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders)),
                "kept": (counts[:, 0].sum() - removed.cumsum(axis=1)).ravel(),
                "removed": removed.ravel(),
                "redundant": (fails[orders] - removed).ravel(),
                "unique_fails": counts[1 << orders, 0].ravel(),
                "good_lost": good.ravel(),
                "toxic_lost": toxic.ravel(),
                "shapley": worth[orders].ravel(),
            }
        )

    return run


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """For each part, order of the filters and step: what stays and what goes.

    ``counts`` has ``part, failed, n, good, toxic``, at most one row for each
    set of failures, so a part is a small group however many documents it has.
    """
    return counts.groupBy("part").applyInPandas(
        _every_order(letters),
        "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long",
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents by source, in all 120 orders of the five filters."""
    counts = failure_counts(
        text_failures(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "labels")
    )
    return audit_orders(counts, "".join(TEXT_FILTERS) + REPEATED)
