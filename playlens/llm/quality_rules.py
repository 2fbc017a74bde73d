"""Quality rules as a ledger: every rule is evaluated once, policies come later.

One pass over the texts stores, for each document, the measurements and a
64-bit mask of the rules it fails.  A policy is a named, versioned set of rules;
applying one is a bitwise test on the mask, so thresholds can be combined anew
and the effect of dropping a rule counted without reading any text again.

Everything is built-in Spark SQL functions; no Python runs on executors.

Words are runs of characters other than space and tab to carriage return.  A
null text counts as empty: it has no words and fails ``few_words``.  Repeated
rows each get their own row; extra columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.sources.tables import read_table

#: Rules by bit: a document fails a rule when its condition is true.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 30 * n_words",
    "mostly_capitals": "100 * n_capitals > 30 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "long_words": "word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named version of the set of rules that reject a document."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return mask_of(self.rules)


BASE_POLICY = Policy("base", ("few_words", "repeated_windows"))
STANDARD_POLICY = Policy("standard-1", tuple(RULES))


def mask_of(rules: Sequence[str]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def _removed(text: str, pattern: str) -> Column:
    """How many characters of ``text`` lie in matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def measure(docs: DataFrame, text: str = "text", key: str = "doc_id", with_row: bool = False) -> DataFrame:
    """The measurements of every document: ``doc_id``, then one long column for each.

    With ``with_row`` the whole input row follows as the struct ``_row``.
    """
    row = [F.struct(*[F.col(c) for c in docs.columns]).alias("_row")] if with_row else []
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"), *row)
    rows = rows.withColumns(
        {
            "_words": F.array_remove(F.split("_text", r"[ \t-\r]+"), ""),
            "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
            "n_symbols": _removed("_text", r"[#*$%&|<>]+"),
            "n_capitals": _removed("_text", r"\p{Lu}+"),
        }
    ).drop("_text")
    rows = rows.withColumns(
        {
            "n_words": F.size("_words"),
            "word_chars": F.length(F.array_join("_words", "")),
            "n_lines": F.size("_lines"),
            "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
            # The hash of the three words from each position.
            "_windows": F.when(
                F.size("_words") >= 3,
                F.transform(
                    F.sequence(F.lit(0), F.size("_words") - 3),
                    lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        }
    ).drop("_lines", "_words")
    # Equal windows stand side by side once sorted; most texts have none.
    rows = rows.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("_windows")
    repeated = F.filter(
        "_sorted",
        lambda e, k: F.coalesce(e["h"] == F.get("_sorted", k - 1)["h"], F.lit(False))
        | F.coalesce(e["h"] == F.get("_sorted", k + 1)["h"], F.lit(False)),
    )
    covered = F.flatten(F.transform(repeated, lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2)))
    rows = rows.withColumn(
        "n_repeat_words",
        F.when(F.col("_sorted").isNull(), 0).otherwise(F.size(F.array_distinct(covered))),
    )
    names = (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
    )
    return rows.select("doc_id", *[F.col(n).cast("long").alias(n) for n in names], *["_row"] * with_row)


def ledger(docs: DataFrame, text: str = "text", key: str = "doc_id", with_row: bool = False) -> DataFrame:
    """The measurements with ``failed``: bit i is set if the i-th rule fails."""
    bits = F.lit(0).cast("long")
    for i, condition in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(condition), F.lit(1 << i)).otherwise(0)
    entries = measure(docs, text, key, with_row).withColumn("failed", bits)
    # A filter on the result would be pushed below the measurements and repeat
    # them many times over; it is not pushed below a generator.
    return entries.select(F.inline(F.array(F.struct(*entries.columns))))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def keep_passing(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass a policy, with all their columns."""
    return ledger(docs, with_row=True).where(passes(policy)).select("_row.*")


def ablation(entries: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """What each rule of a policy does: ``rule, n_failed, n_only``.

    ``n_only`` counts the documents that would be kept if just this rule were
    dropped.  The ledger is first summed by mask, of which there are few.
    """
    masks = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("m")).count()
    spark = entries.sparkSession
    rules = spark.createDataFrame([(r, mask_of([r])) for r in policy.rules], "rule string, bit long")
    hits = masks.join(F.broadcast(rules), F.col("m").bitwiseAND(F.col("bit")) != 0, "right")
    return hits.groupBy("rule").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("m") == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_only"),
    )


def quality_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements and the standard policy's verdict."""
    return ledger(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"),
        passes(STANDARD_POLICY).alias("kept"),
        "failed", "n_lines", "n_capitals",
    )
