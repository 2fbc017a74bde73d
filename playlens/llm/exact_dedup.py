"""Exact de-duplication by composable polynomial fingerprints.

A text is read as the digits of a number in base B, taken modulo two primes.
The fingerprint of a long text is put together from those of its chunks: for
``ab`` it is ``f(a) * B ** len(b) + f(b)``, so chunks can be hashed apart from
each other, in any order, by any task.

Fingerprints decide only which texts to compare.  Within a group of equal
fingerprints every text is compared with the one that would stay, chunk by
chunk, while the sorted rows stream past; texts that differ form groups of
their own.  Only texts whose fingerprint repeats are shuffled, and a group of
many copies is dealt over many tasks, each with a copy of the text that stays.

Texts are equal when identical after lower-casing A-Z.  Null counts as empty,
and empty texts are equal.  Of equal texts the row with the largest id stays
(null ids come last); of repeated rows with one id, exactly one stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.storage import save
from playlens.llm.textbatch import LOWER, text_bytes
from playlens.sources.tables import read_table

#: Two primes below 2**31: a chunk's products and their sum fit in 63 bits.
PRIMES = (2147483647, 2147483629)
BASE = 911382323
CHUNK = 1 << 16
#: Copies that one task compares with one text.
COPIES_PER_TASK = 1000

_powers: dict[int, np.ndarray] = {}


def chunk_print(chunk: np.ndarray, prime: int) -> int:
    """The fingerprint of at most ``CHUNK`` bytes, each counted as its value plus one."""
    if prime not in _powers:
        powers = [1]
        for _ in range(CHUNK - 1):
            powers.append(powers[-1] * BASE % prime)
        _powers[prime] = np.array(powers[::-1], dtype=np.int64)
    return int(np.dot(chunk.astype(np.int64) + 1, _powers[prime][CHUNK - len(chunk) :]) % prime)


def combine(left: int, right: int, right_length: int, prime: int) -> int:
    """The fingerprint of a text from those of its two parts."""
    return (left * pow(BASE, right_length, prime) + right) % prime


def fingerprint(data: np.ndarray, primes: tuple[int, int] = PRIMES) -> int:
    """Both primes' fingerprints of any number of bytes, in one 62-bit number."""
    both = []
    for prime in primes:
        whole = 0
        for at in range(0, len(data), CHUNK):
            chunk = data[at : at + CHUNK]
            whole = combine(whole, chunk_print(chunk, prime), len(chunk), prime)
        both.append(whole)
    return both[0] << 31 | both[1]


def _prints(primes: tuple[int, int], with_text: bool):
    fold = np.frombuffer(LOWER, dtype=np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            prints, digests = [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                text = fold[data[a:b]]
                prints.append(fingerprint(text, primes))
                digests.append("" if with_text else hashlib.sha256(text).hexdigest())
            last = batch.column(1) if with_text else pa.array(digests, pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.int64()), pa.array(np.diff(offsets)), last],
                names=["doc_id", "print", "n_bytes", "text" if with_text else "text_sha256"],
            )

    return run


def same_bytes(left: bytes, right: bytes) -> bool:
    """Compares chunk by chunk and stops at the first that differs."""
    if len(left) != len(right):
        return False
    a, b = memoryview(left), memoryview(right)
    return all(a[i : i + CHUNK] == b[i : i + CHUNK] for i in range(0, len(a), CHUNK))


def _differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by group, the texts unlike their group's first one."""
    group, first = None, b""
    for batch in batches:
        found = []
        keys = zip(*(batch.column(i).to_pylist() for i in range(3)))
        for key, text in zip(keys, batch.column(3)):
            folded = (text.as_py() or "").encode().translate(LOWER)
            if key != group:
                group, first = key, folded
            elif not same_bytes(first, folded):
                found.append((key[0], key[1], hashlib.sha256(folded).hexdigest()))
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
            names=["print", "n_bytes", "text_sha256"],
        )


def _groups(prints: DataFrame, keys: list[str]) -> DataFrame:
    """Groups of two or more rows, with the row that stays: the last by id, then row."""
    return (
        prints.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep"))
        .where("group_size > 1")
    )


def duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    primes: tuple[int, int] = PRIMES,
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = save(
        rows.mapInArrow(
            _prints(primes, False), "doc_id long, print long, n_bytes long, text_sha256 string"
        ).withColumn("row", F.monotonically_increasing_id())
    )
    suspects = _groups(prints, ["print", "n_bytes"])

    # Every text of a suspect group meets the one that stays, once in each task.
    tasks = F.ceil(F.col("group_size") / copies_per_task).cast("int")
    spread = F.when(
        F.col("doc_id").eqNullSafe(F.col("keep.doc_id")), F.sequence(F.lit(0), tasks - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("doc_id"), tasks).cast("int")))
    texts = (
        rows.mapInArrow(_prints(primes, True), "doc_id long, print long, n_bytes long, text string")
        .join(suspects, ["print", "n_bytes"])
        .select(
            "print", "n_bytes", F.explode(spread).alias("task"), "text",
            F.col("doc_id").eqNullSafe(F.col("keep.doc_id")).alias("stays"),
        )
        .repartition("print", "n_bytes", "task")
        .sortWithinPartitions("print", "n_bytes", "task", F.desc("stays"))
        .select("print", "n_bytes", "task", "text")
    )
    unlike = save(
        texts.mapInArrow(_differing, "print long, n_bytes long, text_sha256 string").distinct()
    ).withColumn("variant", F.col("text_sha256"))

    exact = prints.join(unlike, ["print", "n_bytes", "text_sha256"], "left").fillna("", ["variant"])
    keys = ["print", "n_bytes", "variant"]
    return exact.join(_groups(exact, keys), keys, "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    decided = save(duplicate_groups(docs, text, key).where("group_size > 1"))
    seen = decided.groupBy("doc_id", "text_sha256").agg(
        F.max("kept").alias("_stays"), F.count(F.lit(1)).alias("_rows")
    )
    marks = save(seen.where("NOT _stays OR _rows > 1"))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    digest = F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), upper, lower), 256)
    right = marks.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"), "_stays", "_rows")
    marked = docs.join(
        right, F.col(key).cast("long").eqNullSafe(F.col("_id")) & (digest == F.col("_sha")), "left"
    ).where("_stays IS NULL OR _stays")
    if marks.where("_stays").isEmpty():
        return marked.select(docs.columns)
    # Rows repeated under one id: number them and keep the first of each.
    once = Window.partitionBy("_id", "_sha").orderBy(F.lit(0))
    repeats = marked.where("_rows > 1").withColumn("_nth", F.row_number().over(once)).where("_nth = 1")
    return marked.where("_rows IS NULL").select(docs.columns).unionAll(repeats.select(docs.columns))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stands for all texts equal to it."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))
