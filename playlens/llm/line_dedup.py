"""Removes lines that many documents repeat, such as menus, notices and footers.

Most lines occur once, and finding that out should not cost a shuffle of all of
them.  Every task enters its lines in two Bloom filters: one for lines it has
seen, one for those it has seen again.  Merged over all tasks, the second also
gets the bits that two tasks have both seen, so it holds every line that two
documents share, and few others.  Only lines found in it are suspects: their
SHA-256 is shuffled to count their documents exactly and to choose the one that
keeps them.  The filters have a fixed size, whatever the corpus; once they fill
up, more lines become suspects, at a cost in time but none in the result.

Texts are split at line feeds; a null text is one empty line.  Lines are
compared without blanks (space, tab to carriage return) at both ends and with
A-Z lower-cased, and only if ``min_chars`` long after that.  A line that
``min_docs`` documents or more hold loses all its copies, except in the document
with the largest id.  Rows with one id count as documents of their own when
copies are counted; if their id is the largest they all keep the line.  A null
id is smaller than all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.storage import save
from playlens.llm.textbatch import LOWER
from playlens.sources.tables import read_table

#: Bits of each filter, a power of two up to 2**32: 32 MB, for some hundred million lines.
FILTER_BITS = 1 << 28
#: Bytes of a filter that travel as one row.
SEGMENT = 1 << 18
BLANKS = " \t\n\x0b\x0c\r"
#: A repeated line meets its suspects in so many groups, as a third of all documents may hold it.
SPREAD = 16


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """The SHA-256 of each line as it is compared; none for lines that are too short."""
    lines = [line.strip(BLANKS) for line in (text or "").split("\n")]
    return [hashlib.sha256(x.encode().translate(LOWER)).digest() if len(x) >= min_chars else None for x in lines]


def _distinct_keys(text: str | None, min_chars: int) -> list[bytes]:
    return list(dict.fromkeys(k for k in line_keys(text, min_chars) if k))


def _places(keys: list[bytes], bits: int) -> np.ndarray:
    """The two bits of each key in a filter, a row for each key."""
    return np.frombuffer(b"".join(keys), dtype="<u4").reshape(-1, 8)[:, :2] & np.uint32(bits - 1)


def _byte_and_bit(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return places >> np.uint32(3), np.left_shift(1, places & np.uint32(7)).astype(np.uint8)


def _enter_lines(min_chars: int, bits: int):
    """Enters all lines of a task in its two filters and returns their segments in use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, bits // 8), dtype=np.uint8)
        for batch in batches:
            keys = [k for text in batch.column(0) for k in _distinct_keys(text.as_py(), min_chars)]
            places, times = np.unique(_places(keys, bits), return_counts=True)
            at, bit = _byte_and_bit(places)
            again = (times > 1) | (once[at] & bit > 0)
            np.bitwise_or.at(twice, at[again], bit[again])
            np.bitwise_or.at(once, at, bit)
        for n, start in enumerate(range(0, len(once), SEGMENT)):
            part = slice(start, start + SEGMENT)
            if once[part].any():
                yield _segment(n, once[part], twice[part])

    return run


def _segment(n: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    packed = [pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True)]) for x in (once, twice)]
    return pa.RecordBatch.from_arrays([pa.array([n], pa.int32()), *packed], names=["segment", "once", "twice"])


def _merge_segments(size: int):
    """Of rows sorted by segment, the filters that all tasks together would have filled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, None, None
        for batch in batches:
            for n, *packed in zip(*batch.columns):
                seen, again = (np.frombuffer(pa.decompress(x.as_buffer(), size, "zstd"), np.uint8) for x in packed)
                if n != current:
                    if current is not None:
                        yield _segment(current.as_py(), once, twice)
                    current, once, twice = n, seen.copy(), again.copy()
                else:
                    twice |= again | (once & seen)
                    once |= seen
        if current is not None:
            yield _segment(current.as_py(), once, twice)

    return run


def seen_twice(docs: DataFrame, text: str, min_chars: int, bits: int) -> np.ndarray:
    """The merged filter of lines that at least two documents hold, ``bits`` / 8 bytes long."""
    schema, size = "segment int, once binary, twice binary", min(SEGMENT, bits // 8)
    merged = (
        docs.select(text)
        .mapInArrow(_enter_lines(min_chars, bits), schema)
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(_merge_segments(size), schema)
    )
    found = np.zeros(bits // 8, dtype=np.uint8)
    for row in merged.select("segment", "twice").toLocalIterator():
        at = row.segment * SEGMENT
        found[at : at + size] = np.frombuffer(pa.decompress(row.twice, size, "zstd"), np.uint8)
    return found


def drop_repeated_lines(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    min_chars: int = 40,
    min_docs: int = 5,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """``docs`` without repeated lines in ``text``, with ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before any is dropped.  Columns of these names
    that ``docs`` has already are replaced.  Documents without a suspect line
    are returned from where they were read; only the others are shuffled to
    meet the lines they lose.
    """
    shared = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, text, min_chars, filter_bits))

    @F.arrow_udf("array<binary>")
    def suspects(texts: pa.Array) -> pa.Array:
        found = []
        for one in texts:
            keys = _distinct_keys(one.as_py(), min_chars)
            at, bit = _byte_and_bit(_places(keys, filter_bits))
            found.append([k for k, hit in zip(keys, (shared.value[at] & bit > 0).all(axis=1)) if hit])
        return pa.array(found, pa.list_(pa.binary()))

    @F.arrow_udf("text string, n_dropped long")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, counts = [], []
        for one, drop in zip(texts.to_pylist(), dropped.to_pylist()):
            lines, drop = (one or "").split("\n"), set(drop or ())
            stay = [x for x, k in zip(lines, line_keys(one, min_chars)) if k not in drop] if drop else lines
            kept.append(one if len(stay) == len(lines) else "\n".join(stay))
            counts.append(len(lines) - len(stay))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts)], ["text", "n_dropped"])

    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    held = save(rows.select("id", F.explode(suspects("text")).alias("line")))
    repeated = held.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
    repeated = repeated.where(F.col("n") >= min_docs).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    lost = (
        held.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int"))
        .join(repeated, ["line", "part"])
        .where("NOT id <=> keeper")
        .groupBy(F.col("id").alias("lost_by"))
        .agg(F.collect_set("line").alias("lines"))
    )

    suspect = F.size(suspects("text")) > 0
    changed = rows.where(suspect).join(lost, F.col("id").eqNullSafe(F.col("lost_by")), "left")
    changed = changed.select("row", "text", without("text", "lines").alias("new"))
    as_it_is = F.struct("text", F.lit(0).cast("long").alias("n_dropped"))
    same = rows.where(~suspect).select("row", "text", as_it_is.alias("new"))
    added = {
        "n_lines": F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long"),
        "n_dropped": F.col("new.n_dropped"),
    }
    kept = {c: F.col("new.text") if c == text else F.col("row")[c] for c in docs.columns if c.lower() not in added}
    return changed.unionAll(same).select(*[value.alias(c) for c, value in (kept | added).items()])


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and the SHA-256 of what it keeps."""
    left = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return left.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
