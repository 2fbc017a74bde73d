"""Toxicity by a subsequence string kernel and a support vector machine.

Two words are alike when they share three letters in the same order, with up to
two letters between them; each gap lowers the weight.  An insult with letters
inserted or left out, or with an unseen ending, so stays close to the plain one.
Marks between letters are ignored.

The machine is trained on the words of labelled sentences.  A sentence of a
harmless text has no insult, so all its words are negative examples; a toxic
text has at least one, so its most suspicious words are positive, chosen anew
after each fit.  The kernel is approximated from landmark words (Nystroem); the
landmarks' features then add up to one table, so a word's decision value is a
sum of a few lookups for each letter.  A text's score comes from its highest
values, calibrated on labelled texts that the machine did not see.

Null and empty texts get the score of a text without suspicious words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.sampling import bounded_sample
from playlens.llm.textbatch import BLOCK, LOWER, SPACE, text_bytes
from playlens.sources.tables import read_table

#: Labelled texts of each class to learn from, the longest of them in bytes, and words of clean ones.
SAMPLE_TEXTS = 1500
SAMPLE_BYTES = 20_000
CLEAN_WORDS = 40_000
LANDMARKS = 400
#: Words whose kernel values are worked on together, which bounds the memory of a fit.
WORDS_AT_ONCE = 8192
DECAY = 0.5
#: Distances from the first to the second and the second to the third letter.
STEPS = ((1, 1), (1, 2), (2, 1), (1, 3), (3, 1), (2, 2))
FEATURES = 1 << 18
THRESHOLD = 0.3

_FOLD = np.frombuffer(LOWER, dtype=np.uint8)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[list(range(97, 123)) + list(range(65, 91)) + list(range(128, 256))] = True


@dataclass(frozen=True)
class Model:
    table: np.ndarray
    bias: float
    slope: float
    offset: float


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters of all words, where each word starts, and its row."""
    gap = SPACE[data].copy()
    edge = np.zeros(len(data) + 1, dtype=np.int32)
    edge[1:][gap] = 1
    edge[offsets] = 1
    word = np.cumsum(edge[:-1])
    keep = np.flatnonzero(_LETTER[data])
    chars, word = _FOLD[data[keep]], word[keep]
    starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1]))) if len(keep) else keep
    return chars, starts, np.searchsorted(offsets, keep[starts], side="right") - 1


def features(chars: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each step pattern: positions, feature numbers and their weight."""
    left = np.repeat(np.append(starts[1:], len(chars)), np.diff(np.append(starts, len(chars)))) - np.arange(len(chars))
    codes = chars.astype(np.uint32)
    codes[starts] += 256  # a word's first letter differs from the same letter inside
    for a, b in STEPS:
        at = np.flatnonzero(left > a + b)
        key = (codes[at] * np.uint32(0x9E3779B1)) ^ (codes[at + a] * np.uint32(0x85EBCA6B) + np.uint32(0x27D4EB2F))
        key = (key ^ (key >> np.uint32(15))) * np.uint32(0xC2B2AE35) + codes[at + a + b] * np.uint32(0x165667B1)
        key = (key ^ (key >> np.uint32(13))) * np.uint32(0x2C1B3C6D)
        yield at, (key >> np.uint32(14)) & np.uint32(FEATURES - 1), DECAY ** (a + b - 2)


def decide(chars: np.ndarray, starts: np.ndarray, table: np.ndarray, bias: float) -> np.ndarray:
    """The machine's value of every word."""
    if not len(starts):
        return np.zeros(0, dtype=np.float32)
    value, norm = np.zeros(len(chars), dtype=np.float32), np.zeros(len(chars), dtype=np.float32)
    for at, key, weight in features(chars, starts):
        value[at] += np.float32(weight) * table[key]
        norm[at] += np.float32(weight * weight)
    total, size = np.add.reduceat(value, starts), np.add.reduceat(norm, starts)
    return total / np.sqrt(np.maximum(size, 1)) + np.float32(bias)


def _vectors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse feature rows ``(word, feature, weight)`` of normalized length."""
    data = np.frombuffer(b" ".join(words), dtype=np.uint8)
    chars, starts, _ = letters(data, np.array([0, len(data)]))
    word = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(chars))))
    parts = [(word[at], key, np.full(len(at), w)) for at, key, w in features(chars, starts)]
    rows, keys, weights = (np.concatenate(p) for p in zip(*parts))
    norm = np.sqrt(np.maximum(np.bincount(rows, weights**2, len(starts)), 1))
    return rows, keys, weights / norm[rows]


def _kernel(left, n_left: int, landmarks) -> np.ndarray:
    """Kernel values of words with landmark words."""
    rows, keys, weights = landmarks
    order = np.argsort(keys, kind="stable")
    rows, keys, weights = rows[order], keys[order], weights[order]
    out = np.zeros((n_left, LANDMARKS), dtype=np.float32)
    first, last = np.searchsorted(keys, left[1]), np.searchsorted(keys, left[1], side="right")
    for shift in range(int((last - first).max(initial=0))):
        hit = np.flatnonzero(first + shift < last)
        where = first[hit] + shift
        np.add.at(out, (left[0][hit], rows[where]), left[2][hit] * weights[where])
    return out


def train(texts: list[tuple[set[bytes], int]], rounds: int = 4, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """The feature table and bias, from the word sets of labelled texts."""
    toxic, clean = {}, {}
    for words, label in texts:
        into = toxic if label else clean
        for word in words:
            into[word] = into.get(word, 0) + 1
    n_toxic, n_clean = (max(1, sum(bool(label) == side for _, label in texts)) for side in (True, False))
    # All words of toxic texts, and clean ones by how many texts have them.
    common = sorted(clean, key=lambda w: (-clean[w], w))
    vocabulary = sorted(toxic.keys() | set(common[:CLEAN_WORDS]))
    if not toxic or not clean:
        return np.zeros(FEATURES, dtype=np.float32), 0.0
    number = {word: i for i, word in enumerate(vocabulary)}
    rate = np.log([(toxic.get(w, 0) + 0.5) / n_toxic / ((clean.get(w, 0) + 0.5) / n_clean) for w in vocabulary])

    # Landmarks: the words most typical of toxic texts and a spread of others.
    by_rate = np.argsort(-rate, kind="stable")
    rest = by_rate[LANDMARKS // 2 :]
    chosen = np.concatenate((by_rate[: LANDMARKS // 2], rest[:: max(1, len(rest) // (LANDMARKS // 2))]))[:LANDMARKS]
    marks = _vectors([vocabulary[i] for i in chosen])
    between = _kernel(marks, len(chosen), marks)[:, : len(chosen)]
    values, vectors = np.linalg.eigh(between + 1e-6 * np.eye(len(chosen)))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    z = np.ones((len(vocabulary), len(chosen) + 1), dtype=np.float32)
    for at in range(0, len(vocabulary), WORDS_AT_ONCE):
        some = vocabulary[at : at + WORDS_AT_ONCE]
        z[at : at + len(some), :-1] = _kernel(_vectors(some), len(some), marks)[:, : len(chosen)] @ whiten

    negative = np.array(sorted(number[w] for w in clean if w in number))
    weight_of_negative = np.array([clean[vocabulary[i]] for i in negative], dtype=float) ** 0.5
    members = [np.array([number[w] for w in words]) for words, label in texts if label and words]
    suspicion, w = rate, np.zeros(z.shape[1])
    for _ in range(rounds):
        picked = np.concatenate([m[np.argsort(-suspicion[m])[:2]] for m in members])
        positive, counts = np.unique(picked, return_counts=True)
        word = np.concatenate((positive, negative))
        y = np.concatenate((np.ones(len(positive)), -np.ones(len(negative))))
        c = np.concatenate((counts / counts.sum(), weight_of_negative / weight_of_negative.sum())) * 1000
        for _ in range(15):  # Newton steps for the squared hinge loss
            inside = np.flatnonzero(y * (z @ w.astype(z.dtype))[word] < 1)
            gram, right = ridge * np.eye(len(w)), np.zeros(len(w))
            for at in range(0, len(inside), WORDS_AT_ONCE):
                some = inside[at : at + WORDS_AT_ONCE]
                x = z[word[some]]
                a = x * c[some, None]
                gram, right = gram + a.T @ x, right + a.T @ y[some]
            new = np.linalg.solve(gram, right)
            moved, w = np.abs(new - w).max(), new
            if moved < 1e-6:
                break
        suspicion = z @ w.astype(z.dtype)
    alpha = whiten @ w[:-1]
    table = np.bincount(marks[1], marks[2] * alpha[marks[0]], FEATURES).astype(np.float32)
    return table, float(w[-1])


def raw_scores(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, bias: float) -> np.ndarray:
    """For each text a mean of its two highest word values; -2 for missing ones."""
    out = np.full((len(offsets) - 1, 2), -2.0)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, side="right")) - 1)
        at = offsets[row : stop + 1]
        chars, starts, rows = letters(data[at[0] : at[-1]], at - at[0])
        if len(starts):
            value = decide(chars, starts, table, bias)
            first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
            top = np.maximum.reduceat(value, first)
            out[row + rows[first], 0] = top
            where = np.flatnonzero(value == np.repeat(top, np.diff(np.append(first, len(value)))))
            _, once = np.unique(rows[where], return_index=True)
            value[where[once]] = -2.0
            out[row + rows[first], 1] = np.maximum.reduceat(value, first)
        row = stop
    return np.maximum(out, -2.0) @ np.array([0.7, 0.3])


def calibrate(raw: np.ndarray, label: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope and offset of the logistic curve from raw scores to probabilities."""
    weight = np.where(label == 1, prior / max(1, (label == 1).sum()), (1 - prior) / max(1, (label == 0).sum())) * len(raw)
    x, w = np.column_stack((raw, np.ones(len(raw)))), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = weight * p * (1 - p)
        step = np.linalg.solve(x.T @ (x * curve[:, None]) + 1e-2 * np.eye(2), x.T @ (weight * (label - p)) - 1e-2 * w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_TEXTS) -> Model:
    """Learns from at most ``rows`` labelled texts of each class, up to ``SAMPLE_BYTES`` long.

    ``labels`` has ``doc_id`` and ``toxic``; two thirds of the texts train the
    machine, the others calibrate its scores.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = bounded_sample(known.where("toxic = 0"), "doc_id", rows).unionByName(
        bounded_sample(known.where("toxic = 1"), "doc_id", rows)
    )
    texts = (
        docs.where(F.octet_length("text") <= SAMPLE_BYTES)
        .join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")
        .select("doc_id", "text", "toxic")
        .orderBy("doc_id", "text")
        .collect()
    )
    seen = []
    for row in texts:
        data = np.frombuffer(row.text.encode(), dtype=np.uint8)
        chars, starts, _ = letters(data, np.array([0, len(data)]))
        ends = np.append(starts[1:], len(chars))
        seen.append(({chars[a:b].tobytes() for a, b in zip(starts, ends) if b - a > 2}, row.toxic))
    table, bias = train([s for i, s in enumerate(seen) if i % 3])
    rest = [r for i, r in enumerate(texts) if not i % 3]
    label = np.array([r.toxic for r in rest])
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    if not 0 < label.sum() < len(label):
        return Model(table, bias, 1.0, float(np.log((prior + 1e-3) / (1 - prior + 1e-3))))
    raw = raw_scores(*text_bytes(pa.array([r.text for r in rest])), table, bias)
    return Model(table, bias, *calibrate(raw, label, prior))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            raw = raw_scores(*text_bytes(batch.column(1)), m.table, m.bias)
            p = 1 / (1 + np.exp(-np.clip(m.slope * raw + m.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(p), pa.array((p >= THRESHOLD).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int")


def held_out() -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A score for every document, learned from the labels of those not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = score(docs, fit(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
