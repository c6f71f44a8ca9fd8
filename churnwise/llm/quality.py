"""Text quality from word vectors and a small neural network.

Word vectors come from random indexing: each word has a fixed sparse vector of
a few random signs, and a word's meaning is the sum of the vectors of the words
next to it, over all documents. The sums are kept in a table of fixed size, so
tasks can add up their own texts and hand on small tables. A document is the
mean and the spread of its words' vectors, and the mean product of neighbours,
which is large where words repeat. A network of two layers, trained on labelled
documents, turns them into a probability, which a temperature fitted on further
documents calibrates.

Words are runs of letters and digits, and runs of other marks, so that layout
such as bars, hashes or rows of exclamation marks has vectors of its own.

The network is trained on at most ``SAMPLE`` labelled documents, taken by a hash
of the id; vectors are learned from all documents, and every document is
scored on its whole text. A missing text, or one without words, is scored as a
document without any vector. Labels that are missing are left out, and of
labels that share a ``doc_id`` one counts. Without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text_hashing import BYTE_VALUES, hash_words

WORD_BITS = 14  # rows of the table of word vectors
SIZE = 32  # of a vector
SIGNS = 4  # of a word's own vector that aren't zero
HIDDEN = 24
SAMPLE = 4000
CALIBRATION_SHARE = 0.2
THRESHOLD = 0.3
EPOCHS, STEP, DECAY, BATCH = 60, 0.01, 1e-4, 64
SLICE = 1 << 20  # words that are added up at once

_letters = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_word_values = np.where(_letters, BYTE_VALUES, np.uint64(0))
_mark_values = np.where(_letters, np.uint64(0), BYTE_VALUES)


def _own_vectors() -> np.ndarray:
    """A sparse vector of random signs for each row of the table; the last is for no word."""
    rng = np.random.default_rng(12)
    vectors = np.zeros((1 << WORD_BITS | 1, SIZE), np.int64)
    for row in vectors[:-1]:
        row[rng.choice(SIZE, SIGNS, replace=False)] = rng.choice((-1, 1), SIGNS)
    return vectors


def word_rows(text: str | None) -> np.ndarray:
    """The table rows of a text's words, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    hashes, starts = zip(*((h, s) for h, s, _ in (hash_words(data, v) for v in (_word_values, _mark_values))), strict=True)
    return (np.concatenate(hashes)[np.argsort(np.concatenate(starts), kind="stable")] >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _sum_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word the number of times that each other one stands next to it, times that one's vector."""
    own, n = _own_vectors(), 1 << WORD_BITS
    table, seen = np.zeros((n, SIZE), np.int64), np.zeros(n, np.int64)

    def add(rows: list[np.ndarray]) -> None:
        words = np.concatenate(rows)
        seen[:] += np.bincount(words, minlength=n + 1)[:n]
        pairs, counts = np.unique(words[1:] * (n + 1) + words[:-1], return_counts=True)
        for word, other in ((pairs // (n + 1), pairs % (n + 1)), (pairs % (n + 1), pairs // (n + 1))):
            real = word < n
            for d in range(SIZE):
                table[:, d] += np.bincount(word[real], (own[other, d] * counts)[real], minlength=n).astype(np.int64)

    held, size, gap = [], 0, np.array([n])
    for docs in batches:
        for text in docs["text"]:
            held += [word_rows(text), gap]
            size += len(held[-2])
            if size >= SLICE:
                add(held)
                held, size = [], 0
    if held:
        add(held)
    yield _packed(table, seen)


def _packed(table: np.ndarray, seen: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"sums": [table.astype("<i8").tobytes()], "seen": [seen.astype("<i8").tobytes()]})


def _add_tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    table, seen = np.zeros((1 << WORD_BITS, SIZE), np.int64), np.zeros(1 << WORD_BITS, np.int64)
    for rows in batches:
        for sums, counts in zip(rows["sums"], rows["seen"], strict=True):
            table += np.frombuffer(sums, "<i8").reshape(table.shape)
            seen += np.frombuffer(counts, "<i8")
    yield _packed(table, seen)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all words, of length 1, each weighted down for the share of the words that it is."""
    schema = "sums binary, seen binary"
    tables = docs.select("text").mapInPandas(_sum_neighbours, schema)
    # Tables are added up in many tasks first, then in one.
    added = tables.repartition(F.xxhash64("seen")).mapInPandas(_add_tables, schema).repartition(1).mapInPandas(_add_tables, schema)
    found = added.first()
    table = np.frombuffer(found.sums, "<i8").reshape(-1, SIZE) + _own_vectors()[:-1]
    seen = np.frombuffer(found.seen, "<i8")
    length = np.sqrt((table.astype(float) ** 2).sum(axis=1, keepdims=True))
    weight = 1 / (1 + 1000 * seen / max(seen.sum(), 1))
    return (table / np.maximum(length, 1) * weight[:, None]).astype(np.float32)


def pooled(vectors: np.ndarray, text: str | None) -> np.ndarray:
    """Mean and spread of the vectors of a text's words, and the mean product of neighbours."""
    rows = word_rows(text)
    if not len(rows):
        return np.zeros(3 * SIZE, np.float32)
    total, squares, products = np.zeros((3, SIZE))
    for begin in range(0, len(rows), SLICE >> 4):
        own = vectors[rows[begin : begin + (SLICE >> 4) + 1]]  # and the first of the next slice
        products += np.einsum("ij,ij->j", own[:-1], own[1:])
        own = own[: SLICE >> 4]
        total += own.sum(axis=0)
        squares += np.einsum("ij,ij->j", own, own)
    mean = total / len(rows)
    spread = np.sqrt(np.maximum(squares / len(rows) - mean**2, 0))
    return np.concatenate((mean, spread, products / max(len(rows) - 1, 1))).astype(np.float32)


class Network:
    """Two layers: weighted sums cut at zero, then one score."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, seed: int = 12):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        x, n = (inputs - self.mean) / self.spread, inputs.shape[1]
        self.weights = [
            rng.normal(0, np.sqrt(2 / n), (n, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)
        ]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step = 0
        for _ in range(EPOCHS):
            for own in np.array_split(rng.permutation(len(x)), max(len(x) // BATCH, 1)):
                step += 1
                first, bias, second, _ = self.weights
                hidden = np.maximum(x[own] @ first + bias, 0)
                error = (_logistic(self._last(hidden)) - labels[own]) / len(own)
                back = np.outer(error, second) * (hidden > 0)
                slopes = x[own].T @ back + DECAY * first, back.sum(axis=0), hidden.T @ error + DECAY * second, error.sum(keepdims=True)
                for w, slope, (m, v) in zip(self.weights, slopes, moments, strict=True):  # Adam
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope**2 - v)
                    w -= STEP * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _last(self, hidden: np.ndarray) -> np.ndarray:
        return hidden @ self.weights[2] + self.weights[3]

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return self._last(np.maximum((inputs - self.mean) / self.spread @ self.weights[0] + self.weights[1], 0))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Divisor of the scores that makes their probabilities fit held-out labels best."""

    def loss(t: float) -> float:
        p = _logistic(scores / t)
        return -np.log(np.where(labels == 1, p, 1 - p) + 1e-12).mean()

    return float(min(np.geomspace(0.2, 20, 93), key=loss)) if len(labels) else 1.0


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents that accuracy is measured on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted.

    Learns from the documents of ``labels`` (doc_id, quality) that aren't held out.
    """
    vectors = word_vectors(docs)
    turn = F.xxhash64("doc_id", F.lit("quality"))
    known = (
        labels.where(~is_held_out() & F.col("quality").isNotNull())
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.max("quality").cast("int").alias("label"))
    )
    chosen = F.broadcast(known.orderBy(F.xxhash64("of", F.lit("quality")), "of").limit(sample))

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            inputs = [pooled(vectors, t).astype("<f4").tobytes() for t in rows["text"]]
            yield pd.DataFrame({"turn": rows["turn"], "label": rows["label"], "inputs": inputs})

    rows = (
        docs.select("doc_id", "text")
        .join(chosen, F.col("doc_id") == F.col("of"))
        .select(turn.alias("turn"), "label", "text")
        .mapInPandas(pool, "turn long, label int, inputs binary")
        .collect()
    )
    rows.sort()  # reruns give the same model
    held_out = is_held_out().alias("held_out")
    if not rows:
        return docs.select("doc_id", held_out, F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    inputs = np.array([np.frombuffer(r.inputs, "<f4") for r in rows], float)
    known_labels, held = np.array([r.label for r in rows]), int(len(rows) * CALIBRATION_SHARE)
    network = Network(inputs[held:], known_labels[held:])
    temperature = _temperature(network.scores(inputs[:held]), known_labels[:held])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        pooled_texts = np.array([pooled(vectors, t) for t in texts]).reshape(-1, 3 * SIZE)
        return pd.Series(_logistic(network.scores(pooled_texts) / temperature))

    scored = docs.select("doc_id", held_out, score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
