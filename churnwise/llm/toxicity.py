"""Toxicity by a classifier chain.

Categories are predicted one after the other. Each has a sparse linear model
over the words of the whole text and their beginnings, which also catch
inflected and compound forms, and over the probabilities of the categories
before it. In training those probabilities come from models that haven't seen
the document (out-of-fold predictions), so that a later model doesn't trust an
earlier one more than it deserves.

The fit uses at most ``SAMPLE`` labelled documents, taken by a hash of the id;
every document is scored on its whole text. A text without words, or a missing
one, has probability 0 in each category.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm import ftrl
from churnwise.llm.text_hashing import word_hashes

FEATURE_BITS = 20
PREFIXES = (4, 6)  # bytes
SAMPLE = 4000
LEAST_ROWS = 5  # a feature of fewer sampled documents tells them apart by chance
FOLDS = 5
THRESHOLD = 0.25  # toxic documents are rare, so the models lean to low probabilities


def _features(text: str | None) -> np.ndarray:
    """Numbers of the words and word beginnings that a text contains."""
    keys = [word_hashes(text)]
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    keys += [word_hashes(text, prefix) + np.uint64(prefix << 50) for prefix in PREFIXES]
    return np.unique(np.concatenate(keys) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


@dataclass
class Chain:
    """Weights of each category's model: of the known features, the bias and the earlier categories."""

    categories: list[str]
    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    earlier: np.ndarray

    def scorer(self) -> Callable[[str | None], np.ndarray]:
        """A function from a text to its probabilities, in chain order."""
        words = np.zeros((1 << FEATURE_BITS, len(self.categories)), np.float32)
        words[self.features] = self.weights

        def probabilities(text: str | None) -> np.ndarray:
            at, p = _features(text), np.zeros(len(self.categories))
            if len(at):
                scores = words[at].sum(axis=0) + self.bias
                for c in range(len(p)):
                    p[c] = _logistic(scores[c] + self.earlier[c] @ p)
            return p

        return probabilities


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _fit(rows: list[np.ndarray], size: int, earlier: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of one category: ``size`` features, then the bias, then the earlier categories."""
    extra = np.arange(1 + earlier.shape[1])
    examples = [
        (np.concatenate((at, size + extra)), np.concatenate((np.ones(len(at)), [1.0], p)))
        for at, p in zip(rows, earlier, strict=True)
    ]
    weights = ftrl.train(examples, labels, 2, size + len(extra), l1=8.0, l2=0.1, alpha=2.0, epochs=4)
    return weights[:, 1] - weights[:, 0]


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = SAMPLE, folds: int = FOLDS
) -> Chain:
    """Train on ``labels``: doc_id and a column of 0 and 1 for each category, in chain order."""
    turn = F.xxhash64("doc_id", F.lit("toxicity"))
    columns = [F.col(c).cast("int").alias(f"c{i}") for i, c in enumerate(categories)]
    known = labels.select(F.col("doc_id").alias("of"), turn.alias("turn"), *columns).dropna()
    chosen = F.broadcast(known.orderBy("turn", *[f"c{i}" for i in range(len(columns))]).limit(sample))

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            yield docs.drop(columns="text").assign(features=[_features(t).astype("<i4").tobytes() for t in docs["text"]])

    schema = ", ".join(["turn long", *[f"c{i} int" for i in range(len(categories))], "features binary"])
    rows = (
        docs.select("doc_id", "text")
        .join(chosen, F.col("doc_id") == F.col("of"))
        .select("turn", *[f"c{i}" for i in range(len(columns))], "text")
        .mapInPandas(featurise, schema)
        .collect()
    )
    rows.sort(key=lambda r: (r.turn, r.features))  # reruns give the same model
    contents = [np.frombuffer(r.features, "<i4") for r in rows]
    found, rows_with = np.unique(np.concatenate([*contents, np.zeros(0, "<i4")]), return_counts=True)
    features = found[rows_with >= LEAST_ROWS].astype(np.int64)
    words = [np.flatnonzero(np.isin(features, own)) for own in contents]
    n, fold = len(categories), np.arange(len(rows)) % folds
    chain = Chain(list(categories), features, np.zeros((len(features), n)), np.zeros(n), np.zeros((n, n)))
    unseen = np.zeros((len(rows), 0))
    for c in range(n if rows else 0):
        labels, size = np.array([r[1 + c] for r in rows]), len(features)
        model = _fit(words, size, unseen, labels)
        chain.weights[:, c], chain.bias[c], chain.earlier[c, :c] = model[:size], model[size], model[size + 1 :]
        if c + 1 < n:
            p = np.zeros(len(rows))
            for f in range(folds):
                own, others = np.flatnonzero(fold == f), np.flatnonzero(fold != f)
                if len(own) and len(others):
                    model = _fit([words[i] for i in others], size, unseen[others], labels[others])
                    scores = np.array([model[words[i]].sum() for i in own]) + model[size]
                    p[own] = _logistic(scores + unseen[own] @ model[size + 1 :])
            unseen = np.column_stack((unseen, p))
    return chain


def toxicity_of(chain: Chain) -> Callable[[Column], Column]:
    """A function that gives a text's probabilities, one for each category in chain order."""

    @F.pandas_udf("array<double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        probabilities = chain.scorer()
        for texts in batches:
            yield pd.Series([probabilities(t) for t in texts], dtype=object)

    return score


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Chain:
    """The chain low quality, toxic, from a table of doc_id, quality and toxic."""
    categories = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return fit_chain(docs, categories, ["low_quality", "toxic"], sample)


def label_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Decision for every document: doc_id, low_quality, toxicity, toxic."""
    score = toxicity_of(fit_on_labels(docs, labels, sample))
    return docs.select("doc_id", score(F.col("text")).alias("p")).select(
        "doc_id",
        F.col("p")[0].alias("low_quality"),
        F.col("p")[1].alias("toxicity"),
        (F.col("p")[1] >= THRESHOLD).alias("toxic"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Documents that the chain doesn't find toxic, with all their columns."""
    score = toxicity_of(fit_on_labels(docs, labels, sample))
    return docs.where(score(F.col("text"))[1] < THRESHOLD)
