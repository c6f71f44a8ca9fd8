"""Language identification by sparse logistic regression on character n-grams.

A text becomes TF-IDF weights of its hashed character n-grams: the share of
each n-gram in the text times its inverse document frequency, which is counted
over all documents that may be learned from. A multinomial logistic regression
is trained on them with follow-the-regularised-leader and elastic-net
penalties, and a temperature fitted on further documents turns its scores into
probabilities. The fit uses at most ``SAMPLE`` labelled documents, taken by a
hash of the id; every document is predicted on its whole text.

A text without letters, or a missing one, gets ``und`` with score 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm import ftrl

ORDERS = (1, 2, 3)
FEATURES = 1 << 16
SAMPLE = 6000
CALIBRATION_SHARE = 0.2
SLICE = 1 << 20  # characters of a long text that are held as n-grams at once
SCALE = 15.0  # shares of n-grams are small; this brings a text's weights to a length near 1
UNKNOWN = "und"

_letters: np.ndarray | None = None


def _characters(text: str | None) -> np.ndarray:
    """Code points in lower case, with a space for everything but letters."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(_letters[points], points, np.uint32(0x20))


def _grams(points: np.ndarray) -> Iterator[np.ndarray]:
    """Feature numbers of all n-grams, slice by slice."""
    for at in range(0, len(points), SLICE):
        part = points[at : at + SLICE + max(ORDERS) - 1]
        key, parts = np.zeros(len(part), np.uint32), []
        for order in range(1, max(ORDERS) + 1):
            key = key[: len(part) - order + 1] * np.uint32(0x01000193) + part[order - 1 :] + np.uint32(order)
            if order in ORDERS:
                parts.append((key * np.uint32(0x9E3779B1)) >> np.uint32(16))
        yield np.concatenate(parts)


def _gram_counts(text: str | None) -> np.ndarray:
    counts = np.zeros(FEATURES, np.int64)
    for grams in _grams(_characters(text)):
        counts += np.bincount(grams, minlength=FEATURES)
    return counts


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found, documents = np.zeros(FEATURES, np.int64), 0
    for docs in batches:
        for text in docs["text"]:
            present = np.zeros(FEATURES, bool)
            for grams in _grams(_characters(text)):
                present[grams] = True
            found += present
            documents += 1
    features = np.flatnonzero(found)
    yield pd.DataFrame({"feature": np.append(features, -1), "documents": np.append(found[features], documents)})


def _sample_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        counts = [_gram_counts(t) for t in docs["text"]]
        at = [np.flatnonzero(c) for c in counts]
        yield pd.DataFrame(
            {
                "label": docs["label"],
                "features": [a.astype("<i4").tobytes() for a in at],
                "shares": [(c[a] / max(c.sum(), 1)).astype("<f4").tobytes() for c, a in zip(counts, at, strict=True)],
            }
        )


def _predict(names: list[str], weights: np.ndarray):
    weights = weights.astype(np.float32)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            found, scores = [], []
            for text in docs["text"]:
                points = _characters(text)
                if not (points != 0x20).any():
                    found.append(UNKNOWN)
                    scores.append(1.0)
                    continue
                total, grams_seen = np.zeros(len(names)), 0
                for grams in _grams(points):
                    total += weights[grams].sum(axis=0, dtype=np.float64)
                    grams_seen += len(grams)
                likely = ftrl.softmax(total / grams_seen)
                found.append(names[int(likely.argmax())])
                scores.append(float(likely.max()))
            yield docs.drop(columns="text").assign(lang_pred=found, score=scores)

    return predict


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages, and the weight of each feature for each of them.

    ``labelled`` has ``doc_id``, ``text`` and ``label``. The weights include
    the inverse document frequency, the scale and the temperature.
    """
    labelled = labelled.where("label IS NOT NULL AND text IS NOT NULL")
    counted = labelled.select("text").mapInPandas(_document_frequencies, "feature long, documents long")
    counts = counted.groupBy("feature").agg(F.sum("documents")).collect()  # at most one row for each feature
    frequency = np.zeros(FEATURES + 1)
    for feature, documents in counts:
        frequency[feature] = documents
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    turn = F.xxhash64("doc_id", F.lit("language"))
    last = labelled.select(turn.alias("turn")).orderBy("turn").limit(sample).agg(F.max("turn")).first()[0]
    rows = (
        labelled.where(turn <= F.lit(last))
        .select("text", "label")
        .mapInPandas(_sample_rows, "label string, features binary, shares binary")
        .collect()
    )
    names = sorted({r.label for r in rows})
    if not names:
        return [UNKNOWN], np.zeros((FEATURES, 1))
    rows.sort()  # reruns give the same model
    order = np.random.default_rng(1).permutation(len(rows))
    labels = np.array([names.index(rows[i].label) for i in order])
    examples = [
        ((at := np.frombuffer(rows[i].features, "<i4")), np.frombuffer(rows[i].shares, "<f4") * idf[at] * SCALE) for i in order
    ]
    held = int(len(rows) * CALIBRATION_SHARE)
    weights = ftrl.train(examples[held:], labels[held:], len(names), FEATURES, l1=0.02, l2=0.1, alpha=1.0)
    scores = np.array([x @ weights[at] for at, x in examples[:held]]).reshape(held, len(names))
    return names, weights * idf[:, None] * SCALE / ftrl.temperature(scores, labels[:held])


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that accuracy is measured on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score.

    Learns from ``lang`` where it is known and the document isn't held out.
    """
    names, weights = fit_language_model(
        docs.where(~is_held_out()).select("doc_id", "text", F.col("lang").alias("label")), sample
    )
    return docs.select("doc_id", is_held_out().alias("held_out"), "text").mapInPandas(
        _predict(names, weights), "doc_id long, held_out boolean, lang_pred string, score double"
    )
