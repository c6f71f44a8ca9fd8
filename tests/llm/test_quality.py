"""Quality scores on held-out documents. All texts are made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from churnwise.llm import quality

SCHEMA = "doc_id long, text string, lang string, score string"


def prose(rng: random.Random) -> str:
    return " ".join(rng.choice(["the river", "a long day", "and then", "she said", "it was cold", "of course."]) for _ in range(20))


@pytest.fixture(scope="module")
def made():
    """Good prose, tables of bars, and one word over and over."""
    rng = random.Random(7)
    rows = []
    for i in range(900):
        bad = i % 4 == 0
        text = prose(rng)
        if bad:
            text = " | ".join(text.split()) if i % 8 else " ".join(w for w in text.split()[:5] for _ in range(9))
        rows.append((i, text, int(not bad)))
    return rows


def test_held_out_documents_are_told_apart(spark, made):
    odd = [(2000, None), (2001, ""), (2002, " \n"), (2003, "x " * 100_000), (None, "the river")]
    docs = spark.createDataFrame([(i, t, "en", "clash") for i, t, _ in made] + [(*o, None, None) for o in odd], SCHEMA)
    labels = spark.createDataFrame([(i, q) for i, _, q in made] + [(1, None), (3, 1), (5000, 0)], "doc_id long, quality int")
    rows = quality.score_quality(docs.repartition(3), labels).collect()
    assert len(rows) == len(made) + len(odd)
    got = {r.doc_id: r for r in rows}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [(got[i].predicted, q) for i, _, q in made if got[i].held_out]
    assert len(held) > 100 and np.mean([p == q for p, q in held]) > 0.97


def test_scores_do_not_depend_on_held_out_labels_or_row_order(spark, made):
    docs = spark.createDataFrame([m[:2] for m in made], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in made], "doc_id long, quality int")
    turned = labels.selectExpr("doc_id", "if(crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0, 1 - quality, quality) AS quality")
    first = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    again = {r.doc_id: r.score for r in quality.score_quality(docs.repartition(5), turned.repartition(2)).collect()}
    assert first == pytest.approx(again, abs=1e-6)


def test_without_documents_or_labels(spark, made):
    docs = spark.createDataFrame([m[:2] for m in made[:9]], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_quality(docs, labels).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), labels).count() == 0
