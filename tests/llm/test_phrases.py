"""Frequent phrases against plain counting, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from churnwise.llm import phrases, text_hashing


def expected(rows, least: int, shown: int) -> list[tuple]:
    counts, words = {}, Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            own.update(tuple(found[i : i + n]) for n in range(1, 5) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            longer = [q for q, n in candidates.items() if len(q) > len(p) and 100 * n >= 80 * a]
            if any(q[i : i + len(p)] == p for q in longer for i in range(len(q) - len(p) + 1)):
                continue
            cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:shown], 1):
            out.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    vocabulary = ["New", "york", "Times", "of", "the", "é x", "a", "b", "|", "ÄB"]
    made = []
    for i in range(300):
        words = []
        for _ in range(rng.randint(0, 60)):
            words += rng.choice([["new", "York", "times"], ["of", "the"], [rng.choice(vocabulary)]])
            words[-1] += rng.choice(["", "", "", ".", ",\t", "\n", "?!"])
        made.append((i, rng.choice([" ", "  ", "\t"]).join(words), rng.choice(["en", "en", "en", "de", None, "und"])))
    return [*made, (900, None, "en"), (901, "", None), (902, "x y " * 3000, "fr"), (903, " . ", "it")]


@pytest.mark.parametrize("chunk,part", [(phrases.CHUNK_BYTES, phrases.PART_BYTES), (500, 3000)])
def test_phrases_equal_plain_counting(spark, rows, monkeypatch, chunk, part):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(phrases, "PART_BYTES", part)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, n int").repartition(4)
    for least, shown in ((30, 2000), (5, 7)):
        assert sorted(map(tuple, phrases.mine_phrases(docs, least, shown).collect())) == expected(rows, least, shown)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_merged_summaries_keep_each_frequent_key():
    rng = np.random.default_rng(3)
    summaries = []
    for _ in range(60):
        # A key with a third of all occurrences, some near the limit, and many that occur once.
        drawn = np.concatenate((np.zeros(300), rng.integers(1, 40, 12), rng.integers(100, 1 << 30, 600))).astype(np.uint32)
        summaries.append(np.unique(drawn, return_counts=True))
    total = Counter()
    for keys, counts in summaries:
        total.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    for least in (2, 15, 30):
        found = set(phrases.merge_summaries(summaries, least).tolist())
        assert found >= {k for k, n in total.items() if n >= least}
    assert len(found) < 200


def test_words_hash_alike_in_slices_of_any_size(monkeypatch):
    rng = random.Random(5)
    text = "".join(rng.choices("abÄ .\n", (9, 9, 3, 2, 1, 1), k=3000)) + "z" * 500
    whole = text_hashing.hash_words(text_hashing.text_bytes(text))
    beginnings = text_hashing.word_hashes(text, 4)
    words = text.encode().lower().split()
    assert [text.encode()[a:b].lower() for a, b in zip(*whole[1:], strict=True)] == words
    assert len(set(whole[0].tolist())) == len(set(words))
    assert len(set(beginnings.tolist())) == len({w[:4] for w in words})
    for size in (1, 7, 64):
        monkeypatch.setattr(text_hashing, "SLICE", size)
        assert all((a == b).all() for a, b in zip(text_hashing.hash_words(text_hashing.text_bytes(text)), whole, strict=True))
        assert (text_hashing.word_hashes(text, 4) == beginnings).all()
