"""Aligned token ids against a plain search for overlapping tokens, on texts made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from churnwise.llm import token_alignment
from churnwise.llm.token_alignment import ByteTokens, PieceTokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "An unbelievably transcendental sentence, isn't it?",
    "An unbelievably transcendental sentence, isn't it?",
    "  two  spaces\tand\n\nlines  ",
    "naïve café 日本語 \U0001f600 <|endoftext|> </s> <0x41>",
    "a ▁ b",
    "",
    None,
    " ",
    "x" * 500,
]


def spans(spelling: list[bytes], ids: list[int]) -> list[tuple[int, int, int]]:
    found, at = [], 0
    for i in ids:
        found.append((i, at, at + len(spelling[i])))
        at = found[-1][2]
    return found


def expected(texts: list[str | None]) -> list[tuple]:
    sides = ByteTokens(FILES[0]), PieceTokens(FILES[1])
    aligned = []
    for text in texts:
        ids = [s.encode(text).tolist() if text else [] for s in sides]
        if text and any(b"".join(s.spelling[i] for i in own) != f" {text}".encode() for s, own in zip(sides, ids)):
            ids = [[], []]
        a, b = (spans(s.spelling, own) for s, own in zip(sides, ids))
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        groups, begin = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(t[0]) for t in side if begin < t[2] <= end) for side in (a, b)))
            begin = end
        aligned.append((len(a), len(b), links, groups))
    documents = Counter(pair for _, _, links, _ in aligned for pair in set(links))
    best = {}
    for (a, _), n in documents.items():
        best[a] = max(n, best.get(a, 0))
    return [
        (i, n_a, n_b, len(groups), len(links), sum(documents[p] == best[p[0]] for p in links),
         sum(documents[p] for p in links), ";".join(groups))
        for i, (n_a, n_b, links, groups) in enumerate(aligned)
    ]


@pytest.mark.parametrize("block", [token_alignment.BLOCK_BYTES, 60])
def test_alignment_equals_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block)
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices("aeé .,'\n1Z", k=rng.randint(1, 90))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pair int")
    got = sorted(map(tuple, token_alignment.align_tokenizers(docs.repartition(3), *FILES).collect()))
    want = expected(texts)
    assert got == want
    assert want[4][1:] == (0, 0, 0, 0, 0, 0, "")  # the text holds the character that stands for a space
    assert token_alignment.align_tokenizers(docs.limit(0), *FILES).count() == 0


def test_a_missing_id_stays_missing_and_repeated_ones_are_kept(spark):
    docs = spark.createDataFrame([(None, "one two"), (7, "one"), (7, "one")], "doc_id long, text string")
    got = token_alignment.align_tokenizers(docs, *FILES).collect()
    assert sorted((r.doc_id or 0, r.n_links) for r in got) == [(0, 2), (7, 1), (7, 1)]


def test_slices_of_a_long_text_give_the_same_ids(monkeypatch):
    text = " ".join(TEXTS[:4]) * 20
    sides = ByteTokens(FILES[0]), PieceTokens(FILES[1])
    whole = [s.encode(text) for s in sides]
    monkeypatch.setattr(token_alignment, "SLICE", 50)
    assert all((s.encode(text) == w).all() for s, w in zip(sides, whole))


def test_pointers_reach_the_end_of_long_groups():
    # Tokens of two bytes that never end together before byte 1001.
    ends_a, ends_b = np.append(np.arange(2, 1001, 2), 1001), np.arange(1, 1002, 2)
    assert set(token_alignment.group_ends(ends_a, ends_b)) == {len(ends_a) - 1}


def test_ids_are_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    library, own, rng = Tokenizer.from_file(FILES[0]), ByteTokens(FILES[0]), random.Random(9)
    library.encode_special_tokens = True
    parts = ["a", "The", " ", "  ", "\n", "é", "日", "1", "½", "'s", "!", "\u3000", "\xa0", "<|endoftext|>", "\U0001f600", "\x1c"]
    for text in [t for t in TEXTS if t] + ["".join(rng.choices(parts, k=30)) for _ in range(500)] + [" " * 100_000, "\n" * 9999]:
        assert own.encode(text).tolist() == library.encode(f" {text}", add_special_tokens=False).ids
