"""Document operators against brute force, on small tables with odd rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import (
    decontamination, exact_dedup, language_id, licenses, mixing, near_dedup, sharding, token_files, toxicity,
)

# The last columns have names that operators might use for their own.
SCHEMA = "doc_id long, text string, lang string, source string, one string, `_part` long, doc int, row int, place int, bits int, size int"


def sentence(rng: random.Random, words: int, stems: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(stems, k=4)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, blanks, a missing text, a long text and a source with most rows."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(3, 80)) for _ in range(60)]
    for text in texts[:20]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts += [text.replace(" ", " \t\n", 2), " ".join(words), " ".join(words[:-1])]
    texts += [None, "", "  \n", "one", "One", sentence(rng, 30_000), "ä ö ß", "..."]
    return [(i, t, "en", None if i % 7 == 0 else "big" if i % 3 else f"s{i % 5}", "x", i, 1, 2, 3, 4, 5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).cache()
    yield docs
    docs.unpersist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_exact_copies(docs, rows, empty):
    normal = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    got = {r.doc_id: r for r in exact_dedup.exact_copies(docs).collect()}
    assert got.keys() == normal.keys()
    for i, text in normal.items():
        same = [j for j, other in normal.items() if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(same), len(same), i == min(same))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_copies(empty).count() == 0


def test_near_copies(docs, rows, empty):
    sets = {}
    for r in rows:
        w = words_of(r[1])
        sets[r[0]] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            linked = [j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
            component[i] = min([component[i], *(component[j] for j in linked)])
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, 4).collect()}
    assert {i: r.component_id for i, r in got.items()} == component
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    kept = near_dedup.drop_near_duplicates(docs, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in component.items() if i == c}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    rng = random.Random(5)
    base = sentence(rng, 60).split()
    texts = []
    for i in range(40):
        words = list(base)
        words[i] = f"own{i}"
        texts.append((i, " ".join(words)))
    got = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 4).collect()
    assert {r.component_id for r in got} == {0}


@pytest.mark.parametrize("block", [1024, 1])
def test_near_copies_that_share_each_band_with_another_text(spark, monkeypatch, block):
    """For each band a text with a smaller id is made of those passages that give both copies their key."""
    monkeypatch.setattr(near_dedup, "BLOCK_SIGNATURES", block, raising=False)
    rng = random.Random(6)
    words = sentence(rng, 100).split()
    runs = [" ".join(words[i : i + 4]) for i in range(97)]
    minima = np.array([near_dedup.minima(near_dedup.shingle_set(run, 4)) for run in runs])
    texts = []
    for band in range(near_dedup.BANDS):
        own = slice(band * near_dedup.ROWS, (band + 1) * near_dedup.ROWS)
        text = ""
        while (near_dedup.minima(near_dedup.shingle_set(text, 4))[own] != minima.min(axis=0)[own]).any():
            text = " ".join(f"{runs[i]} {sentence(rng, 1)}" for i in minima.argmin(axis=0)[own])
        texts.append(text)
    texts += [" ".join(words), " ".join([*words[:-1], "changed"])]
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: min(i, 32) for i in range(34)}


def test_shards(docs, rows, empty):
    got = sorted(sharding.shard_positions(docs, 4).collect())
    assert [r["size"] for r in got] == [len((r[1] or "").encode()) + 8 for r in rows]
    assert [r.text_crc32 for r in got] == [None if r[1] is None else zlib.crc32(r[1].encode()) for r in rows]
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    for s in {r.shard for r in got}:
        assert [r.slot for r in got if r.shard == s] == list(range(sum(r.shard == s for r in got)))
    assert {r.doc_id: r.shard for r in sharding.with_shards(docs, 4).collect()} == {r.doc_id: r.shard for r in got}
    assert sharding.with_shards(empty).count() == 0
    # A shard misses its share by a document at most.
    sizes = [sum(r["size"] for r in got if r.shard == s) for s in range(4)]
    assert max(abs(n - sum(sizes) / 4) for n in sizes) <= max(r["size"] for r in got)


def test_shards_of_large_totals(spark):
    """The last and smallest of many documents is still in the last shard."""
    for total in (1000, 30 * 2**30, 10**14 + 7, 10**17):
        middles = [8, total - 1, total, total + 1, 2 * total - 8, 2 * total - 1]
        rows = spark.createDataFrame([(m,) for m in middles], "middle long").select(sharding.shard_of(F.col("middle"), total, 24))
        assert [r[0] for r in rows.collect()] == [m * 24 // (2 * total) for m in middles]



def test_mix(docs, rows, empty):
    got = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r["size"] for r in got} == {r[0]: len(words_of(r[1])) for r in rows}
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in got))
    assert all(r.target <= 3 * r.source_size + 1e-6 and r.taken <= 3 * r["size"] for r in got)
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(3)).collect())
    copies = {r.doc_id: r.copies for r in got if r.copies}
    taken = [r.doc_id for r in mixing.take_mix(docs).collect()]
    assert {i: taken.count(i) for i in taken} == copies
    assert mixing.take_mix(docs).columns == docs.columns
    # Each source's words come near its target: within its longest document and one of the last taken.
    longest = max(r["size"] for r in got)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in got if r.source == source) - target) <= 2 * longest
    assert mixing.take_mix(empty).count() == 0


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    for ids in (
        np.zeros(0, np.uint64),
        np.zeros(200, np.uint64),
        rng.integers(0, 50_000, 5000).astype(np.uint64),
        2 ** rng.integers(0, 60, 3000).astype(np.uint64),
        np.array([2**60 - 1, 2**60, 5, 2**63], np.uint64),
    ):
        words, escaped = token_files.pack(ids)
        back = token_files.unpack(words, len(ids))
        back[escaped] = ids[escaped]
        assert (back == ids).all()


def test_token_files(spark, docs, rows, tmp_path):
    import os

    from tokenizers import Tokenizer

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        token_files.write_token_files(docs, f"{tmp_path}/{name}", path, end_id=2)
        got = sorted(token_files.read_token_index(spark, f"{tmp_path}/{name}").collect())
        start, tokenizer = 0, Tokenizer.from_file(path)
        for r, (doc_id, text, *_) in zip(got, rows, strict=True):
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            assert r == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            start += len(ids)


def test_toxic_documents_are_found(spark):
    rng = random.Random(8)
    made = []
    for i in range(400):
        bad = i % 4 == 0
        text = sentence(rng, 40) + (" awfulword dreadfulterm" if bad else "")
        made.append((i, text, int(i % 3 > 0), int(bad)))
    docs = spark.createDataFrame([m[:2] for m in made] + [(900, None), (901, ""), (902, "fine awfulword dreadfulterm")], "doc_id long, text string")
    labels = spark.createDataFrame([(m[0], m[2], m[3]) for m in made[:300]], "doc_id long, quality int, toxic int")
    toxic = {r.doc_id for r in toxicity.label_documents(docs, labels).where("toxic").collect()}
    assert toxic == {m[0] for m in made if m[3]} | {902}
    assert {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()} == {m[0] for m in made if not m[3]} | {900, 901}


def test_languages(spark):
    rng = random.Random(9)
    stems = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    made = [(i, sentence(rng, 30, stems[lang]), lang) for i, lang in enumerate(list(stems) * 60)]
    docs = spark.createDataFrame([*made, (900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in made)
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i in got)
    assert got[900].lang_pred == got[901].lang_pred == "und"


def test_benchmark_items_are_found(spark):
    rng = random.Random(10)
    items = [(i, f"{sentence(rng, 20)}. {sentence(rng, 6)}.") for i in range(30)] + [(90, None), (91, "the")]
    docs = [(i, f"{sentence(rng, 50)} {items[i][1]} {sentence(rng, 300)}") for i in range(30)]
    docs += [(100 + i, sentence(rng, 200)) for i in range(30)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(30)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == 32
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 62


def test_one_word_answers_are_found_with_punctuation_around_them(spark):
    rng = random.Random(12)
    items = [(i, f"{sentence(rng, 12)}? {sentence(rng, 1)}.") for i in range(5)]
    around = [('"', '"'), ("(", ")"), ("\u201c", "\u201d,"), ("__", "__"), ("", "!!&&")]
    docs = [(i, f"{sentence(rng, 9)} {a}{items[i][1]}{b} {sentence(rng, 9)}") for i, (a, b) in enumerate(around)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.answer) for r in found} == {(i, i, 1.0) for i in range(5)}
    assert len(decontamination._words("2 + 2 = ?")) == 5


def test_search_equals_full_scores():
    rng = random.Random(11)
    index = decontamination.build_index([(i, sentence(rng, 12, "abc")) for i in range(50)])
    bounds = index.block_highest()
    for _ in range(50):
        terms = sorted(rng.sample(range(len(index.terms)), 20))
        scores = np.zeros(50)
        for t in terms:
            own = slice(index.starts[t], index.starts[t + 1])
            scores[index.items[own]] += index.weights[own]
        found = decontamination._wand(index, bounds, terms, 0.3)
        assert found == pytest.approx({i: s for i, s in enumerate(scores) if s >= 0.3})


def test_licenses(spark):
    texts = [
        "Some words.\nReleased under the MIT License.",
        "no end\n\nLicensed under the Apache\nLicense, Version 2.0.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
        "We talk about the license. Nothing else.",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license, r.version) for r in licenses.scan_licenses(docs).collect()}
    assert got == {(0, "MIT", None), (1, "Apache", "2.0"), (2, "BSD-2-Clause", None)}


def test_licenses_in_comments(spark):
    def wrapped(name: str, mark: str) -> str:
        return "\n".join(f"{mark} {line}" for line in textwrap.wrap(name, 60))

    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
        "License as published by the Free Software Foundation; either version {} of the License, or (at your option) "
        "any later version."
    )
    mpl = (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    )
    isc = licenses.SENTENCES["isc-grant"].capitalize() + "."
    texts = [
        "/*\n" + wrapped(licenses.SENTENCES["mit-grant"].capitalize() + ":", " *") + "\n */\nint x;",
        wrapped(gnu.format("General", "2"), "#"),
        wrapped(gnu.format("Lesser General", "2.1"), "//"),
        wrapped(gnu.format("Affero General", "3").replace("Foundation;", "Foundation,"), "--"),
        wrapped(mpl, "//"),
        wrapped(isc, ";;"),
        "# This is free and unencumbered software released into the\n# public domain.",
        "Licensed under CC BY-NC-SA 4.0.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.license, r.version) for r in licenses.scan_licenses(docs).collect())
    assert got == [
        (0, "MIT", None), (1, "GPL", "2"), (2, "LGPL", "2.1"), (3, "AGPL", "3"), (4, "MPL", "2.0"), (5, "ISC", None),
        (6, "Unlicense", None), (7, "CC-BY-NC-SA", "4.0"),
    ]


def test_licenses_between_long_runs_of_one_character(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    runs = [" ", "\n", "-", "*", "#", ".", "1.", "/", " \n", "a ", "!"]
    texts = [f"x{run * (1_000_000 // len(run))}x\n\n{notice}\n\n{run * 1000}" for run in runs]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    begin = time.monotonic()
    got = sorted((r.doc_id, r.license, r.version) for r in licenses.scan_licenses(docs).collect())
    assert got == [(i, "Apache", "2.0") for i in range(len(runs))]
    assert time.monotonic() - begin < 60


def test_a_benchmark_searched_in_parts_gives_the_same_hits(spark, monkeypatch):
    rng = random.Random(14)
    items = [(i, f"{sentence(rng, rng.randint(8, 30), 'abc')}. {sentence(rng, 3, 'abc')}.") for i in range(60)]
    texts = []
    for i, item in items:
        words = item.split()
        texts.append((i, " ".join([sentence(rng, 40, "abc"), *words[: len(words) - i % 9], sentence(rng, 20, "abc")])))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(tuple, decontamination.find_leaks(docs, benchmark).collect()))
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 2000)
    parts = sorted(map(tuple, decontamination.find_leaks(docs, benchmark).collect()))
    assert len(whole) >= 30 and [r[:2] for r in parts] == [r[:2] for r in whole]
    assert np.allclose([r[2:] for r in parts], [r[2:] for r in whole])


def test_items_of_few_words_must_be_a_whole_sentence(spark):
    items = [(1, "What is water?"), (2, "Yes"), (3, "..."), (4, "")]
    texts = ["We ask what is water here.", "Hello. What is WATER? Nothing.", "one\n'yes'\ntwo", "yes and no", "...", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (4, 3)]
