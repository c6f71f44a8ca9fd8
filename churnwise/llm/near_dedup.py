"""Near-duplicate groups by b-bit MinHash.

Each document is a set of word shingles. Documents with the same set are
merged first, so thousands of copies cost as much as one. For the others:

1. ``HASHES`` minima over the set give ``BANDS`` band keys for candidates and
   a signature that keeps ``BITS`` low bits of each minimum, as bit planes.
2. In each band, the signatures of documents that share a key are compared.
   Two are linked if they agree often enough, after correction for chance, to
   reach a bound well below the threshold. All are compared with the first
   one; where some differ from it, every two are compared, in blocks.
3. What is still connected is compared exactly on the full sets, within blocks
   of bounded size: a group too large for one task is cut into blocks, and
   each two blocks meet in one task. Only links that join groups are returned.

Two documents at the threshold of 0.8 share a key in some band with
probability 1 - (1 - 0.8**4)**32, which misses one pair in 20 million.

Documents without words are linked with nothing. Rows without ``doc_id`` are
too, and have no component. Rows that share a ``doc_id`` count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.marks import split_by_mark
from churnwise.llm.text_hashing import scramble, shingle_hashes, word_hashes
from churnwise.llm.workspace import Workspace

HASHES, BANDS, BITS = 128, 32, 2
ROWS = HASHES // BANDS
SLACK = 0.2  # estimates that far below the threshold still go to the exact step: over 4 standard errors
BLOCK_SHINGLES = 400_000  # full sets that one side of a comparison holds
DOCUMENT_COST = 200  # counted for each document besides its shingles
BLOCK_SIGNATURES = 1024  # signatures that one side of a comparison holds
TASK_SIGNATURES = 20_000  # small comparisons share a task up to about as many

_seeds = scramble(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
_factors, _offsets = _seeds[:HASHES].astype(np.uint32) | np.uint32(1), _seeds[HASHES:].astype(np.uint32)


def shingle_set(text: str | None, k: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(text), k))


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 2048):
        part = low[i : i + 2048]
        np.minimum(least, (_factors[:, None] * part + _offsets[:, None]).min(axis=1), out=least)
    return least


def _signatures(k: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            least = np.zeros((len(docs), HASHES), np.uint32)
            sizes, sets = [], []
            for i, text in enumerate(docs["text"]):
                shingles = shingle_set(text, k)
                sizes.append(len(shingles))
                sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                if len(shingles):
                    least[i] = minima(shingles)
            mixed = scramble(least.astype(np.uint64))
            keys = np.zeros((len(docs), BANDS), np.uint64)
            for r in range(ROWS):
                keys = scramble(keys * np.uint64(31) + mixed[:, r::ROWS] + np.arange(BANDS, dtype=np.uint64))
            planes = [np.packbits((mixed >> np.uint64(b)) & np.uint64(1) != 0, axis=1).view(np.int64) for b in range(BITS)]
            yield pd.DataFrame(
                {
                    "doc_id": docs["doc_id"],
                    "n_shingles": sizes,
                    "set_hash": sets,
                    "signature": list(np.hstack(planes)),
                    "bands": list(keys.view(np.int64)),
                }
            )

    return sign


def estimated_similarity(one: Column, other: Column) -> Column:
    """Jaccard similarity from two packed signatures, corrected for bits that agree by chance."""
    words = HASHES // 64
    differ = F.lit(0)
    for w in range(words):
        unequal = F.lit(0).cast("long")
        for b in range(BITS):
            unequal = unequal.bitwiseOR(one[b * words + w].bitwiseXOR(other[b * words + w]))
        differ = differ + F.bit_count(unequal)
    return _without_chance(differ)


def _without_chance(differ: Column | np.ndarray) -> Column | np.ndarray:
    """Jaccard similarity from the number of hashes whose kept bits differ."""
    chance = 0.5**BITS
    return (1 - differ / HASHES - chance) / (1 - chance)


def _first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the index of the first one that a chain leads to."""
    np.fill_diagonal(linked, True)
    first = np.arange(len(linked))
    while True:
        nearest = np.array([first[row].min() for row in linked])
        if (nearest == first).all():
            return first
        first = nearest


def _groups_of_similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first one that a chain of similar sets leads to."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[shingle] > 1  # others add nothing to an intersection
    owner, shingle = owner[shared], (np.cumsum(count > 1) - 1)[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((len(sets), len(sets)), np.float32 if sizes.max() < 1 << 24 else np.float64)  # whole numbers stay exact
    columns = 4096
    edges = np.searchsorted(shingle, np.arange(0, (shingle[-1] if len(shingle) else 0) + columns + 1, columns))
    for c, (i, j) in enumerate(zip(edges, edges[1:], strict=False)):
        if i < j:
            members, row = np.unique(owner[i:j], return_inverse=True)
            has = np.zeros((len(members), columns), np.float32)
            has[row, shingle[i:j] - c * columns] = 1
            common[np.ix_(members, members)] += has @ has.T
    # 100 * common >= percent * union, a row at a time
    return _first_linked(
        np.array([(100 + percent) * c.astype(np.int64) >= percent * (size + sizes) for c, size in zip(common, sizes, strict=True)])
    )


def _compare_signatures(least: float):
    def compare(docs: pd.DataFrame) -> pd.DataFrame:
        """Links that join similar documents of each band key."""
        docs = docs.sort_values(["key", "doc_id"])
        ids, keys = docs["doc_id"].to_numpy(), docs["key"].to_numpy()
        planes = np.stack(docs["signature"].to_list()).view(np.uint64).reshape(len(docs), BITS, -1)
        first = np.arange(len(ids))
        edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        for begin, end in zip(edges, edges[1:], strict=False):
            own = planes[begin:end]
            differ = [
                np.bitwise_count(np.bitwise_or.reduce(own[i : i + 64, None] ^ own, axis=2)).sum(axis=2)
                for i in range(0, len(own), 64)
            ]
            first[begin:end] = begin + _first_linked(_without_chance(np.concatenate(differ)) >= least)
        linked = first != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]}).drop_duplicates()

    return compare


def _compare(k: int, percent: int):
    def compare(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values("doc_id")
        first = _groups_of_similar([shingle_set(t, k) for t in docs["text"]], percent)
        ids = docs["doc_id"].to_numpy()
        linked = first != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})

    return compare


def _blocks(members: DataFrame) -> DataFrame:
    """Deal each group (doc_id, component, n_shingles) to tasks so that any two members meet in one."""
    cost = F.sum(F.col("n_shingles") + DOCUMENT_COST)
    parts = members.groupBy(F.col("component").alias("of")).agg(F.ceil(cost / BLOCK_SHINGLES).cast("int").alias("parts"))
    return _meetings(members.join(parts, F.col("component") == F.col("of"))).select("doc_id", "component", "i", "j")


def _meetings(members: DataFrame) -> DataFrame:
    """Cut each group into ``parts`` and name the tasks (i, j) of each member."""
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0)))
    # With several parts a task holds two of them, and the pair (i, i) is part of every other.
    others = F.when(F.col("parts") == 1, others).otherwise(F.array_remove(others, F.col("part")))
    return (
        members.withColumn("part", part)
        .withColumn("other", F.explode(others))
        .select("*", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )


def _likely_links(work: Workspace, signed: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all documents with a band key in common and an estimate of ``least`` or more."""
    keys = signed.select("doc_id", F.explode("bands").alias("key"))
    leaders = work.store(
        keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    shared = keys.join(leaders, "key").where("doc_id <> leader")
    signature = signed.select("doc_id", "signature")
    compared = work.store(
        shared.select("doc_id", "leader")
        .distinct()
        .join(signature, "doc_id")
        .join(signature.select(F.col("doc_id").alias("leader"), F.col("signature").alias("of_leader")), "leader")
        .select(
            "doc_id", "leader", (estimated_similarity(F.col("signature"), F.col("of_leader")) >= least).alias("similar")
        )
    )
    # Where all are similar to the first one, its links join them already.
    mixed = work.store(
        shared.where("n > 2")
        .join(compared.where("NOT similar"), ["doc_id", "leader"], "left_semi")
        .select("key", "n")
        .distinct()
    )
    tasks = (mixed.agg(F.sum("n")).first()[0] or 0) // TASK_SIGNATURES + 1
    parts = mixed.select("key", F.ceil(F.col("n") / BLOCK_SIGNATURES).cast("int").alias("parts"))
    among = (
        _meetings(keys.join(parts, "key").join(signature, "doc_id"))
        .select("doc_id", "signature", "key", F.pmod("key", F.lit(tasks)).alias("task"), "i", "j")
        .groupBy("task", "i", "j")
        .applyInPandas(_compare_signatures(least), "a long, b long")
    )
    return compared.where("similar").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).union(among)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their shingle sets share at least ``percent``
    of their union; ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    texts = docs.select("doc_id", "text")
    with Workspace(docs.sparkSession, "near-duplicates") as work:
        signed = work.store(
            texts.mapInPandas(
                _signatures(shingle_words),
                "doc_id long, n_shingles long, set_hash binary, signature array<long>, bands array<long>",
            )
        )
        sets = work.store(
            signed.where("set_hash IS NOT NULL AND doc_id IS NOT NULL")
            .groupBy("set_hash")
            .agg(F.min("doc_id").alias("first_id"))
        )
        firsts = work.store(
            signed.join(sets.select("set_hash", F.col("first_id").alias("doc_id")), ["set_hash", "doc_id"], "left_semi")
        )
        groups = connected_components(work, _likely_links(work, firsts, percent / 100 - SLACK))
        members = work.store(
            groups.select(F.col("node").alias("doc_id"), "component").join(firsts.select("doc_id", "n_shingles"), "doc_id")
        )
        likely, _ = split_by_mark(texts, "doc_id", members.select("doc_id"))
        links = (
            likely.join(_blocks(members), "doc_id")
            .groupBy("component", "i", "j")
            .applyInPandas(_compare(shingle_words, percent), "a long, b long")
        )
        merged = connected_components(work, links)
        component = sets.join(merged, F.col("first_id") == F.col("node"), "left").select(
            "set_hash", F.coalesce("component", "first_id").alias("component_id")
        )
        # Documents without words have no set; a key of their own spreads them.
        key = F.coalesce("set_hash", F.col("doc_id").cast("string").cast("binary"))
        found = signed.select("doc_id", "n_shingles", key.alias("set_hash")).join(work.store(component), "set_hash", "left")
        component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        return work.result(
            found.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                F.col("doc_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Documents without those that a near copy with a smaller ``doc_id`` leads to."""
    dropped = near_duplicates(docs, shingle_words, percent).where("NOT kept").select(F.col("doc_id").alias("dropped_id"))
    marked, others = split_by_mark(docs, "doc_id", dropped)
    packed = marked.select(F.struct("*").alias("doc"))
    return packed.join(dropped, F.col("doc.doc_id") == F.col("dropped_id"), "left_anti").select("doc.*").union(others)
