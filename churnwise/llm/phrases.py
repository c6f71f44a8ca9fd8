"""Frequent phrases whose words belong together, by language.

Texts are cut into pieces at punctuation and line ends, and phrases of two to
four words are counted within pieces. Most different phrases occur once, so
counting them all would shuffle more than the texts. Two passes avoid that:

1. Phrases are dealt to parts by a hash. Each task summarises the phrases of
   its texts, and the summaries of a part are merged by the rule of Misra and
   Gries: when more counters are held than the part's phrases divided by the
   wanted frequency, all are lowered together and those at zero go. They are
   lowered by less than the wanted frequency in all, so each frequent phrase
   keeps a counter, however common others are.
2. Phrases with a counter left are counted exactly.

A phrase is scored where it is weakest. Cut after its first words, its score is
the number of its occurrences over those of its two parts. A phrase that lies
in a longer one most of the time says nothing new and is left out.

A missing text counts as empty and a missing language as ``und``. Letters A-Z
are taken in lower case. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.text_hashing import BYTE_VALUES, hash_words, scramble, shingle_hashes
from churnwise.llm.workspace import Workspace

LONGEST = 4  # words
LEAST = 30
SHOWN = 2000
SCALE = 2_000_000
CONTAINED_PERCENT = 80
CHUNK_BYTES = 3 << 20  # texts of one language that are counted together
PART_BYTES = 8 << 20  # text for each part of the phrases
BITS_PER_PHRASE = 32  # of the bitmap that the second pass looks phrases up in
BITMAP_BITS = 20, 30  # its smallest and largest size as powers of two, 128 MB at most
ROW_SHIFT = 15  # a row of bitmap_construct_agg holds 2**15 bits

PIECE_ENDS = [*b".,;:!?\n\x0b\x0c\r"]
_values = BYTE_VALUES.copy()
_values[PIECE_ENDS] = 0
_ends_piece = np.isin(np.arange(256), PIECE_ENDS)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language together, with a line end between them."""
    for docs in batches:
        for lang, texts in docs.groupby("lang")["text"]:
            held, size = [], 0
            for text in texts:
                held.append(text.encode("utf-8", "replace").lower())
                size += len(held[-1])
                if size >= CHUNK_BYTES:
                    yield lang, b"\n".join(held)
                    held, size = [], 0
            if held:
                yield lang, b"\n".join(held)


class _Phrases:
    """All phrases of a chunk, single words included."""

    def __init__(self, lang: str, text: bytes):
        self.text, data = text, np.frombuffer(text, np.uint8)
        self.words, self.starts, self.ends = hash_words(data, _values)
        self.piece = np.searchsorted(np.flatnonzero(_ends_piece[data]), self.starts)
        self.seed = np.frombuffer(hashlib.blake2b(lang.encode("utf-8"), digest_size=8).digest(), np.uint64)[0]

    def of_length(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the phrases of ``n`` words, and the first word of each."""
        if len(self.words) < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        first = np.flatnonzero(self.piece[: len(self.piece) - n + 1] == self.piece[n - 1 :])
        return scramble(shingle_hashes(self.words, n)[first] + self.seed), first

    def spelling(self, first: int, n: int) -> str:
        return b" ".join(self.text[self.starts[first] : self.ends[first + n - 1]].split()).decode("utf-8")


def _summarise(parts: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Phrases of each chunk by part: half of each hash, and its occurrences."""
        for lang, text in _chunks(batches):
            phrases = _Phrases(lang, text)
            hashes = np.concatenate([phrases.of_length(n)[0] for n in range(1, LONGEST + 1)])
            part = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(parts)
            keys, counts = np.unique(part << np.uint64(32) | hashes >> np.uint64(32), return_counts=True)
            stops = np.searchsorted(keys >> np.uint64(32), np.arange(1, parts))
            yield pd.DataFrame(
                {
                    "part": np.arange(parts),
                    "keys": [k.astype("<u4").tobytes() for k in np.split(keys, stops)],
                    "counts": [c.astype("<u4").tobytes() for c in np.split(counts, stops)],
                }
            )

    return summarise


def merge_summaries(summaries: list[tuple[np.ndarray, np.ndarray]], least: int) -> np.ndarray:
    """Keys that may occur ``least`` times over all summaries (keys, counts); none that does is missing."""
    capacity = int(sum(counts.sum() for _, counts in summaries)) // least + 1
    keys, counts, lowered = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    waiting, size = [], 0
    for i, summary in enumerate(summaries, 1):
        waiting.append(summary)
        size += len(summary[0])
        if size < capacity and i < len(summaries):
            continue
        keys, place = np.unique(np.concatenate([keys, *(k for k, _ in waiting)]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, *(c for _, c in waiting)])).astype(np.int64)
        waiting, size = [], 0
        if len(keys) > capacity:
            down = np.partition(counts, -capacity - 1)[-capacity - 1]
            lowered += int(down)
            keys, counts = keys[counts > down], counts[counts > down] - down
    return keys[counts + lowered >= least]


def _merge(least: int):
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        summaries = [(np.frombuffer(k, "<u4"), np.frombuffer(c, "<u4")) for k, c in zip(rows["keys"], rows["counts"], strict=True)]
        return pd.DataFrame({"key": merge_summaries(summaries, least).astype(np.int64)})

    return merge


def _count(bitmap: np.ndarray):
    bits = np.uint64(len(bitmap) * 8 - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Occurrences of the phrases in the bitmap, and of all words as the phrase ''."""
        for lang, text in _chunks(batches):
            phrases = _Phrases(lang, text)
            found, times = [""], [len(phrases.words)]
            for n in range(1, LONGEST + 1):
                hashes, first = phrases.of_length(n)
                bit = hashes >> np.uint64(32) & bits
                held = bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 != 0
                _, at, counts = np.unique(hashes[held], return_index=True, return_counts=True)
                found += [phrases.spelling(i, n) for i in first[held][at].tolist()]
                times += counts.tolist()
            yield pd.DataFrame({"lang": lang, "phrase": found, "n": times})

    return count


def _bitmap(candidates: DataFrame) -> np.ndarray:
    """A bit for each candidate, in an array of bounded size."""
    wanted = candidates.count() * BITS_PER_PHRASE
    bits = 1 << min(max(wanted.bit_length(), BITMAP_BITS[0]), BITMAP_BITS[1])
    bit = F.col("key").bitwiseAND(bits - 1)
    rows = (
        candidates.groupBy(F.shiftright(bit, ROW_SHIFT).alias("row"))
        .agg(F.bitmap_construct_agg(bit.bitwiseAND((1 << ROW_SHIFT) - 1)).alias("bits"))
        .collect()
    )
    bitmap = np.zeros((bits >> ROW_SHIFT, 1 << ROW_SHIFT >> 3), np.uint8)
    for row, found in rows:
        bitmap[row] = np.frombuffer(found, np.uint8)
    return bitmap.reshape(-1)


def count_phrases(work: Workspace, docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Exact counts of phrases and words that occur ``least`` times: lang, phrase, n.

    The phrase '' stands for all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    candidates = work.store(
        texts.mapInPandas(_summarise(parts), "part long, keys binary, counts binary")
        .groupBy("part")
        .applyInPandas(_merge(least), "key long")
    )
    counted = texts.mapInPandas(_count(_bitmap(candidates)), "lang string, phrase string, n long")
    return work.store(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(f"n >= {least} OR phrase = ''"))


def mine_phrases(docs: DataFrame, least: int = LEAST, shown: int = SHOWN) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut,
    and ``n`` all words of the language. ``score`` is 2,000,000 a / (l + r),
    rounded down; it is 1,000,000 where the parts never occur apart.
    """
    with Workspace(docs.sparkSession, "phrases") as work:
        counted = count_phrases(work, docs, least)
        words = F.split("phrase", " ")
        phrases = counted.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

        def part(first: int | Column, length: Column) -> Column:
            return F.array_join(F.slice("words", first, length), " ")

        # A longer phrase contains this one through one that is a word longer and no rarer.
        inner = phrases.where(F.size("words") > 2).select(
            F.col("lang").alias("of_lang"),
            F.explode(F.array(part(1, F.size("words") - 1), part(2, F.size("words") - 1))).alias("of"),
            F.col("a").alias("longer"),
        )
        inner = inner.groupBy("of_lang", "of").agg(F.max("longer").alias("longer"))
        own = phrases.join(inner, (F.col("lang") == F.col("of_lang")) & (F.col("phrase") == F.col("of")), "left").where(
            F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * CONTAINED_PERCENT)
        )
        cuts = own.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
        cuts = cuts.select(
            "lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"),
            part(F.col("k") + 1, F.size("words")).alias("right"),
        )
        for side, name in (("left", "l"), ("right", "r")):
            of_part = counted.select(F.col("lang").alias("of_lang"), F.col("phrase").alias("of"), F.col("n").alias(name))
            cuts = cuts.join(of_part, (F.col("lang") == F.col("of_lang")) & (F.col(side) == F.col("of"))).drop("of_lang", "of")
        score = F.expr(f"CAST(a AS DECIMAL(20, 0)) * {SCALE} DIV (l + r)")
        weakest = (
            cuts.groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        )
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
        best = weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= shown)
        total = counted.where("phrase = ''").select(F.col("lang").alias("of_lang"), "n")
        return work.result(
            best.join(total, F.col("lang") == F.col("of_lang")).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )
