"""Token ids in compact binary files.

Texts are encoded in ascending ``doc_id`` order, an end id follows each, and
the ids are packed by Simple-8b: each 64-bit word starts with a 4-bit selector
that says how many ids share the other 60 bits. Ids of more than 60 bits are
kept apart as escapes. A file is a Parquet file whose rows are blocks:

========== ===================================================================
file       number of the file in document order
before     ids in this file before the block
doc_ids    documents of the block
lengths    number of ids of each, the end id included
words      packed words, little-endian
escapes    positions and values of ids that don't fit into a word
========== ===================================================================

Blocks decode on their own, a selector at a time for all words, so readers can
start anywhere. A missing text counts as empty and has the end id only.
Repeated rows are encoded as often as they occur.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 16
# How many ids a word holds, and the bits of each; the selector is the place in the list.
PACKINGS = [(1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1)]
_counts = np.array([n for n, _ in PACKINGS])
_bits = np.array([b for _, b in PACKINGS])
BLOCKS = (
    "file int, before long, doc_ids array<long>, lengths array<long>, words binary, "
    "escapes array<struct<at: long, id: long>>"
)
CACHED_WORDS = 1_500_000
TEXTS_AT_ONCE = 500


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words for unsigned 64-bit ids, and the positions of escaped ids."""
    ids = np.concatenate((ids.astype(np.uint64), np.zeros(60, np.uint64)))
    escaped = np.flatnonzero(ids >> np.uint64(60))
    ids[escaped] = 0
    width = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    width[ids >= 1 << 52] = 60  # where rounding to a double could add a bit
    end = len(ids) - 60
    choice, widest, held = np.zeros(end, np.uint8), width, 1
    for selector, (n, bits) in enumerate(PACKINGS):
        if n > held:  # widest[i]: bits that ids i to i+n-1 need
            widest = np.maximum(widest[: len(widest) - (n - held)], widest[n - held :])
            held = n
        choice[widest[:end] <= bits] = selector
    steps, starts, at = _counts[choice].tolist(), [], 0
    while at < end:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = choice[starts].astype(np.uint64)
    words = selectors << np.uint64(60)
    for selector, (n, bits) in enumerate(PACKINGS):
        own = np.flatnonzero(selectors == selector)
        for i in range(n if len(own) else 0):
            words[own] |= ids[starts[own] + i] << np.uint64(i * bits)
    return words, escaped


def unpack(words: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of a block, with 0 for escaped ones."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    held = _counts[selectors]
    starts = np.cumsum(held) - held
    ids = np.zeros(int(held.sum()), np.uint64)
    for selector, (n, bits) in enumerate(PACKINGS):
        own = np.flatnonzero(selectors == selector)
        for i in range(n if len(own) else 0):
            ids[starts[own] + i] = (words[own] >> np.uint64(i * bits)) & np.uint64((1 << bits) - 1)
    return ids[:n_ids]


class TextEncoder:
    """Encodes whole texts with a ``tokenizers`` file.

    Tokenizers that mark word ends drop white space, so a text's ids are those
    of its words one after the other. Each different word is then encoded once
    and looked up from there on. Other tokenizers encode text by text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.by_word = bool(suffix)
        if self.by_word:
            vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.stops = np.zeros(CACHED_WORDS + 1, np.int64)  # word i has ids[stops[i]:stops[i + 1]]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, words: list[bytes], ids: np.ndarray, lengths: np.ndarray) -> None:
        first = len(self.places)
        if first + len(words) >= len(self.stops):
            self.stops = np.concatenate((self.stops, np.zeros(len(self.stops) + len(words), np.int64)))
        start = self.stops[first]
        while start + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[start : start + len(ids)] = ids
        self.stops[first + 1 : first + 1 + len(words)] = start + np.cumsum(lengths)
        self.places.update(zip(words, range(first, first + len(words)), strict=True))

    def _learn(self, words: Iterable[bytes]) -> None:
        """Encode new words, many in one text where their ids can be told apart by the word ends."""
        by_pieces: dict[int, list[bytes]] = {0: [], 1: [], 2: []}
        for word in words:
            text = word.decode("utf-8")
            letters = text.rstrip(string.punctuation)
            # Letters make one piece, and marks after them another.
            by_pieces[(1 + (letters != text)) if letters.isalpha() else 0].append(word)
        for pieces in (1, 2):
            for at in range(0, len(by_pieces[pieces]), 512):
                some = by_pieces[pieces][at : at + 512]
                ids = np.array(self._encode([b" ".join(some).decode("utf-8")])[0], np.uint32)
                ends = np.flatnonzero(self.ends_word[ids]) + 1
                if len(ends) == pieces * len(some):
                    self._add(some, ids, np.diff(ends[pieces - 1 :: pieces], prepend=0))
                else:
                    by_pieces[0] += some
        for at in range(0, len(by_pieces[0]), 1024):
            some = by_pieces[0][at : at + 1024]
            found = self._encode([w.decode("utf-8") for w in some])
            self._add(some, np.array([i for f in found for i in f], np.uint32), np.array([len(f) for f in found]))

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for some in batched(texts, TEXTS_AT_ONCE):
            if not self.by_word:
                yield from (np.array(ids, np.uint32) for ids in self._encode(list(some)))
                continue
            words = [text.encode("utf-8", "replace").split() for text in some]
            if len(self.places) > CACHED_WORDS:
                self._forget()
            self._learn(set(chain.from_iterable(words)).difference(self.places))
            for text in words:
                at = np.fromiter(map(self.places.__getitem__, text), np.int64, len(text))
                starts, lengths = self.stops[at], self.stops[at + 1] - self.stops[at]
                ends = np.cumsum(lengths)
                total = ends[-1] if len(ends) else 0
                yield self.ids[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]


_encoders: dict[str, TextEncoder] = {}  # Spark reuses its Python processes, and words recur


def _block(file: int, before: int, doc_ids: list[int], ids: list[np.ndarray]) -> pd.DataFrame:
    together = np.concatenate(ids)
    words, escaped = pack(together)
    return pd.DataFrame(
        {
            "file": [file],
            "before": [before],
            "doc_ids": [doc_ids],
            "lengths": [[len(i) for i in ids]],
            "words": [words.astype("<u8").tobytes()],
            "escapes": [[{"at": int(i), "id": int(together[i])} for i in escaped]],
        }
    )


def _write_blocks(tokenizer: str, end_id: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = TextEncoder(tokenizer)
        encoder, file = _encoders[tokenizer], TaskContext.get().partitionId()
        before, held, doc_ids, ids = 0, 0, [], []
        for docs in batches:
            encoded = encoder.encode(text or "" for text in docs["text"])
            for doc_id, own in zip(docs["doc_id"], encoded, strict=True):
                ids.append(np.append(own, np.uint32(end_id)))
                doc_ids.append(doc_id)
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield _block(file, before, doc_ids, ids)
                    before, held, doc_ids, ids = before + held, 0, [], []
        if ids:
            yield _block(file, before, doc_ids, ids)

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode all documents into a new ``folder``."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(_write_blocks(tokenizer, end_id), BLOCKS).write.parquet(folder)


def _read_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for blocks in batches:
        for b in blocks.itertuples():
            lengths = np.asarray(b.lengths)
            ids = unpack(np.frombuffer(b.words, "<u8"), int(lengths.sum()))
            for escape in b.escapes:
                ids[escape["at"]] = int(escape["id"])
            ends = np.cumsum(lengths)
            content = ids.astype("<u4")
            yield pd.DataFrame(
                {
                    "doc_id": b.doc_ids,
                    "start": b.start + ends - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(content[e - n : e].tobytes()) for e, n in zip(ends, lengths, strict=True)],
                }
            )


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as the files hold them: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before, over all files.
    """
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    sizes = blocks.groupBy(F.col("file").alias("of")).agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n")
    )
    earlier = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("of", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))  # one row for each file
    return (
        blocks.join(F.broadcast(starts), F.col("file") == F.col("of"))
        .select("doc_ids", "lengths", "words", "escapes", (F.col("first") + F.col("before")).alias("start"))
        .mapInPandas(_read_blocks, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )
