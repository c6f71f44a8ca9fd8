"""Alignment of the token ids that two tokenizers give the same text.

Models with different tokenizers can be compared, or taught by one another,
where their tokens are known to cover the same bytes. Each text is encoded
twice: by a byte-level vocabulary (A) and by a sentence-piece vocabulary (B).
A link is a token of A and one of B that share bytes. A group is the shortest
run of linked tokens that ends at the same byte on both sides.

Groups are found by pointer jumping. Every token points to the overlapping
token that reaches farthest right. Replacing each pointer by its target's
pointer doubles the distance, so after a few steps every token points to the
last token of its group. All documents of a block are done at once, because
documents, too, end at the same byte on both sides.

How strongly two ids belong together is the number of documents, over the whole
table, that hold them linked. Blocks count their own documents first and list
each pair of ids once; the totals go back to the blocks in the same way.

A missing or empty text has no tokens. Neither has one whose tokens don't spell
it, for instance one with the character that stands for a space in B. Long
texts are encoded in slices, cut at spaces that no token crosses. Rows that
share a ``doc_id`` are documents of their own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.workspace import Workspace

BLOCK_BYTES = 4 << 20  # text that is aligned at once; a longer document is a block of its own
SLICE = 1 << 18  # characters
SPACE_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")
PIECE_SPACE = "▁"
# How byte-level vocabularies of this family cut texts before they merge bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A link is a number: the place of its two ids in the block's list of pairs, then three marks.
ENDS_A, ENDS_B, ENDS_GROUP, MARKS = 1, 2, 4, 3


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _slices(text: str) -> Iterator[str]:
    """Parts of a text; each but the first begins with a space between two words."""
    begin = 0
    while cut := SPACE_BETWEEN_WORDS.search(text, begin + SLICE):
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:]


class ByteTokens:
    """Ids of a byte-level vocabulary for a space and the text.

    The file is one of the ``tokenizers`` library. ``tiktoken`` gives the same
    ids in a third of the time, if ids rise in the order of the merges.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, letters = content["model"]["vocab"], _byte_letters()
        merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the ids in {path} don't follow the order of its merges")
        special = {token["id"] for token in content["added_tokens"]}  # in a text they are ordinary characters
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if i not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.spelling = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.spelling[i] = token

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([np.array(self.encoding.encode_ordinary(part), np.int64) for part in _slices(" " + text)])


class PieceTokens:
    """Ids of a sentence-piece vocabulary, which adds the space before the text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spelling = [
            bytes([int(self.model.id_to_piece(i)[3:-1], 16)])
            if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace(PIECE_SPACE, " ").encode()
            for i in range(self.model.get_piece_size())
        ]

    def encode(self, text: str) -> np.ndarray:
        # The model puts a space before each slice, so the slice's own goes.
        parts = [part[1:] if i else part for i, part in enumerate(_slices(text))]
        return np.concatenate([np.array(ids, np.int64) for ids in self.model.encode(parts, num_threads=1)])


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of A, then of B, the token of A that ends its group.

    The arguments are the bytes at which the tokens end, in order.
    """
    n = len(ends_a)
    over_a = np.searchsorted(ends_b, ends_a)  # the token of B with the last byte of each token of A
    last_a = np.where(ends_b[over_a] > ends_a, n + over_a, np.arange(n))
    pointer = np.concatenate((last_a, np.searchsorted(ends_a, ends_b)))
    while not np.array_equal(further := pointer[pointer], pointer):
        pointer = further
    return pointer


@cache
def _tokenizers(byte_vocabulary: str, piece_vocabulary: str) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(byte_vocabulary), PieceTokens(piece_vocabulary)  # Spark reuses its Python processes


def _align_block(ids: list[tuple[np.ndarray, np.ndarray]], lengths: tuple[np.ndarray, np.ndarray]):
    """Links of each document, the pairs of ids in them, and how many documents hold each pair."""
    a, b = (np.concatenate([i[side] for i in ids]) for side in (0, 1))
    ends_a, ends_b = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
    ends = np.union1d(ends_a, ends_b)
    in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    marks = ENDS_A * (ends == ends_a[in_a]) + ENDS_B * (ends == ends_b[in_b])
    last = group_ends(ends_a, ends_b)[in_a]
    marks += ENDS_GROUP * ((last == in_a) & (marks == ENDS_A | ENDS_B))
    pairs, place = np.unique(a[in_a] << 32 | b[in_b], return_inverse=True)
    documents = np.append(0, np.cumsum([len(i[0]) for i in ids]))
    stops = np.searchsorted(ends, np.append(0, ends_a)[documents], side="right")
    document = np.repeat(np.arange(len(ids)), np.diff(stops))
    held = np.unique(place * len(ids) + document) // len(ids)
    return np.split(place << MARKS | marks, stops[1:-1]), pairs, np.bincount(held, minlength=len(pairs))


ALIGNED = "block long, doc_id string, n_a long, n_b long, links binary, pairs array<long>, documents array<long>"


def _align(path_a: str, path_b: str):
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = _tokenizers(path_a, path_b)
        lengths = tuple(np.array([len(s) for s in side.spelling]) for side in (a, b))
        none = np.zeros(0, np.int64)
        block, held, doc_ids, ids = TaskContext.get().partitionId() << 32, 0, [], []

        def finished() -> pd.DataFrame:
            spelt = [i for i in ids if len(i[0])]
            links, pairs, documents = _align_block(spelt, lengths) if spelt else ([], none, none)
            links = iter(links)
            return pd.DataFrame(
                {
                    "block": block,
                    "doc_id": doc_ids,
                    "n_a": [len(i[0]) for i in ids],
                    "n_b": [len(i[1]) for i in ids],
                    "links": [next(links).astype("<u4").tobytes() if len(i[0]) else b"" for i in ids],
                    "pairs": [pairs, *[none] * (len(ids) - 1)],  # with the first document of the block
                    "documents": [documents, *[none] * (len(ids) - 1)],
                }
            )

        for docs in batches:
            for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True):
                own = (none, none)
                if text:
                    own = a.encode(text), b.encode(text)
                    wanted = b" " + text.encode("utf-8", "replace")
                    if any(b"".join([s.spelling[i] for i in o.tolist()]) != wanted for s, o in zip((a, b), own, strict=True)):
                        own = (none, none)
                    held += len(wanted)
                doc_ids.append(doc_id)
                ids.append(own)
                if held >= BLOCK_BYTES:
                    yield finished()
                    block, held, doc_ids, ids = block + 1, 0, [], []
        if ids:
            yield finished()

    return align


@cache
def _spellings(bits: int, ends: bytes) -> np.ndarray:
    """All numbers of so many bits as text with each of the ``ends``: [which end, number]."""
    return np.array([[b"%d%c" % (i, end) for i in range(1 << bits)] for end in ends])


DESCRIBED = (
    "doc_id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
)


def _describe(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Totals and groups of the documents of a block, given the corpus-wide counts of its pairs."""
    counts = counts.sort_values("place")
    pair, total, best = counts["pair"].to_numpy(), counts["total"].to_numpy(), counts["best"].to_numpy(bool)
    id_a, id_b = pair >> 32, pair & 0xFFFFFFFF
    spelt = [_spellings(int(i.max()).bit_length(), ends) for i, ends in ((id_a, b",|"), (id_b, b",;"))] if len(pair) else []
    rows = []
    for links in docs["links"]:
        links = np.frombuffer(links, "<u4").astype(np.int64)
        place, ends_group = links >> MARKS, links & ENDS_GROUP != 0
        group = np.cumsum(ends_group) - ends_group
        order, texts = [], []
        for side, (mark, own) in enumerate(((ENDS_A, id_a), (ENDS_B, id_b)) if len(links) else ()):
            at = np.flatnonzero(links & mark)
            closes = np.append(group[at][1:] != group[at][:-1], True).astype(int)
            order.append(group[at] * 2 + side)
            texts.append(spelt[side][closes, own[place[at]]])
        written = np.concatenate(texts)[np.argsort(np.concatenate(order), kind="stable")] if texts else np.zeros(0, "S1")
        rows.append(
            (
                int(ends_group.sum()),
                len(links),
                int(best[place].sum()),
                int(total[place].sum()),
                # Numbers are padded with zero bytes in the array; the last group has no separator after it.
                written.tobytes().translate(None, b"\0")[:-1].decode("ascii"),
            )
        )
    found = pd.DataFrame(rows, columns=["n_groups", "n_links", "n_best", "count_sum", "groups"])
    return pd.concat([docs[["doc_id", "n_a", "n_b"]].reset_index(drop=True), found], axis=1)


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Aligned ids of every document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups.

    ``count_sum`` adds up, over the links, how many documents hold the same two
    ids linked; ``n_best`` are the links whose count no other partner of their id
    of A exceeds. ``groups`` lists the ids: ``1,2|7;3|8,9`` says that tokens 1
    and 2 of A cover the same bytes as token 7 of B, and 3 the same as 8 and 9.
    """
    aligned = Workspace(docs.sparkSession, "alignment").result(
        docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(_align(byte_vocabulary, piece_vocabulary), ALIGNED)
    )
    listed = aligned.where(F.size("pairs") > 0).select(
        "block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "entry")
    )
    totals = listed.groupBy(F.col("entry.pairs").alias("pair")).agg(F.sum("entry.documents").alias("total"))
    id_a = F.shiftright("pair", 32)
    highest = totals.groupBy(id_a.alias("a")).agg(F.max("total").alias("highest"))
    rated = totals.join(highest, id_a == F.col("a")).select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    counts = listed.select(F.col("block").alias("of_block"), "place", F.col("entry.pairs").alias("pair")).join(rated, "pair")
    described = (
        aligned.select("block", "doc_id", "n_a", "n_b", "links")
        .groupBy("block")
        .cogroup(counts.groupBy("of_block"))
        .applyInPandas(_describe, DESCRIBED)
    )
    return described.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
