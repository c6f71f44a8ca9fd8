"""Benchmark decontamination by a BM25 search for test items.

The test items form an inverted index. Every training passage is a query: the
text is read in overlapping windows, so long that each item would lie within
one whole. Block-max WAND finds all items whose BM25 score, as a share of the
score that the item's own text would reach, is at least ``MIN_SCORE``. A hit
counts when the window also holds the item's question and its answer: at least
``MIN_QUESTION`` of the question's five-word shingles and ``MIN_ANSWER`` of the
answer's words, which are often too few for shingles. The last sentence of an
item with several is its answer; others have a question only. Punctuation at
the ends of words is left out on both sides, because quotes, brackets or marks
of the text around an item stick to its words.

Items of fewer than ``MIN_WORDS`` words occur within sentences by chance. They
count where they are a whole sentence or line of the document. Items without
words and missing texts are in nothing and hold nothing.

A large benchmark is searched in several parts. Word frequencies, the mean
length and the window are those of all items, so the parts change no hit.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text_hashing import shingle_hashes, word_hashes
from churnwise.llm.workspace import Workspace

K1, B = 1.2, 0.75
MIN_SCORE = 0.5
MIN_QUESTION = 0.5
MIN_ANSWER = 0.5
MIN_WORDS = 5
SHINGLE_WORDS = 5
BLOCK_ITEMS = 4  # items that share the upper bounds of a postings block, at least
BOUNDS = 1 << 23  # upper bounds that an index holds; more terms and items make larger blocks
INDEX_BYTES = 16 << 20  # item texts in one index; a larger benchmark is searched in turns


# Punctuation between a word and white space. Words of punctuation alone, such as operators, stay.
WORD_ENDS = re.compile(
    r"[^\w \t-\r](?:(?<![^ \t-\r].)[^\w \t-\r]*+(?=\w)|(?<=\w.)[^\w \t-\r]*+(?![^ \t-\r]))", re.DOTALL
)


def _words(text: str | None) -> np.ndarray:
    # An underscore is punctuation here, but a letter in patterns.
    return word_hashes(WORD_ENDS.sub("", (text or "").replace("_", "-")))


@dataclass
class Index:
    """Postings of normalised BM25 weights: term t has items[starts[t]:starts[t + 1]]."""

    item_ids: list[int]
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    highest: np.ndarray  # of each term
    window: int
    questions: list[np.ndarray]  # shingles
    answers: list[np.ndarray]  # words
    block: int  # items in a block
    short: dict[int, dict[int, list[int]]]  # number of words: hash of all: items, numbered after the others

    def block_highest(self) -> np.ndarray:
        """The highest weight of each term (row) in each block of items (column)."""
        bounds = np.zeros((len(self.terms), len(self.questions) // self.block + 1), np.float32)
        terms = np.repeat(np.arange(len(self.terms)), np.diff(self.starts))
        np.maximum.at(bounds, (terms, self.items // self.block), self.weights.astype(np.float32))
        return bounds


def _question_and_answer(text: str) -> tuple[str, str]:
    sentences = re.split(r"(?<=[.!?])\s+", text.strip())
    return (text, "") if len(sentences) < 2 else (" ".join(sentences[:-1]), sentences[-1])


@dataclass
class Frequencies:
    """Of all items with ``MIN_WORDS`` words: their number, mean and greatest length, and how many hold each term."""

    items: int
    mean: float
    longest: int
    terms: np.ndarray  # in order
    counts: np.ndarray


def build_index(items: list[tuple[int, str]], among: Frequencies | None = None) -> Index:
    """An index of ``items``, which are all there are unless frequencies ``among`` more are given."""
    every = [(i, text, _words(text)) for i, text in items]
    words = [w for w in every if len(w[2]) >= MIN_WORDS]
    few = [w for w in every if 0 < len(w[2]) < MIN_WORDS]
    short: dict[int, dict[int, list[int]]] = {}
    for place, (_, _, own) in enumerate(few, len(words)):
        short.setdefault(len(own), {}).setdefault(int(shingle_hashes(own, len(own))[0]), []).append(place)
    lengths = np.array([len(h) for _, _, h in words], np.int64)
    item = np.repeat(np.arange(len(words)), lengths)
    terms, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for _, _, h in words)]), return_inverse=True)
    pairs, counts = np.unique(term.astype(np.int64) * len(words) + item, return_counts=True)
    term, item = pairs // max(len(words), 1), pairs % max(len(words), 1)
    in_items = np.bincount(term, minlength=len(terms))
    if among is None:
        among = Frequencies(len(words), lengths.mean() if len(words) else 1, int(lengths.max(initial=1)), terms, in_items)
    holding = among.counts[np.searchsorted(among.terms, terms)]
    idf = np.log1p((among.items - holding + 0.5) / (holding + 0.5))
    norm = K1 * (1 - B + B * lengths[item] / among.mean)
    weights = idf[term] * counts * (K1 + 1) / (counts + norm)
    weights /= np.bincount(item, weights, minlength=len(words))[item]
    highest = np.zeros(len(terms))
    np.maximum.at(highest, term, weights)
    starts = np.concatenate(([0], np.cumsum(in_items)))
    parts = [_question_and_answer(text) for _, text, _ in words]
    questions = [shingle_hashes(_words(q), SHINGLE_WORDS) for q, _ in parts]
    answers = [_words(a) for _, a in parts]
    ids = [i for i, _, _ in [*words, *few]]
    block = max(BLOCK_ITEMS, len(terms) * len(words) // BOUNDS + 1)
    return Index(ids, terms, starts, item, weights, highest, among.longest, questions, answers, block, short)


def _wand(index: Index, blocks: np.ndarray, terms: list[int], least: float) -> dict[int, float]:
    """All items in which the query ``terms`` weigh ``least`` or more together."""
    lists = [
        [0, index.items[a:b].tolist(), index.weights[a:b].tolist(), float(index.highest[t]), blocks[t].tolist()]
        for t in terms
        for a, b in [index.starts[t : t + 2]]
    ]
    found: dict[int, float] = {}
    while lists:
        lists.sort(key=lambda p: p[1][p[0]])
        bound, pivot = 0.0, None
        for p in lists:
            bound += p[3]
            if bound >= least:
                pivot = p[1][p[0]]
                break
        if pivot is None:
            return found  # all lists together can't reach it any more
        ahead = [p for p in lists if p[1][p[0]] <= pivot]
        block = pivot // index.block
        if sum(p[4][block] for p in ahead) < least - 1e-5:  # the bounds are rounded
            # No item of this block reaches it with these lists alone; go on where another list or the next block begins.
            target = min([(block + 1) * index.block, *(p[1][p[0]] for p in lists if p[1][p[0]] > pivot)])
        else:
            score = 0.0
            for p in ahead:
                at = _seek(p, pivot)
                if at is not None and p[1][at] == pivot:
                    score += p[2][at]
            if score >= least:
                found[pivot] = score
            target = pivot + 1
        for p in ahead:
            _seek(p, target)
        lists = [p for p in lists if p[0] < len(p[1])]
    return found


def _seek(postings: list, item: int) -> int | None:
    """Move to the first posting at or after ``item``."""
    at, items = postings[0], postings[1]
    while at < len(items) and items[at] < item:
        at += 1
    postings[0] = at
    return at if at < len(items) else None


def _short_matches(index: Index, words: np.ndarray, text: str | None) -> Iterator[int]:
    """Items of few words that are a whole sentence or line of a text."""
    held = [n for n, items in index.short.items() if np.isin(shingle_hashes(words, n), np.array([*items], np.uint64)).any()]
    for sentence in re.split(r"(?<=[.!?])\s|\n", text) if held else ():
        own = _words(sentence)
        if len(own) in held:
            yield from index.short[len(own)].get(int(shingle_hashes(own, len(own))[0]), ())


def _matches(index: Index, blocks: np.ndarray, text: str | None) -> dict[int, tuple[float, float, float]]:
    """Items that a text holds, with their score and the overlaps of question and answer."""
    words = _words(text)
    found = {item: (1.0, 1.0, 1.0) for item in _short_matches(index, words, text)} if index.short else {}
    if len(words) < MIN_WORDS or not len(index.terms):
        return found
    place = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = index.terms[place] == words
    reach = np.concatenate(([0.0], np.cumsum(np.where(known, index.highest[place], 0.0))))
    begins = np.arange(0, max(len(words) - index.window, 1), index.window)
    ends = np.minimum(begins + 2 * index.window, len(words))
    for begin, end in zip(begins, ends, strict=True):
        if reach[end] - reach[begin] < MIN_SCORE - 1e-9:
            continue  # not even the highest weight of each word is enough
        terms = np.unique(place[begin:end][known[begin:end]])
        if blocks[terms].sum(axis=0).max(initial=0.0) < MIN_SCORE - 1e-5:
            continue  # nor are its highest weights in any one block
        for item, score in _wand(index, blocks, terms.tolist(), MIN_SCORE).items():
            question, answer = index.questions[item], index.answers[item]
            passage = words[begin:end]
            # A question of fewer words is one shingle of that length.
            lengths = [SHINGLE_WORDS] if len(question) > 1 else range(1, SHINGLE_WORDS + 1)
            asked = max(float(np.isin(question, shingle_hashes(passage, k)).mean()) for k in lengths)
            answered = float(np.isin(answer, passage).mean()) if len(answer) else 1.0
            if asked >= MIN_QUESTION and answered >= MIN_ANSWER:
                found[item] = max((round(score, 9), asked, answered), found.get(item, (0.0, 0.0, 0.0)))
    return found


def _item_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The different words of each item, the first of them with the item's length."""
    for items in batches:
        for part, text in zip(items["part"], items["text"], strict=True):
            words = _words(text)
            if len(words) >= MIN_WORDS:
                terms = np.unique(words).view(np.int64)
                length = np.zeros(len(terms), np.int64)
                length[0] = len(words)
                yield pd.DataFrame({"part": part, "term": terms, "length": length})


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes over all items, each of a bounded number of bytes."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))

    def index(part: int, among: Frequencies | None = None) -> Index:
        own = items.where(F.col("part") == part).collect()
        return build_index(sorted(((r.item_id, r.text) for r in own), key=str), among)

    if parts == 1:
        yield index(0)
        return
    with Workspace(benchmark.sparkSession, "benchmark") as work:
        terms = work.store(items.select("part", "text").mapInPandas(_item_terms, "part long, term long, length long"))
        n, total, longest = terms.where("length > 0").agg(F.count("length"), F.sum("length"), F.max("length")).first()
        counts = work.store(terms.groupBy("term").agg(F.count(F.lit(1)).alias("n")))
        for part in range(parts):
            own = counts.join(terms.where(F.col("part") == part), "term", "left_semi").toArrow()  # terms of one part
            term, count = own["term"].to_numpy().view(np.uint64), own["n"].to_numpy()
            order = np.argsort(term)
            yield index(part, Frequencies(n, (total or 1) / max(n, 1), longest or 1, term[order], count[order]))


def _matches_of(index: Index) -> Callable[[Column], Column]:
    @F.pandas_udf("array<struct<item_id: long, score: double, question: double, answer: double>>")
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        blocks = index.block_highest()
        for texts in batches:
            yield pd.Series(
                [
                    [
                        {"item_id": index.item_ids[i], "score": s, "question": q, "answer": a}
                        for i, (s, q, a) in sorted(_matches(index, blocks, text).items())
                    ]
                    for text in texts
                ],
                dtype=object,
            )

    return matches


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Test items in the documents: doc_id, item_id, score, question, answer."""
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, question double, answer double")
    for index in _indexes(benchmark):
        hits = docs.select("doc_id", F.explode(_matches_of(index)(F.col("text"))).alias("hit"))
        found = found.union(hits.select("doc_id", "hit.*"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no test item, with all their columns."""
    for index in _indexes(benchmark):
        docs = docs.where(F.size(_matches_of(index)(F.col("text"))) == 0)
    return docs
