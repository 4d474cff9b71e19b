"""Benchmark items that leaked into training documents.

The items form an inverted index whose terms are pairs of neighbouring words.
Every passage of every document is a query: windows of ``PASSAGE`` words that
overlap by half.  An item's BM25 score is divided by the score of its own
text, so 1 means that the passage holds all of it; items longer than a passage
are held to the part that fits.

Block-max WAND skips most of the work: each posting list is cut into blocks
with the highest score in each.  A passage whose terms can't reach the
threshold together is dropped at once, and for the others only items are
scored whose blocks could reach it.  No item above the threshold is missed.

What is found is then verified on the whole document: enough of the item's
question and of its answer, each as runs of five words, must occur in it.  The
answer is the last sentence, or the last line; an item of one sentence is all
question.

Words are compared in lower case and without ASCII punctuation.  Null and empty texts and items match
nothing.  An item id may repeat; each row is an item of its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.texts import PLAIN, Flat, shingle_hashes, slices

PASSAGE = 64
_BLOCK = 32
_RUN = 5


def _plain(column: pa.Array) -> Flat:
    return Flat(pc.utf8_lower(column), PLAIN)


def _runs(text: str, size: int) -> tuple[int, np.ndarray]:
    """Hashes of the text's runs of ``size`` words, and their size; a shorter text is one run."""
    flat = _plain(pa.array([text]))
    words = flat.word_hashes(flat.words()[0])
    size = min(size, len(words))
    return size, shingle_hashes(words, np.zeros(len(words), int), size)[0] if size else words


class BenchmarkIndex:
    """Posting lists of (item, normalised score), by term, with block maxima."""

    def __init__(self, items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75):
        items = [(key, text) for key, text in items if text and _runs(text, 1)[0]]
        self.items = [key for key, _ in items]
        counts = [Counter(_runs(text, 2)[1].tolist()) for _, text in items]
        lengths = np.array([sum(c.values()) for c in counts])
        holders = Counter(term for c in counts for term in c)
        postings: dict[int, list[tuple[int, float]]] = {term: [] for term in holders}
        for item, (own, length) in enumerate(zip(counts, lengths)):
            scores = {t: np.log(1 + (len(items) - holders[t] + 0.5) / (holders[t] + 0.5)) * n * (k1 + 1)
                      / (n + k1 * (1 - b + b * length / lengths.mean())) for t, n in own.items()}
            whole = sum(scores.values()) * min(1.0, PASSAGE / length)
            for term, score in scores.items():
                postings[term].append((item, score / whole))
        self.terms = np.array(sorted(postings), np.uint64)
        self.lists = [([i for i, _ in postings[t]], [s for _, s in postings[t]]) for t in self.terms.tolist()]
        self.blocks = [[(own[min(k + _BLOCK, len(own)) - 1], max(scores[k:k + _BLOCK])) for k in range(0, len(own), _BLOCK)]
                       for own, scores in self.lists]
        self.most = np.array([max(scores) for _, scores in self.lists])
        self.parts = []
        for _, text in items:
            cut = [m.end() for m in re.finditer(r"[.?!:]\s+|\n", text.rstrip())]
            question, answer = (text[:cut[-1]], text[cut[-1]:]) if cut else (text, "")
            self.parts.append([_runs(part, _RUN) for part in (question, answer)])

    def above(self, terms: list[int], threshold: float) -> Iterator[tuple[int, float]]:
        """(item, score) of every item that scores ``threshold`` or more for the places of distinct terms."""
        cursors = [[self.lists[t][0][0], t, 0] for t in terms]  # next item, term, place in its list
        while cursors:
            cursors.sort()
            bound = 0.0
            for pivot, (_, term, _) in enumerate(cursors):
                bound += self.most[term]
                if bound >= threshold:
                    break
            else:
                return
            item = cursors[pivot][0]
            ahead = [c for c in cursors if c[0] <= item]
            ends = [next((block for block in self.blocks[t] if block[0] >= item), (item, 0.0)) for _, t, _ in ahead]
            if sum(score for _, score in ends) >= threshold:
                score, goal = 0.0, item + 1
                for _, term, place in ahead:
                    own, scores = self.lists[term]
                    place = bisect_left(own, item, place)
                    score += scores[place] if place < len(own) and own[place] == item else 0.0
                if score >= threshold:
                    yield item, score
            else:  # no item can reach it before the first of these blocks ends or the next list begins
                goal = min([end for end, _ in ends] + [c[0] - 1 for c in cursors if c[0] > item]) + 1
            for cursor in ahead:
                own = self.lists[cursor[1]][0]
                cursor[2] = bisect_left(own, goal, cursor[2])
                cursor[0] = own[cursor[2]] if cursor[2] < len(own) else -1
            cursors = [c for c in cursors if c[0] >= 0]


def _leaks(part: pa.Array, index: BenchmarkIndex, threshold: float, question: float, answer: float) -> Iterator[dict]:
    flat = _plain(part)
    starts, _ = flat.words()
    owner, words = flat.owner(starts), flat.word_hashes(starts)
    firsts = np.searchsorted(owner, np.arange(flat.count + 1))
    pairs = np.zeros(len(words), np.uint64)
    inside = np.flatnonzero(owner[:-1] == owner[1:])
    pairs[inside] = shingle_hashes(words, owner, 2)[0]
    alone = np.flatnonzero(np.diff(firsts) == 1)
    pairs[firsts[alone]] = shingle_hashes(words[firsts[alone]], alone, 1)[0]
    terms = np.minimum(np.searchsorted(index.terms, pairs), len(index.terms) - 1)
    hits = np.flatnonzero(index.terms[terms] == pairs)
    # Passages begin every half passage; a word stands in the one that begins last before it, and in the one before.
    step = PASSAGE // 2
    begun = (hits - firsts[owner[hits]]) // step
    text = np.repeat(owner[hits], 2)
    passage = np.stack([begun, begun - 1], 1).ravel()
    rows = np.unique(np.stack([text, passage, np.repeat(terms[hits], 2)], 1)[passage >= 0], axis=0)
    if not len(rows):
        return
    edges = np.flatnonzero(np.any(np.diff(rows[:, :2], axis=0), axis=1)) + 1
    edges = np.concatenate([[0], edges, [len(rows)]])
    bounds = np.add.reduceat(index.most[rows[:, 2]], edges[:-1])
    found: dict[tuple[int, int], float] = {}
    for k in np.flatnonzero(bounds >= threshold):
        for item, score in index.above(rows[edges[k]:edges[k + 1], 2].tolist(), threshold):
            key = (int(rows[edges[k], 0]), item)
            found[key] = max(score, found.get(key, 0.0))
    for (row, item), score in found.items():
        own = words[firsts[row]:firsts[row + 1]]
        shares = [float(np.isin(np.unique(runs), shingle_hashes(own, np.zeros(len(own), int), size)[0]).mean()) if size else 1.0
                  for size, runs in index.parts[item]]
        if shares[0] >= question and shares[1] >= answer:
            yield {"row": row, "item": index.items[item], "score": float(score), "question": shares[0], "answer": shares[1]}


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, question: float = 0.8, answer: float = 0.5,
               items_at_once: int = 20_000) -> DataFrame:
    """doc_id, item_id, score, question_share and answer_share for each item found in each of ``docs`` (doc_id, text).

    The index goes to every task, so a benchmark of more than ``items_at_once``
    rows is searched in several passes over the documents.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = max(1, -(-items.count() // items_at_once))

    def search(index: BenchmarkIndex) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, part in slices(batch.column("text")):
                    rows = list(_leaks(part, index, threshold, question, answer)) if len(index.items) else []
                    yield pa.record_batch({
                        "doc_id": batch.column("doc_id").take(pa.array([first + r["row"] for r in rows], pa.int64())),
                        "item_id": pa.array([r["item"] for r in rows], pa.int64()),
                        **{name: pa.array([r[key] for r in rows], pa.float64())
                           for name, key in (("score", "score"), ("question_share", "question"), ("answer_share", "answer"))}})

        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            scan, "doc_id long, item_id long, score double, question_share double, answer_share double")

    groups = [items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) for k in range(passes)]
    return reduce(DataFrame.unionAll, [search(BenchmarkIndex([tuple(r) for r in group.collect()])) for group in groups])
