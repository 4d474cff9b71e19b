"""The best-matching documents of each query text, by grouping documents with the same matched terms.

Terms are runs of ASCII letters, digits and all other code points beyond ASCII,
with A-Z in lower case.  A term that ``df`` of ``N`` documents hold weighs
``floor(1000 ln((2N + 2) / (2df + 1)))``; a document of ``n`` terms, where the
average is ``L / N``, scores

    sum over the query's terms of  weight * ((10^9 tf) div (1000 tf + 8 m)),   m = 10 + (90 n N) div L

in integers, so that scores are the same on every machine.

The documents are read twice: once to count, once to search.  A task searches
the documents of its partition in blocks.  A block is a bitmap of the documents
that hold each term.  For one query, the bitmaps of its terms give each document
the mask of terms that it matches.  Documents with the same mask have the same
highest possible score, so masks are evaluated from the highest down, and the
rest is left out as soon as it can't reach the best ``k`` that the task has
found so far.  Only these go on to be ranked over all partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.texts import PLAIN, Flat, slices
from starcube.session import materialize

QUERIES_AT_ONCE = 1_000
CELLS, BLOCK_BYTES = 16_000_000, 8 << 20  # of a block: documents times terms, and text


@dataclass(frozen=True)
class Queries:
    """Some query texts as sorted term hashes, and the places of each one's terms among them."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]


def read_queries(ids: list, texts: pa.Array) -> Queries:
    if not ids:
        return Queries([], np.zeros(1, np.uint64), [])
    flat = Flat(texts, PLAIN)
    starts, _ = flat.words()
    hashes, owner = flat.word_hashes(starts), flat.owner(starts)
    vocabulary, place = np.unique(hashes, return_inverse=True)
    vocabulary = vocabulary if len(vocabulary) else np.zeros(1, np.uint64)
    return Queries(ids, vocabulary, [np.unique(place[owner == k]) for k in range(len(ids))])


def _postings(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of some texts, their numbers of terms, and (text, place in the vocabulary, occurrences) of the terms looked for."""
    flat = Flat(texts, PLAIN)
    starts, _ = flat.words()
    hashes, owner = flat.word_hashes(starts), flat.owner(starts)
    sizes = np.bincount(owner, minlength=flat.count)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    keys, tf = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
    return sizes, keys // len(vocabulary), keys % len(vocabulary), tf


def _count(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """N, L, and the number of documents that hold each term of the vocabulary."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, total = np.zeros(len(vocabulary), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                sizes, _, term, _ = _postings(part, vocabulary)
                df += np.bincount(term, minlength=len(vocabulary))
                total += [np.count_nonzero(sizes), sizes.sum()]
        used = np.flatnonzero(df)
        yield pa.record_batch([pa.array(np.concatenate([[-2, -1], used])), pa.array(np.concatenate([total, df[used]]))], ["term", "n"])

    found = docs.select("text").mapInArrow(counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    every = np.zeros(len(vocabulary) + 2, np.int64)
    every[np.asarray(found["term"]) + 2] = np.asarray(found["n"])
    return int(every[0]), int(every[1]), every[2:]


def best_of_block(present: np.ndarray, tf: np.ndarray, m: np.ndarray, weights: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a block that can be among a query's best ``k``, and their scores.

    ``present`` has a packed bitmap of documents for each of the query's terms,
    ``tf`` the occurrences, by document and term.  Nothing under ``least`` counts.
    """
    masks = np.packbits(np.unpackbits(present, axis=1, count=len(m)), axis=0).T
    some = np.flatnonzero(masks.any(axis=1))
    if not len(some):
        return some, some
    kinds, group = np.unique(np.ascontiguousarray(masks[some]).view(f"V{masks.shape[1]}").ravel(), return_inverse=True)
    held = np.unpackbits(kinds.view(np.uint8).reshape(len(kinds), -1), axis=1, count=len(weights))
    highest = held.astype(np.int64) @ (weights * _saturation(tf.max(axis=0).astype(np.int64), m[some].min()))
    order = np.argsort(-highest, kind="stable")
    by_mask = some[np.argsort(np.argsort(order)[group], kind="stable")]
    ends = np.cumsum(np.bincount(group, minlength=len(kinds))[order])
    found, scores, first, take = [], np.zeros(0, np.int64), 0, 0
    while first < len(kinds) and highest[order[first]] >= max(least, 1):
        last = min(len(kinds), first + 8 * k)
        chosen = by_mask[ends[first - 1] if first else 0:ends[last - 1]]
        found.append(chosen)
        scores = np.append(scores, (weights * _saturation(tf[chosen].astype(np.int64), m[chosen, None])).sum(axis=1))
        if len(scores) >= k:
            least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        first = last
    found = np.concatenate(found) if found else some[:0]
    keep = scores >= max(least, 1)
    return found[keep], scores[keep]


def _saturation(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Per partition, the documents that can be among the best ``k`` of a query: query (its place), doc_id, score."""
    vocabulary = queries.vocabulary
    documents, total, df = _count(docs, vocabulary)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    rows = max(1, CELLS // max(1, len(vocabulary)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.terms)
        for batch in batches:
            for first, part in slices(batch.column(1), BLOCK_BYTES):
                for start in range(0, len(part), rows):
                    block = part.slice(start, rows)
                    ids = np.asarray(batch.column(0).slice(first + start, len(block)), np.int64)
                    sizes, doc, term, count = _postings(block, vocabulary)
                    tf = np.zeros((len(vocabulary), len(block)), np.int32)
                    tf[term, doc] = count
                    present = np.packbits(tf > 0, axis=1)
                    m = 10 + 90 * sizes * documents // max(total, 1)
                    for q, terms in enumerate(queries.terms):
                        old, scores = best[q]
                        least = int(scores.min()) if len(scores) == k else 1
                        found, new = best_of_block(present[terms], tf[terms].T, m, weights[terms], least, k)
                        if len(found):
                            old, scores = np.append(old, ids[found]), np.append(scores, new)
                            top = np.lexsort((old, -scores))[:k]
                            best[q] = old[top], scores[top]
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])),
                               *(pa.array(np.concatenate([b[c] for b in best] or [[]]).astype(np.int64)) for c in (0, 1))], ["query", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best documents of each row of ``items`` (item_id, text).

    Documents with equal scores are in order of doc_id; those that score 0 are
    left out, so an item without terms, or with none that a document holds,
    gives no rows.  Items are searched some at a time, so neither the driver nor
    a task holds more than ``QUERIES_AT_ONCE`` of them.
    """
    spark = docs.sparkSession
    groups = -(-items.count() // QUERIES_AT_ONCE)
    dealt = materialize(items.select("item_id", "text").withColumn("group", F.monotonically_increasing_id())
                        .withColumn("group", F.pmod(F.xxhash64("group"), F.lit(max(groups, 1)))), "queries")
    ranked = None
    for group in range(max(groups, 1)):
        rows = dealt.filter(F.col("group") == group).select("item_id", "text").toArrow()
        queries = read_queries(rows["item_id"].to_pylist(), rows["text"].combine_chunks())
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(rows)), pa.int64()), "item_id": rows["item_id"]}))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = (_search(docs, queries, k).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                 .join(names, "query").select("item_id", "rank", "doc_id", "score"))
        found = found if groups <= 1 else materialize(found, "ranked")
        ranked = found if ranked is None else ranked.unionByName(found)
    return ranked
