"""A trigram language model with interpolated modified Kneser-Ney smoothing.

Words are lower-cased (A-Z); each text closes with an end token, and its first
word follows a start mark that is no token.  Tasks count words, then pairs and
triples of neighbours, each task adding up its own share before the shuffle.
Shorter contexts count in how many longer ones a word occurs, not how often.
The counts are stored in the folder shared by the cluster, as sorted arrays in parts of
about equal size:

    words-hash, words-count    hashes of the words in order, and how often they occur
    pairs-start, pairs-next    for each first word: where its second words start in the other array, which has their
                               places in the word arrays in order
    pairs-count                how often each pair occurs
    pairs-before               for each pair: how many different words it follows, or how often it starts a text
    after                      for each first word: the sum of pairs-before, and how many pairs have one, two, more
    before                     for each word: how many different words it follows
    triples-start, -next, -count  the same for pairs and the words after them
    triples-rest               for each pair: the share of chances left to words that never followed it

Workers map these files into memory, so all tasks of a machine share one copy
and only pages in use are read.  The folder must be mounted on every machine.

A null or empty text is one end token.  One model holds up to 2**32 different
words, and as many pairs as fit into 64 bits with a word.  Part files appear under their names only when complete, so a task
that runs again does no harm.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.storage import open_folder
from starcube.llm.texts import LOWER, Flat, slices
from starcube.session import fresh_path, materialize

_END = np.uint64(0xE2D)
_HELD = 1 << 22


def _tokens(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and owner of every token, in order."""
    flat = Flat(part, LOWER)
    starts, _ = flat.words()
    owner = flat.owner(starts)
    ends = np.searchsorted(owner, np.arange(flat.count), side="right")
    return np.insert(flat.word_hashes(starts), ends, _END), np.insert(owner, ends, np.arange(flat.count))


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts in the smallest type that holds them."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[:len(keys)]
    sums = np.add.reduceat(counts[order].astype(np.uint64), first) if len(keys) else counts
    return keys[first], sums.astype(np.min_scalar_type(sums.max(initial=0)))


def _coded(keys: np.ndarray) -> bytes:
    """The steps between sorted keys, all lowest bytes first: most others are zeros, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _decoded(blob: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _packed(found: Iterator[np.ndarray], edges: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of the keys in ``found``, one row for each part that has some; ``edges`` are the first keys of the parts."""
    def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        cuts = [*np.searchsorted(keys, edges), len(keys)]
        used = [k for k in range(len(edges)) if cuts[k] < cuts[k + 1]]
        return pa.record_batch({"part": pa.array(used, pa.int32()), **{name: pa.array(
            [code(x[cuts[k]:cuts[k + 1]]) for k in used], pa.binary()) for name, x, code in (("keys", keys, _coded), ("counts", counts, np.ndarray.tobytes))}})

    held, size = [], 0
    for keys in found:
        keys, counts = np.unique(keys, return_counts=True)
        held.append((keys, counts))
        size += len(keys)
        if size >= _HELD:
            yield rows(*_add_up(*(np.concatenate(x) for x in zip(*held))))
            held, size = [], 0
    if held:
        yield rows(*_add_up(*(np.concatenate(x) for x in zip(*held))))


def _unpacked(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = [_decoded(x) for x in table.column("keys").to_pylist()]
    counts = [np.frombuffer(x, f"u{len(x) // max(1, len(k)) or 1}") for x, k in zip(table.column("counts").to_pylist(), keys)]
    return table.column("part")[0].as_py(), *_add_up(np.concatenate(keys), np.concatenate(counts))


def _local(folder: str) -> str:
    system, path = open_folder(folder)
    if not isinstance(system, fs.LocalFileSystem):
        raise ValueError(f"workers can only map files of a mounted folder, not of {folder}")
    return path


def _store(folder: str, name: str, values: np.ndarray) -> None:
    path = f"{_local(folder)}/{name}.npy"
    np.save(scratch := f"{path}.{uuid.uuid4().hex}.npy", values)
    os.replace(scratch, path)


def _often(counts: np.ndarray) -> list[int]:
    """How many keys occur once, twice, three and four times."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _discounts(often: list[int]) -> tuple[float, float, float]:
    """What is taken off counts of one, two, and three or more."""
    n1, n2, n3, n4 = (max(1, x) for x in often)
    y = n1 / (n1 + 2 * n2)
    return tuple(float(np.clip(k - (k + 1) * y * b / a, 0.1, k - 0.1)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def _store_followed(folder: str, name: str, part: int, context: np.ndarray, following: np.ndarray, width: int) -> None:
    """Store which words follow each of ``width`` contexts, given as sorted pairs."""
    starts = np.searchsorted(context, np.arange(width + 1))
    _store(folder, f"{name}-start-{part}", starts.astype(np.min_scalar_type(len(context))))
    _store(folder, f"{name}-next-{part}", following.astype(np.uint32))


class Words:
    """Places of words in the sorted arrays of all parts."""

    def __init__(self, folder: str, edges: np.ndarray, sizes: list[int]):
        self.path, self.edges, self.sizes = _local(folder), edges, sizes
        self.firsts = np.concatenate([[0], np.cumsum(sizes)])
        self.hashes = self.arrays("words-hash")

    def arrays(self, name: str, *width: int) -> list[np.ndarray]:
        """The parts of one array; a part that nothing fell in has no file and counts as zeros, the start mark's included."""
        names = [f"{self.path}/{name}-{k}.npy" for k in range(len(self.edges))]
        return [np.load(n, "r") if os.path.exists(n) else np.zeros((size + len(width), *width), np.uint64) for n, size in zip(names, self.sizes)]

    def pairs(self, name: str, sizes: list[int]) -> list[np.ndarray]:
        """The parts of an array of pairs or triples, which have ``sizes``."""
        names = [f"{self.path}/{name}-{k}.npy" for k in range(len(sizes))]
        return [np.load(n, "r") if os.path.exists(n) else np.zeros(size, np.uint8) for n, size in zip(names, sizes)]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each of the sorted ``hashes``, or -1."""
        return search(self.hashes, [*np.searchsorted(hashes, self.edges), len(hashes)], hashes, self.firsts)


def search(parts: list[np.ndarray], cuts: list[int], keys: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Places of the sorted ``keys`` in the parts, of which the k-th may hold keys[cuts[k]:cuts[k + 1]]; -1 if missing."""
    places = np.full(len(keys), -1)
    for part, a, b, first in zip(parts, cuts[:-1], cuts[1:], firsts):
        if a < b and len(part):
            at = np.minimum(np.searchsorted(part, keys[a:b]), len(part) - 1)
            places[a:b] = np.where(part[at] == keys[a:b], first + at, -1)
    return places


def find_next(starts: list[np.ndarray], following: list[np.ndarray], ranges: np.ndarray, firsts: np.ndarray,
              context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The place of each ``word`` among those that follow its ``context``, or -1; ``ranges`` are the first contexts of the parts."""
    places = np.full(len(context), -1)
    owner = np.searchsorted(ranges, context, side="right") - 1
    for k in np.unique(owner[(context >= 0) & (word >= 0)]):
        if not len(following[k]):
            continue
        own = np.flatnonzero((owner == k) & (context >= 0) & (word >= 0))
        low, high = (starts[k][context[own] - ranges[k] + d].astype(np.int64) for d in (0, 1))
        end, open_ = high.copy(), np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            less = following[k][middle] < word[own[open_]]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[low[open_] < high[open_]]
        hit = low < end
        hit[hit] = following[k][low[hit]] == word[own[hit]]
        places[own[hit]] = firsts[k] + low[hit]
    return places


def take(parts: list[np.ndarray], firsts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The values at ``places``, in any order, of arrays that are split into parts; zero at -1."""
    values = np.zeros((len(places), *parts[0].shape[1:]), float if any(x.dtype.kind == "f" for x in parts) else np.int64)
    owner = np.searchsorted(firsts, places, side="right") - 1
    for k in np.unique(owner[places >= 0]):
        own = owner == k
        values[own] = parts[k][places[own] - firsts[k]]
    return values


@dataclass(frozen=True)
class LanguageModel:
    folder: str
    edges: np.ndarray
    word_sizes: list[int]
    pair_sizes: list[int]
    triple_sizes: list[int]
    tokens: int
    triple_discounts: tuple[float, float, float]
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    followed: int
    followed_often: tuple[int, int, int]

    @property
    def words(self) -> int:
        return sum(self.word_sizes)


def _pair_keys(part: pa.Array, words: Words, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and second word, and owner of every pair; unknown words are -1."""
    hashes, owner = _tokens(part)
    distinct, inverse = np.unique(hashes, return_inverse=True)
    second = words.find(distinct)[inverse]
    first = np.concatenate([[start], second[:-1]])
    first[np.concatenate([[True], owner[1:] != owner[:-1]])] = start
    return first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64) & np.uint64(0xFFFFFFFF), first, second, owner


class Pairs:
    """Places of pairs in the sorted arrays of all parts, and keys of triples.

    Triples are split by the places of their pairs, into parts of equal ranges.
    """

    def __init__(self, words: Words, sizes: list[int]):
        self.firsts, self.contexts = np.concatenate([[0], np.cumsum(sizes)]), words.firsts.copy()
        self.contexts[-1] += 1  # the start mark comes after the last word
        self.starts = words.pairs("pairs-start", (np.diff(self.contexts) + 1).tolist())
        self.following = words.pairs("pairs-next", sizes)
        self.bits = np.uint64(int(words.firsts[-1]).bit_length())
        self.ranges = triple_ranges(sizes)
        self.triple_edges = self.ranges[:-1].astype(np.uint64) << self.bits

    def find(self, keys: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The place of each pair, or -1; equal ``keys`` mark equal pairs."""
        _, one, back = np.unique(keys, return_index=True, return_inverse=True)
        return find_next(self.starts, self.following, self.contexts[:-1], self.firsts, first[one], second[one])[back]

    def triples(self, places: np.ndarray, second: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair, the place of the pair before it in the same text, or -1, and the key of both together."""
        context = np.concatenate([[-1], places[:-1]])
        context[np.concatenate([[True], owner[1:] != owner[:-1]])] = -1
        return context, context.astype(np.uint64) << self.bits | np.maximum(second, 0).astype(np.uint64)


def triple_ranges(pair_sizes: list[int]) -> np.ndarray:
    """The first pair of each part of the triples, and the end."""
    return np.array([sum(pair_sizes) * k // len(pair_sizes) for k in range(len(pair_sizes) + 1)])


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count the texts of ``docs`` and store the model in a new folder of the cluster's shared one."""
    spark, parts = docs.sparkSession, max(1, docs.rdd.getNumPartitions())
    folder = fresh_path(spark, "language-model")
    os.makedirs(_local(folder))
    texts, blobs = docs.select("text"), "part int, keys binary, counts binary"
    edges = np.array([(k << 64) // parts for k in range(parts)], np.uint64)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _packed((_tokens(part)[0] for batch in batches for _, part in slices(batch.column("text"))), edges)

    def store_words(table: pa.Table) -> pa.Table:
        part, keys, counts = _unpacked(table)
        _store(folder, f"words-hash-{part}", keys)
        _store(folder, f"words-count-{part}", counts)
        return pa.table({"part": pa.array([part], pa.int32()), "size": [len(keys)], "tokens": [int(counts.sum())]})

    stored = texts.mapInArrow(count_words, blobs).groupBy("part").applyInArrow(store_words, "part int, size long, tokens long").collect()
    sizes = [0] * parts
    for row in stored:
        sizes[row["part"]] = row["size"]
    start = sum(sizes)
    if start >= 1 << 32:
        raise ValueError("one model holds up to 2**32 different words")
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    firsts[-1] += 1  # the start mark comes after the last word
    pair_edges = firsts[:-1].astype(np.uint64) << np.uint64(32)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(folder, edges, sizes)
        yield from _packed((_pair_keys(part, words, start)[0] for batch in batches for _, part in slices(batch.column("text"))), pair_edges)

    def store_pairs(table: pa.Table) -> pa.Table:
        part, keys, counts = _unpacked(table)
        _store_followed(folder, "pairs", part, (keys >> np.uint64(32)).astype(np.int64) - firsts[part], keys & np.uint64(0xFFFFFFFF),
                        firsts[part + 1] - firsts[part])
        _store(folder, f"pairs-count-{part}", counts)
        found = pa.Table.from_batches(_packed(iter([keys & np.uint64(0xFFFFFFFF)]), firsts[:-1].astype(np.uint64)))
        once = lambda value, kind: pa.array([value] + [None] * (len(found) - 1), kind)
        return found.append_column("pairs", once([part, len(keys)], pa.list_(pa.int64())))

    followers = materialize(texts.mapInArrow(count_pairs, blobs).groupBy("part")
                            .applyInArrow(store_pairs, blobs + ", pairs array<long>"), "followers")

    def store_followers(table: pa.Table) -> pa.Table:
        part, keys, counts = _unpacked(table)
        dense = np.zeros(sizes[part], counts.dtype)
        dense[keys.astype(np.int64) - firsts[part]] = counts
        _store(folder, f"before-{part}", dense)
        return pa.table({"total": [int(counts.sum())], "often": [_often(counts)], "words": [len(keys)]})

    before = followers.select("part", "keys", "counts").groupBy("part").applyInArrow(
        store_followers, "total long, often array<long>, words long").collect()
    pair_sizes = [0] * parts
    for row in followers.filter("pairs is not null").select("pairs").collect():
        pair_sizes[row["pairs"][0]] = row["pairs"][1]
    if sum(pair_sizes).bit_length() + start.bit_length() > 64:
        raise ValueError("the places of a pair and a word must fit into 64 bits")
    ranges = triple_ranges(pair_sizes)

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(folder, edges, sizes)
        pairs = Pairs(words, pair_sizes)

        def found(part: pa.Array) -> np.ndarray:
            keys, first, second, owner = _pair_keys(part, words, start)
            context, triples = pairs.triples(pairs.find(keys, first, second), second, owner)
            return triples[context >= 0]

        yield from _packed((found(part) for batch in batches for _, part in slices(batch.column("text"))), pairs.triple_edges)

    def store_triples(table: pa.Table) -> pa.Table:
        part, keys, counts = _unpacked(table)
        pairs = Pairs(Words(folder, edges, sizes), pair_sizes)
        context, following = (keys >> pairs.bits).astype(np.int64), keys & ((np.uint64(1) << pairs.bits) - np.uint64(1))
        _store_followed(folder, "triples", part, context - ranges[part], following, ranges[part + 1] - ranges[part])
        _store(folder, f"triples-count-{part}", counts)
        _store(folder, f"triples-often-{part}", np.array([len(keys), *_often(counts)]))
        middle = take(pairs.following, pairs.firsts, context).astype(np.uint64) << np.uint64(32)
        return pa.Table.from_batches(_packed(iter([middle | following]), pair_edges))

    def store_pairs_before(table: pa.Table) -> pa.Table:
        part, keys, counts = _unpacked(table)
        starts, following, often = (np.load(f"{_local(folder)}/pairs-{name}-{part}.npy", "r") for name in ("start", "next", "count"))
        first = np.repeat(np.arange(firsts[part], firsts[part + 1]), np.diff(starts.astype(np.int64)))
        stored = first.astype(np.uint64) << np.uint64(32) | following
        before = np.where(first == start, often, 0).astype(np.int64)
        before[np.searchsorted(stored, keys)] = counts
        _store(folder, f"pairs-before-{part}", before.astype(np.min_scalar_type(before.max())))
        stats = np.zeros((firsts[part + 1] - firsts[part], 4), np.int64)
        np.add.at(stats[:, 0], first - firsts[part], before)
        np.add.at(stats, (first - firsts[part], np.minimum(before, 3)), 1)
        _store(folder, f"after-{part}", stats.astype(np.min_scalar_type(stats.max())))
        return pa.table({"often": [_often(before)]})

    # Each part that has pairs gets an empty row, since all its pairs may start a text.
    nothing = spark.createDataFrame([(k, b"", b"") for k in range(parts) if pair_sizes[k]], blobs)
    pairs_often = (texts.mapInArrow(count_triples, blobs).groupBy("part").applyInArrow(store_triples, blobs).unionByName(nothing)
                   .groupBy("part").applyInArrow(store_pairs_before, "often array<long>").collect())
    triples = [np.load(path).tolist() if os.path.exists(path := f"{_local(folder)}/triples-often-{k}.npy") else [0] * 5 for k in range(parts)]
    triple_discounts = _discounts(np.sum(triples, axis=0).tolist()[1:])

    def store_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        off = np.array([0.0, *triple_discounts])
        for part in (k for batch in batches for k in batch.column("id").to_pylist() if triples[k][0]):
            starts, counts = (np.load(f"{_local(folder)}/triples-{name}-{part}.npy", "r") for name in ("start", "count"))
            width = len(starts) - 1
            pair = np.repeat(np.arange(width), np.diff(starts.astype(np.int64)))
            taken, total = (np.bincount(pair, x, width) for x in (off[np.minimum(counts, 3)], counts))
            _store(folder, f"triples-rest-{part}", (taken / np.maximum(1, total)).astype(np.float32))
        yield from ()

    spark.range(0, parts, 1, parts).mapInArrow(store_rest, "id long").collect()
    often = np.sum([row["often"] for row in before] or [[0] * 4], axis=0).tolist()
    return LanguageModel(
        folder, edges, sizes, pair_sizes, [x[0] for x in triples], sum(row["tokens"] for row in stored), triple_discounts,
        _discounts(np.sum([row["often"] for row in pairs_often] or [[0] * 4], axis=0).tolist()), _discounts(often),
        sum(row["total"] for row in before), (often[0], often[1], sum(row["words"] for row in before) - often[0] - often[1]))


def score_texts(text: Column, model: LanguageModel) -> Column:
    """n_tokens, n_known, base_score and score of each text.

    ``score`` is the model's log10 probability of the text; ``base_score`` that
    of single words with add-one smoothing; ``n_known`` counts tokens that the
    model has seen.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = Words(model.folder, model.edges, model.word_sizes)
        pairs, start, firsts = Pairs(words, model.pair_sizes), model.words, words.firsts.copy()
        firsts[-1] += 1
        word_counts, before, after = words.arrays("words-count"), words.arrays("before"), words.arrays("after", 4)
        pair_counts, pairs_before = (words.pairs(name, model.pair_sizes) for name in ("pairs-count", "pairs-before"))
        triple_starts = words.pairs("triples-start", (np.diff(pairs.ranges) + 1).tolist())
        triple_next, triple_counts = (words.pairs(name, model.triple_sizes) for name in ("triples-next", "triples-count"))
        rest, triple_firsts = words.pairs("triples-rest", np.diff(pairs.ranges).tolist()), np.concatenate([[0], np.cumsum(model.triple_sizes)])
        off_words, off_pairs, off_triples = (np.array([0.0, *d]) for d in (model.word_discounts, model.pair_discounts, model.triple_discounts))
        spare = np.dot(off_words[1:], model.followed_often) / max(1, model.followed) if model.followed else 1.0

        def measure(part: pa.Array) -> list[pa.Array]:
            keys, first, second, owner = _pair_keys(part, words, start)
            seen, inverse = np.unique(second, return_inverse=True)
            count, follows = (take(x, words.firsts, seen)[inverse] for x in (word_counts, before))
            single = (follows - off_words[np.minimum(follows, 3)]) / max(1, model.followed) + spare / (start + 1)
            places = pairs.find(keys, first, second)
            both = take(pairs_before, pairs.firsts, places)
            seen, inverse = np.unique(first, return_inverse=True)
            stats = take(after, firsts, seen)[inverse]
            total = np.maximum(1, stats[:, 0])
            left = np.where(stats[:, 0] > 0, stats[:, 1:] @ off_pairs[1:] / total, 1.0)
            double = (both - off_pairs[np.minimum(both, 3)]) / total + left * single
            context, _ = pairs.triples(places, second, owner)
            found = find_next(triple_starts, triple_next, pairs.ranges[:-1], triple_firsts, context, second)
            all_three = take(triple_counts, triple_firsts, found)
            total = take(pair_counts, pairs.firsts, context)
            chance = np.where(total > 0, (all_three - off_triples[np.minimum(all_three, 3)]) / np.maximum(1, total)
                              + take(rest, pairs.ranges, context) * double, double)
            add = lambda values: np.bincount(owner, values, minlength=len(part))
            return [pa.array(np.bincount(owner, minlength=len(part))), pa.array(add(count > 0).astype(np.int64)),
                    pa.array(add(np.log10((count + 1) / (model.tokens + start + 1)))), pa.array(add(np.log10(chance)))]

        for batch in batches:
            columns = list(zip(*(measure(part) for _, part in slices(batch))))
            yield pa.StructArray.from_arrays([pa.concat_arrays(c) for c in columns] if columns else
                                             [pa.array([], k) for k in (pa.int64(), pa.int64(), pa.float64(), pa.float64())], names=names)

    return score(text)
