"""Spelling variants of the words of a corpus, by pairs of trie nodes.

Two words are near if one code point inserted, deleted or replaced turns one
into the other.  Think of a trie of all words and one of all words reversed: a
place between two letters is a pair (node of what stands before, node of what
stands after).  Two words are near exactly if

* both have the same pair around one skipped letter (a letter is replaced), or
* the pair around a skipped letter of the longer word is the pair at a place
  of the shorter one (a letter is deleted or inserted).

So every word sends its pairs, as integers, to a join, and words that meet are
near; nothing else is compared.  Nodes are numbered by a rolling hash of their
path, so that all tasks give a node the same number without a shared table.
Two numberings of 64 bits must agree, so that different nodes are practically
never taken for the same.

At most one word has a given pair at a place between letters, and words that
skip a letter at one pair differ in that letter only, so no group is larger
than the alphabet, however large the corpus is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.texts import mix, slices
from starcube.session import materialize

LEAST_LENGTH, LEAST_COUNT = 7, 2
FORM_RATIO = 10
WORDS_IN_MEMORY, LETTERS_AT_ONCE = 500_000, 250_000
PLACE, SKIP, RUN = 0, 1, 2

_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def count_words(docs: DataFrame, drop_letters: int = 31) -> DataFrame:
    """``word`` and ``n``: the letter runs of all texts with at least seven code points that occur twice or more.

    Only A-Z are lower-cased.  One in ``drop_letters`` pairs of document and run
    loses a code point, chosen by the CRC-32 of ``<doc_id>:<run>``, which plants
    misspellings to be found; 0 leaves all runs as they are.  Null texts have none.
    """
    run = re.compile(rf"[a-zÀ-ÿ]{{{LEAST_LENGTH},}}")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def table() -> pa.RecordBatch:
            return pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                if not text:
                    continue
                words = run.findall(text.encode().lower().decode())
                if not drop_letters:
                    found.update(words)
                    continue
                start = crc32(f"{doc}:".encode())
                for word, n in Counter(words).items():
                    h = crc32(word.encode(), start)
                    if h % drop_letters == 0:
                        k = h % len(word)
                        word = word[:k] + word[k + 1:]
                    found[word] += n
                if len(found) > WORDS_IN_MEMORY:
                    yield table()
                    found.clear()
        yield table()

    every = docs.select("doc_id", "text").mapInArrow(counts, "word string, n long")
    return (every.filter(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= LEAST_COUNT))


def node_pairs(words: pa.Array) -> list[np.ndarray]:
    """The pairs of every word: the word's index, the pair by two independent numberings, and how it was made.

    ``how`` is PLACE for the pair at a place between letters, and SKIP for one
    around a skipped letter, or RUN if the letter before it is the same: skipping
    either gives the same shorter word, which must be counted once.
    """
    lengths = np.asarray(pc.utf8_length(words), np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    whose, at = np.repeat(np.arange(len(words)), lengths), np.arange(len(letters))
    place = at - starts[whose]
    pairs = []
    for base in _BASES:
        powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, base))
        signs = mix(letters.astype(np.uint64) + base)
        # A node's number sums the letters on its path, each times a power for its distance from the root.
        down, up = (np.append(np.uint64(0), np.cumsum(signs * powers[p])) for p in (place, lengths[whose] - 1 - place))
        before, last = down[at] - down[starts[whose]], down[ends] - down[starts]
        pair = lambda a, b: mix(mix(a) * base + b)
        pairs.append(np.concatenate([pair(before, up[ends[whose]] - up[at + 1]), pair(before, up[ends[whose]] - up[at]),
                                     pair(last, np.zeros_like(last))]).view(np.int64))
    run = (place > 0) & (letters == np.roll(letters, 1))
    how = np.concatenate([np.where(run, RUN, SKIP), np.full(len(letters) + len(words), PLACE)]).astype(np.int32)
    return [np.concatenate([whose, whose, np.arange(len(words))]), *pairs, how]


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` (n, id) of every word that has near ones.

    ``words`` has distinct words with an ``id`` in their order and a count ``n``.
    Among equally frequent near words, the first is the best.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column(0), LETTERS_AT_ONCE):
                whose, pair, check, how = node_pairs(part)
                rows = batch.slice(first, len(part)).take(pa.array(whose))
                yield pa.record_batch([pa.array(pair), pa.array(check), rows.column(1), rows.column(2), pa.array(how)],
                                      ["pair", "check", "id", "n", "how"])

    met = (words.select("word", "id", "n").mapInArrow(pairs, "pair long, check long, id long, n long, how int")
           .groupBy("pair", "check").agg(F.collect_list(F.struct("id", "n", "how")).alias("met")).filter(F.size("met") > 1))

    def near(one: Column) -> Column:
        fits = lambda other: ((other["id"] != one["id"]) & F.when(one["how"] == PLACE, other["how"] == SKIP)
                              .when(one["how"] == SKIP, F.lit(True)).otherwise(other["how"] != PLACE))
        return F.transform(F.filter("met", fits), lambda other: F.struct((-other["n"]).alias("minus"), other["id"].alias("id")))

    each = met.select(F.inline(F.transform("met", lambda one: F.struct(one["id"].alias("id"), near(one).alias("near")))))
    found = each.filter(F.size("near") > 0).groupBy("id").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))
    return found.select("id", "n_near", F.struct((-F.col("best.minus")).alias("n"), F.col("best.id").alias("id")).alias("best"))


def spelling_forms(words: DataFrame) -> DataFrame:
    """The usual form of every word of ``words`` (distinct ``word``, and its count ``n``).

    ``form`` is the near word that occurs most, the first in code-point order
    among equals, if it occurs at least ten times as often as the word; else
    null.  ``root`` is the last word that one reaches from form to form, or the
    word itself.  A form is ten times as frequent as what leads to it, so chains
    are short.  An empty table gives an empty one.
    """
    words = materialize(words.select("word", "n").sort("word").withColumn("id", F.monotonically_increasing_id()), "words")
    found = materialize(words.join(near_words(words), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("best.n") >= FORM_RATIO * F.col("n"), F.col("best")).alias("form")), "near-words")
    forms = found.filter(F.col("form").isNotNull()).select("id", F.col("form.id").alias("root"))
    while True:  # each round doubles the steps taken
        steps = materialize(forms, "forms")
        further = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            break
        forms = steps.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
    named = lambda name: words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    return (found.join(steps, "id", "left").select("word", "n", "n_near", F.col("form.id").alias("form_id"), F.col("form.n").alias("form_n"),
                                                   F.col("root").alias("root_id"))
            .join(named("form"), "form_id", "left").join(named("root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
