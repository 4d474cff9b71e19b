"""Quality rules: plain counts, and likeness to trusted texts.

The likeness of a text is the mean, over its runs of three bytes, of
log(p_trusted / p_raw).  Both probabilities come from smoothed multinomials
over hashed runs: one counted in a bounded sample of documents labelled good,
the other in the whole corpus.  Dividing by the length makes short and long
texts comparable, so one threshold decides on every document, and reruns
agree.

A null or empty text has no words, so the base rules reject it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.labelled import labelled_texts
from starcube.llm.texts import Flat, mix, shingle_hashes, slices

_BUCKET_BITS = 16
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _runs(flat: Flat) -> np.ndarray:
    """The bucket of each run of three bytes; the last two runs belong to no text."""
    data = flat.data.astype(np.uint32)
    data = np.concatenate([data, np.zeros(2, np.uint32)])
    whole = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (whole * np.uint32(2654435761)) >> np.uint32(32 - _BUCKET_BITS)


def _run_ends(flat: Flat) -> np.ndarray:
    """End of each text's runs; a run never reaches into the next text."""
    return np.maximum(flat.offsets[:-1], flat.offsets[1:] - 2)


def fit_likeness(docs: DataFrame, labels: DataFrame, sample: int = 20_000, smoothing: float = 1.0) -> np.ndarray:
    """The log-likelihood ratio of each bucket, trusted against raw.

    ``sample`` bounds the trusted documents (label quality = 1).  All of
    ``docs`` make up the raw corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << _BUCKET_BITS), np.int64)
        for batch in batches:
            trusted = np.asarray(batch.column("label").fill_null(0)) == 1
            for first, part in slices(batch.column("text")):
                flat = Flat(part)
                runs, ends = _runs(flat), _run_ends(flat)
                inside = np.zeros(len(runs) + 1, np.int32)
                np.add.at(inside, flat.offsets[:-1], 1)
                np.add.at(inside, ends, -1)
                inside = np.cumsum(inside[:-1]) > 0
                good = np.repeat(trusted[first:first + flat.count], np.diff(flat.offsets))
                totals[1] += np.bincount(runs[inside], minlength=totals.shape[1])
                totals[0] += np.bincount(runs[inside & good], minlength=totals.shape[1])
        used = np.flatnonzero(totals[1])
        yield pa.record_batch({"bucket": used.astype(np.int32), "trusted": totals[0][used], "raw": totals[1][used]})

    counted = (labelled_texts(docs, labels.filter("quality = 1"), "quality", sample)
               .mapInArrow(count, "bucket int, trusted long, raw long")
               .groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw")).toArrow())
    totals = np.full((2, 1 << _BUCKET_BITS), smoothing)
    totals[0][counted["bucket"]] += counted["trusted"]
    totals[1][counted["bucket"]] += counted["raw"]
    return np.diff(np.log(totals / totals.sum(axis=1, keepdims=True))[::-1], axis=0)[0].astype(np.float32)


def _measure(part: pa.Array, ratios: np.ndarray) -> dict[str, np.ndarray]:
    flat = Flat(part)
    starts, ends = flat.words()
    owner = flat.owner(starts)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[flat.offsets])
    in_word = np.zeros(len(flat.data) + 1, np.int8)
    in_word[starts], in_word[ends] = 1, -1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

    words = flat.word_hashes(starts)
    windows, window_owner = shingle_hashes(words, owner, 3)
    _, same, times = np.unique(windows ^ mix(window_owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    counts = np.bincount(owner, minlength=flat.count)
    first_word = np.flatnonzero(owner[:-2] == owner[2:]) if len(owner) > 2 else np.zeros(0, int)
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[first_word[times[same] > 1] + k] = True

    lines = [[line for line in text.split(b"\n") if line.strip()] for text in
             (flat.data[a:b].tobytes() for a, b in zip(flat.offsets[:-1], flat.offsets[1:]))]
    scores = np.concatenate([[0.0], np.cumsum(ratios[_runs(flat)], dtype=np.float64)])
    run_ends = _run_ends(flat)
    return {
        "n_words": counts, "word_chars": per_text(in_word & ((flat.data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOLS[flat.data]), "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
        "n_repeat_words": np.bincount(owner[repeated], minlength=flat.count),
        "likeness": (scores[run_ends] - scores[flat.offsets[:-1]]) / np.maximum(1, run_ends - flat.offsets[:-1]),
    }


def measure_quality(text: Column, ratios: np.ndarray) -> Column:
    """The counts and the likeness of each text, as one struct."""
    kinds = [*((name, pa.int64()) for name in _COUNTS), ("likeness", pa.float64())]

    @F.arrow_udf("struct<" + ",".join(f"{n}:{'double' if n == 'likeness' else 'long'}" for n, _ in kinds) + ">")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_measure(part, ratios) for _, part in slices(batch)]
            columns = [pa.array(np.concatenate([p[n] for p in parts]) if parts else [], kind) for n, kind in kinds]
            yield pa.StructArray.from_arrays(columns, names=[n for n, _ in kinds])

    return measure(text)


def judge_quality(docs: DataFrame, labels: DataFrame, least_likeness: float = -0.2, least_words: int = 50,
                  most_repeated: int = 50) -> DataFrame:
    """doc_id, the counts, base_failed, likeness and kept for every row of ``docs`` (doc_id, text).

    The base rules reject texts with under ``least_words`` words, and those of
    which over ``most_repeated`` percent of the words stand in repeated
    three-word windows.  Others are kept if their likeness is at least
    ``least_likeness``.
    """
    ratios = fit_likeness(docs, labels)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (docs.select("doc_id", measure_quality(F.col("text"), ratios).alias("m")).select("doc_id", "m.*")
            .select("doc_id", *_COUNTS, failed.alias("base_failed"),
                    (~failed & (F.col("likeness") >= least_likeness)).alias("kept"), "likeness"))
