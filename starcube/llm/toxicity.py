"""Toxic passages, found by their words and judged against chance.

A word's score is its log-odds between toxic and clean documents, with a
Dirichlet prior at the word's overall rate, less a margin for its uncertainty.
Stems count too, whatever the ending: a word scores as the best of its first
4 to 8 bytes and itself.  Words without real evidence cost a little.  One
linear scan finds every passage whose score can't be raised by making it
longer or shorter.

By chance, a clean text of n words holds K n exp(-lambda s) passages scoring s
or more, where lambda solves E[exp(lambda score)] = 1 over clean texts.  The
scores of all passages beyond chance are summed, and the sum's probability
under chance gives the document's score: 0.5 where it equals the model's
``chance``, the limit with the fewest errors on labelled documents.  Each half
of them is judged for this by the words of the other half.

Null and empty texts have no words and score near 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.labelled import labelled_texts
from starcube.llm.texts import LOWER, Flat, mix, slices, text_families
from starcube.session import materialize

_BITS = 20
_STEMS = range(4, 9)
_K = 0.1


def _stems(flat: Flat, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The buckets of each word's stems, one row for each length, and of the word itself in the last."""
    rows, hashed = [], np.zeros(len(starts), np.uint64)
    for k in range(_STEMS.stop - 1):
        inside = starts + k < ends
        byte = flat.data[np.minimum(starts + k, len(flat.data) - 1)]
        hashed = mix(hashed + np.where(inside, byte, 0) + np.uint64(1))
        if k + 1 in _STEMS:
            rows.append(hashed)
    rows.append(flat.word_hashes(starts))
    return (np.array(rows) >> np.uint64(64 - _BITS)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    scores: np.ndarray
    cost: float
    decay: float
    chance: float = 1e-2


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 30_000, prior: float = 20.0, margin: float = 1.0,
                 least: float = 1.0, cost: float = 0.05) -> ToxicityModel:
    """Word scores learned from up to ``sample`` documents with a label toxic of 0 or 1.

    Copies and near copies with equal labels mostly count once.  ``prior`` is
    the weight of the prior in documents, ``margin`` the number of standard
    deviations taken off each score.  Words scoring under ``least`` cost ``cost``.
    """
    @F.arrow_udf("long")
    def family(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([text_families(part) for _, part in slices(batch)] or [[]]), pa.int64())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((4, (1 << _BITS) + 1), np.int64)  # rows: twice the half plus the label; the last column counts documents
        for batch in batches:
            kinds = 2 * np.asarray(batch.column("half")) + np.asarray(batch.column("label"))
            for first, part in slices(batch.column("text")):
                flat = Flat(part, LOWER)
                starts, ends = flat.words()
                once = np.unique(flat.owner(starts) << _BITS | _stems(flat, starts, ends))
                for kind in range(4):
                    of_kind = kinds[first:first + flat.count] == kind
                    np.add.at(seen[kind], once[of_kind[once >> _BITS]] & ((1 << _BITS) - 1), 1)
                    seen[kind, -1] += of_kind.sum()
        used = np.flatnonzero(seen.sum(axis=0))
        yield pa.record_batch({"word": used.astype(np.int32), **{name: row[used] for name, row in zip(names, seen)}})

    names = ["clean_0", "toxic_0", "clean_1", "toxic_1"]
    known = materialize(labelled_texts(docs, labels.filter("toxic in (0, 1)"), "toxic", sample).dropna()
                        .withColumn("family", family("text")).dropDuplicates(["family", "label"])
                        .select("text", "label", F.pmod(F.xxhash64("family"), F.lit(2)).cast("int").alias("half")), "toxicity-sample")
    counted = (known.mapInArrow(count, "word int, " + ", ".join(f"{name} long" for name in names))
               .groupBy("word").agg(*[F.sum(name).alias(name) for name in names]).toArrow())
    seen = np.zeros((4, (1 << _BITS) + 1))
    for row, name in zip(seen, names):
        row[counted["word"]] = counted[name]
    model, *halves = (_word_scores(part, prior, margin, least, cost) for part in (seen[:2] + seen[2:], seen[2:], seen[:2]))
    return replace(model, chance=_fewest_errors(known, halves, model.chance))


def _word_scores(seen: np.ndarray, prior: float, margin: float, least: float, cost: float) -> ToxicityModel:
    """The model of how many clean and toxic documents hold each word; the last column counts all."""
    documents, seen = seen[:, -1:], seen[:, :-1]
    if not documents.all():
        return ToxicityModel(np.full(1 << _BITS, -cost, np.float32), cost, 1.0)
    expected = prior * (seen.sum(axis=0) + 1e-9) / documents.sum()
    rate = (seen + expected) / (documents + prior)
    odds = np.log(rate / np.maximum(1e-9, 1 - rate))
    scores = odds[1] - odds[0] - margin * np.sqrt((1 / (seen + expected)).sum(axis=0))
    scores = np.where(scores >= least, scores, -cost)
    common, low, high = seen[0] / seen[0].sum(), 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if (common * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return ToxicityModel(scores.astype(np.float32), cost, max(low, 0.1))


def _fewest_errors(known: DataFrame, models: list[ToxicityModel], usual: float) -> float:
    """The chance that judges most of ``known`` (text, label, half) right, each half by its own model; ``usual`` if none finds any."""
    limits = np.geomspace(1e-4, 0.3, 40)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right = np.zeros(len(limits), np.int64)  # toxic documents found, less false alarms
        for batch in batches:
            labels, halves = np.asarray(batch.column("label")), np.asarray(batch.column("half"))
            for half, model in enumerate(models):
                own = np.flatnonzero(halves == half)
                for first, part in slices(batch.column("text").take(pa.array(own))):
                    for k, (log_p, _) in enumerate(_passages(part, model)):
                        right += (2 * labels[own[first + k]] - 1) * (log_p <= np.log(limits))
        yield pa.record_batch({"limit": np.arange(len(limits), dtype=np.int32), "right": right})

    gained = known.mapInArrow(judge, "limit int, right long").groupBy("limit").agg(F.sum("right").alias("right")).toArrow()
    right = np.zeros(len(limits), np.int64)
    right[gained["limit"]] = gained["right"]
    best = np.flatnonzero(right == right.max())
    return float(limits[best[len(best) // 2]]) if right.max() > 0 else usual


def maximal_passages(places: list[int], scores: list[float], cost: float) -> list[tuple[int, int, float]]:
    """(first, last, score) of every maximal-scoring run, given the positive words and what each other one costs.

    Ruzzo and Tompa's scan: each candidate keeps the running total before it
    and at its end, and a link to the last earlier one that began lower; a new
    candidate swallows those that it can extend.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places, scores):
        total -= cost * (place - last - 1)
        first, left = place, total
        total, last = total + score, place
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            first, _, left, _, _ = found[j]
            del found[j:]
        found.append((first, place, left, total, j))
    return [(a, b, right - left) for a, b, left, right, _ in found]


def chance_of(passages: list[float], length: int, decay: float) -> float:
    """The natural log of the probability that a clean text of ``length`` words has passages as high as these."""
    beyond = sorted((x for s in passages if (x := decay * s - log(_K * (length + 10))) > 0), reverse=True)
    best = total = 0.0
    for r, x in enumerate(beyond, 1):
        total += x
        best = min(best, -total + (r - 1) * log(total) - lgamma(r + 1) - lgamma(r) + (r - 1) * log(2))
    return best


def _passages(part: pa.Array, model: ToxicityModel) -> Iterator[tuple[float, list[dict]]]:
    """For each text, the log of its probability under chance, and its passages beyond chance."""
    flat = Flat(part, LOWER)
    starts, ends = flat.words()
    stems = _stems(flat, starts, ends)
    values = model.scores[stems].max(axis=0)
    values[1:][stems[-1][1:] == stems[-1][:-1]] = -model.cost  # a word said again at once adds nothing
    positive = np.flatnonzero(values > 0)
    words = np.searchsorted(starts, flat.offsets)
    cuts = np.searchsorted(positive, words)
    for k in range(flat.count):
        own, length = positive[cuts[k]:cuts[k + 1]], int(words[k + 1] - words[k])
        found = maximal_passages((own - words[k]).tolist(), values[own].tolist(), model.cost)
        log_p = chance_of([s for *_, s in found], length, model.decay)
        passages = []
        if log_p < 0:
            points = np.cumsum((flat.data[flat.offsets[k]:flat.offsets[k + 1]] & 0xC0) != 0x80) - 1
            for a, b, s in found:
                if model.decay * s > log(_K * (length + 10)):
                    start, end = starts[words[k] + a] - flat.offsets[k], ends[words[k] + b] - flat.offsets[k]
                    passages.append({"start": int(points[start]), "end": int(points[end]), "score": s})
        yield log_p, passages


def score_toxicity(text: Column, model: ToxicityModel) -> Column:
    """(score, passages) of each text; passages beyond chance are (start, end, score), in code points, end exclusive."""
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))])

    @F.arrow_udf("struct<score:double,passages:array<struct<start:int,end:int,score:double>>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([{"score": 1 / (1 + exp(min(600.0, log_p - log(model.chance)))), "passages": passages}
                            for _, part in slices(batch) for log_p, passages in _passages(part, model)], kind)

    return score(text)
