"""Near-duplicate documents, by SuperMinHash signatures, banding and exact confirmation.

A document is the set of its distinct five-word shingles, in lower case (A-Z).
Two are linked when their sets overlap by ``percent`` or more (shared shingles
in percent of all), and linked documents form components.

1. Documents with equal sets form classes; only the first of each goes on.
2. SuperMinHash: each shingle ranks the slots of the signature in an order of
   its own, and a slot keeps the lowest (rank, random part) it was given.
   Ranks are dealt round by round, and a document stops as soon as every slot
   is taken in an earlier round than the next one.
3. Signatures are cut into bands.  Documents that agree in a band share a
   bucket; bands are as long as they can be while a pair that overlaps by just
   ``percent`` shares none in one of three million cases.
4. In each bucket, the document with the most company is the hub.  Every other
   one is compared with the hub only, so work grows with the bucket, not with
   its square.  Links are confirmed on the full sets.
5. Where a bucket still holds several components, a link between two documents
   that aren't hubs may be missing.  All documents of such buckets go through
   an exact join: if two sets overlap enough, the rarest shingle they share is
   among the rarest few of each, and among fewer still of the smaller set.
   Texts from one template that overlap too little each have more rare shingles
   of their own than that, so few pairs arise.
6. Union-find over all links, as large-star and small-star steps.

Documents without words (null, empty) are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.llm.texts import LOWER, Flat, mix, slices, text_shingles
from starcube.operators.graph import connected_components
from starcube.session import materialize

SLOTS = 193  # prime, so that every stride visits all slots
MISSED_BY_BANDS, MISSED_BY_SKETCH = 3e-7, 3e-8
IDS_TO_BROADCAST = 1_000_000

_PRINT = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("low", T.LongType()), T.StructField("high", T.LongType()),
                       T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())])


def banding(percent: int) -> tuple[int, int]:
    """How many bands of how many slots find practically all pairs that overlap by ``percent``."""
    rows = max((r for r in range(1, SLOTS + 1) if (1 - (percent / 100) ** r) ** (SLOTS // r) <= MISSED_BY_BANDS), default=1)
    return SLOTS // rows, rows


def least_agreement(percent: int) -> float:
    """The share of slots in which practically all pairs that overlap by ``percent`` agree at least."""
    same, below = percent / 100, 0.0
    for slots in range(SLOTS + 1):
        below += comb(SLOTS, slots) * same ** slots * (1 - same) ** (SLOTS - slots)
        if below > MISSED_BY_SKETCH:
            return slots / SLOTS
    return 1.0


def super_minhash(shingles: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """The signature of each of ``count`` sets, one row each; ``owner`` says which set a shingle is of."""
    signatures = np.full((count, SLOTS), np.iinfo(np.uint64).max, np.uint64)
    slot = (shingles % np.uint64(SLOTS)).astype(np.int64)
    stride = (mix(shingles) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for rank in range(SLOTS):
        part = mix(shingles + np.uint64(rank)) >> np.uint64(32)
        np.minimum.at(signatures.reshape(-1), owner * SLOTS + slot, part | np.uint64(rank << 32))
        open_sets = np.zeros(count, bool)
        left = np.unique(owner)
        open_sets[left] = signatures[left].max(axis=1) >= np.uint64((rank + 1) << 32)
        keep = open_sets[owner]
        if not keep.any():
            break
        shingles, owner, stride = shingles[keep], owner[keep], stride[keep]
        slot = (slot[keep] + stride) % SLOTS
    return signatures


def _fingerprints(part: pa.Array, bands: int, rows: int) -> list[pa.Array]:
    flat = Flat(part, LOWER)
    shingles, owner = text_shingles(flat)
    signatures = super_minhash(shingles, owner, flat.count)
    sums = np.zeros((2, flat.count), np.uint64)
    np.add.at(sums[0], owner, shingles)
    np.add.at(sums[1], owner, mix(shingles + np.uint64(1)))
    keys = np.tile(np.arange(bands, dtype=np.uint64), (flat.count, 1))
    for row in range(rows):
        keys = mix(keys * np.uint64(31) + signatures[:, row:bands * rows:rows])
    return [pa.array(np.bincount(owner, minlength=flat.count)), *(pa.array(s.view(np.int64)) for s in sums),
            pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
            pa.array([row.tobytes() for row in signatures.astype(np.uint8)], pa.binary())]


def fingerprint(text: Column, percent: int) -> Column:
    """Size and identity of each text's set, its band keys, and the low byte of each signature slot."""
    bands, rows = banding(percent)

    @F.arrow_udf(_PRINT)
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = zip(*(_fingerprints(part, bands, rows) for _, part in slices(batch)))
            names = ["n_shingles", "low", "high", "bands", "sketch"]
            yield pa.StructArray.from_arrays([pa.concat_arrays(c) for c in columns], names=names) if len(batch) else pa.array([], pa.struct([
                ("n_shingles", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())]))

    return prints(text)


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingle_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        rows = []
        for _, part in slices(batch):
            flat = Flat(part, LOWER)
            shingles, owner = text_shingles(flat)
            rows += np.split(shingles.view(np.int64), np.searchsorted(owner, np.arange(1, flat.count)))
        yield pa.array(rows, pa.list_(pa.int64()))


@F.arrow_udf(T.DoubleType())
def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of slots in which two sketches agree."""
    left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, SLOTS) for x in (a, b))
    return pa.array((left == right).mean(axis=1))


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sketches don't rule out a link."""
    sketches = classes.select("doc", "sketch")
    return (pairs.join(sketches.toDF("a", "sketch a"), "a").join(sketches.toDF("b", "sketch b"), "b")
            .filter(agreement("sketch a", "sketch b") >= least_agreement(percent)).select("a", "b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are linked."""
    shared = F.size(F.array_intersect("set a", "set b"))
    return (pairs.join(sets.toDF("a", "set a"), "a").join(sets.toDF("b", "set b"), "b")
            .filter(100 * shared >= percent * (F.size("set a") + F.size("set b") - shared)).select("a", "b"))


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full sets of the documents in ``ids`` (doc)."""
    ids = F.broadcast(ids) if ids.count() <= IDS_TO_BROADCAST else ids
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("doc"), "left_semi")
    return materialize(texts.select(F.col("doc_id").alias("doc"), shingle_set("text").alias("shingles")), "shingle-sets")


def _rare_pairs(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share a shingle where linked sets must share one."""
    each = sets.select("doc", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    ranked = (each.join(common, "shingle", "left").groupBy("doc", "n")
              .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("holders", F.lit(1)).alias("holders"), "shingle"))).alias("order"))
              .join(components, F.col("doc") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc"))
              .select("doc", "n", "component", F.posexplode(F.slice("order", F.lit(1), F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1)))
              .filter("col.holders > 1").select("doc", "n", "component", "pos", "col.shingle"))
    a, b = (materialize(ranked, "rare-shingles").toDF(*[f"{c}_{side}" for c in ("doc", "n", "component", "pos")], "shingle") for side in "ab")
    # ``a`` is the smaller set, so it shares at least as many shingles as with a set of its own size.
    a = a.filter((F.col("n_a") - F.col("pos_a")) * (100 + percent) >= 2 * percent * F.col("n_a"))
    needed = (F.col("n_a") + F.col("n_b")) * percent
    enough = [(F.col(f"n_{side}") - F.col(f"pos_{side}")) * (100 + percent) >= needed for side in "ab"]
    return (a.join(b, "shingle").filter((F.struct("n_a", "doc_a") < F.struct("n_b", "doc_b")) & (F.col("component_a") != F.col("component_b"))
                                        & enough[0] & enough[1])
            .select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that the document is linked to over
    any number of steps, itself included; that one is kept.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), percent).alias("p")).select("doc_id", "p.*"), "fingerprints")
    same = ["n_shingles", "low", "high"]
    classes = materialize(prints.filter("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("doc"), F.min_by("bands", "doc_id").alias("bands"), F.min_by("sketch", "doc_id").alias("sketch")), "classes")

    dealt = classes.select("doc", "n_shingles", F.explode("bands").alias("bucket")).repartition("bucket")
    crowds = dealt.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    members = materialize(dealt.join(crowds, "bucket"), "buckets")
    company = members.groupBy("doc").agg(F.sum("members").alias("company"))
    hubs = (members.join(company, "doc").groupBy("bucket")
            .agg(F.max(F.struct("company", -F.col("doc"), "n_shingles")).alias("hub"))
            .select("bucket", (-F.col("hub.col2")).alias("b"), F.col("hub.n_shingles").alias("n_b")))
    pairs = (members.join(hubs, "bucket").filter((F.col("doc") != F.col("b")) & _sizes_fit("n_shingles", "n_b", percent))
             .select(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b")).distinct())
    pairs = materialize(_promising(pairs, classes, percent), "pairs")
    ids = pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct()
    links = materialize(_confirmed(pairs, _sets(docs, ids), percent), "near-links")
    components = materialize(connected_components(links), "components")

    whose = members.join(components, F.col("doc") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc"))
    unsettled = whose.groupBy("bucket").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
    rest = materialize(members.select("bucket", "doc").join(unsettled.filter("members > 2 and low < high"), "bucket", "left_semi")
                       .select("doc").distinct(), "unsettled")
    sets = _sets(docs, rest)
    more = _confirmed(_promising(_rare_pairs(sets, components, percent), classes, percent), sets, percent)
    components = connected_components(links.unionByName(more))

    found = (prints.join(classes.select(*same, "doc"), same, "left").join(components, F.col("doc") == F.col("node"), "left")
             .withColumn("component_id", F.coalesce("component", "doc", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
