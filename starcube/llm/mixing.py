"""Mixing sources to target weights, in equal blocks of words.

Targets: the mix takes ``share`` times the words of the corpus.  Sources share
them by weight, but none gives more than ``most`` times its own words; what it
can't give is shared by weight among the others.

Apportionment: the mix is cut into blocks of equal size, a hundredth of the
smallest target, so that small sources get their part of a mix of any size.
Each block goes to the source with the highest quotient target / (2k + 1),
where k is the number of blocks it has (the Sainte-Laguë method).  That is the
target divided by a common divisor, and rounded; only the few blocks next to
the divisor are compared one by one.  Consecutive blocks fill consecutive
output shards, so every shard holds close to the target proportions.

Selection: the documents of a source stand in an order that depends on the
seed only.  The source gives as many words as its blocks hold, from the first
document on, and starts again after the last one.

Words are runs of characters other than space and the characters 9 to 13; a
null text has none.  Rows without a source form a source of their own, the
last.  Everything is DataFrame expressions.  Tables of sources are small
whatever the number of documents; a large source is cut into ranges
of its seeded order, so no task holds a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.session import materialize

WEIGHTS = (5, 2, 1)
_RANGE_BITS = 12
_LEAST_BLOCKS = 100


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """source, source_size and target of every source in ``sized`` (source, size).

    Sources take ``weights`` in turn, by the code points of their names.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.row_number().over(by_name) - 1) % len(weights) + 1))
               .withColumn("limit", most * F.col("source_size")))
    # In this order, the sources that reach their limits come first.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (sources.withColumn("level", left / weight_left)
            .withColumn("level", F.max(F.when(F.col("limit") > F.col("weight") * F.col("level"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.coalesce(F.least("limit", F.col("weight") * F.col("level")), "limit").alias("target")))


def shard_quotas(targets: DataFrame, blocks: int | None = None, shards: int = 64) -> DataFrame:
    """source, shard, blocks and block_words: how many blocks each source gives to each output shard.

    The mix has about ``blocks`` blocks, or as many as the smallest target needs.
    """
    everything, shard = Window.partitionBy(), Window.partitionBy("shard")
    total = F.sum("target").over(everything)
    size = F.ceil(total / blocks) if blocks else F.floor(F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything) / _LEAST_BLOCKS)
    # For each shard, ``seats`` blocks fill it and those before it.
    cut = (targets.filter("target > 0").withColumn("block_words", F.greatest(F.lit(1), size)).withColumn("total", total)
           .withColumn("sources", F.count("*").over(everything))
           .select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
           .withColumn("seats", F.ceil(F.round(F.col("total") / F.col("block_words")) * (F.col("shard") + 1) / shards)))
    # Rounding moves the sum by half a block per source at most, so these divisors give too few and too many blocks.
    rounded = lambda seats: F.floor(F.col("target") * F.greatest(F.lit(0), seats) / F.col("total") + 0.5)
    bids = (cut.withColumn("sure", rounded(F.col("seats") - F.col("sources") / 2 - 1))
            .withColumn("open", F.col("seats") - F.sum("sure").over(shard))
            .withColumn("held", F.explode(F.sequence("sure", rounded(F.col("seats") + F.col("sources") / 2 + 1)))))
    rank = F.row_number().over(shard.orderBy((F.col("target") / (2 * F.col("held") + 1)).desc(), F.col("source").asc_nulls_last(), "held"))
    filled = (bids.withColumn("won", (rank <= F.col("open")).cast("long")).groupBy("source", "block_words", "shard")
              .agg((F.first("sure") + F.sum("won")).alias("filled")))
    earlier = F.lag("filled", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return filled.select("source", "block_words", "shard", (F.col("filled") - earlier).alias("blocks")).filter("blocks > 0")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """doc_id, size, source_size, target and taken for every row of ``docs`` (doc_id, source, text).

    ``taken`` is the number of words that the mix takes from the document,
    repeats counted.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = materialize(docs.select("doc_id", "source", words.alias("size")), "mix-sizes")
    targets = materialize(source_targets(sized, weights, share, most), "mix-targets")
    quotas = (shard_quotas(targets, shards=1).groupBy("source")
              .agg(F.sum(F.col("blocks") * F.col("block_words")).alias("given")))
    place = F.xxhash64(F.lit(seed), "doc_id")
    placed = sized.select("doc_id", "source", "size", place.alias("place"),
                          F.shiftright(place, 64 - _RANGE_BITS).alias("range"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .withColumn("first", F.coalesce(F.sum("words").over(before), F.lit(0)))
              .select(F.col("source").alias("of"), F.col("range").alias("at"), "first"))
    shares = (targets.join(quotas.withColumnRenamed("source", "by"), F.col("source").eqNullSafe(F.col("by")), "left")
              .select(F.col("source").alias("from"), "source_size", "target", F.coalesce("given", F.lit(0)).alias("given")))
    ranges = ranges.join(shares, F.col("of").eqNullSafe(F.col("from")))
    inside = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("first") + F.coalesce(F.col("words before"), F.lit(0))
    once = F.least("size", F.greatest(F.lit(0), F.col("given") - start))
    again = F.least("size", F.greatest(F.lit(0), F.col("given") - F.col("source_size") - start))
    return (placed.withColumn("words before", F.sum("size").over(inside))
            .join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
            .select("doc_id", "size", "source_size", "target", (once + again).cast("long").alias("taken")))


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of the mix, whole: each as often as ``taken`` holds its size, to the nearest number.

    Texts without words take no part in the mix and stay as they are.
    """
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int"))
    times = mix.select(F.col("doc_id").alias("mixed id"), copies.alias("mixed copies")).filter("`mixed copies` > 0").dropDuplicates(["mixed id"])
    return (docs.join(times, docs["doc_id"].eqNullSafe(F.col("mixed id")))
            .select(*[docs[f"`{c}`"] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("mixed copies"))).alias("mixed copy"))
            .drop("mixed copy"))
