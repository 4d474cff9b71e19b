"""Streaming fact load: each arriving lake record is matched against the static registry.

The lake stream is cleaned and joined to the usable registry periods (a
stream-static join, so the registry is never part of the streaming state).
One streaming query handles each micro-batch: the batch is cleaned once
and its fact rows, size overflows and rejected rows are written to
``<out>/<table>/stream=<checkpoint>/batch=<id>``.  A replayed batch (after a restart) rewrites
the same folders, and a folder becomes visible only when its write job
commits, so every batch appears exactly once.  Position-based labels are
not part of a streaming load: positions need the whole fact.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.operators.cleaning import tag_lake
from starcube.operators.fact import core_fact, kept_pairs, matched_pairs, overflow_pairs
from starcube.sources.schemas import LAKE_COLUMNS


def fact_outputs(batch: DataFrame, registry: DataFrame) -> dict:
    """Fact rows, size overflows and rejected rows of one batch of raw lake rows."""
    return outputs_of_tagged(tag_lake(batch), registry)


def outputs_of_tagged(tagged: DataFrame, registry: DataFrame) -> dict:
    """Fact rows, size overflows and rejected rows of parsed lake rows."""
    clean = tagged.filter(F.col("reason").isNull()).select(*LAKE_COLUMNS)
    pairs = matched_pairs(clean, registry)
    return {
        "fact": core_fact(kept_pairs(pairs)),
        "overflow": overflow_pairs(pairs).drop("size_needed"),
        "rejected": tagged.filter(F.col("reason").isNotNull()).drop("start_ts", "end_ts"),
    }


def write_batch(batch: DataFrame, batch_id: int, registry: DataFrame, out_root: str, stream: str = "") -> None:
    """Write one micro-batch's outputs to folders named by its id, replacing a replay's.

    ``stream`` tells streams apart, as each numbers its batches from 0.
    """
    name_of_stream = sha256(stream.encode()).hexdigest()[:16]
    tagged = tag_lake(batch).persist()
    try:
        for name, df in outputs_of_tagged(tagged, registry).items():
            df.write.mode("overwrite").parquet(f"{out_root}/{name}/stream=s{name_of_stream}/batch={batch_id}")
    finally:
        tagged.unpersist()


def run_fact_stream(spark: SparkSession, stream: DataFrame, registry: DataFrame, out_root: str,
                    checkpoint_root: str) -> str:
    """Append everything available in ``stream`` to ``<out_root>/fact`` and stop."""
    query = (stream.writeStream
             .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, registry, out_root, checkpoint_root))
             .option("checkpointLocation", checkpoint_root).trigger(availableNow=True).start())
    query.awaitTermination()
    return f"{out_root}/fact"


def read_output(spark: SparkSession, out_root: str, name: str = "fact") -> DataFrame:
    """All committed batches of one output, without the columns that name their folders."""
    return spark.read.parquet(f"{out_root}/{name}").drop("stream", "batch")
