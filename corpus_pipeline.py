"""From raw documents to a clean, mixed and sharded corpus.

Each stage takes (session, documents, input folder) and returns the documents
it keeps, which are written as Parquet and read again for the next one.  The
last stage adds the shard that each document belongs to.  Null and empty texts
pass every filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.decontamination import find_leaks
from starcube.llm.mixing import apply_mix, mix_sources
from starcube.llm.near_duplicates import near_duplicates
from starcube.llm.queries import SHARDS
from starcube.llm.sharding import place_on_shards
from starcube.llm.toxicity import fit_toxicity, score_toxicity
from starcube.session import configure, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic, by a model of all labels."""
    configure(spark)
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(score_toxicity(F.col("text"), model)["score"] < 0.5)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, which share four fifths of their shingles or more."""
    configure(spark)
    return _without(docs, near_duplicates(docs, percent=80).filter("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    configure(spark)
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    configure(spark)
    return apply_mix(docs, mix_sources(docs))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the shard each belongs to."""
    configure(spark)
    return place_on_shards(docs, SHARDS)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(materialize(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = configure(spark).read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder.rstrip("/")), f"stage-{name}")
    return docs
