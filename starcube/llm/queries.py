"""The operators of this package, applied to the tables of one input folder.

Every function takes (session, folder) and returns one row per document or
page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm import (decontamination, html_text, language_model, mixing, near_duplicates, quality, ranked_search, secrets,
                          sharding, spelling, token_files, toxicity, vector_duplicates)
from starcube.session import configure

SHARDS = [f"shard-{k:04d}" for k in range(256)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _remainder(divisor: int):
    """The part of the corpus a document falls in, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind a document holds, where they are, and a digest of those found by fixed patterns."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", secrets.find_secrets(F.col("text"), ranks=secrets.common_words(docs.select("text"))).alias("secrets"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        count("guess"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under an n-gram model and a unigram one, both learned from six sevenths."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _remainder(7) == 2)
    model = language_model.fit_language_model(docs.filter("not held_out"))
    return (docs.select("doc_id", "held_out", language_model.score_texts(F.col("text"), model).alias("s"))
            .select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "s.base_score", "s.score", F.pow(F.lit(10.0), -F.col("s.score") / F.col("s.n_tokens")).alias("perplexity")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = _table(spark, folder, "pages")
    model = html_text.fit_extractor(html_text.example_pages())
    text = html_text.main_text(F.col("html"), model)
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document."""
    return sharding.place_on_shards(_table(spark, folder, "documents").select("doc_id"), SHARDS)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of each document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of sources takes from each document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document, and whether it is kept."""
    return quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(_remainder(5) != 0))
    return (docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), toxicity.score_toxicity(F.col("text"), model).alias("t"))
            .select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                    F.size("t.passages").alias("n_passages")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids stand in the token files, and their checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.round_trip(_table(spark, folder, "documents"), tokenizer)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of each longer word that occurs twice or more, with misspellings planted in one of 31 runs."""
    return spelling.spelling_forms(spelling.count_words(_table(spark, folder, "documents")))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of each embedding."""
    return vector_duplicates.near_vectors(_table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
