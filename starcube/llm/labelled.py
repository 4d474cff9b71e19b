"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, sample: int) -> DataFrame:
    """text and the integer ``label`` of up to ``sample`` labelled documents; other documents have a null label.

    The sample is drawn by a hash of doc_id, so reruns agree, and its size
    bounds the table of ids that is broadcast.  Rows without a label or an id
    are not drawn.
    """
    drawn = (labels.select(F.col("doc_id").alias("labelled id"), F.col(label).cast("int").alias("label"))
             .dropna().orderBy(F.xxhash64("labelled id"), "labelled id").limit(sample))
    return (docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled id"), "left")
            .select("text", "label"))
