"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, most: int) -> DataFrame:
    """(text, label) of at most `most` documents that have a label, chosen by a hash of doc_id.

    Only the chosen ids and labels are broadcast; texts stay where they are read.
    Of several labels for one document, the smallest counts.
    """
    chosen = (labels.select(F.col("doc_id").alias("labelled"), label.cast("int").alias("label")).where("label is not null and labelled is not null")
              .groupBy("labelled").agg(F.min("label").alias("label")).orderBy(F.xxhash64("labelled"), "labelled").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("text", "label")


def held_out(key: str = "doc_id") -> Column:
    """A third of all documents, never learned from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1
