"""From raw documents to packed training sequences.

Each stage takes what the one before it kept:

1. quality: drop poorly written documents,
2. toxicity: drop toxic ones,
3. near_duplicates: keep one document of each class of similar texts,
4. packing: put the tokens of the rest into sequences of one length.

The classifiers are fitted to the labels of the `labels` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mlyard.llm.ngram_join import one_of_each
from mlyard.llm.packing import packed
from mlyard.llm.quality import well_written
from mlyard.llm.tables import read, settle
from mlyard.llm.toxicity import civil


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return well_written(docs, read(spark, sf_dir, "labels"))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return civil(docs, read(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packed(docs)


STAGES = [
    ("quality", keep_quality),
    ("toxicity", keep_civil),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`, writing what each one keeps."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
