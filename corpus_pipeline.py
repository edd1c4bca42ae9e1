"""Prepare a document table for training: from raw documents to packed token sequences.

Each stage takes the session, the documents that the stage before it kept, and the data folder. All
but the last return rows with the columns of ``documents``. Rows that share an id count as one
document from the near-duplicate stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm import decontamination, language, near_duplicates, packing, secrets
from liftlens.llm.batches import read, stored


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents whose id is not among ``removed``."""
    return docs.join(stored(removed.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null, empty or without a letter."""
    model = language.fit(docs)
    if model is None:  # nothing to learn from: only texts without a letter are certain to have no language
        return without(docs, docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))))
    found = language.identify(docs, model)
    return without(docs, found.where(F.col("lang_pred") == language.UNDETERMINED))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    single = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    groups = near_duplicates.find_near_duplicates(docs)
    return without(without(docs, repeated).unionByName(single), groups.where(~F.col("kept")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without(docs, decontamination.find_leaks(docs, read(spark, data_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask the secrets in the texts; all documents stay."""
    return secrets.mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into token sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again by the next stage."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
