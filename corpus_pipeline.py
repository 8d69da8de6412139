"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept.  ``run`` writes every
stage's result to the shared folder before the next one reads it, so a lost
executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm import exact_duplicates, near_duplicates, packing, quality_rules, secrets
from campuspulse.llm.tables import documents, written


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that many documents of their source share."""
    return _measured(quality_rules.keep_good(docs))


def exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.keep_first(docs)


def near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that share 80 percent of their shingles or more."""
    return near_duplicates.keep_one_of_each(docs, min_percent=80)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced and ``n_chars`` brought up to date."""
    return _measured(secrets.without_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", quality),
    ("exact_duplicates", exact),
    ("near_duplicates", near),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
