"""Cleans a document collection for language-model training, stage by stage.

Each stage reads all documents that the stage before it kept and its result is written as Parquet
before the next one starts, so a lost executor never repeats earlier stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import exact_dedup, language_id, length_buckets, pii, shingle_join
from shoplens.llm.storage import saved
from shoplens.sources.tables import read_table

#: Name and function of (spark, documents, data folder) of every stage, in order.
STAGES = [
    ("identify language", language_id.keep_identified),
    ("drop exact copies", exact_dedup.keep_distinct),
    ("drop near copies", shingle_join.keep_one_of_similar),
    ("redact personal data", pii.redact_documents),
    ("pack by length", length_buckets.pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table of a folder; returns what the last one makes."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
