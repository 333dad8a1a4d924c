"""Prepares a corpus for training: from raw documents to sequences of token ids, stage by stage.

Each stage takes the documents that the stage before it kept and returns documents with the same
columns, except for the last, which returns the packed pieces. What a stage returns is written to the
session's shared folder and read again, so a lost executor never sends the job back over earlier stages.

Null texts count as empty ones, which the quality rules reject. Rows that repeat both id and text are one
document from `exact_dedup` on. Every stage turns an empty table into an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymart.llm.common import read_table, stored
from skymart.llm.exact_dedup import without_exact_duplicates
from skymart.llm.packing import pack_texts
from skymart.llm.quality_rules import without_rejected
from skymart.llm.secret_scan import mask_live_secrets
from skymart.llm.simhash_dedup import without_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return without_rejected(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return without_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group with near fingerprints."""
    return without_near_duplicates(docs)


def secret_masking(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks live credentials; every document stays."""
    return mask_live_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the documents and places them in sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_masking", secret_masking),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
