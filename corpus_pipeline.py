"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: quality rules, exact
deduplication, one document of each group of near duplicates, a mix of sources
by weight, and packing into sequences. Between stages the documents are written
to the shared work folder, so a failed run costs one stage at most. Each stage
reads its documents straight from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gantry.llm.common import file_row, read_table, stage
from gantry.llm.exact_dedup import drop_duplicates
from gantry.llm.mixing import mixed_documents
from gantry.llm.packing import pack_documents
from gantry.llm.quality_rules import reject_documents
from gantry.llm.similarity_join import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules and whose source does."""
    return reject_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each set of equal documents."""
    return drop_duplicates(docs, file_row())


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of documents that share most five-word sequences."""
    return drop_near_duplicates(docs, file_row())


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixed_documents(docs, file_row())


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact deduplication", exact_dedup),
    ("near-duplicate join", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
