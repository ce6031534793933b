"""Each corpus operator applied to the tables of a data folder, with standard parameters.

Every job takes ``(spark, folder)`` and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gantry.llm import (
    balanced_packing,
    exact_dedup,
    html_text,
    language,
    licenses,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    repeated_text,
    similarity_join,
    spelling,
    vector_codes,
)
from gantry.llm.common import read_table


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return language.identify_languages(read_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which of equal documents stays."""
    return exact_dedup.mark_duplicates(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document piece in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of weighted sources takes."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    return quality_rules.judge_documents(read_table(spark, root, "documents"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is good and toxic."""
    return quality_classifier.classify(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, root, "pages"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return similarity_join.mark_near_duplicates(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return repeated_text.remove_repeats(read_table(spark, root, "documents"))


def vector_compression(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight bytes, with its error."""
    return vector_codes.compress_vectors(read_table(spark, root, "embeddings"))


def balanced_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document piece in sequences of about equal training cost."""
    return balanced_packing.pack_balanced(read_table(spark, root, "documents"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every word of the documents with its more frequent spelling."""
    return spelling.group_spellings(read_table(spark, root, "documents"))
