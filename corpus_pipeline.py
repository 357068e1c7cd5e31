"""Pipeline from raw documents to training token IDs: filter, deduplicate, pseudonymize, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves the columns of ``docs``, including any extra ones. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltline.llm.columns import word_count
from siltline.llm.pseudonyms import pseudonymize
from siltline.llm.quality import filter_by_quality
from siltline.llm.queries import (
    load_table,
    get_pseudonym_key,
    tokenize_documents,
    build_training_mixture,
)
from siltline.llm.simhash import drop_near_duplicates
from siltline.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so ``n_chars`` stays valid. No rows are dropped."""
    return pseudonymize(docs, get_pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, keeping its ID, in shuffled order. Null is treated as a separate source."""
    return build_training_mixture(docs, word_count("text")).rows(labels=())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token IDs, plus digests of the IDs and the decoded text. Null and empty texts produce no tokens."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", hide_personal_data),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
