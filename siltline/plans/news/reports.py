"""Reports and models built from the articles in the landing folder."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.text import comma_pieces
from siltline.operators.dedup import first_per_key
from siltline.operators.graph import co_occurrence_rank
from siltline.operators.naive_bayes import NaiveBayesTextModel
from siltline.sources.datasets import load
from siltline.sources.json_text import parse_json_objects
from siltline.sources.workspace import materialize, make_scratch_path

log = logging.getLogger(__name__)


def parse_articles(files: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse ``file_text`` into ``article_id`` and the ``fields_ddl`` columns, keeping only JSON objects with an ID."""
    parsed = parse_json_objects(
        files, "file_text", f"id string, {fields_ddl}", any_as_text=True
    )
    return (
        parsed.filter("id IS NOT NULL")
        .withColumnRenamed("id", "article_id")
        .drop("file_text")
    )


def deduplicate_articles(files: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse files with :func:`parse_articles` and keep the first record landed for each article ID."""
    landing_order = ["modified_at", "file_name"]
    return first_per_key(
        parse_articles(files, fields_ddl), ["article_id"], landing_order
    ).drop(*files.columns)


def count_by_schema_phase(files: DataFrame) -> DataFrame:
    """Count the parseable files per schema phase, and how many populate the fields affected by schema drift."""
    fields_ddl = "id string, _schema_phase string, index_tracker string, related string"
    return (
        parse_json_objects(files, "file_text", fields_ddl, any_as_text=True)
        .groupBy("_schema_phase")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count("index_tracker").alias("tracked_count"),
            F.count_if(F.col("related") != "").alias("related_count"),
        )
    )


def compute_symbol_pagerank(files: DataFrame) -> DataFrame:
    """Compute PageRank on the symbol co-occurrence graph, with edges weighted by the number of shared articles."""
    mentions = deduplicate_articles(files, "related string").select(
        comma_pieces("related").alias("symbols")
    )
    return co_occurrence_rank(mentions, "symbols").withColumnRenamed("node", "symbol")


def categorize_articles(
    files: DataFrame, train_before: datetime, model_path: str
) -> tuple[DataFrame, float | None]:
    """Train and save a naive Bayes classifier on the labelled articles published before ``train_before``.

    Return predictions for all articles and the accuracy on labelled held-out articles (None if there are none).
    """
    articles = deduplicate_articles(
        files, "category string, datetime bigint, headline string, summary string"
    )
    category = F.nullif("category", F.lit(""))
    is_training = F.coalesce(
        category.isNotNull() & (F.col("datetime") < int(train_before.timestamp())),
        F.lit(False),
    )
    tokens = F.array_remove(
        F.split(F.lower(F.concat_ws(" ", "headline", "summary")), r"(?U)\s+"), ""
    )
    columns = {"is_training": is_training, "actual_category": category, "words": tokens}
    documents = materialize(
        articles.withColumns(columns).select("article_id", *columns)
    )
    model = NaiveBayesTextModel.fit(
        documents.filter("is_training"), "words", "actual_category", model_path
    )
    predictions = materialize(model.predict(documents, "words", "predicted_category"))
    held_out = predictions.filter("NOT is_training")
    accuracy = held_out.agg(
        F.expr("avg(int(predicted_category = actual_category))")
    ).first()[0]
    log.info("category accuracy outside training: %s", accuracy)
    return predictions, accuracy


def news_phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles in the landing folder by schema phase."""
    return count_by_schema_phase(load(spark, data_dir, "news_files"))


def news_symbol_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's PageRank centrality in the news co-occurrence graph."""
    return compute_symbol_pagerank(load(spark, data_dir, "news_files"))


def news_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article with its feed-assigned category, if any, and the category predicted from its text."""
    files = load(spark, data_dir, "news_files")
    return categorize_articles(
        files,
        datetime(2026, 3, 5, tzinfo=UTC),
        make_scratch_path(spark, "category-model"),
    )[0]
