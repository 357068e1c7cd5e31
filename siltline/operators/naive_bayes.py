"""Multinomial naive Bayes for text, stored as tables so that it scales to any vocabulary size and label count."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltline.functions.columns import array_literal
from siltline.operators.joins import join_skewed

_LABEL_SCHEMA = "label string, log_prior double, log_unseen double"


@dataclass(frozen=True)
class NaiveBayesTextModel:
    """A persisted naive Bayes text classifier.

    ``labels`` holds each label's log prior and the smoothed log probability of a word not seen with that label.
    ``weights`` holds the log-likelihood ratio of each observed ``word`` and label against that baseline. Every word
    also has a row with a null label and weight 1, used to count a document's in-vocabulary words.
    """

    labels: DataFrame
    weights: DataFrame

    @classmethod
    def fit(
        cls, documents_df: DataFrame, words_col: str, label_col: str, path: str
    ) -> NaiveBayesTextModel:
        """Train on labelled word arrays with Laplace (add-one) smoothing, and save the model to a new ``path``."""
        spark = documents_df.sparkSession
        documents_df = documents_df.select(
            F.col(label_col).alias("label"), F.col(words_col).alias("words")
        ).dropna()
        tokens_df = documents_df.select("label", F.explode("words").alias("word"))
        word_counts_df = tokens_df.groupingSets(
            [["word", "label"], ["word"]], "word", "label"
        ).count()
        weight = F.when(F.isnull("label"), 1.0).otherwise(F.log1p("count"))
        word_counts_df.select("word", "label", weight.alias("weight")).write.parquet(
            f"{path}/weights"
        )

        vocab_size = max(
            cls._read_weights(spark, path).filter("label IS NULL").count(), 1
        )
        documents_df.groupBy("label").agg(
            F.log(F.count("*") / max(documents_df.count(), 1)).alias("log_prior"),
            (-F.log(F.sum(F.size("words")) + vocab_size)).alias("log_unseen"),
        ).write.parquet(f"{path}/labels")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayesTextModel:
        return cls(
            spark.read.schema(_LABEL_SCHEMA).parquet(f"{path}/labels"),
            cls._read_weights(spark, path),
        )

    def predict(
        self, documents_df: DataFrame, words_col: str, prediction_col: str
    ) -> DataFrame:
        """Replace ``words_col`` with the most likely label, or null if the model has no labels.

        Out-of-vocabulary words are ignored, and the remaining columns must uniquely identify a document. Each
        document is scored only for the labels seen with any of its words, plus the label with the best baseline
        score, because no other label can score highest.
        """
        id_cols = [name for name in documents_df.columns if name != words_col]
        tokens_df = documents_df.select(
            F.struct(*id_cols).alias("document"),
            F.explode_outer(words_col).alias("word"),
        )
        weighted_df = join_skewed(tokens_df, self.weights, ["word"], "left")
        evidence_df = weighted_df.groupBy("document", "label").agg(
            F.zeroifnull(F.sum("weight")).alias("evidence")
        )

        known_word_count = F.max(F.when(F.isnull("label"), F.col("evidence"))).over(
            Window.partitionBy("document")
        )
        candidates_df = evidence_df.withColumn("known", known_word_count).withColumns(
            {
                "label": F.coalesce(
                    "label", self._best_without_evidence(F.col("known"))
                ),
                "evidence": F.when(F.isnull("label"), 0.0).otherwise(F.col("evidence")),
            }
        )
        best_label = F.expr(
            "min_by(label, struct(-(evidence + known * log_unseen + log_prior), label))"
        )
        scored_df = join_skewed(candidates_df, self.labels, ["label"], "left")
        return (
            scored_df.groupBy("document")
            .agg(best_label.alias(prediction_col))
            .select("document.*", prediction_col)
        )

    def _best_without_evidence(self, known_word_count: Column) -> Column:
        """Return the label with the best baseline score, which treats every word as unseen for that label.

        The collect stays small: only one label per prior can be best, and n documents yield at most sqrt(2n)
        distinct priors.
        """
        best_per_prior_df = self.labels.groupBy("log_prior").agg(
            F.expr("min_by(label, struct(-log_unseen, label)) AS label"),
            F.max("log_unseen").alias("log_unseen"),
        )
        pareto_front, max_log_unseen = [], -math.inf
        for row in sorted(best_per_prior_df.collect(), reverse=True):
            if row.log_unseen > max_log_unseen:
                pareto_front.append(row.asDict())
                max_log_unseen = row.log_unseen
        costs = F.transform(
            array_literal(pareto_front, f"array<struct<{_LABEL_SCHEMA}>>"),
            lambda x: F.struct(
                -(x["log_prior"] + known_word_count * x["log_unseen"]),
                x["label"].alias("label"),
            ),
        )
        return F.array_min(costs)["label"]

    @staticmethod
    def _read_weights(spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema("word string, label string, weight double").parquet(
            f"{path}/weights"
        )
