"""Lightweight models trained with MLlib on the full dataset, stored as plain numbers and scored as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.sources.filesystem import Location
from siltline.sources.workspace import materialize


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column. Predicts a probability if ``logistic``."""

    intercept: float
    weights: dict[str, float]
    logistic: bool

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        logistic: bool = False,
    ) -> LinearModel | None:
        """Fit a least-squares or lightly regularised logistic regression. Return None if the input is empty."""
        training_df = df.select(
            _assemble_features(feature_cols),
            F.col(label_col).cast("double").alias("label"),
        )
        if training_df.isEmpty():
            return None
        if logistic:
            model = LogisticRegression(family="binomial", regParam=1e-4).fit(
                training_df
            )
        else:
            model = LinearRegression(solver="normal").fit(training_df)
        return cls(
            float(model.intercept),
            dict(zip(feature_cols, map(float, model.coefficients.toArray()))),
            logistic,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(**Location(spark, path).read_json())

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).publish_json(asdict(self))

    def prediction(self) -> Column:
        raw_score = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-raw_score)) if self.logistic else raw_score


def root_mean_squared_error(
    df: DataFrame, label_col: str, prediction_col: str
) -> float | None:
    """Return the RMSE over rows with a non-null label and prediction, or None if there are no such rows."""
    return df.agg(
        F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col(label_col), 2)))
    ).first()[0]


def area_under_roc(df: DataFrame, label_col: str, prediction_col: str) -> float | None:
    """Return the ROC AUC for 0/1 labels, or None unless both classes are present."""
    scored_df = df.select(
        F.col(label_col).cast("double").alias("label"),
        F.col(prediction_col).alias("rawPrediction"),
    ).dropna()
    return (
        BinaryClassificationEvaluator().evaluate(scored_df)
        if scored_df.select("label").distinct().count() == 2
        else None
    )


def with_nearest_centre(
    df: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Fit k-means with at most ``k`` clusters, and add each row's ``cluster_no`` and centroid array ``centre``.

    Duplicate points are aggregated into one weighted point before training, so the cost of each iteration scales
    with the number of distinct points rather than the row count.
    """
    weighted_points_df = materialize(df.groupBy(*feature_cols).count())
    centroids = [[0.0] * len(feature_cols)]
    if not weighted_points_df.isEmpty():
        kmeans = KMeans(k=k, seed=seed, weightCol="count", maxIter=300, tol=0.01)
        model = kmeans.fit(
            weighted_points_df.select(_assemble_features(feature_cols), "count")
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    def build_candidate(cluster_no: int, centroid: list[float]) -> Column:
        squared_distance = sum(
            F.pow(F.col(name) - value, 2) for name, value in zip(feature_cols, centroid)
        )
        return F.struct(
            squared_distance.alias("distance"),
            F.lit(cluster_no).alias("cluster_no"),
            F.lit(centroid).alias("centre"),
        )

    nearest = F.array_min(
        F.array(
            *(
                build_candidate(cluster_no, centroid)
                for cluster_no, centroid in enumerate(centroids)
            )
        )
    )
    return df.withColumn("_nearest", nearest).select(
        *df.columns, "_nearest.cluster_no", "_nearest.centre"
    )


def _assemble_features(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
        "features"
    )
