"""Train models on the magnitude and depth of labelled events, and predict labels for all events."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.times import epoch_millis
from siltline.operators.models import (
    LinearModel,
    area_under_roc,
    root_mean_squared_error,
)
from siltline.plans.quakes.events import RISK_SCORE, has_valid_magnitude, staged_events
from siltline.sources.datasets import load
from siltline.sources.workspace import materialize, make_scratch_path

log = logging.getLogger(__name__)

FEATURES = ["magnitude", "depth_km"]

_TRAIN_BEFORE = datetime(2026, 3, 1, tzinfo=UTC)


def train_risk_score_model(
    bronze: DataFrame, train_before: datetime, model_path: str
) -> tuple[DataFrame, float | None]:
    """Fit and save an aftershock risk score model, and predict a score for every event, clipped to 0..10.

    Also returns the RMSE on the labelled holdout events.
    """
    predictions = _fit_and_predict(
        bronze, RISK_SCORE, F.col(RISK_SCORE).between(0, 10), train_before, model_path
    )
    scores = predictions.selectExpr(
        "event_id",
        "is_training",
        "label AS actual_score",
        "CASE WHEN prediction < 0 THEN 0 WHEN prediction > 10 THEN 10 ELSE prediction END AS predicted_score",
    )
    rmse = root_mean_squared_error(
        scores.filter("NOT is_training"), "actual_score", "predicted_score"
    )
    log.info("risk score error outside training: %s", rmse)
    return scores, rmse


def train_tsunami_classifier(
    bronze: DataFrame, train_before: datetime, model_path: str
) -> tuple[DataFrame, float | None]:
    """Fit and save a tsunami flag classifier, and predict the probability that each event is flagged.

    Also returns the ROC AUC on the holdout events.
    """
    has_valid_label = F.col("tsunami_flag").isin(0, 1)
    predictions = _fit_and_predict(
        bronze, "tsunami_flag", has_valid_label, train_before, model_path, logistic=True
    )
    auc = area_under_roc(predictions.filter("NOT is_training"), "label", "prediction")
    log.info("tsunami flag area under the ROC curve outside training: %s", auc)
    return (
        predictions.selectExpr(
            "event_id",
            "is_training",
            "label AS actual_flag",
            "prediction AS probability",
        ),
        auc,
    )


def quakes_risk_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's reported risk score, if any, and the prediction of a model trained on events before March."""
    bronze = load(spark, data_dir, "quake_bronze")
    return train_risk_score_model(
        bronze, _TRAIN_BEFORE, make_scratch_path(spark, "risk-model")
    )[0]


def quakes_tsunami_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's predicted tsunami flag probability, to help identify suspect or missing flags."""
    bronze = load(spark, data_dir, "quake_bronze")
    return train_tsunami_classifier(
        bronze, _TRAIN_BEFORE, make_scratch_path(spark, "tsunami-model")
    )[0]


def _fit_and_predict(
    bronze: DataFrame,
    label_column: str,
    has_valid_label: Column,
    train_before: datetime,
    model_path: str,
    logistic: bool = False,
) -> DataFrame:
    """Fit and save a model on labelled events before ``train_before``, and score all valid events.

    The train/test split is by event time because the model is applied to events later than its training data.
    """
    events = materialize(
        staged_events(bronze, [*FEATURES, "event_time", label_column])
        .filter(
            F.isnotnull("event_time")
            & has_valid_magnitude()
            & F.col("depth_km").between(0, 1000)
        )
        .withColumn("label", F.when(has_valid_label, F.col(label_column)))
        .withColumn(
            "is_training",
            F.isnotnull("label") & (F.col("event_time") < epoch_millis(train_before)),
        )
        .drop("event_time", label_column)
    )
    model = LinearModel.fit(events.filter("is_training"), FEATURES, "label", logistic)
    if model is None:
        return events.withColumn("prediction", F.lit(None).cast("double"))
    model.save(bronze.sparkSession, model_path)
    return events.withColumn("prediction", model.prediction())
