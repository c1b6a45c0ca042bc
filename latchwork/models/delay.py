"""Predict how many days a responding user takes to check. Lags are skewed, so the target is ln(1 + days)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expm1, greatest, lit, log1p

from latchwork.functions.instants import instant
from latchwork.models import training
from latchwork.operators.joins import lookup_join
from latchwork.sources.scratch import materialize

# Pseudo-counts for shrinking a user's mean towards the global mean. The model learns the best blend.
PRIOR_WEIGHTS = (1, 4)


def _get_labelled_lags(checks: DataFrame) -> DataFrame:
    valid_checks = checks.where(
        col("checked_at").isNotNull() & (col("days_after_notification") >= 0)
    )
    return valid_checks.withColumn("label", log1p("days_after_notification"))


def _get_training_lags(checks: DataFrame, cutoff: datetime) -> tuple[DataFrame, float]:
    """Return the labelled checks before `cutoff` and their mean label."""
    training_lags = _get_labelled_lags(checks).where(
        col("checked_at") < instant(cutoff)
    )
    return training_lags, training_lags.agg(avg("label")).first()[0] or 0.0


def _compute_smoothed_user_means(global_mean: float) -> list[Column]:
    total, count = (coalesce(column, lit(0)) for column in ("total", "count"))
    return [
        (total + weight * global_mean) / (count + weight) for weight in PRIOR_WEIGHTS
    ]


def _sums() -> list[Column]:
    return [F.sum("label").alias("total"), F.count("*").alias("count")]


def train(checks: DataFrame, cutoff: datetime, path: str) -> None:
    """Fit the model on the checks before `cutoff` and save it to `path`.

    To avoid target leakage, each check's features use only the user's lags in other campaigns, as for a future check.
    """
    training_lags, global_mean = _get_training_lags(checks, cutoff)
    training_lags = training_lags.fillna("", ["campaign_id"])
    user_window = Window.partitionBy("user_id")
    other_campaign_totals = (
        training_lags.groupBy("user_id", "campaign_id")
        .agg(*_sums())
        .withColumns(
            {
                column: F.sum(column).over(user_window) - col(column)
                for column in ("total", "count")
            }
        )
    )
    examples = lookup_join(
        training_lags, other_campaign_totals, ["user_id", "campaign_id"]
    )
    features = _compute_smoothed_user_means(global_mean)
    training.fit_regressor(
        examples.select(training.assemble_features(features), "label"),
        len(features),
        path,
    )


def score(checks: DataFrame, since: datetime, path: str) -> DataFrame:
    """Compute `predicted_days` for checks at or after `since`, using the model at `path` and the user's earlier lags.

    `baseline` is the user's lightly smoothed mean of ln(1 + days).
    """
    training_lags, global_mean = _get_training_lags(checks, since)
    holdout = _get_labelled_lags(checks).where(col("checked_at") >= instant(since))
    features = _compute_smoothed_user_means(global_mean)
    features_df = lookup_join(
        holdout, training_lags.groupBy("user_id").agg(*_sums()), ["user_id"]
    ).select(
        col("id").alias("action_id"),
        col("days_after_notification").alias("actual_days"),
        features[0].alias("baseline"),
        training.assemble_features(features),
    )
    predictions = training.apply_regressor(features_df, path, "predicted_days")
    return predictions.withColumn(
        "predicted_days", expm1(greatest("predicted_days", lit(0.0)))
    )


def backtest(checks: DataFrame, cutoff: datetime, output: str) -> DataFrame:
    """Train on checks before `cutoff` and score the rest, saving the model and its error metrics under `output`."""
    train(checks, cutoff, f"{output}/model")
    scored = materialize(score(checks, cutoff, f"{output}/model"))
    scorers = {"model": log1p("predicted_days"), "baseline": col("baseline")}
    training.export_quality_metrics(
        training.evaluate_regressors(scored, log1p("actual_days"), scorers), output
    )
    return scored.drop("baseline")
