"""Shared helpers for fitting, saving, applying and evaluating linear models."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    try_divide,
    when,
)

from latchwork.functions.instants import instant
from latchwork.operators.joins import lookup_join
from latchwork.sources.exports import VersionedFolder, export_json
from latchwork.sources.files import Location
from latchwork.sources.scratch import materialize

log = logging.getLogger(__name__)

RIDGE_PENALTY = 0.01
# A classifier needs this many minority-class examples and periods to be weighted equally with its baseline.
SHRINKAGE_PRIOR_EXAMPLES = 100
SHRINKAGE_PRIOR_PERIODS = 3
# Scores are rounded to this many decimals before ranking, which bounds the row count of the AUC calculation.
SCORE_DECIMALS = 5


class Events(NamedTuple):
    """The three event tables."""

    sends: DataFrame
    clicks: DataFrame
    checks: DataFrame

    def before(self, cutoff: datetime) -> "Events":
        """Return events before `cutoff`. Events with null timestamps are excluded, as they might be later."""
        time_cols = ("sent_at", "clicked_at", "checked_at")
        return Events(
            *(
                df.where(col(time_col) < instant(cutoff))
                for df, time_col in zip(self, time_cols)
            )
        )


def smoothed_log_odds(
    successes_col: str, trials_col: str, prior_successes: float, prior_trials: float
) -> Column:
    """Return the log odds of a rate, smoothed towards a prior of weight `prior_trials`. Null counts count as zero."""
    successes, trials = (
        coalesce(count_col, lit(0)) for count_col in (successes_col, trials_col)
    )
    return F.log(
        (successes + prior_successes)
        / (trials - successes + (prior_trials - prior_successes))
    )


def assemble_features(features: Sequence[Column]) -> Column:
    """Build the `features` array column expected by the fit and apply functions."""
    return array(*(feature.cast("double") for feature in features)).alias("features")


def _pad_training_set(examples: DataFrame, num_features: int) -> DataFrame:
    """Add two low-weight examples, labelled 0 and 1, so the regression is defined on empty or constant data."""
    padding = examples.sparkSession.range(2, numPartitions=1)
    padding = padding.select(
        array_repeat(lit(0.0), num_features), col("id").cast("double"), lit(1e-3)
    )
    weighted = examples.select(
        "features", col("label").cast("double"), lit(1.0).alias("weight")
    )
    return materialize(weighted.union(padding)).withColumn(
        "features", array_to_vector("features")
    )


def _build_linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel,
) -> Column:
    """Build the linear predictor as a column expression, avoiding the per-row vector objects of `transform`."""
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def fit_classifier(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression of `label` on `features`, and save it at `path` with its blend weight.

    Examples are reweighted so every calendar `period` has the same class balance, which keeps the model from learning
    differences in base rate between periods. The blend weight grows from 0 to 1 with each period's minority-class
    examples and with the effective number of periods they span. If it is zero, no model is fitted.
    """
    spark, examples, label = examples.sparkSession, materialize(examples), col("label")
    period_counts = examples.groupBy("period").agg(
        count_if(label).alias("yes"), count_if(~label).alias("no")
    )
    class_counts = [
        (positives, negatives)
        for _, positives, negatives in period_counts.collect()
        if positives and negatives
    ]
    minority_count = sum(map(min, class_counts))
    effective_periods = (
        minority_count**2 / sum(min(pair) ** 2 for pair in class_counts)
        if class_counts
        else 0
    )
    blend_weight = min(
        minority_count / (minority_count + SHRINKAGE_PRIOR_EXAMPLES),
        effective_periods / (effective_periods + SHRINKAGE_PRIOR_PERIODS),
    )
    if blend_weight < 0.5:
        log.warning(
            "only %d examples of the rarer outcome in %d periods, so the baseline prevails",
            minority_count,
            len(class_counts),
        )

    def fit_and_save(folder: str) -> None:
        Location(spark, f"{folder}/trust.txt").write_text(repr(blend_weight))
        if blend_weight:
            positive_rate = sum(positives for positives, _ in class_counts) / sum(
                map(sum, class_counts)
            )
            sample_weight = when(label, positive_rate * col("no")).otherwise(
                (1 - positive_rate) * col("yes")
            ) / expr("yes + no")
            weighted = lookup_join(examples, period_counts, ["period"]).select(
                array_to_vector("features").alias("features"),
                label.cast("double"),
                sample_weight.alias("weight"),
            )
            LogisticRegression(
                weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-4
            ).fit(weighted).save(f"{folder}/regression")

    VersionedFolder(spark, path).publish(fit_and_save)


def apply_classifier(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Replace `features` with `output_col`, a weighted blend of `baseline` and the classifier saved at `path`."""
    folder = VersionedFolder(df.sparkSession, path).current
    probability = col("baseline")
    if blend_weight := float(
        Location(df.sparkSession, f"{folder}/trust.txt").read_text()
    ):
        model_probability = 1 / (
            1
            + exp(
                -_build_linear_predictor(
                    LogisticRegressionModel.load(f"{folder}/regression")
                )
            )
        )
        probability = (
            blend_weight * model_probability + (1 - blend_weight) * probability
        )
    return df.withColumn(output_col, probability).drop("features")


def fit_regressor(examples: DataFrame, num_features: int, path: str) -> None:
    """Fit a ridge regression of `label` on `features`, and save it as the current model at `path`."""
    model = LinearRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, solver="normal"
    ).fit(_pad_training_set(examples, num_features))
    VersionedFolder(examples.sparkSession, path).publish(model.save)


def apply_regressor(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Replace `features` with `output_col`, the prediction of the regression model saved at `path`."""
    model = LinearRegressionModel.load(VersionedFolder(df.sparkSession, path).current)
    return df.withColumn(output_col, _build_linear_predictor(model)).drop("features")


def _unpivot_scores(
    df: DataFrame, actual: Column, scorers: Mapping[str, Column]
) -> DataFrame:
    scores = (score.cast("double").alias(name) for name, score in scorers.items())
    return df.select(actual.alias("actual"), *scores).unpivot(
        "actual", list(scorers), "scorer", "score"
    )


def evaluate_classifiers(
    df: DataFrame, label_col: str, scorers: Mapping[str, Column]
) -> DataFrame:
    """Compute the ROC AUC and mean squared error of each scorer's probabilities against `label_col`."""
    score_buckets = (
        _unpivot_scores(df, col(label_col).cast("double"), scorers)
        .groupBy("scorer", F.round("score", SCORE_DECIMALS).alias("level"))
        .agg(
            F.sum("actual").alias("positives"),
            F.sum(1 - col("actual")).alias("negatives"),
            F.sum((col("score") - col("actual")) ** 2).alias("squared_error"),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("scorer").orderBy("level"))
        - col("negatives") / 2
    )
    case_count = F.sum("positives") + F.sum("negatives")
    return (
        score_buckets.withColumn("wins", col("positives") * negatives_below)
        .groupBy("scorer")
        .agg(
            case_count.cast("long").alias("cases"),
            try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
                "auc"
            ),
            (F.sum("squared_error") / case_count).alias("mean_squared_error"),
        )
    )


def evaluate_regressors(
    df: DataFrame, actual: Column, scorers: Mapping[str, Column]
) -> DataFrame:
    """Compute the mean squared error of each scorer's predictions against `actual`."""
    mse = avg((col("score") - col("actual")) ** 2).alias("mean_squared_error")
    return (
        _unpivot_scores(df, actual, scorers)
        .groupBy("scorer")
        .agg(count("*").alias("cases"), mse)
    )


def export_quality_metrics(metrics: DataFrame, output: str) -> None:
    """Export a model's quality metrics, one line per scorer, to `<output>/quality`."""
    export_json(metrics, f"{output}/quality")
    log.info("model quality is reported in %s/quality", output)
