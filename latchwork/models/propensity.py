"""Predict the probability that a reminder leads to a battery check."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    log1p,
    when,
)

from latchwork.analytics.reminders import get_reminder_check_status
from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import DAY, instant, period_index
from latchwork.models import training
from latchwork.models.training import Events, smoothed_log_odds
from latchwork.operators.joins import lookup_join, union_by_name
from latchwork.sources.scratch import materialize
from latchwork.sources.tables import USER_LOCK_KEY, MESSAGE_KEY, RECIPIENT_KEY

LABEL_MATURITY_DAYS = 7


def _build_features() -> list[Column]:
    return [
        smoothed_log_odds("user_checks", "user_reminders", 1, 20),
        smoothed_log_odds("campaigns_clicked", "campaigns_seen", 0.5, 2),
        smoothed_log_odds("lock_checks", "lock_reminders", 1, 20),
        log1p(coalesce("lock_reminders", lit(0))),
    ]


def _compute_prior_totals(
    events: DataFrame, keys: list[str], **totals: str
) -> DataFrame:
    """For each key and `day` in `events`, count the events of each kind on all earlier days."""
    daily_counts = events.groupBy(*keys, "day").agg(
        *(count_if(col("kind") == kind).alias(name) for name, kind in totals.items())
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_counts.withColumns(
        {name: F.sum(name).over(prior_days_window) for name in totals}
    )


def with_features(
    reminders: DataFrame, clicks: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add point-in-time `features` and a `baseline` to the output of `get_reminder_check_status`.

    Both use the user's history as of the day before the reminder, limited to events before `cutoff`. The baseline is
    the user's smoothed conversion rate alone.
    """

    def to_events(df: DataFrame, kind: str, event_time: Column) -> DataFrame:
        return df.where(event_time < instant(cutoff)).withColumns(
            {"kind": lit(kind), "day": period_index(event_time, DAY)}
        )

    def get_earliest_times(df: DataFrame) -> DataFrame:
        return df.groupBy(*RECIPIENT_KEY).agg(F.min("time").alias("time"))

    reminded_at = col("reminded_at")
    converted_at = greatest("reminded_at", "first_checked_at")
    day = when(reminded_at < instant(cutoff), period_index(reminded_at, DAY))
    spine = reminders.withColumn(
        "day", day.otherwise(period_index(instant(cutoff), DAY) + 1)
    )
    check_events = to_events(
        reminders.where(all_not_null("first_checked_at")), "check", converted_at
    )
    lock_events = union_by_name(
        [spine, to_events(reminders, "reminder", reminded_at), check_events]
    )

    campaign_clicks = clicks.where(all_not_null("campaign_id")).withColumnRenamed(
        "clicked_at", "time"
    )
    first_exposures = get_earliest_times(
        union_by_name(
            [campaign_clicks, reminders.withColumnRenamed("reminded_at", "time")]
        )
    )
    user_events = union_by_name(
        [
            lock_events,
            to_events(get_earliest_times(campaign_clicks), "click", col("time")),
            to_events(first_exposures, "campaign", col("time")),
        ]
    )

    lock_totals = _compute_prior_totals(
        lock_events, USER_LOCK_KEY, lock_reminders="reminder", lock_checks="check"
    )
    event_kinds = {
        "user_reminders": "reminder",
        "user_checks": "check",
        "campaigns_clicked": "click",
    }
    user_totals = _compute_prior_totals(
        user_events, ["user_id"], **event_kinds, campaigns_seen="campaign"
    )
    baseline = expr(
        "(coalesce(user_checks, 0) + 1) / (coalesce(user_reminders, 0) + 20)"
    ).alias("baseline")
    enriched = lookup_join(
        lookup_join(spine, lock_totals, ["day", *USER_LOCK_KEY]),
        user_totals,
        ["day", "user_id"],
    )
    return enriched.select(
        *reminders.columns, baseline, training.assemble_features(_build_features())
    )


def train(
    features_df: DataFrame,
    cutoff: datetime,
    path: str,
    maturity_days: int = LABEL_MATURITY_DAYS,
) -> None:
    """Fit the model on reminders sent more than `maturity_days` before `cutoff` and save it to `path`."""
    examples = features_df.where(
        col("reminded_at") < instant(cutoff - timedelta(days=maturity_days))
    ).select(
        "features",
        coalesce(col("first_checked_at") < instant(cutoff), lit(False)).alias("label"),
        period_index("reminded_at", timedelta(weeks=1)).alias("period"),
    )
    training.fit_classifier(examples, path)


def score(features_df: DataFrame, since: datetime, path: str) -> DataFrame:
    """Score reminders at or after `since` with the model at `path`, returning `probability` and the `converted` label."""
    holdout = features_df.where(col("reminded_at") >= instant(since)).withColumnRenamed(
        "checked", "converted"
    )
    return training.apply_classifier(
        holdout.select(*MESSAGE_KEY, "converted", "baseline", "features"),
        path,
        "probability",
    )


def backtest(
    events: Events,
    cutoff: datetime,
    output: str,
    maturity_days: int = LABEL_MATURITY_DAYS,
) -> DataFrame:
    """Train on reminders before `cutoff` and score the rest, saving the model and its quality metrics under `output`."""
    reminders = materialize(get_reminder_check_status(events.sends, events.checks))
    features_df = materialize(with_features(reminders, events.clicks, cutoff))
    train(features_df, cutoff, f"{output}/model", maturity_days)
    scored = score(features_df, cutoff, f"{output}/model")
    scorers = {"model": col("probability"), "baseline": col("baseline")}
    training.export_quality_metrics(
        training.evaluate_classifiers(scored, "converted", scorers), output
    )
    return scored.drop("baseline")
