"""Predict which locks will need another reminder soon."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    sequence,
    size,
    struct,
    unix_micros,
    when,
)

from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import instant, to_microseconds
from latchwork.models import training
from latchwork.models.training import Events
from latchwork.operators.joins import union_by_name
from latchwork.sources.scratch import materialize

# Time is bucketed into fortnights relative to the prediction date, which starts fortnight 0.
FORTNIGHT = timedelta(days=14)
HORIZON_FORTNIGHTS = 2
FORTNIGHTS_PER_QUARTER = 6


def _build_features() -> list[Column]:
    return [
        log1p("campaigns"),
        col("recent_campaigns"),
        log1p("answered_campaigns"),
        col("is_waiting"),
    ]


def _to_fortnight_index(time_col: str, origin: datetime) -> Column:
    return floor(
        (unix_micros(time_col) - unix_micros(instant(origin)))
        / to_microseconds(FORTNIGHT)
    )


def _build_lock_histories(events: Events, origin: datetime) -> DataFrame:
    """Return each reminded lock with the fortnight of its `first` reminder and its `history` array.

    The array has one entry per campaign and fortnight with the latest send and check, regardless of event volume.
    """
    sends = events.sends.withColumn("fortnight", _to_fortnight_index("sent_at", origin))
    checks = events.checks.withColumn(
        "fortnight", _to_fortnight_index("checked_at", origin)
    )
    entries = (
        union_by_name([sends, checks])
        .where(all_not_null("fortnight"))
        .groupBy("lock_id", "campaign_id", "fortnight")
    )
    entries = entries.agg(
        F.max("sent_at").alias("sent_at"), F.max("checked_at").alias("checked_at")
    )
    histories = entries.groupBy("lock_id").agg(
        F.min(when(isnotnull("sent_at"), col("fortnight"))).alias("first"),
        collect_list(struct("campaign_id", "fortnight", "sent_at", "checked_at")).alias(
            "history"
        ),
    )
    return histories.where(all_not_null("first"))


def _with_features_and_label(histories: DataFrame) -> DataFrame:
    """Compute each lock's features as of the start of `period`, and its `reminded_again` label over the horizon."""
    period = col("period")

    def filter_history(time_col: str, start: Column | None, end: Column) -> Column:
        before_end = F.filter(
            "history",
            lambda entry: entry[time_col].isNotNull() & (entry["fortnight"] < end),
        )
        return (
            before_end
            if start is None
            else F.filter(before_end, lambda entry: entry["fortnight"] >= start)
        )

    def count_campaigns(entries: Column) -> Column:
        return size(array_distinct(array_compact(entries["campaign_id"])))

    last_sent, last_checked = (
        array_max(filter_history(time_col, period - 1, period)[time_col])
        for time_col in ("sent_at", "checked_at")
    )
    return histories.select(
        "lock_id",
        "period",
        count_campaigns(filter_history("sent_at", None, period)).alias("campaigns"),
        count_campaigns(
            filter_history("sent_at", period - FORTNIGHTS_PER_QUARTER, period)
        ).alias("recent_campaigns"),
        count_campaigns(filter_history("checked_at", None, period)).alias(
            "answered_campaigns"
        ),
        coalesce(last_sent == greatest(last_sent, last_checked), lit(False)).alias(
            "is_waiting"
        ),
        (
            size(filter_history("sent_at", period, period + HORIZON_FORTNIGHTS)) > 0
        ).alias("reminded_again"),
    )


def train(events: Events, until: datetime, path: str) -> None:
    """Fit the model and save it at `path`.

    Each lock yields one example per fortnight after its first reminder, provided the label horizon ends by `until`.
    """
    histories = _build_lock_histories(events.before(until), until).where(
        col("first") < -HORIZON_FORTNIGHTS
    )
    periods = explode(sequence(col("first") + 1, lit(-HORIZON_FORTNIGHTS)))
    examples = _with_features_and_label(
        histories.withColumn("period", periods)
    ).withColumnRenamed("reminded_again", "label")
    training.fit_classifier(
        examples.select(
            training.assemble_features(_build_features()), "label", "period"
        ),
        path,
    )


def score(events: Events, as_of: datetime, path: str) -> DataFrame:
    """Score each lock reminded before `as_of` with the model at `path`, returning `risk` and `reminded_again`.

    `baseline` ranks locks solely by their campaign count over the previous twelve weeks.
    """
    baseline = (col("recent_campaigns") / (col("recent_campaigns") + 1)).alias(
        "baseline"
    )
    locks = _with_features_and_label(
        _build_lock_histories(events, as_of)
        .where("first < 0")
        .withColumn("period", lit(0))
    )
    features = training.assemble_features(_build_features())
    return training.apply_classifier(
        locks.select("lock_id", "reminded_again", baseline, features), path, "risk"
    )


def backtest(events: Events, split: datetime, output: str) -> DataFrame:
    """Train on data before `split`, score locks as of `split`, and write the model and its metrics under `output`."""
    train(events, split, f"{output}/model")
    scored = materialize(score(events, split, f"{output}/model"))
    scorers = {"model": col("risk"), "baseline": col("baseline")}
    training.export_quality_metrics(
        training.evaluate_classifiers(scored, "reminded_again", scorers), output
    )
    return scored.drop("baseline")
