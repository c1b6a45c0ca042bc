"""Named queries that fit a model and return its results.

Models, quality reports and tables are written under `output`, or to a scratch path if none is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from latchwork.analytics.engagement import user_engagement
from latchwork.defaults import TRAINING_END
from latchwork.functions.instants import in_time_range
from latchwork.models import (
    automation,
    campaign_effects,
    delay,
    propensity,
    repeat_risk,
    segments,
    send_hour,
    state_forecast,
    uplift,
)
from latchwork.models.training import Events
from latchwork.sources import tables
from latchwork.sources.scratch import materialize, new_scratch_path
from latchwork.sources.store import read_table, read_tables, save_table
from latchwork.sources.tables import CAMPAIGNS, CHECKS, CLICKS, EVENT_TABLES, SENDS


def conversion_propensity(
    spark: SparkSession,
    folder: str,
    split: datetime = TRAINING_END,
    output: str | None = None,
    settling_days: int = propensity.LABEL_MATURITY_DAYS,
) -> DataFrame:
    """Train on data before `split` and predict the probability of a battery check for each later reminder."""
    events = Events(*read_tables(spark, folder, *EVENT_TABLES))
    return propensity.backtest(
        events, split, output or new_scratch_path(spark, "model"), settling_days
    )


def repeat_reminder_risk(
    spark: SparkSession,
    folder: str,
    split: datetime = TRAINING_END,
    output: str | None = None,
) -> DataFrame:
    """Train on data before `split` and predict each lock's probability of another reminder in the next four weeks."""
    events = Events(*read_tables(spark, folder, *EVENT_TABLES))
    return repeat_risk.backtest(
        events, split, output or new_scratch_path(spark, "model")
    )


def response_delay_model(
    spark: SparkSession,
    folder: str,
    split: datetime = TRAINING_END,
    output: str | None = None,
) -> DataFrame:
    """Train on data before `split` and return the predicted and actual response delay of each later check."""
    return delay.backtest(
        read_table(spark, folder, CHECKS),
        split,
        output or new_scratch_path(spark, "model"),
    )


def engagement_segments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster notified users into four segments by click and check rate, and save the centroids and segment sizes."""
    shares = materialize(
        segments.compute_response_shares(
            user_engagement(*read_tables(spark, folder, *EVENT_TABLES))
        )
    )
    assignments = segments.assign_segments(shares, segments.fit_centroids(shares))
    save_table(tables.SEGMENTS, segments.compute_segment_sizes(assignments), output)
    return assignments


def best_send_hour(
    spark: SparkSession,
    folder: str,
    split: datetime = TRAINING_END,
    output: str | None = None,
) -> DataFrame:
    """Fit and save each user's best send hour from clicks before `split`, and count the holdout clicks near it."""
    clicks = read_table(spark, folder, CLICKS)
    send_hours = save_table(
        tables.SEND_HOURS, send_hour.fit_send_hours(clicks, split), output
    )
    return send_hour.with_holdout_hits(send_hours, clicks, split)


def adjusted_campaign_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each campaign's effect on clicks, adjusted for its audience's propensity to click."""
    return campaign_effects.fit_adjusted_effects(
        *read_tables(spark, folder, SENDS, CLICKS)
    )


def engagement_state_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast how many users will check, only click or ignore in each of their next eight campaigns."""
    return state_forecast.forecast_states(
        state_forecast.count_state_transitions(
            *read_tables(spark, folder, *EVENT_TABLES)
        )
    )


def click_automation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each click's probability of coming from a link scanner, with the underlying signals."""
    return automation.score_clicks(*read_tables(spark, folder, CLICKS, SENDS))


def detect_automated_clicks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save a score for every click, and return each campaign's click-through with and without automated clicks."""
    campaigns, clicks, sends = read_tables(spark, folder, CAMPAIGNS, CLICKS, SENDS)
    scores = save_table(
        tables.CLICK_SCORES, automation.score_clicks(clicks, sends), output
    )
    return automation.compute_human_click_through(campaigns, scores)


def click_score_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the precision and recall of the click scores against each click's latest manual review."""
    clicks, sends, reviews = read_tables(
        spark, folder, CLICKS, SENDS, tables.CLICK_REVIEWS
    )
    return automation.evaluate_against_reviews(
        automation.score_clicks(clicks, sends), reviews
    )


def reminder_uplift(
    spark: SparkSession,
    folder: str,
    since: datetime = datetime.min,
    until: datetime = datetime.max,
    window_days: int = uplift.WINDOW_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Estimate incremental checks in the randomised trial by trait and month, and save the per-user estimates."""
    cases, checks, sends = read_tables(
        spark, folder, tables.TRIAL_CASES, tables.TRIAL_CHECKS, SENDS
    )
    study_cases = materialize(
        uplift.build_study_cases(
            cases.where(in_time_range("assigned_at", since, until)), checks, window_days
        )
    )
    save_table(tables.USER_UPLIFT, uplift.estimate_uplift_by_user(study_cases), output)
    return uplift.estimate_uplift_by_group(
        study_cases, sends.where(in_time_range("sent_at", since, until))
    )
