"""Classify clicks as automated (link scanners) or human.

A two-class naive Bayes model is fitted without labels, by expectation-maximisation. Spark aggregates the clicks into
counts for the few signal combinations, which is all the fit needs. Manual review labels are biased towards suspicious
clicks and are held out for evaluation.
"""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    lit,
    max_by,
    try_divide,
    when,
    xxhash64,
)

from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import MICROSECOND
from latchwork.functions.rates import response_rate
from latchwork.operators.joins import flag_matches, lookup_join, semi_join
from latchwork.operators.spans import flag_events_within
from latchwork.sources.scratch import materialize
from latchwork.sources.tables import RECIPIENT_KEY

# A human cannot notice and click a message faster than this.
INSTANT_CLICK_WINDOW = timedelta(seconds=10)
# Users with this many sends in one campaign often click just after one by chance, so they get a separate signal.
BUSY_SEND_THRESHOLD = 21
# An IP address or user agent counts as a scanner if most of its users, and at least this many, had an instant click.
MIN_SCANNED_USERS = 3
BOT_USER_AGENT_PATTERN = (
    r"(?i)bot\b|crawl|spider|scan|preview|fetch|probe|curl|wget|headless|python-"
)

# Prior probability of each signal in (automated, human) clicks.
SIGNALS = {
    "is_instant": (0.9, 0.01),
    "is_instant_if_busy": (0.9, 0.3),
    "robot_agent": (0.6, 0.002),
    "scanner_address": (0.8, 0.005),
    "scanner_agent": (0.6, 0.005),
}
PRIOR_AUTOMATED = 0.05
PRIOR_CLICKS = 50


def compute_click_signals(clicks: DataFrame, sends: DataFrame) -> DataFrame:
    """Return each click with its automation `SIGNALS`. Signals that do not apply to a click are null."""
    source_hashes = {"address": xxhash64("ip_address"), "agent": xxhash64("user_agent")}
    is_bot_agent = coalesce(col("user_agent").rlike(BOT_USER_AGENT_PATTERN), lit(False))
    hashed_clicks = clicks.withColumns(
        {**source_hashes, "robot_agent": is_bot_agent}
    ).drop("ip_address", "user_agent")
    signals = flagged_clicks = materialize(_flag_instant_clicks(hashed_clicks, sends))
    for source_column in source_hashes:
        signals = flag_matches(
            signals,
            _find_scanners(flagged_clicks, source_column),
            [source_column],
            f"scanner_{source_column}",
        )
    return signals.select(col("id").alias("click_id"), *RECIPIENT_KEY, *SIGNALS)


def _flag_instant_clicks(clicks: DataFrame, sends: DataFrame) -> DataFrame:
    """Flag clicks at most `INSTANT_CLICK_WINDOW` after a send. The flags are null for clicks with no prior send."""
    clicker_sends = materialize(
        semi_join(sends.select(*RECIPIENT_KEY, "sent_at"), clicks, RECIPIENT_KEY)
    )
    send_stats = clicker_sends.groupBy(*RECIPIENT_KEY).agg(
        count("*").alias("sends"), F.min("sent_at").alias("first_sent_at")
    )
    window_start = col("clicked_at") - lit(INSTANT_CLICK_WINDOW)
    window_length = INSTANT_CLICK_WINDOW + MICROSECOND
    flagged = flag_events_within(
        clicks,
        clicker_sends,
        RECIPIENT_KEY,
        window_start,
        window_length,
        "sent_at",
        "just_sent",
    )

    has_recent_send = when(col("first_sent_at") <= col("clicked_at"), col("just_sent"))
    is_busy = col("sends") >= BUSY_SEND_THRESHOLD
    return lookup_join(flagged, send_stats, RECIPIENT_KEY).select(
        *clicks.drop("clicked_at").columns,
        when(~is_busy, has_recent_send).alias("is_instant"),
        when(is_busy, has_recent_send).alias("is_instant_if_busy"),
    )


def _find_scanners(flagged_clicks: DataFrame, source_column: str) -> DataFrame:
    """Find likely scanners. Counting users rather than clicks avoids flagging a shared proxy or a single fast user."""
    users = (
        flagged_clicks.where(all_not_null("is_instant"))
        .groupBy(source_column, "user_id")
        .agg(F.max("is_instant").alias("is_instant"))
    )
    user_counts = users.groupBy(source_column).agg(
        count_if("is_instant").alias("instant"), count("*").alias("users")
    )
    return user_counts.where(
        (col("instant") >= MIN_SCANNED_USERS) & (2 * col("instant") > col("users"))
    )


def _fit_log_odds(signals: DataFrame) -> Column:
    patterns = np.array(
        signals.groupBy(*SIGNALS).count().collect(), dtype=float
    ).reshape(-1, len(SIGNALS) + 1)
    present = patterns[:, :-1] == 1
    absent = patterns[:, :-1] == 0
    click_counts = patterns[:, -1]
    prior_rates = np.array(list(SIGNALS.values())).T

    rates = prior_rates
    automated_share = PRIOR_AUTOMATED
    for _ in range(50):
        intercept = np.log(automated_share / (1 - automated_share))
        present_weights, absent_weights = np.log(rates[0] / rates[1]), np.log(
            (1 - rates[0]) / (1 - rates[1])
        )
        automated_counts = click_counts / (
            1
            + np.exp(-(intercept + present @ present_weights + absent @ absent_weights))
        )
        class_counts = np.array([automated_counts, click_counts - automated_counts])
        rates = (class_counts @ present + PRIOR_CLICKS * prior_rates) / (
            class_counts @ (present | absent) + PRIOR_CLICKS
        )
        automated_share = (automated_counts.sum() + PRIOR_CLICKS * PRIOR_AUTOMATED) / (
            click_counts.sum() + PRIOR_CLICKS
        )

    log_likelihood_ratios = (
        when(col(signal), float(present_weight))
        .when(~col(signal), float(absent_weight))
        .otherwise(0.0)
        for signal, present_weight, absent_weight in zip(
            SIGNALS, present_weights, absent_weights
        )
    )
    return sum(log_likelihood_ratios, lit(float(intercept)))


def score_clicks(clicks: DataFrame, sends: DataFrame) -> DataFrame:
    """Return each click with its signals, its probability of being automated and the `is_automated` prediction."""
    signals = materialize(compute_click_signals(clicks, sends))
    scored_clicks = signals.withColumn(
        "automation_score", 1 / (1 + exp(-_fit_log_odds(signals)))
    )
    return scored_clicks.withColumn("is_automated", col("automation_score") > 0.5)


def compute_human_click_through(
    campaigns: DataFrame, scored_clicks: DataFrame
) -> DataFrame:
    """Compute each campaign's click-through rate with and without automated clicks."""
    is_human = ~col("is_automated")
    counts = scored_clicks.groupBy("campaign_id").agg(
        count("*").alias("total_clicks"),
        count_if("is_automated").alias("automated_clicks"),
        count_if(is_human).alias("human_clicks"),
        count_distinct(when(is_human, col("user_id"))).alias("human_clickers"),
    )
    return (
        campaigns.select("campaign_id", "total_sent")
        .join(counts, "campaign_id", "left")
        .fillna(0, counts.columns[1:])
        .withColumn("click_through_rate", response_rate("total_clicks", "total_sent"))
        .withColumn(
            "human_click_through_rate", response_rate("human_clicks", "total_sent")
        )
    )


def evaluate_against_reviews(scored_clicks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute click counts, precision and recall per `verdict`, using each click's latest manual review as its label.

    Only reviews with a verdict of 'human' or 'automated' are considered.
    """
    conclusive_reviews = reviews.where(col("verdict").isin("human", "automated"))
    latest_labels = conclusive_reviews.groupBy("click_id").agg(
        max_by(col("verdict") == "automated", "review_id").alias("by_people")
    )
    per_class = scored_clicks.join(latest_labels, "click_id").withColumn(
        "verdict", explode(lit(["human", "automated"]))
    )
    is_actual, is_predicted = (
        col(column) == (col("verdict") == "automated")
        for column in ("by_people", "is_automated")
    )
    counts = per_class.groupBy("verdict").agg(
        count_if(is_actual).alias("judged_clicks"),
        count_if(is_predicted).alias("predicted_clicks"),
        count_if(is_actual & is_predicted).alias("agreed_clicks"),
    )
    denominators = {"precision": "predicted_clicks", "recall": "judged_clicks"}
    return counts.withColumns(
        {
            metric: try_divide("agreed_clicks", total)
            for metric, total in denominators.items()
        }
    )
