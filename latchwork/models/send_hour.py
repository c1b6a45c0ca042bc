"""Estimate the hour of day at which each user is most likely to respond."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, pmod, when

from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import instant

HOURS_PER_DAY = 24
# A click within this many hours of the send hour is a hit.
TOLERANCE_HOURS = 1
# Weight of the global hourly distribution as a prior, in clicks. Stabilises the estimate for users with few clicks.
PRIOR_CLICKS = 6


def _count_hourly_clicks(clicks: DataFrame) -> DataFrame:
    return (
        clicks.where(all_not_null("user_id"))
        .groupBy("user_id", F.hour("clicked_at").alias("hour"))
        .count()
    )


def fit_send_hours(clicks: DataFrame, until: datetime) -> DataFrame:
    """Return the UTC hour with the most expected hits for each user with clicks before `until`.

    Ties are broken by the smoothed click count in the hour itself.
    """
    training_clicks = clicks.where(
        col("user_id").isNotNull() & (col("clicked_at") < instant(until))
    )
    training_clicks = training_clicks.select(
        "user_id", F.hour("clicked_at").alias("hour")
    )
    global_counts = dict(training_clicks.groupBy("hour").count().collect())
    prior = [
        PRIOR_CLICKS * global_counts.get(hour, 0) / max(sum(global_counts.values()), 1)
        for hour in range(HOURS_PER_DAY)
    ]

    profiles = training_clicks.groupBy("user_id").agg(
        count("*").alias("training_clicks"),
        *(
            (count_if(col("hour") == hour) + prior[hour]).alias(f"at_{hour}")
            for hour in range(HOURS_PER_DAY)
        ),
    )
    candidates = []
    for hour in range(HOURS_PER_DAY):
        hits_sql = " + ".join(
            f"at_{(hour + offset) % HOURS_PER_DAY}"
            for offset in range(-TOLERANCE_HOURS, TOLERANCE_HOURS + 1)
        )
        candidates.append(
            expr(f"struct({hits_sql} AS hits, at_{hour} AS exact, {hour} AS hour)")
        )
    return profiles.select(
        "user_id", "training_clicks", greatest(*candidates)["hour"].alias("send_hour")
    )


def with_holdout_hits(
    send_hours: DataFrame, clicks: DataFrame, since: datetime
) -> DataFrame:
    """Add each user's click count from `since` onwards, and how many were within tolerance of their send hour."""
    holdout_counts = _count_hourly_clicks(
        clicks.where(col("clicked_at") >= instant(since))
    )
    is_hit = (
        pmod(col("hour") - col("send_hour") + TOLERANCE_HOURS, HOURS_PER_DAY)
        <= 2 * TOLERANCE_HOURS
    )
    return (
        send_hours.join(holdout_counts, "user_id", "left")
        .groupBy(*send_hours.columns)
        .agg(
            F.sum("count").alias("later_clicks"),
            F.sum(when(is_hit, col("count"))).alias("later_hits"),
        )
        .fillna(0, ["later_clicks", "later_hits"])
    )
