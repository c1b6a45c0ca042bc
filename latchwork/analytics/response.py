"""Response time metrics, measured from reminder to battery check."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    percentile_approx,
    product,
    row_number,
    struct,
)

from latchwork.analytics.reminders import reminders
from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import DAY, SECOND, elapsed_units, instant
from latchwork.functions.rates import percent
from latchwork.operators.joins import lookup_join, union_by_name
from latchwork.sources.tables import MESSAGE_KEY

# Lags are whole days, so "same day" means under 48 hours and "within the week" under eight days.
SAME_DAY_LAG = 1
WEEK_LAG = 7

PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def response_times(checks: DataFrame) -> DataFrame:
    """Aggregate stored response lags per campaign and rank fastest first. Null lags only affect `total_responses`."""
    lag_days = col("days_after_notification")
    per_campaign = checks.groupBy("campaign_id").agg(
        avg(lag_days).alias("avg_response_days"),
        F.min(lag_days).alias("min_response_days"),
        F.max(lag_days).alias("max_response_days"),
        count("*").alias("total_responses"),
        count_if(lag_days <= SAME_DAY_LAG).alias("same_day_responses"),
        count_if(lag_days <= WEEK_LAG).alias("week_responses"),
    )
    fastest_first = Window.orderBy(
        asc_nulls_last("avg_response_days"), asc_nulls_last("campaign_id")
    )
    return per_campaign.withColumn(
        "speed_rank", row_number().over(fastest_first).cast("long")
    )


def compute_response_overview(response_stats: DataFrame) -> DataFrame:
    """Aggregate `response_times` to one row with the unweighted mean of campaign means and pooled percentages."""
    # Cast to 12 decimal places to remove floating-point error, so a mean such as 2.675 rounds up correctly.
    mean_days = F.round(avg("avg_response_days").cast("decimal(24, 12)"), 2).cast(
        "double"
    )
    count_cols = ("total_responses", "same_day_responses", "week_responses")
    totals = response_stats.agg(
        mean_days.alias("avg_response_days"),
        *(F.sum(column).alias(column) for column in count_cols),
    )
    return totals.fillna(0, count_cols).select(
        "avg_response_days",
        "total_responses",
        "same_day_responses",
        percent("same_day_responses", "total_responses").alias("same_day_pct"),
        "week_responses",
        percent("week_responses", "total_responses").alias("week_pct"),
    )


def get_first_responses(sent_reminders: DataFrame, checks: DataFrame) -> DataFrame:
    """Return answered reminders, with `answered_at` set to the earliest check at or after `reminded_at`."""
    return (
        lookup_join(
            checks.select(*MESSAGE_KEY, "checked_at"),
            sent_reminders,
            MESSAGE_KEY,
            "inner",
        )
        .where(col("checked_at") >= col("reminded_at"))
        .groupBy(*MESSAGE_KEY, "reminded_at")
        .agg(F.min("checked_at").alias("answered_at"))
    )


def compute_survival_curve(
    sends: DataFrame, checks: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the Kaplan-Meier cumulative response rate by day, right-censoring reminders unanswered at `as_of`."""
    cutoff = instant(as_of)
    # Apply the join's inferred filter up front so both branches reuse one scan and one shuffle.
    sent_reminders = reminders(
        sends.where(all_not_null(*MESSAGE_KEY) & (col("sent_at") < cutoff))
    )
    first_responses = get_first_responses(
        sent_reminders, checks.where(col("checked_at") < cutoff)
    )

    def build_delta(end_time: Column, answered: int, censored: int) -> Column:
        day_no = elapsed_units("reminded_at", end_time, DAY).cast("int")
        return struct(
            day_no.alias("day_no"),
            lit(answered).alias("answered"),
            lit(censored).alias("censored"),
        )

    # Count every reminder as censored, then offset the answered ones. This avoids a join back to all reminders.
    deltas = [
        sent_reminders.select(inline(array(build_delta(cutoff, 0, 1)))),
        first_responses.select(
            inline(
                array(build_delta(cutoff, 0, -1), build_delta(col("answered_at"), 1, 0))
            )
        ),
    ]
    exit_count = col("answered") + col("censored")
    daily_counts = (
        union_by_name(deltas)
        .groupBy("day_no")
        .agg(*(F.sum(column).alias(column) for column in ("answered", "censored")))
    )
    survival_prob = product(1 - col("answered") / col("at_risk")).over(
        Window.orderBy("day_no")
    )
    return (
        daily_counts.where(exit_count > 0)
        .withColumn("at_risk", F.sum(exit_count).over(Window.orderBy(desc("day_no"))))
        .select(
            "day_no",
            "at_risk",
            "answered",
            "censored",
            (1 - survival_prob).alias("answered_share"),
        )
    )


def estimate_delay_percentiles(sends: DataFrame, checks: DataFrame) -> DataFrame:
    """Estimate percentiles of seconds from reminder to first check, per campaign and overall (null `campaign_id`)."""
    delays = get_first_responses(reminders(sends), checks).withColumn(
        "delay", elapsed_units("reminded_at", "answered_at", SECOND)
    )
    estimates = percentile_approx(
        "delay", [percentile / 100 for percentile in PERCENTILES], PERCENTILE_ACCURACY
    )
    return delays.rollup("campaign_id").agg(
        count("*").alias("answered"),
        *(
            estimates[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(PERCENTILES)
        ),
    )
