"""Estimate the incremental lock checks caused by reminders.

Comparing reminded locks with the rest would suffer from selection bias, since only neglected locks are reminded. In
the randomised trial, the difference in check rate between the two arms is the treatment effect. This also holds
within any subgroup defined by pre-treatment covariates, and each subgroup gets its own standard error.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_format,
    explode,
    expr,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from latchwork.operators.joins import lookup_join, union_by_name
from latchwork.operators.spans import flag_events_within

# Trial waves were a fortnight apart, so a longer window would include the effect of the next random assignment.
WINDOW_DAYS = 14
TRAITS = ("check_age_days", "lock_users", "platform")
# Inclusive lower bucket bounds for the two numeric traits.
TRAIT_BUCKET_BOUNDS = {"check_age_days": (45, 60, 90), "lock_users": (2, 3)}
# Prior standard deviation of the true subgroup effects around the overall effect.
EFFECT_PRIOR_STDDEV = 0.05


def build_study_cases(
    cases: DataFrame, checks: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each trial case with its bucketed `TRAITS`, `month`, and whether its lock was `checked` in the window."""
    window = timedelta(days=window_days)
    outcomes = flag_events_within(
        cases, checks, ["lock_id"], col("assigned_at"), window, "checked_at", "checked"
    )
    traits = [
        coalesce(
            _bucket_trait(name) if name in TRAIT_BUCKET_BOUNDS else name, lit("unknown")
        ).alias(name)
        for name in TRAITS
    ]
    return outcomes.select(
        "user_id",
        "reminded",
        "checked",
        _format_month("assigned_at").alias("month"),
        *traits,
    )


def estimate_uplift_by_group(study_cases: DataFrame, sends: DataFrame) -> DataFrame:
    """Estimate the uplift per reminded lock for each `segment` of each `trait`, for each month and for 'all' cases.

    Campaigns remind every stale lock they can, so they have no control arm. The months of their `sends` are listed
    under 'campaign_month' but, like any group missing an arm, are not `identified` and have a null effect.
    """
    segment_map = create_map(
        lit("all"),
        lit("all"),
        *(c for name in (*TRAITS, "month") for c in (lit(name), name)),
    )
    trial_effects = _estimate_effects(
        study_cases.select("*", explode(segment_map).alias("trait", "segment")),
        "trait",
        "segment",
    )
    campaign_locks = sends.select(
        "campaign_id", "lock_id", _format_month("sent_at").alias("segment")
    ).distinct()
    campaign_months = campaign_locks.groupBy("segment").agg(
        count("*").alias("reminded_locks")
    )
    campaign_months = campaign_months.withColumns(
        {"trait": lit("campaign_month"), "control_locks": lit(0)}
    )
    caused_checks = col("uplift") * col("reminded_locks")
    return union_by_name([trial_effects, campaign_months]).withColumns(
        {
            "caused_checks": caused_checks,
            "organic_checks": col("checked_locks") - caused_checks,
            "identified": caused_checks.isNotNull(),
        }
    )


def estimate_uplift_by_user(study_cases: DataFrame) -> DataFrame:
    """Estimate each contact's `caused_checks` in the trial and the expected `uplift` of reminding them about a lock.

    Each case gets the effect of its trait stratum, shrunk towards the overall effect according to its uncertainty.
    Each check after a reminder is fractionally attributed by the incremental share of such checks, so no user has more
    caused checks than checked locks. Both values are null if the trial is missing an arm.
    """
    strata = _estimate_effects(study_cases, *TRAITS)
    global_window = Window.partitionBy()

    def compute_pooled_rate(successes_col: str, trials_col: str) -> Column:
        return try_divide(
            F.sum(successes_col).over(global_window),
            F.sum(trials_col).over(global_window),
        )

    overall_effect = compute_pooled_rate(
        "checked_locks", "reminded_locks"
    ) - compute_pooled_rate("control_checked_locks", "control_locks")
    stratum_weight = EFFECT_PRIOR_STDDEV**2 / (
        EFFECT_PRIOR_STDDEV**2 + col("uplift_error") ** 2
    )
    strata = strata.withColumn(
        "effect",
        overall_effect + zeroifnull(stratum_weight * (col("uplift") - overall_effect)),
    )
    attributable_share = expr(
        "least(greatest(effect * reminded_locks / greatest(checked_locks, 1), 0), 1)"
    )
    strata = strata.select(
        *TRAITS, "effect", when(isnotnull("effect"), attributable_share).alias("share")
    )
    is_conversion = col("reminded") & col("checked")
    return (
        lookup_join(study_cases, strata, TRAITS)
        .groupBy("user_id")
        .agg(
            count_if("reminded").alias("reminded_locks"),
            count_if(is_conversion).alias("checked_locks"),
            F.sum(col("share") * is_conversion.cast("int")).alias("caused_checks"),
            avg("effect").alias("uplift"),
        )
    )


def _format_month(time_col: str) -> Column:
    return date_format(time_col, "yyyy-MM")


def _bucket_trait(trait: str) -> Column:
    value = col(trait)
    bounds = TRAIT_BUCKET_BOUNDS[trait]
    bucket = when(value < bounds[0], f"under {bounds[0]}")
    for lower, upper in zip(bounds, bounds[1:]):
        bucket = bucket.when(value < upper, f"{lower} to under {upper}")
    return bucket.when(value >= bounds[-1], f"{bounds[-1]} or more")


def _estimate_effects(cases: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's arm sizes, check counts, difference in check rate (`uplift`) and its standard error."""
    reminded = col("reminded")
    checked = col("checked")

    def estimate_variance(successes_col: str, trials_col: str) -> Column:
        """Add one success and one failure (Agresti and Caffo, 2000) to avoid understating a small arm's variance."""
        adjusted_rate = (col(successes_col) + 1) / (col(trials_col) + 2)
        return adjusted_rate * (1 - adjusted_rate) / (col(trials_col) + 2)

    arm_counts = cases.groupBy(*keys).agg(
        count_if(reminded).alias("reminded_locks"),
        count_if(reminded & checked).alias("checked_locks"),
        count_if(~reminded).alias("control_locks"),
        count_if(~reminded & checked).alias("control_checked_locks"),
    )
    treatment_cols = ("checked_locks", "reminded_locks")
    control_cols = ("control_checked_locks", "control_locks")
    uplift = try_divide(*treatment_cols) - try_divide(*control_cols)
    standard_error = when(
        uplift.isNotNull(),
        sqrt(estimate_variance(*treatment_cols) + estimate_variance(*control_cols)),
    )
    return arm_counts.withColumns({"uplift": uplift, "uplift_error": standard_error})
