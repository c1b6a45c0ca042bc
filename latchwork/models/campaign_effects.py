"""Estimate each campaign's effect on clicks, adjusted for the click propensity of its recipients."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sort_array,
)

from latchwork.functions.evaluation import all_not_null
from latchwork.operators.joins import flag_matches, lookup_join
from latchwork.sources.scratch import materialize
from latchwork.sources.tables import RECIPIENT_KEY

# Adaptive query execution does not resize a cached table's partitions, so they are sized by row count.
PAIRS_PER_PARTITION = 2_000_000


def fit_adjusted_effects(
    sends: DataFrame, clicks: DataFrame, iterations: int = 10
) -> DataFrame:
    """Fit `P(click) = user propensity * campaign effect` by alternating updates.

    Both factors are smoothed with one average pseudo-observation. An effect of 1 is an average campaign. User data
    keeps its partitioning throughout, so each iteration shuffles only one partial sum per task and campaign.
    """
    recipients = (
        sends.where(all_not_null("campaign_id")).select(*RECIPIENT_KEY).distinct()
    )
    pairs = materialize(
        flag_matches(recipients, clicks, RECIPIENT_KEY, "clicked", hot=False)
    )
    counts = count("*").alias("notified_users"), count_if("clicked").alias(
        "clicked_users"
    )
    campaigns = materialize(
        pairs.groupBy("campaign_id").agg(*counts, lit(1.0).alias("effect"))
    )
    pair_count, clicked_count = campaigns.agg(
        F.sum("notified_users"), F.sum("clicked_users")
    ).first()
    if not pair_count:
        return campaigns

    num_partitions = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        pair_count // PAIRS_PER_PARTITION,
    )
    exposures = _aggregate_cohort_exposures(
        pairs, clicked_count / pair_count, num_partitions
    ).persist()
    propensity = col("smoothed_clicks") / (
        1 + F.sum("effect").over(Window.partitionBy("cohort"))
    )
    effect = (col("clicked_users") + 1) / (1 + F.sum("keenness"))
    try:
        for _ in range(iterations):
            with_propensity = lookup_join(
                exposures, campaigns, ["campaign_id"]
            ).withColumn("keenness", propensity)
            updated = with_propensity.groupBy(
                "campaign_id", "notified_users", "clicked_users"
            ).agg(effect.alias("effect"))
            campaigns = materialize(updated)
    finally:
        exposures.unpersist()
    return campaigns


def _aggregate_cohort_exposures(
    pairs: DataFrame, global_click_rate: float, num_partitions: int
) -> DataFrame:
    """Return one row per cohort and campaign, where a cohort is all users who received the same campaigns.

    Users in a cohort share the same propensity denominator, so their clicks can be summed before iterating.
    """
    return (
        pairs.groupBy("user_id")
        .agg(
            sort_array(collect_list("campaign_id")).alias("received"),
            count_if("clicked").alias("clicks"),
        )
        .groupBy("received")
        .agg(
            F.min("user_id").alias("cohort"),
            F.sum(col("clicks") + global_click_rate).alias("smoothed_clicks"),
        )
        .repartition(num_partitions, "cohort")
        .sortWithinPartitions("cohort")
        .select("cohort", "smoothed_clicks", explode("received").alias("campaign_id"))
    )
