"""Approximate metrics from mergeable sketches. Only fixed-size sketches are shuffled, never raw users or addresses."""

from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_trunc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    unix_micros,
)

from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import to_microseconds, in_time_range
from latchwork.operators.joins import union_by_name

# HyperLogLog sketches have 2^15 registers: at most 32 KB each, with a standard error of 0.6%.
HLL_LG_CONFIG_K = 15

# Pre-merge sketches in this many partition groups, so that no single task receives a sketch from every partition.
MERGE_GROUPS = 128


def _merge_group_id() -> Column:
    return spark_partition_id() % MERGE_GROUPS


def _build_partial_sketches(
    df: DataFrame, key: Column | str, *columns: str
) -> DataFrame:
    """Return the row count and an HLL sketch of each of `columns`, per `key` and merge group."""
    sketches = (
        hll_sketch_agg(column, HLL_LG_CONFIG_K).alias(column) for column in columns
    )
    return df.groupBy(key, _merge_group_id()).agg(count("*").alias("rows"), *sketches)


def estimate_campaign_unique_users(
    sends: DataFrame, clicks: DataFrame, checks: DataFrame
) -> DataFrame:
    """Estimate distinct notified, clicking and checking users per campaign and overall (null `campaign_id`)."""
    sources = {
        "notified_users": sends,
        "clicking_users": clicks,
        "checking_users": checks,
    }
    users = union_by_name(
        df.select("campaign_id", col("user_id").alias(metric))
        for metric, df in sources.items()
    )
    sketches = _build_partial_sketches(
        users.where(all_not_null("campaign_id")), "campaign_id", *sources
    )
    # Each campaign's sketches also count towards the overall row, which must exist even if the input is empty.
    rollup_sketches = sketches.withColumn(
        "campaign_id", explode(array("campaign_id", lit(None)))
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(metric)).alias(metric) for metric in sources
    )
    return (
        union_by_name([rollup_sketches, sends.sparkSession.range(1)])
        .groupBy("campaign_id")
        .agg(*estimates)
    )


def weekly_reach(sends: DataFrame) -> DataFrame:
    """Return one row per week with the send count and an HLL sketch of the notified `users`."""
    week_start = date_trunc("week", "sent_at").alias("week_start")
    partial_sketches = _build_partial_sketches(
        sends.where(all_not_null("sent_at")), week_start, "user_id"
    )
    return merge_weekly_sketches(
        partial_sketches.withColumnsRenamed({"rows": "send_count", "user_id": "users"})
    )


def merge_weekly_sketches(partial_sketches: DataFrame) -> DataFrame:
    """Merge the counts and sketches of disjoint sets of sends into one row per week."""
    aggregations = F.sum("send_count").alias("send_count"), hll_union_agg(
        "users"
    ).alias("users")
    return partial_sketches.groupBy("week_start").agg(*aggregations)


def estimate_reach_between(
    weekly_sketches: DataFrame, start: datetime, end: datetime
) -> int:
    """Estimate the distinct users notified in the `weekly_reach` weeks that begin in [`start`, `end`)."""
    sketches_in_range = weekly_sketches.where(in_time_range("week_start", start, end))
    return sketches_in_range.agg(hll_sketch_estimate(hll_union_agg("users"))).first()[0]


def estimate_rolling_reach(weekly_sketches: DataFrame) -> DataFrame:
    """Estimate weekly, rolling eight-week and cumulative distinct users for each row of `weekly_reach`."""
    cumulative_window = Window.orderBy(unix_micros("week_start"))
    eight_week_window = cumulative_window.rangeBetween(
        -to_microseconds(timedelta(weeks=7)), 0
    )
    return weekly_sketches.select(
        "week_start",
        "send_count",
        hll_sketch_estimate("users").alias("week_users"),
        hll_sketch_estimate(hll_union_agg("users").over(eight_week_window)).alias(
            "eight_week_users"
        ),
        hll_sketch_estimate(hll_union_agg("users").over(cumulative_window)).alias(
            "users_to_date"
        ),
    )


def estimate_audience_overlap(sends: DataFrame) -> DataFrame:
    """Estimate the users shared by each pair of campaigns, comparing only one sketch per campaign."""
    audiences = (
        _build_partial_sketches(
            sends.where(all_not_null("campaign_id")), "campaign_id", "user_id"
        )
        .groupBy("campaign_id")
        .agg(hll_union_agg("user_id").alias("users"))
        .withColumn("place", row_number().over(Window.orderBy("campaign_id")))
    )
    left = audiences.toDF("campaign_a", "users_a", "place")
    preceding_ranks = explode(sequence(lit(1), col("place") - 1))
    right = (
        audiences.toDF("campaign_b", "users_b", "place")
        .where("place > 1")
        .withColumn("place", preceding_ranks)
    )

    size_a = hll_sketch_estimate("users_a")
    size_b = hll_sketch_estimate("users_b")
    intersection_size = greatest(
        lit(0), least(size_a + size_b - col("union_users"), "union_users")
    )
    return (
        left.join(right, "place")
        .withColumn("union_users", hll_sketch_estimate(hll_union("users_a", "users_b")))
        .select(
            "campaign_a",
            "campaign_b",
            "union_users",
            intersection_size.alias("shared_users"),
        )
        .withColumn("jaccard", col("shared_users") / col("union_users"))
    )


def find_heavy_hitter_addresses(
    clicks: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the IP addresses that account for at least `min_share` of the clicks with a non-null address.

    Addresses slightly below the threshold may be included. Each group of input partitions computes an approximate
    top-k, with k large enough that the total undercount or overcount is less than a tenth of `min_share`.
    """
    top_k = ceil(20 / min_share)
    top_k_by_group = (
        clicks.where(all_not_null("ip_address"))
        .groupBy(_merge_group_id())
        .agg(
            expr(f"approx_top_k(ip_address, {top_k}, {3 * top_k})").alias("top"),
            count("*").alias("clicks"),
        )
        .withColumn("all_clicks", F.sum("clicks").over(Window.partitionBy()))
    )
    return (
        top_k_by_group.select(inline("top"), "all_clicks")
        .groupBy(col("item").alias("ip_address"))
        .agg(
            F.sum("count").alias("estimated_clicks"),
            F.max("all_clicks").alias("all_clicks"),
        )
        .where(col("estimated_clicks") >= 0.9 * min_share * col("all_clicks"))
    )
