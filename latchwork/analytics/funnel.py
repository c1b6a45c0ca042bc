"""Campaign funnel metrics, with aggregates by week and campaign type.

Three similar rates are intentionally defined differently. Click-through rate is total clicks / messages sent and can
exceed 100%. Campaign conversion rate is distinct checking users / messages sent. Overall conversion rate is total
checks / messages sent. The denominator is always the campaign's stored `total_sent`, as the send log may be incomplete.
"""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    desc,
    desc_nulls_first,
    expr,
    grouping,
    lit,
    row_number,
    trunc,
)

from latchwork.defaults import REPORT_WEEKS
from latchwork.functions.identifiers import campaign_key
from latchwork.functions.instants import instant, to_utc
from latchwork.functions.rates import basis_points_sql, safe_divide, response_rate
from latchwork.operators.joins import lookup_join, union_by_name
from latchwork.sources.store import TableSource, collect_campaign_ids, read_history
from latchwork.sources.tables import CAMPAIGNS, CHECKS, CLICKS, RECIPIENT_KEY

CAMPAIGN_COLUMNS = [
    "campaign_id",
    "campaign_type",
    "created_at",
    "threshold_days",
    "total_sent",
    "total_failed",
]
FUNNEL_COUNT_COLUMNS = [
    "total_clicks",
    "unique_clickers",
    "total_battery_checks",
    "unique_battery_checkers",
]


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))


def aggregate_event_stats(
    events: DataFrame, total_col: str, users_col: str
) -> DataFrame:
    """Count events and distinct users per campaign, aliased as `total_col` and `users_col`."""
    return events.groupBy("campaign_id").agg(
        count("*").alias(total_col), count_distinct("user_id").alias(users_col)
    )


def responses(clicks: DataFrame, checks: DataFrame) -> DataFrame:
    """Union clicks and checks into rows of campaign id, user id and an `is_click` flag."""
    return union_by_name(
        events.select(*RECIPIENT_KEY, lit(is_click).alias("is_click"))
        for events, is_click in ((clicks, True), (checks, False))
    )


def count_user_responses(clicks: DataFrame, checks: DataFrame) -> DataFrame:
    """Count `clicks` and `checks` per campaign and user."""
    count_exprs = count_if("is_click").alias("clicks"), count_if(
        ~col("is_click")
    ).alias("checks")
    return responses(clicks, checks).groupBy(*RECIPIENT_KEY).agg(*count_exprs)


def _funnel_count_exprs() -> list[Column]:
    """Build aggregates over `count_user_responses`. Erased users' clicks count toward totals but not distinct users."""
    has_user_id = col("user_id").isNotNull()
    return [
        _sum_or_zero("clicks").alias("total_clicks"),
        count_if(has_user_id & (col("clicks") > 0)).alias("unique_clickers"),
        _sum_or_zero("checks").alias("total_battery_checks"),
        count_if(has_user_id & (col("checks") > 0)).alias("unique_battery_checkers"),
    ]


def with_funnel_metrics(campaigns: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join `counts` to campaigns, fill null `FUNNEL_COUNT_COLUMNS` with zero, and add CTR and conversion rate."""
    joined = campaigns.join(counts, "campaign_id", "left").fillna(
        0, FUNNEL_COUNT_COLUMNS
    )
    return joined.select(
        *CAMPAIGN_COLUMNS,
        *FUNNEL_COUNT_COLUMNS,
        response_rate("total_clicks", "total_sent").alias("click_through_rate"),
        response_rate("unique_battery_checkers", "total_sent").alias("conversion_rate"),
    )


def campaign_effectiveness(
    campaigns: DataFrame, clicks: DataFrame, checks: DataFrame
) -> DataFrame:
    """Compute click and check totals, distinct user counts, CTR and conversion rate for every campaign."""
    return with_funnel_metrics(
        campaigns,
        count_user_responses(clicks, checks)
        .groupBy("campaign_id")
        .agg(*_funnel_count_exprs()),
    )


def read_funnel(
    source: TableSource, campaign_ids: list[str] | None = None
) -> DataFrame:
    """Compute `campaign_effectiveness` from `source`. If `campaign_ids` is given, read only those campaigns' data."""
    return campaign_effectiveness(
        *(
            read_history(source, table, campaign_ids)
            for table in (CAMPAIGNS, CLICKS, CHECKS)
        )
    )


def campaign_stats(source: TableSource, *campaign_ids: str) -> DataFrame:
    """Return funnel metrics for the given campaigns. Unknown ids yield no rows; invalid UUIDs raise `ValueError`."""
    return read_funnel(
        source, [campaign_key(campaign_id) for campaign_id in campaign_ids]
    )


def list_campaigns(funnel: DataFrame) -> DataFrame:
    """Sort by `created_at` descending, nulls first, and add `list_position`. The window holds one row per campaign."""
    newest_first = Window.orderBy(desc_nulls_first("created_at"), "campaign_id")
    return funnel.withColumn(
        "list_position", row_number().over(newest_first).cast("long")
    ).orderBy("list_position")


def get_report_start(as_of: datetime, weeks: int = REPORT_WEEKS) -> datetime:
    """Return midnight UTC `weeks` weeks before `as_of`. This may not be a Monday, so the first week can be partial."""
    if weeks < 1:
        raise ValueError(f"weeks must be positive, got {weeks}")
    return datetime.combine(to_utc(as_of).date() - timedelta(weeks=weeks), time(), UTC)


def trailing_weeks(
    campaigns: DataFrame, as_of: datetime, weeks: int = REPORT_WEEKS
) -> DataFrame:
    """Filter campaigns or funnel rows to those created at or after `get_report_start`."""
    return campaigns.where(col("created_at") >= instant(get_report_start(as_of, weeks)))


def read_recent_funnel(
    source: TableSource, as_of: datetime, weeks: int = REPORT_WEEKS
) -> DataFrame:
    """Compute funnel metrics for the trailing weeks without reading events from older campaigns."""
    recent_ids = collect_campaign_ids(
        trailing_weeks(source.read(CAMPAIGNS), as_of, weeks)
    )
    return trailing_weeks(read_funnel(source, recent_ids), as_of, weeks)


def _aggregate_weekly_totals(funnel: DataFrame) -> DataFrame:
    """Aggregate funnel metrics by campaign creation week, regardless of event time."""
    return (
        funnel.groupBy(date_trunc("week", "created_at").alias("week_start"))
        .agg(
            count("*").alias("campaigns"),
            *(
                F.sum(column).alias(column)
                for column in ["total_sent", *FUNNEL_COUNT_COLUMNS]
            ),
            F.sum(expr(basis_points_sql("total_clicks", "total_sent"))).alias(
                "click_points"
            ),
            F.sum(
                expr(basis_points_sql("unique_battery_checkers", "total_sent"))
            ).alias("conversion_points"),
        )
        .orderBy(desc("week_start"))
    )


def compute_weekly_trends(funnel: DataFrame) -> DataFrame:
    """Compute weekly volumes, rounded mean campaign rates and pooled rates, newest week first."""
    return _aggregate_weekly_totals(funnel).select(
        "week_start",
        col("campaigns").alias("campaigns_count"),
        "total_sent",
        "total_clicks",
        col("total_battery_checks").alias("total_actions"),
        safe_divide("click_points", "100 * campaigns").alias("avg_ctr"),
        safe_divide("conversion_points", "100 * campaigns").alias(
            "avg_conversion_rate"
        ),
        response_rate("total_clicks", "total_sent").alias("overall_ctr"),
        response_rate("total_battery_checks", "total_sent").alias(
            "overall_conversion_rate"
        ),
    )


def compute_weekly_summary(funnel: DataFrame) -> DataFrame:
    """Compute weekly dashboard metrics, newest first. Clickers count once per campaign; mean rates are not rounded."""
    return _aggregate_weekly_totals(funnel).selectExpr(
        "week_start",
        "campaigns AS total_campaigns",
        "total_sent AS total_notifications_sent",
        "total_clicks",
        "unique_clickers AS total_unique_clickers",
        "total_battery_checks",
        "click_points / (100 * campaigns) AS avg_click_through_rate",
        "conversion_points / (100 * campaigns) AS avg_conversion_rate",
    )


def compute_campaign_overview(funnel: DataFrame) -> DataFrame:
    """Aggregate all campaigns into one row of totals and pooled rates."""
    sum_exprs = (
        _sum_or_zero(column).alias(column)
        for column in ("total_sent", "total_clicks", "total_battery_checks")
    )
    return funnel.agg(count("*").alias("total_campaigns"), *sum_exprs).select(
        "*",
        response_rate("total_clicks", "total_sent").alias("overall_ctr"),
        response_rate("total_battery_checks", "total_sent").alias(
            "overall_conversion_rate"
        ),
    )


def funnel_rollup(
    campaigns: DataFrame, clicks: DataFrame, checks: DataFrame
) -> DataFrame:
    """Roll up the funnel by type, threshold and month. `depth` is the number of dimensions a row is grouped by.

    Distinct counts are not additive, so each grouping set is first aggregated to one row per group and user.
    """
    dimensions = ["campaign_type", "threshold_days", "month_start"]
    with_month = campaigns.withColumn("month_start", trunc("created_at", "month"))
    campaign_dims = with_month.select("campaign_id", *dimensions, "total_sent")
    activity = lookup_join(
        count_user_responses(clicks, checks),
        campaign_dims.drop("total_sent"),
        ["campaign_id"],
        "inner",
    )
    combined = union_by_name([activity, campaign_dims.withColumn("campaigns", lit(1))])

    depth = sum(1 - grouping(dimension) for dimension in dimensions).cast("int")
    sum_exprs = (
        F.sum(column).alias(column)
        for column in ("campaigns", "total_sent", "clicks", "checks")
    )
    grouping_sets = [
        [*dimensions[:num_dims], "user_id"] for num_dims in range(len(dimensions) + 1)
    ]
    return (
        combined.groupingSets(grouping_sets, *dimensions, "user_id")
        .agg(depth.alias("depth"), *sum_exprs)
        .groupBy("depth", *dimensions)
        .agg(
            _sum_or_zero("campaigns").alias("campaigns"),
            _sum_or_zero("total_sent").alias("total_sent"),
            *_funnel_count_exprs(),
        )
        .withColumnsRenamed(
            {
                "total_battery_checks": "total_checks",
                "unique_battery_checkers": "unique_checkers",
            }
        )
    )
