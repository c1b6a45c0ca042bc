"""Named queries for campaign analytics. Each takes a Spark session and the directory containing the tables.

Queries that export JSON or persist a table write under `output`, or to a scratch directory by default.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from latchwork.analytics import (
    engagement,
    funnel,
    incremental,
    reminders,
    response,
    sketches,
    views,
)
from latchwork.defaults import AS_OF, REPORT_WEEKS
from latchwork.operators.joins import union_by_name
from latchwork.plans.report import publish_report
from latchwork.sources.exports import export_json
from latchwork.sources.scratch import new_scratch_path
from latchwork.sources.store import (
    open_source,
    open_tables,
    read_table,
    read_tables,
    create_scratch_store,
)
from latchwork.sources.tables import (
    CAMPAIGNS,
    CHECKS,
    CLICKS,
    EVENT_TABLES,
    SENDS,
    USERS,
    WEEKLY_REACH,
)

LOOKUP_CAMPAIGN_IDS = (
    "BEB04BE8-8E16-4385-A9F2-0FBEAC1EDEBD",
    "00000000-0000-4000-8000-00000000dead",
)
LOAD_BOUNDARIES = (datetime(2023, 12, 1, tzinfo=UTC), datetime(2024, 2, 5, tzinfo=UTC))


def _export_report_section(
    spark: SparkSession,
    folder: str,
    report_type: str,
    output: str | None,
    as_of: datetime = AS_OF,
    weeks: int = REPORT_WEEKS,
) -> DataFrame:
    sections = publish_report(
        open_tables(spark, folder),
        report_type,
        output or new_scratch_path(spark, "export"),
        as_of,
        weeks,
    )
    (section,) = sections.values()
    return section


def click_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks and distinct clickers per campaign."""
    return funnel.aggregate_event_stats(
        read_table(spark, folder, CLICKS), "total_clicks", "unique_clickers"
    )


def action_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count battery checks and distinct checking users per campaign."""
    return funnel.aggregate_event_stats(
        read_table(spark, folder, CHECKS), "total_actions", "unique_actors"
    )


def campaign_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Return clicks, checks, CTR and conversion rate per campaign, and register the result as a SQL view."""
    views.create_funnel_view(open_source(spark, folder))
    return spark.table(views.FUNNEL_VIEW)


def campaign_stats(
    spark: SparkSession, folder: str, campaign_ids: Sequence[str] = LOOKUP_CAMPAIGN_IDS
) -> DataFrame:
    """Return funnel metrics for the given campaign ids."""
    return funnel.campaign_stats(open_tables(spark, folder), *campaign_ids)


def list_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """List funnel metrics for all campaigns, newest first."""
    return funnel.list_campaigns(funnel.read_funnel(open_tables(spark, folder)))


def export_campaign_list(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export funnel metrics for all campaigns as JSON, newest first."""
    return _export_report_section(spark, folder, "campaigns", output)


def trailing_weeks(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, weeks: int = REPORT_WEEKS
) -> DataFrame:
    """Return funnel metrics for campaigns created in the trailing `weeks` weeks."""
    return funnel.read_recent_funnel(open_tables(spark, folder), as_of, weeks)


def weekly_trends(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    weeks: int = REPORT_WEEKS,
    output: str | None = None,
) -> DataFrame:
    """Export weekly volumes with mean and pooled rates for the trailing `weeks` weeks."""
    return _export_report_section(spark, folder, "trends", output, as_of, weeks)


def weekly_summary(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Export the dashboard summary for the last eight weeks."""
    return _export_report_section(spark, folder, "summary", output, as_of)


def campaign_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time totals and pooled rates."""
    return funnel.compute_campaign_overview(
        funnel.read_funnel(open_tables(spark, folder))
    )


def funnel_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the funnel by campaign type, threshold and month, with subtotals and exact distinct user counts."""
    return funnel.funnel_rollup(*read_tables(spark, folder, CAMPAIGNS, CLICKS, CHECKS))


def refresh_funnel_incrementally(
    spark: SparkSession, folder: str, boundaries: Sequence[datetime] = LOAD_BOUNDARIES
) -> DataFrame:
    """Backfill a stored funnel in time-ordered batches and return its state after each batch."""
    clicks, checks = read_tables(spark, folder, CLICKS, CHECKS)
    click_batches = incremental.split_by_time(clicks, "clicked_at", boundaries)
    check_batches = incremental.split_by_time(checks, "checked_at", boundaries)
    store = create_scratch_store(spark, folder, CAMPAIGNS)
    snapshots = []
    for load_no, batch in enumerate(zip(click_batches, check_batches), start=1):
        store.apply(incremental.refresh_funnel, f"history-{load_no}", *batch)
        snapshots.append(
            incremental.read_stored_funnel(store.snapshot()).withColumn(
                "load_no", lit(load_no)
            )
        )
    return union_by_name(snapshots).select(
        "load_no", "campaign_id", *funnel.FUNNEL_COUNT_COLUMNS
    )


def user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Count the campaigns each notified user received, clicked and acted on."""
    return engagement.user_engagement(*read_tables(spark, folder, *EVENT_TABLES))


def export_user_engagement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export every user's engagement profile as JSON."""
    return export_json(
        user_engagement(spark, folder),
        f"{output or new_scratch_path(spark, 'export')}/user_engagement",
    )


def engagement_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export counts of notified users who ever clicked or checked, with average campaign counts per user."""
    return _export_report_section(spark, folder, "users", output)


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count users per campaign at each ordered step (send, click, check), plus those who converted without a click."""
    return engagement.ordered_funnel(*read_tables(spark, folder, *EVENT_TABLES))


def clicks_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per campaign and device platform, plus clickers who also checked."""
    return engagement.clicks_by_platform(*read_tables(spark, folder, CLICKS, CHECKS))


def signup_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly reminded, clicking and checking users per sign-up cohort."""
    return engagement.signup_cohort_activity(
        *read_tables(spark, folder, USERS, *EVENT_TABLES)
    )


def rolling_active_responders(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct users who clicked or checked over rolling 1-, 7- and 28-day windows."""
    return engagement.rolling_active_responders(
        *read_tables(spark, folder, CLICKS, CHECKS)
    )


def response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Rank campaigns by mean days from reminder to check."""
    return response.response_times(read_table(spark, folder, CHECKS))


def response_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean campaign response time and the percentages of checks within a day and a week."""
    return response.compute_response_overview(response_times(spark, folder))


def response_survival_curve(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the cumulative response rate by day, right-censoring reminders still unanswered at `as_of`."""
    return response.compute_survival_curve(
        *read_tables(spark, folder, SENDS, CHECKS), as_of
    )


def reminder_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate clicks and checks by the reminder's sequence number for its user and lock."""
    return reminders.reminder_fatigue(*read_tables(spark, folder, *EVENT_TABLES))


def ignored_reminder_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the longest and current streaks of ignored reminders per user and lock."""
    return reminders.ignored_reminder_streaks(
        *read_tables(spark, folder, SENDS, CHECKS)
    )


def audience_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Measure churn in reminded locks between consecutive campaigns."""
    return reminders.audience_churn(*read_tables(spark, folder, CAMPAIGNS, SENDS))


def shared_lock_response(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lock-level conversion by number of recipients."""
    return reminders.shared_lock_response(*read_tables(spark, folder, SENDS, CHECKS))


def top_unresponsive_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten users with the most unchecked locks in each campaign."""
    return reminders.top_unresponsive_users(*read_tables(spark, folder, SENDS, CHECKS))


def approx_campaign_uniques(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct notified, clicking and checking users, per campaign and overall."""
    return sketches.estimate_campaign_unique_users(
        *read_tables(spark, folder, *EVENT_TABLES)
    )


def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store weekly user sketches and estimate weekly, eight-week and all-time reach from the sketches alone."""
    store = create_scratch_store(spark, folder, SENDS)
    store.apply(incremental.refresh_weekly_reach)
    return sketches.estimate_rolling_reach(store.read(WEEKLY_REACH))


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate audience overlap for each pair of campaigns."""
    return sketches.estimate_audience_overlap(read_table(spark, folder, SENDS))


def approx_response_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail percentiles of the time from reminder to first check."""
    return response.estimate_delay_percentiles(
        *read_tables(spark, folder, SENDS, CHECKS)
    )


def heavy_click_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter addresses, such as proxies and bots, that account for at least 0.5% of all clicks."""
    return sketches.find_heavy_hitter_addresses(read_table(spark, folder, CLICKS))
