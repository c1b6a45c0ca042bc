"""Build the analytics report from a single snapshot of the tables and export its sections as JSON."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_format, expr, lit

from latchwork.analytics import engagement, funnel, response
from latchwork.defaults import REPORT_WEEKS
from latchwork.operators.joins import union_by_name
from latchwork.sources.exports import export_sections
from latchwork.sources.scratch import materialize, scratch_scope
from latchwork.sources.store import TableSource, read_history
from latchwork.sources.tables import CHECKS, EVENT_TABLES

REPORT_KINDS = ("report", "campaigns", "trends", "summary", "users")

_VOLUME_METRICS = {
    "sent": "coalesce(total_sent, 0)",
    "clicks": "total_clicks",
    "ctr": "overall_ctr",
    "conversion": "overall_conversion_rate",
}
# For each section of the full report, maps metric names to SQL expressions over the exported columns.
METRICS = {
    "overview": {
        "campaigns": "total_campaigns",
        "checks": "total_battery_checks",
        **_VOLUME_METRICS,
    },
    "trends": {
        "campaigns": "campaigns_count",
        "checks": "total_actions",
        **_VOLUME_METRICS,
    },
    "engagement": {
        "users": "total_users",
        "clickers": "users_who_clicked",
        "checkers": "users_who_acted",
        "click_rate": "user_click_rate",
        "check_rate": "user_action_rate",
        "avg_received": "avg_campaigns_per_user",
        "avg_clicked": "avg_clicks_per_user",
        "avg_checked": "avg_actions_per_user",
    },
    "response": {
        "avg_days": "avg_response_days",
        "responses": "total_responses",
        "same_day": "same_day_responses",
        "week": "week_responses",
        "same_day_rate": "same_day_pct",
        "week_rate": "week_pct",
    },
}


def _engagement(source: TableSource) -> DataFrame:
    event_dfs = (read_history(source, table) for table in EVENT_TABLES)
    return engagement.summarize_engagement(engagement.user_engagement(*event_dfs))


def build_report(
    source: TableSource, kind: str, as_of: datetime, weeks: int = REPORT_WEEKS
) -> dict[str, DataFrame]:
    """Return the report's sections, keyed by name. `kind` must be one of `REPORT_KINDS`."""
    match kind:
        case "report":
            funnel_df = materialize(funnel.read_funnel(source))
            return {
                "overview": funnel.compute_campaign_overview(funnel_df),
                "trends": funnel.compute_weekly_trends(
                    funnel.trailing_weeks(funnel_df, as_of, weeks)
                ),
                "engagement": _engagement(source),
                "response": response.compute_response_overview(
                    response.response_times(read_history(source, CHECKS))
                ),
            }
        case "campaigns":
            return {"campaigns": funnel.list_campaigns(funnel.read_funnel(source))}
        case "trends":
            return {
                "trends": funnel.compute_weekly_trends(
                    funnel.read_recent_funnel(source, as_of, weeks)
                )
            }
        case "summary":
            return {
                "summary": funnel.compute_weekly_summary(
                    funnel.read_recent_funnel(source, as_of, weeks)
                )
            }
        case "users":
            return {"engagement": _engagement(source)}
    raise ValueError(f"kind must be one of {', '.join(REPORT_KINDS)}, got {kind!r}")


def publish_report(
    source: TableSource,
    kind: str,
    output: str,
    as_of: datetime,
    weeks: int = REPORT_WEEKS,
) -> dict[str, DataFrame]:
    """Export all report sections together to `<output>/<kind>/<edition>/<section>` and return the exported data."""
    with scratch_scope():
        return export_sections(
            source.spark, build_report(source, kind, as_of, weeks), f"{output}/{kind}"
        )


def _get_section_name(section: str) -> Column:
    return (
        date_format("week_start", "yyyy-MM-dd") if section == "trends" else lit(section)
    )


def unpivot_report_metrics(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the full report to one row per `section` and `metric`. Each week is a section named by its Monday's date."""
    return union_by_name(
        sections[section]
        .select(
            _get_section_name(section).alias("section"),
            *(
                expr(expression).cast("double").alias(metric)
                for metric, expression in metrics.items()
            ),
        )
        .unpivot("section", list(metrics), "metric", "value")
        for section, metrics in METRICS.items()
    )
