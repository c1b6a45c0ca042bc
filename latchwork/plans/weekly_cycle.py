"""Weekly pipeline for a single store: ingest changes, run the campaign, load request logs and publish the report."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from latchwork.delivery.dispatch import Pace
from latchwork.delivery.senders import Sender
from latchwork.maintenance.changes import merge_lock_export, upsert_mappings
from latchwork.operators.joins import union_by_name
from latchwork.plans.campaign import Campaign, run_campaign
from latchwork.plans.report import publish_report, unpivot_report_metrics
from latchwork.session import run_concurrently
from latchwork.sources import tables
from latchwork.sources.store import Snapshot, Store, TableSource, Transaction
from latchwork.sources.tables import Table
from latchwork.tracking.loads import record_checks, record_clicks

log = logging.getLogger(__name__)

# The output tables of each stage, whose row counts appear in the cycle summary.
STAGE_TABLES = {
    "locks": (tables.LOCKS, tables.REJECTED_DOCUMENTS),
    "mappings": (
        tables.MAPPINGS,
        tables.APPLIED_MAPPING_WRITES,
        tables.REJECTED_MAPPING_WRITES,
    ),
    "clicks": (tables.RECORDED_CLICKS, tables.REJECTED_CLICKS),
    "checks": (tables.RECORDED_CHECKS, tables.REJECTED_CHECKS),
}


def run_weekly_cycle(
    store: Store,
    source: TableSource,
    campaign: Campaign,
    sender: Sender,
    output: str,
    rate_limit: Pace = Pace(),
) -> dict[str, DataFrame]:
    """Run the stages in order, export the report under `output` and return its sections.

    `source` provides the week's lock export, queued writes and two request logs. The campaign ID identifies the cycle:
    a rerun skips completed stages, resumes the campaign if it was interrupted, and exports the report again.
    """

    def run_stage(
        name: str, job: Callable[[Transaction, DataFrame], None], input_table: Table
    ) -> None:
        checkpoint_key = f"cycle:{campaign.campaign_id.lower()}:{name}"

        def run_once(change: Transaction) -> None:
            if not change.marks.get(checkpoint_key):
                job(change, source.read(input_table))
                change.marks[checkpoint_key] = True

        store.apply(run_once)
        log.info("cycle %s: %s are up to date", campaign.campaign_id, name)

    def run_stages_concurrently(*stages: tuple) -> None:
        run_concurrently(
            store.spark, [partial(run_stage, *stage_args) for stage_args in stages]
        )

    run_stages_concurrently(
        ("locks", merge_lock_export, tables.LOCK_EXPORT),
        ("mappings", upsert_mappings, tables.PENDING_WRITES),
    )
    run_campaign(store, campaign, sender, rate_limit)
    run_stages_concurrently(
        ("clicks", record_clicks, tables.CLICK_REQUESTS),
        ("checks", record_checks, tables.CHECK_REQUESTS),
    )
    return publish_report(store.snapshot(), "report", output, campaign.run_time)


def summarise_cycle(
    state: Snapshot, campaign_id: str, report: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per `stage` and `metric`, covering current table row counts, campaign totals and report metrics."""
    row_count_dfs = [
        state.read(table).selectExpr(
            f"'{stage}' AS stage", f"'{table.name}' AS metric", "count(*) AS value"
        )
        for stage, output_tables in STAGE_TABLES.items()
        for table in output_tables
    ]
    campaign_df = state.read(tables.CAMPAIGNS, [campaign_id.lower()]).withColumn(
        "stage", lit("campaign")
    )
    totals_df = campaign_df.unpivot(
        "stage", ["total_sent", "total_failed"], "metric", "value"
    )
    report_metrics_df = unpivot_report_metrics(report).selectExpr(
        "'report' AS stage", "section || '.' || metric AS metric", "value"
    )
    return union_by_name([*row_count_dfs, totals_df, report_metrics_df])
