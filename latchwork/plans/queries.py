"""Named queries that run entire pipelines. Campaigns are dry-run in a scratch store, so no messages are delivered."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latchwork.defaults import AS_OF, BASE_URL, BATCH_SIZE, CAMPAIGN_ID, THRESHOLD_DAYS
from latchwork.delivery.dispatch import Pace
from latchwork.delivery.senders import rehearsal_sender
from latchwork.operators.joins import flag_matches, lookup_join
from latchwork.plans import campaign, retries
from latchwork.plans.report import publish_report, unpivot_report_metrics
from latchwork.plans.weekly_cycle import summarise_cycle, run_weekly_cycle
from latchwork.sources.ids import last_id
from latchwork.sources.scratch import new_scratch_path
from latchwork.sources.store import open_tables, create_scratch_store
from latchwork.sources.tables import (
    CAMPAIGNS,
    LOCKS,
    MAPPINGS,
    MESSAGE_KEY,
    OUTBOX,
    RECEIPTS,
    RELATIONAL_TABLES,
    RETRY_OUTBOX,
    SENDS,
)

_NO_PAUSE = Pace(pause_seconds=0)


def run_campaign(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    campaign_id: str = CAMPAIGN_ID,
    threshold_days: int = THRESHOLD_DAYS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Dry-run a campaign with every third batch failing, and return its send log joined to its stored totals."""
    store = create_scratch_store(spark, folder, LOCKS, MAPPINGS, CAMPAIGNS, SENDS)
    settings = campaign.Campaign(
        campaign_id, as_of, BASE_URL, threshold_days, batch_size
    )
    campaign_ids = [
        campaign.run_campaign(
            store, settings, rehearsal_sender(fail_every=3), _NO_PAUSE
        ).campaign_id
    ]
    campaigns_df = store.read(CAMPAIGNS, campaign_ids).withColumnRenamed(
        "status", "campaign_status"
    )
    return lookup_join(
        store.read(SENDS, campaign_ids), campaigns_df, ["campaign_id"]
    ).selectExpr(
        "lock_id",
        "user_id",
        "fcm_id",
        "id AS log_id",
        "campaign_id",
        "campaign_status",
        "total_sent",
        "total_failed",
    )


def resume_campaign(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Resume the latest running campaign as a dry run. Return all its messages, flagging those attempted in this run."""
    store = create_scratch_store(
        spark, folder, LOCKS, MAPPINGS, CAMPAIGNS, SENDS, RECEIPTS
    )
    campaign_row = campaign.resume_campaign(
        store, as_of, BASE_URL, rehearsal_sender(), _NO_PAUSE
    )
    state = store.snapshot()
    campaign_ids = [campaign_row.campaign_id] if campaign_row else []
    outcomes_df = campaign.get_campaign_outcomes(state, campaign_ids)
    messages_df = flag_matches(
        outcomes_df, state.read(OUTBOX, campaign_ids), MESSAGE_KEY, "attempted_now"
    )
    return lookup_join(
        messages_df, state.read(CAMPAIGNS, campaign_ids), ["campaign_id"]
    ).select(
        "lock_id",
        "user_id",
        "campaign_id",
        "attempted_now",
        "success",
        "total_sent",
        "total_failed",
    )


def retry_failed_messages(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Dry-run a retry of transient failures with every second batch timing out, and return the new receipts."""
    store = create_scratch_store(spark, folder, MAPPINGS, CAMPAIGNS, SENDS, RECEIPTS)
    last_receipt_id = store.apply(last_id, RECEIPTS)
    retries.retry_failed_messages(
        store, as_of, BASE_URL, rehearsal_sender(fail_every=2), _NO_PAUSE
    )
    new_receipts_df = store.read(RECEIPTS).where(col("receipt_id") > last_receipt_id)
    retried_df = new_receipts_df.join(
        store.read(RETRY_OUTBOX).select(*MESSAGE_KEY, "batch_no"), MESSAGE_KEY
    )
    return retried_df.select(
        *MESSAGE_KEY, "fcm_id", "batch_no", "success", "error_code", "error_text"
    )


def analytics_report(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Export the overview, weekly trends, engagement and response time sections, and return one row per metric."""
    output = output or new_scratch_path(spark, "report")
    return unpivot_report_metrics(
        publish_report(open_tables(spark, folder), "report", output, as_of)
    )


def weekly_cycle(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Dry-run the weekly cycle and return summary metrics for each stage."""
    store = create_scratch_store(spark, folder, LOCKS, *RELATIONAL_TABLES)
    settings = campaign.Campaign(CAMPAIGN_ID, as_of, BASE_URL)
    output = output or new_scratch_path(spark, "report")
    report = run_weekly_cycle(
        store,
        open_tables(spark, folder),
        settings,
        rehearsal_sender(),
        output,
        _NO_PAUSE,
    )
    return summarise_cycle(store.snapshot(), CAMPAIGN_ID, report)
