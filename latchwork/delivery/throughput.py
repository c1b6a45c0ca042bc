"""Observed send throughput per campaign."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import elapsed_units
from latchwork.operators.ordered import (
    preceding_max,
    build_ordered_groups,
    running_min,
    running_sum,
)

PEAK_WINDOW = timedelta(minutes=1)
JOB_TIME_LIMIT = timedelta(seconds=900)

_MILLISECOND = timedelta(milliseconds=1)


def send_throughput(
    sends: DataFrame, job_limit: timedelta = JOB_TIME_LIMIT
) -> DataFrame:
    """Compute each campaign's send count, peak rate, longest gap and sends more than `job_limit` after its start.

    Each send emits a +1 event and, a minute later, a -1 event; the peak per minute is the maximum running sum. On tied
    timestamps, -1 sorts before +1 because the sliding window includes its start and excludes its end.
    """
    is_send = col("step") > 0
    event_time = col("moment")
    sent_at = col("sent_at")
    events = (
        sends.where(all_not_null("campaign_id", "sent_at"))
        .withColumn("step", explode(lit([1, -1])))
        .withColumn(
            "moment", when(is_send, sent_at).otherwise(sent_at + lit(PEAK_WINDOW))
        )
        .select("campaign_id", "moment", "step", "id")
    )
    running_stats = build_ordered_groups(
        events, ["campaign_id"], ["moment", "step", "id"]
    ).scan(
        level=running_sum(col("step")),
        start=running_min(event_time),
        send_before=preceding_max(when(is_send, event_time)),
    )
    return (
        running_stats.rows.where(is_send)
        .groupBy("campaign_id")
        .agg(
            count("*").alias("send_count"),
            F.min(event_time).alias("first_sent_at"),
            F.max(event_time).alias("last_sent_at"),
            F.max("level").alias("peak_per_minute"),
            F.max(elapsed_units("send_before", event_time, _MILLISECOND)).alias(
                "longest_gap_ms"
            ),
            count_if(event_time > col("start") + lit(job_limit)).alias("overrun_count"),
        )
    )
