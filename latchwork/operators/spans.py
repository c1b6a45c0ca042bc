"""Check for events within a time interval without a range join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from latchwork.functions.instants import period_index
from latchwork.operators.joins import lookup_join


def flag_events_within(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    start: Column,
    duration: timedelta,
    time_column: str,
    flag_column: str,
) -> DataFrame:
    """Add a boolean `flag_column` marking rows that have an event with the same `keys` in `[start, start + duration)`.

    Time is bucketed into periods of length `duration`, so each interval covers the end of one period and the start of
    the next. It contains an event if and only if it contains the first period's last event or the next period's first
    event. Each row is therefore compared with just those two timestamps, regardless of how many events its key has.
    """
    period = period_index(time_column, duration)
    is_current_period = col("_ahead") == 0
    boundaries_df = (
        events_df.withColumn("_ahead", explode(lit([0, 1])))
        .groupBy(*keys, (period - col("_ahead")).alias("_period"))
        .agg(
            F.max(when(is_current_period, col(time_column))).alias("_last"),
            F.min(when(~is_current_period, col(time_column))).alias("_next"),
        )
    )
    joined_df = lookup_join(
        df.withColumn("_period", period_index(start, duration)),
        boundaries_df,
        [*keys, "_period"],
    )
    has_event = (col("_last") >= start) | (col("_next") < start + lit(duration))
    return joined_df.select(
        *df.columns, coalesce(has_event, lit(False)).alias(flag_column)
    )
