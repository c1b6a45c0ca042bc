"""A Markov chain of user transitions between checking, only clicking and ignoring across consecutive campaigns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, when

from latchwork.analytics.engagement import recipients
from latchwork.functions.evaluation import all_not_null

STATES = ("checked", "clicked", "ignored")


def count_state_transitions(
    sends: DataFrame, clicks: DataFrame, checks: DataFrame
) -> DataFrame:
    """Count transitions from `state` to `next_state`, which is null for a user's last campaign."""
    state = (
        when(col("checked"), "checked")
        .when(col("clicked"), "clicked")
        .otherwise("ignored")
    )
    user_window = Window.partitionBy("user_id").orderBy("first_sent_at", "campaign_id")
    return (
        recipients(sends, clicks, checks)
        .where(all_not_null("campaign_id", "first_sent_at"))
        .select(state.alias("state"), lead(state).over(user_window).alias("next_state"))
        .groupBy("state", "next_state")
        .count()
    )


def forecast_states(transitions: DataFrame, steps: int = 8) -> DataFrame:
    """Return expected users per state now and after each of the next `steps` campaigns, from `count_state_transitions`."""
    counts = {
        (state, next_state): count for state, next_state, count in transitions.collect()
    }
    initial_counts = np.array(
        [counts.get((state, None), 0) for state in STATES], dtype=float
    )
    count_matrix = np.array(
        [
            [counts.get((state, next_state), 0) for next_state in STATES]
            for state in STATES
        ],
        dtype=float,
    )
    # Treat states with no observed outgoing transitions as absorbing.
    count_matrix += np.diag(count_matrix.sum(axis=1) == 0)
    transition_matrix = count_matrix / count_matrix.sum(axis=1, keepdims=True)

    rows = [
        {"step_no": step, "state": state, "expected_users": expected}
        for step in range(steps + 1)
        for state, expected in zip(
            STATES, initial_counts @ np.linalg.matrix_power(transition_matrix, step)
        )
    ]
    schema = "step_no int, state string, expected_users double"
    return transitions.sparkSession.createDataFrame(pa.Table.from_pylist(rows), schema)
