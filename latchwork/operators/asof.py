"""As-of joins: match each row to the nearest preceding or following event with the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    unix_micros,
    when,
)

from latchwork.operators.joins import semi_join, union_by_name
from latchwork.operators.ordered import (
    group_total,
    build_ordered_groups,
    running_max,
    running_min,
)
from latchwork.sources.scratch import materialize


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_cols: Sequence[str],
    output_col: str,
    forward: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Add a struct column `output_col` to `df` with the latest event matching `keys` at or before `time_col`.

    A range join would pair every row with every earlier event of its key. Instead, both sides are unioned into one
    timeline and the latest event is forward-filled, which needs only one sort. Null keys and timestamps never match.

    Args:
        df: The left side, which is read twice. Each row is returned exactly once.
        events: The right side, containing the candidate events.
        keys: The equi-join keys, present on both sides.
        time_col: The timestamp column of `df`.
        event_cols: The columns of `events` to return, timestamp first. The rest break ties, greatest value first.
        output_col: The name of the new column, which is null where no event matches.
        forward: Match the earliest event at or after the row instead; ties go to the smallest values.
        count_as: If given, an extra column counting all events for the row's key, including those with null timestamps.
    """
    direction = -1 if forward else 1
    candidates = semi_join(events, df, keys).select(
        *keys,
        (unix_micros(event_cols[0]) * direction).alias("_time"),
        lit(False).alias("_is_row"),
        when(isnotnull(event_cols[0]), struct(*event_cols)).alias("_event"),
    )
    left_rows = df.withColumns(
        {"_time": unix_micros(time_col) * direction, "_is_row": lit(True)}
    )
    timeline = materialize(
        union_by_name([left_rows, candidates]).withColumn(
            "_entry", monotonically_increasing_id()
        )
    )

    scans = {output_col: (running_min if forward else running_max)(col("_event"))}
    if count_as:
        scans[count_as] = group_total((~col("_is_row")).cast("int"))
    filled = build_ordered_groups(timeline, keys, ["_time", "_is_row", "_entry"]).scan(
        **scans
    )
    return filled.rows.where("_is_row").select(*df.columns, *scans)
