"""Skew-tolerant window functions over ordered groups.

A standard window sorts each group in a single task. This module samples the data to find hot groups and the points at
which to split them into consecutive chunks. Windows then run per chunk, and one summary row per chunk passes state to
the other chunks. Results never depend on the split points, and without hot groups the plan is a standard window.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from latchwork.operators.joins import order_keys_for_sort

# Session setting: the approximate row count at which a group is split into chunks.
CHUNK_ROWS_SETTING = "spark.latchwork.pieceRows"
DEFAULT_CHUNK_ROWS = 300_000

# If the hot groups alone would need more split points, the chunk size grows instead to bound the broadcast summaries.
MAX_SPLIT_POINTS = 131_072
SAMPLES_PER_CHUNK = 16

_POSITION_COLUMN = "_place"
_IS_HOT_COLUMN = "_is_hot"
_CHUNK_COLUMN = "_piece"


@dataclass(frozen=True)
class WindowScan:
    """A window function over `value`, decomposed so that it can be evaluated per chunk.

    Attributes:
        value: The input column.
        inside: Evaluates the window function over the ordered rows of one chunk.
        summary: Aggregates a chunk's values, given their sort key, into a single summary value.
        across: Computes the cross-chunk result over the group's ordered chunk summaries.
        combine: Merges the results of `inside` and `across`.
        sort: The sort direction for rows and chunks.
    """

    value: Column
    inside: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    sort: Callable[[str], Column] = asc


def _aggregate_up_to(
    aggregate: Callable[[Column], Column], frame_end: int
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _build_running_scan(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> WindowScan:
    return WindowScan(
        value,
        _aggregate_up_to(aggregate, 0),
        lambda values, _: aggregate(values),
        _aggregate_up_to(aggregate, -1),
        combine,
    )


def _build_offset_scan(
    columns: Sequence[str],
    offset_fn: Callable[[Column], Column],
    boundary_fn: Callable[..., Column],
) -> WindowScan:
    def apply_offset(value: Column, window: WindowSpec) -> Column:
        return offset_fn(value).over(window)

    return WindowScan(
        struct(*columns), apply_offset, boundary_fn, apply_offset, coalesce
    )


def running_sum(value: Column) -> WindowScan:
    """Compute the cumulative sum of `value`, including the current row. `value` must not be null."""
    return _build_running_scan(
        value,
        F.sum,
        lambda chunk_sum, preceding_sum: chunk_sum + coalesce(preceding_sum, lit(0)),
    )


def position() -> WindowScan:
    """Compute the 1-based row number within each group."""
    return running_sum(lit(1))


def running_max(value: Column) -> WindowScan:
    """Compute the maximum non-null `value` up to and including the current row."""
    return _build_running_scan(value, F.max, greatest)


def preceding_max(value: Column) -> WindowScan:
    """Compute the maximum non-null `value` before the current row."""
    return replace(running_max(value), inside=_aggregate_up_to(F.max, -1))


def running_min(value: Column) -> WindowScan:
    """Compute the minimum non-null `value` up to and including the current row."""
    return _build_running_scan(value, F.min, least)


def remaining_min(value: Column) -> WindowScan:
    """Compute the minimum non-null `value` from the current row to the end of the group."""
    return replace(running_min(value), sort=desc)


def lag_row(*columns: str) -> WindowScan:
    """Get `columns` from the previous row as a struct, or null for a group's first row."""
    return _build_offset_scan(columns, lag, max_by)


def lead_row(*columns: str) -> WindowScan:
    """Get `columns` from the next row as a struct, or null for a group's last row."""
    return _build_offset_scan(columns, lead, min_by)


def group_total(value: Column) -> WindowScan:
    """Compute the sum of `value` over the entire group."""
    unbounded_sum = _aggregate_up_to(F.sum, Window.unboundedFollowing)
    return WindowScan(
        value,
        unbounded_sum,
        lambda values, _: F.sum(values),
        unbounded_sum,
        lambda chunk_sum, group_sum: coalesce(group_sum, chunk_sum),
    )


def group_size() -> WindowScan:
    """Count the rows in each group."""
    return group_total(lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first. Created by `build_ordered_groups`."""

    pieces: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @property
    def rows(self) -> DataFrame:
        return self.pieces.drop(_IS_HOT_COLUMN, _CHUNK_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by `condition`, preserving the grouping so that later scans need no extra shuffle."""
        return replace(self, pieces=self.pieces.where(condition))

    def apart(self, num_partitions: int) -> list["OrderedGroups"]:
        """Separate the unsplit groups from any chunked groups and repartition each set into `num_partitions`.

        No task then gets a chunk on top of its normal load, and unsplit groups can be aggregated without reshuffling.
        """
        unsplit_df = self.where(~col(_IS_HOT_COLUMN)).rows if self.is_cut else self.rows
        subsets = [
            replace(
                self,
                pieces=unsplit_df.repartition(num_partitions, *self.keys),
                is_cut=False,
            )
        ]
        if self.is_cut:
            subsets.append(
                replace(
                    self,
                    pieces=self.pieces.where(_IS_HOT_COLUMN).repartition(
                        num_partitions, *self.keys, _CHUNK_COLUMN
                    ),
                )
            )
        return subsets

    def scan(self, **scans: WindowScan) -> "OrderedGroups":
        """Evaluate each window function in `scans` and add its result as a column."""
        # Partitioning the window by the hot flag lets a later scan's summaries recompute only the hot groups.
        chunk_keys = [_IS_HOT_COLUMN, _CHUNK_COLUMN] if self.is_cut else []
        window = Window.partitionBy(*order_keys_for_sort(self.keys), *chunk_keys)
        result_df = self.pieces.withColumns(
            {
                name: scan.inside(
                    scan.value, window.orderBy(*map(scan.sort, self.order))
                )
                for name, scan in scans.items()
            }
        )
        if self.is_cut:
            combined_columns = {
                name: scan.combine(col(name), col("_across")[name])
                for name, scan in scans.items()
            }
            join_condition = struct(*self.keys, _CHUNK_COLUMN) == col("_summarised")
            result_df = result_df.join(
                broadcast(self._across_pieces(scans)), join_condition, "left"
            )
            result_df = result_df.withColumns(combined_columns).drop(
                "_summarised", "_across"
            )
        return replace(self, pieces=result_df)

    def _across_pieces(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Compute cross-chunk results, with one row per chunk of a hot group (at most two per split point)."""
        sort_key = struct(*self.order)
        summaries_df = (
            self.pieces.where(_IS_HOT_COLUMN)
            .groupBy(_CHUNK_COLUMN, *self.keys)
            .agg(
                *(
                    scan.summary(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys)
        cross_chunk_columns = [
            scan.across(col(name), window.orderBy(scan.sort(_CHUNK_COLUMN))).alias(name)
            for name, scan in scans.items()
        ]
        return summaries_df.select(
            struct(*self.keys, _CHUNK_COLUMN).alias("_summarised"),
            struct(*cross_chunk_columns).alias("_across"),
        )


def build_ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Prepare `df` for window functions partitioned by `keys` and sorted by `order_by`.

    `order_by` must name timestamp, integer or boolean columns. The last should be unique, since tied rows stay in the
    same chunk. `df` is read more than once, so it should be a table scan or a materialized DataFrame.
    """
    dtypes = dict(df.dtypes)
    numeric_sort_keys = [
        unix_micros(name) if dtypes[name] == "timestamp" else col(name).cast("long")
        for name in order_by
    ]
    # A position is the group hash followed by the sort key. Colliding groups share split points, which is harmless.
    positioned_df = df.withColumn(
        _POSITION_COLUMN, array(xxhash64(*keys), *numeric_sort_keys)
    )
    split_points = _find_split_points(positioned_df.select(_POSITION_COLUMN))
    if not split_points:
        return OrderedGroups(df, keys, order_by, is_cut=False)

    is_hot = expr(
        f"{_POSITION_COLUMN}[0] IN ({', '.join({f'{group_hash}L' for group_hash, *_ in split_points})})"
    )
    chunk_id = _bisect_right(
        from_json(lit(json.dumps(split_points)), "array<array<bigint>>"),
        len(split_points),
        col(_POSITION_COLUMN),
    )
    chunked_df = positioned_df.withColumns(
        {_IS_HOT_COLUMN: is_hot, _CHUNK_COLUMN: when(is_hot, chunk_id)}
    ).drop(_POSITION_COLUMN)
    return OrderedGroups(chunked_df, keys, order_by, is_cut=True)


@contextmanager
def finer_pieces(spark: SparkSession, times: int) -> Iterator[None]:
    """Temporarily divide the `build_ordered_groups` chunk size by `times`, for jobs that use more memory per row."""
    previous_setting = spark.conf.get(CHUNK_ROWS_SETTING, None)
    spark.conf.set(
        CHUNK_ROWS_SETTING,
        str(math.ceil(int(previous_setting or DEFAULT_CHUNK_ROWS) / times)),
    )
    try:
        yield
    finally:
        if previous_setting is None:
            spark.conf.unset(CHUNK_ROWS_SETTING)
        else:
            spark.conf.set(CHUNK_ROWS_SETTING, previous_setting)


def _find_split_points(positions_df: DataFrame) -> list[list[int | None]]:
    """Return sorted, evenly spaced split points within the hot groups, capped at roughly `MAX_SPLIT_POINTS`."""
    total_rows = positions_df.count()
    chunk_rows = int(
        positions_df.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS))
    )
    if total_rows <= chunk_rows:
        return []

    step = min(SAMPLES_PER_CHUNK, chunk_rows)
    group_hash = col(_POSITION_COLUMN)[0]
    if total_rows > MAX_SPLIT_POINTS * chunk_rows:
        sample_counts_df = (
            positions_df.sample(step / chunk_rows, seed=1).groupBy(group_hash).count()
        )
        (required_splits,) = sample_counts_df.agg(
            F.sum(floor(col("count") / step))
        ).first()
        chunk_rows = max(
            chunk_rows,
            math.ceil(chunk_rows * (required_splits or 0) / MAX_SPLIT_POINTS),
        )
    rank = row_number().over(Window.partitionBy(group_hash).orderBy(_POSITION_COLUMN))
    ranked_df = positions_df.sample(step / chunk_rows, seed=1).select(
        group_hash, rank.alias("rank"), _POSITION_COLUMN
    )
    return [
        split_point
        for _, _, split_point in sorted(
            ranked_df.where(col("rank") % step == 0).collect()
        )
    ]


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of `sorted_array` that are less than or equal to `value`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(
        lit([1 << bit for bit in reversed(range(length.bit_length()))]), lit(0), advance
    )
