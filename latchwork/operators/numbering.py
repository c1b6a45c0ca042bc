"""Distributed assignment of consecutive row numbers."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from latchwork.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number rows consecutively from `after + 1`, sorted by `order_by`. Return the DataFrame and its row count.

    Rows are sorted globally and indexed within each partition, then offset by the sizes of the preceding partitions.
    The sorted rows are materialized first, so losing an executor cannot change the numbering.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )

    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    row_number = partition_offset + col("_place").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return sorted_df.withColumn(output_column, row_number).drop("_place"), sum(
        partition_sizes.values()
    )
