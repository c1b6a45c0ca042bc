"""Monotonically increasing surrogate keys for appended rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from latchwork.operators.numbering import assign_row_numbers
from latchwork.sources.store import Transaction, read_history
from latchwork.sources.tables import ARCHIVES, ERASED_USERS, USERS, Table


def _get_last_id_key(table: Table) -> str:
    return f"last_id:{table.name}"


def last_id(change: Transaction, table: Table) -> int:
    """Return the highest id known to have been used in `table`, or 0 if there is none.

    The result is saved with the transaction as a high-water mark. Later calls only read files with higher ids, and
    calling this before deleting rows prevents their ids from being reused.
    """
    high_water_mark = change.marks.get(_get_last_id_key(table))
    if {table, ARCHIVES.get(table)} & set(change.tables()):
        history_df = read_history(change, table)
        new_df = (
            history_df
            if high_water_mark is None
            else history_df.where(col(table.id_column) > high_water_mark)
        )
        if (max_id := new_df.agg(F.max(table.id_column)).first()[0]) is not None:
            high_water_mark = change.marks[_get_last_id_key(table)] = max_id
    return high_water_mark or 0


def reserve_ids(change: Transaction, table: Table, count: int) -> int:
    """Reserve the next `count` ids of `table` and return the first. Unused ids are not released."""
    first_id = last_id(change, table) + 1
    change.marks[_get_last_id_key(table)] = first_id + count - 1
    return first_id


def skip_erased_ids(change: Transaction, signups_df: DataFrame) -> None:
    """Advance the user id sequence so that no sign-up gets an id whose erasure was requested before it was assigned."""
    if ERASED_USERS in change.tables():
        signup_count = signups_df.count()
        erased_df = change.read(ERASED_USERS)
        high_water_mark = last_id(change, USERS)
        while high_water_mark is not None:
            change.marks[_get_last_id_key(USERS)] = high_water_mark
            (high_water_mark,) = (
                erased_df.where(
                    col("erased_id").between(
                        high_water_mark + 1, high_water_mark + signup_count
                    )
                )
                .groupBy()
                .max()
                .first()
            )


def reset_id_sequence(change: Transaction, table: Table) -> None:
    """Clear the high-water mark after `table` is overwritten, so that ids continue from its current rows."""
    change.marks[_get_last_id_key(table)] = None


def assign_ids(
    change: Transaction, table: Table, df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame | None:
    """Add consecutive new ids for `table` to `df`, ordered by `order_by`. Return None if `df` is empty."""
    numbered_df, row_count = assign_row_numbers(
        df, order_by, table.id_column, after=last_id(change, table)
    )
    return numbered_df if row_count else None
