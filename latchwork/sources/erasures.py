"""Drop or anonymise the rows of erased users. The store applies this to every write."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, when

from latchwork.functions.json_fields import JsonField, with_json_fields
from latchwork.operators.joins import flag_unique_key_matches, lookup_join
from latchwork.sources import tables
from latchwork.sources.tables import Table
from latchwork.targeting.messages import CLICK_ROUTE

# Tables whose rows are retained after erasure, and the columns to set to null. A click still counts towards its
# campaign, and a sign-up must stay marked as processed, or reloading the queue would reinsert the user.
_PERSONAL_CLICK_COLUMNS = ("user_id", "ip_address", "user_agent")
ANONYMISED_COLUMNS = {
    tables.CLICKS: _PERSONAL_CLICK_COLUMNS,
    tables.ARCHIVES[tables.CLICKS]: _PERSONAL_CLICK_COLUMNS,
    tables.IMPORTED_SIGNUPS: ("user_id",),
    tables.REJECTED_SIGNUPS: ("user_id", "payload"),
}

# Raw requests embed the user id in their path or body, even when they are otherwise invalid.
_RAW_CLICK_TABLES = (tables.CLICK_REQUESTS, tables.REJECTED_CLICKS)
_RAW_CHECK_TABLES = (tables.CHECK_REQUESTS, tables.REJECTED_CHECKS)
_USER_ID_PATH_PATTERN = rf"(?i)\A{CLICK_ROUTE}/[^/]++/([+-]?[0-9]+)"
_USER_ID_BODY_FIELD = JsonField("userId")


def is_subject_to_erasure(table: Table) -> bool:
    """Return whether user erasure applies to `table`. The write queue is exempt, as it holds the erasure requests."""
    return table != tables.PENDING_WRITES and (
        "user_id" in table.columns or table in (*_RAW_CLICK_TABLES, *_RAW_CHECK_TABLES)
    )


def with_referenced_user(table: Table, rows: DataFrame) -> DataFrame:
    """Add a `named_user` column with the user id that each row references, or null if there is none."""
    if table in _RAW_CHECK_TABLES:
        parsed_df = with_json_fields(rows, "body", _USER_ID_BODY_FIELD)
        return parsed_df.select(
            *rows.columns, _USER_ID_BODY_FIELD.integer.alias("named_user")
        )
    user_id = (
        regexp_extract("path", _USER_ID_PATH_PATTERN, 1).try_cast("bigint")
        if table in _RAW_CLICK_TABLES
        else col("user_id")
    )
    return rows.withColumn("named_user", user_id)


def without_users(table: Table, rows: DataFrame, erased_ids_df: DataFrame) -> DataFrame:
    """Drop the rows of erased users, or anonymise them if `table` is in `ANONYMISED_COLUMNS`.

    `erased_ids_df` must have a single column of distinct user ids.
    """
    keyed_df = with_referenced_user(table, rows)
    erased_ids_df = erased_ids_df.toDF("named_user")
    if table not in ANONYMISED_COLUMNS:
        return lookup_join(keyed_df, erased_ids_df, ["named_user"], "left_anti").select(
            *rows.columns
        )
    masked_columns = {
        column: when(~col("is_erased"), col(column))
        for column in ANONYMISED_COLUMNS[table]
    }
    return (
        flag_unique_key_matches(keyed_df, erased_ids_df, ["named_user"], "is_erased")
        .withColumns(masked_columns)
        .select(*rows.columns)
    )
