"""Load the six relational tables while enforcing their database constraints."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from latchwork.functions.evaluation import all_not_null
from latchwork.functions.identifiers import parse_uuid
from latchwork.maintenance import conform
from latchwork.maintenance.retention import VerificationError
from latchwork.operators.joins import (
    flag_unique_key_matches,
    lookup_join,
    union_by_name,
)
from latchwork.session import run_concurrently
from latchwork.sources.dumps import load_tables
from latchwork.sources.scratch import materialize
from latchwork.sources.store import Transaction
from latchwork.sources.tables import (
    USER_LOCK_KEY,
    CAMPAIGNS,
    CHECKS,
    CLICKS,
    ERASED_USERS,
    MAPPINGS,
    QUARANTINE_TABLES,
    SENDS,
    USERS,
    Table,
)
from latchwork.tracking.requests import UNKNOWN_REFERENCE, reject_unknown_references

DUPLICATE = "duplicate"

COLUMN_RULES = {
    USERS: [rule for rule in conform.USER_RULES if USERS.types[rule.name] == "string"],
    MAPPINGS: conform.MAPPING_RULES,
    CAMPAIGNS: conform.CAMPAIGN_RULES,
    SENDS: [rule for rule in conform.SEND_RULES if SENDS.types[rule.name] == "string"],
    CLICKS: conform.CLICK_RULES,
    CHECKS: conform.CHECK_RULES,
}
UNIQUE_KEYS = {USERS: ["email"], CAMPAIGNS: ["campaign_id"], MAPPINGS: USER_LOCK_KEY}

_ACCEPTED_FILTER = "reject_reason IS NULL"


def validate_tables(contents: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
    """Return the original rows of all six tables, each with the first `reject_reason` that applies.

    Column rules are checked first. Foreign keys must then reference accepted users and campaigns, so rejections
    cascade. The remaining rows are deduplicated by unique key, accepting the one with the smallest first column.
    """
    spark = contents[USERS].sparkSession

    def validate(tables: list[Table], *parents: DataFrame) -> dict[Table, DataFrame]:
        return dict(
            zip(
                tables,
                run_concurrently(
                    spark,
                    [
                        partial(_validate_table, table, contents[table], *parents)
                        for table in tables
                    ],
                ),
            )
        )

    validated = validate([CAMPAIGNS, USERS])
    parents = [
        _normalise_campaign_id(df.where(_ACCEPTED_FILTER)) for df in validated.values()
    ]
    return validated | validate([MAPPINGS, SENDS, CLICKS, CHECKS], *parents)


def load_judged(
    change: Transaction,
    contents: Mapping[Table, DataFrame],
    judged: Mapping[Table, DataFrame],
) -> None:
    """Overwrite each table with its accepted rows from `judged`, and its quarantine table with the rejected rows.

    Raise `VerificationError` unless the two row counts add up to that of `contents`, excluding rows of erased users.
    """
    accepted = {
        table: _normalise_campaign_id(df.where(_ACCEPTED_FILTER))
        for table, df in judged.items()
    }
    rejected = {
        QUARANTINE_TABLES[table]: df.where(all_not_null("reject_reason"))
        for table, df in judged.items()
    }
    load_tables(change, written := accepted | rejected)

    def count_erased_rows(table: Table) -> int:
        df = written[table]
        return (
            df.count() - change.without_erased(table, df).count()
            if ERASED_USERS in change.tables()
            else 0
        )

    def verify_row_count(table: Table) -> None:
        input_count = contents[table].count()
        stored_count = union_by_name(
            [change.read(table), change.read(QUARANTINE_TABLES[table])]
        ).count()
        if (
            stored_count
            + count_erased_rows(table)
            + count_erased_rows(QUARANTINE_TABLES[table])
            != input_count
        ):
            raise VerificationError(
                f"{table.name} was given {input_count} rows, but {stored_count} are loaded or refused"
            )

    run_concurrently(
        change.spark, [partial(verify_row_count, table) for table in judged]
    )


def load_checked(change: Transaction, contents: Mapping[Table, DataFrame]) -> None:
    """Validate and load the six tables from any source, such as dumps or a database."""
    load_judged(change, contents, validate_tables(contents))


def outcomes(judged: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each validated row's `table_name`, `row_key` (first column) and `outcome` ('loaded' or reject reason)."""
    outcome = coalesce("reject_reason", lit("loaded"))
    return union_by_name(
        df.select(lit(table.name), df[0].cast("string"), outcome).toDF(
            "table_name", "row_key", "outcome"
        )
        for table, df in judged.items()
    )


def _normalise_campaign_id(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("campaign_id", parse_uuid(col("campaign_id")))
        if "campaign_id" in df.columns
        else df
    )


def _find_unknown_or_duplicate_users(
    df: DataFrame, campaigns: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the user IDs in `df` that do not appear exactly once in `users`. Unknown users have a `user_reason`.

    A duplicated user is listed once per occurrence. This fans out their rows in the join, so the load fails verification.
    """
    referenced_users = (
        df.select("user_id")
        .distinct()
        .withColumn("reject_reason", lit(None).cast("string"))
    )
    occurrence_count = count("*").over(Window.partitionBy("user_id"))
    validated = reject_unknown_references(
        referenced_users, campaigns, users
    ).withColumn("copies", occurrence_count)
    return validated.where("reject_reason IS NOT NULL OR copies > 1").selectExpr(
        "user_id", "reject_reason AS user_reason"
    )


def _reject_orphans(df: DataFrame, campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Apply `reject_unknown_references` to a full table without sorting it by user, which would overload the tasks.

    Unknown and duplicate users are materialized first, so Spark knows their size and broadcasts them if they are few.
    """
    flagged = lookup_join(
        df,
        materialize(_find_unknown_or_duplicate_users(df, campaigns, users)),
        ["user_id"],
    )
    reasons = ["reject_reason", "user_reason"]
    if "campaign_id" in df.columns:
        flagged = flag_unique_key_matches(
            flagged, campaigns, ["campaign_id"], "has_campaign"
        )
        reasons.append(
            when(all_not_null("campaign_id") & ~col("has_campaign"), UNKNOWN_REFERENCE)
        )
    return flagged.withColumn("reject_reason", coalesce(*reasons)).select(*df.columns)


def _validate_table(table: Table, given: DataFrame, *parents: DataFrame) -> DataFrame:
    id_columns = [
        table.columns[0],
        *(name for name in USER_LOCK_KEY if name in table.columns),
    ]
    reason = conform.get_reject_reason(COLUMN_RULES[table], id_columns)
    df = _normalise_campaign_id(
        given.withColumns({"given": struct(*table.columns), "reject_reason": reason})
    )
    if parents:
        df = _reject_orphans(df, *parents)
    if unique_key := UNIQUE_KEYS.get(table):
        row_key = col("given")[table.columns[0]]
        key_stats = (
            df.where(_ACCEPTED_FILTER)
            .where(all_not_null(*unique_key))
            .groupBy(*unique_key)
            .agg(F.min(row_key), count("*"))
        )
        df = lookup_join(
            df,
            key_stats.toDF(*unique_key, "first", "copies").where("copies > 1"),
            unique_key,
        )
        df = df.withColumn(
            "reject_reason",
            coalesce("reject_reason", when(row_key > col("first"), DUPLICATE)),
        )
    return materialize(df.select("given.*", "reject_reason"))
