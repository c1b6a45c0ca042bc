"""Parquet storage layout: one folder per load, partitioned by campaign for event tables.

A table with an upsert key is stored as a change log: each load holds only the changed rows, and reads return the latest
row for each key.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, when

from latchwork.sources.files import Location
from latchwork.sources.tables import Table

# To delete a key from a table with an upsert key, append a row with this column set to true.
TOMBSTONE_COLUMN = "_removed"
_CHANGE_NO_COLUMN = "_change_no"

# Some strings, such as the empty string, cannot be partition values. Only lower-case UUIDs therefore get their own
# partition, and the campaign id is also stored in the data files.
_CAMPAIGN_PARTITION_COLUMN = "campaign"
_PARTITION_VALUE_PATTERN = "[0-9a-f-]{36}"
_DEFAULT_PARTITION = "other"

EMPTY_LOAD = "load=empty"


def empty(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema. The optimizer eliminates joins and unions with it."""
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) {name}" for name, dtype in table.types.items())
        )
        .limit(0)
    )


def filter_by_campaigns(df: DataFrame, campaigns: Sequence[str] | None) -> DataFrame:
    """Filter `df` to the given campaigns, or return it unchanged if `campaigns` is None."""
    return (
        df if campaigns is None else df.where(col("campaign_id").isin(list(campaigns)))
    )


def to_storage_schema(table: Table, df: DataFrame, change_no: int) -> DataFrame:
    """Select and cast `df` to the table's storage schema. In a change log, the highest `change_no` takes precedence."""
    select_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.types.items()
    ]
    if table.upsert_key:
        tombstone_expr = (
            f"COALESCE({TOMBSTONE_COLUMN}, false)"
            if TOMBSTONE_COLUMN in df.columns
            else "false"
        )
        select_exprs += [
            f"{change_no}L AS {_CHANGE_NO_COLUMN}",
            f"{tombstone_expr} AS {TOMBSTONE_COLUMN}",
        ]
    return df.selectExpr(*select_exprs)


def write_load(table: Table, df: DataFrame, folder: str) -> None:
    """Write `df`, which must already have the storage schema, to the new `folder`."""
    partition_columns = [_CAMPAIGN_PARTITION_COLUMN] if table.by_campaign else []
    if partition_columns:
        df = df.withColumn(_CAMPAIGN_PARTITION_COLUMN, _get_partition_value())
    if sort_columns := [*partition_columns, *table.sort_by]:
        if not table.presorted:
            # Rebalance so that a small campaign is written to one file and a large one is split across tasks.
            df = (
                df.hint("rebalance", *partition_columns)
                if partition_columns
                else df.repartitionByRange(*sort_columns)
            )
        df = df.sortWithinPartitions(*sort_columns)
    df.write.partitionBy(*partition_columns).parquet(folder)


def read_matching_partitions(
    table: Table, folder: str, loads: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Read the campaign partitions of `loads` that match the `campaign_id` values in `keys_df`.

    Only existing partition values are collected to the driver, however many distinct campaigns `keys_df` contains.
    """
    spark = keys_df.sparkSession
    prefix = f"{_CAMPAIGN_PARTITION_COLUMN}="
    entries = {
        entry for load in loads for entry in Location(spark, f"{folder}/{load}").names()
    }
    existing_partitions = sorted(
        entry.removeprefix(prefix) for entry in entries if entry.startswith(prefix)
    )
    matched_partitions = (
        keys_df.select(_get_partition_value().alias("name"))
        .where(col("name").isin(existing_partitions))
        .distinct()
        .collect()
    )
    df = _scan_loads(spark, table, folder, loads).where(
        col(_CAMPAIGN_PARTITION_COLUMN).isin([row.name for row in matched_partitions])
    )
    return df.select(*table.columns)


def read_loads(
    spark: SparkSession,
    table: Table,
    folder: str,
    loads: Sequence[str],
    campaigns: Sequence[str] | None,
) -> DataFrame:
    """Read the current rows from `loads` under the table's `folder`, pruning partitions to `campaigns` if given."""
    df = _scan_loads(spark, table, folder, loads)
    if campaigns is not None and table.by_campaign:
        partition_values = {
            (
                campaign
                if re.fullmatch(_PARTITION_VALUE_PATTERN, campaign)
                else _DEFAULT_PARTITION
            )
            for campaign in campaigns
        }
        df = df.where(col(_CAMPAIGN_PARTITION_COLUMN).isin(sorted(partition_values)))
    if table.upsert_key:
        df = (_get_latest_rows(table, df) if len(loads) > 1 else df).where(
            ~col(TOMBSTONE_COLUMN)
        )
    return filter_by_campaigns(df.select(*table.columns), campaigns)


def merge_loads(
    spark: SparkSession, table: Table, folder: str, loads: Sequence[str]
) -> DataFrame:
    """Compact `loads` into a single DataFrame in the storage schema that can replace them."""
    df = _scan_loads(spark, table, folder, loads)
    if table.upsert_key:
        return _get_latest_rows(table, df)
    return df if table.by_campaign else df.hint("rebalance")


def ensure_readable(spark: SparkSession, table: Table, folder: str) -> None:
    """Write an empty Parquet file if the table's `folder` has no data files, so that SQL can infer the schema."""
    if not (Location(spark, folder).exists() and Location(spark, folder).size()):
        partition_suffix = (
            f"/{_CAMPAIGN_PARTITION_COLUMN}={_DEFAULT_PARTITION}"
            if table.by_campaign
            else ""
        )
        empty(spark, table).write.mode("ignore").parquet(
            f"{folder}/{EMPTY_LOAD}{partition_suffix}"
        )


def _get_partition_value() -> Column:
    campaign_id = col("campaign_id")
    return when(
        campaign_id.rlike(rf"\A{_PARTITION_VALUE_PATTERN}\z"), campaign_id
    ).otherwise(_DEFAULT_PARTITION)


def _scan_loads(
    spark: SparkSession, table: Table, folder: str, loads: Sequence[str]
) -> DataFrame:
    schema = table.schema
    if table.upsert_key:
        schema += f", {_CHANGE_NO_COLUMN} bigint, {TOMBSTONE_COLUMN} boolean"
    if table.by_campaign:
        schema += f", {_CAMPAIGN_PARTITION_COLUMN} string"
    reader = spark.read.schema(f"{schema}, load string").option("basePath", folder)
    return reader.parquet(*(f"{folder}/{load}" for load in loads)).drop("load")


def _get_latest_rows(table: Table, df: DataFrame) -> DataFrame:
    value_columns = [name for name in df.columns if name not in table.upsert_key]
    return df.groupBy(*table.upsert_key).agg(
        *(max_by(name, _CHANGE_NO_COLUMN).alias(name) for name in value_columns)
    )
