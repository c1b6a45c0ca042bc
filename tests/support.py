"""Helpers for building small test tables and collecting results as plain Python values."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from latchwork.sources import tables
from latchwork.sources.store import Transaction
from latchwork.sources.tables import Table

INPUT_TABLES = (
    *tables.RELATIONAL_TABLES,
    tables.LOCKS,
    tables.RECEIPTS,
    tables.LOCK_EXPORT,
    tables.CLICK_REQUESTS,
    tables.CHECK_REQUESTS,
    tables.PENDING_WRITES,
    tables.TRIAL_CASES,
    tables.TRIAL_CHECKS,
    tables.CLICK_REVIEWS,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us"),
}

A, B, C, D = (f"{letter * 8}-0000-4000-8000-000000000000" for letter in "abcd")


def at(text: str) -> datetime:
    """Parse a string such as "02-25 09:00" as a naive UTC datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_arrow_table(table: Table, rows) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order. Missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}),
    )


def make_df(spark, table: Table | str, rows) -> DataFrame:
    """Create a DataFrame with the schema of a `Table` or a DDL string."""
    table = Table("rows", table) if isinstance(table, str) else table
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def populate_store(store, rows_by_table) -> None:
    dfs = {
        table: make_df(store.spark, table, rows).coalesce(1)
        for table, rows in rows_by_table.items()
    }
    store.apply(Transaction.write, append=dfs)


def write_tables(folder: Path, rows_by_table) -> str:
    """Write all input tables to `folder` as Parquet. Tables missing from `rows_by_table` are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return float(f"{value:.11g}") if isinstance(value, float) else value


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows in order as dicts, with naive UTC timestamps and floats rounded to 11 significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_dicts(result.select(list(columns)) if columns else result)
    ]


def collect_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows as a multiset, ignoring order but counting duplicates."""
    return Counter(collect_tuples(result, *columns))


def read_json_export(path: Path, section: str = "") -> list[dict]:
    """Read the records of the latest JSON export at `path` in order, as a non-Spark consumer would."""
    files = sorted((max(path.glob("[0-9]*")) / section).glob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def run_duckdb_sql(folder, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def executed_plans(spark):
    """Yield a list that captures the physical plan of every Parquet write and `toArrow` call in the block."""
    plans, df_class = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_to_arrow = df_class.toArrow

    def recording_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    def recording_to_arrow(df):
        plans.append(get_physical_plan(df))
        return original_to_arrow(df)

    with (
        patch.object(DataFrameWriter, "parquet", recording_write),
        patch.object(df_class, "toArrow", recording_to_arrow),
    ):
        yield plans
