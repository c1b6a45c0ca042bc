"""Write CSV dumps of the relational tables and load them into a store.

The dialect matches PostgreSQL's `COPY ... CSV HEADER`: an unquoted empty field is null, a quoted one is an empty
string, quotes are escaped by doubling and fields may span lines.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length, when

from latchwork.operators.joins import union_by_name
from latchwork.session import tune_shuffle_partitions, run_concurrently
from latchwork.sources.ids import reset_id_sequence
from latchwork.sources.layout import empty
from latchwork.sources.store import TableSource, Transaction, read_history
from latchwork.sources.tables import ARCHIVES, RELATIONAL_TABLES, Table

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # The default value would drop a NUL character from a string that also contains a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_dump(rows: DataFrame, path: str) -> None:
    """Write `rows` as CSV files to a new folder at `path`."""
    rows.write.options(
        **CSV_OPTIONS, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(path)


def dump_tables(
    source: TableSource, folder: str, tables: Sequence[Table] = RELATIONAL_TABLES
) -> None:
    """Dump each of `tables`, including archived rows, to `<folder>/<name>`."""
    dump_tasks = [
        partial(write_dump, read_history(source, table), f"{folder}/{table.name}")
        for table in tables
    ]
    run_concurrently(source.spark, dump_tasks)


def read_dump(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a CSV dump with the table's declared schema, failing on any header or value that does not match it.

    Multiline CSV files are not splittable, so a large dump should consist of many files.
    """
    tune_shuffle_partitions(spark, path)
    # Spark reads any field equal to `nullValue` as null, quoted or not. A random sentinel never matches real data,
    # so only unquoted empty fields become null.
    strict_options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return (
        spark.read.schema(table.schema)
        .options(**CSV_OPTIONS, **strict_options)
        .csv(path)
    )


def load_tables(change: Transaction, contents: Mapping[Table, DataFrame]) -> None:
    """Overwrite each table in `contents`, clear its archive and reset its id sequence."""
    archives = [
        ARCHIVES[table] for table in contents if ARCHIVES.get(table) in change.tables()
    ]
    change.write(
        replace={
            **contents,
            **{archive: empty(change.spark, archive) for archive in archives},
        }
    )
    for table in contents:
        reset_id_sequence(change, table)


def load_dumps(
    change: Transaction, folder: str, tables: Sequence[Table] = RELATIONAL_TABLES
) -> None:
    """Load the dumps in `<folder>/<name>` atomically. If any dump is invalid, no table changes."""
    load_tables(
        change,
        {
            table: read_dump(change.spark, table, f"{folder}/{table.name}")
            for table in tables
        },
    )


def _unpivot_values(table: Table, rows: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with the column index and the value in either `text` or `number`."""
    stack_args = []
    for index, (name, dtype) in enumerate(table.types.items()):
        text_expr = name if dtype == "string" else "NULL"
        number_expr = {"string": "NULL", "timestamp": f"unix_micros({name})"}.get(
            dtype, name
        )
        stack_args.append(
            f"{index}, CAST({text_expr} AS STRING), CAST({number_expr} AS BIGINT)"
        )
    return rows.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, text, number)"
    )


def profile_tables(
    source: TableSource, tables: Sequence[Table] = RELATIONAL_TABLES
) -> DataFrame:
    """Compute exact row, null, distinct-value and text-byte counts per column, to reconcile a load with its source."""
    unpivoted_df = union_by_name(
        _unpivot_values(table, source.read(table)).withColumn("table_no", lit(index))
        for index, table in enumerate(tables)
    )
    is_null = col("text").isNull() & col("number").isNull()
    stats_df = (
        unpivoted_df.groupBy("table_no", "column_no", "text", "number")
        .count()
        .groupBy("table_no", "column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.sum(octet_length("text") * col("count")).alias("text_bytes"),
        )
    )
    values_sql = ", ".join(
        f"({table_no}, {column_no}, '{table.name}', '{name}', {dtype == 'string'})"
        for table_no, table in enumerate(tables)
        for column_no, (name, dtype) in enumerate(table.types.items())
    )
    columns_df = source.spark.sql(
        f"VALUES {values_sql} AS columns(table_no, column_no, table_name, column_name, is_text)"
    )
    return (
        columns_df.join(stats_df, ["table_no", "column_no"], "left")
        .fillna(0)
        .withColumn("text_bytes", when(col("is_text"), col("text_bytes")))
        .drop("table_no", "column_no", "is_text")
    )
