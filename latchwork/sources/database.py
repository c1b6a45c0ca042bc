"""Parallel JDBC reads of the service's relational tables. The JDBC driver jar must be on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latchwork.sources.tables import USERS, Table

# Tables that have a different name in the source database.
DATABASE_TABLE_NAMES = {USERS: "users"}


def read_database_table(
    spark: SparkSession,
    table: Table,
    url: str,
    options: Mapping[str, str] | None = None,
    connections: int = 16,
) -> DataFrame:
    """Read a table with its declared schema, split by id range into at most `connections` partitions.

    `options`, such as `user` and `password`, are passed to Spark's JDBC source. Filters are pushed down to the database.
    """
    table_name = DATABASE_TABLE_NAMES.get(table, table.name)
    jdbc_options = {"url": url, "fetchsize": "10000", **(options or {})}
    if table.id_column:
        bounds_query = f"SELECT MIN({table.id_column}) AS low, MAX({table.id_column}) AS high FROM {table_name}"
        min_id, max_id = spark.read.load(
            format="jdbc", query=bounds_query, **jdbc_options
        ).first()
        if min_id is not None:
            jdbc_options.update(
                partitionColumn=table.id_column,
                lowerBound=min_id,
                upperBound=max_id,
                numPartitions=connections,
            )
    df = spark.read.load(format="jdbc", dbtable=table_name, **jdbc_options)
    return df.select(
        *(
            col(column).cast(dtype).alias(column)
            for column, dtype in table.types.items()
        )
    )
