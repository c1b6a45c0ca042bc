"""Named queries over the base tables. Each takes a SparkSession and the folder that contains the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latchwork.operators.numbering import assign_row_numbers
from latchwork.sources.ids import last_id
from latchwork.sources.store import read_table, create_scratch_store
from latchwork.sources.tables import CATALOG, SENDS, PENDING_WRITES


def scan_table(
    spark: SparkSession, folder: str, table_name: str = SENDS.name
) -> DataFrame:
    """Read a table with its declared schema. Defaults to the send log."""
    return read_table(spark, folder, CATALOG[table_name])


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id that each pending send-log insert would get if all were appended in queue order."""
    writes_df = read_table(spark, folder, PENDING_WRITES)
    inserts_df = writes_df.where(
        (col("target_table") == SENDS.name) & (col("operation") == "insert")
    )
    max_id = create_scratch_store(spark, folder, SENDS).apply(last_id, SENDS)
    numbered_df, _ = assign_row_numbers(
        inserts_df.select("write_id").distinct(), ["write_id"], "id", after=max_id
    )
    return numbered_df
