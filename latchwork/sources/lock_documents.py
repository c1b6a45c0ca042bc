"""Parse and load the schemaless lock documents exported from the document store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, trim, when

from latchwork.functions.json_fields import IS_OBJECT, JsonField, with_json_fields
from latchwork.sources.scratch import materialize
from latchwork.sources.store import Transaction
from latchwork.sources.tables import LOCKS, REJECTED_LINES

# JSON paths of the lock id and check time in each export format. DynamoDB nests every value under a type descriptor.
DIALECTS = {
    "plain": (JsonField("lock_id"), JsonField("battery_check_timestamp")),
    "dynamodb": (
        JsonField("Item.lock_id.N"),
        JsonField("Item.battery_check_timestamp.S"),
    ),
}


def parse_lock_documents(documents_df: DataFrame, dialect: str = "plain") -> DataFrame:
    """Parse the `item_json` column into `lock_id`, `battery_check_timestamp` and `reject_reason`.

    A document is valid if it is a single JSON object with an integer `lock_id`. Its check time is kept only if it is a
    string, because a number cast to a string would compare as stale. Only invalid documents retain their `item_json`.
    """
    lock_id, check_time = DIALECTS[dialect]
    reject_reason = when(~col(IS_OBJECT), "not_an_object").when(
        lock_id.integer.isNull(), "invalid_lock_id"
    )
    return with_json_fields(documents_df, "item_json", lock_id, check_time).select(
        *(column for column in documents_df.columns if column != "item_json"),
        lock_id.integer.alias("lock_id"),
        check_time.string.alias("battery_check_timestamp"),
        reject_reason.alias("reject_reason"),
        when(reject_reason.isNotNull(), col("item_json")).alias("item_json"),
    )


def load_lock_scan(change: Transaction, folder: str, dialect: str = "plain") -> None:
    """Overwrite the lock table with a full JSON Lines export. Blank lines are skipped and invalid ones quarantined."""
    lines_df = (
        change.spark.read.schema("item_json string")
        .text(folder)
        .where(trim("item_json") != "")
    )
    parsed_df = materialize(parse_lock_documents(lines_df, dialect))
    is_valid = col("reject_reason").isNull()
    locks_df = parsed_df.where(is_valid).withColumns(
        {"exported_at": lit(None), "line_id": lit(None)}
    )
    change.write(replace={LOCKS: locks_df, REJECTED_LINES: parsed_df.where(~is_valid)})


def count_lock_lines(locks_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Count the lines of a scan by lock id and check time. Invalid lines are counted under null keys."""
    lines_df = locks_df.unionByName(rejected_df, allowMissingColumns=True)
    return lines_df.groupBy("lock_id", "battery_check_timestamp").agg(
        count("*").alias("line_count")
    )
