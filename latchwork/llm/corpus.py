"""Helpers for reading corpus tables and splitting rows into training and holdout sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from latchwork.session import configure, apply_default_settings
from latchwork.sources.scratch import materialize

TEXT_SPARK_CONF = {
    # Rows are whole documents, so limit Arrow batches by bytes rather than by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Use a shuffled hash join when the build side's partitions are small, to avoid sorting document text.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Every step writes a table, so remove its shuffle files without waiting for the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# About 64 MB as a hash table of ids and labels.
MAX_BROADCAST_LABELS = 1_000_000


def configure_text_session(spark: SparkSession) -> None:
    """Apply the library's settings, plus any `TEXT_SPARK_CONF` defaults not already set on the session."""
    apply_default_settings(configure(spark), TEXT_SPARK_CONF)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session for text processing and read the Parquet table `name` from `folder`."""
    configure_text_session(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(num_folds: int = 4, holdout_fold: int = 2) -> Column:
    """Check whether the row is in the fold excluded from training, based on the CRC-32 of `doc_id` as a string."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(holdout_fold)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping null ids, other values and documents with conflicting labels."""
    label = col(label_col).try_cast("int")
    valid_labels = labels.where(col("doc_id").isNotNull() & label.isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return label_ranges.where("label = highest").drop("highest")


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `label` for labelled `docs`. Broadcast small label tables to avoid shuffling text."""
    labels = materialize(labels)
    if labels.count() <= MAX_BROADCAST_LABELS:
        labels = broadcast(labels)
    return docs.select("doc_id", "text").join(labels, "doc_id")
