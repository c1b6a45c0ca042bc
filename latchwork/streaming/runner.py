"""Streaming file sources and exactly-once micro-batch writes to a store."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from latchwork.session import configure, apply_default_settings
from latchwork.sources.files import Location
from latchwork.sources.scratch import materialize, scratch_scope
from latchwork.sources.store import Store, Transaction
from latchwork.sources.tables import Table

# Approximate input size limit per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 32 << 30

# Once a stream's target table has this many load directories, all but the largest few are compacted.
COMPACT_FROM = 24
KEPT_FOLDERS = 8

# Without a watermark, state grows with the number of keys, so it is stored off-heap in RocksDB.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, table: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet directory or single file at `path` as a stream with the schema of `table`."""
    location = Location(configure(spark), path)
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(table.schema).options(**rate_limit)
    # Copied files may keep an old modification time, and Spark would skip them by default.
    reader = reader.option("maxFileAge", "36500d")
    if location.is_file():
        parent_dir, _, file_name = location.uri().rpartition("/")
        return reader.parquet(f"{parent_dir}/{{{file_name}}}")
    return reader.option("recursiveFileLookup", "true").parquet(location.path)


def start_stream(
    store: Store,
    name: str,
    rows: DataFrame,
    job: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Apply `job` to each micro-batch of `rows`, resuming from the store's checkpoint for `name`.

    `every` is the trigger interval, such as "30 seconds". If set, the query runs until stopped. Otherwise it processes
    all available input and terminates.
    """
    batch_id_key = f"stream:{name}"

    def write_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = txn.marks.get(batch_id_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the store has batch {last_committed_id} of stream {name}, but its checkpoint is at {batch_id}"
            )
        if batch_id == last_committed_id:
            return
        previous_loads = {table: txn.loads(table) for table in txn.tables()}
        job(txn, batch_df)
        for table, loads in previous_loads.items():
            if len(loads) >= COMPACT_FROM and txn.loads(table) != loads:
                txn.compact(table, KEPT_FOLDERS)
        txn.marks[batch_id_key] = batch_id

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators must run exactly once per batch, even if it is skipped as already committed.
        with scratch_scope():
            store.apply(write_batch, materialize(batch_df, store.spark), batch_id)

    apply_default_settings(store.spark, STATE_STORE_SETTINGS)
    writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{store.root}/_streams/{name}").start()


def start_upserts(
    store: Store, table: Table, rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the streaming aggregate `rows` into `table`. Each micro-batch writes only the rows that changed."""
    return start_stream(
        store,
        table.name,
        rows,
        lambda txn, batch_df: txn.append(table, batch_df),
        every,
    )


def get_time_range(
    batch_df: DataFrame, time_col: str, margin: timedelta
) -> tuple[Column, Column]:
    """Return the min and max of `time_col`, widened by `margin`, as literals for file skipping on state tables."""
    min_micros, max_micros = batch_df.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    return timestamp_micros(lit(min_micros)) - lit(margin), timestamp_micros(
        lit(max_micros)
    ) + lit(margin)
