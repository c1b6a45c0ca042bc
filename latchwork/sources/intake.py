"""Exactly-once ingestion of raw rows, regardless of redelivery or batch boundaries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from latchwork.functions.evaluation import all_not_null
from latchwork.operators.joins import semi_join, union_by_name
from latchwork.sources.ids import assign_ids
from latchwork.sources.store import Snapshot, Transaction, read_history
from latchwork.sources.tables import Table


def unseen(
    snapshot: Snapshot, raw_df: DataFrame, key: str, *processed_tables: Table
) -> DataFrame:
    """Deduplicate `raw_df` by `key` and drop the rows whose key is already in any of `processed_tables`."""
    deduped_df = raw_df.dropDuplicates([key])
    processed_key_dfs = [
        snapshot.read(table).select(key)
        for table in processed_tables
        if table in snapshot.tables()
    ]
    if not processed_key_dfs:
        return deduped_df
    # A batch usually covers a narrow key range, so a range filter lets the scan skip the rest of the history.
    min_key, max_key = raw_df.agg(F.min(key), F.max(key)).first()
    # A single late-arriving row widens that range, so semi-join on the batch's keys before any shuffle.
    return deduped_df.join(
        semi_join(
            union_by_name(processed_key_dfs).where(col(key).between(min_key, max_key)),
            raw_df,
            [key],
        ),
        key,
        "left_anti",
    )


@dataclass(frozen=True)
class IngestTables:
    """The destination tables for one type of raw row.

    Attributes:
        target: Stores the accepted rows, each with a new id.
        ledger: Maps the key of each accepted raw row to that id.
        quarantine: Stores each rejected raw row in full, with its `reject_reason`.
    """

    target: Table
    ledger: Table
    quarantine: Table

    @property
    def key(self) -> str:
        return self.ledger.columns[0]

    def unseen(self, snapshot: Snapshot, raw_df: DataFrame) -> DataFrame:
        """Deduplicate `raw_df`, drop previously accepted or rejected rows, and apply user erasures."""
        return snapshot.without_erased(
            self.quarantine,
            unseen(snapshot, raw_df, self.key, self.ledger, self.quarantine),
        )

    def settle(self, change: Transaction, validated_df: DataFrame) -> None:
        """Append accepted rows to the target and ledger tables, and rejected rows to the quarantine table.

        `validated_df` holds the raw rows with the target's columns and a `reject_reason`, which is null if accepted.
        """
        is_rejected = col("reject_reason").isNotNull()
        value_columns = [
            column for column in self.target.columns if column != self.target.id_column
        ]
        df = validated_df.select(
            self.key,
            *value_columns,
            when(is_rejected, struct(*self.quarantine.columns)).alias("raw")
        )
        # Sort rejected rows last, so accepted ids have no gaps and one pass over the input serves all three tables.
        numbered_df = assign_ids(
            change, self.target, df, [col("raw").isNotNull(), self.key]
        )
        if numbered_df is not None:
            accepted_df = numbered_df.where(col("raw").isNull())
            rejected_df = numbered_df.where(all_not_null("raw")).select("raw.*")
            change.write(
                append={
                    self.target: accepted_df,
                    self.ledger: accepted_df,
                    self.quarantine: rejected_df,
                }
            )

    def accepted(self, snapshot: Snapshot) -> DataFrame:
        """Return the target rows recorded in the ledger, each with the key of its raw row."""
        ledger_df = snapshot.read(self.ledger)
        id_column = self.target.id_column
        # Ids only increase, so the scan can skip all rows that predate the ledger.
        (min_id,) = ledger_df.agg(F.min(id_column)).first()
        return ledger_df.join(
            read_history(snapshot, self.target).where(col(id_column) >= min_id),
            id_column,
        )

    def outcomes(self, snapshot: Snapshot, accepted_label: str) -> DataFrame:
        """Return each processed key with its `outcome` (`accepted_label` or the reject reason) and target row, if any."""
        rejected_df = snapshot.read(self.quarantine).select(
            self.key, col("reject_reason").alias("outcome")
        )
        return union_by_name(
            [
                rejected_df,
                self.accepted(snapshot).withColumn("outcome", lit(accepted_label)),
            ]
        )
