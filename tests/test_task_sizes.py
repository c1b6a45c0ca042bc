"""Test that task count, rather than task size, scales with table size. Low thresholds simulate large tables."""

import re

import pytest

from latchwork import session
from latchwork.analytics import queries as analytics
from latchwork.analytics.reminders import shared_lock_response
from latchwork.maintenance import queries as maintenance
from latchwork.maintenance.activity import index_activity
from latchwork.sources.dumps import load_dumps, profile_tables, write_dump
from latchwork.sources.files import Location
from latchwork.sources.store import Store, Transaction, read_table
from latchwork.sources.tables import CAMPAIGNS, SENDS
from tests.support import executed_plans, get_physical_plan

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITIONS = 20


@pytest.fixture
def fresh(spark, odd_folder, monkeypatch):
    """Return a new session with auto-broadcast disabled, in which the send log needs `PARTITIONS` partitions."""
    bytes_per_partition = (
        Location(spark, f"{odd_folder}/{SENDS.name}.parquet").size() // PARTITIONS
    )
    monkeypatch.setattr(
        session, "TABLE_BYTES_PER_PARTITION", bytes_per_partition, raising=False
    )
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return new_session


def min_shuffle_partitions(plans: list[str], partitioning: str = "hash") -> int:
    return min(
        int(count)
        for plan in plans
        for count in re.findall(
            rf"Exchange {partitioning}partitioning.*, (\d+)\), ", plan
        )
    )


def test_constraint_check_partitions_scale_with_table_size(fresh, odd_folder):
    with executed_plans(fresh) as plans:
        maintenance.enforce_store_constraints(fresh, odd_folder)
    assert min_shuffle_partitions(plans) >= PARTITIONS


def test_read_table_does_not_lower_partition_count_or_override_explicit_setting(
    fresh, odd_folder
):
    for table in (CAMPAIGNS, SENDS, CAMPAIGNS):
        read_table(fresh, odd_folder, table)
    assert fresh.conf.get(INITIAL_PARTITIONS_SETTING, None) == str(PARTITIONS)

    fresh.conf.set(INITIAL_PARTITIONS_SETTING, "5")
    read_table(fresh, odd_folder, SENDS)
    assert fresh.conf.get(INITIAL_PARTITIONS_SETTING) == "5"


def test_load_and_profile_partitions_scale_with_dump_size(
    spark, fresh, odd_folder, tmp_path
):
    write_dump(
        spark.read.parquet(f"{odd_folder}/{SENDS.name}.parquet"),
        str(tmp_path / SENDS.name),
    )
    store = Store(fresh, str(tmp_path / "store"))
    with executed_plans(fresh) as plans:
        store.apply(load_dumps, str(tmp_path), [SENDS])
    assert (
        min_shuffle_partitions(
            [*plans, get_physical_plan(profile_tables(store.snapshot(), [SENDS]))]
        )
        >= PARTITIONS
    )


def test_large_file_is_read_in_multiple_splits_on_single_core(fresh, tmp_path):
    (tmp_path / "large.txt").write_bytes(b"line\n" * (10 << 20))
    session.configure(fresh).conf.set("spark.sql.files.minPartitionNum", "1")
    assert fresh.read.text(str(tmp_path / "large.txt")).rdd.getNumPartitions() == 4


def test_shared_lock_partitions_scale_with_send_log_size(fresh, odd_folder):
    assert (
        min_shuffle_partitions(
            [get_physical_plan(analytics.shared_lock_response(fresh, odd_folder))]
        )
        >= PARTITIONS
    )


def test_shared_locks_are_aggregated_only_in_partitions_sized_by_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10, raising=False)
    sends_df = spark.range(900).selectExpr(
        "string(id % 2) AS campaign_id", "id AS user_id", "id div 6 AS lock_id"
    )
    response_df = shared_lock_response(sends_df, sends_df.where("user_id < 90"))
    assert [tuple(row) for row in response_df.collect()] == [(3, 300, 30, 30, 10.0)]

    plan = get_physical_plan(shared_lock_response(sends_df, sends_df))
    shuffles = re.findall(
        r"Exchange hashpartitioning\(campaign_id.*, (\d+)\), (\w+)", plan
    )
    assert shuffles and all(
        int(count) >= 180 and origin == "REPARTITION_BY_NUM"
        for count, origin in shuffles
    )
    assert "Aggregate" not in plan.rpartition("Exchange")[2]


def test_activity_range_partitions_scale_with_table_size(fresh, odd_folder):
    with executed_plans(fresh) as plans:
        maintenance.lookup_activity(fresh, odd_folder)
    assert min_shuffle_partitions(plans, "range") >= PARTITIONS


def test_range_partitions_scale_with_tables_written_by_earlier_session(
    spark, fresh, odd_folder, store
):
    sends_df = spark.read.parquet(f"{odd_folder}/{SENDS.name}.parquet")
    for _ in range(2):
        store.apply(Transaction.append, SENDS, sends_df)
    with executed_plans(fresh) as plans:
        Store(fresh, store.root).apply(index_activity)
    assert min_shuffle_partitions(plans, "range") >= PARTITIONS
