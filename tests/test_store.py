from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from latchwork.sources import tables
from latchwork.sources.ids import assign_ids, last_id
from latchwork.sources.layout import TOMBSTONE_COLUMN, empty
from latchwork.sources.scratch import materialize, scratch_scope, get_shared_folder
from latchwork.sources.store import (
    ConcurrentModificationError,
    Store,
    Transaction,
    open_tables,
    create_scratch_store,
)
from latchwork.sources.tables import CLICKS, SENDS, STALE_LOCKS, USERS
from tests.support import (
    A,
    B,
    collect_multiset,
    populate_store,
    make_df,
    collect_tuples,
)


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(SENDS).dtypes == list(SENDS.types.items())
    assert store.read(SENDS).count() == 0


def test_failed_transaction_is_not_committed(spark, store):
    populate_store(store, {USERS: [(1,)]})
    with pytest.raises(KeyError), store.transaction() as txn:
        txn.write(
            append={CLICKS: make_df(spark, CLICKS, [(1, A, 1)])},
            replace={USERS: make_df(spark, USERS, [(2,)])},
        )
        assert collect_tuples(txn.read(USERS), "user_id") == [(2,)]
        raise KeyError
    assert collect_tuples(store.read(USERS), "user_id") == [(1,)]
    assert store.read(CLICKS).count() == 0
    assert len(store.superseded()) == 2


def test_snapshot_is_isolated_from_later_commits(spark, store):
    populate_store(store, {USERS: [(1,)]})
    snapshot = store.snapshot()
    store.apply(Transaction.replace, USERS, make_df(spark, USERS, [(2,)]))
    assert collect_tuples(snapshot.read(USERS), "user_id") == [(1,)]
    assert collect_tuples(open_tables(spark, store.root).read(USERS), "user_id") == [
        (2,)
    ]


def test_concurrent_writes_to_same_table_conflict(spark, store):
    with pytest.raises(ConcurrentModificationError), store.transaction() as txn:
        txn.append(USERS, make_df(spark, USERS, [(1,)]))
        populate_store(Store(spark, store.root), {USERS: [(2,)]})
    assert collect_tuples(store.read(USERS), "user_id") == [(2,)]


def test_apply_retries_after_conflict(spark, store):
    def add_next_user(txn):
        next_id = txn.read(USERS).count() + 1
        if next_id == 1:
            populate_store(Store(spark, store.root), {USERS: [(1,)]})
        txn.append(USERS, make_df(spark, USERS, [(next_id,)]))

    store.apply(add_next_user)
    assert collect_multiset(store.read(USERS), "user_id") == {(1,): 1, (2,): 1}


def test_concurrent_writes_to_different_keys_are_all_committed(spark, store):
    def write_marks(writer_id):
        writer_store = Store(spark, store.root)
        for step in range(8):
            writer_store.apply(
                lambda txn, name: txn.marks.update({name: True}), f"{writer_id}-{step}"
            )

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(write_marks, range(6)))
    snapshot = store.snapshot()
    assert snapshot.version == len(snapshot.marks) == 48


def test_read_by_campaign_prunes_other_partitions(store):
    populate_store(
        store,
        {CLICKS: [(1, A, 1), (2, B, 1), (3, "", 1), (4, None, 1), (5, A.upper(), 1)]},
    )
    assert dict(collect_tuples(store.read(CLICKS), "id", "campaign_id")) == {
        1: A,
        2: B,
        3: "",
        4: None,
        5: A.upper(),
    }
    (other_file,) = Path(store.root).glob(f"{CLICKS.name}/*/campaign={B}/*.parquet")
    other_file.write_text("damaged on purpose for the test")
    assert collect_tuples(store.read(CLICKS, [A]), "id") == [(1,)]
    assert collect_tuples(store.read(CLICKS, [""]), "id") == [(3,)]
    assert store.read(CLICKS, []).count() == 0


def test_compaction_preserves_upserts_and_deletes(spark, store):
    def upsert(rows, deleted=False):
        changes_df = (
            make_df(spark, STALE_LOCKS, rows)
            .coalesce(1)
            .withColumn(TOMBSTONE_COLUMN, lit(deleted))
        )
        store.apply(Transaction.append, STALE_LOCKS, changes_df)

    upsert([(lock_id, "first", lock_id) for lock_id in range(200)])
    upsert([(1, "second", None), (2, "second", None)])
    upsert([(2,), (3,)], deleted=True)
    upsert([(3, "back", 9)])
    expected = {(0, "first", 0): 1, (1, "second", None): 1, (3, "back", 9): 1}
    for loads_to_keep in (4, 1, 0):
        store.apply(Transaction.compact, STALE_LOCKS, loads_to_keep)
        assert len(store.snapshot().loads(STALE_LOCKS)) == min(loads_to_keep + 1, 4)
        assert (
            collect_multiset(store.read(STALE_LOCKS).where("lock_id < 4")) == expected
        )


def test_scratch_store_does_not_modify_source_store(spark, store):
    populate_store(store, {USERS: [(1,)]})
    scratch_store = create_scratch_store(spark, store.root, USERS)
    populate_store(scratch_store, {USERS: [(2,)]})
    assert (scratch_store.read(USERS).count(), store.read(USERS).count()) == (2, 1)


def test_ids_of_deleted_rows_are_not_reused(spark, store):
    populate_store(store, {USERS: [(5,), (9,)]})
    with store.transaction() as txn:
        assert last_id(txn, USERS) == 9
        txn.replace(USERS, empty(spark, USERS))
    with store.transaction() as txn:
        new_users_df = assign_ids(
            txn, USERS, make_df(spark, "name string", [("b",), ("a",)]), ["name"]
        )
        assert sorted(collect_tuples(new_users_df)) == [("a", 10), ("b", 11)]
        assert last_id(txn, tables.MAPPINGS) == 0


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_cluster_requires_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
