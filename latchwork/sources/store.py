"""Parquet tables with atomic multi-table transactions, following the write-audit-publish pattern.

Spark writes every change to a new load directory, `<root>/<table>/load=<id>`. A small versioned manifest under
`<root>/_versions` lists the directories that make up each table. Changes are invisible until that manifest is
committed, so a failed job can be rerun safely and a report reads a consistent snapshot of all tables. This module never
overwrites or deletes data; `Store.superseded` lists the directories that are no longer referenced.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from copy import deepcopy
from functools import partial, reduce
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from latchwork.functions.evaluation import all_not_null
from latchwork.session import configure, tune_shuffle_partitions, run_concurrently
from latchwork.sources import erasures, layout
from latchwork.sources.files import Location
from latchwork.sources.scratch import new_scratch_path, scratch_scope
from latchwork.sources.tables import ARCHIVES, CATALOG, ERASED_USERS, Table

T = TypeVar("T")

MAX_RETRIES = 5


class ConcurrentModificationError(RuntimeError):
    """A transaction conflicted with a concurrent commit. Nothing was committed, so the job can be retried."""


class TableFolder:
    """A read-only directory with one `<name>.parquet` file or subdirectory per table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")

    def path_of(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"

    def read(
        self, table: Table, campaign_ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table with its declared schema, optionally filtered to `campaign_ids`."""
        tune_shuffle_partitions(self.spark, self.path_of(table))
        return layout.filter_by_campaigns(
            self.spark.read.schema(table.schema).parquet(self.path_of(table)),
            campaign_ids,
        )


class Snapshot:
    """A point-in-time view of all tables in a store, isolated from later commits.

    `marks` holds metadata that jobs commit atomically with their data, such as a stream's last batch id.
    """

    def __init__(self, spark: SparkSession, root: str, version: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self.manifest = deepcopy(manifest)
        self.marks: dict[str, Any] = self.manifest["marks"]

    def tables(self) -> list[Table]:
        """Return all tables that have been written or attached."""
        return [CATALOG[name] for name in list(self.manifest["tables"])]

    def attached(self, table: Table) -> str | None:
        """Return the path of the external directory or store backing the table, if it is still attached."""
        return self._entry(table).get("attached")

    def loads(self, table: Table) -> list[str]:
        """Return the table's load directories, relative to the table directory."""
        return self._entry(table).get("loads", [])

    def read(
        self, table: Table, campaign_ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to `campaign_ids`. A table that was never written is empty."""
        dfs = []
        if attached_path := self.attached(table):
            dfs.append(
                read_history(
                    open_tables(self.spark, attached_path), table, campaign_ids
                )
            )
        if loads := self.loads(table):
            if campaign_ids is None:
                tune_shuffle_partitions(
                    self.spark, *(f"{self._folder(table)}/{load}" for load in loads)
                )
            dfs.append(
                layout.read_loads(
                    self.spark, table, self._folder(table), loads, campaign_ids
                )
            )
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else layout.empty(self.spark, table)
        )

    def read_for(self, table: Table, filter_df: DataFrame) -> DataFrame:
        """Read an event table, pruning partitions by the campaigns in `filter_df`. May return extra rows."""
        dfs = [layout.empty(self.spark, table)]
        if attached_path := self.attached(table):
            dfs.append(
                read_pruned_history(
                    open_tables(self.spark, attached_path), table, filter_df
                )
            )
        if loads := self.loads(table):
            dfs.append(
                layout.read_matching_partitions(
                    table, self._folder(table), loads, filter_df
                )
            )
        return reduce(DataFrame.unionByName, dfs)

    def without_erased(self, table: Table, rows: DataFrame) -> DataFrame:
        """Apply all recorded user erasures to `rows` so that they can be stored in `table`."""
        if ERASED_USERS in self.tables() and erasures.is_subject_to_erasure(table):
            return erasures.without_users(table, rows, self.read(ERASED_USERS))
        return rows

    def _entry(self, table: Table) -> dict:
        return self.manifest["tables"].get(table.name, {})

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which become visible to other readers on commit."""

    def write(
        self,
        append: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Append to the tables in `append` and overwrite those in `replace`, running the writes concurrently.

        Rows for a table with an upsert key must be unique on that key. Rows of erased users are dropped.
        """
        writes = [
            partial(self._add, table, rows, self._entry(table))
            for table, rows in (append or {}).items()
        ]
        writes += [
            partial(self._add, table, rows, {})
            for table, rows in (replace or {}).items()
        ]
        run_concurrently(self.spark, writes)

    def append(self, table: Table, rows: DataFrame) -> None:
        self.write(append={table: rows})

    def replace(self, table: Table, rows: DataFrame) -> None:
        self.write(replace={table: rows})

    def attach(self, path: str, *tables: Table) -> None:
        """Initialize `tables` from the source at `path`, which is read in place and never modified."""
        uri = Location(self.spark, path).uri()
        for table in tables:
            self.manifest["tables"][table.name] = {"attached": uri}

    def compact(self, table: Table, keep_largest: int) -> None:
        """Compact all but the `keep_largest` largest loads into one, so that small appends do not slow reads."""
        table_dir = Location(self.spark, self._folder(table))
        loads_by_size = sorted(
            self.loads(table), key=lambda load: (table_dir / load).size(), reverse=True
        )
        if len(loads_by_size) > keep_largest + 1:
            merged = self._new_load(
                table,
                layout.merge_loads(
                    self.spark, table, table_dir.path, loads_by_size[keep_largest:]
                ),
            )
            self._entry(table)["loads"] = [*loads_by_size[:keep_largest], merged]

    def _add(self, table: Table, rows: DataFrame, base_entry: dict) -> None:
        change_no = base_entry.get("changes", 0) + 1
        storage_df = self.without_erased(
            table, layout.to_storage_schema(table, rows, change_no)
        )
        loads = [*base_entry.get("loads", []), self._new_load(table, storage_df)]
        self.manifest["tables"][table.name] = {
            **base_entry,
            "loads": loads,
            "changes": change_no,
        }

    def _new_load(self, table: Table, rows: DataFrame) -> str:
        load = f"load={self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        layout.write_load(table, rows, f"{self._folder(table)}/{load}")
        return load


class Store:
    """Transactional tables under one root directory. Jobs that write different tables can run concurrently."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self._versions = Location(spark, f"{self.root}/_versions")
        self._newest_seen = 0

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables at the latest version."""
        return Snapshot(self.spark, self.root, *self._latest())

    def read(
        self, table: Table, campaign_ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the latest version of one table. Use `snapshot` for consistent reads across tables."""
        return self.snapshot().read(table, campaign_ids)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or none if the block raises.

        Scratch tables created in the block are deleted on exit, so read results from the store afterwards.
        """
        version, manifest = self._latest()
        with scratch_scope():
            txn = Transaction(self.spark, self.root, version, manifest)
            yield txn
            if txn.manifest != manifest:
                while not self._publish(manifest, txn.manifest):
                    continue

    def apply(self, job: Callable[..., T], *args: Any, **kwargs: Any) -> T:
        """Run `job(transaction, ...)` and commit its writes, retrying the job on a write conflict."""
        for _ in range(MAX_RETRIES):
            with suppress(ConcurrentModificationError), self.transaction() as txn:
                return job(txn, *args, **kwargs)
        raise ConcurrentModificationError(
            f"other jobs kept changing the same tables in {self.root}"
        )

    def manifest_files(self) -> str:
        """Return a glob for all manifests; the last by name is current.

        Writes an empty manifest for a new store so that the glob always matches.
        """
        version, manifest = self._latest()
        if not self._version_folder(version).exists():
            self._write_version(version, manifest)
        return f"{self._versions.path}/[0-9]*/manifest.json"

    def superseded(self) -> list[str]:
        """List directories unreferenced by the latest snapshot, safe to delete while no job or reader is running."""
        snapshot = self.snapshot()
        root = Location(self.spark, self.root)
        return [
            f"{self.root}/{name}/{load}"
            for name in root.names()
            if name in CATALOG
            for load in (root / name).names()
            if load not in (*snapshot.loads(CATALOG[name]), layout.EMPTY_LOAD)
        ]

    def _version_folder(self, version: int) -> Location:
        return self._versions / f"{version:010d}"

    def _latest(self) -> tuple[int, dict]:
        # Versions are contiguous, so an exponential search finds the latest without listing the full history.
        version, step = self._newest_seen, 1
        while step:
            if self._version_folder(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._newest_seen = version
        if not version:
            return 0, {"tables": {}, "marks": {}}
        return version, json.loads(
            (self._version_folder(version) / "manifest.json").read_text()
        )

    def _publish(self, base: dict, updated: dict) -> bool:
        """Commit the diff from `base` to `updated` onto the latest version. Return False on losing the commit race."""
        version, manifest = self._latest()
        has_new_tables = manifest["tables"].keys() != base["tables"].keys()
        if (
            _has_new_erasures(base, manifest)
            or _has_new_erasures(base, updated)
            and has_new_tables
        ):
            raise ConcurrentModificationError(
                "an erasure and another change crossed, so one of them may hold an erased user"
            )
        for section, entries in updated.items():
            for name, entry in entries.items():
                if entry == base[section].get(name):
                    continue
                if manifest[section].get(name) != base[section].get(name):
                    raise ConcurrentModificationError(
                        f"{name} was changed by another job"
                    )
                manifest[section][name] = entry
        return self._write_version(version + 1, manifest)

    def _write_version(self, version: int, manifest: dict) -> bool:
        staging_dir = self._versions.draft()
        (staging_dir / "manifest.json").write_text(
            json.dumps(manifest, indent=1, sort_keys=True)
        )
        return staging_dir.publish_as(self._version_folder(version))


def _has_new_erasures(base: dict, updated: dict) -> bool:
    return base["tables"].get(ERASED_USERS.name) != updated["tables"].get(
        ERASED_USERS.name
    )


TableSource = TableFolder | Snapshot


def open_source(spark: SparkSession, path: str) -> Store | TableFolder:
    """Open `path` as a store if it is versioned, otherwise as a plain directory of Parquet tables."""
    return (
        Store(spark, path)
        if Location(spark, f"{path}/_versions").exists()
        else TableFolder(spark, path)
    )


def open_tables(spark: SparkSession, path: str) -> TableSource:
    """Return the latest snapshot of the store at `path`, or a `TableFolder` for a plain directory."""
    source = open_source(spark, path)
    return source.snapshot() if isinstance(source, Store) else source


def read_history(
    source: TableSource, table: Table, campaign_ids: Sequence[str] | None = None
) -> DataFrame:
    """Read a table, including any archived rows."""
    rows = source.read(table, campaign_ids)
    if isinstance(source, Snapshot) and ARCHIVES.get(table) in source.tables():
        return rows.unionByName(source.read(ARCHIVES[table], campaign_ids))
    return rows


def read_pruned_history(
    source: TableSource, table: Table, filter_df: DataFrame
) -> DataFrame:
    """Like `read_history`, but prune partitions by the campaigns in `filter_df`, which may be untrusted input."""
    if isinstance(source, TableFolder):
        return source.read(table)
    return reduce(
        DataFrame.unionByName,
        (source.read_for(t, filter_df) for t in (table, ARCHIVES.get(table)) if t),
    )


def read_tables(spark: SparkSession, path: str, *tables: Table) -> list[DataFrame]:
    """Read full tables, including archived rows, from a single store snapshot or a plain directory at `path`."""
    source = open_tables(spark, path)
    return [read_history(source, table) for table in tables]


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read one full table from `path`, including archived rows."""
    return read_history(open_tables(spark, path), table)


def collect_campaign_ids(rows: DataFrame) -> list[str]:
    """Collect the distinct non-null campaign ids in `rows` to the driver.

    Intended for recorded rows, which have at most one campaign per run. Raw input has unbounded cardinality; use
    `read_pruned_history` for it instead.
    """
    return [
        row.campaign_id
        for row in rows.select("campaign_id")
        .where(all_not_null("campaign_id"))
        .distinct()
        .collect()
    ]


def create_scratch_store(spark: SparkSession, path: str, *tables: Table) -> Store:
    """Create a scratch store backed by the `tables` at `path`, to run a job without modifying them."""
    store = Store(spark, new_scratch_path(spark, "store"))
    store.apply(Transaction.attach, path, *tables)
    return store


def save_table(table: Table, rows: DataFrame, root: str | None = None) -> DataFrame:
    """Overwrite `table` with `rows` in the store at `root` (a scratch store by default) and read it back."""
    store = Store(
        rows.sparkSession, root or new_scratch_path(rows.sparkSession, "store")
    )
    store.apply(Transaction.replace, table, rows)
    return store.read(table)
