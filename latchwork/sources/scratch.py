"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table cuts lineage, survives the loss of any executor, freezes whatever was not deterministic and gives the
planner its true size. Everything lies in one folder that this run creates and that is removed when the run ends.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from latchwork.session import is_local
from latchwork.sources.files import TemporaryFolder

_run_folders: dict[tuple[str, str], TemporaryFolder] = {}
_run_folders_lock = threading.Lock()
_materialized_paths: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def _get_run_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    shared_folder = get_shared_folder(spark)
    with _run_folders_lock:
        if (app_id, shared_folder) not in _run_folders:
            _run_folders[app_id, shared_folder] = TemporaryFolder(spark, shared_folder)
    return _run_folders[app_id, shared_folder]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch folder."""
    return f"{_get_run_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using the `spark` session if one is given."""
    spark = spark or rows.sparkSession
    folder = _get_run_folder(spark)
    name = f"table-{uuid.uuid4().hex}"
    if scope := _scratch_scope.get():
        scope.callback(folder.discard, name)
    rows.write.parquet(f"{folder.path}/{name}")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/{name}")
    _materialized_paths[materialized_df] = folder, name
    return materialized_df


def discard(*tables: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        folder, name = _materialized_paths.pop(table)
        folder.discard(name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so that they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield
