"""Exports for downstream consumers: JSON for dashboards, saved models and incremental feeds for streaming jobs."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from latchwork.session import run_concurrently
from latchwork.sources.files import Location
from latchwork.sources.store import TableSource, read_history
from latchwork.sources.tables import Table

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class VersionedFolder:
    """A folder of numbered versions (`000001` and so on), where the highest number is the current version.

    Versions are published atomically, so readers never see partial or missing output, and a failed job leaves the
    previous version intact. Existing data is never overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        self.number = max(
            (int(name) for name in self._folder.names() if name.isdecimal()), default=0
        )

    @property
    def current(self) -> str:
        if not self.number:
            raise FileNotFoundError(f"nothing was published at {self._folder.path}")
        return self._edition(self.number).path

    def publish(self, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` with a staging path, then publish its output as the current version."""
        staging_dir = self._folder.draft()
        write_fn(staging_dir.path)
        if not staging_dir.publish_as(self._edition(self.number + 1)):
            raise FileExistsError(
                f"another job published to {self._folder.path} in the meantime"
            )
        self.number += 1

    def _edition(self, version: int) -> Location:
        return self._folder / f"{version:06d}"


def export_json(df: DataFrame, path: str, gzip: bool = False) -> DataFrame:
    """Publish `df` as a new version of the JSON Lines export at `path` and return the exported data.

    Null fields are written and timestamps keep microsecond precision. Sort order is preserved when the files are read
    in name order. With `gzip`, the files are compressed and end in `.json.gz`.
    """
    options = JSON_OPTIONS | (_GZIP_OPTIONS if gzip else {})
    VersionedFolder(df.sparkSession, path).publish(df.write.options(**options).json)
    return read_export(df.sparkSession, path, df.schema)


def export_sections(
    spark: SparkSession, sections: Mapping[str, DataFrame], path: str
) -> dict[str, DataFrame]:
    """Like `export_json`, but publish several DataFrames atomically as subfolders of a single version."""

    def write_sections(folder: str) -> None:
        writers = {
            name: df.write.options(**JSON_OPTIONS) for name, df in sections.items()
        }
        run_concurrently(
            spark,
            [
                partial(writer.json, f"{folder}/{name}")
                for name, writer in writers.items()
            ],
        )

    versioned_folder = VersionedFolder(spark, path)
    versioned_folder.publish(write_sections)
    return {
        name: _read_json(spark, f"{versioned_folder.current}/{name}", df.schema)
        for name, df in sections.items()
    }


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the fields in `schema` from the current version of the JSON export at `path`."""
    return _read_json(spark, VersionedFolder(spark, path).current, schema)


def _read_json(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    return (
        spark.read.schema(schema).options(**JSON_OPTIONS, mode="FAILFAST").json(folder)
    )


def export_new_rows(source: TableSource, table: Table, path: str) -> None:
    """Incrementally export the rows added to `table` since the last call, so that `path` can be read as a stream.

    The table must have an id column. Ids only increase, so the maximum id in the latest version serves as a
    high-water mark and no row is exported twice.
    """
    feed = VersionedFolder(source.spark, path)
    df = read_history(source, table)
    if feed.number:
        max_exported_id = (
            source.spark.read.schema(table.schema)
            .parquet(feed.current)
            .agg(F.max(table.id_column))
            .first()[0]
        )
        df = (
            df
            if max_exported_id is None
            else df.where(col(table.id_column) > max_exported_id)
        )
        if df.isEmpty():
            return
    feed.publish(df.write.parquet)
