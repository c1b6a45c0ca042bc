"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every process."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def matches(self) -> list["Location"]:
        """Return the files and folders that match this path, which may be a glob pattern."""
        statuses = self._system.globStatus(self._path) or []
        return [
            Location(self._spark, status.getPath().toString()) for status in statuses
        ]

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to the file, which must not already exist."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def draft(self) -> "Location":
        """Return a unique staging location in this folder, which Spark's readers ignore until it is published."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def publish_as(self, target: "Location") -> bool:
        """Atomically rename this folder to `target`. Return False if `target` already exists."""
        # Renaming onto an existing folder moves the source inside it instead of replacing it.
        return (
            self._system.rename(self._path, target._path)
            and not (target / self._path.getName()).exists()
        )


class TemporaryFolder(Location):
    """A temporary folder created under `parent` and deleted when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/latchwork-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard(self, name: str) -> None:
        """Delete the entry `name` without waiting for exit. This is the only place where the library deletes files."""
        self._system.delete((self / name)._path, True)
