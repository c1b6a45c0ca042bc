"""Read gzipped WARC files in parallel byte ranges, and write pages with duplicate payloads as revisit records.

Spark lists the files. Tasks open them through Arrow's file systems: local and mounted directories, HDFS, S3 and GCS.
"""

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from latchwork.functions.instants import to_utc
from latchwork.llm.warc_format import (
    CorruptArchiveError,
    Record,
    encode_record,
    read_records_in_range,
)
from latchwork.operators.joins import lookup_join
from latchwork.sources.files import Location

SPLIT_BYTES = 64 << 20
COMPRESSION_LEVEL = 4
PAGE_ID_HEADER = "Latchwork-Page-ID"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)

_MIN_SPLIT_BYTES = 1 << 18
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = None,
    salvage: bool = False,
) -> DataFrame:
    """Read the `.warc.gz` files at `path` (a file, directory or glob pattern) into one row per record.

    The result follows `RECORD_SCHEMA`. `payload_digest` is the base32 SHA-1 of the payload as read; a revisit's payload
    is empty. Missing headers are null. Files are read in splits of `split_bytes`, which defaults to 64 MB, or less if
    that would leave cores idle. The split size does not affect the result. Empty files and directories yield no rows.
    Each record must fit in a task's memory.

    A corrupt file raises `CorruptArchiveError`. With `salvage`, all readable records are returned instead, and each
    corrupt byte range becomes a row with `record_type` "damaged" and the range's `offset` and `length`.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    files = listing.where("length > 0").select("path", "length")
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    task_bytes = min(
        max(
            total_bytes // (2 * spark.sparkContext.defaultParallelism), _MIN_SPLIT_BYTES
        ),
        SPLIT_BYTES,
    )
    split_bytes = task_bytes if split_bytes is None else split_bytes
    if split_bytes < 1:
        raise ValueError("a range needs at least one byte")

    starts = sequence(
        lit(0).cast("long"), col("length") - 1, lit(split_bytes).cast("long")
    )
    ranges = files.withColumn("start", explode(starts)).repartition(
        total_bytes // max(task_bytes, split_bytes) + 1
    )
    read_partition = partial(_read_ranges, split_bytes=split_bytes, salvage=salvage)
    return ranges.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def write_warc(
    pages: DataFrame, path: str, captured_at: datetime, level: int = COMPRESSION_LEVEL
) -> None:
    """Write `pages` (`page_id`, `url`, `html`) to the new directory `path`, one record per page and one file per task.

    Payloads are deduplicated: the page with the largest id becomes a response and its duplicates become revisits. Null
    html is written as an empty payload, and a null url or id omits that header. Revisits never refer to a page without
    an id. Duplicate rows produce duplicate records, and other columns are ignored. The directory is published atomically.
    """
    target = Location(pages.sparkSession, path)
    if target.exists():
        raise FileExistsError(path)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = hashed_pages.groupBy("content").agg(
        F.max("page_id").alias("holder"), count("*").alias("copies")
    )
    records = lookup_join(
        hashed_pages, originals.where("copies > 1").drop("copies"), ["content"]
    )

    staging_dir = Location(pages.sparkSession, target.uri().rpartition("/")[0]).draft()
    date = to_utc(captured_at).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_file, folder=staging_dir.uri(), date=date, level=level
    )
    # Spark reports one attempt per task, and only its file is published. Other attempts' files stay hidden from readers.
    for (name,) in records.mapInArrow(write_partition, "name string").collect():
        if not (staging_dir / f"_{name}").publish_as(staging_dir / name):
            raise OSError(f"cannot publish {name} in {staging_dir.path}")
    (staging_dir / "_SUCCESS").write_text("")
    if not staging_dir.publish_as(target):
        raise FileExistsError(path)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the `columns` of the record that stores each row's payload.

    For a revisit this is the referenced record, or null if it is missing from `records`. Any other record resolves to
    itself. `records` is scanned twice.
    """
    is_revisit = col("record_type") == "revisit"
    record_struct = struct(*columns)
    originals = (
        records.where(~is_revisit)
        .groupBy("record_id")
        .agg(F.min(record_struct))
        .toDF("refers_to", "original")
    )
    joined = lookup_join(records.drop("original"), originals, ["refers_to"])
    return joined.withColumn(
        "original", when(is_revisit, col("original")).otherwise(record_struct)
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a percent-encoded Hadoop URI."""
    if uri.startswith("file:"):
        return LocalFileSystem(), unquote(urlsplit(uri).path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_ranges(
    batches: Iterable[pa.RecordBatch], split_bytes: int, salvage: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_range(**split, split_bytes=split_bytes, salvage=salvage):
            rows.append(_record_to_row(split["path"], record))
            buffered_bytes += len(record.block) + record.end - record.offset
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_range(
    path: str, length: int, start: int, split_bytes: int, salvage: bool
) -> Iterator[Record]:
    fs, file_path = _resolve_file_system(path)
    with io.BufferedReader(fs.open_input_file(file_path), _BUFFER_BYTES) as file:
        try:
            yield from read_records_in_range(
                file, length, start, start + split_bytes, salvage
            )
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path} has {error}") from None


def _record_to_row(path: str, record: Record) -> dict:
    headers = record.headers
    payload = record.payload()
    return {
        "path": path,
        "offset": record.offset,
        "length": record.end - record.offset,
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
        "payload_digest": _compute_payload_digest(payload),
    }


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    members = (
        _encode_page(**page, date=date, level=level)
        for batch in batches
        for page in batch.to_pylist()
    )
    if (first_member := next(members, None)) is None:
        return
    fs, output_dir = _resolve_file_system(folder)
    fs.create_dir(output_dir)
    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
    with fs.open_output_stream(
        f"{output_dir}/_{name}", compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        file.writelines(chain([first_member], members))
    yield pa.record_batch({"name": [name]})


def _encode_page(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    holder: int | None,
    date: str,
    level: int,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_page_id}/{content.hex()}').urn}>"

    is_revisit = holder not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{_compute_payload_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(holder) if is_revisit else None,
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return encode_record(
        headers, http_head if is_revisit else http_head + payload, level
    )
