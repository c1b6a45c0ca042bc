import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from latchwork.llm.queries import archived_pages
from latchwork.llm.warc import read_warc, resolve_revisits, write_warc
from latchwork.llm.warc_format import (
    DAMAGED,
    GZIP_MAGIC,
    CorruptArchiveError,
    Record,
    encode_record,
    read_records_in_range,
)
from tests.llm.support import sort_rows, collect_sorted, table

PAGES_SCHEMA = "page_id long, url string, html string"
CRAWL_TIME = datetime(2024, 3, 6, tzinfo=UTC)


def member(block: bytes, level: int = 0) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(archive: bytes, split_size: int) -> list[bytes]:
    starts = range(0, len(archive), split_size)
    splits = (
        read_records_in_range(
            io.BytesIO(archive), len(archive), start, start + split_size
        )
        for start in starts
    )
    return [record.block for records in splits for record in records]


@pytest.mark.parametrize("split", [1, 2, 37, 1000])
def test_each_record_is_read_by_exactly_one_split(split):
    blocks = [
        b"",
        b"plain",
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        member(b"nested"),
        b"\r\n\r\n",
        b"last",
    ]
    assert read_in_ranges(b"".join(map(member, blocks)), split) == blocks


@pytest.mark.parametrize("split", [4_099, 70_001])
def test_nested_archive_is_not_parsed_as_records(split):
    rng = random.Random(1)
    nested_archive = b"".join(member(rng.randbytes(900), 6) for _ in range(250))
    blocks = [b"first", nested_archive, *(rng.randbytes(5000) for _ in range(30))]
    assert (
        read_in_ranges(
            b"".join(member(block, 6 * (n % 2 == 0)) for n, block in enumerate(blocks)),
            split,
        )
        == blocks
    )


@pytest.mark.parametrize("split", [50, 10_000])
@pytest.mark.parametrize("damaged", [0, 150, 260, -1])
def test_corruption_raises_at_any_offset(split, damaged):
    # A deliberately corrupted archive.
    archive = bytearray(b"".join(member(b"x" * 40) for _ in range(4)))
    archive[damaged] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(bytes(archive), split)


@pytest.mark.parametrize("split", [211, 5_000, 70_001, 10**6])
def test_salvage_reads_each_intact_record_once_and_covers_every_byte(split):
    # A deliberately corrupted and truncated archive.
    rng = random.Random(3)
    corrupt_indices = {0, 7, 8, 40, 99}
    blocks = [rng.randbytes(3000) for _ in range(100)]
    members = list(map(member, blocks))
    archive = bytearray(b"".join(members)[:-10])
    offsets = [0, *accumulate(map(len, members))]
    for index in corrupt_indices - {99}:
        archive[offsets[index] + 500] ^= 0xFF
    file, size = io.BytesIO(archive), len(archive)
    records = [
        record
        for start in range(0, size, split)
        for record in read_records_in_range(
            file, size, start, start + split, salvage=True
        )
    ]

    assert [record.offset for record in records] + [size] == [0] + [
        record.end for record in records
    ]
    assert [record.block for record in records if record.block] == [
        block for n, block in enumerate(blocks) if n not in corrupt_indices
    ]
    assert [
        record.offset for record in records if record.headers["warc-type"] == DAMAGED
    ] == [offsets[n] for n in (0, 7, 40, 99)]


def test_salvage_returns_corrupt_range_as_row(spark, tmp_path):
    # A deliberately corrupted archive.
    (tmp_path / "a.warc.gz").write_bytes(member(b"one") + b"junk" + member(b"two"))
    size = len(member(b"one"))
    rows = collect_sorted(
        read_warc(spark, str(tmp_path), 40, salvage=True),
        "offset",
        "length",
        "record_type",
        "payload",
    )
    assert rows == [
        (0, size, "resource", b"one"),
        (size, 4, DAMAGED, b""),
        (size + 4, size, "resource", b"two"),
    ]


def test_whole_file_gzip_is_rejected_before_exhausting_memory():
    record = gzip.decompress(member(bytes(1 << 20)))
    file = io.BytesIO(archive := gzip.compress(record * 64, 0))
    with pytest.raises(CorruptArchiveError):
        next(read_records_in_range(file, len(archive), 0, 1))
    assert file.tell() < len(archive) / 3


@pytest.mark.parametrize(
    "body, payload",
    [
        (
            b"3;note=x\r\nabc\r\nA\r\n0\r\n\r\n56789\r\n0\r\nTrailer: y\r\n\r\n",
            b"abc0\r\n\r\n56789",
        ),
        (b"0\r\n\r\n", b""),
        (b"<p>joined by the crawler</p>", b"<p>joined by the crawler</p>"),
        (b"ff\r\ncut off", b"ff\r\ncut off"),
    ],
)
def test_chunked_body_is_decoded_only_when_complete(body, payload):
    headers = {"content-type": "application/http; msgtype=response"}
    assert (
        Record(
            0,
            0,
            headers,
            b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + body,
        ).payload()
        == payload
    )
    assert (
        Record(
            0,
            0,
            headers,
            b"HTTP/1.1 200 OK\r\nX-Old-Transfer-Encoding: chunked\r\n\r\n" + body,
        ).payload()
        == body
    )


def test_reads_third_party_archive(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody\r\n\r\nmore"
    header = b"WARC/1.0\r\nwarc-type: response\r\nX-Note: a\r\n b\r\nContent-Type: application/http\r\nContent-Length: %d"
    (folder := tmp_path / "100% crawl").mkdir()
    (folder / "a b.warc.gz").write_bytes(
        gzip.compress(header % len(block) + b"\r\n\r\n" + block + b"\r\n\r\n")
    )
    (folder / "empty.warc.gz").touch()
    (record,) = read_warc(spark, str(folder)).collect()
    assert (record.record_type, record.headers["x-note"], record.payload) == (
        "response",
        "a b",
        b"body\r\n\r\nmore",
    )


def test_pages_round_trip_at_any_split_size(spark, tmp_path):
    rng = random.Random(2)
    pages = [
        (n, f"https://example.com/{n}", rng.randbytes(rng.randrange(400)).hex())
        for n in range(200)
    ]
    pages += [(200 + n, None, "é" * 300_000) for n in range(3)] + [
        (None, "https://example.com/", "é" * 300_000)
    ]
    pages += [(300, "https://example.com/twice", "twice")] * 2
    path = tmp_path / "new archives"
    write_warc(table(spark, PAGES_SCHEMA, pages, clashing=True), str(path), CRAWL_TIME)

    assert sum(
        gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n")
        for file in path.glob("*.gz")
    ) == len(pages)
    for split_size in (None, 777):
        records_df = resolve_revisits(
            read_warc(spark, str(path), split_size), "payload"
        )
        assert collect_sorted(
            records_df, "target_uri", "original.payload"
        ) == sort_rows((url, html.encode()) for _, url, html in pages)
    with pytest.raises(FileExistsError):
        write_warc(table(spark, PAGES_SCHEMA, pages), str(path), CRAWL_TIME)


def test_duplicate_payload_is_stored_under_largest_page_id(spark, tmp_path):
    pages = [
        (1, "a\r\nWARC-Type: x", "sämé"),
        (5, "b", "sämé"),
        (2, None, None),
        (3, "", ""),
        (4, "c", "own"),
    ]
    table(spark, PAGES_SCHEMA, pages).write.parquet(str(tmp_path / "pages.parquet"))
    shared_digest, empty_digest, unique_digest = (
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        for html in ("sämé", "", "own")
    )
    assert collect_sorted(archived_pages(spark, str(tmp_path)).drop("target_uri")) == [
        (1, 6, shared_digest, "revisit", 5),
        (2, 0, empty_digest, "revisit", 3),
        (3, 0, empty_digest, "response", None),
        (4, 3, unique_digest, "response", None),
        (5, 6, shared_digest, "response", None),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path / "none"), CRAWL_TIME)
    assert read_warc(spark, str(tmp_path / "none")).isEmpty()
