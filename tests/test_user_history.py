"""Tests for paginating user histories in tasks of bounded size. All rows are synthetic."""

import re

import pytest

from latchwork import session
from latchwork.maintenance.user_history import build_history_pages
from latchwork.operators.ordered import CHUNK_ROWS_SETTING
from latchwork.sources.store import open_tables
from latchwork.sources.tables import CLICKS, SENDS, USERS
from tests.support import (
    A,
    at,
    get_physical_plan,
    collect_dicts,
    settings,
    write_tables,
)

FLEET, STRANGER = 1, 9
# Chunk sizes in rows. The FLEET user's 50 rows would fit within CUT if a task held only one copy of them.
TINY, CUT, WHOLE = "3", "120", "1000"


@pytest.fixture
def source(spark, tmp_path):
    """Return tables with fleet, duplicate, null-ID and inactive accounts, plus an active user with no account."""
    sends = [
        (send_id, A, user_id, 1, "token", at("02-01"))
        for user_id in (FLEET, STRANGER)
        for send_id in range(47)
    ]
    clicks = [(5, A, FLEET), (5, A, FLEET), (6, A, 2, at("02-02")), (7, None, None)]
    rows_by_table = {
        USERS: [(FLEET,), (2,), (2,), (None,), (3,)],
        SENDS: sends,
        CLICKS: clicks,
    }
    return open_tables(spark, write_tables(tmp_path / "tables", rows_by_table))


@pytest.mark.parametrize("piece_rows", [TINY, CUT, WHOLE])
def test_edge_case_history_pages_are_independent_of_chunk_size(
    spark, source, piece_rows
):
    with settings(spark, {CHUNK_ROWS_SETTING: piece_rows}):
        pages = collect_dicts(build_history_pages(source, page_entries=10))
    actual = {
        (page["user_id"], page["page"]): [
            (entry["entry_no"], entry["kind"], entry["row_id"])
            for entry in page["entries"]
        ]
        for page in pages
    }
    fleet_entries = [
        (1, "click", 5),
        (2, "click", 5),
        *((send_id + 3, "send", send_id) for send_id in range(47)),
    ]
    expected = {
        (FLEET, page + 1): fleet_entries[page * 10 : page * 10 + 10]
        for page in range(5)
    }
    assert actual == expected | {
        (2, 1): [(2, "click", 6)],
        (None, 1): [(1, "click", 7)],
        (3, 1): [],
    }
    assert len(pages) == len(actual)
    assert all((page["account"] is not None) == (page["page"] == 1) for page in pages)


@pytest.mark.parametrize(
    ("piece_rows", "scanned_in_place"), [(CUT, [True, False]), (WHOLE, [True])]
)
def test_page_aggregation_is_sized_by_row_count_and_runs_separately_from_chunk_windows(
    spark, source, monkeypatch, piece_rows, scanned_in_place
):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 2)
    with settings(spark, {CHUNK_ROWS_SETTING: piece_rows}):
        plan = get_physical_plan(build_history_pages(source))
        assert spark.conf.get(CHUNK_ROWS_SETTING) == piece_rows
    stages = re.findall(
        r"partial_collect_list(.*?)Exchange hashpartitioning[^\n]*, (\d+)\), (\w+)",
        plan,
        re.DOTALL,
    )
    assert ["Window" in operators for operators, _, _ in stages] == scanned_in_place
    assert all(
        int(count) > 100 and origin == "REPARTITION_BY_NUM"
        for _, count, origin in stages
    )


def test_export_does_not_leak_chunk_size_setting(spark, source):
    build_history_pages(source)
    assert spark.conf.get(CHUNK_ROWS_SETTING, None) is None
