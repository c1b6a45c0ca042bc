import json
import random
from datetime import datetime
from types import SimpleNamespace

import pytest

from latchwork.sources.database import read_database_table
from latchwork.sources.dumps import (
    dump_tables,
    load_dumps,
    profile_tables,
    read_dump,
    write_dump,
)
from latchwork.sources.exports import export_json
from latchwork.sources.lock_documents import count_lock_lines, load_lock_scan
from latchwork.sources.store import open_tables
from latchwork.sources.tables import (
    CAMPAIGNS,
    LOCKS,
    REJECTED_LINES,
    RELATIONAL_TABLES,
    USERS,
)
from tests.odd_fleet import TEXTS
from tests.support import at, collect_multiset, populate_store, make_df, collect_tuples

TIMES = [
    None,
    at("02-29 23:59:59.000001"),
    datetime(1, 1, 1),
    datetime(1582, 10, 10),
    datetime(9999, 12, 31, 23, 59),
]


def make_special_char_users() -> list[tuple]:
    """Build user rows whose names and emails contain characters with special meaning in text formats."""
    rng = random.Random(4)
    chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "🔋",
        "﻿",
        "\x00",
        "\x1a",
        " ",
    ]
    texts = (
        TEXTS
        + ["".join(rng.choices(chars, k=rng.randint(1, 4))) for _ in range(1500)]
        + ["x" * 70_000]
    )
    return [
        (2**63 - 1 - n, text, rng.choice(texts), rng.choice(TIMES))
        for n, text in enumerate(texts)
    ]


def test_dump_round_trip_preserves_values(spark, tmp_path):
    users_df = make_df(spark, USERS, make_special_char_users())
    write_dump(users_df, str(tmp_path / "users"))
    assert collect_multiset(
        read_dump(spark, USERS, str(tmp_path / "users"))
    ) == collect_multiset(users_df)


def test_json_export_preserves_values(spark, tmp_path):
    users_df = make_df(spark, USERS, make_special_char_users())
    assert collect_multiset(
        export_json(users_df, str(tmp_path / "users"))
    ) == collect_multiset(users_df)


def test_load_dumps_is_idempotent(spark, store, odd_folder, tmp_path):
    source = open_tables(spark, odd_folder)
    dump_tables(source, str(tmp_path / "dumps"))
    for _ in range(2):
        store.apply(load_dumps, str(tmp_path / "dumps"))
    for table in RELATIONAL_TABLES:
        assert collect_multiset(store.read(table)) == collect_multiset(
            source.read(table)
        )


@pytest.mark.parametrize(
    "dump",
    [
        "user_id,email,name,created_at\n1,a,b,\n",
        "user_id,name,email\n1,a,b\n",
        "user_id,name,email,created_at,extra\n1,a,b,,c\n",
        "user_id,name,email,created_at\none,a,b,\n",
        "id,name\n",
    ],
)
def test_dump_with_schema_mismatch_is_rejected(store, tmp_path, dump):
    populate_store(store, {USERS: [(7,)]})
    (tmp_path / USERS.name).write_text(dump)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.apply(load_dumps, str(tmp_path), [USERS])
    assert collect_tuples(store.read(USERS), "user_id") == [(7,)]


def test_postgres_dump_is_loaded_and_profiled(store, tmp_path):
    dump = 'user_id,name,email,created_at\n1,"",,2024-02-01 10:00:00.5+01\n2,é,,\n'
    (tmp_path / USERS.name).write_text(dump, "utf-8")
    store.apply(load_dumps, str(tmp_path), [USERS])
    assert collect_tuples(store.read(USERS)) == [
        (1, "", None, at("02-01 09:00:00.500")),
        (2, "é", None, None),
    ]
    assert {
        row[1]: row[2:]
        for row in collect_tuples(profile_tables(store.snapshot(), [USERS]))
    } == {
        "user_id": (2, 0, 2, None),
        "name": (2, 0, 2, 2),
        "email": (2, 2, 0, 0),
        "created_at": (2, 1, 1, None),
    }


def test_lock_scan_parses_valid_lines_and_quarantines_invalid_lines(store, tmp_path):
    valid_lines = ['{"lock_id":1,"battery_check_timestamp":"x"}'] * 2 + [
        '{"lock_id":"2","battery_check_timestamp":17}'
    ]
    # Synthetic malformed lines, mapped to their expected reject reasons.
    invalid_lines = {
        '{"lock_id":3': "not_an_object",
        "\t": "not_an_object",
        '{"lock_id":1.5}': "invalid_lock_id",
    }
    (tmp_path / "scan.jsonl").write_text(
        "\n".join([*valid_lines, "", "  ", *invalid_lines])
    )
    store.apply(load_lock_scan, str(tmp_path / "scan.jsonl"))
    assert dict(collect_tuples(store.read(REJECTED_LINES))) == invalid_lines
    line_counts_df = count_lock_lines(store.read(LOCKS), store.read(REJECTED_LINES))
    assert set(collect_tuples(line_counts_df)) == {
        (1, "x", 2),
        (2, None, 1),
        (None, None, 3),
    }


def test_lock_scan_parses_dynamodb_typed_attributes(store, tmp_path):
    items = [
        {
            "lock_id": {"N": "1"},
            "battery_check_timestamp": {"S": "2024-01-01T00:00:00Z"},
            "model": {"S": "a"},
        },
        {"lock_id": {"N": "2"}, "battery_check_timestamp": {"N": "1700000000"}},
        {"lock_id": {"N": "3"}, "battery_check_timestamp": {"NULL": True}},
        {"lock_id": {"N": "4.5"}},
        {"lock_id": 5},
    ]
    (tmp_path / "scan.json").write_text(
        "\n".join(json.dumps({"Item": item}) for item in items)
    )
    store.apply(load_lock_scan, str(tmp_path / "scan.json"), "dynamodb")
    locks = dict(
        collect_tuples(store.read(LOCKS), "lock_id", "battery_check_timestamp")
    )
    assert locks == {1: "2024-01-01T00:00:00Z", 2: None, 3: None}
    assert collect_multiset(store.read(REJECTED_LINES), "reject_reason") == {
        ("invalid_lock_id",): 2
    }


def test_jdbc_read_is_partitioned_by_id_range(spark):
    calls = []

    def fake_load(**options):
        calls.append(options)
        if "query" in options:
            return make_df(spark, "low int, high int", [(3, 90)])
        table = USERS if options["dbtable"] == "users" else CAMPAIGNS
        return make_df(spark, table.schema.replace("bigint", "int"), [])

    fake_session = SimpleNamespace(read=SimpleNamespace(load=fake_load))
    users_df = read_database_table(fake_session, USERS, "jdbc:example", connections=4)
    assert users_df.dtypes == list(USERS.types.items())
    partition_options = {
        "partitionColumn": "user_id",
        "lowerBound": 3,
        "upperBound": 90,
        "numPartitions": 4,
    }
    assert calls[-1].items() >= partition_options.items()
    read_database_table(fake_session, CAMPAIGNS, "jdbc:example")
    assert "partitionColumn" not in calls[-1]
