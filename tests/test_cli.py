import json
import re
from collections import Counter
from pathlib import Path

import pytest

from latchwork.cli import main
from latchwork.named_queries import named_queries
from latchwork.sources import tables
from latchwork.statements import load_statement
from tests.support import A, collect_multiset, run_duckdb_sql


def test_store_commands_end_to_end(store, odd_folder, tmp_path, capsys):
    main(["attach", store.root, odd_folder])
    campaign_args = [
        store.root,
        "--campaign-id",
        A,
        "--as-of",
        "2024-03-06",
        "--base-url",
        "https://links.example.test",
    ]
    main(["open-campaign", *campaign_args])
    assert "queued_messages" in capsys.readouterr().out
    main(
        [
            "run-campaign",
            *campaign_args,
            "--sender",
            "latchwork.delivery.senders:rehearsal_sender",
            "--pause",
            "0",
        ]
    )
    output = json.loads(capsys.readouterr().out)
    assert output["status"] == "completed"
    assert (
        output["total_sent"] + output["total_failed"]
        == run_duckdb_sql(odd_folder, load_statement("audience")).num_rows
    )

    main(["ingest", "clicks", store.root, f"{odd_folder}/click_requests.parquet"])
    main(["stream", "clicks", store.root, odd_folder])
    assert collect_multiset(store.read(tables.CLICKS)) == collect_multiset(
        run_duckdb_sql(odd_folder, load_statement("record_clicks"))
    )

    main(["upkeep", "complete-campaigns", store.root])
    assert store.read(tables.CAMPAIGNS).where("status = 'running'").isEmpty()

    main(["feed", store.root, str(tmp_path / "inbox")])
    main(["stream", "activity", store.root, str(tmp_path / "inbox")])
    main(["upkeep", "compact", store.root])
    streamed_click_count = (
        store.read(tables.HOURLY_ACTIVITY).groupBy().sum("click_count").first()[0]
    )
    assert (
        streamed_click_count
        == store.read(tables.CLICKS).where("clicked_at IS NOT NULL").count()
    )

    main(["refresh-funnel", store.root, odd_folder])
    main(["refresh-reach", store.root])
    assert {tables.FUNNEL, tables.WEEKLY_REACH} <= set(store.snapshot().tables())

    for report_type, section in [
        ("campaigns", "campaigns"),
        ("trends", "trends"),
        ("users", "engagement"),
    ]:
        main(
            [
                "report",
                report_type,
                store.root,
                str(tmp_path / report_type),
                "--as-of",
                "2024-03-06",
            ]
        )
        assert [
            folder.name
            for folder in (tmp_path / report_type / report_type / "000001").iterdir()
        ] == [section]

    main(
        [
            "retry",
            store.root,
            *campaign_args[3:],
            "--sender",
            "latchwork.delivery.senders:rehearsal_sender",
        ]
    )
    main(["scrub", store.root, odd_folder, str(tmp_path / "scrubbed")])
    assert len(list((tmp_path / "scrubbed").iterdir())) == 3
    main(["upkeep", "index-activity", store.root])
    capsys.readouterr()
    main(["look-up", store.root, "--users", "1", "2"])
    assert {
        json.loads(line)["user_id"] for line in capsys.readouterr().out.splitlines()
    } == {1}


def test_loading_dump_with_enforced_constraints_is_idempotent(
    store, odd_folder, tmp_path
):
    main(["dump", odd_folder, str(tmp_path / "dumps")])
    expected_counts = collect_multiset(
        run_duckdb_sql(odd_folder, load_statement("enforce_store_constraints")),
        "table_name",
        "outcome",
    )
    for _ in range(2):
        main(["load", store.root, str(tmp_path / "dumps"), "--enforce"])
    for table, quarantine in tables.QUARANTINE_TABLES.items():
        actual_counts = collect_multiset(
            store.read(quarantine), "reject_reason"
        ) + Counter({("loaded",): store.read(table).count()})
        assert actual_counts == {
            (outcome,): count
            for (name, outcome), count in expected_counts.items()
            if name == table.name
        }


def test_query_accepts_typed_parameters(spark, odd_folder, tmp_path):
    query_args = ["--set", "as_of=2024-02-15", "--set", "threshold_days=10"]
    main(
        [
            "query",
            "stale_locks",
            odd_folder,
            *query_args,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "result"))
    ) == collect_multiset(run_duckdb_sql(odd_folder, load_statement("stale_locks")))
    with pytest.raises(SystemExit, match="no parameter days"):
        main(["query", "stale_locks", odd_folder, "--set", "days=10"])


def test_docs_list_every_named_query():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        named_queries()
    )
