"""Tests for report metrics on a dataset small enough to verify by hand."""

import pyarrow.parquet as pq
import pytest

from latchwork.analytics import funnel, incremental, queries, response
from latchwork.analytics.views import create_funnel_view
from latchwork.maintenance.retention import archive_campaigns
from latchwork.plans import report
from latchwork.plans.report import publish_report, unpivot_report_metrics
from latchwork.sources.store import Store, TableFolder, Transaction
from latchwork.sources.tables import CAMPAIGNS, CHECKS, CLICKS, SENDS
from tests.support import (
    A,
    B,
    C,
    D,
    make_arrow_table,
    at,
    collect_multiset,
    read_json_export,
    populate_store,
    make_df,
    collect_tuples,
    write_tables,
)

NOW = at("03-06")
HISTORY = {
    CAMPAIGNS: [
        (A, "battery_reminder", at("01-09 09:00"), None, 30, 2, 0),
        (B, "battery_reminder", at("02-25 09:00"), None, 30, 3, 2),
        (C, "battery_reminder", at("02-19"), None, 30, 0, 0),
        (D, "battery_reminder", at("02-26"), None, 30, 32, 0),
    ],
    SENDS: [
        (1, A, 101, 1, "t", at("01-09 09:00")),
        (2, A, 106, 5, "t", at("01-09 09:00")),
        (3, B, 101, 1, "t", at("02-25 09:00")),
        (4, B, 101, 2, "t", at("02-25 09:00")),
        (5, B, 102, 2, "t", at("02-25 09:00")),
        (6, D, 102, 2, "t", at("02-26")),
        (7, D, 102, 2, "t", at("02-28")),
    ],
    CLICKS: [
        (1, B, 101, at("02-25 10:00")),
        (2, B, 101, at("02-25 10:00")),
        (3, B, 101, at("02-26 10:00")),
        (4, B, 105, at("02-25 11:00")),
        (5, D, 102, at("02-26 01:00")),
    ],
    CHECKS: [
        (1, B, 101, 1, at("02-26 08:59:59"), 0),
        (2, B, 101, 2, at("02-27 08:59:59"), 1),
        (3, B, 102, 2, at("03-04 08:59:59"), 7),
        (4, B, 102, 2, at("03-04 09:00"), 8),
        (5, D, 102, 2, at("02-27 12:00"), 1),
        (6, D, 102, 2, at("03-01"), 2),
    ],
}


@pytest.fixture
def folder(tmp_path):
    return write_tables(tmp_path / "tables", HISTORY)


def test_funnels_are_sorted_newest_first_and_ctr_can_exceed_100(spark, folder):
    columns = (
        "campaign_id",
        *funnel.FUNNEL_COUNT_COLUMNS,
        "click_through_rate",
        "conversion_rate",
    )
    assert collect_tuples(queries.list_campaigns(spark, folder), *columns) == [
        (D, 1, 1, 2, 1, 3.13, 3.13),
        (B, 4, 2, 4, 2, 133.33, 66.67),
        (C, 0, 0, 0, 0, 0, 0),
        (A, 0, 0, 0, 0, 0, 0),
    ]


def test_engagement_counts_only_campaigns_that_a_user_received(spark, folder):
    assert sorted(collect_tuples(queries.user_engagement(spark, folder))) == [
        (101, 2, 1, 1, at("02-25 09:00"), at("02-26 10:00"), at("02-27 08:59:59")),
        (102, 2, 1, 2, at("02-28"), at("02-26 01:00"), at("03-04 09:00")),
        (106, 1, 0, 0, at("01-09 09:00"), None, None),
    ]


def test_report_exports_all_four_sections(spark, folder, tmp_path):
    sections = publish_report(
        TableFolder(spark, folder), "report", str(tmp_path / "out"), NOW
    )
    assert collect_tuples(sections["overview"]) == [(4, 37, 5, 6, 13.51, 16.22)]
    assert collect_tuples(sections["engagement"]) == [
        (3, 1.67, 0.67, 1, 2, 2, 66.67, 66.67)
    ]
    assert collect_tuples(sections["response"]) == [(2.75, 6, 3, 50, 5, 83.33)]
    assert [
        tuple(week.values())
        for week in read_json_export(tmp_path / "out/report", "trends")
    ] == [
        ("2024-02-26T00:00:00.000000Z", 1, 32, 1, 2, 3.13, 3.13, 3.13, 6.25),
        ("2024-02-19T00:00:00.000000Z", 2, 3, 4, 4, 66.67, 33.34, 133.33, 133.33),
    ]
    assert ("2024-02-19", "ctr", 133.33) in collect_tuples(
        unpivot_report_metrics(sections)
    )


def test_report_is_published_atomically(spark, folder, tmp_path, monkeypatch):
    source = TableFolder(spark, folder)
    output = tmp_path / "out"
    publish_report(source, "report", str(output), NOW)
    publish_report(source, "trends", str(output), NOW)
    monkeypatch.setattr(
        report, "_engagement", lambda _: spark.range(1).selectExpr("1 DIV id AS users")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish_report(source, "report", str(output), NOW)
    sections = sorted(
        str(path.relative_to(output)) for path in output.glob("report/[0-9]*/*")
    )
    assert sections == [
        f"report/000001/{name}"
        for name in ("engagement", "overview", "response", "trends")
    ]


def test_weekly_summary_does_not_round_means(spark, folder):
    assert (at("02-19"), 2, 3, 4, 2, 4, 66.665, 33.335) in collect_tuples(
        queries.weekly_summary(spark, folder)
    )


def test_trailing_weeks_window_starts_at_midnight(spark, folder):
    assert collect_multiset(
        queries.trailing_weeks(spark, folder, at("03-04 23:00"), weeks=1), "campaign_id"
    ) == {(D,): 1}
    assert queries.trailing_weeks(spark, folder, at("03-05 23:00")).count() == 4
    with pytest.raises(ValueError):
        queries.trailing_weeks(spark, folder, weeks=0)


def test_campaign_lookup_is_case_insensitive_and_requires_uuid(spark, folder):
    assert collect_tuples(
        queries.campaign_stats(spark, folder, [B.upper()]), "total_clicks"
    ) == [(4,)]
    with pytest.raises(ValueError):
        queries.campaign_stats(spark, folder, ["latest"])


@pytest.mark.parametrize(
    ("lags", "mean"),
    [([3] * 27 + [2] * 13, 2.68), ([-1] + [0] * 7, -0.13), ([None], None)],
)
def test_mean_response_time_rounds_half_away_from_zero(spark, lags, mean):
    checks_df = make_df(
        spark, CHECKS, [(n, A, 1, 1, None, lag) for n, lag in enumerate(lags)]
    )
    assert (
        response.compute_response_overview(response.response_times(checks_df))
        .first()
        .avg_response_days
        == mean
    )


def test_folder_view_reads_current_files_at_query_time(spark, folder):
    create_funnel_view(TableFolder(spark, folder))
    clicks_query = (
        f"SELECT total_clicks FROM campaign_effectiveness WHERE campaign_id = '{B}'"
    )
    assert collect_tuples(spark.sql(clicks_query)) == [(4,)]
    pq.write_table(
        make_arrow_table(CLICKS, [*HISTORY[CLICKS], (6, B, 102)]),
        f"{folder}/{CLICKS.name}.parquet",
    )
    assert collect_tuples(spark.sql(clicks_query)) == [(5,)]


def test_store_view_reflects_new_commits(spark, store):
    create_funnel_view(store, "live")
    assert spark.table("live").count() == 0
    populate_store(store, {**HISTORY, CLICKS: [*HISTORY[CLICKS], (6, B, None)]})
    assert collect_multiset(spark.table("live")) == collect_multiset(
        funnel.read_funnel(store.snapshot())
    )
    assert (B, 5, 2) in collect_tuples(
        spark.table("live"), "campaign_id", "total_clicks", "unique_clickers"
    )


def test_store_view_reflects_only_committed_writes_from_other_sessions(
    spark, store, folder
):
    store.apply(Transaction.attach, folder, CAMPAIGNS, CLICKS, CHECKS)
    queries.campaign_effectiveness(spark, store.root)
    clicks_query = (
        f"SELECT total_clicks FROM campaign_effectiveness WHERE campaign_id = '{B}'"
    )
    other_store = Store(spark.newSession(), store.root)
    populate_store(other_store, {CLICKS: [(6, B, 102)]})
    with pytest.raises(OSError), other_store.transaction() as txn:
        txn.append(CLICKS, make_df(spark, CLICKS, [(7, B, 102)]))
        raise OSError("stopped before publishing")
    assert collect_tuples(spark.sql(clicks_query)) == [(5,)]
    other_store.apply(archive_campaigns, NOW)
    assert collect_tuples(spark.sql(clicks_query)) == [(5,)]


def test_funnel_refresh_is_idempotent_and_counts_distinct_users(spark, store):
    populate_store(store, {CAMPAIGNS: [(A,)]})
    clicks_df = make_df(spark, CLICKS, [(1, A, 5), (2, A, None)])
    checks_df = make_df(spark, CHECKS, [(1, A, 5, 1)])
    for batch_id, batch in [
        ("one", (clicks_df, checks_df.limit(0))),
        ("two", (clicks_df, checks_df)),
        ("two", (clicks_df, checks_df)),
    ]:
        store.apply(incremental.refresh_funnel, batch_id, *batch)
    assert collect_tuples(
        incremental.read_stored_funnel(store.snapshot()), *funnel.FUNNEL_COUNT_COLUMNS
    ) == [(4, 1, 1, 1)]
