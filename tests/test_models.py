"""Test models against simple baselines on holdout data, Python reference implementations and known synthetic effects."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from latchwork import Store
from latchwork.defaults import TRAINING_END
from latchwork.models import (
    automation,
    delay,
    propensity,
    queries,
    repeat_risk,
    segments,
)
from latchwork.models.training import Events
from latchwork.sources import tables
from latchwork.sources.store import read_tables
from latchwork.sources.tables import CHECKS, CLICKS, EVENT_TABLES, MESSAGE_KEY, SENDS
from latchwork.statements import load_statement
from tests.support import (
    A,
    at,
    collect_multiset,
    read_json_export,
    make_df,
    collect_dicts,
    run_duckdb_sql,
    collect_tuples,
    write_tables,
)

SPLIT = "TIMESTAMP '2024-02-01'"


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["folder", "odd_folder"])
def any_folder(request):
    return request.getfixturevalue(request.param)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def read_quality_report(output_dir) -> dict:
    return {row["scorer"]: row for row in read_json_export(output_dir / "quality")}


def test_conversion_propensity_beats_per_user_rate_baseline(spark, folder, tmp_path):
    scored = queries.conversion_propensity(
        spark, folder, output=str(tmp_path)
    ).toPandas()
    training_checks_sql = f"SELECT DISTINCT campaign_id, user_id, lock_id, 1 hit FROM {CHECKS.name} WHERE checked_at < {SPLIT}"
    sql = f"""
        SELECT campaign_id, user_id, lock_id, checked,
               (count(hit) FILTER (reminded_at < {SPLIT}) OVER own + 1)
               / (count(*) FILTER (reminded_at < {SPLIT}) OVER own + 20) AS baseline
        FROM ({load_statement("reminders")}) LEFT JOIN ({training_checks_sql}) USING (campaign_id, user_id, lock_id)
        WINDOW own AS (PARTITION BY user_id) QUALIFY reminded_at >= {SPLIT}"""
    holdout = scored.merge(
        run_duckdb_sql(folder, sql).to_pandas(),
        how="outer",
        on=MESSAGE_KEY,
        validate="1:1",
    )
    assert (holdout.converted == holdout.checked).all() and holdout.probability.between(
        0, 1
    ).all()
    assert auc(holdout.checked, holdout.probability) >= auc(
        holdout.checked, holdout.baseline
    )
    assert ((holdout.probability - holdout.checked) ** 2).mean() <= 1.01 * (
        (holdout.baseline - holdout.checked) ** 2
    ).mean()
    assert read_quality_report(tmp_path)["model"]["auc"] == pytest.approx(
        auc(holdout.checked, holdout.probability), abs=1e-3
    )
    assert read_quality_report(tmp_path)["baseline"]["auc"] == pytest.approx(
        auc(holdout.checked, holdout.baseline), abs=1e-3
    )


def test_repeat_risk_beats_campaign_count_baseline(spark, folder, tmp_path):
    scored = queries.repeat_reminder_risk(
        spark, folder, output=str(tmp_path)
    ).toPandas()
    sql = f"""
        SELECT lock_id, bool_or(sent_at >= {SPLIT} AND sent_at < {SPLIT} + INTERVAL 28 DAY) AS again,
               count(DISTINCT campaign_id)
                   FILTER (sent_at >= {SPLIT} - INTERVAL 84 DAY AND sent_at < {SPLIT}) AS baseline
        FROM {SENDS.name} GROUP BY lock_id HAVING min(sent_at) < {SPLIT}"""
    holdout = scored.merge(
        run_duckdb_sql(folder, sql).to_pandas(),
        how="outer",
        on="lock_id",
        validate="1:1",
    )
    assert (holdout.reminded_again == holdout.again).all() and holdout.risk.between(
        0, 1
    ).all()
    assert auc(holdout.again, holdout.risk) >= auc(holdout.again, holdout.baseline)
    assert read_quality_report(tmp_path)["baseline"]["auc"] == pytest.approx(
        auc(holdout.again, holdout.baseline), abs=1e-3
    )


@pytest.mark.parametrize(
    ("model", "kept"),
    [
        (propensity, "{0} < '2023-12-14' OR {0} >= '2024-01-25'"),
        (propensity, "{0} >= '2023-12-14'"),
        (propensity, "{0} >= '2024-01-20'"),
        (repeat_risk, "{0} >= '2024-01-04'"),
        (repeat_risk, "{0} >= '2023-12-14'"),
        (repeat_risk, "{0} < '2023-12-14' OR {0} >= '2024-01-25'"),
    ],
)
def test_models_are_robust_to_short_or_gapped_history(
    spark, folder, tmp_path, model, kept
):
    event_sources = zip(
        read_tables(spark, folder, *EVENT_TABLES),
        ("sent_at", "clicked_at", "checked_at"),
    )
    model.backtest(
        Events(*(df.where(kept.format(time_col)) for df, time_col in event_sources)),
        TRAINING_END,
        str(tmp_path),
    )
    model_metrics, baseline_metrics = (
        read_quality_report(tmp_path)[scorer] for scorer in ("model", "baseline")
    )
    assert model_metrics["auc"] >= baseline_metrics["auc"] - 0.02
    assert (
        model_metrics["mean_squared_error"]
        <= 1.05 * baseline_metrics["mean_squared_error"]
        or model is repeat_risk
    )


def test_delay_model_is_on_par_with_per_user_mean_baseline(spark, folder, tmp_path):
    scored = queries.response_delay_model(
        spark, folder, output=str(tmp_path)
    ).toPandas()
    sql = f"""
        SELECT id AS action_id, y,
               (coalesce(sum(y) FILTER (early) OVER own, 0) + avg(y) FILTER (early) OVER ())
               / (count(*) FILTER (early) OVER own + 1) AS baseline
        FROM (SELECT *, ln(1 + days_after_notification) AS y, checked_at < {SPLIT} AS early
              FROM {CHECKS.name} WHERE days_after_notification >= 0)
        WINDOW own AS (PARTITION BY user_id) QUALIFY NOT early"""
    holdout = scored.merge(
        run_duckdb_sql(folder, sql).to_pandas(),
        how="outer",
        on="action_id",
        validate="1:1",
    )
    assert holdout.notna().all().all() and (holdout.predicted_days >= 0).all()
    model_mse, baseline_mse = (
        ((y_pred - holdout.y) ** 2).mean()
        for y_pred in (np.log1p(holdout.predicted_days), holdout.baseline)
    )
    assert model_mse <= 1.02 * baseline_mse
    reported_mse = {
        scorer: metrics["mean_squared_error"]
        for scorer, metrics in read_quality_report(tmp_path).items()
    }
    assert reported_mse == pytest.approx({"model": model_mse, "baseline": baseline_mse})


def test_best_send_hour_beats_most_frequent_hour_baseline(spark, folder, tmp_path):
    send_hours_df = queries.best_send_hour(spark, folder, output=str(tmp_path))
    hours_by_user = defaultdict(lambda: {True: [], False: []})
    sql = f"SELECT user_id, clicked_at < {SPLIT}, hour(clicked_at) FROM {CLICKS.name} WHERE clicked_at IS NOT NULL"
    for user, is_train, hour in collect_tuples(run_duckdb_sql(folder, sql)):
        hours_by_user[user][is_train].append(hour)

    def count_hits(user, send_hour):
        return sum(
            (hour - send_hour) % 24 in (23, 0, 1) for hour in hours_by_user[user][False]
        )

    actual = {row[0]: row[1:] for row in collect_tuples(send_hours_df)}
    assert actual.keys() == {
        user for user, user_hours in hours_by_user.items() if user_hours[True]
    }
    for user, (train_count, send_hour, holdout_count, hits) in actual.items():
        assert (train_count, holdout_count, hits) == (
            len(hours_by_user[user][True]),
            len(hours_by_user[user][False]),
            count_hits(user, send_hour),
        )
    baseline_hits = sum(
        count_hits(user, max(range(24), key=hours_by_user[user][True].count))
        for user in actual
    )
    assert sum(row[-1] for row in actual.values()) >= baseline_hits
    assert Store(spark, str(tmp_path)).read(tables.SEND_HOURS).count() == len(actual)


def test_edge_case_rows_each_get_one_finite_prediction_and_correct_label(
    spark, odd_folder
):
    cases = {
        queries.conversion_propensity: f"""
            SELECT campaign_id, user_id, lock_id, checked FROM ({load_statement("reminders")})
            WHERE reminded_at >= {SPLIT}""",
        queries.repeat_reminder_risk: f"""
            SELECT lock_id, bool_or(sent_at >= {SPLIT} AND sent_at < {SPLIT} + INTERVAL 28 DAY) FROM {SENDS.name}
            GROUP BY lock_id HAVING min(sent_at) < {SPLIT}""",
        queries.response_delay_model: f"""
            SELECT id, days_after_notification FROM {CHECKS.name}
            WHERE checked_at >= {SPLIT} AND days_after_notification >= 0""",
    }
    for query, sql in cases.items():
        actual = collect_tuples(query(spark, odd_folder))
        assert Counter(row[:-1] for row in actual) == collect_multiset(
            run_duckdb_sql(odd_folder, sql)
        )
        assert all(0 <= row[-1] < np.inf for row in actual)


def test_best_send_hour_counts_edge_case_clicks_exactly(spark, odd_folder, odd_rows):
    clicks = [
        (user, clicked_at < at("02-01"), clicked_at.hour)
        for _, _, user, clicked_at, *_ in odd_rows[CLICKS]
        if clicked_at
    ]
    actual = collect_tuples(queries.best_send_hour(spark, odd_folder))
    assert {row[0]: row[1] for row in actual} == Counter(
        user for user, is_train, _ in clicks if is_train
    )
    for user, _, send_hour, holdout_count, hits in actual:
        offsets = [
            (hour - send_hour) % 24
            for click_user, is_train, hour in clicks
            if click_user == user and not is_train
        ]
        assert (holdout_count, hits) == (
            len(offsets),
            sum(offset in (23, 0, 1) for offset in offsets),
        )


def test_future_and_undated_events_do_not_leak_into_predictions(
    spark, odd_folder, tmp_path
):
    events = Events(*read_tables(spark, odd_folder, *EVENT_TABLES))
    training_events = events.before(TRAINING_END)
    is_holdout = expr(f"checked_at >= {SPLIT} AND days_after_notification >= 0")
    relabelled_df = events.checks.withColumn(
        "days_after_notification",
        when(is_holdout, 99).otherwise(col("days_after_notification")),
    )
    cases = [
        (
            propensity,
            events,
            training_events._replace(sends=events.sends),
            [*MESSAGE_KEY, "probability"],
        ),
        (repeat_risk, events, training_events, ["lock_id", "risk"]),
        (delay, events.checks, relabelled_df, ["action_id", "predicted_days"]),
    ]
    for model, *datasets, columns in cases:
        runs = (
            model.backtest(dataset, TRAINING_END, str(tmp_path / columns[-1]))
            for dataset in datasets
        )
        full_predictions, masked_predictions = (
            {row[:-1]: row[-1] for row in collect_tuples(run, *columns)} for run in runs
        )
        assert full_predictions and full_predictions == pytest.approx(
            masked_predictions
        )


def test_segment_clustering_converges(spark, any_folder, tmp_path):
    assignments = queries.engagement_segments(
        spark, any_folder, output=str(tmp_path)
    ).toPandas()
    share_exprs = "campaigns_clicked / campaigns_received AS click, campaigns_acted_upon / campaigns_received AS acted"
    sql = f"SELECT user_id, {share_exprs} FROM ({load_statement('user_engagement')}) WHERE campaigns_received > 0"
    expected = run_duckdb_sql(any_folder, sql)
    assert assignments.iloc[:, :3].sort_values("user_id").to_numpy() == pytest.approx(
        np.array(sorted(collect_tuples(expected)))
    )

    points = assignments[segments.SHARE_COLUMNS].to_numpy()
    centroids = assignments.groupby("segment")[["centre_click", "centre_check"]].first()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == assignments.segment).all()
    assert assignments.groupby("segment")[
        segments.SHARE_COLUMNS
    ].mean().to_numpy() == pytest.approx(centroids.to_numpy(), abs=1e-4)
    assert (
        distances.min(axis=1).sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    sizes_df = Store(spark, str(tmp_path)).read(tables.SEGMENTS)
    assert dict(collect_tuples(sizes_df, "segment", "users")) == Counter(
        assignments.segment
    )


def test_fewer_distinct_points_than_segments_yields_one_segment_per_point(spark):
    shares_df = spark.range(9).selectExpr(
        "id AS user_id", "id % 3 / 2 AS click_share", "0D AS check_share"
    )
    result_df = segments.assign_segments(shares_df, segments.fit_centroids(shares_df))
    assert collect_multiset(result_df, "click_share", "segment", "centre_click") == {
        (0, 0, 0): 3,
        (0.5, 1, 0.5): 3,
        (1, 2, 1): 3,
    }


def test_clustering_raises_on_low_explained_variance(spark):
    shares_df = spark.range(9).selectExpr(
        "id AS user_id", "id % 3 / 2 AS click_share", "id DIV 3 / 2 AS check_share"
    )
    with pytest.raises(RuntimeError, match="explains"):
        segments.fit_centroids(shares_df, segments=2, starts=1)


def test_campaign_effects_match_per_user_pandas_reference(spark, odd_folder):
    records = [
        row
        for row in collect_dicts(
            run_duckdb_sql(odd_folder, load_statement("recipients"))
        )
        if row["campaign_id"] is not None
    ]
    recipients = pd.DataFrame(records).assign(effect=1.0)
    click_rate = recipients.clicked.mean()
    for _ in range(10):
        by_user = recipients.groupby("user_id")
        recipients["keenness"] = (by_user.clicked.transform("sum") + click_rate) / (
            1 + by_user.effect.transform("sum")
        )
        by_campaign = recipients.groupby("campaign_id")
        recipients["effect"] = (by_campaign.clicked.transform("sum") + 1) / (
            1 + by_campaign.keenness.transform("sum")
        )
    expected = {
        campaign: (len(group), group.clicked.sum(), pytest.approx(group.effect.iloc[0]))
        for campaign, group in recipients.groupby("campaign_id")
    }
    assert {
        row[0]: row[1:]
        for row in collect_tuples(queries.adjusted_campaign_effects(spark, odd_folder))
    } == expected


def test_forecast_matches_reference_markov_chain(spark, any_folder):
    states_by_user = defaultdict(list)
    sql = f"FROM ({load_statement('recipients')}) WHERE campaign_id IS NOT NULL AND first_sent IS NOT NULL"
    for row in collect_dicts(
        run_duckdb_sql(any_folder, f"{sql} ORDER BY first_sent, campaign_id")
    ):
        states_by_user[row["user_id"]].append(
            "checked" if row["checked"] else "clicked" if row["clicked"] else "ignored"
        )
    transitions = Counter(
        transition
        for states in states_by_user.values()
        for transition in pairwise(states)
    )
    outgoing_counts = Counter(src for src, _ in transitions.elements())

    last_state_counts = Counter(states[-1] for states in states_by_user.values())
    user_counts, expected = {
        state: last_state_counts[state] for state in outgoing_counts
    }, {}
    for step in range(9):
        expected |= {(step, state): count for state, count in user_counts.items()}
        user_counts = {
            dst: sum(
                user_counts[src] * transitions[src, dst] / outgoing_counts[src]
                for src in user_counts
            )
            for dst in user_counts
        }
    actual = collect_tuples(queries.engagement_state_forecast(spark, any_folder))
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected)


def test_state_without_outgoing_transitions_is_absorbing(spark, tmp_path):
    folder = write_tables(
        tmp_path, {SENDS: [(1, A, 5, 1, "t", at("01-01"))], CLICKS: [(1, A, 5)]}
    )
    result_df = queries.engagement_state_forecast(spark, folder)
    assert collect_multiset(result_df, "state", "expected_users") == {
        ("clicked", 1): 9,
        ("checked", 0): 9,
        ("ignored", 0): 9,
    }


def test_click_timing_matches_brute_force_search(spark, odd_folder, odd_rows):
    def compute_timing_flags(campaign, user, clicked_at):
        send_times = [
            row[5]
            for row in odd_rows[SENDS]
            if campaign is not None and row[1:3] == (campaign, user)
        ]
        delays = [
            clicked_at - sent_at
            for sent_at in send_times
            if clicked_at and sent_at and sent_at <= clicked_at
        ]
        is_instant = min(delays) <= automation.INSTANT_CLICK_WINDOW if delays else None
        return (
            (None, is_instant)
            if len(send_times) >= automation.BUSY_SEND_THRESHOLD
            else (is_instant, None)
        )

    scored_df = queries.click_automation_scores(spark, odd_folder)
    expected = Counter(
        (row[0], *compute_timing_flags(*row[1:4])) for row in odd_rows[CLICKS]
    )
    assert (
        collect_multiset(scored_df, "click_id", "is_instant", "is_instant_if_busy")
        == expected
    )
    assert all(
        0 <= score <= 1 for (score,) in collect_tuples(scored_df, "automation_score")
    )


def test_distinguishes_scanners_from_proxies_fleets_and_fast_users(spark):
    sent_at = at("03-03 09:00")
    second = timedelta(seconds=1)
    sends = [(user, A, user, user, "t", sent_at) for user in range(1, 400)]
    sends += [(1000 + n, A, 0, n, "t", sent_at + n * second) for n in range(100)]
    # IP addresses and user agents are synthetic.
    scenarios = {
        "declared scanner": [
            (user, 2, "203.0.113.1", "link-bot/1") for user in range(1, 20)
        ],
        "disguised scanner": [
            (user, 1, "203.0.113.2", "App/3") for user in range(20, 40)
        ],
        "office proxy": [
            (user, 600 + user, "198.51.100.1", "App/3") for user in range(1, 300)
        ],
        "fleet": [(0, n + 1, "192.0.2.1", "App/3") for n in range(60)],
        "quick person": [(399, 6, "10.0.0.9", "App/3")],
    }
    labelled_clicks = [
        (scenario, *click) for scenario, clicks in scenarios.items() for click in clicks
    ]
    clicks = [
        (n, A, user, sent_at + delay_seconds * second, *device)
        for n, (_, user, delay_seconds, *device) in enumerate(labelled_clicks)
    ]
    scored_df = automation.score_clicks(
        make_df(spark, CLICKS, clicks), make_df(spark, SENDS, sends)
    )
    predictions = {
        (labelled_clicks[n][0], is_automated)
        for n, is_automated in collect_tuples(scored_df, "click_id", "is_automated")
    }
    assert predictions == {(scenario, "scanner" in scenario) for scenario in scenarios}

    campaigns_df = make_df(
        spark, tables.CAMPAIGNS, [{"campaign_id": A, "total_sent": 500}]
    )
    assert collect_tuples(
        automation.compute_human_click_through(campaigns_df, scored_df)
    ) == [(A, 500, 399, 39, 360, 301, 79.8, 72)]


def test_scores_are_evaluated_against_latest_conclusive_review_per_click(spark):
    scored_df = make_df(
        spark,
        "click_id bigint, is_automated boolean",
        [(1, True), (2, True), (3, False), (4, True)],
    )
    verdicts = [
        (1, "human"),
        (1, "automated"),
        (1, "unsure"),
        (2, "human"),
        (3, "human"),
        (4, None),
        (9, "automated"),
    ]
    reviews_df = make_df(
        spark,
        tables.CLICK_REVIEWS,
        [(n, *verdict) for n, verdict in enumerate(verdicts)] * 2,
    )
    result_df = automation.evaluate_against_reviews(scored_df, reviews_df)
    assert sorted(collect_tuples(result_df)) == [
        ("automated", 1, 2, 1, 0.5, 1),
        ("human", 2, 1, 1, 1, 0.5),
    ]


def test_uplift_recovers_synthetic_treatment_effect_rather_than_response_rate(
    spark, store, tmp_path
):
    # Checks per 20 cases, as (without reminder, with reminder).
    checks_by_platform = {"ios": (18, 18), "android": (2, 10)}
    rows_by_table = defaultdict(list, {SENDS: [(1, A, 1, 1, "t", at("03-03"))]})
    start = at("01-07")
    for lock, (platform, reminded, case_index, _) in enumerate(
        product(checks_by_platform, (False, True), range(20), range(50))
    ):
        rows_by_table[tables.TRIAL_CASES].append(
            (lock, lock, lock // 4, start, reminded, 50, None, platform)
        )
        check_delay = timedelta(
            days=0 if case_index < checks_by_platform[platform][reminded] else 14
        )
        rows_by_table[tables.TRIAL_CHECKS] += [(lock, lock, start + check_delay)] * 2

    uplift_df = queries.reminder_uplift(
        spark, write_tables(tmp_path, rows_by_table), output=store.root
    )
    actual = {row["segment"]: row for row in collect_dicts(uplift_df)}
    expected = {"ios": 0, "android": 0.4, "2024-03": None} | dict.fromkeys(
        ["all", "45 to under 60", "unknown"], 0.2
    )
    assert {segment: row["uplift"] for segment, row in actual.items()} == pytest.approx(
        expected | {"2024-01": 0.2}
    )
    assert [segment for segment, row in actual.items() if not row["identified"]] == [
        "2024-03"
    ]
    assert actual["ios"]["uplift_error"] == pytest.approx(
        np.sqrt(2 * 0.9 * 0.1 / 1000), rel=0.01
    )
    assert (
        actual["all"]["caused_checks"],
        actual["all"]["organic_checks"],
    ) == pytest.approx((400, 1000))

    users = store.read(tables.USER_UPLIFT).toPandas()
    assert users.caused_checks.between(0, users.checked_locks).all()
    assert users.caused_checks.sum() == pytest.approx(400, rel=0.05)
    assert list(users.groupby(users.user_id >= 500).uplift.mean()) == pytest.approx(
        [0, 0.4], abs=0.03
    )
    assert queries.reminder_uplift(spark, str(tmp_path), since=at("02-01")).count() == 1
