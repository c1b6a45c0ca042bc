import time

import pytest

from latchwork.session import configure, run_concurrently

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def test_configure_enforces_required_settings_and_applies_defaults_only_when_unset(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, "77")
    configure(session)
    assert (
        session.conf.get("spark.sql.session.timeZone"),
        session.conf.get(SHUFFLE_PARTITIONS_SETTING),
    ) == ("UTC", "77")

    session.conf.unset(SHUFFLE_PARTITIONS_SETTING)
    assert configure(session).conf.get(SHUFFLE_PARTITIONS_SETTING) == str(
        spark.sparkContext.defaultParallelism
    )


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    results = []

    def slow_action():
        time.sleep(0.2)
        results.append(spark.range(3).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_action])
    assert results == [3]
