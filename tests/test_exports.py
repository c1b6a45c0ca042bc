import pytest
from pyspark.sql.functions import assert_true, col, isnull

from latchwork.sources.exports import (
    VersionedFolder,
    export_json,
    export_new_rows,
    read_export,
)
from latchwork.sources.tables import CAMPAIGNS, CHECKS, CLICKS, USERS
from latchwork.streaming import metrics
from latchwork.streaming.runner import read_parquet_stream
from tests.support import A, read_json_export, populate_store, make_df, collect_tuples


def test_export_preserves_order_and_null_fields_and_replaces_previous_export(
    spark, tmp_path
):
    export_json(make_df(spark, USERS, [(99,)]), str(tmp_path))
    export_json(
        make_df(spark, USERS, [(2,), (3,), (1,)]).orderBy("user_id"), str(tmp_path)
    )
    assert read_json_export(tmp_path) == [
        dict.fromkeys(USERS.columns) | {"user_id": n} for n in (1, 2, 3)
    ]
    assert sorted(
        collect_tuples(read_export(spark, str(tmp_path), "user_id bigint"))
    ) == [(1,), (2,), (3,)]


def test_failed_export_preserves_previous_export_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    export_json(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="halfway"):
        export_json(
            spark.range(9).where(isnull(assert_true(col("id") < 5, "halfway"))),
            str(tmp_path),
        )
    assert read_json_export(tmp_path) == [{"id": 0}]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_only_one_concurrent_publish_succeeds(spark, tmp_path):
    first_writer = VersionedFolder(spark, str(tmp_path))
    second_writer = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path), "id bigint")
    first_writer.publish(spark.range(1).write.json)
    with pytest.raises(FileExistsError):
        second_writer.publish(spark.range(5).write.json)
    assert collect_tuples(read_export(spark, str(tmp_path), "id bigint")) == [(0,)]


def test_stream_consumes_incremental_table_exports(spark, store, tmp_path):
    feed_paths = {table: str(tmp_path / table.name) for table in (CLICKS, CHECKS)}

    def append_and_refresh_funnel(new_rows):
        populate_store(store, new_rows)
        for table, path in [*feed_paths.items(), *feed_paths.items()]:
            export_new_rows(store.snapshot(), table, path)
        metrics.start_live_funnel(
            store, *(read_parquet_stream(spark, *feed) for feed in feed_paths.items())
        ).awaitTermination()
        return collect_tuples(
            metrics.live_funnel(store.snapshot()),
            "total_clicks",
            "unique_clickers",
            "total_battery_checks",
        )

    assert append_and_refresh_funnel(
        {CAMPAIGNS: [(A,)], CLICKS: [(1, A, 5), (2, A, 5)]}
    ) == [(2, 1, 0)]
    assert append_and_refresh_funnel({CLICKS: [(3, A, 6)], CHECKS: [(1, A, 6, 2)]}) == [
        (3, 2, 1)
    ]
