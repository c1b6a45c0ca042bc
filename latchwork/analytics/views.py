"""The campaign funnel as a SQL view, for analysts who work in `spark.sql`."""

from collections.abc import Sequence

from latchwork.analytics.funnel import CAMPAIGN_COLUMNS, FUNNEL_COUNT_COLUMNS
from latchwork.functions.rates import response_rate_sql
from latchwork.sources.layout import ensure_readable
from latchwork.sources.store import Store, TableFolder, open_source
from latchwork.sources.tables import (
    ARCHIVES,
    CAMPAIGNS,
    CHECKS,
    CLICKS,
    RECIPIENT_KEY,
    Table,
)

FUNNEL_VIEW = "campaign_effectiveness"


def _funnel_sql(campaigns: str, clicks: str, checks: str) -> str:
    campaign_exprs = ", ".join(
        f"CAST({name} AS {CAMPAIGNS.types[name]}) AS {name}"
        for name in CAMPAIGN_COLUMNS
    )
    count_exprs = ", ".join(
        f"COALESCE({name}, 0) AS {name}" for name in FUNNEL_COUNT_COLUMNS
    )
    return f"""
        WITH responders AS (
            SELECT campaign_id, user_id, COUNT_IF(is_click) AS clicks, COUNT_IF(NOT is_click) AS checks
            FROM (
                SELECT campaign_id, user_id, true AS is_click FROM {clicks}
                UNION ALL
                SELECT campaign_id, user_id, false FROM {checks}
            )
            GROUP BY campaign_id, user_id
        ), counts AS (
            SELECT campaign_id,
                   SUM(clicks) AS total_clicks,
                   COUNT(user_id) FILTER (WHERE clicks > 0) AS unique_clickers,
                   SUM(checks) AS total_battery_checks,
                   COUNT(user_id) FILTER (WHERE checks > 0) AS unique_battery_checkers
            FROM responders
            GROUP BY campaign_id
        )
        SELECT *,
               {response_rate_sql("total_clicks", "total_sent")} AS click_through_rate,
               {response_rate_sql("unique_battery_checkers", "total_sent")} AS conversion_rate
        FROM (SELECT {campaign_exprs}, {count_exprs} FROM {campaigns} LEFT JOIN counts USING (campaign_id))
    """


def _file_table_sql(file_format: str, path: str) -> str:
    return f"{file_format}.`{path.replace('`', '``')}`"


def _history_sql(
    source: Store | TableFolder, table: Table, columns: Sequence[str]
) -> str:
    """Build a query that selects `columns` from a table and its archive, resolving the current rows at query time."""
    select_clause = f"SELECT {', '.join(f'CAST({name} AS {table.types[name]}) AS {name}' for name in columns)} FROM"
    if isinstance(source, TableFolder):
        return f"{select_clause} {_file_table_sql('parquet', source.path_of(table))}"

    snapshot, subqueries = source.snapshot(), []
    manifest_sql = f"(SELECT CAST(max_by(content, path) AS STRING) FROM {_file_table_sql('binaryFile', source.manifest_files())})"
    for stored_table in filter(None, (table, ARCHIVES.get(table))):
        table_path = f"{source.root}/{stored_table.name}"
        json_path = f"$.tables.{stored_table.name}"
        ensure_readable(source.spark, stored_table, table_path)
        is_current = (
            f"contains(get_json_object({manifest_sql}, '{json_path}.loads'), load)"
        )
        subqueries.append(
            f"{select_clause} {_file_table_sql('parquet', table_path)} WHERE {is_current}"
        )
        if attached_path := snapshot.attached(stored_table):
            attached_sql = _history_sql(
                open_source(source.spark, attached_path), stored_table, columns
            )
            subqueries.append(
                f"SELECT * FROM ({attached_sql}) WHERE get_json_object({manifest_sql}, '{json_path}.attached') IS NOT NULL"
            )
    return " UNION ALL ".join(subqueries)


def create_funnel_view(source: Store | TableFolder, name: str = FUNNEL_VIEW) -> None:
    """Register the funnel as a temporary view. It is stored as SQL text, so every query reads the current data.

    For a store, the view selects the loads listed in the latest manifest, regardless of which process wrote them. It
    only needs to be recreated after other tables are attached to the store.
    """
    columns_by_table = {
        CAMPAIGNS: CAMPAIGN_COLUMNS,
        CLICKS: RECIPIENT_KEY,
        CHECKS: RECIPIENT_KEY,
    }
    relations = [
        f"({_history_sql(source, table, columns)})"
        for table, columns in columns_by_table.items()
    ]
    source.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {_funnel_sql(*relations)}"
    )
