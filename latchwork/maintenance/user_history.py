"""Chronological history of all data stored about each user, for support and data-access requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zip_with,
)

from latchwork.functions.evaluation import all_not_null
from latchwork.operators.joins import union_by_name
from latchwork.operators.ordered import (
    OrderedGroups,
    finer_pieces,
    build_ordered_groups,
    position,
    running_max,
)
from latchwork.session import estimate_partition_count
from latchwork.sources.store import TableSource, read_history
from latchwork.sources.tables import CHECKS, CLICKS, MAPPINGS, SENDS, USERS

# Source table and timestamp column per entry kind. The order breaks ties between entries with equal timestamps.
ENTRY_KINDS = {
    "access": (MAPPINGS, "created_at"),
    "send": (SENDS, "sent_at"),
    "click": (CLICKS, "clicked_at"),
    "check": (CHECKS, "checked_at"),
}
ENTRIES_PER_PAGE = 1000

# The subset of the exported page schema that `summarise_histories` needs.
OUTLINE_SCHEMA = """user_id bigint, page bigint, account struct<email: string>,
    entries array<struct<kind: string, row_id: bigint>>"""


def build_history_pages(
    source: TableSource, page_entries: int = ENTRIES_PER_PAGE
) -> DataFrame:
    """Return each account's full history as numbered pages, keeping documents small even for fleet accounts.

    Page 1 includes the `account`. Each entry has its `entry_no`, `kind` and `row_id`, and the complete source row in
    the field named after its kind.
    """
    accounts = source.read(USERS).select(
        "user_id", lit(False).alias("is_entry"), struct("*").alias("account")
    )
    entries = [
        read_history(source, table).select(
            "user_id",
            lit(True).alias("is_entry"),
            col(time_column).alias("time"),
            lit(kind_index).alias("kind_no"),
            col(table.id_column).alias("row_id"),
            struct("*").alias(kind),
        )
        for kind_index, (kind, (table, time_column)) in enumerate(ENTRY_KINDS.items())
    ]
    # The account row sorts first in each history, which avoids a join to find the users who have an account.
    df = union_by_name([accounts, *entries])
    # A task copies each history four times: into the window's sort and buffer, and the two sorts that collect pages.
    with finer_pieces(source.spark, times=4):
        histories = build_ordered_groups(
            df, ["user_id"], ["is_entry", "time", "kind_no", "row_id"]
        )
    # Two of those sorts hold all of the task's rows at the same time.
    num_partitions = estimate_partition_count(df, copies=2)
    return union_by_name(
        _paginate(subset, page_entries, num_partitions)
        for subset in histories.apart(num_partitions)
    )


def _paginate(
    histories: OrderedGroups, page_entries: int, num_partitions: int
) -> DataFrame:
    numbered = histories.scan(
        place=position(), has_account=running_max(~col("is_entry"))
    ).rows
    paged = (
        numbered.where("has_account")
        .withColumn("entry_no", col("place") - 1)
        .withColumn("page", expr(f"greatest(entry_no - 1, 0) DIV {page_entries} + 1"))
    )
    if histories.is_cut:
        # A page may span two chunks. Aggregating after the shuffle keeps that sort out of the task that holds a chunk.
        paged = paged.repartition(num_partitions, "user_id", "page")

    kind = lit(list(ENTRY_KINDS))[col("kind_no")].alias("kind")
    entry = when(col("is_entry"), struct("entry_no", kind, "row_id", *ENTRY_KINDS))
    return paged.groupBy("user_id", "page").agg(
        first("account", ignorenulls=True).alias("account"),
        sort_array(collect_list(entry)).alias("entries"),
    )


def summarise_histories(pages: DataFrame) -> DataFrame:
    """Summarise `build_history_pages` output per user: entry count, first and last entry, and number of kind changes."""
    first_index, last_index = lit(1), lit(-1)
    kind_changes = zip_with(
        "kinds",
        F.slice("kinds", 2, size("kinds")),
        lambda kind, next_kind: when(kind != next_kind, True),
    )
    flattened = pages.selectExpr(
        "user_id",
        "page",
        "account.email",
        "entries.kind AS kinds",
        "entries.row_id AS row_ids",
    )
    page_summaries = flattened.select(
        "user_id",
        "page",
        struct(
            "email",
            size("kinds").alias("entries"),
            try_element_at("kinds", first_index).alias("first_kind"),
            try_element_at("row_ids", first_index).alias("first_row_id"),
            try_element_at("kinds", last_index).alias("last_kind"),
            try_element_at("row_ids", last_index).alias("last_row_id"),
            size(array_compact(kind_changes)).alias("changes"),
        ).alias("outline"),
    )
    # Also emit each summary under the next page number, to detect kind changes across page boundaries.
    is_current_page = col("ahead") == 0
    with_previous_kind = (
        page_summaries.withColumn("ahead", explode(lit([0, 1])))
        .groupBy("user_id", (col("page") + col("ahead")).alias("page"))
        .agg(
            F.max(when(is_current_page, col("outline"))).alias("outline"),
            F.max(when(~is_current_page, col("outline.last_kind"))).alias(
                "kind_before"
            ),
        )
        .where(all_not_null("outline"))
        .select("user_id", "page", "kind_before", "outline.*")
    )
    return with_previous_kind.groupBy("user_id").agg(
        F.max("email").alias("email"),
        F.sum("entries").alias("entry_count"),
        *(
            min_by(column, "page").alias(column)
            for column in ("first_kind", "first_row_id")
        ),
        *(
            max_by(column, "page").alias(column)
            for column in ("last_kind", "last_row_id")
        ),
        (F.sum("changes") + count_if(col("kind_before") != col("first_kind"))).alias(
            "kind_changes"
        ),
    )
