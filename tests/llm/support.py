"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po qua ri so tu ve wi xo zu".split()

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """row document place line key score predicted label fingerprint component_id words hash origin lot block
    turn weight leaks item_id coverage terms lang_pred shard node payload content holder others""".split()


def table(spark, schema: str, rows, clashing: bool = False) -> DataFrame:
    """Create a three-partition DataFrame from `rows`, adding any missing `CONFLICTING_COLUMNS` if `clashing` is set."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    df = spark.createDataFrame(arrow_table, schema).repartition(3)
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return df.withColumns(extra_columns) if clashing else df


def random_text(rng: random.Random, num_words: int, syllables=SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def add_typos(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abcé😀"
) -> str:
    """Apply `num_edits` random insertions, deletions or substitutions to `text`."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        inserted, num_deleted = rng.choice(
            [(rng.choice(alphabet), 0), ("", 1), (rng.choice(alphabet), 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, preserving duplicates."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row.values()) for row in selected_df.toArrow().to_pylist())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
