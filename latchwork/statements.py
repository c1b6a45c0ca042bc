"""Reference SQL for the named queries.

Each statement is stored in the `sql` directory of its query's package and runs on DuckDB, with the tables registered
under their names. The statements are written for clarity rather than speed, and the tests validate the Spark jobs
against them. A `{{name}}` placeholder expands to another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the SQL statement `name`, recursively expanding its subquery placeholders."""
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: f"(\n{load_statement(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
