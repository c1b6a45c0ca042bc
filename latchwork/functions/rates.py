"""Ratios with exact half-up rounding to two decimal places.

Rounding uses integer arithmetic because doubles would round 23 / 160 to 14.37% instead of 14.38%. Arguments are counts
given as column names or SQL expressions, so DataFrames and SQL views can share one definition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _rounded_hundredths_sql(numerator: str, denominator: str, scale: int = 1) -> str:
    num_sql, denom_sql = (
        f"CAST({count} AS DECIMAL(28, 0))" for count in (numerator, denominator)
    )
    return f"IF({denom_sql} > 0, ({200 * scale} * {num_sql} + {denom_sql}) DIV (2 * {denom_sql}), NULL)"


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return expr(_rounded_hundredths_sql(numerator, denominator)) / 100


def percent(part: str, total: str) -> Column:
    """Return `100 * part / total`, or null if `total` is not positive."""
    return expr(_rounded_hundredths_sql(part, total, scale=100)) / 100


def basis_points_sql(event_count: str, sent_count: str) -> str:
    """Build SQL for events per message in whole basis points. The rate is uncapped, and 0 if nothing was sent."""
    return f"COALESCE({_rounded_hundredths_sql(event_count, sent_count, scale=100)}, 0)"


def response_rate_sql(event_count: str, sent_count: str) -> str:
    """Build SQL for events per 100 messages. The rate is uncapped, and 0 if nothing was sent."""
    return f"{basis_points_sql(event_count, sent_count)} / 100"


def response_rate(event_count: str, sent_count: str) -> Column:
    """Return `response_rate_sql` as a column expression."""
    return expr(response_rate_sql(event_count, sent_count))
