"""Filter and projection helpers that control predicate pushdown."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, isnotnull, struct


def all_not_null(*columns: str) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this predicate is pushed down to the scan."""
    return reduce(and_, map(isnotnull, columns))


def with_pushdown_barrier(df: DataFrame, *columns: Column) -> DataFrame:
    """Add `columns` through a generator so later filters cannot be pushed down and recompute them per predicate."""
    return df.select("*", inline(array(struct(*columns))))
