"""Column expression helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, lit, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise recompute it on every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def bit_mask(position: Column) -> Column:
    """Return a long with only the bit at `position` modulo 64 set."""
    return call_function("shiftleft", lit(1).cast("long"), position)


def document_key() -> Column:
    """Return a sortable key that identifies a document even if `doc_id` is null or shared by different texts."""
    return struct("doc_id", F.hash("text").alias("variant"))
