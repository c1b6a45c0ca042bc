"""Validate typed rows and queued write payloads against database-style column constraints."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, length, when

from latchwork.functions.identifiers import is_ip_address, parse_uuid
from latchwork.functions.instants import parse_instant
from latchwork.functions.json_fields import IS_OBJECT, JsonField, with_json_fields

BAD_TYPE = "bad_type"
NULL_VALUE = "null_value"
TOO_LONG = "too_long"


@dataclass(frozen=True)
class ColumnRule:
    """Constraints for a single column. In a payload, its value must be a string, null or absent.

    Attributes:
        name: Name of the column and of its source field in the payload.
        parse: Converts a string to the column's type, returning null for invalid input.
        max_length: Maximum string length in code points.
        required: Whether the column is non-nullable.
        default: SQL expression evaluated against the write when the field is absent. An explicit null stays null.
    """

    name: str
    parse: Callable[[Column], Column] | None = None
    max_length: int | None = None
    required: bool = False
    default: str = "NULL"


# Constraints and defaults for the six relational tables, excluding their ids.
USER_RULES = (
    ColumnRule("name", max_length=255),
    ColumnRule("email", max_length=255),
    ColumnRule("created_at", parse=parse_instant, default="queued_at"),
)
MAPPING_RULES = (ColumnRule("fcm_id", max_length=255),)
SEND_RULES = (
    ColumnRule("campaign_id", parse=parse_uuid),
    ColumnRule("fcm_id", max_length=255, required=True),
    ColumnRule("sent_at", parse=parse_instant, default="queued_at"),
    ColumnRule("status", max_length=20, default="'sent'"),
)
CAMPAIGN_RULES = (
    ColumnRule("campaign_id", parse=parse_uuid, required=True),
    ColumnRule("campaign_type", max_length=50, required=True),
    ColumnRule(
        "threshold_days", parse=lambda value: value.try_cast("int"), required=True
    ),
    ColumnRule("status", max_length=20, default="'pending'"),
)
CLICK_RULES = (
    ColumnRule("campaign_id", parse=parse_uuid),
    ColumnRule("ip_address", parse=lambda text: when(is_ip_address(text), text)),
)
CHECK_RULES = (ColumnRule("campaign_id", parse=parse_uuid),)


def get_reject_reason(
    rules: Sequence[ColumnRule], required_ids: Sequence[str] = ()
) -> Column:
    """Return the first reject reason for a row with the columns in `rules`, or null if the row is valid."""
    violations = {
        BAD_TYPE: [
            isnotnull(rule.name) & rule.parse(col(rule.name)).isNull()
            for rule in rules
            if rule.parse
        ],
        NULL_VALUE: [
            isnull(name)
            for name in (*required_ids, *(rule.name for rule in rules if rule.required))
        ],
        TOO_LONG: [
            length(rule.name) > rule.max_length
            for rule in rules
            if rule.max_length is not None
        ],
    }
    return _get_first_violation(violations)


def _get_first_violation(violations: Mapping[str, Sequence[Column]]) -> Column:
    return coalesce(
        *(
            when(reduce(or_, conditions), reason)
            for reason, conditions in violations.items()
            if conditions
        )
    )


def conform_writes(
    writes: DataFrame, rules: Sequence[ColumnRule], required_ids: Sequence[str] = ()
) -> DataFrame:
    """Parse each write's `payload` into one typed column per rule, and add the first applicable `reject_reason`.

    `required_ids` lists top-level columns of `writes` that must not be null.
    """
    fields = [JsonField(rule.name) for rule in rules]
    typed_columns = {}
    violations = {
        BAD_TYPE: [~col(IS_OBJECT)],
        NULL_VALUE: [isnull(name) for name in required_ids],
        TOO_LONG: [],
    }
    for rule, field in zip(rules, fields):
        typed_value = rule.parse(field.string) if rule.parse else field.string
        typed_columns[rule.name] = when(field.is_absent, expr(rule.default)).otherwise(
            typed_value
        )
        violations[BAD_TYPE].append(
            ~field.is_optional_string | (field.string.isNotNull() & isnull(rule.name))
        )
        if rule.required:
            violations[NULL_VALUE].append(isnull(rule.name))
        if rule.max_length is not None:
            violations[TOO_LONG].append(length(field.string) > rule.max_length)

    parsed = with_json_fields(writes, "payload", *fields).withColumns(typed_columns)
    return parsed.select(
        *writes.columns,
        *typed_columns,
        _get_first_violation(violations).alias("reject_reason")
    )
