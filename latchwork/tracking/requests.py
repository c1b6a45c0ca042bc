"""Parse and validate the request logs of the two tracking endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract, when

from latchwork.functions.evaluation import with_pushdown_barrier
from latchwork.functions.identifiers import UUID, is_ip_address, lower_hex, parse_uuid
from latchwork.functions.json_fields import JsonField, with_json_fields
from latchwork.operators.joins import flag_existing_keys, flag_unique_key_matches
from latchwork.targeting.messages import CLICK_ROUTE

MISSING_PARAMETER = "missing_parameter"
INVALID_VALUE = "invalid_value"
UNKNOWN_REFERENCE = "unknown_reference"
NOTIFICATION_NOT_FOUND = "notification_not_found"

# Matches a tracking path case-insensitively. Allows text after the user ID, one trailing slash and a query string.
CLICK_PATH_PATTERN = rf"(?i)\A{CLICK_ROUTE}/({UUID})/([+-]?[0-9]++)[^/?]*+/?(?:\?|\z)"

CAMPAIGN_ID_FIELD = JsonField("campaignId")
USER_ID_FIELD = JsonField("userId")
LOCK_ID_FIELD = JsonField("lockId")


def parse_clicks(requests: DataFrame) -> DataFrame:
    """Add `campaign_id`, `user_id`, `ip_address` and `reject_reason` to raw click requests.

    `forwarded_for` takes precedence over `remote_addr`. A missing IP address is allowed; an invalid one is rejected.
    """
    empty_str = lit("")
    campaign_id, user_id = (
        regexp_extract("path", CLICK_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = with_pushdown_barrier(
        requests,
        lower_hex(campaign_id).alias("campaign_id"),
        user_id.try_cast("bigint").alias("user_id"),
        coalesce(
            nullif("forwarded_for", empty_str), nullif("remote_addr", empty_str)
        ).alias("ip_address"),
    )
    is_invalid = col("user_id").isNull() | ~is_ip_address(col("ip_address"))
    return parsed.withColumns(
        {
            "campaign_id": nullif("campaign_id", empty_str),
            "reject_reason": when(is_invalid, INVALID_VALUE),
        }
    )


def reject_unknown_references(
    df: DataFrame, campaigns: DataFrame, users: DataFrame
) -> DataFrame:
    """Reject otherwise valid rows that reference an unknown user or campaign. The campaign is optional."""
    flagged = flag_existing_keys(df, users, ["user_id"], "has_user")
    is_known = col("has_user")
    if "campaign_id" in df.columns:
        flagged = flag_unique_key_matches(
            flagged, campaigns, ["campaign_id"], "has_campaign"
        )
        is_known &= col("has_campaign") | col("campaign_id").isNull()
    reason = coalesce("reject_reason", when(~is_known, UNKNOWN_REFERENCE))
    return flagged.withColumn("reject_reason", reason).select(*df.columns)


def validate_checks(requests: DataFrame) -> DataFrame:
    """Add `campaign_id`, `user_id`, `lock_id` and `reject_reason` to raw battery-check requests."""
    ids = {
        "campaign_id": parse_uuid(CAMPAIGN_ID_FIELD.string),
        "user_id": USER_ID_FIELD.integer,
        "lock_id": LOCK_ID_FIELD.integer,
    }
    is_missing = (
        CAMPAIGN_ID_FIELD.is_blank | USER_ID_FIELD.is_blank | LOCK_ID_FIELD.is_blank
    )
    is_invalid = (
        col("campaign_id").isNull() | col("user_id").isNull() | col("lock_id").isNull()
    )
    reason = when(is_missing, MISSING_PARAMETER).when(is_invalid, INVALID_VALUE)
    parsed = with_json_fields(
        requests, "body", CAMPAIGN_ID_FIELD, USER_ID_FIELD, LOCK_ID_FIELD
    ).withColumns(ids)
    return parsed.select(*requests.columns, *ids, reason.alias("reject_reason"))


def get_valid_checks(requests: DataFrame) -> DataFrame:
    """Return the parsed, deduplicated battery-check requests that pass validation."""
    valid = validate_checks(requests).where(col("reject_reason").isNull())
    return valid.select(
        "request_id", "campaign_id", "user_id", "lock_id", "received_at"
    ).distinct()
