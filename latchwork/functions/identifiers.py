"""Parsing and validation of campaign ids, numeric ids and IP addresses in untrusted text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import translate, when

UUID = "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

# IP address grammar from RFC 3986, section 3.2.2.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_IPV6_GROUP = "[0-9a-fA-F]{1,4}"


def _ipv6_tail(num_groups: int) -> str:
    """Build a regex for exactly `num_groups` IPv6 groups. The last two may be written as an IPv4 address."""
    if num_groups < 2:
        return _IPV6_GROUP * num_groups
    return (
        f"(?:{_IPV6_GROUP}:){{{num_groups - 2}}}(?:{_IPV6_GROUP}:{_IPV6_GROUP}|{_IPV4})"
    )


def _ipv6_head(max_groups: int) -> str:
    """Build a regex for at most `max_groups` IPv6 groups."""
    return (
        f"(?:{_IPV6_GROUP}(?::{_IPV6_GROUP}){{0,{max_groups - 1}}})?"
        if max_groups
        else ""
    )


IP_ADDRESS_PATTERN = "|".join(
    [
        _IPV4,
        _ipv6_tail(8),
        *(f"{_ipv6_head(7 - tail)}::{_ipv6_tail(tail)}" for tail in range(8)),
    ]
)


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def lower_hex(text: Column) -> Column:
    """Lowercase hex digits. Avoids `lower`, which spends seconds loading Unicode case tables on every executor."""
    return translate(text, "ABCDEF", "abcdef")


def parse_uuid(text: Column) -> Column:
    """Normalize a hyphenated UUID to lowercase. Return null for any other input."""
    return when(_is_full_match(text, UUID), lower_hex(text))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint. Return null for any other input, including padded text."""
    return when(_is_full_match(text, "-?[0-9]+"), text.try_cast("bigint"))


def is_ip_address(text: Column) -> Column:
    """Check whether `text` is a single IPv4 or IPv6 address with no port, zone or padding."""
    return _is_full_match(text, IP_ADDRESS_PATTERN)


def campaign_key(campaign_id: str) -> str:
    """Normalize a campaign id to its stored lowercase form. Raise `ValueError` if it is not a hyphenated UUID."""
    if not re.fullmatch(UUID, campaign_id):
        raise ValueError(
            f"a campaign id must be a hyphenated UUID, got {campaign_id!r}"
        )
    return campaign_id.lower()
