import ipaddress
import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from latchwork.functions.identifiers import (
    campaign_key,
    is_ip_address,
    parse_integer,
    parse_uuid,
)
from latchwork.functions.instants import (
    DAY,
    elapsed_units,
    format_iso_timestamp,
    parse_instant,
    period_index,
)
from latchwork.functions.json_fields import IS_OBJECT, JsonField, with_json_fields
from latchwork.functions.rates import percent, safe_divide, response_rate
from tests.support import A, at, make_df, collect_tuples


def evaluate(spark, column_fn, inputs) -> dict:
    df = make_df(spark, "text string", [(text,) for text in inputs])
    return dict(collect_tuples(df.select("text", column_fn(col("text")))))


def test_rates_match_decimal_half_up_rounding(spark):
    def round_half_up(value: Decimal) -> float:
        return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))

    pairs = [(n, d) for n in range(60) for d in (1, 3, 8, 32, 160, 800, 2**63 - 1)]
    actual_df = make_df(spark, "n bigint, d bigint", pairs).select(
        percent("n", "d").alias("p"), safe_divide("n", "d").alias("r")
    )
    assert collect_tuples(actual_df) == [
        (round_half_up(Decimal(100 * n) / d), round_half_up(Decimal(n) / d))
        for n, d in pairs
    ]


def test_rates_handle_null_and_non_positive_denominators(spark):
    df = make_df(
        spark, "n bigint, d bigint", [(1, 0), (1, -4), (1, None), (23, 160), (4, 3)]
    )
    actual_df = df.select(
        percent("n", "d").alias("share"), response_rate("n", "d").alias("rate")
    )
    assert collect_tuples(actual_df) == [
        (None, 0),
        (None, 0),
        (None, 0),
        (14.38, 14.38),
        (133.33, 133.33),
    ]


def test_ip_address_validation_matches_standard_library(spark):
    def is_valid(text: str) -> bool:
        try:
            ipaddress.ip_address(text)
        except ValueError:
            return False
        return True

    rng = random.Random(3)
    ipv6_groups = ["1", "ab", "FFFF", "0", "1", "ab", "", "", "12345", "g", "1.2.3.4"]
    octets = ["0", "9", "10", "199", "249", "255", "256", "01", "", "x"]
    candidates = {
        ":".join(rng.choices(ipv6_groups, k=rng.randint(1, 10))) for _ in range(15000)
    }
    candidates |= {
        ".".join(rng.choices(octets, k=rng.randint(3, 5))) for _ in range(1000)
    }
    expected = {text: is_valid(text) for text in candidates}
    assert sum(expected.values()) > 300
    assert evaluate(spark, is_ip_address, candidates) == expected


def test_parse_integer_requires_ascii_digits_within_int64_range(spark):
    valid = {
        "0": 0,
        "-12": -12,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys(
        ["", "+1", " 1", "1\n", "1.0", "1e2", "٣", str(2**63), None]
    )
    assert evaluate(spark, parse_integer, valid | invalid) == valid | invalid


def test_uuid_parsing_lowercases_and_requires_full_match(spark):
    expected = {A.upper(): A, A[:-1]: None, A + "\n": None, A.replace("-", ""): None}
    assert evaluate(spark, parse_uuid, expected) == expected
    assert campaign_key(A.upper()) == A
    with pytest.raises(ValueError, match="UUID"):
        campaign_key("' OR 1=1")


def test_parse_instant_requires_timezone_and_valid_date(spark):
    valid = {
        "2024-02-05T03:15:00+05:30": at("02-04 21:45"),
        "2024-02-29T00:00:00.5Z": at("02-29 00:00:00.500"),
    }
    invalid = dict.fromkeys(
        [
            "2023-02-29T00:00:00Z",
            "2024-02-05T00:00:00",
            "2024-02-05",
            "0000-01-01T00:00:00Z",
        ]
    )
    assert evaluate(spark, parse_instant, valid | invalid) == valid | invalid


def test_format_iso_timestamp_uses_utc_with_millisecond_precision():
    assert (
        format_iso_timestamp(
            datetime(2024, 2, 5, 1, 0, 0, 1999, timezone(timedelta(hours=1)))
        )
        == "2024-02-05T00:00:00.001Z"
    )
    assert format_iso_timestamp(at("02-05")) == "2024-02-05T00:00:00.000Z"


def test_elapsed_units_counts_full_days_and_period_index_floors_before_epoch(spark):
    intervals = [
        (at("02-25 09:00"), at("02-26 08:59:59.999999")),
        (datetime(1969, 12, 31, 23), datetime(1970, 1, 1, 23)),
    ]
    df = make_df(spark, "a timestamp, b timestamp", intervals)
    assert collect_tuples(
        df.select(elapsed_units("a", "b", DAY), period_index("a", DAY))
    ) == [(0, 19778), (1, -1)]


def test_json_fields_preserve_types(spark):
    field = JsonField("a")
    expected = {
        '{"a":7}': (True, False, False, None, 7),
        '{"a":"7"}': (True, False, False, "7", 7),
        '{"a":7.0}': (True, False, False, None, None),
        '{"a":7e0}': (True, False, False, None, None),
        '{"a":0}': (True, False, True, None, 0),
        '{"a":-0.00}': (True, False, True, None, None),
        '{"a":0e3}': (True, False, True, None, None),
        '{"a":"0"}': (True, False, False, "0", 0),
        '{"a":"false"}': (True, False, False, "false", None),
        '{"a":[]}': (True, False, False, None, None),
        '{"a":1,"a":2}': (True, False, False, None, 2),
        ' {"a":null}\n': (True, False, True, None, None),
        '{"A":1,"b":{"a":1}}': (True, True, True, None, None),
    }
    # Synthetic inputs that are not valid JSON objects.
    invalid_documents = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},1',
        '{"a":1}]',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":',
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_documents, (False, True, True, None, None))
    parsed_df = with_json_fields(
        make_df(spark, "text string", [(text,) for text in expected]), "text", field
    )
    actual = collect_tuples(
        parsed_df.select(
            "text",
            IS_OBJECT,
            field.is_absent,
            field.is_blank,
            field.string,
            field.integer,
        )
    )
    assert {row[0]: row[1:] for row in actual} == expected
