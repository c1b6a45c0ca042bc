"""Reminder suppression: frequency capping, holdout groups and a Bloom filter of recent sends."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import in_time_range
from latchwork.operators.numbering import assign_row_numbers
from latchwork.sources.scratch import materialize
from latchwork.sources.tables import USER_LOCK_KEY

# Users with this many messages or more share the last stratum of the holdout sample.
MAX_STRATUM = 3

# Five pairs with five bits each in a 64-bit word give under 1% false positives, for at most 3.2 stored bytes per pair.
PAIRS_PER_WORD = 5
BITS_PER_PAIR = 5
MIN_WORDS = 1024


def _filter_recent_sends(sends: DataFrame, as_of: datetime, days: int) -> DataFrame:
    return sends.where(in_time_range("sent_at", as_of - timedelta(days=days), as_of))


def frequency_cap(
    audience: DataFrame, sends: DataFrame, as_of: datetime, days: int = 28, cap: int = 4
) -> DataFrame:
    """Flag audience rows as `suppressed` if `cap` or more campaigns reminded the user-lock pair in the last `days`."""
    recent = (
        _filter_recent_sends(sends, as_of, days)
        .where(all_not_null("campaign_id"))
        .groupBy(*USER_LOCK_KEY)
        .agg(
            count_distinct("campaign_id").alias("recent_campaigns"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    capped = audience.join(recent, USER_LOCK_KEY, "left").fillna(
        0, ["recent_campaigns"]
    )
    return capped.withColumn("suppressed", col("recent_campaigns") >= cap)


def assign_holdout(
    audience: DataFrame, percent: int = 10, seed: str = "holdout"
) -> DataFrame:
    """Return one row per audience user, with `held_out` true for exactly `percent` of every stratum, rounded half-up.

    Users are stratified by message count and ordered by a hash of `seed` and their ID, so the sample is
    deterministic and a new seed gives an independent one.
    """
    users = audience.groupBy("user_id").agg(count("*").alias("message_count"))
    users = users.withColumn(
        "stratum", least("message_count", lit(MAX_STRATUM)).cast("int")
    )
    ranked, _ = assign_row_numbers(
        users, ["stratum", xxhash64(lit(seed), "user_id"), "user_id"], "place"
    )

    held_out, offset = lit(False), 0
    for _, size in sorted(ranked.groupBy("stratum").count().collect()):
        held_out |= col("place").between(
            offset + 1, offset + (size * percent + 50) // 100
        )
        offset += size
    return ranked.withColumn("held_out", held_out).drop("place")


def _bloom_word_and_mask(word_count: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a row's user-lock pair."""
    mask_hash = xxhash64(lit("bits"), *USER_LOCK_KEY)
    mask = lit(0)
    for i in range(BITS_PER_PAIR):
        bit_index = shiftright(mask_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return pmod(xxhash64(*USER_LOCK_KEY), lit(word_count)), mask


def build_recent_filter(sends: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Build a blocked Bloom filter of the user-lock pairs reminded in the last `days`.

    The filter is a table with one row per nonzero 64-bit word, so it can be built and probed in parallel at any size.
    """
    pairs = materialize(
        _filter_recent_sends(sends, as_of, days).select(*USER_LOCK_KEY).distinct()
    )
    word_count = max(MIN_WORDS, pairs.count() // PAIRS_PER_WORD)
    word_index, mask = _bloom_word_and_mask(word_count)
    bloom_filter = pairs.groupBy(word_index.alias("word_no")).agg(
        bit_or(mask).alias("bits")
    )
    return bloom_filter.withColumn("word_count", lit(word_count)).sortWithinPartitions(
        "word_no"
    )


def probe_recent_filter(bloom_filter: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `maybe_recent` to user-lock `pairs`, with no false negatives and a false positive rate under 1%."""
    first_row = bloom_filter.select("word_count").first()
    word_index, mask = _bloom_word_and_mask(
        first_row["word_count"] if first_row else MIN_WORDS
    )
    joined = pairs.withColumn("word_no", word_index).join(
        bloom_filter, "word_no", "left"
    )
    return joined.select(
        *pairs.columns,
        col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_recent")
    )
