"""Many-to-one joins that let adaptive query execution (AQE) split skewed partitions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit


def order_keys_for_sort(keys: Sequence[str]) -> list[str]:
    """Reverse `keys`, given from lowest to highest cardinality, for faster sorting.

    Spark compares full rows only when the first key's 8-byte sort prefix ties, as it does for all rows of a campaign.
    """
    return list(reversed(keys))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: bool = True,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that has one or a few rows per join key.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise it shuffles both sides and splits the skewed
    partitions of `df`, but only if both sides come directly from a shuffle. A `lookup_df` just aggregated by `keys`
    would reuse that partitioning and prevent the split, so joining on the equivalent `greatest(key, key)` forces a
    separate shuffle. If `df` also has only a few rows per key, pass `hot=False` to skip that shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in order_keys_for_sort(keys)}
    condition = [
        col(key) == (greatest(alias, alias) if hot else col(alias))
        for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], hot: bool = True
) -> DataFrame:
    """Return the rows of `df` whose `keys` exist in `other_df`. Null keys never match."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi", hot)


def anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], hot: bool = True
) -> DataFrame:
    """Return the rows of `df` whose `keys` do not exist in `other_df`."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti", hot)


def flag_unique_key_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    hot: bool = True,
) -> DataFrame:
    """Add a boolean `flag_column` marking rows whose `keys` exist in `lookup_df`, which must be unique on `keys`."""
    flagged_keys_df = lookup_df.select(*keys, lit(True).alias(flag_column))
    return lookup_join(df, flagged_keys_df, keys, hot=hot).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def flag_matches(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    hot: bool = True,
) -> DataFrame:
    """Flag matches like `flag_unique_key_matches`, deduplicating the `keys` of `other_df` first."""
    return flag_unique_key_matches(
        df, other_df.select(*keys).distinct(), keys, flag_column, hot
    )


def flag_existing_keys(
    batch_df: DataFrame, target_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag matches like `flag_unique_key_matches`, for a `target_df` that may be much larger than `batch_df`.

    An outer join cannot broadcast its preserved side, so even a tiny batch would shuffle the entire target. Instead, a
    small batch is broadcast in a semi join to filter the target first. This reads `batch_df` twice.
    """
    return flag_unique_key_matches(
        batch_df, semi_join(target_df, batch_df, keys), keys, flag_column
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null.

    A union followed by one aggregation replaces a chain of joins with a single shuffle and map-side aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
