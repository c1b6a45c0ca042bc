"""Hamming distance similarity join on 64-bit fingerprints using anchor points.

Follows Afrati et al., "Fuzzy Joins Using MapReduce" (ICDE 2012). Anchors are the codewords of a covering code, here the
binary Golay code on 23-bit blocks. The code is perfect: every block has exactly one codeword within the covering radius
of 3, called its home anchor. Each fingerprint is replicated to every anchor within that radius plus the threshold,
which includes the home anchors of all its neighbours, and is compared with the fingerprints assigned to those anchors.

One block has 4,096 anchors. Larger inputs use the product code on two or three blocks (4,096^2 or 4,096^3 anchors).
"""

import operator
from functools import reduce
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

from latchwork.operators.joins import lookup_join
from latchwork.sources.scratch import materialize

BLOCK_BITS = 23
CHECK_BITS = 11
COVERING_RADIUS = 3
# The generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101

# At this threshold the broadcast offset table has 390,656 rows, and each block is already replicated to 191 anchors.
MAX_THRESHOLD = 4
MAX_BUCKET_SIZE = 512

_ANCHORS_PER_BLOCK = 1 << (BLOCK_BITS - CHECK_BITS)
_MAX_BLOCKS = 3


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
    num_blocks: int | None = None,
) -> DataFrame:
    """Return (`node`, `parent`) edges with the same connected components as linking all pairs within `max_distance`.

    Every edge has `parent <= node`. `fingerprints` must have one non-null `id` per distinct non-null `fingerprint`, and
    is read several times. Skewed anchors, with more than `max_bucket_size` assigned fingerprints, are handled without
    pairwise comparison. `num_blocks` is chosen from the input size by default. Neither setting affects the components.
    """
    if not 0 <= max_distance <= MAX_THRESHOLD:
        raise ValueError(
            f"the distance must lie between 0 and {MAX_THRESHOLD}, not {max_distance}"
        )
    num_blocks = num_blocks or _choose_block_count(
        fingerprints.count(), max_bucket_size
    )
    assignments = _replicate_to_anchors(fingerprints, num_blocks, 0)
    replicas = _replicate_to_anchors(fingerprints, num_blocks, max_distance)

    skewed_anchors = materialize(
        assignments.groupBy("anchor")
        .count()
        .where(col("count") > max_bucket_size)
        .select("anchor")
    )
    candidates = lookup_join(assignments, skewed_anchors, ["anchor"], "left_anti").toDF(
        "parent", "resident", "anchor"
    )
    is_close = bit_count(col("fingerprint").bitwiseXOR(col("resident"))) <= max_distance
    matches = lookup_join(replicas, candidates, ["anchor"], "inner").where(
        is_close & (col("parent") < col("id"))
    )
    edges = matches.select(col("id").alias("node"), "parent")
    if skewed_anchors.isEmpty():
        return edges
    skewed_rows = materialize(
        lookup_join(replicas, skewed_anchors, ["anchor"], "left_semi")
        .drop("anchor")
        .distinct()
    )
    return edges.unionByName(_build_midpoint_edges(skewed_rows, max_distance))


def _choose_block_count(num_fingerprints: int, max_bucket_size: int) -> int:
    """Return the fewest blocks, up to `_MAX_BLOCKS`, that keep the average anchor bucket at most 25% full."""
    valid_counts = (
        n
        for n in range(1, _MAX_BLOCKS)
        if 4 * num_fingerprints <= max_bucket_size * _ANCHORS_PER_BLOCK**n
    )
    return next(valid_counts, _MAX_BLOCKS)


def _hamming_ball(num_bits: int, radius: int) -> list[int]:
    """Return all `num_bits`-bit integers with at most `radius` bits set."""
    return [
        sum(bits)
        for weight in range(radius + 1)
        for bits in combinations([1 << i for i in range(num_bits)], weight)
    ]


def _syndrome(block: Column) -> Column:
    """Compute `block` modulo the generator polynomial. Blocks that differ by a codeword have the same syndrome."""
    remainders = [1]
    while len(remainders) < BLOCK_BITS:
        shifted = remainders[-1] << 1
        remainders.append(
            shifted ^ GENERATOR_POLYNOMIAL if shifted >> CHECK_BITS else shifted
        )
    parity_masks = [
        sum((remainder >> row & 1) << i for i, remainder in enumerate(remainders))
        for row in range(CHECK_BITS)
    ]
    parities = (
        bit_count(block.bitwiseAND(mask)).bitwiseAND(1) for mask in parity_masks
    )
    return reduce(
        operator.add, (shiftleft(parity, row) for row, parity in enumerate(parities))
    )


def _build_syndrome_offsets(spark: SparkSession, threshold: int) -> DataFrame:
    """Map each `syndrome` to every XOR `offset` that yields a codeword, with its `excess` over the covering radius."""
    offsets = spark.createDataFrame(
        pa.table({"offset": _hamming_ball(BLOCK_BITS, COVERING_RADIUS + threshold)})
    )
    excess = greatest(bit_count("offset") - COVERING_RADIUS, lit(0))
    return offsets.select(
        "offset", _syndrome(col("offset")).alias("syndrome"), excess.alias("excess")
    )


def _replicate_to_anchors(
    fingerprints: DataFrame, num_blocks: int, threshold: int
) -> DataFrame:
    """Replicate each fingerprint to every `anchor` whose excess distance, summed over blocks, is within `threshold`."""
    offsets = broadcast(
        materialize(_build_syndrome_offsets(fingerprints.sparkSession, threshold))
    )
    replicas = fingerprints.select(
        "id", "fingerprint", lit(0).cast("long").alias("anchor"), lit(0).alias("spent")
    )
    for block_idx in range(num_blocks):
        block = shiftrightunsigned("fingerprint", block_idx * BLOCK_BITS).bitwiseAND(
            (1 << BLOCK_BITS) - 1
        )
        # The data bits above the check bits uniquely identify a codeword.
        anchor = col("anchor") * _ANCHORS_PER_BLOCK + shiftright(
            block.bitwiseXOR(col("offset")), CHECK_BITS
        )
        total_excess = col("spent") + col("excess")
        in_range = (
            replicas.withColumn("syndrome", _syndrome(block))
            .join(offsets, "syndrome")
            .where(total_excess <= threshold)
        )
        replicas = in_range.select(
            "id", "fingerprint", anchor.alias("anchor"), total_excess.alias("spent")
        )
    return replicas.drop("spent")


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges for a dense cluster of fingerprints in linear time, treating every 64-bit value as an anchor.

    Two fingerprints match if and only if some midpoint is within ceil(max_distance / 2) of one and within
    floor(max_distance / 2) of the other. Every fingerprint within a midpoint's larger radius therefore matches the one
    with the minimum id within its smaller radius, and is linked only to that one.
    """

    def expand_midpoints(radius: int) -> DataFrame:
        masks_sql = ", ".join(
            f"{mask - (mask >> 63 << 64)}L" for mask in _hamming_ball(64, radius)
        )
        exploded = fingerprints.select(
            "id", "fingerprint", explode(expr(f"array({masks_sql})")).alias("flip")
        )
        return exploded.select(
            "id", col("fingerprint").bitwiseXOR(col("flip")).alias("midpoint")
        )

    min_ids = (
        expand_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("id").alias("least"))
    )
    matches = lookup_join(
        expand_midpoints((max_distance + 1) // 2), min_ids, ["midpoint"], "inner"
    ).where("id != least")
    return matches.select(
        greatest("id", "least").alias("node"), least("id", "least").alias("parent")
    )
