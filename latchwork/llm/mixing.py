"""Temperature-based source mixing, using only DataFrame operations.

A source's weight is its token share raised to an exponent and normalised: 1 keeps the original proportions and 0 makes
them uniform. Its budget is that fraction of the total token budget. Its documents are hashed into blocks, which are
reshuffled each epoch and consumed until the budget is exhausted.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    xxhash64,
)

from latchwork.operators.joins import lookup_join
from latchwork.operators.ordered import build_ordered_groups, running_sum
from latchwork.sources.scratch import discard, materialize

# Each pass over the sources evaluates every midpoint that the next five bisection steps could need.
_BISECTIONS_PER_PASS = 5
_BISECTION_PASSES = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture.

    Attributes:
        target_entropy: Target entropy of the weights, as a fraction of the entropy of uniform weights. Sources
            whose distribution already exceeds it keep their original proportions.
        max_epochs: Maximum number of passes over a source. Takes precedence over the entropy target and the budget.
        budget_tokens: Size of the mixture in tokens. Defaults to the corpus size.
        block_tokens: Average block size in tokens.
        seed: Seed for block assignment and ordering.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        sizes_valid = (
            self.max_epochs > 0
            and self.block_tokens > 0
            and (self.budget_tokens or 0) >= 0
        )
        if not (sizes_valid and 0 <= self.target_entropy <= 1):
            raise ValueError(f"impossible recipe: {self}")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def compute_source_weights(
    sizes: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add `exponent`, `weight` and `budget` to `sizes`, which has one row per source with positive `source_tokens`.

    The exponent is the smallest value in [0, 1], to within 1e-6, at which the entropy does not exceed its target and no
    source exceeds `max_epochs`. Budgets are rounded down. `sizes` is scanned several times but never collected.
    """
    tokens = col("source_tokens")
    n_sources, total, min_tokens = sizes.agg(
        count("*"), F.sum(tokens), F.min(tokens)
    ).first()
    exponent, norm, budget = 1.0, 1.0, 0
    if n_sources:
        budget = min(
            total if config.budget_tokens is None else config.budget_tokens,
            total * config.max_epochs,
        )
        exponent, norm = _bisect_exponent(sizes, config, n_sources, min_tokens, budget)
    raw_weight = F.pow(tokens, exponent)
    return sizes.withColumns(
        {
            "exponent": lit(exponent),
            "weight": raw_weight / norm,
            "budget": floor(raw_weight * (budget / norm)),
        }
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Resample the rows of `docs` so that each `source` matches its mixture weight.

    `tokens` is a row's token count and defaults to the word count of `text`. These columns are added or replaced:
    `n_tokens`, the source's `weight`, the 0-based `epoch`, `block`, and `position`, the fraction of the source's budget
    consumed before the block. Reading in `position` order maintains the source weights throughout.

    The last block is truncated at a document boundary, so each source is within half a document of its budget. Null is
    treated as a regular source. Rows without tokens are dropped. Rows with the same `doc_id`, `source` and `text` count
    as one large document and are sampled together. The result does not depend on how `docs` is partitioned.
    """
    n_tokens = word_count(col("text")) if tokens is None else tokens.cast("long")
    has_tokens = col("text").rlike(r"\S") if tokens is None else tokens > 0
    rows = docs.where(has_tokens).select(
        struct("*").alias("row"),
        struct("source").alias("origin"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("lot"),
        n_tokens.alias("n_tokens"),
    )
    doc_sizes = materialize(rows.drop("row"))
    source_sizes = materialize(
        doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    source_weights = compute_source_weights(source_sizes, config)

    def assign_blocks(df: DataFrame) -> DataFrame:
        block = pmod("lot", ceil(col("source_tokens") / config.block_tokens))
        return lookup_join(df, source_weights, ["origin"], "inner").withColumn(
            "block", block
        )

    schedule = _schedule_blocks(assign_blocks(doc_sizes), config.seed)
    discard(doc_sizes)
    sampled = lookup_join(
        assign_blocks(rows), schedule, ["origin", "block"], "inner"
    ).where("is_whole OR lot <= last_lot")
    row = col("row")
    for name in ("n_tokens", "weight", "epoch", "block", "position"):
        row = row.withField(name, col(name))
    return sampled.select(row.alias("row")).select("row.*")


def _bisect_exponent(
    sizes: DataFrame,
    config: MixtureConfig,
    n_sources: int,
    min_tokens: int,
    budget: float,
) -> tuple[float, float]:
    """Find the exponent by bisection and return it with its normalising constant, the sum of the sizes raised to it.

    Both the entropy and the maximum epoch count decrease as the exponent increases.
    """
    raw_weight = F.pow("source_tokens", "exponent")
    sums = [
        F.sum(raw_weight).alias("norm"),
        F.sum(raw_weight * log("source_tokens")).alias("moment"),
    ]
    # Floating-point sums depend on summation order, and that rounding error must not decide an exact tie.
    tolerance = 1e-12

    def meets_constraints(exponent: float, norm: float, moment: float) -> bool:
        entropy = math.log(norm) - exponent * moment / norm
        peak_epochs = budget * min_tokens ** (exponent - 1) / norm
        return (
            entropy <= config.target_entropy * math.log(n_sources) + tolerance
            and peak_epochs <= config.max_epochs + tolerance
        )

    low, step = 0.0, 1.0
    for _ in range(_BISECTION_PASSES):
        step /= 2**_BISECTIONS_PER_PASS
        exponents = transform(
            sequence(lit(0), lit(2**_BISECTIONS_PER_PASS)), lambda i: i * step + low
        )
        trials = sorted(
            sizes.withColumn("exponent", explode(exponents))
            .groupBy("exponent")
            .agg(*sums)
            .collect()
        )
        best = next(
            (trial for trial in trials if meets_constraints(*trial)), trials[-1]
        )
        if best.exponent == 0 or not meets_constraints(*best):
            break
        low = best.exponent - step
    return best.exponent, best.norm


def _schedule_blocks(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return one row per scheduled block and `epoch`, with its `position` and a `last_lot` cutoff if not `is_whole`."""
    blocks = doc_sizes.groupBy("origin", "source_tokens", "budget", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    epochs = sequence(lit(0), expr("budget div source_tokens").cast("int"))
    shuffled = blocks.withColumn("epoch", explode(epochs))
    shuffled = materialize(
        shuffled.withColumn("turn", xxhash64(lit(seed), "origin", "epoch", "block"))
    )

    ordered = build_ordered_groups(shuffled, ["origin"], ["epoch", "turn", "block"])
    cumulative = ordered.scan(after=running_sum(col("block_tokens"))).rows
    cumulative = materialize(
        cumulative.withColumn("before", col("after") - col("block_tokens")).where(
            "before < budget"
        )
    )

    last_blocks = cumulative.where("after > budget").selectExpr(
        "origin", "block", "budget - before AS room"
    )
    last_block_docs = lookup_join(
        doc_sizes, last_blocks, ["origin", "block"], "inner"
    ).groupBy("origin", "room", "lot")
    last_block_docs = materialize(
        last_block_docs.agg(F.sum("n_tokens").alias("n_tokens"))
    )
    running_totals = (
        build_ordered_groups(last_block_docs, ["origin"], ["lot"])
        .scan(filled=running_sum(col("n_tokens")))
        .rows
    )
    cutoffs = (
        running_totals.where("2 * filled - n_tokens <= 2 * room")
        .groupBy("origin")
        .agg(F.max("lot").alias("last_lot"))
    )

    schedule = lookup_join(cumulative, cutoffs, ["origin"]).selectExpr(
        "origin",
        "block",
        "epoch",
        "before / budget AS position",
        "after <= budget AS is_whole",
        "last_lot",
    )
    schedule = materialize(schedule)
    discard(shuffled, cumulative, last_block_docs)
    return schedule
