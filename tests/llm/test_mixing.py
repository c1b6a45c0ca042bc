import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from latchwork.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from latchwork.operators.ordered import CHUNK_ROWS_SETTING
from tests.llm.support import DOCS_SCHEMA, collect_sorted, table
from tests.support import executed_plans, settings

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"
SOURCE_SIZES = [10, 1_000, 5_000, 94_000]


def compute_weights(spark, sizes: list[int], **config_kwargs) -> list[tuple]:
    sources_df = table(spark, "source int, source_tokens long", enumerate(sizes))
    return collect_sorted(
        compute_source_weights(sources_df, MixtureConfig(**config_kwargs)),
        "source_tokens",
        "exponent",
        "weight",
        "budget",
    )


def test_exponent_achieves_target_entropy(spark):
    rows = compute_weights(spark, SOURCE_SIZES, target_entropy=0.8, max_epochs=1e6)
    exponent = rows[0][1]
    weights = [row[2] for row in rows]
    assert weights == pytest.approx(
        [
            size**exponent / sum(n**exponent for n in SOURCE_SIZES)
            for size in SOURCE_SIZES
        ]
    )
    assert -sum(
        weight * math.log(weight, len(SOURCE_SIZES)) for weight in weights
    ) == pytest.approx(0.8, abs=1e-5)


def test_max_epochs_takes_precedence(spark):
    assert compute_weights(spark, SOURCE_SIZES, max_epochs=4)[0][2] * sum(
        SOURCE_SIZES
    ) / 10 == pytest.approx(4, abs=1e-4)
    assert [
        row[3]
        for row in compute_weights(
            spark, SOURCE_SIZES, max_epochs=2, budget_tokens=10**9
        )
    ] == [2 * n for n in SOURCE_SIZES]


def test_source_weight_boundary_cases(spark):
    assert [row[3] for row in compute_weights(spark, [99, 100, 100])] == [99, 100, 100]
    assert [
        row[2] for row in compute_weights(spark, [50, 150], target_entropy=1)
    ] == pytest.approx([0.5, 0.5], abs=1e-5)
    assert [row[2:] for row in compute_weights(spark, [7])] == [(1.0, 7)]


def test_mixture_samples_evenly_to_each_budget_regardless_of_partitioning(spark):
    rng = random.Random(1)
    config = MixtureConfig(block_tokens=300)
    sources = rng.choices(["hot", "a", "b", None], [80, 10, 6, 4], k=1500)
    rows = [
        (n, "word " * rng.randint(1, 40), source) for n, source in enumerate(sources)
    ]
    with executed_plans(spark) as plans:
        mixture_df = mix_sources(table(spark, DOCS_WITH_SOURCE_SCHEMA, rows), config)
        samples = mixture_df.toArrow().to_pylist()
    assert plans and not [
        plan
        for plan in plans
        if "EvalPython" in plan or "InArrow" in plan or "InPandas" in plan
    ]

    total_tokens = sum(len(text.split()) for _, text, _ in rows)
    samples_per_doc = Counter(sample["doc_id"] for sample in samples)
    assert len({(sample["doc_id"], sample["epoch"]) for sample in samples}) == len(
        samples
    )
    for source in set(sources):
        source_samples = [sample for sample in samples if sample["source"] == source]
        budget = source_samples[0]["weight"] * total_tokens
        counts = {
            samples_per_doc[n] for n, _, doc_source in rows if doc_source == source
        }
        assert sum(sample["n_tokens"] for sample in source_samples) == pytest.approx(
            budget, abs=21
        )
        assert sum(
            sample["n_tokens"] for sample in source_samples if sample["position"] < 0.5
        ) == pytest.approx(budget / 2, abs=700)
        assert (
            max(counts) - min(counts) <= 1
            and (max(counts) == 1) == (source == "hot")
            and max(counts) <= 4
        )
    with settings(spark, {CHUNK_ROWS_SETTING: "5"}):
        assert collect_sorted(
            mix_sources(
                table(spark, DOCS_WITH_SOURCE_SCHEMA, rows[::-1]).repartition(7), config
            )
        ) == collect_sorted(mixture_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, "y"),
        (3, " \n", "z"),
        (4, "w " * 10**5, "x"),
    ]
    mixture_df = mix_sources(table(spark, DOCS_WITH_SOURCE_SCHEMA, rows, clashing=True))
    assert collect_sorted(
        mixture_df, "doc_id", "n_tokens", "weight", "epoch", "lot"
    ) == [
        (doc_id, tokens, 1.0, 0, "extra")
        for doc_id, tokens in [(None, 1), (1, 2), (1, 2), (4, 10**5)]
    ]


def test_accepts_custom_token_count_column(spark):
    docs_df = table(
        spark,
        f"{DOCS_WITH_SOURCE_SCHEMA}, size int",
        [(n, None, "x", 10) for n in range(10)] + [(10, "a", "x", None)],
    )
    assert (
        mix_sources(docs_df, MixtureConfig(budget_tokens=250), col("size")).count()
        == 25
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert mix_sources(table(spark, DOCS_WITH_SOURCE_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError):
        MixtureConfig(target_entropy=1.5)
