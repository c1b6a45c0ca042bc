import random

import numpy as np
import pyarrow as pa
import pytest

from latchwork.llm.additive_model import fit_additive_model
from latchwork.llm.quality import drop_low_quality, fit_quality_model, score_quality
from latchwork.llm.text_features import FEATURES, extract_text_features
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    random_text,
    collect_sorted,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def random_labelled_text(rng: random.Random) -> tuple[str, int]:
    """Generate synthetic prose (label 1) or one of three kinds of low-quality text (label 0)."""
    words = random_text(rng, rng.randint(20, 200)).split()
    low_quality_texts = [
        "### ".join(words),
        " ".join(words).upper(),
        " ".join(word for word in words[:9] for _ in range(12)),
    ]
    return (
        (rng.choice(low_quality_texts), 0)
        if rng.random() < 0.3
        else (" ".join(words).capitalize() + ".", 1)
    )


def test_features_match_hand_computed_values():
    features, *empty_text_features = extract_text_features(
        pa.array(["Go gö gö 42.\n\n#long\n#long", None, ""])
    )
    assert dict(zip(FEATURES, features, strict=True)) == pytest.approx(
        {
            "lower_case_share": 13 / 25,
            "upper_case_share": 1 / 25,
            "digit_share": 2 / 25,
            "white_space_share": 6 / 25,
            "punctuation_share": 1 / 25,
            "symbol_share": 2 / 25,
            "words": 6,
            "mean_word_bytes": 3,
            "short_word_share": 4 / 6,
            "distinct_word_share": 4 / 6,
            "stuttered_word_share": 2 / 6,
            "top_word_share": 2 / 6,
            "mean_line_bytes": 8,
            "distinct_line_share": 2 / 3,
            "sentence_line_share": 1 / 3,
        }
    )
    assert not np.any(empty_text_features)


def test_additive_model_learns_nonlinear_main_effect_and_pairwise_interaction():
    train, test = np.random.default_rng(1).uniform(-1, 1, (2, 4000, 4))

    def evaluate_accuracy(label_fn, pairs: int) -> float:
        model = fit_additive_model(train, label_fn(train).astype(int), pairs=pairs)
        assert sum(table.ndim == 2 for table in model.tables.values()) == pairs
        return np.mean((model.probabilities(test) > 0.5) == label_fn(test))

    def has_opposite_signs(features: np.ndarray) -> np.ndarray:
        return features[:, 1] * features[:, 3] < 0

    assert (
        evaluate_accuracy(lambda features: np.abs(features[:, 0]) < 0.4, pairs=0) > 0.98
    )
    assert (
        evaluate_accuracy(has_opposite_signs, pairs=0)
        < 0.6
        < 0.95
        < evaluate_accuracy(has_opposite_signs, pairs=1)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts, labels = zip(*(random_labelled_text(rng) for _ in range(600)), (None, 0))
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        [*enumerate(texts), (0, texts[0]), (None, "no id")],
        clashing=True,
    )
    labels = table(
        spark,
        LABELS_SCHEMA,
        [*enumerate(labels), (9999, 1), (None, 1), (5, None)],
        clashing=True,
    )
    return fit_quality_model(docs_df, labels, max_examples=400)


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(2)
    texts, labels = zip(*(random_labelled_text(rng) for _ in range(300)))
    predictions = collect_sorted(
        score_quality(table(spark, DOCS_SCHEMA, enumerate(texts)), model),
        "doc_id",
        "predicted",
        "score",
    )
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted, _ in predictions])
        >= 0.98
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, predicted, score in predictions
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    high_quality_text = random_text(random.Random(3), 150).capitalize() + "."
    rows = [
        (None, high_quality_text),
        (1, high_quality_text),
        (1, high_quality_text),
        (2, None),
        (3, ""),
        (4, high_quality_text + " A###" * 10**5),
    ]
    docs_df = table(spark, DOCS_SCHEMA, rows, clashing=True)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ] and collect_sorted(filtered_df, "doc_id") == [(None,), (1,), (1,)]
    assert collect_sorted(
        score_quality(docs_df, model).where("doc_id IN (2, 3)"), "score"
    ) == [(0.0,), (0.0,)]


def test_model_without_training_data_keeps_all_texts_containing_words(spark):
    model = fit_quality_model(
        table(spark, DOCS_SCHEMA, []), table(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted(
        drop_low_quality(table(spark, DOCS_SCHEMA, [(1, "A###"), (2, "#")]), model)
    ) == [(1, "A###")]
    assert score_quality(table(spark, DOCS_SCHEMA, []), model).isEmpty()
