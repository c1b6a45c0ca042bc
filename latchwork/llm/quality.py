"""Document quality scoring with an additive model over a small set of text features."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from latchwork.llm.additive_model import AdditiveModel, fit_additive_model
from latchwork.llm.corpus import get_consistent_labels, with_labels
from latchwork.llm.text_features import FEATURES, extract_text_features
from latchwork.llm.words import map_texts
from latchwork.operators.joins import semi_join

QUALITY_THRESHOLD = 0.7
MAX_EXAMPLES = 100_000


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> AdditiveModel:
    """Fit a quality model on the `docs` that have a consistent `quality` value in `labels`.

    Training uses at most `max_examples` documents, sampled by smallest id hash. Features are extracted from the full
    text on the executors, so no text is collected to the driver. Duplicate ids count as one example. With no training
    examples, the model scores 1 for any text that contains a word.
    """
    matched_labels = semi_join(
        get_consistent_labels(labels, "quality"), docs, ["doc_id"]
    )
    examples = with_labels(
        docs, matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    features_df = examples.select(
        "doc_id",
        "label",
        map_texts(_extract_features, col("text"), "array<double>").alias("features"),
    )
    sample = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(sample):
        return AdditiveModel(np.inf, [], {})
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    return fit_additive_model(features, sample["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add `score` (the probability that the full text is high quality) and `predicted` (1 if `score >= threshold`).

    Existing columns with those names are replaced. Texts with no words, including null and empty texts, score 0.
    """
    score = _score_column(model)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` predicts to be high quality, unchanged and without a shuffle."""
    return docs.where(_score_column(model) >= threshold)


def _extract_features(texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(FEATURES), extract_text_features(texts).ravel()
    )


def _predict_probabilities(model: AdditiveModel, texts: pa.Array) -> pa.Array:
    features = extract_text_features(texts)
    return pa.array(
        np.where(
            features[:, FEATURES.index("words")] > 0, model.probabilities(features), 0.0
        )
    )


def _score_column(model: AdditiveModel) -> Column:
    return map_texts(partial(_predict_probabilities, model), col("text"), "double")
