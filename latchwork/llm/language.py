"""Language identification with unigram models that marginalise over all segmentations.

Each language assigns a probability to every subword piece in a fixed public vocabulary. The probability of a text is
the sum, over all segmentations, of the product of the piece probabilities. Pieces never cross word boundaries, so the
sum factorises over words and a task computes it once per distinct word. Piece probabilities are fitted by expectation
maximisation, as in Kudo, "Subword Regularization" (ACL 2018), on the word counts of all training documents.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, make_valid_utf8

from latchwork.llm.segmentation import Vocabulary, read_pieces
from latchwork.llm.words import chunk_batches, map_texts, split_words, iter_text_slices
from latchwork.sources.scratch import discard, materialize

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Bounds the model size: every task holds one value per (piece, language) pair in memory.
MAX_LANGUAGES = 300
# Longer runs of letters, such as encoded files, are split into several words to bound the lattice size.
WORD_BYTES = 1024

# Pseudocounts added to each language from the pooled distribution, so that no piece has zero probability.
_SMOOTHING_PSEUDOCOUNT = 50.0
_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model with sorted `languages`, their `log_priors`, and `log_probabilities` by (piece, language)."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        words = split_words(texts, word_bytes=WORD_BYTES)
        slices = iter_text_slices(words.distinct, _LATTICE_CELLS // len(self.languages))
        lattices = (self.vocabulary.lattice(words.distinct[rows]) for rows in slices)
        word_scores = np.vstack(
            [
                lat.log_likelihoods(self.log_probabilities.take(lat.pieces, axis=0))
                for lat in lattices
            ]
        )
        text_ids = words.owners()
        return np.column_stack(
            [
                np.bincount(text_ids, column[words.codes], len(texts))
                for column in word_scores.T.copy()
            ]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        best = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            log_joint = (self.log_likelihoods(texts) + self.log_priors)[has_letter]
            best[has_letter] = log_joint.argmax(axis=1)
            score[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(best), pa.array(score)], ["lang_pred", "score"]
        )

    def expected_pieces(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run the E-step on a task's word counts, yielding the expected count per `cell` of `log_probabilities`."""
        expected_counts = np.zeros(self.log_probabilities.size)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_slices(batch["word"], _LATTICE_CELLS)
        ):
            lattice = self.vocabulary.lattice(chunk["word"])
            cells = (
                lattice.pieces * len(self.languages)
                + chunk["language"].to_numpy()[lattice.words]
            )
            posteriors = lattice.posteriors(self.log_probabilities.ravel()[cells])
            np.add.at(
                expected_counts,
                cells,
                posteriors * chunk["count"].to_numpy()[lattice.words],
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(expected_counts),
                "uses": expected_counts[expected_counts != 0],
            }
        )


def fit_language_model(
    docs: DataFrame, vocabulary_path: str | None = None, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the full `text` and `lang` of all `docs` where both are non-null. Duplicate rows count each time.

    The vocabulary is a tiktoken rank file, by default `VOCABULARY_FILE` in the TOKENIZER_DIR directory.
    """
    vocabulary = Vocabulary(
        read_pieces(
            vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        )
    )
    examples = docs.select(col("lang").cast("string"), "text").dropna()
    doc_counts = dict(
        sorted(examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    uniform = np.full((vocabulary.size, len(doc_counts)), -np.log(vocabulary.size))
    model = LanguageModel(
        vocabulary, tuple(doc_counts), np.log(list(doc_counts.values())), uniform
    )
    if not doc_counts:
        return model

    language_id = array_position(lit(list(doc_counts)), col("lang")) - 1
    texts = examples.select(
        language_id.alias("language"), make_valid_utf8("text").alias("text")
    )
    word_counts = texts.mapInArrow(
        _count_words, "language long, word string, count long"
    )
    word_counts = materialize(
        word_counts.groupBy("word", "language").agg(F.sum("count").alias("count"))
    )
    for _ in range(iterations):
        partial_counts = word_counts.mapInArrow(
            model.expected_pieces, "cell long, uses double"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        counts = np.bincount(
            totals["cell"].to_numpy(), totals["uses"].to_numpy(), uniform.size
        ).reshape(uniform.shape)
        model = replace(model, log_probabilities=_smoothed_log_probabilities(counts))
    discard(word_counts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full `text` as `lang_pred` and its probability as `score`.

    Existing columns with those names are replaced. Null texts and texts without letters get `und` with score 0, as do
    all texts if the model has no languages. Ties go to the language that sorts first.
    """
    prediction = map_texts(model.predict, col("text"), "lang_pred string, score double")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = split_words(chunk["text"], word_bytes=WORD_BYTES)
        pair_keys = (
            words.codes.astype(np.int64) * MAX_LANGUAGES
            + chunk["language"].to_numpy()[words.owners()]
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        codes, languages = np.divmod(pair_keys, MAX_LANGUAGES)
        yield pa.record_batch(
            {"language": languages, "word": words.distinct.take(codes), "count": counts}
        )


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    pooled = counts.sum(axis=1, keepdims=True) + 1 / len(counts)
    smoothed = counts + _SMOOTHING_PSEUDOCOUNT * pooled / pooled.sum()
    return np.log(smoothed / smoothed.sum(axis=0))
