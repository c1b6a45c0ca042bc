import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from latchwork.llm.language import fit_language_model, identify_languages
from latchwork.llm.segmentation import Vocabulary
from tests.llm.support import DOCS_SCHEMA, random_text, collect_sorted, table

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang string"
# Synthetic languages. The first two have identical character frequencies, so only longer subwords distinguish them.
LANGUAGES = {
    "aa": "the ing and tion er".split(),
    "bb": "eht gni dna noit re".split(),
    "cc": "пра во ли 字 漢".split(),
}


def segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(pieces) if word.startswith(piece)
    ]
    return (
        [
            [n, *rest]
            for n in prefix_ids
            for rest in segmentations(word[len(pieces[n]) :], pieces)
        ]
        if word
        else [[]]
    )


def test_forward_algorithm_matches_exhaustive_segmentation():
    multibyte_pieces = [b" a", b"ab", b"aba", b"bab", b"b ", "é".encode(), b" abab"]
    pieces = sorted({*multibyte_pieces, *(bytes([byte]) for byte in range(256))})
    log_probs = np.log(np.random.default_rng(1).dirichlet(np.ones(len(pieces))))
    words = ["ababab", "a", "ébab", "xyz"]
    lattice = Vocabulary(multibyte_pieces).lattice(pa.array(words))

    expected_log_likelihoods = []
    expected_counts = np.zeros(len(pieces))
    for word in words:
        paths = segmentations(b" " + word.encode(), pieces)
        path_probs = [math.exp(log_probs[path].sum()) for path in paths]
        expected_log_likelihoods.append(math.log(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, prob / sum(path_probs))
    assert lattice.log_likelihoods(log_probs[lattice.pieces]) == pytest.approx(
        expected_log_likelihoods
    )
    assert np.bincount(
        lattice.pieces, lattice.posteriors(log_probs[lattice.pieces]), len(pieces)
    ) == pytest.approx(expected_counts)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, 60, LANGUAGES[lang]), lang)
        for n, lang in enumerate(list(LANGUAGES) * 20)
    ]
    return fit_language_model(
        table(
            spark,
            LABELLED_SCHEMA,
            [*rows, rows[0], (None, None, "dd"), (99, "the", None)],
            clashing=True,
        )
    )


def test_identifies_language_of_unseen_short_texts(spark, model):
    rng = random.Random(2)
    rows = [
        (n, random_text(rng, 4, LANGUAGES[lang]), lang)
        for n, lang in enumerate(list(LANGUAGES) * 50)
    ]
    predictions = collect_sorted(
        identify_languages(table(spark, LABELLED_SCHEMA, rows), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert model.languages == tuple(LANGUAGES)
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1)
    assert all(
        lang == lang_pred and 0.5 < score <= 1 for lang, lang_pred, score in predictions
    )


def test_handles_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    rows = [
        (None, "the"),
        (1, None),
        (2, ""),
        (3, "12 !? 😀"),
        (4, "the " * 9000 + "eht " * 90_000),
        (5, "во" * 9000),
    ]
    predictions_df = identify_languages(
        table(spark, DOCS_SCHEMA, rows + rows[:1], clashing=True), model
    )
    assert [
        lang_pred
        for _, lang_pred in collect_sorted(predictions_df, "doc_id", "lang_pred")
    ] == "aa aa und und und bb cc".split()
    assert set(collect_sorted(predictions_df.where("lang_pred = 'und'"), "score")) == {
        (0.0,)
    }


def test_large_text_without_spaces_is_fully_scored_in_bounded_memory(model):
    text = pa.array(["the" * 100_000 + "пра" * 1_000_000])
    tracemalloc.start()
    predictions, (_, peak_bytes) = model.predict(text), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert predictions[0]["lang_pred"].as_py() == "cc" and peak_bytes < 40 * text.nbytes


@pytest.mark.parametrize(
    "rows, guess", [([], ("und", 0.0)), ([(1, "", "aa")], ("aa", 1.0))]
)
def test_handles_empty_training_data(spark, rows, guess):
    model = fit_language_model(table(spark, LABELLED_SCHEMA, rows))
    assert collect_sorted(
        identify_languages(table(spark, DOCS_SCHEMA, [(1, "the")]), model),
        "lang_pred",
        "score",
    ) == [guess]
    assert identify_languages(table(spark, DOCS_SCHEMA, []), model).isEmpty()
