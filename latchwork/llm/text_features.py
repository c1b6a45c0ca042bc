"""Language-agnostic document features for distinguishing prose from low-quality text."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latchwork.llm.words import classify_characters, flatten_to_bytes, split_words

CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "digit",
    "white_space",
    "punctuation",
    "symbol",
)
FEATURES = (
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "stuttered_word_share",
    "top_word_share",
    "mean_line_bytes",
    "distinct_line_share",
    "sentence_line_share",
)

_PROSE_PUNCTUATION = ".,;:'\"()-’“”„«»—、，。"
_SHORT_WORD_MAX_BYTES = 3


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. Nulls are treated as empty, and ratios with a zero denominator are 0."""
    return np.column_stack(
        [
            *_extract_character_features(texts),
            *_extract_word_features(texts),
            *_extract_line_features(texts),
        ]
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        name = "upper_case" if category == "Lu" else "lower_case"
    elif category[0] == "N":
        name = "digit"
    elif character.isspace():
        name = "white_space"
    else:
        name = "punctuation" if character in _PROSE_PUNCTUATION else "symbol"
    return CHARACTER_CLASSES.index(name)


def _extract_character_features(texts: pa.Array) -> np.ndarray:
    classes = classify_characters(flatten_to_bytes(texts)[0], _classify_character)
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    num_classes = len(CHARACTER_CLASSES)
    bin_idx = np.repeat(np.arange(len(texts)) * num_classes, lengths)
    bin_idx += classes
    return np.bincount(bin_idx, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    ).T / np.maximum(lengths, 1)


def _extract_word_features(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    doc_idx = words.owners()
    lengths = words.ends - words.starts
    word_counts = np.diff(words.firsts)
    is_consecutive_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(doc_idx, prepend=-1) == 0
    )
    term_doc_idx, _, term_freqs = words.counts()
    max_term_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freqs, term_doc_idx, term_freqs)

    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, values, len(texts))

    distinct_counts = np.bincount(term_doc_idx, minlength=len(texts))
    totals = (
        sum_by_doc(lengths),
        sum_by_doc(lengths <= _SHORT_WORD_MAX_BYTES),
        distinct_counts,
        sum_by_doc(is_consecutive_repeat),
        max_term_freqs,
    )
    return [word_counts, *(total / np.maximum(word_counts, 1) for total in totals)]


def _extract_line_features(texts: pa.Array) -> list[np.ndarray]:
    """Compute line-level features for each text, ignoring blank lines."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(pc.list_flatten(line_lists))
    non_blank_idx = np.flatnonzero(pc.binary_length(lines).to_numpy())
    lines = lines.take(non_blank_idx)
    doc_idx = pc.list_parent_indices(line_lists).to_numpy()[non_blank_idx]
    _, distinct_idx = np.unique(
        doc_idx * len(lines) + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    ends_sentence = pc.match_substring_regex(
        pc.utf8_slice_codeunits(lines, -3), r"""[\pL\pN][.!?。]["”»)]?$"""
    )

    totals = (
        np.bincount(doc_idx, pc.binary_length(lines).to_numpy(), len(texts)),
        np.bincount(doc_idx[distinct_idx], minlength=len(texts)),
        np.bincount(doc_idx, ends_sentence.to_numpy(zero_copy_only=False), len(texts)),
    )
    return [
        total / np.maximum(np.bincount(doc_idx, minlength=len(texts)), 1)
        for total in totals
    ]
