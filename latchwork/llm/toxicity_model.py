"""Lexicon-based toxicity scoring with fuzzy term matching and context weighting.

A hit is a word within a small edit distance of a lexicon term. Its strength is the term's weight at that distance
multiplied by its context factor. Hit strengths are combined into a score per text with a noisy-OR.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latchwork.llm.contexts import Context, classify_context
from latchwork.llm.lexicon import MAX_EDITS, NO_TERM, Lexicon
from latchwork.llm.words import Words, split_words

# Default weight multipliers per `Context` and per edit, used in the absence of labeled data.
CONTEXT_FACTORS = (0.1, 0.2, 0.9, 1.0)
EDIT_FACTOR = 0.7

# Characters used to mask a letter inside a word, as in "st*pid".
MASK_CHARS = b"*@$!"
HIT_KEY_COLUMNS = ("term", "edits", "context", "is_doubtful")


class Hits(NamedTuple):
    """Lexicon matches as parallel arrays, sorted by text index and then by descending strength."""

    text: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    context: np.ndarray
    is_doubtful: np.ndarray
    strength: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the parameters used to score its hits.

    Attributes:
        lexicon: The terms, ordered by strength of evidence, strongest first.
        weights: Probability that a hit makes a text toxic, by term and edit distance. A word containing a digit or
            mask character cannot be an ordinary word, so it gets the exact-match weight times `EDIT_FACTOR` per edit.
        exempt: Allowlist of ordinary words that are never treated as misspellings.
        confusable: Indices of the terms that resemble ordinary words and may therefore be typos.
        doubt_factor: Weight multiplier for a confusable term that is the only hit in a text.
        factors: Weight multiplier for each `Context`.
        base_rate: The score of a text without hits.
    """

    lexicon: Lexicon
    weights: np.ndarray
    exempt: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    confusable: Sequence[int] = ()
    doubt_factor: float = 1.0
    factors: Sequence[float] = CONTEXT_FACTORS
    base_rate: float = 0.0

    def hits(self, texts: pa.Array) -> Hits:
        """Return a hit for every word in `texts` that matches a term."""
        words = split_words(texts, MASK_CHARS)
        terms, edits, weights = self._weigh(words.distinct)
        word_indices = np.flatnonzero((weights > 0)[words.codes])
        text_indices = np.searchsorted(words.firsts, word_indices, side="right") - 1
        context = _classify_contexts(words, word_indices, text_indices)
        term, edits, weight = (
            values[words.codes[word_indices]] for values in (terms, edits, weights)
        )
        is_doubtful = (
            (np.bincount(text_indices)[text_indices] == 1)
            & np.isin(term, self.confusable)
            & (context == Context.PLAIN)
        )
        strength = (
            weight
            * np.array(self.factors)[context]
            * np.where(is_doubtful, self.doubt_factor, 1)
        )
        order = np.lexsort((term, -strength, text_indices))
        return Hits(
            *(
                values[order]
                for values in (
                    text_indices,
                    term,
                    edits,
                    context,
                    is_doubtful,
                    strength,
                )
            )
        )

    def scores(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `score` and contributing `terms`. Each term counts once; all mention-only hits count as one."""
        hits = self.hits(texts)
        num_terms = len(self.lexicon.terms)
        dedup_key = np.where(hits.context >= Context.PLAIN, hits.term, num_terms)
        hit_indices = np.sort(
            np.unique(hits.text * (num_terms + 1) + dedup_key, return_index=True)[1]
        )
        non_toxic_prob = np.full(len(texts), 1 - self.base_rate)
        np.multiply.at(
            non_toxic_prob, hits.text[hit_indices], 1 - hits.strength[hit_indices]
        )
        offsets = np.searchsorted(hits.text[hit_indices], np.arange(len(texts) + 1))
        terms = pa.ListArray.from_arrays(
            offsets,
            pa.array(self.lexicon.terms, pa.string()).take(hits.term[hit_indices]),
        )
        return pa.StructArray.from_arrays(
            [pa.array(1 - non_toxic_prob), terms], ["score", "terms"]
        )

    def strongest(self, texts: pa.Array) -> pa.StructArray:
        """Return the `HIT_KEY_COLUMNS` of each text's strongest hit, or -1 in every field if it has no hits."""
        hits = self.hits(texts)
        fields = np.full((len(HIT_KEY_COLUMNS), len(texts)), NO_TERM)
        text_indices, hit_indices = np.unique(hits.text, return_index=True)
        fields[:, text_indices] = [
            getattr(hits, name)[hit_indices] for name in HIT_KEY_COLUMNS
        ]
        return pa.StructArray.from_arrays(list(map(pa.array, fields)), HIT_KEY_COLUMNS)

    def _weigh(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's closest term, edit distance and weight. The weight is 0 unless the word is a hit."""
        terms, edits = self.lexicon.closest(words)
        match_indices = np.flatnonzero(terms != NO_TERM)
        weights = np.zeros(len(words))
        term = terms[match_indices]
        distance = edits[match_indices]
        matched_words = words.take(match_indices)
        is_exempt = np.array(pc.is_in(matched_words, self.exempt))
        is_alpha = np.array(pc.utf8_is_alpha(matched_words))
        obfuscated_weights = self.weights[term, 0] * EDIT_FACTOR**distance
        weights[match_indices] = np.select(
            [is_exempt, is_alpha], [0, self.weights[term, distance]], obfuscated_weights
        )
        return terms, edits, weights


def build_model_from_terms(weights: dict[str, float]) -> ToxicityModel:
    """Build a model from lowercase terms and their weights. Terms of 5+ characters allow one edit, and 8+ allow two.

    A four-letter term also allows one edit, but only a mask character, a digit or a doubled letter.
    """
    short = {term for term in weights if len(term) == 4 and term.isalpha()}
    lexicon = Lexicon(
        list(weights),
        [(term in short or len(term) >= 5) + (len(term) >= 8) for term in weights],
        short,
    )
    return ToxicityModel(
        lexicon,
        np.outer(list(weights.values()), EDIT_FACTOR ** np.arange(MAX_EDITS + 1)),
    )


def _classify_contexts(
    words: Words, word_idx: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Classify the `Context` of each word in `word_idx` within the corresponding text in `text_idx`."""
    data = memoryview(words.data)
    bounds = np.column_stack(
        [
            *words.text_offsets[[text_idx, text_idx + 1]],
            words.starts[word_idx],
            words.ends[word_idx],
        ]
    )
    contexts = [
        classify_context(data[base:limit], start - base, end - base)
        for base, limit, start, end in bounds.tolist()
    ]
    return np.array(contexts, np.int64)
