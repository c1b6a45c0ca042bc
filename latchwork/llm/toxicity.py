"""Train a `ToxicityModel` on labelled documents and use it to score a corpus.

The lexicon, weights and factors are estimated from counts over all labelled documents:

1. Select words that are strongly overrepresented in toxic documents as candidate terms.
2. Attribute each document to its strongest candidate, to prune candidates that only co-occur with real terms.
3. Exempt benign words that fuzzy-match a term. The more frequent they are, the lower the weight of unseen matches.
4. Repeat the attribution with misspellings included to calibrate the context factors and the no-hit base rate.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    make_valid_utf8,
    struct,
    substring,
    when,
)

from latchwork.llm.contexts import Context
from latchwork.llm.corpus import get_consistent_labels, with_labels
from latchwork.llm.lexicon import MAX_TERM_CHARS, NO_TERM, Lexicon
from latchwork.llm.tiling import KarpRabin
from latchwork.llm.toxicity_model import (
    HIT_KEY_COLUMNS,
    MASK_CHARS,
    ToxicityModel,
    build_model_from_terms,
)
from latchwork.llm.words import Words, chunk_batches, map_texts, split_words
from latchwork.operators.joins import lookup_join
from latchwork.sources.scratch import discard, materialize

THRESHOLD = 0.3
MAX_TERMS = 20_000
MAX_EXEMPT_WORDS = 200_000

_STEM_CHARS = 5
_MIN_PRECISION = 0.4
# Ignore fuzzy matches below this weight, since they would accumulate in long texts.
_MIN_FUZZY_MATCH_WEIGHT = 0.2
# Expected fraction of a term's occurrences that are misspelt.
_TYPO_RATE = 0.1


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_terms: int = MAX_TERMS,
    max_exempt_words: int = MAX_EXEMPT_WORDS,
) -> ToxicityModel:
    """Fit a toxicity model on the full text of all `docs` that have a consistent `toxic` value in `labels`.

    Documents are not sampled, and every candidate term is evaluated. Each task holds a copy of the model, so a
    `ValueError` is raised if it would exceed `max_terms` or `max_exempt_words`.
    With no toxic examples, the model has no terms and scores every text 0.
    """
    if max_terms < 1:
        raise ValueError(f"max_terms must be positive, not {max_terms}")
    examples = with_labels(docs, get_consistent_labels(labels, "toxic"))
    word_counts = materialize(_aggregate_word_counts(examples))
    model = build_model_from_terms(
        _select_terms(examples, _candidates(word_counts), max_terms)
    )
    model = _fit_fuzzy_matches(model, word_counts, max_exempt_words)
    discard(word_counts)
    return _calibrate_model(model, _count_strongest_hits(examples, model))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the full text's `score` (0 to 1), `predicted` (1 if `score >= threshold`) and matched `terms` to `docs`.

    Existing columns with those names are replaced. Texts with no hits, including null and empty texts, get the
    model's base rate.
    """
    result = map_texts(model.scores, col("text"), "score double, terms array<string>")
    predicted = (result["score"] >= threshold).cast("int")
    return docs.withColumns(
        {"score": result["score"], "predicted": predicted, "terms": result["terms"]}
    )


def _compute_minhashes(words: Words) -> np.ndarray:
    """Compute each text's MinHash over three-word shingles. Most near duplicates get the same value."""
    hashes = pd.util.hash_array(
        words.distinct.to_numpy(zero_copy_only=False), categorize=False
    )[words.codes]
    hashes_by_doc = np.split(hashes, words.firsts[1:-1])
    return np.array(
        [
            KarpRabin(doc_hashes).windows(min(len(doc_hashes), 3)).min()
            for doc_hashes in hashes_by_doc
        ],
        np.uint64,
    ).view(np.int64)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each word.

    Clean documents are pre-aggregated under a null `family`. Each toxic document emits one row per distinct word,
    with its MinHash as the `family`.
    """
    for chunk in chunk_batches(batches):
        clean, toxic = (
            split_words(
                chunk["text"].filter(pc.equal(chunk["label"], label)), MASK_CHARS
            )
            for label in (0, 1)
        )
        doc_freqs = np.bincount(clean.counts()[1], minlength=len(clean.distinct))
        yield pa.record_batch(
            {
                "word": clean.distinct,
                "family": pa.nulls(len(doc_freqs), pa.int64()),
                "n": doc_freqs,
            }
        )
        doc_idx, word_codes, _ = toxic.counts()
        minhashes = _compute_minhashes(toxic)[doc_idx]
        yield pa.record_batch(
            {
                "word": toxic.distinct.take(word_codes),
                "family": minhashes,
                "n": np.ones_like(minhashes),
            }
        )


def _aggregate_word_counts(examples: DataFrame) -> DataFrame:
    """Count `clean` documents, `toxic` documents and toxic near-duplicate groups (`families`) for each `word`."""
    texts = examples.select("label", make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(
        _count_document_frequencies, "word string, family long, n long"
    )
    is_clean = col("family").isNull()
    return (
        partial_counts.where(length("word") <= MAX_TERM_CHARS)
        .groupBy("word")
        .agg(
            F.sum(when(is_clean, col("n")).otherwise(0)).alias("clean"),
            F.sum(when(is_clean, 0).otherwise(col("n"))).alias("toxic"),
            count_distinct("family").alias("families"),
        )
    )


def _candidates(word_counts: DataFrame) -> DataFrame:
    """Return candidate terms, strongest first, with a confidence score (`belief`) and an `is_certain` flag.

    Words are scored by the log-likelihood ratio (LLR) of their toxic rate against the rate over all words. About one
    benign word reaches an LLR of log(vocabulary size) by chance; half that threshold qualifies a word as a candidate.
    A rare variant of a term can instead qualify on the pooled counts of all words with the same stem.
    """
    toxic = col("families")
    clean = col("clean")
    total = col("families") + col("clean")
    corpus_toxic, corpus_total, vocab_size = word_counts.agg(
        F.sum(toxic), F.sum(total), count_if(total > 1)
    ).first()
    base_rate = ((corpus_toxic or 0) + 1) / ((corpus_total or 0) + 2)
    llr_threshold = math.log(vocab_size + 2)
    toxic_rate = toxic / total
    llr = toxic * log(toxic_rate / base_rate) + when(
        clean > 0, clean * log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    is_certain = (llr >= llr_threshold) & (2 * col("families") >= col("toxic"))
    confidence = struct(
        is_certain.alias("is_certain"),
        (toxic_rate / (1 + exp(llr_threshold - llr))).alias("belief"),
    )

    has_high_toxic_rate = toxic_rate > max(base_rate, _MIN_PRECISION)
    stem = substring("word", 1, _STEM_CHARS).alias("stem")
    stems = word_counts.groupBy(stem).agg(
        *(F.sum(name).alias(name) for name in ("families", "toxic", "clean"))
    )
    stems = stems.where(has_high_toxic_rate & is_certain).select(
        "stem", confidence.alias("borrowed")
    )
    candidates = lookup_join(
        word_counts.where(has_high_toxic_rate).select("*", stem), stems, ["stem"]
    )
    ranked = candidates.where((llr >= llr_threshold / 2) | isnotnull("borrowed"))
    ranked = ranked.select(
        "word", llr.alias("evidence"), greatest(confidence, "borrowed").alias("verdict")
    )
    return ranked.orderBy(desc("verdict.is_certain"), desc("evidence"), "word").select(
        "word", "verdict.*"
    )


def _find_strongest_hit(model: ToxicityModel) -> Column:
    return map_texts(
        model.strongest,
        col("text"),
        ", ".join(f"{name} long" for name in HIT_KEY_COLUMNS),
    )


def _count_strongest_hits(examples: DataFrame, model: ToxicityModel) -> pd.DataFrame:
    """Count total `documents` and `toxic` documents, grouped by the `HIT_KEY_COLUMNS` of their strongest hit."""
    hit = _find_strongest_hit(model)
    grouped = (
        examples.select(hit.alias("hit"), "label")
        .select("hit.*", "label")
        .groupBy(*HIT_KEY_COLUMNS)
    )
    return (
        grouped.agg(count("*").alias("documents"), F.sum("label").alias("toxic"))
        .toArrow()
        .to_pandas()
    )


def _select_terms(
    examples: DataFrame, candidates: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return weights for candidates that are flagged `is_certain` or cover a toxic document no stronger one covers.

    Candidates are evaluated in batches of `max_terms`, each on the documents not covered by earlier batches.
    """
    rows = candidates.toLocalIterator()
    term_weights = {}
    uncovered_df = examples
    batch_model = None
    while batch := list(islice(rows, max_terms)):
        if batch_model is not None:
            uncovered_df, previous_df = (
                materialize(_filter_uncovered_examples(uncovered_df, batch_model)),
                uncovered_df,
            )
            if previous_df is not examples:
                discard(previous_df)
        exact_lexicon = Lexicon([row.word for row in batch], [0] * len(batch))
        is_direct_use = [c >= Context.PLAIN for c in Context]
        batch_model = ToxicityModel(
            exact_lexicon, np.ones((len(batch), 1)), factors=is_direct_use
        )
        term_weights |= _compute_term_weights(
            pd.DataFrame(batch, columns=candidates.columns),
            _count_strongest_hits(uncovered_df, batch_model),
        )
        if len(term_weights) > max_terms:
            raise ValueError(
                f"the labels confirm more than {max_terms} terms; raise max_terms"
            )
    if uncovered_df is not examples:
        discard(uncovered_df)
    return term_weights


def _filter_uncovered_examples(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the examples that have no hit, or whose strongest hit is a mention rather than a direct use."""
    return examples.select("text", "label").where(
        _find_strongest_hit(model)["context"] < int(Context.PLAIN)
    )


def _compute_term_weights(
    candidates: pd.DataFrame, hit_counts: pd.DataFrame
) -> dict[str, float]:
    use_counts = (
        hit_counts[hit_counts.context >= Context.PLAIN]
        .groupby("term")
        .sum()
        .reindex(candidates.index, fill_value=0)
    )
    weights = (use_counts.toxic + candidates.belief) / (use_counts.documents + 1)
    is_term = (candidates.is_certain | (use_counts.toxic > 0)) & (
        weights >= _MIN_PRECISION
    )
    return dict(zip(candidates.word[is_term], weights[is_term]))


def _fit_fuzzy_matches(
    model: ToxicityModel, word_counts: DataFrame, max_exempt_words: int
) -> ToxicityModel:
    """Exempt benign words that fuzzy-match a term, and estimate weights for unseen matches from the observed ones.

    Benign words are weighted by frequency: fully if they are as frequent as the term's expected misspellings, and
    proportionally if rarer. This stops the rare words that accumulate in a growing corpus from suppressing real
    misspellings.
    """
    lexicon = model.lexicon

    def find_closest_terms(words: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            list(map(pa.array, lexicon.closest(words))), ["term", "edits"]
        )

    matched = word_counts.withColumn(
        "near", map_texts(find_closest_terms, col("word"), "term long, edits long")
    )
    matched = materialize(
        matched.selectExpr(
            "word", "clean", "families", "clean > families AS is_ordinary", "near.*"
        )
    )
    fuzzy_matches = matched.where("edits > 0")
    exempt = (
        fuzzy_matches.where("is_ordinary")
        .orderBy(desc("clean"), "word")
        .limit(max_exempt_words + 1)
        .toArrow()["word"]
    )
    if len(exempt) > max_exempt_words:
        raise ValueError(
            f"more than {max_exempt_words} ordinary words resemble a term; raise max_exempt_words"
        )
    term_counts = matched.where(f"edits = 0 AND term != {NO_TERM}").selectExpr(
        "term", "clean + families AS uses"
    )
    frequency_weight = least(col("clean") / (col("uses") * _TYPO_RATE), lit(1.0))
    weighted_benign_count = F.sum(
        when(col("is_ordinary"), frequency_weight).otherwise(0)
    )
    match_stats = (
        lookup_join(fuzzy_matches, term_counts, ["term"])
        .groupBy("term", "edits")
        .agg(weighted_benign_count, count_if(~col("is_ordinary")))
        .collect()
    )
    discard(matched)

    benign_counts, toxic_counts = np.zeros((2, *model.weights.shape))
    for term, edits, benign_count, toxic_count in match_stats:
        benign_counts[term, 1:] += benign_count
        # Subtract one, since a single rare word can appear in a toxic document by chance.
        toxic_counts[term, edits] = max(toxic_count - 1, 0)
    weights = (toxic_counts + model.weights) / (toxic_counts + benign_counts + 1)
    weights[weights < _MIN_FUZZY_MATCH_WEIGHT] = 0
    return replace(
        model,
        weights=weights,
        exempt=exempt.combine_chunks(),
        confusable=np.flatnonzero(benign_counts[:, 1]),
    )


def _calibrate_model(model: ToxicityModel, hit_counts: pd.DataFrame) -> ToxicityModel:
    """Re-estimate the base rate and factors, smoothing each factor with its current value as one pseudo-observation."""

    def estimate_factor(hits: pd.DataFrame, prior: float) -> float:
        expected = (hits.documents * model.weights[hits.term, hits.edits]).sum()
        return min(float((hits.toxic.sum() + prior) / (expected + 1)), 1.0)

    unmatched = hit_counts[hit_counts.term == NO_TERM]
    confident_hits = hit_counts[hit_counts.is_doubtful == 0]
    ambiguous_hits = hit_counts[hit_counts.is_doubtful == 1]
    return replace(
        model,
        doubt_factor=estimate_factor(ambiguous_hits, model.doubt_factor),
        factors=tuple(
            estimate_factor(
                confident_hits[confident_hits.context == context],
                model.factors[context],
            )
            for context in Context
        ),
        base_rate=float(unmatched.toxic.sum() / (unmatched.documents.sum() + 1)),
    )
