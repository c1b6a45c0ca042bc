"""Tests for toxicity scoring. All insults and surrounding sentences are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latchwork.llm.contexts import Context, classify_context
from latchwork.llm.lexicon import NO_TERM, Lexicon
from latchwork.llm.toxicity import fit_toxicity, score_toxicity
from latchwork.llm.toxicity_model import build_model_from_terms
from tests.llm.support import (
    DOCS_SCHEMA,
    levenshtein,
    random_text,
    collect_sorted,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ("blockhead", "dunce", "nitwit")
WORDS = st.text("abé", min_size=1, max_size=7)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(WORDS, st.integers(0, 2), max_size=6),
    st.lists(st.text("abé字", max_size=9), max_size=12),
)
def test_closest_term_matches_brute_force_levenshtein(max_edits, words):
    terms, distances = Lexicon(list(max_edits), list(max_edits.values())).closest(
        pa.array([*words, "a" * 70], pa.string())
    )
    for word, term, distance in zip([*words, "a" * 70], terms, distances, strict=True):
        candidates = [
            (levenshtein(word, candidate), n, limit)
            for n, (candidate, limit) in enumerate(max_edits.items())
        ]
        assert (distance, term) == min(
            ((d, n) for d, n, limit in candidates if d <= limit), default=(0, NO_TERM)
        )


@pytest.mark.parametrize(
    "text, context",
    [
        ('the sign read "you dunce" in red', Context.QUOTED),
        ("on lit « quel dunce » ici", Context.QUOTED),
        ("it's 'a dunce's cap' now", Context.QUOTED),
        ("hello\n> you dunce", Context.QUOTED),
        ("they called him a dunce", Context.REPORTED),
        ('"fine" what a dunce "really"', Context.PLAIN),
        ('"open\nthe dunce" is here', Context.PLAIN),
        ("it's a dunce, isn't it", Context.PLAIN),
        ("i said you are a dunce", Context.DIRECTED),
    ],
)
def test_classify_context(text, context):
    start = text.encode().index(b"dunce")
    assert classify_context(memoryview(text.encode()), start, start + 5) == context


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    examples = [
        (f"{random_text(rng, 30)} {'dance' * (n % 9 == 0)}", 0) for n in range(500)
    ]
    examples += [
        (f"{random_text(rng, 15)} {rng.choice(INSULTS)} {random_text(rng, 15)}", 1)
        for _ in range(60)
    ]
    duplicated_text = f"{random_text(rng, 40)} dunce bystander"
    examples += [
        (f"{duplicated_text} {random_text(rng, n % 5)}", 1) for n in range(280)
    ] + [(None, 1), ("", 0)]
    docs_df = table(
        spark, DOCS_SCHEMA, enumerate(text for text, _ in examples), clashing=True
    )
    return fit_toxicity(
        docs_df,
        table(
            spark,
            LABELS_SCHEMA,
            enumerate(label for _, label in examples),
            clashing=True,
        ),
    )


def test_lexicon_contains_insults_but_not_incidental_words_from_near_duplicates(model):
    assert sorted(model.lexicon.terms) == sorted(
        INSULTS
    ) and model.exempt.to_pylist() == ["dance"]


def test_flags_misspelled_insults_but_not_quoted_ones(spark, model):
    toxic = [
        "You NITWIT!",
        "what a bl0ckhed",
        "such a n*twit",
        f"{random_text(random.Random(2), 60_000)} dunce",
    ]
    clean = [
        None,
        "",
        "shall we dance",
        'words like "dunce", "nitwit" and "blockhead" hurt',
        "he called me a nitwit",
    ]
    rows = [*enumerate(toxic + clean), (None, "dunce"), (None, "dunce")]
    scored_df = score_toxicity(table(spark, DOCS_SCHEMA, rows, clashing=True), model)
    actual = collect_sorted(scored_df, "doc_id", "predicted", "score", "terms")
    assert [row[1] for row in actual] == [1] * (2 + len(toxic)) + [0] * len(clean)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, predicted, score, _ in actual
    )
    assert actual[3][3] == ["blockhead"]


def test_score_increases_with_distinct_terms_but_not_repeats():
    scores = build_model_from_terms({"dunce": 0.5, "nitwit": 0.5}).scores(
        pa.array(["dunce", "dunce dunce", "dunce nitwit"])
    )
    assert scores.field("score").to_pylist() == pytest.approx([0.45, 0.45, 1 - 0.55**2])


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity(table(spark, DOCS_SCHEMA, []), table(spark, LABELS_SCHEMA, []))
    assert collect_sorted(
        score_toxicity(table(spark, DOCS_SCHEMA, [(1, "dunce")]), model),
        "score",
        "predicted",
    ) == [(0.0, 0)]
    assert score_toxicity(table(spark, DOCS_SCHEMA, []), model).isEmpty()


def fit_model(spark, toxic: list[str], clean: list[str], **limits):
    """Fit a model on one random document containing each phrase, plus 400 clean documents."""
    rng = random.Random(3)
    phrases = [*toxic, *clean, *[""] * 400]
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        enumerate(
            f"{random_text(rng, 15)} {phrase} {random_text(rng, 15)}"
            for phrase in phrases
        ),
    )
    return fit_toxicity(
        docs_df,
        table(
            spark,
            LABELS_SCHEMA,
            [(n, int(n < len(toxic))) for n in range(len(phrases))],
        ),
        **limits,
    )


def test_learns_term_ranked_below_many_incidental_words(spark):
    toxic = ["blockhead"] * 30 + ["blockhead apples melons lemons"] * 3 + ["nitwit"] * 2
    unbatched, batched = (
        fit_model(spark, toxic, ["apples melons lemons"], max_terms=limit)
        for limit in (1000, 4)
    )
    assert (
        "nitwit" in batched.lexicon.terms
        and batched.lexicon.terms == unbatched.lexicon.terms
    )
    assert batched.weights == pytest.approx(unbatched.weights)


@pytest.mark.parametrize("bound", ["max_terms", "max_exempt_words"])
def test_fit_raises_when_model_exceeds_size_limit(spark, bound):
    with pytest.raises(ValueError, match=bound):
        fit_model(spark, ["dunce", "nitwit"] * 20, ["dance", "ounce"], **{bound: 1})


def test_four_letter_term_matches_obfuscations_but_not_benign_words():
    obfuscated = ["scum", "sc*m", "scumm", "5cum", "sccum", "sc*um"]
    benign = ["scam", "sum", "scrum", "s*am", "doll"]
    scores = build_model_from_terms({"scum": 1, "dolt": 1, "slump": 1}).scores(
        pa.array([*obfuscated, *benign, "slum"])
    )
    assert scores.field("terms").to_pylist() == [["scum"]] * len(obfuscated) + [
        []
    ] * len(benign) + [["slump"]]


def test_similar_clean_words_suppress_fuzzy_matches_only_when_common(spark):
    rare = ["dance", "ounce", "dunces"]
    common = ["boron", "maroon", "mormon"]
    model = fit_model(spark, ["dunce", "moron"] * 30, rare + common * 40)
    scores = (
        model.scores(pa.array(["you dunse", "you moran", "you dance"]))
        .field("score")
        .to_pylist()
    )
    assert [score >= 0.3 for score in scores] == [True, False, False]
