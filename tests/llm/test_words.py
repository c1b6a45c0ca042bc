from collections import Counter

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from latchwork.llm.corpus import get_consistent_labels, is_held_out
from latchwork.llm.words import map_texts, split_words, iter_text_slices
from tests.llm.support import collect_sorted, table

TEXTS = st.lists(st.none() | st.text("aB1 \n.é«ÜЖ字😀́\x00", max_size=12), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_extracts_runs_of_letters_marks_and_digits(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens_per_text = [
        regex.findall(r"[\pL\pM\pN]+", (text or "").lower()) for text in texts
    ]
    expected = [
        (n, token) for n, tokens in enumerate(tokens_per_text) for token in tokens
    ]
    assert (
        list(zip(words.owners(), words.distinct.take(words.codes).to_pylist()))
        == expected
    )
    assert {
        (n, words.distinct[code].as_py()): count
        for n, code, count in zip(*words.counts())
    } == Counter(expected)


@settings(deadline=None)
@given(TEXTS)
def test_long_words_split_losslessly_at_character_boundaries(texts):
    words = split_words(pa.array(texts, pa.string()), word_bytes=4)
    tokens = list(zip(words.owners(), words.distinct.take(words.codes).to_pylist()))
    assert all(0 < len(token.encode()) <= 7 for _, token in tokens)
    for n, text in enumerate(texts):
        word_chars = regex.sub(r"[^\pL\pM\pN]", "", text or "").lower()
        assert (
            "".join(token for text_index, token in tokens if text_index == n)
            == word_chars
        )


def test_joiner_character_is_kept_only_inside_words():
    assert split_words(pa.array(["st*r *a b** c*"]), b"*").distinct.to_pylist() == [
        "st*r",
        "a",
        "b",
        "c",
    ]


@settings(deadline=None)
@given(TEXTS)
def test_slices_cover_every_text_once(texts):
    array = pa.array(texts, pa.string())
    assert [
        text
        for text_slice in iter_text_slices(array, 8)
        for text in array[text_slice].to_pylist()
    ] == texts


def test_invalid_utf8_is_replaced_before_reaching_udf(spark):
    # A deliberately invalid UTF-8 string.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    word_count = map_texts(
        lambda texts: pa.array([len(split_words(texts).codes)]), col("text"), "long"
    )
    assert collect_sorted(invalid_df.select(word_count)) == [(2,)]


def test_conflicting_and_invalid_labels_are_dropped(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert collect_sorted(
        get_consistent_labels(table(spark, "doc_id long, toxic int", rows), "toxic")
    ) == [(1, 1), (5, 0)]


def test_held_out_fold_is_determined_by_id_checksum(spark):
    ids_df = table(spark, "doc_id long", [(None,), (4,), (5,), (7,)])
    assert collect_sorted(ids_df.select("doc_id", is_held_out())) == [
        (None, False),
        (4, False),
        (5, True),
        (7, True),
    ]
