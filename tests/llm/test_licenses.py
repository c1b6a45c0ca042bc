import random
import re

import pytest

from latchwork.llm.licenses import LicenseTemplate, find_notices, summarise_licenses
from tests.llm.support import DOCS_SCHEMA, random_text, collect_sorted, table
from tests.support import get_executed_plan

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# A synthetic 20-word license notice.
NOTICE_TEMPLATE = LicenseTemplate("own", " ".join(f"w{n}" for n in range(20)))


def reference_summary(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_phrase_detection_matches_reference(spark):
    rng = random.Random(1)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "General Public",
        "license",
        "all rights",
        "reserved",
        "İ",
        "é",
        "\n",
        "_",
        "2.0",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", " ", ", ", ""]) for _ in range(25)
        )
        for _ in range(200)
    ]
    texts += [
        None,
        "",
        "cc",
        "cc by",
        "cc by " * 5000,
        f"{random_text(rng, 50_000)} All rights reserved.",
    ]
    summary_df = summarise_licenses(
        table(spark, DOCS_SCHEMA, enumerate(texts), clashing=True)
    )
    for doc_id, *base_summary, labels, score in collect_sorted(summary_df):
        assert tuple(base_summary) == reference_summary(texts[doc_id])
        assert set(base_summary[-1].split(",")) - {""} <= set(
            labels.split(",")
        ) and score == bool(labels)
    assert summary_df.count() == len(texts) and "Python" not in get_executed_plan(
        summary_df
    )


def test_merges_adjacent_diagonals_into_one_verified_span(spark):
    words = NOTICE_TEMPLATE.text.split()
    texts = [
        ["x", *words, *words],
        [*words[:7], "inserted", "here", *words[7:13], *words[14:]],
        [*words[:10], *["far"] * 30, *words[10:]],
        words[:9],
        words[::-1],
    ]
    notices_df = find_notices(
        table(spark, DOCS_SCHEMA, enumerate(map(" ".join, texts))),
        [NOTICE_TEMPLATE, NOTICE_TEMPLATE],
    )
    spans = collect_sorted(
        notices_df, "doc_id", "first_word", "last_word", "similarity"
    )
    assert spans == [(0, 1, 20, 1.0), (0, 21, 40, 1.0), (1, 0, 20, 19 / 21)]


def test_standard_notices_add_their_labels(spark):
    rows = [
        (1, "Licensed under CC BY-NC 4.0."),
        (1, "Licensed under CC BY-NC 4.0."),
        (2, "the GNU General Public License, version 3"),
        (
            None,
            "This is free and unencumbered software, hereby released into the public domain.",
        ),
    ]
    assert collect_sorted(
        summarise_licenses(table(spark, DOCS_SCHEMA, rows)),
        "doc_id",
        "n_base",
        "labels",
        "score",
    ) == [
        (None, 0, "unlicense", 11 / 12),
        (1, 1, "cc-by,cc-by-nc", 1.0),
        (1, 1, "cc-by,cc-by-nc", 1.0),
        (2, 1, "gpl,gpl-3.0", 1.0),
    ]


def test_handles_empty_input_and_rejects_empty_template(spark):
    assert summarise_licenses(table(spark, DOCS_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError):
        find_notices(table(spark, DOCS_SCHEMA, []), [LicenseTemplate("none", "...")])
