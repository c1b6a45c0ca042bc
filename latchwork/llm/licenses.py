"""License notice detection by diagonal voting, using only DataFrame operations.

Each word n-gram of a document is hashed and joined to an index of template n-grams. A hit votes for its diagonal: its
position in the document minus its offset in the template. A verbatim notice puts all votes on one diagonal, and each
inserted or deleted word shifts the rest to an adjacent one, so nearby diagonals are merged into a span. Spans are
verified against the actual words and scored by their overlap with the template.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from latchwork.llm.expressions import document_key
from latchwork.operators.joins import lookup_join

GRAM_WORDS = 3
MAX_SHIFT = 4
MIN_SIMILARITY = 0.7
# Templates are broadcast with one row per word. The entire SPDX license list fits within this limit.
MAX_TEMPLATE_WORDS = 1_000_000

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed individually because Java
# regexes use a lookup table for single characters but test ranges sequentially.
WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a notice and its license label. A `verbatim` template is a phrase that must match in full."""

    label: str
    text: str
    verbatim: bool = False

    def words(self) -> tuple[str, ...]:
        return tuple(re.findall(WORD_PATTERN, self.text.encode().lower().decode()))


# Phrases that name a license, and the standard notices that the licenses ask their users to display.
LICENSE_TEMPLATES = (
    LicenseTemplate("cc-by", "CC BY", verbatim=True),
    LicenseTemplate("gpl", "General Public License", verbatim=True),
    LicenseTemplate("reserved", "All rights reserved", verbatim=True),
    LicenseTemplate("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate(
        "cc0", "has waived all copyright and related or neighboring rights to this work"
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate("gpl-2.0", "General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "General Public License, version 3"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def find_notices(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    ngram_size: int = GRAM_WORDS,
    max_shift: int = MAX_SHIFT,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per notice: `doc_id`, `label`, `verbatim`, `first_word`, `last_word` (0-based) and `similarity`.

    Similarity is the number of matching words divided by the length of the span or the template, whichever is longer.
    Each full match is reported separately, even if it overlaps another. Partial matches are merged when their diagonals
    are at most `max_shift` words apart. They must reach `min_similarity` and match at least `2 * ngram_size` words, so
    that short templates that differ by one word are not confused.

    Null and empty texts have no notices. Rows with the same `doc_id` (including null) and `text` are reported once.
    Other columns are ignored.
    """
    spans = _match_templates(docs, templates, ngram_size, max_shift, min_similarity)
    return spans.select("document.doc_id", *spans.drop("document").columns)


def summarise_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
) -> DataFrame:
    """Summarise the `find_notices` results for each row of `docs`, preserving duplicate rows.

    Each row has `doc_id` and `n_words`. For verbatim matches it has the count `n_base`, the minimum and maximum start
    positions `first_word` and `last_word` (null if none), and `base_labels`. For all notices it has `labels` and the
    highest similarity as `score` (0 if none). Labels are distinct, sorted and comma-separated. Null texts are treated
    as empty.
    """
    verbatim_start = when(col("verbatim"), col("first_word"))
    label = col("label")

    def concat_labels(labels: Column) -> Column:
        return array_join(sort_array(collect_set(labels)), ",")

    notices = _match_templates(docs, templates, GRAM_WORDS, MAX_SHIFT, MIN_SIMILARITY)
    stats = notices.groupBy("document").agg(
        count(verbatim_start).alias("n_base"),
        F.min(verbatim_start).alias("first_word"),
        F.max(verbatim_start).alias("last_word"),
        concat_labels(when(col("verbatim"), label)).alias("base_labels"),
        concat_labels(label).alias("labels"),
        F.max("similarity").alias("score"),
    )
    n_words = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    summary = lookup_join(
        docs.select(document_key().alias("document"), n_words.alias("n_words")),
        stats,
        ["document"],
    )
    summary = summary.select("document.doc_id", *summary.drop("document").columns)
    return summary.fillna(
        {"n_words": 0, "n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def _match_templates(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    max_shift: int,
    min_similarity: float,
) -> DataFrame:
    index, widths = _build_template_index(docs.sparkSession, templates, ngram_size)
    spans = _merge_adjacent_diagonals(
        _aggregate_diagonal_coverage(
            _extract_ngrams(docs, widths).join(broadcast(index), "hash")
        ),
        max_shift,
    )

    n_matched = least(size("in_template"), size("in_document"))
    first = array_min("in_document").cast("long")
    last = array_max("in_document").cast("long")
    similarity = n_matched / greatest("template.length", last - first + 1)
    is_fuzzy_match = (
        ~col("template.verbatim")
        & (similarity >= min_similarity)
        & (n_matched >= 2 * ngram_size)
    )
    return spans.where(col("is_whole") | is_fuzzy_match).select(
        "document",
        "template.label",
        "template.verbatim",
        first.alias("first_word"),
        last.alias("last_word"),
        similarity.alias("similarity"),
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> tuple[DataFrame, list[int]]:
    """Return the n-gram index (`template`, `offset`, `gram`, `hash`) and the distinct n-gram widths.

    A template shorter than `ngram_size` is indexed as a single n-gram.
    """
    unique_templates = list(
        dict.fromkeys(
            (template.label, template.verbatim, template.words())
            for template in templates
        )
    )
    lengths = [len(words) for _, _, words in unique_templates]
    if (
        ngram_size < 1
        or min(lengths, default=0) < 1
        or sum(lengths) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"grams and templates need a word each, and all templates {MAX_TEMPLATE_WORDS} at most"
        )
    ngrams = [
        {
            "template": {
                "number": template_id,
                "label": label,
                "verbatim": verbatim,
                "length": len(words),
            },
            "offset": offset,
            "gram": words[offset : offset + ngram_size],
        }
        for template_id, (label, verbatim, words) in enumerate(unique_templates)
        for offset in range(max(len(words) - ngram_size, 0) + 1)
    ]
    index = spark.createDataFrame(pa.Table.from_pylist(ngrams)).withColumn(
        "hash", xxhash64("gram")
    )
    return index, sorted({min(length, ngram_size) for length in lengths})


def _extract_ngrams(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Hash the n-gram of each width at each `position`. Spark codegen passes `words` through without copying it."""
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = docs.select(
        document_key().alias("document"),
        regexp_extract_all(lowered, lit(WORD_PATTERN), 0).alias("words"),
    )
    # posexplode_outer stops Spark from tokenizing each text a second time just to filter out empty arrays.
    positions = tokenized.select(
        "document", "words", posexplode_outer("words").alias("position", "word")
    )
    hashes = (
        xxhash64(*(get("words", col("position") + i) for i in range(width)))
        for width in widths
    )
    return positions.select(
        "document", "words", "position", explode(array(*hashes)).alias("hash")
    )


def _array_union_agg(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _aggregate_diagonal_coverage(hits: DataFrame) -> DataFrame:
    """Collect the template word offsets covered by the hits on each diagonal, ignoring hash collisions."""
    is_match = F.slice("words", col("position") + 1, size("gram")) == col("gram")
    covered = when(is_match, sequence("offset", col("offset") + size("gram") - 1))
    diagonal = col("position") - col("offset")
    votes = hits.select(
        "document", "template", diagonal.alias("diagonal"), covered.alias("covered")
    )
    return votes.groupBy("document", "template", "diagonal").agg(
        _array_union_agg(col("covered")).alias("covered")
    )


def _merge_adjacent_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """Merge nearby diagonals into spans, with their word positions in `in_template` and `in_document`.

    A diagonal that covers the whole template is never merged.
    """
    diagonal = col("diagonal")
    is_whole = col("is_whole")
    window = Window.partitionBy("document", "template", is_whole).orderBy(diagonal)
    continues_span = ~is_whole & (diagonal - lag(diagonal).over(window) <= max_shift)
    with_span_ids = (
        diagonals.withColumn("is_whole", size("covered") == col("template.length"))
        .withColumn("opens", when(continues_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(window))
    )
    return with_span_ids.groupBy("document", "template", "is_whole", "span").agg(
        _array_union_agg(col("covered")).alias("in_template"),
        _array_union_agg(transform("covered", lambda offset: offset + diagonal)).alias(
            "in_document"
        ),
    )
