"""Corpus-wide exact and fuzzy line deduplication.

Texts are split on line feeds, and lines are compared after trimming whitespace. Lines are ordered by `doc_id` and
line number. Only DataFrame operations are used; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bit_count,
    bit_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    log,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from latchwork.llm.edit_join import (
    TILE_ROWS,
    find_earlier_matches,
    find_earlier_proportional_matches,
    proportional_keys,
    segment_keys,
)
from latchwork.llm.expressions import bit_mask, document_key, let
from latchwork.operators.joins import anti_join, lookup_join, semi_join, union_by_name
from latchwork.operators.numbering import assign_row_numbers
from latchwork.sources.scratch import discard, materialize

MAX_EDITS = 2
MIN_FUZZY_CHARS = 24
CHARS_PER_EDIT = 50

_WHITE_SPACE = " \t\n\x0b\x0c\r"
# The blocking pass over all lines only looks for shared segments, and coarse length buckets minimise its probes.
_BLOCKING_COARSENESS = 8
# Sampling one line in this many is enough to detect hot keys. Both settings only affect load balancing, not results.
_LINES_PER_SPOTTER = 64
_MAX_COMMON_KEYS = 50_000


def find_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_chars: int = MIN_FUZZY_CHARS,
    tile_rows: int = TILE_ROWS,
    chars_per_edit: int | None = CHARS_PER_EDIT,
) -> DataFrame:
    """Find every line within the edit threshold of an earlier line, even if that line is itself a duplicate.

    The threshold is `max_edits` or, if set and larger, one edit per `chars_per_edit` characters of the shorter line.

    Returns `doc_id`, the 0-based `line_no`, and one earlier match: `source_doc_id`, `source_line_no` and the distance
    `edits`. Lines shorter than `min_fuzzy_chars` only match exact duplicates, and blank lines never match.

    Null and empty texts have no lines. A null `doc_id` sorts first. Rows with the same `doc_id` and `text` are one
    document; different texts with the same id are separate documents, in an arbitrary but deterministic order.
    """
    return _find_line_matches(
        docs, max_edits, min_fuzzy_chars, tile_rows, chars_per_edit
    ).select(
        "place.doc_id",
        "place.line_no",
        col("source.doc_id").alias("source_doc_id"),
        col("source.line_no").alias("source_line_no"),
        "edits",
    )


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_chars: int = MIN_FUZZY_CHARS,
    chars_per_edit: int | None = CHARS_PER_EDIT,
) -> DataFrame:
    """Remove the lines reported by `find_duplicate_lines` from `text` and list their line numbers in `removed_lines`.

    Null texts and texts without duplicates are unchanged. Other columns are preserved, except that an existing
    `removed_lines` column is replaced. All rows are kept, including duplicate rows.
    """
    duplicates = _find_line_matches(
        docs, max_edits, min_fuzzy_chars, TILE_ROWS, chars_per_edit
    )
    rows = docs.select(struct("*").alias("row"), document_key().alias("document"))
    removed = coalesce("line_nos", array())

    def rebuild_text(lines: Column) -> Column:
        retained = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(retained, lambda line_no: lines[line_no]), "\n")

    text = when(isnull("line_nos"), col("row.text")).otherwise(
        let(split("row.text", "\n"), rebuild_text)
    )
    row = col("row").withField("text", text).withField("removed_lines", removed)
    return (
        _with_line_numbers(rows, _group_lines_by_document(duplicates), "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_line_matches(
    docs: DataFrame,
    max_edits: int,
    min_fuzzy_chars: int,
    tile_rows: int,
    chars_per_edit: int | None,
) -> DataFrame:
    """Return `place`, `source` and `edits` for each duplicate line.

    Lines are shuffled as digests; their text is only needed if they share a segment with another line.
    """
    if chars_per_edit is not None and chars_per_edit < 2:
        raise ValueError(f"an edit needs two characters or more, not {chars_per_edit}")
    line, length = col("line"), col("length")
    digests = materialize(
        _explode_lines(docs)
        .withColumn("length", F.length(line))
        .select(
            "place",
            unhex(md5(line)).alias("digest"),
            _length_bucket(length, max_edits, chars_per_edit).alias("length_class"),
            _blocking_keys(
                line, length, max_edits, min_fuzzy_chars, chars_per_edit
            ).alias("keys"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    # Duplicate rows yield lines with the same `place` but different ids. Only one id goes on to fuzzy matching, and
    # a line is not reported as a duplicate of itself.
    first = F.min(struct("place", "id")).alias("first")
    first_occurrences = (
        digests.groupBy("digest")
        .agg(first, count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = lookup_join(digests, first_occurrences, ["digest"], "inner").where(
        "id != first.id"
    )
    exact = materialize(
        duplicates.select(
            "id", "place", col("first.place").alias("source"), lit(0).alias("edits")
        )
    )

    shared_keys = _find_shared_keys(
        lookup_join(digests, exact.select("id"), ["id"], "left_anti", hot=False)
    )
    candidates = semi_join(
        digests.select("id", "place"), shared_keys, ["id"], hot=False
    )
    candidates, _ = assign_row_numbers(
        candidates, ["place.doc_id", "place.variant", "place.line_no"], "number"
    )
    discard(digests)

    fuzzy = _near_repeats(
        _lookup_line_text(docs, candidates),
        shared_keys,
        max_edits,
        tile_rows,
        chars_per_edit,
    )
    discard(shared_keys)
    return exact.where("place != source").drop("id").unionByName(fuzzy)


def _blocking_keys(
    line: Column,
    length: Column,
    max_edits: int,
    min_fuzzy_chars: int,
    chars_per_edit: int | None,
) -> Column:
    """Return hashed blocking keys. Two lines within the edit threshold share at least one."""
    coarseness = max(
        1, min(_BLOCKING_COARSENESS, (min_fuzzy_chars - max_edits) // (max_edits + 1))
    )
    keys = segment_keys(line, max_edits, coarseness, length)
    if chars_per_edit:
        is_short, is_long = _edit_threshold_flags(length, max_edits, chars_per_edit)
        long_keys = when(
            is_long, proportional_keys(line, chars_per_edit, max_edits + 1, length)
        ).otherwise(array())
        keys = concat(when(is_short, keys).otherwise(array()), long_keys)
    return when(length >= min_fuzzy_chars, keys)


def _length_bucket(
    length: Column, max_edits: int, chars_per_edit: int | None
) -> Column:
    """Return a narrow length bucket. Two lines within the edit threshold fall in the same or adjacent buckets."""
    if not chars_per_edit:
        return floor(length / (max_edits + 1))
    return floor(
        log(1 + 1 / chars_per_edit, length + float((max_edits + 1) * chars_per_edit))
    )


def _find_shared_keys(distinct: DataFrame) -> DataFrame:
    """Return a scratch table of (`id`, `key`) for blocking keys shared by at least two lines of similar length.

    All keys are shuffled once. Hot keys are already known to be shared from a sample, so they are salted to avoid skew.
    """

    def is_shared(lines: Column, bucket_mask: Column) -> Column:
        # Bits represent length buckets modulo 64, so the first and last bits are adjacent.
        adjacent_mask = shiftleft(bucket_mask, 1).bitwiseOR(
            shiftrightunsigned(bucket_mask, 63)
        )
        return (lines > bit_count(bucket_mask)) | (
            bucket_mask.bitwiseAND(adjacent_mask) != 0
        )

    def explode_keys(lines: DataFrame) -> DataFrame:
        return lines.select(
            "id", "length_class", explode(array_distinct("keys")).alias("key")
        )

    line_count = count("*")
    bucket_mask = bit_or(bit_mask(col("length_class").cast("int")))
    sampled = explode_keys(
        distinct.where(xxhash64("id") % _LINES_PER_SPOTTER == 0)
    ).groupBy("key")
    sampled = sampled.agg(
        line_count.alias("lines"), is_shared(line_count, bucket_mask).alias("is_common")
    ).where("is_common")
    hot_keys = materialize(
        sampled.orderBy(desc("lines"))
        .limit(_MAX_COMMON_KEYS)
        .select("key", "is_common")
    )

    # Rows with a hot key are shuffled with a null length bucket and a salted key.
    is_hot = isnull("length_class")
    salted_key = col("key").bitwiseXOR(when(is_hot, xxhash64("id")).otherwise(0))
    flagged = explode_keys(distinct).join(broadcast(hot_keys), "key", "left")
    flagged = flagged.withColumn(
        "length_class", when(isnull("is_common"), col("length_class"))
    )
    window = Window.partitionBy("key")
    with_stats = flagged.withColumn("key", salted_key).withColumns(
        {"lines": line_count.over(window), "classes": bucket_mask.over(window)}
    )
    shared_rows = with_stats.where(is_hot | is_shared(col("lines"), col("classes")))
    shared_keys = materialize(shared_rows.select("id", salted_key.alias("key")))
    discard(hot_keys)
    return shared_keys


def _near_repeats(
    lines: DataFrame,
    shared_keys: DataFrame,
    max_edits: int,
    tile_rows: int,
    chars_per_edit: int | None,
) -> DataFrame:
    """Find near-duplicate lines. Joins use `number`, as Spark can hash longs but would have to sort `place` structs."""
    lines = materialize(lines.withColumn("length", F.length("text")))
    strings = lines.select(col("number").alias("place"), "id", "text", "length")
    if chars_per_edit:
        is_short, is_long = _edit_threshold_flags(
            col("length"), max_edits, chars_per_edit
        )
        probes = lookup_join(
            shared_keys, strings.where(is_long), ["id"], "inner"
        ).select("place", col("key").alias("bucket"))
        short_matches = find_earlier_matches(
            strings.where(is_short), max_edits, tile_rows
        )
        long_matches = find_earlier_proportional_matches(
            strings.where(is_long), chars_per_edit, max_edits + 1, tile_rows, probes
        )
        matches = union_by_name(
            [
                short_matches,
                anti_join(long_matches, short_matches, ["place"], hot=False),
            ]
        )
    else:
        matches = find_earlier_matches(strings, max_edits, tile_rows)
    for name in ("place", "source"):
        locations = lines.select("number", col("place").alias(name))
        matches = lookup_join(
            matches.withColumnRenamed(name, "number"), locations, ["number"], "inner"
        ).drop("number")
    matches = materialize(matches)
    discard(lines)
    return matches


def _edit_threshold_flags(
    length: Column, max_edits: int, chars_per_edit: int
) -> tuple[Column, Column]:
    """Return whether a line can match under `max_edits`, and under a higher proportional threshold. Both can hold."""
    cutoff = (max_edits + 1) * chars_per_edit
    return length < cutoff + max_edits, length >= cutoff


def _place(line_no: Column) -> Column:
    return struct(
        "document.doc_id", "document.variant", line_no.alias("line_no")
    ).alias("place")


def _trim_line(line: Column) -> Column:
    """Trim whitespace. Trimming scans the whole line, so skip it when the first and last bytes are not whitespace."""
    raw = line.cast("binary")
    min_edge_byte = least(substring(raw, 1, 1), substring(raw, -1, 1))
    return when(min_edge_byte > lit(max(_WHITE_SPACE).encode()), line).otherwise(
        btrim(line, lit(_WHITE_SPACE))
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its location `place` and the trimmed `line`."""
    keyed = docs.select(document_key().alias("document"), "text")
    trimmed = transform(split("text", "\n"), _trim_line)
    lines = keyed.select("document", posexplode(trimmed).alias("line_no", "line"))
    return lines.where("line != ''").select(_place(col("line_no")), "line")


def _lookup_line_text(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the trimmed `text` of the line at `place` to each row of `candidates`."""

    def attach_text(lines: Column) -> Column:
        return transform(
            "rows",
            lambda row: row.withField(
                "text", _trim_line(lines[row["place"]["line_no"]])
            ),
        )

    lines_by_doc = candidates.groupBy(_line_document_key()).agg(
        collect_list(struct(*candidates.columns)).alias("rows")
    )
    candidate_docs = _with_line_numbers(
        docs.select(document_key().alias("document"), "text"), lines_by_doc, "inner"
    )
    return candidate_docs.select(
        inline(let(split("text", "\n"), attach_text))
    ).distinct()


def _with_line_numbers(
    texts: DataFrame, lines_by_doc: DataFrame, how: str
) -> DataFrame:
    """Join per-document line lists to `texts`.

    The lists grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return lookup_join(texts, lines_by_doc.hint("shuffle_hash"), ["document"], how)


def _line_document_key() -> Column:
    return struct("place.doc_id", "place.variant").alias("document")


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    return lines.groupBy(_line_document_key()).agg(
        sort_array(collect_set("place.line_no")).alias("line_nos")
    )
