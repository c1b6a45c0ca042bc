"""Edit-distance self-join that finds near-duplicates of earlier strings using only DataFrame operations.

Based on Li et al., "Pass-Join" (VLDB 2012). With k edits allowed, a string is split into k + 1 segments, so any similar
string must contain one of them unchanged, near its original position. Segments are indexed by length class and segment
number, and each string probes the index with the few substrings that could match a segment.

Index buckets can be heavily skewed, so members of a large bucket are first compared only with its earliest member.
Buckets that remain oversized, such as those from templated lines, are stripped of the text all members share and then
repartitioned. The remaining pairs are filtered in bounded-size tiles using a few bit operations per pair. Each string's
best candidate is verified first, and the others only if that fails. None of these steps introduces false negatives.

When the edit limit is proportional to length, segments have fixed widths and more are added from both ends. Their keys
start at word boundaries, so most shifts of a probe produce the same key. Near-duplicates share most of their many
buckets, so they are compared in a single `home` bucket instead. These buckets are tiled without repartitioning.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from latchwork.llm.edit_distance import (
    banded_edit_distance,
    characters,
    common_prefix_length,
    edit_distance_within,
)
from latchwork.llm.expressions import bit_mask, let
from latchwork.operators.joins import (
    flag_unique_key_matches,
    lookup_join,
    union_by_name,
)
from latchwork.sources.scratch import discard, materialize

TILE_ROWS = 1024

# In buckets larger than this, each member is first compared with the earliest member.
_SMALL_BUCKET_SIZE = 16
_REPARTITIONS = 2
_TAG_BITS = 56
_MAX_RANK = (1 << 63 - _TAG_BITS) - 1
_LETTER_GROUPS = 32
_PARITY_LONGS = 4
# Each long packs four character counts. They cannot overflow, as text is counted in chunks of 2^14 characters.
_COUNT_BITS = 16
_PIECE_BITS = 14
# Prefix and suffix lengths are rounded down to a multiple of this, so they are equal for texts of similar length.
_END_STEP = 32
# Windows with at most this many shifts (the common case) use a regex specialized for their size.
_MAX_COUNTED_SHIFTS = 10


def segment_keys(
    text: Column, max_edits: int, width_step: int, length: Column | None = None
) -> Column:
    """Return hashed blocking keys such that any two texts within `max_edits` share at least one.

    Segment lengths are multiples of `width_step`. Larger values produce fewer, less selective keys. Pass a precomputed
    `length` column to avoid recounting characters.
    """
    length = F.length(text) if length is None else length
    return _segment_probes(
        text, length, max_edits, width_step, lambda key, start, width, is_own: key
    )


def find_earlier_matches(
    strings: DataFrame, max_edits: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find all strings that are within `max_edits` of an earlier string.

    `strings` must have a `text` column and a unique, sortable `place` column. Returns each matched string's `place`,
    the `place` of one earlier match as `source`, and their edit distance as `edits`. For a given key, a task compares
    at most about `tile_rows` by `tile_rows` strings.
    """
    member = struct(
        "place",
        F.length("text").alias("length"),
        _bigram_parity(col("text")).alias("parity"),
    )
    strings = materialize(
        strings.select(
            "place", "text", member.alias("member"), lit(0).cast("long").alias("scope")
        )
    )
    is_match = col("edits") <= max_edits
    may_repeat = _passes_parity_filter(max_edits, _parity_hamming_distance())
    find_closest = partial(
        _find_closest_matches,
        strings=strings,
        distance=partial(banded_edit_distance, limit=max_edits),
    )
    initial_matches = materialize(
        find_closest(
            _select_all_pairs(
                _pair_with_earliest(
                    _build_bucket_entries(strings, max_edits), may_repeat
                )
            )
        ).where(is_match)
    )

    scratch_tables, entries = _split_large_buckets(
        flag_unique_key_matches(strings, initial_matches, ["place"], "is_settled"),
        max_edits,
        tile_rows,
    )
    matches = _with_tiled_matches(
        initial_matches,
        entries,
        may_repeat,
        _parity_hamming_distance(),
        find_closest,
        is_match,
        tile_rows,
    )
    discard(strings, initial_matches, *scratch_tables)
    return matches


def proportional_keys(
    text: Column, chars_per_edit: int, min_edits: int, length: Column | None = None
) -> Column:
    """Return hashed blocking keys for an edit limit proportional to text length.

    Two texts share at least one key if they are within one edit per `chars_per_edit` characters of the shorter text,
    provided they are long enough to allow `min_edits`. Half of the segments are numbered from each end. One end must
    have fewer edits than segments, so one segment there is unchanged and shifted by at most its number. A segment's key
    is the substring after its first space, or after its first character if no space occurs early enough.
    """
    width = chars_per_edit * min_edits // (min_edits + 1)
    length = F.length(text) if length is None else length
    max_edits = (length / chars_per_edit).cast("int")
    windows = _probe_windows(max_edits, width, chars_per_edit, min_edits)

    def get_length_class(size: Column) -> Column:
        return floor(log(1 + 16 / chars_per_edit, size))

    def build_keys(length_class: Column) -> Column:
        """Build keys for the text's length class, and for the next lower class if it could match a text there."""

        def hash_windows(extract: Callable[[Column], Column]) -> Column:
            def hash_window(window: Column) -> Column:
                shift_keys = _window_shift_keys(extract(window), window["size"], width)
                return transform(
                    shift_keys,
                    lambda key: xxhash64(window["segment"], key).bitwiseXOR(
                        length_class
                    ),
                )

            return flatten(transform(windows, hash_window))

        def hash_from_bytes(text_bytes: Column) -> Column:
            return hash_windows(
                lambda window: substring(
                    text_bytes, window["start"], window["size"]
                ).cast("string")
            )

        def hash_from_ends(ends: Column) -> Column:
            return hash_windows(
                lambda window: substring(
                    ends[window["segment"].bitwiseAND(1)],
                    window["start"],
                    window["size"],
                )
            )

        def add_lower_class_keys(keys: Column) -> Column:
            lower_keys = transform(
                keys,
                lambda key: key.bitwiseXOR(length_class).bitwiseXOR(length_class - 1),
            )
            return when(
                get_length_class(length - max_edits) < length_class,
                concat(lower_keys, keys),
            ).otherwise(keys)

        # Spark scans a string from the start to locate a character. Single-byte text can be sliced directly as bytes.
        # Otherwise, extract the suffix first so that its segments do not rescan the prefix.
        suffix = substr(
            text, greatest(length + array_min(windows["start"]), lit(0)) + 1
        )
        ascii_keys = when(
            octet_length(text) == length, let(text.cast("binary"), hash_from_bytes)
        )
        return let(
            ascii_keys.otherwise(let(array(text, suffix), hash_from_ends)),
            add_lower_class_keys,
        )

    return let(get_length_class(length), build_keys)


def find_earlier_proportional_matches(
    strings: DataFrame,
    chars_per_edit: int,
    min_edits: int,
    tile_rows: int = TILE_ROWS,
    probes: DataFrame | None = None,
) -> DataFrame:
    """Like `find_earlier_matches`, but allow one edit per `chars_per_edit` characters of the shorter string.

    All `strings` must be long enough to allow `min_edits`, which must be at least 1. The input is read several times,
    so it should be a scan or a materialized table. Precomputed `proportional_keys` can be passed as `probes`, with one
    row per distinct (`place`, `bucket`). Probes that cannot produce a match may be omitted.
    """

    def get_edit_limit(*lengths: str | Column) -> Column:
        return (least(*lengths) / chars_per_edit).cast("int")

    def distance(left: Column, right: Column) -> Column:
        return let(
            get_edit_limit(F.length(left), F.length(right)),
            lambda max_edits: edit_distance_within(left, right, max_edits),
        )

    limit = get_edit_limit("member.length", "earlier.length")
    is_match = isnotnull("edits")
    hamming_distance = sum(
        _parity_hamming_distance(f"parity_{n}") for n in range(_PARITY_LONGS)
    )
    may_repeat = _passes_parity_filter(
        limit, hamming_distance
    ) & _passes_char_count_filter(limit)
    find_closest = partial(_find_closest_matches, strings=strings, distance=distance)

    if probes is None:
        keys = let(
            col("text"), lambda text: proportional_keys(text, chars_per_edit, min_edits)
        )
        probes = strings.select("place", explode(array_distinct(keys)).alias("bucket"))
    home_buckets = _assign_home_buckets(probes)
    sketches = lookup_join(
        _build_sketches(strings),
        home_buckets.select("place", "home"),
        ["place"],
        "inner",
        hot=False,
    )
    members = materialize(sketches.select("place", struct("*").alias("member")))
    leader_pairs = lookup_join(
        home_buckets.select("place", explode("leaders").alias("leader")),
        members,
        ["place"],
        "inner",
    )
    leader_pairs = lookup_join(
        leader_pairs, members.toDF("leader", "earlier"), ["leader"], "inner"
    )
    initial_matches = materialize(
        find_closest(_select_all_pairs(leader_pairs.where(may_repeat))).where(is_match)
    )

    memberships = materialize(
        flag_unique_key_matches(
            _build_bucket_memberships(home_buckets),
            initial_matches,
            ["place"],
            "is_settled",
        )
    )
    entries = materialize(
        lookup_join(
            _filter_shared_buckets(memberships), members, ["place"], "inner"
        ).drop("place")
    )
    discard(home_buckets, members, memberships)
    is_candidate = (
        expr("bucket = member.home OR member.home != earlier.home") & may_repeat
    )
    segments = entries.withColumn("is_own", lit(True))
    matches = _with_tiled_matches(
        initial_matches,
        segments,
        is_candidate,
        hamming_distance,
        find_closest,
        is_match,
        tile_rows,
    )
    discard(initial_matches, entries)
    return matches


def _probe_windows(
    max_edits: Column, width: int, chars_per_edit: int, min_edits: int
) -> Column:
    """Return the `start` and `size` of the probe window for each `segment`.

    Even segments are counted from the start of the text and odd segments from the end. Each allowed edit adds more
    characters than the probe `width`. Each extra character lengthens a segment and saves one shift, since two texts can
    then match anywhere within the segment. From segment number `half_width` on, the shifts of neighbouring segments are
    contiguous, so a single window covers them all.
    """
    half_width = width // 2
    covered = [0, 0]
    window_literals = []
    for segment in range(2 * half_width):
        (index, side), required_edits = divmod(segment, 2), max(segment, min_edits)
        slack = min(
            index,
            chars_per_edit * required_edits
            - sum(covered)
            - (required_edits + 1 - segment) * width,
        )
        start_offset, end_offset = (
            covered[side] - index + slack,
            covered[side] + index + width,
        )
        window_literals.append(
            f"({segment}, {-end_offset if side else start_offset + 1}, {end_offset - start_offset})"
        )
        covered[side] += width + slack

    def merge_windows(side: int) -> Column:
        last_index = shiftright(max_edits - side, 1)
        start_offset = covered[side] - half_width
        end_offset = covered[side] + (last_index - half_width + 1) * width + last_index
        return struct(
            lit(2 * half_width + side),
            -end_offset if side else lit(start_offset + 1),
            end_offset - start_offset,
        ).cast(schema)

    schema = "struct<segment: int, start: int, size: int>"
    fixed_windows = expr(f"array({', '.join(window_literals)})").cast(
        f"array<{schema}>"
    )
    windows = when(max_edits < 2 * half_width, fixed_windows).otherwise(
        concat(fixed_windows, array(merge_windows(0), merge_windows(1)))
    )
    return F.slice(windows, 1, max_edits + 1)


def _window_shift_keys(window_text: Column, size: Column, width: int) -> Column:
    """Extract the string keys for all shifts in a window. Each regex match skips the shifts that share its key.

    A lookbehind over the few preceding shifts is cheaper than a lookahead over a whole probe. Java may undercount those
    shifts next to a character above U+FFFF, which only produces extra keys.
    """
    max_skip = max(1, width // 3)

    def extract_keys(shift_guard: str) -> Column:
        pattern = rf"(?s)\G{shift_guard}(?:[^ ]{{0,{max_skip - 1}}}+ |.)(?=(.{{{width - max_skip}}}))"
        return regexp_extract_all(window_text, lit(pattern), 1)

    keys = extract_keys(rf"(?:\A|(?=.{{{width}}}))")
    for num_shifts in range(_MAX_COUNTED_SHIFTS, 0, -1):
        keys = call_function(
            "if",
            size == width + num_shifts - 1,
            extract_keys(f"(?<!.{{{num_shifts}}})"),
            keys,
        )
    return keys


def _assign_home_buckets(probes: DataFrame) -> DataFrame:
    """Assign a `home` bucket to each `place` that shares a bucket, and return the result as a scratch table.

    Each row also lists the shared `buckets` and the earliest members (`leaders`) of the large ones. Strings get the
    same `home` if the earliest string across all their buckets is the same.
    """
    probes = materialize(probes)
    bucket_stats = probes.groupBy("bucket").agg(
        F.min("place").alias("leader"), count("*").alias("size")
    )
    home_buckets = materialize(
        lookup_join(probes, bucket_stats.where("size > 1"), ["bucket"], "inner")
        .groupBy("place")
        .agg(
            xxhash64(F.min("leader")).alias("home"),
            collect_list("bucket").alias("buckets"),
            collect_set(when(col("size") > _SMALL_BUCKET_SIZE, col("leader"))).alias(
                "leaders"
            ),
        )
    )
    discard(probes)
    return home_buckets


def _build_bucket_memberships(home_buckets: DataFrame) -> DataFrame:
    """Map each `place` to its home bucket and to any of its buckets that contain strings with a different home."""
    probes = home_buckets.select("place", "home", explode("buckets").alias("bucket"))
    mixed_buckets = (
        probes.groupBy("bucket")
        .agg((F.min("home") != F.max("home")).alias("is_mixed"))
        .where("is_mixed")
    )
    cross_home_probes = lookup_join(probes, mixed_buckets, ["bucket"], "left_semi")
    return union_by_name(
        [
            home_buckets.select("place", col("home").alias("bucket")),
            cross_home_probes.drop("home"),
        ]
    )


def _with_tiled_matches(
    initial_matches: DataFrame,
    entries: DataFrame,
    may_repeat: Column,
    hamming_distance: Column,
    find_closest: Callable,
    is_match: Column,
    tile_rows: int,
) -> DataFrame:
    """Union `initial_matches` with the matches that `find_closest` verifies for the remaining members of `entries`."""
    candidates = _in_tiles(
        entries.where(~col("is_settled")), entries, may_repeat, tile_rows
    )
    best_pairs = materialize(_select_best_pairs(candidates, hamming_distance))
    best_results = materialize(find_closest(best_pairs))

    unmatched_entries = lookup_join(
        entries.select("*", "member.place"),
        best_results.where(~is_match),
        ["place"],
        "left_semi",
    )
    fallback_pairs = _select_all_pairs(
        _in_tiles(unmatched_entries, entries, may_repeat, tile_rows)
    )
    fallback_results = find_closest(
        lookup_join(
            fallback_pairs, best_pairs, ["source_tag", "tag"], "left_anti", hot=False
        )
    )
    matches = materialize(
        union_by_name([initial_matches, best_results, fallback_results]).where(is_match)
    )
    discard(best_pairs, best_results)
    return matches


def _split_large_buckets(
    strings: DataFrame, max_edits: int, tile_rows: int
) -> tuple[list[DataFrame], DataFrame]:
    """Repartition oversized buckets, returning the scratch tables of every level and the entries of the leaf buckets."""
    is_oversized = col("unsettled") > tile_rows
    remainders = strings
    entries = materialize(_build_shared_entries(strings, max_edits))
    scratch_tables, leaf_entries = [entries], []
    while (
        len(leaf_entries) < _REPARTITIONS and not entries.where(is_oversized).isEmpty()
    ):
        leaf_entries.append(entries.where(~is_oversized))
        remainders = materialize(
            _strip_shared_text(entries.where(is_oversized), remainders)
        )
        entries = materialize(_build_shared_entries(remainders, max_edits))
        scratch_tables += [remainders, entries]
    return scratch_tables, union_by_name([*leaf_entries, entries])


def _segment_probes(
    text: Column,
    length: Column,
    max_edits: int,
    width_step: int,
    make_probe: Callable[..., Column],
) -> Column:
    """Return `make_probe(key, start, width, is_own)` for each of the text's own segments and probe substrings.

    In any match, some segment i is unchanged and has exactly i edits before it. This bounds its shift from either end
    and anchors the last segment to the end of the text. Only the longer text needs to probe: in its own length class
    and, if it is near the lower boundary, in the next lower class.
    """
    class_size = (max_edits + 1) * width_step

    def build_class_probes(length_class: Column, is_own_class: bool) -> Column:
        width = length_class * width_step
        shifts = [
            (i, shift)
            for i in range(max_edits)
            for shift in range(-min(i, max_edits - i), i + 1)
        ]
        windows = [
            *((i, width * i + shift, shift == 0) for i, shift in shifts),
            (max_edits, length - width, True),
        ]
        probes = (
            make_probe(
                xxhash64(width, lit(i), substr(text, start + 1, width)),
                start,
                width,
                is_own_class and is_unshifted,
            )
            for i, start, is_unshifted in windows
        )
        return array(*probes)

    own_class = (length / class_size).cast("int")
    lowest_class = ((length - max_edits) / class_size).cast("int")
    lower_class_probes = when(
        lowest_class < own_class, build_class_probes(lowest_class, False)
    ).otherwise(array())
    return concat(build_class_probes(own_class, True), lower_class_probes)


def _build_bucket_entries(
    remainders: DataFrame, max_edits: int, *extra_cols: str | Column
) -> DataFrame:
    """Explode each `text` into one row per probe. Only texts with the same `scope` share a `bucket`."""

    def make_probe(key: Column, start: Column, width: Column, is_own: bool) -> Column:
        bucket = xxhash64("scope", key).alias("bucket")
        return struct(
            bucket,
            start.alias("start"),
            width.alias("width"),
            lit(is_own).alias("is_own"),
        )

    return remainders.select(
        "member",
        *extra_cols,
        inline(
            _segment_probes(col("text"), F.length("text"), max_edits, 1, make_probe)
        ),
    )


def _remainder_id() -> Column:
    return xxhash64("scope", "text").alias("rest_id")


def _build_shared_entries(remainders: DataFrame, max_edits: int) -> DataFrame:
    return _filter_shared_buckets(
        _build_bucket_entries(remainders, max_edits, "is_settled", _remainder_id())
    )


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose bucket still has pairs to compare, adding its `size` and unmatched count (`unsettled`)."""
    unmatched_count = count_if(~col("is_settled")).alias("unsettled")
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("size"), unmatched_count
    )
    return lookup_join(
        entries, bucket_stats.where("size > 1 AND unsettled > 0"), ["bucket"], "inner"
    )


def _strip_shared_text(
    oversized_entries: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Remove the bucket's segment from each entry's text, then strip the prefix and suffix common to the bucket.

    Removing a segment that an alignment preserves does not increase the edit distance. The bucket becomes the new scope.
    """
    text = col("text")
    stripped = lookup_join(
        oversized_entries,
        remainders.select("member", _remainder_id(), "text"),
        ["member", "rest_id"],
        "inner",
    )
    stripped = stripped.withColumn(
        "text",
        concat(F.left(text, "start"), substr(text, col("start") + col("width") + 1)),
    )
    affix_lengths = stripped.groupBy("bucket").agg(
        common_prefix_length(F.min(text), F.max(text)).alias("head"),
        common_prefix_length(F.min(reverse(text)), F.max(reverse(text))).alias("tail"),
        F.min(F.length(text)).alias("shortest"),
    )
    remainder = substr(
        text,
        col("head") + 1,
        F.length(text) - least(col("head") + col("tail"), "shortest"),
    )
    joined = lookup_join(stripped, affix_lengths, ["bucket"], "inner")
    return joined.select(
        "member", "is_settled", col("bucket").alias("scope"), remainder.alias("text")
    ).distinct()


def _bigram_parity(text: Column) -> Column:
    """Return a 64-bit parity signature in which each character bigram toggles one bit."""

    def xor_bigrams(chars: Column) -> Column:
        masks = transform(
            chars, lambda char, i: bit_mask(F.hash(char, get(chars, i + 1)))
        )
        return aggregate(
            masks, lit(0).cast("long"), lambda parity, mask: parity.bitwiseXOR(mask)
        )

    return let(characters(text), xor_bigrams)


def _build_sketches(strings: DataFrame) -> DataFrame:
    """Build a sketch per `place`: text `length`, a bigram parity spanning several longs and character group `counts`.

    `end_counts` holds the counts for the first and last `end_length` characters. Characters are exploded into rows so
    that Spark aggregates them in generated code before the shuffle.
    """

    def end_length_sql(length: str) -> str:
        return f"int({length} DIV {2 * _END_STEP}) * {_END_STEP} AS end_length"

    def counts_sql(condition: str) -> str:
        fields = [
            f"shiftright(pack_{n}, {shift})"
            for n in pack_indices
            for shift in range(0, 64, _COUNT_BITS)
        ]
        return ", ".join(
            f"int(sum(if({condition}, {field} & {(1 << _COUNT_BITS) - 1}, 0)))"
            for field in fields
        )

    char_arrays = strings.select("place", characters(col("text")).alias("letters"))
    char_arrays = char_arrays.selectExpr(
        "*", "size(letters) AS length", end_length_sql("size(letters)")
    )
    char_rows = char_arrays.select(
        "*", posexplode_outer("letters").alias("at", "letter")
    ).selectExpr(
        "place",
        "if(at < end_length, 0, if(at < length - end_length, 1, 2)) AS part",
        f"coalesce(at, 0) >> {_PIECE_BITS} AS piece",
        f"coalesce(ascii(letter), 0) & {_LETTER_GROUPS - 1} AS kind",
        f"hash(letter, get(letters, at + 1)) & {64 * _PARITY_LONGS - 1} AS bigram",
    )
    parity_exprs = [
        f"bit_xor(shiftleft(bigint(bigram >> 6 = {n}), bigram)) AS parity_{n}"
        for n in range(_PARITY_LONGS)
    ]
    pack_indices = range(_LETTER_GROUPS // 4)
    count_exprs = [
        f"sum(shiftleft(bigint(kind >> 2 = {n}), kind * {_COUNT_BITS})) AS pack_{n}"
        for n in pack_indices
    ]
    chunk_sketches = char_rows.groupBy("place", "part", "piece").agg(
        *map(expr, ["count(*) AS length", *parity_exprs, *count_exprs])
    )

    merge_exprs = [
        "sum(length) AS length",
        end_length_sql("sum(length)"),
        *(f"bit_xor(parity_{n}) AS parity_{n}" for n in range(_PARITY_LONGS)),
        f"array({counts_sql('true')}) AS counts",
        f"array({counts_sql('part = 0')}, {counts_sql('part = 2')}) AS end_counts",
    ]
    return chunk_sketches.groupBy("place").agg(*map(expr, merge_exprs))


def _passes_char_count_filter(max_edits: Column) -> Column:
    """Return a character count predicate with no false negatives, even for large edit limits.

    Each edit changes two counts, or one count and the length. Edits at opposite ends can cancel out, so prefixes and
    suffixes of equal length are also compared. Within those, an edit changes two counts, or one count and that of the
    character it shifts across the boundary.
    """

    def l1_distance(field: str) -> Column:
        """Sum the absolute differences. An unrolled sum would make the join's code too large for the JVM to compile."""
        diffs = zip_with(
            f"member.{field}", f"earlier.{field}", lambda x, y: F.abs(x - y)
        )
        return aggregate(diffs, lit(0), lambda acc, diff: acc + diff)

    has_similar_ends = expr("member.end_length != earlier.end_length") | (
        l1_distance("end_counts") <= 2 * max_edits
    )
    return (
        l1_distance("counts") + _length_difference() <= 2 * max_edits
    ) & has_similar_ends


def _length_difference() -> Column:
    return F.abs(col("member.length") - col("earlier.length"))


def _parity_hamming_distance(field: str = "parity") -> Column:
    return bit_count(col("member")[field].bitwiseXOR(col("earlier")[field]))


def _passes_parity_filter(max_edits: int | Column, hamming_distance: Column) -> Column:
    """Return a predicate with no false negatives: a substitution flips at most four parity bits, other edits three."""
    length_diff = _length_difference()
    return (
        (length_diff <= max_edits)
        & (hamming_distance + length_diff <= 4 * max_edits)
        & expr("earlier.place < member.place")
    )


def _pair_with_earliest(entries: DataFrame, may_repeat: Column) -> DataFrame:
    """Pair each `member` of a large bucket with its earliest member (`earlier`), filtered by `may_repeat`."""
    earliest = entries.groupBy("bucket").agg(
        F.min("member").alias("earlier"), count("*").alias("size")
    )
    return lookup_join(
        entries, earliest.where(col("size") > _SMALL_BUCKET_SIZE), ["bucket"], "inner"
    ).where(may_repeat)


def _in_tiles(
    asking: DataFrame, entries: DataFrame, may_repeat: Column, tile_rows: int
) -> DataFrame:
    """Pair each `member` of `asking` with every `earlier` member of its buckets, filtered by `may_repeat`.

    Each bucket is salted into a grid: the probe side (`asking`) is hashed across rows, `entries` across columns, and
    each tile is a separate join key.
    """

    def assign_salt(count_col: str) -> Column:
        return pmod(xxhash64("member"), ceil(col(count_col) / tile_rows))

    def explode_salts(count_col: str) -> Column:
        return explode(
            sequence(lit(0).cast("long"), ceil(col(count_col) / tile_rows) - 1)
        )

    join_keys = ["bucket", "row", "column"]
    later = asking.select(
        "bucket", assign_salt("unsettled"), explode_salts("size"), "member", "is_own"
    )
    earlier = entries.select(
        "bucket", explode_salts("unsettled"), assign_salt("size"), "member", "is_own"
    )
    pairs = later.toDF(*join_keys, "member", "is_own").join(
        earlier.toDF(*join_keys, "earlier", "is_segment"), join_keys
    )
    return pairs.where(expr("is_own OR is_segment") & may_repeat)


def _position_hash(place: str) -> Column:
    """Return a compact hash of `place`. A collision only adds another pair to verify."""
    return shiftrightunsigned(xxhash64(place), 64 - _TAG_BITS)


def _select_all_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        _position_hash("member.place").alias("tag"),
        _position_hash("earlier.place").alias("source_tag"),
    ).distinct()


def _select_best_pairs(candidates: DataFrame, hamming_distance: Column) -> DataFrame:
    """Select each member's pair with the lowest Hamming distance. Taking the minimum of packed longs avoids a sort."""
    packed_rank = shiftleft(
        least(hamming_distance, lit(_MAX_RANK)).cast("long"), _TAG_BITS
    ) + _position_hash("earlier.place")
    best_tag = F.min(packed_rank).bitwiseAND((1 << _TAG_BITS) - 1)
    return candidates.groupBy(_position_hash("member.place").alias("tag")).agg(
        best_tag.alias("source_tag")
    )


def _find_closest_matches(
    pairs: DataFrame, strings: DataFrame, distance: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the closest earlier `source` and its `edits` per `place` in `pairs`, or nulls if all distances are null."""
    texts = strings.select(_position_hash("place").alias("tag"), "place", "text")
    sources = texts.toDF("source_tag", "source", "source_text")
    text_pairs = lookup_join(
        lookup_join(pairs, texts, ["tag"], "inner"), sources, ["source_tag"], "inner"
    )
    earlier_text = when(col("source") < col("place"), col("source_text"))

    def make_match(edits: Column) -> Column:
        return when(edits.isNotNull(), struct(edits.alias("edits"), "source"))

    scored_pairs = text_pairs.select(
        "place", let(distance(col("text"), earlier_text), make_match).alias("match")
    )
    return (
        scored_pairs.groupBy("place")
        .agg(F.min("match").alias("match"))
        .select("place", "match.source", "match.edits")
    )
