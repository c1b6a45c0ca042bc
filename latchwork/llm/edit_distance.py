"""Banded bit-parallel edit distance as a column expression.

Uses the recurrence from Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances" (2003).
The deltas between adjacent cells in one column of the band are packed into a long, and the band slides down the
diagonal of the dynamic programming (DP) matrix.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    concat,
    encode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from latchwork.llm.expressions import bit_mask, let

# The band has up to limit + 1 cells, and adding two of its bit vectors must not overflow a long.
MAX_LIMIT = 60

# Number of DP columns the band can skip at once where the strings match.
_STRIDES = (64, 8)
_POWERS_OF_TWO = ", ".join(str(1 << power) for power in reversed(range(31)))
# UTF-32 is fixed-width, so a character can be indexed without scanning the string.
_BYTES_PER_CHAR = 4
_GALLOP_STEPS = ", ".join(
    str(_BYTES_PER_CHAR << power) for power in (*range(29), *reversed(range(29)))
)


def characters(text: Column) -> Column:
    """Split `text` into an array with one string per code point."""
    return when(text == "", array()).otherwise(split(text, ""))


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix in characters, using binary search."""

    def binary_search(pair: Column, min_length: Column) -> Column:
        def extend_match(matched: Column, step: Column) -> Column:
            is_equal = substr(pair[0], matched + 1, step) == substr(
                pair[1], matched + 1, step
            )
            return when(
                (step <= min_length - matched) & is_equal, matched + step
            ).otherwise(matched)

        return aggregate(expr(f"array({_POWERS_OF_TWO})"), lit(0), extend_match)

    def compute_length(pair: Column) -> Column:
        return let(
            least(length(pair[0]), length(pair[1])),
            lambda min_length: binary_search(pair, min_length),
        )

    return let(array(left, right), compute_length)


def banded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, or `limit + 1` if it exceeds `limit` or either string is null."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"the limit must lie between 0 and {MAX_LIMIT}, not {limit}")
    return least(
        let(
            _strip_common_affixes(left, right),
            lambda pair: _banded_distance(pair, lit(limit)),
        ),
        lit(limit + 1),
    )


def edit_distance_within(left: Column, right: Column, limit: Column) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds the row's `limit` or either string is null.

    Falls back to Ukkonen's algorithm when both the limit and the distance exceed `MAX_LIMIT`.
    """

    def compute_distance(pair: Column) -> Column:
        fallback = when(limit > MAX_LIMIT, _ukkonen_distance(pair, limit))
        return coalesce(_banded_distance(pair, least(limit, lit(MAX_LIMIT))), fallback)

    return let(_strip_common_affixes(left, right), compute_distance)


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Return both strings with their common prefix and suffix removed.

    These affixes do not affect the distance and usually make up most of the text. The binary search runs on bytes,
    because Spark would scan a string from the start at every step.
    """

    def strip_affixes(left_bytes: Column, right_bytes: Column) -> Column:
        min_length = least(length(left_bytes), length(right_bytes))

        def affix_length(
            max_length: Column, position: Callable[[Column, Column], Column]
        ) -> Column:
            def extend_match(matched: Column, step: Column) -> Column:
                is_equal = substring(
                    left_bytes, position(matched, step), step
                ) == substring(right_bytes, position(matched, step), step)
                return when(
                    (step <= max_length - matched) & is_equal, matched + step
                ).otherwise(matched)

            num_steps = log2(max_length + 1).cast("int") + 1
            return aggregate(
                F.slice(expr(f"array({_POWERS_OF_TWO})"), -num_steps, num_steps),
                lit(0),
                extend_match,
            )

        def strip_given_prefix(prefix_len: Column) -> Column:
            def slice_middle(suffix_len: Column) -> Column:
                middles = (
                    substring(
                        raw, prefix_len + 1, length(raw) - prefix_len - suffix_len
                    )
                    for raw in (left_bytes, right_bytes)
                )
                return array(*(middle.cast("string") for middle in middles))

            suffix_start = length(left_bytes) - affix_length(
                min_length - prefix_len, lambda matched, step: -matched - step
            )
            return let(
                length(left_bytes)
                - _align_to_char_boundary(left_bytes, suffix_start, 1),
                slice_middle,
            )

        return let(
            _align_to_char_boundary(
                left_bytes,
                affix_length(min_length, lambda matched, step: matched + 1),
                -1,
            ),
            strip_given_prefix,
        )

    return let(
        left.cast("binary"),
        lambda left_bytes: let(
            right.cast("binary"),
            lambda right_bytes: strip_affixes(left_bytes, right_bytes),
        ),
    )


def _align_to_char_boundary(
    utf8_bytes: Column, offset: Column, direction: int
) -> Column:
    """Move `offset` in the given `direction` to the nearest UTF-8 character boundary."""

    def skip_continuation_byte(pos: Column, step: Column) -> Column:
        return when(
            substring(utf8_bytes, pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf")),
            pos + step,
        ).otherwise(pos)

    return aggregate(
        array_repeat(lit(direction), _BYTES_PER_CHAR - 1),
        offset,
        skip_continuation_byte,
    )


def _ukkonen_distance(pair: Column, limit: Column) -> Column:
    """Return the edit distance using diagonal transitions (Ukkonen, 1985), or null if it exceeds `limit`.

    Tracks the furthest row reached on each diagonal after each edit, which is quadratic in the number of edits. Spark's
    `levenshtein` is quadratic in the string length, even with a threshold. Positions and diagonals are in bytes.
    """

    def compute_distance(left: Column, right: Column) -> Column:
        height, width = length(left), length(right)
        target_diagonal = width - height

        def make_frontier(
            edits: Column, min_diagonal: Column, furthest_rows: Column
        ) -> Column:
            return struct(
                edits.alias("edits"),
                min_diagonal.alias("lowest"),
                furthest_rows.alias("reach"),
            )

        def is_done(state: Column) -> Column:
            return (
                get(
                    state["reach"],
                    ((target_diagonal - state["lowest"]) / _BYTES_PER_CHAR).cast("int"),
                )
                == height
            )

        def advance_frontier(state: Column, edits: Column) -> Column:
            used = edits * _BYTES_PER_CHAR
            remaining = (limit - edits) * _BYTES_PER_CHAR
            min_diagonal = greatest(-used, target_diagonal - remaining, -height)
            max_diagonal = least(used, target_diagonal + remaining, width)

            def find_furthest_row(diagonal: Column, index: Column) -> Column:
                lower, same, higher = (
                    get(state["reach"], i) for i in (index - 1, index, index + 1)
                )
                row = least(
                    greatest(lower, greatest(same, higher) + _BYTES_PER_CHAR),
                    height,
                    width - diagonal,
                )
                return let(
                    row, lambda start: _extend_diagonal(left, right, start, diagonal)
                )

            def extend_diagonals(offset: Column) -> Column:
                return transform(
                    sequence(min_diagonal, max_diagonal, lit(_BYTES_PER_CHAR)),
                    lambda d, i: find_furthest_row(d, offset + i),
                )

            next_state = make_frontier(
                edits,
                min_diagonal,
                let(
                    ((min_diagonal - state["lowest"]) / _BYTES_PER_CHAR).cast("int"),
                    extend_diagonals,
                ),
            )
            return when(is_done(state), state).otherwise(next_state)

        zero = lit(0)
        initial_state = make_frontier(
            zero, zero, array(_extend_diagonal(left, right, zero, zero))
        )
        final_state = aggregate(
            sequence(lit(1), limit), initial_state, advance_frontier
        )
        return when(
            F.abs(target_diagonal) <= limit * _BYTES_PER_CHAR,
            let(final_state, lambda state: when(is_done(state), state["edits"])),
        )

    left_utf32, right_utf32 = (encode(pair[side], "UTF-32") for side in (0, 1))
    return let(
        left_utf32,
        lambda left: let(right_utf32, lambda right: compute_distance(left, right)),
    )


def _extend_diagonal(
    left: Column, right: Column, start: Column, diagonal: Column
) -> Column:
    """Return the byte offset in `left` where its match with `right` along `diagonal` ends, beginning at `start`.

    Most matches end immediately, so the first few characters are checked before the galloping search.
    """

    def matches_at(pos: Column, size: Column) -> Column:
        return substring(left, pos + 1, size) == substring(
            right, pos + diagonal + 1, size
        )

    def extend_match(pos: Column, step: Column) -> Column:
        is_valid_step = (step <= pos - start + _BYTES_PER_CHAR) & (
            step <= length(left) - pos
        )
        return when(is_valid_step & matches_at(pos, step), pos + step).otherwise(pos)

    end = aggregate(expr(f"array({_GALLOP_STEPS})"), start, extend_match)
    for size in range(4 * _BYTES_PER_CHAR, 0, -_BYTES_PER_CHAR):
        end = call_function(
            "if", matches_at(start, lit(size)), end, start + (size - _BYTES_PER_CHAR)
        )
    return end


def _banded_distance(pair: Column, limit: Column) -> Column:
    """Return the edit distance computed within a diagonal band, or null if it exceeds `limit`.

    An alignment must end on the final cell's diagonal, so it can deviate by at most half of its spare edits.
    """

    def compute_distance(chars: Column) -> Column:
        length_diff = F.size(chars[0]) - F.size(chars[1])
        upper_width = shiftright(limit - length_diff, 1)
        lower_width = shiftright(limit + length_diff, 1)
        padded_rows = concat(
            array_repeat(lit(""), upper_width),
            chars[0],
            array_repeat(lit(""), lower_width - length_diff),
        )
        band_width = upper_width + lower_width + 1
        fields = {
            "rows": padded_rows,
            "columns": chars[1],
            "cells": band_width,
            "band": bit_mask(band_width) - 1,
        }
        fields |= {
            "last_cell": bit_mask(band_width - 1),
            "diagonal": bit_mask(length_diff + upper_width),
            "limit": limit.cast("long"),
        }
        grid = struct(*(value.alias(name) for name, value in fields.items()))
        initial_state = array(
            bit_mask(band_width) - bit_mask(upper_width),
            bit_mask(upper_width) - 1,
            F.abs(length_diff).cast("long"),
        )
        return when(
            F.abs(length_diff) <= limit,
            let(grid, lambda bound_grid: _slide_band(bound_grid, initial_state)),
        )

    char_arrays = array(characters(pair[0]), characters(pair[1]))
    return let(
        let(char_arrays, compute_distance), lambda edits: when(edits <= limit, edits)
    )


def _slide_band(grid: Column, initial_state: Column) -> Column:
    """Slide the band across the DP matrix and return the resulting distance.

    Bit k of column j represents padded row j + k. The state holds the positive and negative vertical delta vectors
    (`vp` and `vn`) and the distance along the final cell's diagonal. That distance never decreases, so updates stop
    once it exceeds the limit.
    """
    rows, columns, band_width, band_mask = (
        grid[name] for name in ("rows", "columns", "cells", "band")
    )
    empty_mask = lit(0).cast("long")

    def build_match_mask(char: Column, j: Column) -> Column:
        def push_bit(mask: Column, row_char: Column) -> Column:
            shifted = shiftright(mask, 1)
            return call_function(
                "if", row_char == char, shifted.bitwiseOR(grid["last_cell"]), shifted
            )

        return aggregate(F.slice(rows, j + 1, band_width), empty_mask, push_bit)

    def advance_column(state: Column, j: Column) -> Column:
        vp, vn, distance = state[0], state[1], state[2]

        def find_diagonal_zeros(match_mask: Column) -> Column:
            carry = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def update_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            hn = d0.bitwiseAND(vp)
            shifted_d0 = shiftright(d0, 1)
            return array(
                hn.bitwiseOR(bitwise_not(shifted_d0.bitwiseOR(hp))).bitwiseAND(
                    band_mask
                ),
                shifted_d0.bitwiseAND(hp),
                distance + (d0.bitwiseAND(grid["diagonal"]) == 0).cast("long"),
            )

        return let(
            let(
                let(columns[j], lambda char: build_match_mask(char, j)),
                find_diagonal_zeros,
            ),
            update_state,
        )

    def scan_columns(
        start_state: Column,
        start: Column,
        count: Column,
        stride: int,
        *finer_strides: int,
    ) -> Column:
        def process_stride(state: Column, j: Column) -> Column:
            """Advance one stride. A column with a single local minimum is unchanged while the strings match there."""
            vp, vn, distance = state[0], state[1], state[2]
            has_single_minimum = (vp.bitwiseOR(vn) == band_mask) & (
                vn.bitwiseAND(vn + 1) == 0
            )
            argmin_row = j + bit_count(vn)
            if finer_strides:
                is_equal = F.slice(rows, argmin_row + 1, stride) == F.slice(
                    columns, j + 1, stride
                )
                next_state = scan_columns(
                    state, j, least(lit(stride), F.size(columns) - j), *finer_strides
                )
            else:
                is_equal = get(rows, argmin_row) == columns[j]
                next_state = advance_column(state, j)
            return when(
                (distance > grid["limit"]) | has_single_minimum & is_equal, state
            ).otherwise(next_state)

        return aggregate(
            sequence(start, start + count - 1, lit(stride)), start_state, process_stride
        )

    final_state = when(
        F.size(columns) > 0,
        scan_columns(initial_state, lit(0), F.size(columns), *_STRIDES, 1),
    ).otherwise(initial_state)
    return final_state[2].cast("int")
