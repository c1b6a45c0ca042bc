"""Texts and their words as flat arrays, for the operators that work on Arrow batches inside tasks."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# A task works on about this much text at a time, or on one text if that is longer.
CHUNK_BYTES = 4 << 20


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Consecutive ranges of whole `texts` that hold about `chunk_bytes` each."""
    chunk_of_text = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // chunk_bytes
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_of_text)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, end)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`batches`, cut by the size of their column `text`."""
    return (
        batch[part] for batch in batches for part in iter_text_slices(batch["text"])
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """The column that `function` computes from chunks of `text`, in which invalid UTF-8 has been replaced."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[part]) for part in iter_text_slices(texts)]
        )

    return arrow_udf(apply, result_type)(make_valid_utf8(text))


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all `strings` end to end, and the offsets that delimit them. Null counts as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All integers from each start up to its end, preceded by the number of the range that each came from."""
    sizes = ends - starts
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + (ends - np.cumsum(sizes))[owners]


@dataclass(frozen=True)
class Words:
    """The words of some texts, in order.

    Attributes:
        data: The lower-cased texts in UTF-8, each followed by a line break.
        text_offsets: Where in `data` each text starts, and where the last one ends.
        starts: Where in `data` each word starts.
        ends: Where in `data` each word ends.
        firsts: The number of each text's first word, and the number of all words.
        codes: Each word's index in `distinct`.
        distinct: The different words.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, code and number of occurrences of each text's different words, ordered by text."""
        width = max(len(self.distinct), 1)
        pairs, counts = np.unique(
            self.owners() * width + self.codes, return_counts=True
        )
        return *np.divmod(pairs, width), counts


def split_words(
    texts: pa.Array, joiners: bytes = b"", word_bytes: int | None = None
) -> Words:
    """Lower-case `texts` and take the runs of letters, marks and digits of any script. Null has no words.

    One of the ASCII characters in `joiners` belongs to a word if it stands between two word characters. A run that is
    longer than `word_bytes`, at least 4, is cut between characters into several words of about that length.
    """
    lines = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", "\n"
    )
    data, text_offsets = flatten_to_bytes(lines)
    in_word = _is_word_byte(data)
    for joiner in joiners:
        in_word[1:-1] |= (data[1:-1] == joiner) & in_word[:-2] & in_word[2:]

    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if word_bytes and (ends - starts > word_bytes).any():
        starts, ends = _split_runs(data, starts, ends, word_bytes)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data[in_word])
    )
    encoded = words.dictionary_encode()
    firsts = np.searchsorted(starts, text_offsets)
    return Words(
        data,
        text_offsets,
        starts,
        ends,
        firsts,
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def classify_characters(utf8: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """`classify` of every character in some UTF-8 bytes. It is called once for each different character."""
    points = np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)
    table = np.zeros(int(points.max(initial=0)) + 1, np.uint8)
    table[points] = 1
    present = np.flatnonzero(table)
    table[present] = [classify(chr(point)) for point in present]
    return table[points]


def _split_runs(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    run, part = expand_ranges(np.zeros_like(starts), (ends - starts - 1) // length + 1)
    cuts = starts[run] + part * length
    while (is_inside_character := data[cuts] >> 6 == 0b10).any():
        cuts -= is_inside_character
    return cuts, np.minimum(ends[run], np.append(cuts[1:], len(data)))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    in_word = ((data >= ord("a")) & (data <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )
    places = np.flatnonzero(data >= 0x80)
    beyond_ascii = data[places]
    is_word_character = classify_characters(
        beyond_ascii, lambda character: unicodedata.category(character)[0] in "LMN"
    )
    in_word[places] = is_word_character[np.cumsum(beyond_ascii >= 0xC0) - 1]
    return in_word
