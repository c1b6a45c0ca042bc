"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of token ids."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

# Any large odd base works, because odd numbers are invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A matching span of `length` tokens, with its start offset in each sequence."""

    text_start: int
    item_start: int
    length: int


class KarpRabin:
    """Polynomial prefix hashes of a sequence, used to hash any window in constant time."""

    def __init__(self, tokens: np.ndarray):
        self._powers = np.cumprod(np.full(len(tokens) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens.astype(np.uint64)
            * np.cumprod(np.full(len(tokens), _HASH_BASE_INVERSE, np.uint64)),
            out=self._sums[1:],
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of `length` tokens."""
        end_sums = self._sums[length:]
        return (end_sums - self._sums[: len(end_sums)]) * self._powers[length:]


class _TokenSequence:
    """A sequence's rolling hashes and a `free` mask of the tokens not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.hashes = KarpRabin(tokens)
        self.free = np.ones(len(tokens), bool)

    def runs(self) -> np.ndarray:
        """Return the number of consecutive untiled tokens starting at each position."""
        positions = np.arange(len(self.free))
        return (
            np.minimum.accumulate(np.where(self.free, len(self.free), positions)[::-1])[
                ::-1
            ]
            - positions
        )


def find_greedy_tiles(text: np.ndarray, item: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest untiled common span until no match of at least `min_match` tokens remains.

    Ties are broken by earliest start in `item`, then by earliest start in `text`.
    """
    sequences = (_TokenSequence(text), _TokenSequence(item))
    tiles = []
    max_length = min(len(text), len(item))
    while matches := _find_longest_matches(sequences, min_match, max_length):
        length, text_matches, item_matches = matches
        starts_by_hash = defaultdict(deque)
        for start, window_hash in text_matches:
            starts_by_hash[window_hash].append(start)
        for item_start, window_hash in item_matches:
            item_span = slice(item_start, item_start + length)
            text_starts = starts_by_hash[window_hash]
            while text_starts and sequences[1].free[item_span].all():
                text_span = slice(text_starts[0], text_starts.popleft() + length)
                if sequences[0].free[text_span].all() and np.array_equal(
                    text[text_span], item[item_span]
                ):
                    sequences[0].free[text_span] = sequences[1].free[item_span] = False
                    tiles.append(Tile(text_span.start, item_start, length))
        max_length = length - 1
    return tiles


def _find_longest_matches(
    sequences: tuple[_TokenSequence, _TokenSequence], min_length: int, max_length: int
) -> tuple | None:
    """Binary search for the longest untiled windows with matching hashes.

    Return the length and each sequence's (start, hash) pairs, or None if nothing matches.
    """
    run_lengths = [sequence.runs() for sequence in sequences]
    best_matches, length = None, min(
        max_length, *(int(runs.max(initial=0)) for runs in run_lengths)
    )
    # Try the maximum possible length first, since verbatim copies are the common case.
    max_length = length
    while min_length <= max_length:
        starts = [np.flatnonzero(runs >= length) for runs in run_lengths]
        hashes = [
            sequence.hashes.windows(length)[seq_starts]
            for sequence, seq_starts in zip(sequences, starts)
        ]
        if len(common_hashes := np.intersect1d(*hashes)):
            masks = [np.isin(seq_hashes, common_hashes) for seq_hashes in hashes]
            best_matches = length, *(
                zip(seq_starts[mask].tolist(), seq_hashes[mask].tolist())
                for seq_starts, seq_hashes, mask in zip(starts, hashes, masks)
            )
            min_length = length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_matches
