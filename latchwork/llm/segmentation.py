"""Subword segmentation lattices over a fixed vocabulary, marginalised with the forward algorithm."""

import base64
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from latchwork.llm.words import flatten_to_bytes


def read_pieces(path: str | Path) -> list[bytes]:
    """Read a byte-level vocabulary in tiktoken format: one base64-encoded piece and its rank per line."""
    return [
        base64.b64decode(piece)
        for piece, *rank in map(bytes.split, Path(path).read_bytes().splitlines())
        if rank
    ]


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and edges are subword piece matches.

    Attributes:
        firsts: Start node of each word.
        lasts: End node of each word.
        words: Word index of each edge.
        tails: Source node of each edge.
        heads: Target node of each edge.
        pieces: Piece id of each edge.
    """

    firsts: np.ndarray
    lasts: np.ndarray
    words: np.ndarray
    tails: np.ndarray
    heads: np.ndarray
    pieces: np.ndarray

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log-probability over all segmentations, for each column of the per-edge `log_weights`."""
        return self._sum_paths(self.firsts, self.tails, self.heads, log_weights)[
            self.lasts
        ]

    def posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is used in its word's segmentation."""
        forward = self._sum_paths(self.firsts, self.tails, self.heads, log_weights)
        backward = self._sum_paths(self.lasts, self.heads, self.tails, log_weights)
        return np.exp(
            forward[self.tails]
            + log_weights
            + backward[self.heads]
            - forward[self.lasts][self.words]
        )

    def _sum_paths(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Sum path weights in log space, one byte at a time for all words. Edges in one step never share a target."""
        log_sums = np.full(
            (self.lasts.max(initial=-1) + 1, *log_weights.shape[1:]), -np.inf
        )
        log_sums[origins] = 0
        distances = np.abs(sources - origins[self.words])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        for edges in np.split(order, np.cumsum(np.bincount(distances))[:-1]):
            end_nodes = targets[edges]
            path_scores = log_sums.take(sources[edges], axis=0) + log_weights.take(
                edges, axis=0
            )
            log_sums[end_nodes] = np.logaddexp(
                log_sums.take(end_nodes, axis=0), path_scores
            )
        return log_sums


class Vocabulary:
    """A trie of subword pieces. Includes all 256 single bytes so that any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = -1
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children))
            terminal_nodes.append(node)
        self.size = len(pieces)
        self._children = pd.Index(list(children))
        self._piece_of_node = np.full(len(children), -1, np.int32)
        self._piece_of_node[terminal_nodes] = np.arange(len(pieces))

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice for `words`, prefixing each with the space that marks a word start in the vocabulary."""
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        )
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True

        starts = ends = np.arange(len(data))
        nodes = np.full(len(data), -1)
        edges = [np.zeros((3, 0), np.int64)]
        while len(starts):
            nodes = self._children.get_indexer(nodes * 256 + data[ends])
            ends = ends + 1
            pieces = np.where(nodes >= 0, self._piece_of_node[nodes], -1)
            matched = np.flatnonzero(pieces >= 0)
            active = np.flatnonzero((nodes >= 0) & ~is_boundary[ends])
            edges.append(np.stack([starts[matched], ends[matched], pieces[matched]]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]

        starts, ends, pieces = np.hstack(edges)
        edge_to_word = byte_to_word[starts]
        word_idx = np.arange(len(words))
        return Lattice(
            offsets[:-1] + word_idx,
            offsets[1:] + word_idx,
            edge_to_word,
            starts + edge_to_word,
            ends + edge_to_word,
            pieces,
        )
