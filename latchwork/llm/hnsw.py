"""Hierarchical navigable small world (HNSW) graph for maximum inner product search within one shard.

Based on Malkov and Yashunin (TPAMI 2020), with searches and insertions vectorized in batches. Nodes are numbered from
the top layer down, so a layer of size n holds the first n nodes and is stored as an array with one row of neighbours
per node.
"""

from typing import NamedTuple

import numpy as np

NO_NODE = -1

_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4
_VISITED_BYTES = 1 << 25
_EXPANDED_FLAG = 1
# Sentinel packed candidate that sorts last, unpacks to `NO_NODE` and has the expanded flag set.
_EMPTY_SLOT = np.iinfo(np.int64).max


class Candidates(NamedTuple):
    """Candidate nodes and their scores, one row per query. Unused slots hold `NO_NODE` and negative infinity."""

    nodes: np.ndarray
    scores: np.ndarray

    def best(self, count: int) -> "Candidates":
        order = np.argsort(-self.scores, axis=1, kind="stable")[:, :count]
        return Candidates(*(np.take_along_axis(array, order, axis=1) for array in self))

    def joined(self, other: "Candidates") -> "Candidates":
        return Candidates(
            np.hstack([self.nodes, other.nodes]), np.hstack([self.scores, other.scores])
        )


def build_graph(
    vectors: np.ndarray, num_links: int, beam_width: int
) -> list[np.ndarray]:
    """Build the graph layers, bottom first. `vectors` must be in random order, as position determines a node's level.

    Each new node links to `num_links` of the `beam_width` nearest nodes found and can hold up to twice as many links.
    An extra link to the next node keeps every node reachable regardless of the data.
    """
    layer_sizes = [len(vectors)]
    while layer_sizes[-1] > num_links:
        layer_sizes.append(layer_sizes[-1] // num_links)
    layers = [np.full((size, 2 * num_links), NO_NODE, np.int32) for size in layer_sizes]

    batch_size = _search_batch_size(len(vectors))
    for start in range(1, len(vectors), batch_size):
        batch = np.arange(start, min(start + batch_size, len(vectors)))
        entry_points = np.zeros(len(batch), np.int32)
        for layer in reversed(layers):
            new_nodes = batch[batch < len(layer)]
            candidates = _search_layer(
                vectors,
                layer[:start],
                vectors[batch],
                entry_points,
                beam_width if len(new_nodes) else 1,
            )
            entry_points = candidates.nodes[:, 0]
            if len(new_nodes):
                candidates = Candidates(
                    *(array[: len(new_nodes)] for array in candidates)
                ).joined(_intra_batch_candidates(vectors, new_nodes))
                _connect_nodes(
                    vectors,
                    layer,
                    new_nodes,
                    _select_diverse_neighbours(
                        vectors, candidates.best(beam_width), num_links
                    ),
                )
    return list(map(_add_ring_links, layers))


def search_graph(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top `beam_width` nodes found for each query, or all nodes if the graph has fewer."""
    results = []
    batch_size = _search_batch_size(len(vectors))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        entry_points = np.zeros(len(batch), np.int32)
        for layer in reversed(layers[1:]):
            entry_points = _search_layer(vectors, layer, batch, entry_points, 1).nodes[
                :, 0
            ]
        results.append(
            _search_layer(
                vectors, layers[0], batch, entry_points, min(beam_width, len(vectors))
            ).nodes
        )
    return np.vstack(results)


def _add_ring_links(layer: np.ndarray) -> np.ndarray:
    """Link each node to the next unless already linked. A duplicate link would make a search return the node twice."""
    next_nodes = np.roll(np.arange(len(layer), dtype=np.int32), -1)[:, None]
    return np.hstack(
        [
            layer,
            np.where(
                (layer == next_nodes).any(axis=1, keepdims=True), NO_NODE, next_nodes
            ),
        ]
    )


def _search_batch_size(num_nodes: int) -> int:
    return max(1, min(_BATCH_SIZE, _VISITED_BYTES // num_nodes))


def _score_candidates(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> Candidates:
    scores = (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
    return Candidates(nodes, np.where(nodes == NO_NODE, -np.inf, scores))


def _to_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Map float32 bit patterns to integers with the same sort order. The mapping is its own inverse."""
    return bits ^ (bits >> 31 & 0x7FFFFFFF)


def _pack_candidates(nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Pack each score and node into an int64 that sorts best first. The lowest bit is reserved for `_EXPANDED_FLAG`."""
    sort_keys = _to_sortable_bits(np.negative(scores, dtype=np.float32).view(np.int32))
    return sort_keys.astype(np.int64) << 32 | nodes.astype(np.int64) << 1


def _unpack_node(packed: np.ndarray) -> np.ndarray:
    return packed.astype(np.int32) >> 1


def _unpack_candidates(packed: np.ndarray) -> Candidates:
    scores = -_to_sortable_bits((packed >> 32).astype(np.int32)).view(np.float32)
    return Candidates(
        _unpack_node(packed), np.where(packed == _EMPTY_SLOT, -np.inf, scores)
    )


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> Candidates:
    """Run a best-first search from each query's entry point until its top `beam_width` nodes are all expanded."""

    def score_and_pack(query_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _pack_candidates(
            nodes,
            np.einsum(
                "ij,ij->i", vectors.take(nodes, axis=0), queries.take(query_ids, axis=0)
            ),
        )

    all_query_ids = np.arange(len(queries))
    beam = np.full((len(queries), beam_width), _EMPTY_SLOT)
    beam[:, 0] = score_and_pack(all_query_ids, entry_points)
    # Reserve the slot before each query's first node for `NO_NODE`.
    offsets = all_query_ids * (len(layer) + 1) + 1
    is_unvisited = np.ones(len(queries) * (len(layer) + 1), bool)
    is_unvisited[offsets + NO_NODE] = is_unvisited[offsets + entry_points] = False

    while (is_unexpanded := (beam & _EXPANDED_FLAG) == 0).any():
        neighbour_batches = []
        for _ in range(min(_EXPANDED_PER_STEP, beam_width)):
            next_slots = is_unexpanded.argmax(axis=1)
            active_ids = np.flatnonzero(is_unexpanded[all_query_ids, next_slots])
            to_expand = active_ids, next_slots[active_ids]
            is_unexpanded[to_expand] = False
            beam[to_expand] |= _EXPANDED_FLAG
            flat_indices = (
                layer.take(_unpack_node(beam[to_expand]), axis=0)
                + offsets[active_ids, None]
            ).ravel()
            unvisited = np.flatnonzero(is_unvisited.take(flat_indices))
            flat_indices, query_ids = flat_indices.take(unvisited), active_ids.take(
                unvisited // layer.shape[1]
            )
            is_unvisited[flat_indices] = False
            neighbours = np.full((len(queries), layer.shape[1]), _EMPTY_SLOT)
            neighbours[query_ids, unvisited % layer.shape[1]] = score_and_pack(
                query_ids, flat_indices - offsets.take(query_ids)
            )
            neighbour_batches.append(neighbours)
        candidates = np.hstack(neighbour_batches)
        improved_ids = np.flatnonzero(candidates.min(axis=1) < beam[:, -1])
        beam[improved_ids] = np.sort(
            np.hstack([beam[improved_ids], candidates[improved_ids]]), axis=1
        )[:, :beam_width]
    return _unpack_candidates(beam)


def _intra_batch_candidates(vectors: np.ndarray, batch: np.ndarray) -> Candidates:
    """Score the nodes in a batch against each other, since a graph search cannot reach them yet."""
    nodes = np.tile(batch, (len(batch), 1))
    scores = vectors[batch] @ vectors[batch].T
    np.fill_diagonal(nodes, NO_NODE)
    np.fill_diagonal(scores, -np.inf)
    return Candidates(nodes, scores)


def _select_diverse_neighbours(
    vectors: np.ndarray, ranked: Candidates, count: int
) -> Candidates:
    """Select `count` of the `ranked` candidates, preferring those closer to the node than to any already selected."""
    candidate_vectors = vectors.take(ranked.nodes, axis=0)
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        > ranked.scores[:, None, :]
    )
    is_pruned = ranked.nodes == NO_NODE
    for rank in range(ranked.nodes.shape[1] - 1):
        is_pruned[:, rank + 1 :] |= (
            dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
        )
    order = np.argsort(is_pruned, axis=1, kind="stable")[:, :count]
    return Candidates(*(np.take_along_axis(array, order, axis=1) for array in ranked))


def _connect_nodes(
    vectors: np.ndarray,
    layer: np.ndarray,
    new_nodes: np.ndarray,
    neighbours: Candidates,
) -> None:
    """Link `new_nodes` and their `neighbours` in both directions, pruning links where a node exceeds the maximum degree."""
    max_degree = layer.shape[1]
    layer[new_nodes, : neighbours.nodes.shape[1]] = neighbours.nodes
    sources = np.repeat(new_nodes, neighbours.nodes.shape[1])
    targets = neighbours.nodes.ravel()
    scores = neighbours.scores.ravel()
    backlinks = np.flatnonzero(
        (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(axis=1)
    )
    backlinks = backlinks[np.lexsort((-scores[backlinks], targets[backlinks]))]
    unique_targets, group_starts, group_ids = np.unique(
        targets[backlinks], return_index=True, return_inverse=True
    )
    rank_in_group = np.arange(len(backlinks)) - group_starts[group_ids]

    fits = rank_in_group < max_degree
    adjacency = np.hstack(
        [
            layer[unique_targets],
            np.full((len(unique_targets), max_degree), NO_NODE, np.int32),
        ]
    )
    adjacency[
        group_ids[fits],
        ((adjacency != NO_NODE).sum(axis=1)[group_ids] + rank_in_group)[fits],
    ] = sources[backlinks[fits]]
    layer[unique_targets] = adjacency[:, :max_degree]

    degrees = (adjacency != NO_NODE).sum(axis=1)
    overflow_rows = np.flatnonzero(degrees > max_degree)
    for start in range(0, len(overflow_rows), _BATCH_SIZE):
        batch = overflow_rows[start : start + _BATCH_SIZE]
        ranked = _score_candidates(
            vectors,
            vectors[unique_targets[batch]],
            adjacency[batch, : degrees[batch].max()],
        ).best(2 * max_degree)
        layer[unique_targets[batch]] = _select_diverse_neighbours(
            vectors, ranked, max_degree
        ).nodes
