"""Fuzzy matching of words against a lexicon by edit distance.

Each word has a Levenshtein automaton whose states are stored as one bit vector per edit count (Wu and Manber, 1992).
A batch of automata traverses the term trie together. A branch is pruned as soon as the automaton has no active state
within the edit limit of any term in that subtree.
"""

from collections.abc import Container, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latchwork.llm.words import flatten_to_bytes, expand_ranges

MAX_EDITS = 2
# A bit vector holds 64 states: the start state and one per character of a word.
MAX_TERM_CHARS = 63 - MAX_EDITS
NO_TERM = -1

_WORD_BATCH_SIZE = 2048
_ONE = np.uint64(1)


class Lexicon:
    """A trie of `terms`, each matching words within its own entry in `edit_limits`, measured in code points.

    The `guarded` terms are so short that most fuzzy matches would be false positives. Apart from exact matches, they
    only match words that contain a non-letter character or that double one of the term's letters.
    """

    def __init__(
        self,
        terms: Sequence[str],
        edit_limits: Sequence[int],
        guarded: Container[str] = (),
    ):
        if not all(
            0 < len(term) <= MAX_TERM_CHARS and 0 <= limit <= MAX_EDITS
            for term, limit in zip(terms, edit_limits)
        ):
            raise ValueError(
                f"a term has 1 to {MAX_TERM_CHARS} characters and allows up to {MAX_EDITS} edits"
            )
        self.terms = tuple(terms)
        self._edits = np.array(edit_limits, np.int64)
        self._is_guarded = np.array([term in guarded for term in terms], bool)
        self._alphabet = np.array(
            sorted({ord(letter) for term in terms for letter in term}), np.int64
        )

        # Number nodes breadth-first, so the children of a node, and of consecutive nodes, are contiguous.
        prefixes = {
            term[:length] for term in terms for length in range(1, len(term) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                ["", *sorted(prefixes, key=lambda p: (len(p), p))]
            )
        }
        parents = [nodes[prefix[:-1]] for prefix in nodes if prefix]
        self._first_child = np.searchsorted(parents, np.arange(len(nodes) + 1)) + 1
        self._letter = np.searchsorted(
            self._alphabet, [ord(prefix[-1]) if prefix else 0 for prefix in nodes]
        )
        # Per node: the term that ends there, the largest edit limit in its subtree, and a bitmask of the word lengths
        # that could match a term in that subtree.
        self._term = np.full(len(nodes), NO_TERM)
        self._reach = np.zeros(len(nodes), np.int64)
        self._lengths = np.zeros(len(nodes), np.uint64)
        for term_id, (term, limit) in reversed(
            list(enumerate(zip(terms, edit_limits)))
        ):
            path = [nodes[term[:length]] for length in range(len(term) + 1)]
            self._term[path[-1]] = term_id
            self._reach[path] = np.maximum(self._reach[path], limit)
            self._lengths[path] |= np.uint64(
                sum(
                    1 << n
                    for n in range(max(len(term) - limit, 0), len(term) + limit + 1)
                )
            )

    def closest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (or `NO_TERM`) and edit distance. Ties go to the first term."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.uint64)
        candidates = np.flatnonzero(
            (lengths < 64) & (((_ONE << lengths) & self._lengths[0]) != 0)
        )
        terms = np.full(len(words), NO_TERM)
        distances = np.zeros(len(words), np.int64)
        for start in range(0, len(candidates), _WORD_BATCH_SIZE):
            indices = candidates[start : start + _WORD_BATCH_SIZE]
            batch = words.take(indices)
            word, term, distance = self._admitted(
                batch, self._intersect(batch, lengths[indices])
            )
            order = np.lexsort((term, distance, word))
            best = order[np.unique(word[order], return_index=True)[1]]
            terms[indices[word[best]]], distances[indices[word[best]]] = (
                term[best],
                distance[best],
            )
        return terms, distances

    def _admitted(self, words: pa.Array, matches: np.ndarray) -> np.ndarray:
        """Drop fuzzy matches of guarded terms unless the word is an obfuscation of the term."""
        word, term, distance = matches
        guarded_indices = np.flatnonzero(self._is_guarded[term] & (distance > 0))
        pairs = zip(
            words.take(word[guarded_indices]).to_pylist(), term[guarded_indices]
        )
        is_obfuscated = np.array(
            [_is_obfuscation(text, self.terms[term_id]) for text, term_id in pairs],
            bool,
        )
        return np.delete(matches, guarded_indices[~is_obfuscated], axis=1)

    def _occurrences(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build a bitmask per (word, alphabet letter) of the states reachable by reading the letter without an edit."""
        code_points = np.frombuffer(
            flatten_to_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        word, position = expand_ranges(
            np.zeros(len(words), np.int64), lengths.astype(np.int64)
        )
        letter = np.minimum(
            np.searchsorted(self._alphabet, code_points), len(self._alphabet) - 1
        )
        states = np.where(
            self._alphabet[letter] == code_points,
            _ONE << (position + 1).astype(np.uint64),
            np.uint64(0),
        )
        masks = np.zeros(len(words) * len(self._alphabet), np.uint64)
        np.add.at(masks, word * len(self._alphabet) + letter, states)
        return masks

    def _intersect(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return the word index, term index and edit distance of every match.

        Bit i of state row e is set if the word's first i letters are within e edits of the current trie prefix.
        """
        letter_masks = self._occurrences(words, lengths)
        accept_masks = _ONE << lengths
        word = np.arange(len(words))
        node = np.zeros(len(words), np.int64)
        states = np.array(
            [[(2 << edits) - 1] for edits in range(MAX_EDITS + 1)], np.uint64
        ).repeat(len(words), axis=1)
        matches = []
        while len(word):
            parent, node = expand_ranges(
                self._first_child[node], self._first_child[node + 1]
            )
            candidates = np.flatnonzero(
                self._lengths[node] & accept_masks[word[parent]]
            )
            word = word[parent[candidates]]
            node = node[candidates]
            prev_states = states.take(parent[candidates], axis=1)
            states = (prev_states << _ONE) & letter_masks[
                word * len(self._alphabet) + self._letter[node]
            ]
            for edits in range(1, MAX_EDITS + 1):
                states[edits] |= (
                    prev_states[edits - 1]
                    | (prev_states[edits - 1] | states[edits - 1]) << _ONE
                )
            active = np.flatnonzero(states[self._reach[node], np.arange(len(node))])
            word = word[active]
            node = node[active]
            states = states.take(active, axis=1)

            terminal = np.flatnonzero(self._term[node] != NO_TERM)
            term = self._term[node[terminal]]
            distance = ((states[:, terminal] & accept_masks[word[terminal]]) == 0).sum(
                axis=0
            )
            matches.append(
                np.stack([word[terminal], term, distance])[
                    :, distance <= self._edits[term]
                ]
            )
        return np.hstack(matches)


def _is_obfuscation(word: str, term: str) -> bool:
    return not word.isalpha() or any(
        word == term[: i + 1] + term[i:] for i in range(len(term))
    )
