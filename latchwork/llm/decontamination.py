"""Benchmark decontamination: detection of documents that contain an item in full, in part or reordered.

Each document's word n-grams (seeds) are matched against those of the benchmark items. If the shared seeds could cover
enough of an item, greedy string tiling finds the longest non-overlapping common runs (tiles), in any order. A document
is contaminated if its tiles reach a threshold on item coverage or matched word count. Matching ignores case and
punctuation.

The benchmark is sent to the tasks in blocks of bounded size, so corpus text is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline_outer,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from latchwork.llm.expressions import document_key
from latchwork.llm.tiling import KarpRabin, Tile, find_greedy_tiles
from latchwork.llm.words import map_texts, expand_ranges, split_words
from latchwork.operators.joins import anti_join, lookup_join, semi_join, union_by_name
from latchwork.sources.scratch import discard, materialize

BLOCK_BYTES = 16 << 20

# Sentinel id for a token or seed that appears in no benchmark item.
_UNKNOWN_TOKEN = -1


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds at which overlap with a benchmark item marks a document as contaminated.

    Attributes:
        min_match: Seed length and minimum tile length, in words. Shorter items are never matched.
        min_coverage: Minimum fraction of the item's words that tiles must cover.
        min_words: Minimum matched words for the coverage rule, capped at the item length. Excludes chance overlap.
        passage_words: A single tile of this many words is sufficient, regardless of item length.
        total_words: Tiles totalling this many words are sufficient, regardless of item length.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_words: int = 8
    passage_words: int = 8
    total_words: int = 13

    def __post_init__(self) -> None:
        if (
            min(self.min_match, self.passage_words, self.total_words) < 1
            or not 0 < self.min_coverage <= 1
        ):
            raise ValueError(f"impossible overlap: {self}")

    def is_reached(
        self,
        covered_words: np.ndarray,
        longest_tile: np.ndarray,
        item_words: np.ndarray,
    ) -> np.ndarray:
        is_covered = (covered_words / item_words >= self.min_coverage) & (
            covered_words >= np.minimum(item_words, self.min_words)
        )
        return (
            is_covered
            | (longest_tile >= self.passage_words)
            | (covered_words >= self.total_words)
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `coverage` and `tiles` for each document-item pair that meets `thresholds`.

    Each tile has a `text_start`, `item_start` and `length`, in words. The corpus is scanned once per `block_bytes` of
    benchmark `text`. Null and empty texts never match, and null ids are preserved. Duplicate rows in either table are
    reported once, and extra columns are ignored.
    """
    return _match_benchmark_items(docs, benchmark, thresholds, block_bytes).select(
        "document.doc_id", "item_id", "coverage", "tiles"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the matched item count `n_items` for each row of `docs`.

    `coverage`, `item_id` and `tiles` describe the item with the highest coverage, with ties broken by smallest id. For
    clean documents they are 0, null and null.
    """
    ranked_match = struct(
        (-col("coverage")).alias("rank"), "item_id", "coverage", "tiles"
    )
    leaks = _match_benchmark_items(docs, benchmark, thresholds, BLOCK_BYTES).groupBy(
        "document"
    )
    leaks = leaks.agg(count("*").alias("n_items"), F.min(ranked_match).alias("best"))
    return lookup_join(
        docs.select(document_key().alias("document")), leaks, ["document"]
    ).select(
        "document.doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("best.coverage").alias("coverage"),
        "best.item_id",
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that have no match in `find_leaks`.

    Removing lines can reduce a leak below the thresholds. If the unfiltered `originals` are given, also drop documents
    that still share any tile with an item leaked by their original, matched on non-null `doc_id`.
    """
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("document"))
    leaks = _match_benchmark_items(docs, benchmark, thresholds, BLOCK_BYTES)
    if originals is not None:
        leaks = union_by_name(
            [leaks, _find_residual_leaks(docs, originals, benchmark, thresholds)]
        )
    return anti_join(keyed_docs, leaks, ["document"]).select("row.*")


def _find_residual_leaks(
    docs: DataFrame,
    originals: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds,
) -> DataFrame:
    """Return each `document` that still shares a tile with an item leaked by its original."""
    original_leaks = find_leaks(originals, benchmark, thresholds).withColumn(
        "pair", struct("doc_id", "item_id")
    )
    candidates = semi_join(docs.select("doc_id", "text"), original_leaks, ["doc_id"])
    matches = _match_benchmark_items(
        candidates,
        benchmark,
        replace(thresholds, passage_words=thresholds.min_match),
        BLOCK_BYTES,
    )
    return semi_join(
        matches.select("document", struct("document.doc_id", "item_id").alias("pair")),
        original_leaks,
        ["pair"],
    )


def _match_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds,
    block_bytes: int,
) -> DataFrame:
    items = materialize(
        benchmark.select("item_id", make_valid_utf8("text").alias("text")).distinct()
    )
    num_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    block_matches = []
    for block in range(num_blocks):
        in_block = (pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block) & (
            col("text") != ""
        )
        index = _SeedIndex(items.where(in_block).toArrow(), thresholds)
        leaks = map_texts(
            index.leaks, col("text"), from_arrow_type(index.result_type).simpleString()
        )
        doc_leaks = docs.select(document_key().alias("document"), leaks.alias("leaks"))
        # Use `inline_outer` so Spark does not run the search a second time just to filter out clean documents.
        pairs = doc_leaks.select("document", inline_outer("leaks")).where(
            "coverage IS NOT NULL"
        )
        block_matches.append(materialize(pairs.distinct()))
    discard(items)
    return union_by_name(block_matches)


class _SeedIndex:
    """An inverted index from seeds to their positions in the concatenated tokens of a block of benchmark items."""

    def __init__(self, items: pa.Table, thresholds: OverlapThresholds):
        words = split_words(items["text"].combine_chunks())
        self._overlap = thresholds
        self._ids = items["item_id"].to_pylist()
        self._vocabulary = words.distinct
        self._tokens = words.codes
        self._firsts = words.firsts

        positions, hashes = self._seeds(self._tokens, self._firsts)
        order = np.argsort(hashes, kind="stable")
        unique_hashes, starts, seeds = np.unique(
            hashes[order], return_index=True, return_inverse=True
        )
        self._hashes = pd.Index(unique_hashes)
        self._bounds = np.append(starts, len(order))
        self._places = positions[order]
        self._seed_at = np.full(len(self._tokens), _UNKNOWN_TOKEN, np.int32)
        self._seed_at[self._places] = seeds

        tiles_type = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))
        leak_type = pa.struct(
            {
                "item_id": items["item_id"].type,
                "coverage": pa.float64(),
                "tiles": tiles_type,
            }
        )
        self.result_type = pa.list_(leak_type)

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        tokens = (
            pc.index_in(words.distinct, self._vocabulary)
            .fill_null(_UNKNOWN_TOKEN)
            .to_numpy()[words.codes]
        )
        positions, hashes = self._seeds(tokens, words.firsts)
        seeds = self._hashes.get_indexer(hashes)
        positions = positions[seeds >= 0]
        seeds = seeds[seeds >= 0]
        bounds = np.searchsorted(positions, words.firsts)

        matches = [[] for _ in range(len(texts))]
        for doc_idx in np.flatnonzero(np.diff(bounds)):
            (start, end), doc_slice = words.firsts[doc_idx : doc_idx + 2], slice(
                *bounds[doc_idx : doc_idx + 2]
            )
            matches[doc_idx].extend(
                self._tiled(
                    tokens[start:end], positions[doc_slice] - start, seeds[doc_slice]
                )
            )
        return pa.array(matches, self.result_type)

    def _seeds(
        self, tokens: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the n-grams that do not cross a text boundary."""
        hashes = KarpRabin(tokens).windows(self._overlap.min_match)
        invalid_starts = (
            text_offsets[:, None] - np.arange(1, self._overlap.min_match)
        ).ravel()
        positions = np.delete(
            np.arange(len(hashes)),
            invalid_starts[(invalid_starts >= 0) & (invalid_starts < len(hashes))],
        )
        return positions, hashes[positions]

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the items whose coverage by `seeds`, an upper bound on tile coverage, meets the thresholds."""
        seeds = np.unique(seeds)
        positions = np.sort(
            self._places[expand_ranges(self._bounds[seeds], self._bounds[seeds + 1])[1]]
        )
        items, starts = np.unique(
            np.searchsorted(self._firsts, positions, side="right") - 1,
            return_index=True,
        )
        seed_coverage = np.minimum(
            np.diff(positions, append=len(self._tokens)), self._overlap.min_match
        )
        covered_words = np.add.reduceat(seed_coverage, starts)
        item_lengths = self._firsts[items + 1] - self._firsts[items]
        return items[
            self._overlap.is_reached(covered_words, covered_words, item_lengths)
        ]

    def _tiled(
        self, doc_tokens: np.ndarray, positions: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (item id, coverage, tiles) for each leak in a document, given its `seeds` and their `positions`.

        Each item is compared only with the passages covered by its own seeds, so a document containing an entire
        benchmark is processed once overall rather than once per item.
        """
        if not len(candidates := self._candidates(seeds)):
            return
        order = np.argsort(seeds)
        positions, seeds = positions[order], seeds[order]
        for item_idx in candidates:
            item_slice = slice(*self._firsts[item_idx : item_idx + 2])
            item_tokens = self._tokens[item_slice]
            item_seeds = np.unique(self._seed_at[item_slice]).astype(seeds.dtype)
            _, shared_indices = expand_ranges(
                np.searchsorted(seeds, item_seeds),
                np.searchsorted(seeds, item_seeds, side="right"),
            )
            tiles = _tile_passages(
                doc_tokens,
                positions[shared_indices],
                item_tokens,
                self._overlap.min_match,
            )
            covered_words = sum(tile.length for tile in tiles)
            if self._overlap.is_reached(
                covered_words,
                max((tile.length for tile in tiles), default=0),
                len(item_tokens),
            ):
                yield self._ids[item_idx], covered_words / len(item_tokens), sorted(
                    tiles
                )


def _tile_passages(
    doc_tokens: np.ndarray,
    seed_starts: np.ndarray,
    item_tokens: np.ndarray,
    min_match: int,
) -> list[Tile]:
    """Run greedy string tiling on a document and an item, given the document positions of all their shared seeds."""
    positions = np.unique(seed_starts[:, None] + np.arange(min_match))
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    passages, positions = np.insert(
        doc_tokens[positions], gaps, _UNKNOWN_TOKEN
    ), np.insert(positions, gaps, _UNKNOWN_TOKEN)
    return [
        tile._replace(text_start=int(positions[tile.text_start]))
        for tile in find_greedy_tiles(passages, item_tokens, min_match)
    ]
