"""Near-duplicate removal with SimHash (Charikar, 2002): group similar fingerprints and keep one document per group."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from latchwork.llm.anchors import build_hamming_edges
from latchwork.llm.words import map_texts
from latchwork.operators.components import connected_components
from latchwork.operators.joins import lookup_join
from latchwork.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of `text` as a long column.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Every shingle of `shingle_words` words, including
    duplicates, is joined with spaces and hashed with XXH64; a shorter text forms a single shingle. An output bit is
    set if it is set in more than half of the hashes. Null texts and texts with no words return 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_simhash(text_bytes, shingle_words) for text_bytes in encoded], pa.int64()
        )

    return map_texts(compute_fingerprints, text, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its near-duplicate group).

    Groups are connected components, with edges between fingerprints at most `max_distance` apart in Hamming distance.
    Texts with no words are matched like any other. Rows with the same id count as one document and share a group.
    Rows with a null id add no edges and get a null `component_id`. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    keyed_df = fingerprints.where(col("doc_id").isNotNull())
    # Search only the smallest id per fingerprint, however many documents share it.
    representatives = materialize(
        keyed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    duplicate_edges = (
        lookup_join(keyed_df, representatives, ["fingerprint"], "inner")
        .where("doc_id != id")
        .select("doc_id", "id")
    )
    edges = (
        build_hamming_edges(representatives, max_distance)
        .union(duplicate_edges)
        .where("node != parent")
        .distinct()
    )

    components = connected_components(edges).toDF("doc_id", "component_id")
    return lookup_join(fingerprints, components, ["doc_id"]).withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row with the smallest id per near-duplicate group, plus all rows with a null id."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = groups.where("doc_id != component_id").select("doc_id").distinct()

    keyed_df = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    deduped_df = keyed_df.withColumn("turn", row_number).where("turn = 1")
    return (
        deduped_df.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(docs.where(col("doc_id").isNull()))
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")

    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
