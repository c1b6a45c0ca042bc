"""Approximate maximum inner product search over a sharded HNSW index.

Vectors are hash-partitioned by id, so duplicate vectors are spread across shards. Each shard's graph is built in a
single task and stored as rows of flattened adjacency lists. Each block of queries is run against every shard, and the
per-shard results are merged. Input tables need `vec_id` and `embedding` columns; other columns are ignored.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from latchwork.llm.hnsw import build_graph, search_graph
from latchwork.llm.words import expand_ranges
from latchwork.sources.scratch import discard, materialize

SHARD_ROWS = 10_000
QUERIES_PER_BLOCK = 32_768
LINKS_PER_NODE = 16
EF_CONSTRUCTION = 80
EF_SEARCH = 128

_QUERY_BATCH_SIZE = 2_048
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    links_per_node: int = LINKS_PER_NODE,
    ef: int = EF_CONSTRUCTION,
) -> DataFrame:
    """Build an HNSW index in shards of about `shard_rows` rows, as a DataFrame that can be saved and reloaded.

    Each vector gets one row with `dimension`, `shard`, `node`, `vec_id`, `embedding` and `neighbours` (the node's
    adjacency lists, concatenated by layer). Identical vectors in a shard share a node. Vectors are dropped if they are
    null, empty or all zero, contain a null or non-finite value, or have a null id. For duplicate ids, the
    lexicographically smallest vector is kept.
    """
    if shard_rows < 1 or not 2 <= links_per_node <= ef:
        raise ValueError(
            "a shard needs a row, a node two links, and the beam room for them"
        )
    valid_df = _filter_valid_vectors(vectors)
    embedding_type = dict(valid_df.dtypes)["embedding"]
    schema = f"dimension int, shard long, vec_id long, embedding {embedding_type}, node int, neighbours array<int>"
    sharded = valid_df.withColumn(
        "shard", _hash_partition_id(valid_df.count() // shard_rows + 1)
    ).groupBy("dimension", "shard")
    index = materialize(
        sharded.applyInArrow(
            lambda table: _build_shard(table, links_per_node, ef), schema
        )
    )
    discard(valid_df)
    return index


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    ef: int = EF_SEARCH,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the approximate top `k` neighbours of each valid query as `query_id`, 1-based `rank`, `vec_id`, `score`.

    The score is the exact double-precision inner product, with ties broken by ascending id. Queries only match vectors
    of the same dimension, and `exclude_self` skips the vector with the query's id. If fewer than `k` vectors are
    eligible, all of them are returned.
    """
    if min(k, block_queries) < 1:
        raise ValueError("a query needs an answer, and a block a query")
    queries = _filter_valid_vectors(queries)
    num_blocks = queries.count() // block_queries + 1
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def explode_range(stop: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(stop - 1).cast("long")))

    group_keys = ["dimension", "shard", "block"]
    grouped_queries = queries.select(
        "*",
        explode_range(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
    ).groupBy(*group_keys)
    shard_results = grouped_queries.cogroup(
        index.withColumn("block", explode_range(num_blocks)).groupBy(*group_keys)
    ).applyInArrow(
        lambda block, shard: _search_shard(
            block, shard, k, exclude_self, max(ef, k + 1)
        ),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_df = vectors.where(
        col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    deduped_df = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(embedding).alias("embedding")
    )
    return materialize(deduped_df.withColumn("dimension", size("embedding")))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _scale_to_float32(matrix: np.ndarray, axis: int | None) -> np.ndarray:
    """Scale and cast to float32 for graph traversal. Scaling preserves rankings and prevents inner product overflow."""
    return (matrix / np.abs(matrix).max(axis=axis, keepdims=True)).astype(np.float32)


def _build_shard(table: pa.Table, links_per_node: int, ef: int) -> pa.Table:
    unique_vectors, inverse_indices = np.unique(
        _to_embedding_matrix(table), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    layers = build_graph(
        _scale_to_float32(unique_vectors[permutation], None), links_per_node, ef
    )

    source_nodes = np.concatenate([np.arange(len(layer)) for layer in layers])
    offsets = (
        np.concatenate([[0], np.cumsum(np.bincount(source_nodes))]) * layers[0].shape[1]
    )
    neighbours = pa.ListArray.from_arrays(
        offsets, np.vstack(layers)[np.argsort(source_nodes, kind="stable")].ravel()
    )
    nodes = pa.array(np.argsort(permutation)[inverse_indices.ravel()], pa.int32())
    table = table.select(["dimension", "shard", "vec_id", "embedding"])
    return table.append_column("node", nodes).append_column(
        "neighbours", neighbours.take(nodes)
    )


def _load_graph_layers(nodes: pa.Table) -> list[np.ndarray]:
    """Rebuild a shard's graph from one row per node, sorted by node. The last node is only in the bottom layer."""
    lengths = pc.list_value_length(nodes["neighbours"]).to_numpy()
    links = pc.list_flatten(nodes["neighbours"]).to_numpy().reshape(-1, lengths[-1])
    _, levels = expand_ranges(np.zeros(len(lengths), np.int64), lengths // lengths[-1])
    return [links[levels == level] for level in range(levels.max() + 1)]


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool, ef: int
) -> pa.Table:
    if not len(block) or not len(shard):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    _, starts, rows_per_node = np.unique(
        shard["node"].to_numpy(), return_index=True, return_counts=True
    )
    nodes = shard.take(starts)
    vec_ids = shard["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(nodes)
    layers = _load_graph_layers(nodes)
    ends = starts + np.minimum(rows_per_node, k + 1)
    scaled_vectors = _scale_to_float32(vectors, None)
    components = np.ascontiguousarray(vectors.T)

    def search_batch(batch: pa.Table) -> pa.Table:
        queries = _to_embedding_matrix(batch)
        hits = search_graph(scaled_vectors, layers, _scale_to_float32(queries, 1), ef)
        # Sum the components in a fixed order so identical vectors get exactly the same score in every shard.
        scores = sum(
            query_values[:, None] * node_values[hits]
            for query_values, node_values in zip(queries.T, components)
        )
        hit_idx, row_idx = expand_ranges(starts[hits.ravel()], ends[hits.ravel()])
        return _select_top_k(
            batch["vec_id"].to_numpy()[hit_idx // hits.shape[1]],
            vec_ids[row_idx],
            scores.ravel()[hit_idx],
            k,
            exclude_self,
        )

    return pa.concat_tables(
        search_batch(block.slice(offset, _QUERY_BATCH_SIZE))
        for offset in range(0, len(block), _QUERY_BATCH_SIZE)
    )


def _select_top_k(
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    order = np.lexsort((vec_ids, -scores, query_ids))
    if exclude_self:
        order = order[query_ids[order] != vec_ids[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        [query_ids[top_k], vec_ids[top_k], scores[top_k]], schema=_RESULT_SCHEMA
    )
