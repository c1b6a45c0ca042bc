import numpy as np
import pytest

from latchwork.llm.hnsw import NO_NODE, build_graph, search_graph
from latchwork.llm.neighbours import build_index, find_nearest_neighbours
from tests.llm.support import collect_sorted, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def random_vectors(kind: str, count: int = 3000) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(count, 32))
    if kind == "clustered":
        return rng.normal(size=(30, 32))[rng.integers(30, size=count)] + 0.05 * points
    if kind == "crowded":
        points[::3] = points[0] + 0.01 * points[::3]
    return points * rng.lognormal(size=(count, 1)) if kind == "uneven" else points


@pytest.mark.parametrize("kind", ["even", "uneven", "clustered", "crowded"])
def test_single_graph_inner_product_search_recall(kind):
    vectors = random_vectors(kind).astype(np.float32)
    layers = build_graph(vectors, 16, 80)
    assert [layer.shape for layer in layers] == [(3000, 33), (187, 33), (11, 33)]
    assert all(NO_NODE <= layer.min() and layer.max() < len(layer) for layer in layers)
    neighbours = search_graph(vectors, layers, vectors[:300], 128)
    exact_top_k = np.argsort(-vectors[:300] @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact_top_k, neighbours)
            ]
        )
        >= 0.95
    )
    assert all(len(set(actual) - {NO_NODE}) == 128 for actual in neighbours)


@pytest.mark.parametrize("count", [1, 2, 17, 33, 128, 257, 300])
def test_wide_beam_search_returns_every_node_once(count):
    vectors = random_vectors("uneven", count).astype(np.float32)
    neighbours = search_graph(vectors, build_graph(vectors, 16, 80), vectors, 300)
    assert (np.sort(neighbours) == np.arange(count)).all()


def test_merges_shards_and_query_blocks_ranked_by_exact_score(spark, tmp_path):
    vectors = random_vectors("crowded", 1500)
    vectors_df = table(
        spark, VECTORS_SCHEMA, enumerate(vectors.tolist()), clashing=True
    )
    build_index(vectors_df, shard_rows=400).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    neighbours = collect_sorted(
        find_nearest_neighbours(
            index_df, vectors_df.where("vec_id % 50 = 0"), 10, block_queries=12
        )
    )

    assert index_df.count() == len(vectors)
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, 1500, 50) for rank in range(1, 11)
    ]
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3]))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert [row[3] for row in neighbours] == pytest.approx(
        [scores[row[0], row[2]] for row in neighbours], rel=1e-12
    )
    assert (
        np.mean(
            [
                vec_id in np.argsort(-scores[query_id])[:10]
                for query_id, _, vec_id, _ in neighbours
            ]
        )
        >= 0.95
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [(n, [1.0, 2.0] if n % 2 else [0.1, n / 1000]) for n in range(900)],
    )
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df, shard_rows=500), vectors_df.where("vec_id = 3"), 4
    )
    assert collect_sorted(neighbours_df, "rank", "vec_id", "score") == [
        (1, 1, 5.0),
        (2, 5, 5.0),
        (3, 7, 5.0),
        (4, 9, 5.0),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1e100, 1.0]),
        (3, [2.0, 0.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [*enumerate(invalid_vectors, start=10), (None, [9.0, 9.0]), *valid_rows],
    )
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.where("vec_id = 1 OR vec_id > 3"), 20
    )
    assert collect_sorted(neighbours_df) == [(1, 1, 3, 2.0), (1, 2, 2, -1e100)]


def test_handles_empty_input(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert find_nearest_neighbours(build_index(empty_df), empty_df, 5).isEmpty()
