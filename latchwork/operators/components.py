"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It needs a logarithmic number
of iterations even on long chains, and the edge count never grows. Each step is a min aggregation, which combines
map-side, and a many-to-one join, so neither a high-degree node nor a giant component is ever collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from latchwork.operators.joins import lookup_join
from latchwork.sources.scratch import discard, materialize


def build_edges_by_shared_key(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Connect nodes that share a key by linking each to the key's minimum node, rather than building all pairs."""
    min_nodes = df.groupBy(key_col).agg(F.min(node_col).alias("parent"))
    edges = lookup_join(df, min_nodes, [key_col], "inner").select(
        col(node_col).alias("node"), "parent"
    )
    return edges.where(col("node") != col("parent")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its `component`, given `edges` from a `node` to a smaller `parent`.

    The minimum (root) nodes themselves are omitted from the result.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges, superseded = materialize(_small_star(_large_star(edges))), edges
        discard(superseded)
    return edges.withColumnRenamed("parent", "component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component ID of `node_col` as `output_col`. Root and isolated nodes use their own ID."""
    return lookup_join(
        df, components.toDF(node_col, output_col), [node_col]
    ).withColumn(output_col, coalesce(output_col, node_col))


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"]).select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    relinked_edges = lookup_join(edges, _find_min_parents(edges), ["node"]).select(
        child.alias("node"), col("least").alias("parent")
    )
    return relinked_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees.where("is_child = 1 AND degree > 1").isEmpty()
