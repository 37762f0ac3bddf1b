"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.joins import Lookup
from pricetrail.session import materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (a, b) with a `component`: the id of one of its members.

    Each iteration merges every node into its top-ranked neighbour and continues with the edges left
    between the merged nodes. Each ranking is used for two iterations, which collapses any star. The
    first ranks by id; later ones rank by hash, which shrinks any chain by a constant factor, so the
    number of iterations is logarithmic. Nodes that only have self-loops are excluded.
    """
    mappings: list[Lookup] = []
    edges, edge_count = _deduplicate_and_materialize_edges(edges)
    while edge_count or not mappings:
        mappings.append(
            Lookup.of(_find_top_neighbours(edges, ranking=len(mappings) // 2))
        )
        relabelled = (
            mappings[-1].renamed("a", "new_a").join_to(edges, ["a"], spread_by="b")
        )
        relabelled = (
            mappings[-1].renamed("b", "new_b").join_to(relabelled, ["b"], spread_by="a")
        )
        edges, edge_count = _deduplicate_and_materialize_edges(
            relabelled.select("new_a", "new_b").toDF("a", "b")
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = labels.renamed("component", "final").join_to(
            mapping.table, ["component"], "node", "left"
        )
        labels = Lookup.of(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels.table


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of the node in `node_col`. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(labels, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _deduplicate_and_materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, write the edges to shared storage, and count them.

    A checkpoint is not enough: it keeps the plan's size estimate, which each iteration's joins multiply
    until computing it takes longer than the job. A table's estimate is its size on disk.
    """
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    unique_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    return materialize_with_metric(unique_edges, "edges", F.count("*"))


def _find_top_neighbours(edges: DataFrame, ranking: int) -> DataFrame:
    """Map each node to the top-ranked node among itself and its neighbours."""

    def rank(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(ranking)) if ranking else F.col(node_col)

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank("a") <= rank("b"), F.col("a"))
        .otherwise(F.col("b"))
        .alias("winner"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("winner", rank("winner")).alias("component")
    )
