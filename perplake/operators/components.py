"""Distributed connected components for graphs of any size and topology."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from perplake.operators.joins import adaptive_lookup_join
from perplake.sinks.files import ManagedFolder
from perplake.workspace import shared_folder


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (`a`, `b`) in both directions, as `node` and `neighbour`."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def _checkpoint_to_parquet(df: DataFrame, path: str) -> DataFrame:
    # Unlike checkpoint(), a Parquet round trip also resets size estimates, which otherwise multiply with every join.
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's representative (`leader`): the one with the lowest seeded hash among it and its neighbours."""

    def sort_key(node_col: str) -> str:
        return f"named_struct('draw', xxhash64({node_col}, {seed}), 'node', {node_col})"

    representative = expr(
        f"min(least({sort_key('node')}, {sort_key('neighbour')})).node"
    )
    return symmetrize_edges(edges).groupBy("node").agg(representative.alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = adaptive_lookup_join(
            edges,
            representatives.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            spread_by=["a", "b"],
        )
    remaining_edges = edges.filter("a_leader != b_leader")
    return remaining_edges.selectExpr(
        "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
    ).distinct()


def _contract_and_label(edges: DataFrame, folder: str) -> DataFrame:
    """Contract the graph until no edges remain, then propagate the final labels back to the original nodes."""
    mappings = []
    for iteration in count():
        representatives = _checkpoint_to_parquet(
            _choose_representatives(edges, iteration), f"{folder}/leaders-{iteration}"
        )
        mappings.append(representatives)
        edges = _checkpoint_to_parquet(
            _contract_edges(edges, representatives), f"{folder}/edges-{iteration}"
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for iteration, representatives in enumerate(reversed(mappings)):
        joined = adaptive_lookup_join(
            representatives,
            labels.toDF("leader", "later_leader"),
            ["leader"],
            spread_by=["node"],
        )
        relabelled = joined.selectExpr(
            "node", "coalesce(later_leader, leader) AS leader"
        )
        labels = _checkpoint_to_parquet(relabelled, f"{folder}/labels-{iteration}")
    sizes = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    components = _checkpoint_to_parquet(sizes, f"{folder}/components")
    return adaptive_lookup_join(
        labels, components, ["leader"], spread_by=["node"]
    ).drop("leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (`a`, `b`) with its `component` (lowest node) and `component_size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    Each iteration merges every node into a representative and shrinks the graph by a constant factor, so even a long
    chain takes O(log n) iterations. Neighbours are only ever aggregated and every lookup join is salted, so neither
    high-degree nodes nor giant components cause skew. Only the result is retained in the shared folder.
    """
    spark = edges.sparkSession
    temp_folder, result_folder = (
        ManagedFolder(spark, shared_folder(spark), prefix)
        for prefix in ("contraction", "components")
    )
    try:
        return _checkpoint_to_parquet(
            _contract_and_label(edges, temp_folder.path), f"{result_folder.path}/rows"
        )
    finally:
        temp_folder.remove()
