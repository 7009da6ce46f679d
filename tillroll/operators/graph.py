"""Connected components of an undirected graph."""

from itertools import count

from pyspark.sql import DataFrame

from tillroll.functions.expressions import named_columns
from tillroll.workspace import checkpoint, checkpoint_with_metrics


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Find the connected components of a graph given as distinct edges (``a``, ``b``).

    Returns ``node``, its ``degree``, its ``component`` (the smallest node) and ``component_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration rehashes the nodes
    and merges each into the lowest-hashed node among itself and its neighbours. This removes a
    constant fraction of the nodes, so even a long path takes a logarithmic number of iterations.
    """
    edges_df = checkpoint(
        input_edges_df.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
    )
    nodes_df = edges_df.groupBy(*named_columns(node="a")).agg(
        *named_columns(degree="count(*)", root="a")
    )
    for iteration in count():
        candidates = (
            f"struct(xxhash64({endpoint}, {iteration}) AS draw, {endpoint} AS node)"
            for endpoint in "ab"
        )
        mapping_df = edges_df.groupBy(*named_columns(source="a")).agg(
            *named_columns(target=f"min(least({', '.join(candidates)})).node")
        )
        nodes_df = _relabel_nodes(nodes_df, "root", mapping_df)
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", mapping_df), "b", mapping_df
        ).filter("a <> b")
        edges_df, metrics = checkpoint_with_metrics(
            contracted_df.distinct(), edges="count(*)"
        )
        if not metrics["edges"]:
            break
    nodes_df = checkpoint(nodes_df)
    components_df = nodes_df.groupBy("root").agg(
        *named_columns(component="min(node)", component_size="count(*)")
    )
    return nodes_df.join(components_df, "root").drop("root")


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, if it has one."""
    other_cols = [name for name in df.columns if name != node_col]
    return df.join(
        mapping_df.withColumnRenamed("source", node_col), node_col, "left"
    ).select(*other_cols, *named_columns(**{node_col: f"coalesce(target, {node_col})"}))
