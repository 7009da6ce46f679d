"""Connected components of a large graph with integer node IDs, using randomised contraction."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import named_columns
from tillroll.llm.corpus import Materializer
from tillroll.llm.tasks import ColumnArrays, map_groups

EDGES_PER_TASK = 200_000


def label_components(
    links: DataFrame, materialize: Materializer, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to a ``label``, its component's representative.

    Until the edges fit in a single task, each round contracts every node into the node with the
    lowest hash among itself and its neighbours, using a new salt. A round removes a constant
    fraction of the nodes, even in a chain. It runs as an aggregation, so high-degree nodes do
    not cause task skew.
    """
    links = materialize(links.select("a", "b"))
    contractions = []
    for step in count():
        if links.count() <= links_per_task:
            break
        symmetric_edges = links.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        min_hash_node = f"if(xxhash64(a, {step}) < xxhash64(b, {step}), a, b)"
        candidates = symmetric_edges.select(
            *named_columns(node="a", label=min_hash_node)
        ).groupBy("node")
        contractions.append(
            materialize(
                candidates.agg(
                    *named_columns(label=f"min_by(label, xxhash64(label, {step}))")
                )
            )
        )
        for endpoint in "ab":
            links = materialize(
                _relabel_nodes(links, endpoint, contractions[-1]).distinct()
            )
        links = links.filter("a <> b")

    remaining_edges = links.withColumn("rest", F.lit(""))
    labels = map_groups(
        remaining_edges, ["rest"], _union_find, "node bigint, label bigint"
    )
    for contraction in reversed(contractions):
        labels = _relabel_nodes(contraction, "label", materialize(labels))
    return materialize(labels)


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = df.join(labels.toDF(column, "replacement"), column, "left")
    return joined.withColumn(column, F.coalesce("replacement", column)).select(
        df.columns
    )


def _union_find(links: pa.Table) -> ColumnArrays:
    """Run vectorised union-find: attach each edge's higher root to the lower, then compress paths."""
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return nodes, nodes[roots]
