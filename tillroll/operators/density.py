"""Density-based customer clustering (DBSCAN), which labels outliers as noise.

The feature space is divided into grid cells small enough that any two points in a cell are
neighbours (Gan and Tao, 2015). All points in a dense cell are therefore core points of the same
cluster and need no distance checks. Only the few points in sparse cells search nearby cells, which
bounds the number of comparisons per customer. The result is exact.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame

from tillroll.functions.expressions import double, named_columns, struct
from tillroll.operators.clustering import FEATURES, POINT
from tillroll.operators.graph import connected_components
from tillroll.workspace import checkpoint, checkpoint_with_metrics, prepare_join_side

_AXES = range(len(FEATURES))

# The cell diagonal equals the radius, so a neighbour is at most two cells away along each axis.
_NEIGHBOUR_OFFSETS = ", ".join(
    f"array{offset}" for offset in product(range(-2, 3), repeat=len(_AXES))
)
_NEIGHBOUR_CELLS = f"""explode(transform(
    array({_NEIGHBOUR_OFFSETS}), step -> zip_with(cell, step, (place, shift) -> place + shift)))"""


def cluster_by_density(
    points_df: DataFrame, radius: float = 0.5, min_points: int = 5
) -> DataFrame:
    """Run DBSCAN on standardised customer features, adding ``role`` and ``cluster`` columns.

    A ``core`` point has at least ``min_points`` points within ``radius``, including itself.
    Neighbouring core points share a cluster, identified by their minimum customer id. A ``border``
    point joins its nearest core neighbour's cluster. All others are ``noise``, with a null cluster.
    """
    cell_size = radius / math.sqrt(len(_AXES))
    radius_sq = double(radius**2)
    binned_df = points_df.select(
        "customer_id", *named_columns(point=POINT, cell=_grid_cell(cell_size))
    )
    sparse_cells_df = prepare_join_side(
        binned_df.groupBy("cell").count().filter(f"count < {min_points:d}")
    )
    non_core_df = checkpoint(
        _find_neighbours(binned_df.join(sparse_cells_df, "cell"), binned_df, radius_sq)
        .groupBy("probe")
        .count()
        .filter(f"count < {min_points:d}")
        .select("probe.*")
    )
    core_df = checkpoint(binned_df.join(non_core_df, "customer_id", "left_anti"))
    clustered_df = core_df.join(
        prepare_join_side(_cluster_core_cells(core_df, cell_size, radius_sq)), "cell"
    )
    border_df = (
        _find_neighbours(non_core_df, clustered_df, radius_sq)
        .groupBy("probe.customer_id")
        .agg(
            *named_columns(
                role="'border'", cluster="min(struct(distance, cluster)).cluster"
            )
        )
    )
    members_df = clustered_df.selectExpr(
        "customer_id", "'core' AS role", "cluster"
    ).unionByName(border_df)
    return points_df.join(members_df, "customer_id", "left").fillna({"role": "noise"})


def _find_neighbours(
    probes_df: DataFrame, candidates_df: DataFrame, radius_sq: str
) -> DataFrame:
    """Find candidates within the radius of each ``probe``. Requires few probes per cell."""
    probe_cells_df = probes_df.selectExpr(
        "struct(customer_id, point, cell) AS probe", _NEIGHBOUR_CELLS
    )
    return (
        candidates_df.join(
            prepare_join_side(probe_cells_df.toDF("probe", "cell")), "cell"
        )
        .select("*", *named_columns(distance=_squared_distance("point", "probe.point")))
        .filter(f"distance <= {radius_sq}")
    )


def _cluster_core_cells(
    core_df: DataFrame, cell_size: float, radius_sq: str
) -> DataFrame:
    """Assign a ``cluster`` to each ``cell`` that contains core points."""
    cells_df = checkpoint(_cell_bounding_boxes(core_df, cell_size))
    pairs_df = (
        cells_df.selectExpr("node AS a", "box AS one", f"{_NEIGHBOUR_CELLS} AS cell")
        .join(cells_df.selectExpr("node AS b", "box AS other", "cell"), "cell")
        .filter("a < b")
    )
    components_df = connected_components(
        _links(pairs_df, core_df, cell_size, radius_sq)
    )
    return cells_df.join(components_df, "node", "left").select(
        "cell", *named_columns(cluster="coalesce(component, node)")
    )


def _links(
    pairs_df: DataFrame, core_df: DataFrame, cell_size: float, radius_sq: str
) -> DataFrame:
    """Return an edge (``a``, ``b``) for each pair of cells with neighbouring core points.

    A pair is accepted if its sample points are within the radius, and pruned if its bounding boxes
    are farther apart than the radius. Otherwise, both cells are subdivided and checked again.
    """
    box_distance_sq = " + ".join(
        f"pow(greatest(0, one.low[{axis}] - other.high[{axis}], other.low[{axis}] - one.high[{axis}]), 2)"
        for axis in _AXES
    )
    is_connected = f"{_squared_distance('one.sample', 'other.sample')} <= {radius_sq}"
    check_cols = named_columns(
        one_parent="one.cell", other_parent="other.cell", proven=is_connected
    )
    edge_dfs = []
    while True:
        checked_df, metrics = checkpoint_with_metrics(
            pairs_df.filter(f"{box_distance_sq} <= {radius_sq}").select(
                "a", "b", *check_cols
            ),
            undecided="count_if(NOT proven)",
        )
        edge_dfs.append(checked_df.filter("proven").select("a", "b"))
        if not metrics["undecided"]:
            return reduce(DataFrame.union, edge_dfs).distinct()
        pairs_df = checked_df.join(edge_dfs[-1], ["a", "b"], "left_anti")
        pending_cells_df = pairs_df.select(
            *named_columns(cell="explode(array(one_parent, other_parent))")
        )
        binned_df = core_df.select(
            "customer_id", "point", *named_columns(cell=_grid_cell(cell_size))
        )
        core_df = checkpoint(binned_df.join(pending_cells_df, "cell", "left_semi"))
        cell_size /= 2
        subcells_df = _cell_bounding_boxes(core_df, cell_size).selectExpr(
            "transform(cell, at -> shiftright(at, 1))", "box"
        )
        for side in ("one", "other"):
            pairs_df = pairs_df.join(
                subcells_df.toDF(f"{side}_parent", side), f"{side}_parent"
            )


def _cell_bounding_boxes(core_df: DataFrame, cell_size: float) -> DataFrame:
    """Return each cell's minimum id as ``node`` and its bounding ``box`` with a sample point."""
    low, high = (
        ", ".join(f"{agg_fn}(point[{axis}])" for axis in _AXES)
        for agg_fn in ("min", "max")
    )
    box = struct(
        cell="cell", low=f"array({low})", high=f"array({high})", sample="min(point)"
    )
    by_cell = core_df.select(
        "customer_id", "point", *named_columns(cell=_grid_cell(cell_size))
    ).groupBy("cell")
    return by_cell.agg(*named_columns(node="min(customer_id)", box=box))


def _grid_cell(cell_size: float) -> str:
    return f"array({', '.join(f'floor(point[{axis}] / {double(cell_size)})' for axis in _AXES)})"


def _squared_distance(left: str, right: str) -> str:
    return " + ".join(f"pow({left}[{axis}] - {right}[{axis}], 2)" for axis in _AXES)
