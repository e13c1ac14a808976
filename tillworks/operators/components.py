"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size, not with its diameter, and the number of edges never increases.
"""

from pyspark.sql import DataFrame

from tillworks.operators.frames import project, aggregate_by
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize, create_scratch_folder

_BIDIRECTIONAL_EDGES_SQL = "inline(array(struct(high AS node, low AS neighbour), struct(low AS node, high AS neighbour)))"


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by the component's minimum node ID."""
    oriented_edges = project(
        edges.filter(f"{src} != {dst}"),
        high=f"greatest({src}, {dst})",
        low=f"least({src}, {dst})",
    )
    with create_scratch_folder(edges.sparkSession) as scratch_dir:
        while True:
            oriented_edges = materialize(
                _small_star(_large_star(oriented_edges)), scratch_dir
            )
            if _has_converged(oriented_edges):
                return materialize(
                    oriented_edges.selectExpr(
                        "explode(array(high, low)) AS node", "low AS component"
                    ).distinct()
                )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and all its neighbours."""
    adjacency = edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL)
    min_neighbours = aggregate_by(
        adjacency, ["node AS low"], target="min(least(node, neighbour))"
    )
    return (
        lookup(edges, min_neighbours, ["low"])
        .selectExpr("high", "target AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = aggregate_by(edges, ["high"], target="min(low)")
    edges_with_target = lookup(edges, min_neighbours, ["high"])
    return edges_with_target.selectExpr(
        "IF(low = target, high, low) AS high", "target AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every node with a smaller neighbour has degree one."""
    nodes = aggregate_by(
        edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL),
        ["node"],
        degree="count(*)",
        is_leaf="any(neighbour < node)",
    )
    return nodes.filter("is_leaf AND degree > 1").isEmpty()
