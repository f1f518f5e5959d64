"""Connected components and k-cores of undirected graphs with ``source`` and ``target`` columns."""

from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.operators.frames import join_edge_endpoints
from deckmeet.sources.scratch import materialize, materialize_with_metrics, release

BOTH_DIRECTIONS = "stack(2, source, target, target, source) AS (vertex, neighbour)"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` that has an edge to another with a ``component``, identified by one of its members.

    The graph is contracted until no edges remain: each vertex merges into the highest-ranked vertex among
    itself and its neighbours. Vertices are ranked by the order of magnitude of their degree, so a hub absorbs
    its leaves at once, and then by a reseeded hash, so a chain of any length shrinks by a constant factor per
    iteration (Bögeholz, Brand and Todor, 2020). No step collects a component or a neighbourhood into one task.
    """
    contractions: list[DataFrame] = []
    edges, num_edges = _simplify_graph(edges)
    while num_edges or not contractions:
        representatives = materialize(
            _select_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        contracted = join_edge_endpoints(edges, representatives, "vertex", "component")
        previous_edges = edges
        edges, num_edges = _simplify_graph(
            contracted.selectExpr("component_source source", "component_target target")
        )
        release(previous_edges)
    return compose_labels(contractions, "component")


def compose_labels(levels: list[DataFrame], label_column: str) -> DataFrame:
    """Resolve each ``vertex`` to its final label, where each level's vertices are the previous level's labels."""
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        parent_labels = labels.selectExpr(
            f"vertex AS {label_column}", f"{label_column} AS final"
        )
        labels = level.join(parent_labels, label_column, "left").selectExpr(
            "vertex", f"coalesce(final, {label_column}) AS {label_column}"
        )
    return labels


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return the largest set of vertices that each have at least ``k`` neighbours within the set.

    ``edges`` has one row per pair, with a ``count``; self-loops are ignored. The result has each ``vertex`` with
    its number of ``neighbours`` in the core and the summed ``count`` of those edges. Vertices with degree below
    ``k`` are removed iteratively until none remain, and each iteration processes only the remaining edges.
    """
    edges = materialize(
        edges.select("source", "target", "count").filter("source != target")
    )
    while True:
        degrees, metrics = materialize_with_metrics(
            edges.selectExpr(BOTH_DIRECTIONS, "count")
            .groupBy("vertex")
            .agg(*exprs("count(*) AS neighbours", "sum(count) AS count")),
            f"count_if(neighbours < {k}) AS too_few",
        )
        if not metrics.too_few:
            return degrees
        previous_edges = edges
        edges = materialize(
            join_edge_endpoints(edges, degrees.filter(f"neighbours >= {k}"), "vertex")
        )
        release(previous_edges, degrees)


def _simplify_graph(edges: DataFrame) -> tuple[DataFrame, int]:
    """Remove self-loops and duplicate edges; return the materialized edges and their count."""
    canonical_edges = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    distinct_edges, metrics = materialize_with_metrics(
        canonical_edges.filter("source != target").distinct(), "count(*) AS edges"
    )
    return distinct_edges, metrics.edges


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.selectExpr(BOTH_DIRECTIONS)
    rank_expr = f"shiftleft(bigint(log2(count(*))), 56) + shiftrightunsigned(xxhash64({seed}, neighbour), 8) AS rank"
    ranks = materialize(adjacency.groupBy("neighbour").agg(*exprs(rank_expr)))
    candidates = adjacency.join(ranks, "neighbour").unionByName(
        ranks.selectExpr("*", "neighbour AS vertex")
    )
    return candidates.groupBy("vertex").agg(
        *exprs("max_by(neighbour, rank) AS component")
    )
