"""Community detection on a weighted, undirected graph using the Louvain method (Blondel et al., 2008).

Modularity is the fraction of edge weight inside communities, minus the fraction expected in a random graph
with the same degrees. Vertices move to the neighbouring community with the largest modularity gain; each
community is then contracted to one vertex, and the process repeats on the smaller graph.

All vertices move simultaneously, so two could simply swap communities. To prevent this, a vertex only
moves to a community larger than its own. An iteration that still lowers modularity is discarded.
"""

import math

from pyspark.sql import DataFrame

from deckmeet.functions import exprs, sum_columns
from deckmeet.operators.components import BOTH_DIRECTIONS, compose_labels
from deckmeet.sources.scratch import materialize, materialize_with_metrics, release

MIN_GAIN = 0.005


def louvain(edges: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Label each ``vertex`` of edges ``(source, target, count)`` with a ``community``.

    The local moving and aggregation phases repeat while they improve modularity by at least ``min_gain``.
    """
    adjacency, metrics = materialize_with_metrics(
        edges.selectExpr(BOTH_DIRECTIONS, "count"), "sum(count) AS volume"
    )
    levels: list[DataFrame] = []
    while True:
        labels, gain = _move_vertices(adjacency, metrics.volume or 1, min_gain)
        levels.append(labels)
        if gain < min_gain:
            return compose_labels(levels, "community")
        contracted = (
            adjacency.join(labels, "vertex")
            .join(
                labels.selectExpr("vertex AS neighbour", "community AS other"),
                "neighbour",
            )
            .groupBy(*exprs("community AS vertex", "other AS neighbour"))
            .agg(*sum_columns("count"))
        )
        adjacency, previous_adjacency = materialize(contracted), adjacency
        release(previous_adjacency)


def _move_vertices(
    adjacency: DataFrame, volume: int, min_gain: float
) -> tuple[DataFrame, float]:
    """Run the local moving phase from singleton communities; return the best labels and their modularity gain."""
    assignments = materialize(
        adjacency.groupBy("vertex")
        .agg(*exprs("double(sum(count)) AS degree"))
        .selectExpr("*", "vertex AS community")
    )
    non_loop_edges = adjacency.filter("vertex != neighbour")
    best_assignments = assignments
    best_gain = -math.inf
    while True:
        moves, metrics = materialize_with_metrics(
            _with_best_moves(non_loop_edges, assignments, volume),
            f"coalesce(sum(own_surplus), 0) / {volume} AS gain",
            f"coalesce(sum(best_surplus - own_surplus), 0) / {volume} AS promised",
        )
        improvement = metrics.gain - best_gain
        if improvement > 0:
            best_assignments, best_gain = moves, metrics.gain
        if min(improvement, metrics.promised) < min_gain:
            return best_assignments.select("vertex", "community"), best_gain
        assignments = moves.selectExpr(
            "vertex", "degree", "next_community AS community"
        )


def _with_best_moves(
    adjacency: DataFrame, assignments: DataFrame, volume: int
) -> DataFrame:
    """Add each vertex's ``next_community``, its current ``own_surplus`` and its highest possible ``best_surplus``.

    A surplus is the edge weight between a vertex and the other members of a community, minus the weight
    expected in a random graph.
    """
    community_volumes = assignments.groupBy(*exprs("community AS option")).agg(
        *exprs("sum(degree) AS option_degree")
    )
    other_members_degree = "(option_degree - if(option = community, degree, 0))"
    rank_expr = "struct(option_degree, option) AS rank"
    return (
        adjacency.join(
            assignments.selectExpr("vertex AS neighbour", "community AS option"),
            "neighbour",
        )
        .select("vertex", "option", "count")
        .union(assignments.selectExpr("vertex", "community", "0"))
        .groupBy("vertex", "option")
        .agg(*sum_columns("count"))
        .join(assignments, "vertex")
        .join(materialize(community_volumes), "option")
        .selectExpr(
            "*", f"count - degree * {other_members_degree} / {volume} AS surplus"
        )
        .groupBy("vertex", "degree", "community")
        .agg(
            *exprs(
                f"max(struct(surplus, option = community AS stays, {rank_expr})) AS best",
                f"max(struct(surplus, {rank_expr})) FILTER (WHERE option = community) AS own",
            )
        )
        .selectExpr(
            "vertex",
            "degree",
            "community",
            "greatest(best.rank, own.rank).option AS next_community",
            "own.surplus AS own_surplus",
            "best.surplus AS best_surplus",
        )
    )
