"""Tests for iterative graph algorithms on challenging topologies."""

from itertools import combinations, pairwise

import numpy as np
import pytest

from deckmeet.analytics.network import pagerank
from deckmeet.operators.communities import louvain
from deckmeet.operators.components import connected_components, k_core
from deckmeet.operators.fixed_point import solve_fixed_point
from tests.builders import make_archive_df, make_df, match
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    reference_connected_components,
)


def make_edges_df(spark, edges):
    return make_df(
        spark, "source int, target int, count bigint", [(a, b, 1) for a, b in edges]
    )


def relabel_by_min_vertex(labels_df):
    """Map each vertex to the smallest vertex with the same label. Relies on collecting rows in vertex order."""
    min_vertex_by_label = {}
    return {
        vertex: min_vertex_by_label.setdefault(label, vertex)
        for vertex, label in collect_sorted_rows(labels_df)
    }


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 3000)),
        (-1, -2),
        (-2, -1),
    ]
    assert relabel_by_min_vertex(
        connected_components(make_edges_df(spark, edges))
    ) == reference_connected_components(edges)


def test_k_core_prunes_vertices_iteratively(spark):
    clique = list(combinations(range(4), 2))
    periphery = [(4, 0), (4, 1), (4, 5), (5, 0), (5, 6), (6, 0)]
    assert collect_sorted_rows(k_core(make_edges_df(spark, clique + periphery), 3)) == [
        (vertex, 3, 3) for vertex in range(4)
    ]
    assert (
        collect_sorted_rows(k_core(make_edges_df(spark, clique + periphery), 4)) == []
    )


def test_louvain_recovers_planted_cliques(spark):
    clique_edges = [
        edge
        for start in (0, 10, 20)
        for edge in combinations(range(start, start + 8), 2)
    ]
    communities = relabel_by_min_vertex(
        louvain(make_edges_df(spark, [*clique_edges, (0, 10), (11, 20), (21, 1)]))
    )
    assert (
        communities == {vertex: vertex // 10 * 10 for vertex in communities}
        and len(communities) == 24
    )


def test_fixed_point_solver_converges_when_naive_iteration_is_slow(spark):
    initial_df = make_df(spark, "vertex int, value double", [(0, 0.0), (1, 0.0)])

    def swap_values(df):
        return df.selectExpr("1 - vertex AS vertex", "value AS other")

    solution_df = solve_fixed_point(
        initial_df, "vertex", swap_values, "(vertex + 0.999d * other)", max_passes=10
    )
    assert_same_rows(
        collect_sorted_rows(solution_df),
        [(0, 0.999 / (1 - 0.999**2)), (1, 1 / (1 - 0.999**2))],
        tolerance=1e-5,
    )
    with pytest.raises(ArithmeticError):
        solve_fixed_point(
            initial_df, "vertex", swap_values, "(other + 1)", max_passes=3
        )


def test_pagerank_iterates_only_decks_with_both_wins_and_losses(spark, monkeypatch):
    solver_row_counts = []

    def count_and_solve(initial_df, *args):
        solver_row_counts.append(initial_df.count())
        return solve_fixed_point(initial_df, *args)

    monkeypatch.setattr("deckmeet.analytics.network.solve_fixed_point", count_and_solve)
    edges = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 2),
        (0, 3),
        (4, 0),
        (5, 0),
        (5, 6),
        (6, 2),
        (7, 8),
        (9, 9),
        (4, 4),
    ]
    decks = [f"{i:02}" * 8 for i in range(10)]
    transitions = np.zeros((10, 10))
    for loser, winner in edges:
        transitions[loser, winner] += loser != winner
    transitions[transitions.sum(axis=1) == 0] = 1
    expected_scores = np.linalg.solve(
        np.eye(10) - 0.85 * transitions.T / transitions.sum(axis=1), np.full(10, 0.015)
    )
    scores_df = pagerank(
        make_archive_df(
            spark, [match(decks[winner], decks[loser]) for loser, winner in edges]
        )
    )
    assert_same_rows(
        collect_sorted_rows(scores_df),
        zip(decks, expected_scores.tolist(), strict=True),
        tolerance=1e-7,
    )
    assert solver_row_counts == [3]
