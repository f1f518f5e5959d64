"""The match-up graph, with archetypes as nodes and their match-ups as edges.

Matches are first aggregated by deck and by deck pair, so only distinct decks and pairs are expanded into
archetypes, weighted by their counts.

An edge's source is the archetype that sorts first, and ``wins`` counts the wins of the source's seat.
When both seats have the same archetype, the source is seat 1.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from deckmeet.functions import exprs, sum_columns
from deckmeet.functions.decks import CARDS_PER_DECK, archetype_sizes_from
from deckmeet.operators.deck_counts import (
    count_deck_pairs,
    build_deck_tables,
    count_decks_from_pairs,
)
from deckmeet.operators.frames import repartition_for_fanout
from deckmeet.operators.sub_decks import (
    build_archetype_edges,
    build_archetype_nodes,
    with_archetypes,
)
from deckmeet.sources.scratch import materialize


class Graph(NamedTuple):
    """Nodes ``(size, archetype, count, wins)`` and edges ``(size, source, target, count, wins)``."""

    nodes: DataFrame
    edges: DataFrame

    def as_rows(self, *by: str) -> DataFrame:
        """Union nodes and edges, tagged by ``kind``. Node rows have the archetype as source and an empty target."""
        count_columns = ("count", "wins")
        nodes = self.nodes.selectExpr(
            *by,
            "'node' AS kind",
            "size",
            "archetype AS source",
            "'' AS target",
            *count_columns,
        )
        return nodes.union(
            self.edges.selectExpr(
                *by, "'edge'", "size", "source", "target", *count_columns
            )
        )


def count_nodes(
    decks: DataFrame, min_size: int = CARDS_PER_DECK, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate deck counts into appearances and wins for each archetype with at least ``min_size`` cards."""
    if min_size == CARDS_PER_DECK:
        return decks.selectExpr(
            *by,
            f"{CARDS_PER_DECK} AS size",
            "deck AS archetype",
            "seats AS count",
            "wins",
        )
    appearances = with_archetypes(
        repartition_for_fanout(decks, "deck"), archetype_sizes_from(min_size)
    )
    return appearances.groupBy(*by, "size", "archetype").agg(
        *exprs("sum(seats) AS count", "sum(wins) AS wins")
    )


def full_deck_edges(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Project deck pair counts to the edge schema."""
    return pairs.selectExpr(
        *by, f"{CARDS_PER_DECK} AS size", "source", "target", "count", "wins"
    )


def full_deck_graph(pairs: DataFrame, by: Sequence[str] = ()) -> Graph:
    """Build the full-deck graph from deck pair counts."""
    return Graph(
        count_nodes(count_decks_from_pairs(pairs, by), by=by),
        full_deck_edges(pairs, by),
    )


def build_graph(matches: DataFrame, min_size: int = CARDS_PER_DECK) -> Graph:
    """Build the entire graph in one pass over matches with ``deck0``, ``deck1`` and ``winner`` columns."""
    if min_size == CARDS_PER_DECK:
        return full_deck_graph(materialize(count_deck_pairs(matches)))
    sizes = archetype_sizes_from(min_size)
    tables = build_deck_tables(matches)
    nodes = build_archetype_nodes(tables.decks, sizes)
    return Graph(
        nodes,
        build_archetype_edges(tables, nodes, sizes).drop(
            "count_source", "count_target"
        ),
    )


def merge_graphs(*graphs: Graph, by: Sequence[str] = ()) -> Graph:
    """Merge graphs by summing counts and wins. Sums are associative, so merge order and batching do not matter."""

    def union_and_sum(tables: Iterable[DataFrame], *keys: str) -> DataFrame:
        combined = reduce(
            DataFrame.union,
            (table.select(*by, *keys, "count", "wins") for table in tables),
        )
        return combined.groupBy(*by, *keys).agg(*sum_columns("count", "wins"))

    return Graph(
        union_and_sum((graph.nodes for graph in graphs), "size", "archetype"),
        union_and_sum((graph.edges for graph in graphs), "size", "source", "target"),
    )
