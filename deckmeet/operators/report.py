"""Observed versus expected match-up counts.

The report has one row per edge between two frequent archetypes. Its ``prediction`` is the product of their
appearance counts divided by the total appearances of all archetypes of that size, including rare ones.

This is the expected count for two distinct full decks under random pairing. For a mirror match it is twice
the expected count, and for archetypes of k cards it is too low by a factor of (8 choose k), which is reflected
in the fitted slope. See ``analytics.pairing`` for statistical tests that use the true expectation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.functions.decks import archetypes_per_deck, archetype_sizes_from
from deckmeet.functions.statistics import prediction
from deckmeet.operators.deck_counts import DeckTables
from deckmeet.operators.frames import scalar, join_edge_endpoints
from deckmeet.operators.graph import Graph, count_nodes, full_deck_edges
from deckmeet.operators.sub_decks import build_archetype_edges, build_archetype_nodes
from deckmeet.sources.scratch import materialize

MIN_COUNT = 10
REPORT_COLUMNS = (
    "source",
    "target",
    "count",
    "wins",
    "count_source",
    "count_target",
    "prediction",
)


def filter_frequent_nodes(nodes: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return the nodes that appear at least ``min_count`` times."""
    return nodes.filter(f"count >= {min_count}")


def size_totals(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum appearances by archetype size as ``size_total``."""
    return nodes.groupBy(*by, "size").agg(*exprs("sum(count) AS size_total"))


def with_size_total(
    df: DataFrame, nodes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``size_total``, the total appearances in ``nodes`` for each row's archetype size."""
    totals = size_totals(nodes, by)
    if by:
        return df.join(materialize(totals), [*by, "size"])
    # Use a small map lookup, because joining on size alone would shuffle all rows to a few tasks.
    lookup = scalar(totals, "map_from_entries(collect_list(struct(size, size_total)))")
    return df.withColumn("totals", lookup).selectExpr(
        *df.columns, "totals[size] AS size_total"
    )


def filter_frequent_edges(
    graph: Graph, min_count: int = MIN_COUNT, by: Sequence[str] = ()
) -> DataFrame:
    """Return the edges between two frequent nodes, with ``count_source``, ``count_target`` and ``size_total``.

    An archetype with multiple node rows uses its maximum count. The node table grows with the data, so it
    is materialized first: Spark broadcasts it only if its actual size allows, and otherwise shuffles both
    sides and splits the skewed partitions of popular archetypes.
    """
    grouped_nodes = filter_frequent_nodes(graph.nodes, min_count).groupBy(
        *by, "size", "archetype"
    )
    endpoints = materialize(
        with_size_total(
            grouped_nodes.agg(*exprs("max(count) AS count")), graph.nodes, by
        )
    )
    edges = join_edge_endpoints(
        graph.edges, endpoints, "archetype", "count", "size_total", by=by
    )
    return edges.withColumnRenamed("size_total_source", "size_total").drop(
        "size_total_target"
    )


def build_graph_report(
    graph: Graph, min_count: int = MIN_COUNT, by: Sequence[str] = ()
) -> DataFrame:
    """Build the report for one graph, or for multiple graphs keyed by the ``by`` columns."""
    return _with_prediction(
        filter_frequent_edges(graph, min_count, by), "size_total", by
    )


def build_full_deck_report(
    tables: DeckTables, min_count: int = MIN_COUNT, by: Sequence[str] = ()
) -> DataFrame:
    """Build the report for full decks."""
    return build_graph_report(
        Graph(count_nodes(tables.decks, by=by), full_deck_edges(tables.pairs, by)),
        min_count,
        by,
    )


def build_sub_deck_report(
    tables: DeckTables, min_size: int, min_count: int = MIN_COUNT
) -> DataFrame:
    """Build the report for archetypes with at least ``min_size`` cards, pruning rare nodes before building edges."""
    sizes = archetype_sizes_from(min_size)
    edges = build_archetype_edges(
        tables, build_archetype_nodes(tables.decks, sizes, min_count), sizes
    )
    edges = edges.withColumn("all_seats", scalar(tables.decks, "sum(seats)"))
    return _with_prediction(edges, f"(all_seats * {archetypes_per_deck('size')})")


def _with_prediction(
    edges: DataFrame, size_total_expr: str, by: Sequence[str] = ()
) -> DataFrame:
    prediction_expr = prediction("count_source", "count_target", size_total_expr)
    return edges.selectExpr(
        *by, "size", *REPORT_COLUMNS[:-1], f"{prediction_expr} AS prediction"
    )
