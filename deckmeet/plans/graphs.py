"""Queries that build, write, merge and audit the archetype graph."""

from pyspark.sql import DataFrame, SparkSession

from deckmeet.analytics.archetypes import (
    estimate_graph_size,
    estimate_distinct_players,
    find_frequent_archetypes,
    find_frequent_matchups,
)
from deckmeet.analytics.graph_audit import audit_graphs
from deckmeet.functions.decks import archetype_sizes_from
from deckmeet.jobs.graphs import RUN_KEY, compare_runs, write_archive_graph, merge_runs
from deckmeet.operators import report
from deckmeet.operators.deck_counts import count_deck_pairs, count_decks
from deckmeet.operators.graph import count_nodes, full_deck_edges, merge_graphs
from deckmeet.operators.matches import deck_matches, explode_match_seats
from deckmeet.operators.sub_decks import explode_archetype_edges, with_archetypes
from deckmeet.plans import exports
from deckmeet.sources.graph_files import graph_from_lines, read_graph
from deckmeet.sources.lines import read_lines
from deckmeet.sources.scratch import new_scratch_path, temporary_scratch
from deckmeet.sources.tables import read_table

# Decks that differ by one card share an archetype of this size.
MIN_ARCHETYPE_SIZE = 7


def build_archetype_graph(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the graph stage on the archive for seven- and eight-card archetypes."""
    output_dir = new_scratch_path(spark)
    write_archive_graph(
        _read_archive(spark, table_dir), output_dir, MIN_ARCHETYPE_SIZE, gzip=True
    )
    return read_graph(spark, output_dir).as_rows()


def merge_graph_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge the stored graphs of all runs with the archived matches and write the combined graph."""
    output_dir = new_scratch_path(spark)
    with temporary_scratch(spark):
        merge_runs(
            exports.export_graph_files(spark, table_dir),
            _read_archive(spark, table_dir),
            output_dir,
        )
    return read_graph(spark, output_dir).as_rows().drop("size")


def audit_graph_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Check each stored graph for malformed, duplicate and missing lines."""
    return audit_graphs(
        read_table(spark, table_dir, "node_lines"),
        read_table(spark, table_dir, "edge_lines"),
    )


def compare_graph_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reconcile the nodes and edges of each stored graph against the previous run."""
    return compare_runs(
        spark, exports.export_graph_files(spark, table_dir), new_scratch_path(spark)
    )


def frequent_archetypes(spark: SparkSession, table_dir: str) -> DataFrame:
    """List every sub-deck of one to eight cards that appears at least ten times."""
    return find_frequent_archetypes(_read_archive(spark, table_dir))


def approx_graph_size(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate node and edge counts for archetype sizes six to eight without the cost of building the graph."""
    return estimate_graph_size(_read_archive(spark, table_dir))


def approx_deck_players(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the distinct player count for each popular archetype."""
    return estimate_distinct_players(_read_archive(spark, table_dir))


def approx_heavy_matchups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the most frequent matchups of six-card archetypes without materializing all their edges."""
    return find_frequent_matchups(_read_archive(spark, table_dir))


def match_sides(spark: SparkSession, table_dir: str) -> DataFrame:
    """Explode each archived match into one row per seat, with its deck and win flag."""
    return explode_match_seats(_matches(spark, table_dir)).select(
        "match_id", "seat", "deck", "won"
    )


def archetypes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Explode each distinct deck into its seven- and eight-card archetypes."""
    decks_df = count_decks(_matches(spark, table_dir)).select("deck")
    return with_archetypes(decks_df, archetype_sizes_from(MIN_ARCHETYPE_SIZE))


def archetype_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Explode each distinct deck pair into unaggregated edges for seven- and eight-card archetypes."""
    return explode_archetype_edges(
        count_deck_pairs(_matches(spark, table_dir)),
        archetype_sizes_from(MIN_ARCHETYPE_SIZE),
    )


def node_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count appearances and wins for each seven- and eight-card archetype."""
    return count_nodes(count_decks(_matches(spark, table_dir)), MIN_ARCHETYPE_SIZE)


def edge_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count matches and wins for each pair of full decks."""
    return full_deck_edges(count_deck_pairs(_matches(spark, table_dir)))


def frequent_nodes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keep the seven- and eight-card archetypes that appear at least ten times."""
    return report.filter_frequent_nodes(node_stats(spark, table_dir))


def size_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sum appearances by archetype size (seven and eight cards), including infrequent archetypes."""
    return report.size_totals(node_stats(spark, table_dir))


def merge_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sum node and edge counts across all stored runs, skipping malformed lines."""
    stored_graph = graph_from_lines(
        read_table(spark, table_dir, "node_lines"),
        read_table(spark, table_dir, "edge_lines"),
    )
    return merge_graphs(stored_graph).as_rows()


def write_graph_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the archive's full-deck graph as text and return the node and edge lines."""
    output_dir = new_scratch_path(spark)
    write_archive_graph(_read_archive(spark, table_dir), output_dir)
    nodes_df = read_lines(spark, f"{output_dir}/nodes").selectExpr(
        "'nodes' AS folder", "raw"
    )
    return nodes_df.union(
        read_lines(spark, f"{output_dir}/edges").selectExpr("'edges'", "raw")
    )


def read_graph_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the node and edge files of the stored runs, skipping malformed lines."""
    return read_graph(
        spark, exports.export_graph_files(spark, table_dir), RUN_KEY
    ).as_rows(RUN_KEY)


def _read_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "match_archive")


def _matches(spark: SparkSession, table_dir: str) -> DataFrame:
    return deck_matches(_read_archive(spark, table_dir))
