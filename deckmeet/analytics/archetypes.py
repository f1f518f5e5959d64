"""Archetype (sub-deck) statistics that avoid the cost of building the full matchup graph."""

from math import comb

from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.functions.decks import (
    CARDS_PER_DECK,
    archetypes_per_deck,
    has_duplicate_cards,
    archetype_sizes_from,
)
from deckmeet.operators.deck_counts import (
    symmetrize_pairs,
    count_decks,
    build_deck_tables,
)
from deckmeet.operators.frames import fill_missing_groups, repartition_for_fanout
from deckmeet.operators.graph import count_nodes
from deckmeet.operators.matches import deck_matches, explode_match_seats
from deckmeet.operators.report import MIN_COUNT, filter_frequent_nodes
from deckmeet.operators.sub_decks import (
    build_archetype_edges,
    build_archetype_nodes,
    with_archetypes,
    with_archetype_pairs,
)
from deckmeet.sources.scratch import materialize_with_metrics

# HyperLogLog sketches with 2^14 buckets have a relative standard error of 0.8% and use little memory at
# low cardinality.
HLL_LG_CONFIG_K = 14


def find_frequent_archetypes(
    archive: DataFrame, min_size: int = 1, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return frequent archetypes with their wins and ``size_total``, the appearances of all archetypes of that size."""
    decks, totals = materialize_with_metrics(
        count_decks(deck_matches(archive)), "coalesce(sum(seats), 0) AS seats"
    )
    nodes = filter_frequent_nodes(count_nodes(decks, min_size), min_count)
    return nodes.selectExpr(
        "*", f"{totals.seats} * {archetypes_per_deck('size')} AS size_total"
    )


def estimate_graph_size(archive: DataFrame, min_size: int = 6) -> DataFrame:
    """Return the exact ``meetings`` count and approximate ``nodes`` and ``edges`` counts per archetype size.

    Archetype pairs are hashed and aggregated into sketches map-side, so edges are never shuffled.
    """
    decks, pairs = build_deck_tables(deck_matches(archive))
    sizes = archetype_sizes_from(min_size)
    meetings_sql = f"sum(seats) div 2 * {archetypes_per_deck('size')} AS meetings"
    node_counts = (
        with_archetypes(decks, sizes)
        .groupBy("size")
        .agg(*exprs(meetings_sql, f"{_approx_distinct_sql('archetype')} AS nodes"))
    )
    hashed_pairs = with_archetype_pairs(
        repartition_for_fanout(pairs, "source", "target"),
        sizes,
        form="xxhash64({}) div 2",
    )
    # Summing the two hashes gives an order-independent pair key.
    edge_counts = hashed_pairs.groupBy("size").agg(
        *exprs(f"{_approx_distinct_sql('a + b')} AS edges")
    )
    return fill_missing_groups(
        node_counts.join(edge_counts, "size"),
        "size",
        sizes,
        ["meetings", "nodes", "edges"],
    )


def estimate_distinct_players(
    archive: DataFrame, min_size: int = 7, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return frequent archetypes with an approximate count of distinct ``players``.

    One HyperLogLog sketch of players is built per deck, and the deck sketches are merged for each archetype.
    """
    deck_sketches = (
        explode_match_seats(deck_matches(archive, "utag")).groupBy("deck")
        # Prefix tags because the sketch ignores empty strings. Null tags stay null.
        .agg(
            *exprs(
                "count(*) AS seats",
                f"hll_sketch_agg('#' || utag, {HLL_LG_CONFIG_K}) AS sketch",
            )
        )
    )
    nodes = (
        with_archetypes(
            repartition_for_fanout(deck_sketches, "deck"),
            archetype_sizes_from(min_size),
        )
        .groupBy("size", "archetype")
        .agg(
            *exprs(
                "sum(seats) AS count",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS players",
            )
        )
    )
    return filter_frequent_nodes(nodes, min_count)


def find_frequent_matchups(
    archive: DataFrame,
    size: int = 6,
    support_denominator: int = 500,
    min_meetings: int = 5,
) -> DataFrame:
    """Return exact counts for archetype pairs that occur at least once per ``support_denominator`` matches.

    Pairs must also occur at least ``min_meetings`` times. Both archetypes of a frequent pair must be frequent
    themselves, so the rest are pruned before edges are counted, and the number of candidates does not grow with
    the data. An opposing deck with duplicate cards can contain the same archetype many times, so appearances
    against such decks are weighted by the maximum multiplicity to avoid pruning valid candidates.
    """
    tables = build_deck_tables(deck_matches(archive))
    match_count = tables.pairs.selectExpr("coalesce(sum(count), 0)").first()[0]
    threshold = max(-(-match_count // support_denominator), min_meetings)
    upper_bound_sql = f"sum(count * if({has_duplicate_cards('rival')}, {comb(CARDS_PER_DECK, size)}, 1))"
    decks = (
        symmetrize_pairs(tables.pairs)
        .groupBy("deck")
        .agg(*exprs(f"{upper_bound_sql} AS seats", "sum(wins) AS wins"))
    )
    edges = build_archetype_edges(
        tables, build_archetype_nodes(decks, [size], threshold), [size]
    )
    return edges.filter(f"count >= {threshold}").selectExpr(
        "source", "target", "count AS meetings"
    )


def _approx_distinct_sql(value_sql: str) -> str:
    return f"hll_sketch_estimate(hll_sketch_agg({value_sql}, {HLL_LG_CONFIG_K}))"
