"""Expansion of deck and deck pair counts into archetypes and their matchups.

At size 6 a deck has 28 archetypes and a deck pair has 784 matchups, far too many to shuffle. Instead, the
archetypes are range-partitioned into *blocks*, and a deck pair is replicated to each *cell* (a pair of blocks)
in which it has matchups. This yields about ten rows, as most archetypes of a deck start with the same card. All
matchups of an edge belong to one cell, so they are enumerated and aggregated locally within it.
"""

from collections.abc import Iterable, Sequence
from math import comb, isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeet.functions import exprs
from deckmeet.functions.decks import (
    CARDS_PER_DECK,
    archetype_size,
    select_cards_by_mask,
    slot_masks,
)
from deckmeet.operators.deck_counts import DeckTables, symmetrize_pairs
from deckmeet.operators.edge_cells import EDGE_COUNT_FIELDS, cell_edges
from deckmeet.operators.frames import repartition_for_fanout, join_edge_endpoints
from deckmeet.schemas import to_ddl
from deckmeet.session import get_shuffle_partitions
from deckmeet.sources.scratch import materialize

# The wins that a pair contributes to the edge between archetype `a` of its source and `b` of its target.
EDGE_WINS = "CASE WHEN a < b THEN wins WHEN a > b THEN target_wins ELSE seat1_wins END"
EDGE_ENDPOINTS = ("least(a, b) AS source", "greatest(a, b) AS target")

# The default yields a few hundred cells. Fewer blocks are used if cells would be nearly empty, more if they would not fit in memory.
_DEFAULT_NUM_BLOCKS = 24
_FEWEST_PAIRS_PER_CELL = 50
_MAX_PAIRS_PER_CELL = 25_000
_SAMPLE_PER_BLOCK = 200
# Target size of a task that replicates deck pairs to cells, counted in archetypes on one side of the pairs.
_ARCHETYPES_PER_TASK = 2_000_000


def with_archetypes(
    rows: DataFrame, sizes: Iterable[int], deck: str = "deck"
) -> DataFrame:
    """Explode a sorted deck column into one row per combination of card slots, with its ``size`` and ``archetype``.

    If a deck has duplicate cards, several combinations yield the same archetype, and each is counted.
    """
    return _with_slot_combinations(rows, sizes, deck).drop("choice")


def with_archetype_pairs(
    pairs: DataFrame, sizes: Iterable[int], form: str = "{}"
) -> DataFrame:
    """Explode each pair into one row per source archetype ``a`` and target archetype ``b`` of the same ``size``.

    ``form`` is a SQL template that is applied to each archetype before they are combined.
    """
    masks_per_size = ", ".join(
        f"struct({size} AS size, {slot_masks([size])} AS choices)" for size in sizes
    )
    archetype_arrays = (
        f"transform(choices, choice -> {form.format(select_cards_by_mask(endpoint, 'choice'))}) AS of_{endpoint}"
        for endpoint in ("source", "target")
    )
    return (
        pairs.selectExpr("*", f"inline(array({masks_per_size}))")
        .selectExpr("*", *archetype_arrays)
        # A plain explode would add a filter for empty arrays, and recompute the arrays to evaluate it.
        .selectExpr("*", "explode_outer(of_source) AS a")
        .selectExpr(*pairs.columns, "size", "a", "explode_outer(of_target) AS b")
    )


def explode_archetype_edges(pairs: DataFrame, sizes: Iterable[int]) -> DataFrame:
    """Explode deck pair counts into unaggregated edge rows, one per archetype matchup."""
    return with_archetype_pairs(pairs, sizes).selectExpr(
        "size", *EDGE_ENDPOINTS, "count", f"{EDGE_WINS} AS wins"
    )


def build_archetype_nodes(
    decks: DataFrame, sizes: Sequence[int], min_count: int = 1
) -> DataFrame:
    """Materialize the archetypes that appear at least ``min_count`` times, with their ``count`` and ``wins``."""
    return materialize(
        with_archetypes(repartition_for_fanout(decks, "deck"), sizes)
        .groupBy("size", "archetype")
        .agg(*exprs("sum(seats) AS count", "sum(wins) AS wins"))
        .filter(f"count >= {min_count}")
    )


def build_archetype_edges(
    tables: DeckTables, nodes: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Build the edges between the given nodes, with their ``count_source`` and ``count_target``.

    Decks are pruned to those nodes before pairing, so other archetypes add no cost. Each node is attached to
    its deck as one integer that packs its count and slot mask, so the edges need no further joins. The pairs
    are repartitioned just before the fan-out, because the joins leave them skewed by popular decks.
    """
    pair_count = tables.pairs.count()
    archetypes_per_deck = sum(comb(CARDS_PER_DECK, size) for size in sizes)
    num_partitions = max(
        get_shuffle_partitions(nodes.sparkSession),
        pair_count * archetypes_per_deck // _ARCHETYPES_PER_TASK,
    )
    bounds = F.lit(_block_bounds(tables.pairs, pair_count, sizes)).cast("array<string>")
    nodes_with_block = nodes.withColumn("bounds", bounds).selectExpr(
        "archetype",
        "count",
        "size(filter(bounds, bound -> bound <= archetype)) AS block",
    )
    max_count = nodes.selectExpr("coalesce(max(count), 0)").first()[0]
    packed_node = f"{'int' if max_count << CARDS_PER_DECK < 2**31 else 'bigint'}(shiftleft(count, {CARDS_PER_DECK}) + choice)"
    deck_blocks = materialize(
        _with_slot_combinations(
            repartition_for_fanout(tables.decks.select("deck"), "deck"), sizes, "deck"
        )
        # Force a sort-merge join: the optimizer ignores the rows added by explode and would broadcast that side.
        .join(nodes_with_block.hint("merge"), "archetype")
        .repartition("deck")
        .groupBy("deck", "block")
        .agg(*exprs(f"sort_array(collect_list({packed_node})) AS nodes"))
        .groupBy("deck")
        .agg(*exprs("collect_list(struct(block, nodes)) AS blocks"))
    )
    both_directions = """stack(2,
        block_source, block_target, source, of_source, target, of_target, wins,
        block_target, block_source, target, of_target, source, of_source, target_wins)"""
    return (
        join_edge_endpoints(tables.pairs, deck_blocks.hint("merge"), "deck", "blocks")
        .repartition(num_partitions, "source", "target")
        # Sorting makes rows with the same deck adjacent, which improves compression.
        .sortWithinPartitions("source", "target")
        .selectExpr("*", "inline(blocks_source) AS (block_source, of_source)")
        .selectExpr("*", "inline(blocks_target) AS (block_target, of_target)")
        .selectExpr(
            "count",
            "seat1_wins",
            f"{both_directions} AS (low, high, deck, of_deck, rival, of_rival, wins)",
        )
        .filter("low <= high")
        .repartition(num_partitions, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(cell_edges, to_ddl(EDGE_COUNT_FIELDS))
    )


def _with_slot_combinations(
    rows: DataFrame, sizes: Iterable[int], deck: str
) -> DataFrame:
    archetype_exprs = (
        "bit_count(choice) AS size",
        f"{select_cards_by_mask(deck, 'choice')} AS archetype",
    )
    return (
        rows.selectExpr("*", f"{archetype_size(deck)} AS slots")
        .selectExpr("*", f"explode({slot_masks(sizes)}) AS choice")
        .filter("choice < shiftleft(1, slots)")
        .selectExpr(*rows.columns, "choice", *archetype_exprs)
    )


def _block_bounds(pairs: DataFrame, pair_count: int, sizes: Sequence[int]) -> list[str]:
    """Sample range boundaries that split the archetypes into blocks of similar workload. They do not affect results."""
    min_blocks, max_blocks = (
        isqrt(2 * pair_count // pairs_per_cell)
        for pairs_per_cell in (_MAX_PAIRS_PER_CELL, _FEWEST_PAIRS_PER_CELL)
    )
    num_blocks = max(min_blocks, min(_DEFAULT_NUM_BLOCKS, max_blocks), 2)
    masks = slot_masks(sizes)
    sampled_archetypes = (
        symmetrize_pairs(
            pairs.sample(
                min(1.0, _SAMPLE_PER_BLOCK * num_blocks / max(pair_count, 1)), seed=0
            )
        )
        .selectExpr(
            "deck", f"{masks}[pmod(hash(deck, rival), size({masks}))] AS choice"
        )
        .selectExpr(select_cards_by_mask("deck", "choice"))
    )
    sample = sorted(archetype for (archetype,) in sampled_archetypes.collect())
    return [
        sample[len(sample) * block // num_blocks]
        for block in range(1, num_blocks)
        if sample
    ]
