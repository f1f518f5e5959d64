"""Match counts by deck and by deck pair, the base aggregates for most analyses.

In each pair, ``source`` is the deck that sorts first. In a mirror match the source is seat 1.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.operators.matches import explode_match_seats
from deckmeet.sources.scratch import materialize

PAIR_COUNT_COLUMNS = ("count", "wins", "target_wins", "seat1_wins")


class DeckTables(NamedTuple):
    """The results of ``count_decks`` and ``count_deck_pairs``, materialized for reuse without recomputation."""

    decks: DataFrame
    pairs: DataFrame


def count_decks(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count appearances (``seats``) and ``wins`` for each ``deck``."""
    return (
        explode_match_seats(matches)
        .groupBy(*by, "deck")
        .agg(*exprs("count(*) AS seats", "count_if(won) AS wins"))
    )


def count_deck_pairs(
    matches: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Aggregate ``count``, ``wins``, ``target_wins`` and ``seat1_wins`` per deck pair, with ``source <= target``.

    A ``weight`` of -1 retracts a match.
    """
    endpoints = exprs(
        "least(deck0, deck1) AS source", "greatest(deck0, deck1) AS target"
    )
    return matches.groupBy(*by, *endpoints).agg(
        *exprs(
            f"sum({weight}) AS count",
            f"sum(if(winner = if(deck0 < deck1, 0, 1), {weight}, 0)) AS wins",
            f"sum(if(winner = if(deck0 < deck1, 1, 0), {weight}, 0)) AS target_wins",
            f"sum(if(winner = 1, {weight}, 0)) AS seat1_wins",
        )
    )


def symmetrize_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each deck pair in both directions, with ``deck``, ``rival``, ``count``, ``wins`` and ``losses``."""
    directions = (
        "struct(source AS deck, target AS rival, wins AS wins, target_wins AS losses)",
        "struct(target AS deck, source AS rival, target_wins AS wins, wins AS losses)",
    )
    return pairs.selectExpr(*by, "count", f"inline(array({', '.join(directions)}))")


def count_decks_from_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the same result as ``count_decks`` from pre-aggregated deck pairs."""
    return (
        symmetrize_pairs(pairs, by)
        .groupBy(*by, "deck")
        .agg(*exprs("sum(count) AS seats", "sum(wins) AS wins"))
    )


def build_deck_tables(matches: DataFrame, by: Sequence[str] = ()) -> DeckTables:
    """Count decks and deck pairs with one pass over the matches."""
    pairs = materialize(count_deck_pairs(matches, by))
    return DeckTables(materialize(count_decks_from_pairs(pairs, by)), pairs)
