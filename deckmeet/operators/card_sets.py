"""Operators that treat decks as sets of cards, ignoring duplicate cards."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from deckmeet.functions import sum_columns
from deckmeet.functions.decks import CARD_LENGTH, archetype_size, distinct_cards
from deckmeet.operators.frames import repartition_for_fanout
from deckmeet.operators.sub_decks import with_archetypes


def with_card_sets(df: DataFrame, sizes: Iterable[int]) -> DataFrame:
    """Explode each sorted ``deck`` into its distinct-card subsets of the given sizes, as ``size`` and ``archetype``."""
    with_distinct_cards = df.selectExpr(
        "*", f"concat_ws('', {distinct_cards('deck')}) AS different_cards"
    )
    return with_archetypes(with_distinct_cards, sizes, deck="different_cards").drop(
        "different_cards"
    )


def count_card_sets(deck_counts: DataFrame, sizes: Iterable[int]) -> DataFrame:
    """Sum ``seats`` and ``wins`` over the decks that contain each card set."""
    return (
        with_card_sets(repartition_for_fanout(deck_counts, "deck"), sizes)
        .groupBy("size", "archetype")
        .agg(*sum_columns("seats", "wins"))
    )


def with_leave_one_out(df: DataFrame, cards_column: str) -> DataFrame:
    """Explode the sorted cards in ``cards_column`` into one row per ``card``, with the remaining cards as ``core``."""
    offset = f"slot * {CARD_LENGTH}"
    return df.selectExpr(
        "*", f"explode(sequence(0, {archetype_size(cards_column)} - 1)) AS slot"
    ).selectExpr(
        "* EXCEPT (slot)",
        f"substring({cards_column}, {offset} + 1, {CARD_LENGTH}) AS card",
        f"left({cards_column}, {offset}) || substring({cards_column}, {offset} + {CARD_LENGTH + 1}) AS core",
    )
