"""Suggest the eighth card of a deck given the other seven.

This is a backoff model. It first uses co-occurrence with all seven cards or any six of them, then
co-occurrence with the individual cards, and finally falls back to the most popular cards overall.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeet.functions import exprs, sum_columns
from deckmeet.functions.decks import CARDS_PER_DECK, cards, has_duplicate_cards
from deckmeet.operators.card_sets import with_leave_one_out
from deckmeet.operators.deck_counts import count_decks
from deckmeet.operators.frames import repartition_for_fanout
from deckmeet.operators.matches import deck_matches
from deckmeet.operators.sub_decks import with_archetypes
from deckmeet.sources.scratch import materialize

# Sizes of the card sets used as context at each backoff level.
CONTEXT_SIZES = ((7, 6), (1,))


def evaluate_deck_completion(archive: DataFrame, cutoff: str) -> DataFrame:
    """Train on seats before the UTC day ``cutoff``, then evaluate on later seats by masking each card in turn.

    Returns one row per seven-card ``core`` with its ``trials``, ``suggestion`` and ``hits``.
    """
    matches = deck_matches(archive).selectExpr(
        "*", f"played_at < TIMESTAMP_NTZ'{cutoff}' AS is_earlier"
    )
    deck_counts = materialize(
        count_decks(matches, by=["is_earlier"]).filter(
            f"NOT {has_duplicate_cards('deck')}"
        )
    )
    test_examples = with_leave_one_out(deck_counts.filter("NOT is_earlier"), "deck")
    suggestions = suggest_cards(
        deck_counts.filter("is_earlier"), test_examples.select("core").distinct()
    )
    return (
        test_examples.join(suggestions, "core")
        .groupBy("core", "suggestion")
        .agg(
            *exprs(
                "sum(seats) AS trials", "sum(if(card = suggestion, seats, 0)) AS hits"
            )
        )
        .select("core", "trials", "suggestion", "hits")
    )


def suggest_cards(deck_counts: DataFrame, cores: DataFrame) -> DataFrame:
    """Return a ``suggestion`` for each distinct ``core``, trained on counts of decks with eight distinct cards."""
    examples = with_leave_one_out(
        repartition_for_fanout(deck_counts.select("deck", "seats"), "deck"), "deck"
    )
    suggestions = materialize(cores.selectExpr("core", "string(NULL) AS suggestion"))
    for sizes in CONTEXT_SIZES:
        predictions = _predict_by_vote(
            examples, suggestions.filter("suggestion IS NULL").select("core"), sizes
        )
        updated = suggestions.join(predictions, "core", "left").selectExpr(
            "core", "coalesce(suggestion, card) AS suggestion"
        )
        suggestions = materialize(updated)

    # A core has seven cards, so at least one of the eight most popular cards is not already in it.
    card_counts = (
        examples.groupBy("card")
        .agg(*sum_columns("seats"))
        .orderBy(F.desc("seats"), "card")
    )
    top_cards = F.lit([row.card for row in card_counts.take(CARDS_PER_DECK)]).cast(
        "array<string>"
    )
    fallback = F.get(F.array_except(top_cards, F.expr(cards("core"))), 0)
    return suggestions.withColumn(
        "suggestion", F.coalesce("suggestion", fallback)
    ).filter("suggestion IS NOT NULL")


def _predict_by_vote(
    examples: DataFrame, cores: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """For each core with a known context of one of the ``sizes``, return the top-voted ``card`` not already in it.

    Each context splits its vote among cards in proportion to their co-occurrence counts. Every additional
    card in a context multiplies its weight by ``CARDS_PER_DECK``.
    """
    cooccurrences = materialize(
        with_archetypes(examples, sizes, deck="core")
        .groupBy("archetype", "card")
        .agg(*sum_columns("seats"))
    )
    totals = cooccurrences.groupBy("archetype").agg(*exprs("sum(seats) AS all_seats"))
    vote_shares = materialize(
        cooccurrences.join(totals, "archetype").selectExpr(
            "archetype", "card", "seats / all_seats AS share"
        )
    )
    return (
        with_archetypes(repartition_for_fanout(cores, "core"), sizes, deck="core")
        .join(vote_shares, "archetype")
        .groupBy("core", "card")
        .agg(
            *exprs(
                f"round(sum(share * pow({CARDS_PER_DECK}, size - {min(sizes)})), 9) AS votes"
            )
        )
        .filter(f"NOT array_contains({cards('core')}, card)")
        .groupBy("core")
        .agg(*exprs("min(struct(-votes AS rank, card)).card AS card"))
    )
