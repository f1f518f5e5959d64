"""Card co-occurrence and win rate analytics.

Matches are pre-aggregated into counts per distinct deck, so the cost of exploding decks into cards scales with
deck cardinality rather than the number of matches.
"""

from pyspark.sql import DataFrame

from deckmeet.functions import exprs, sum_columns
from deckmeet.functions.decks import cards, has_duplicate_cards, archetype_sizes_from
from deckmeet.functions.statistics import expected_meetings_sql
from deckmeet.operators.card_sets import count_card_sets, with_leave_one_out
from deckmeet.operators.deck_counts import count_decks, build_deck_tables
from deckmeet.operators.frames import (
    scalar,
    repartition_for_fanout,
    join_edge_endpoints,
)
from deckmeet.operators.matches import deck_matches
from deckmeet.operators.pairs import join_in_blocks
from deckmeet.operators.report import MIN_COUNT
from deckmeet.operators.sub_decks import EDGE_ENDPOINTS, EDGE_WINS
from deckmeet.sources.scratch import materialize, materialize_with_metrics

_TOTAL_SEATS_SQL = "coalesce(sum(seats), 0) AS seats"


def compute_card_matchups(archive: DataFrame) -> DataFrame:
    """Build the card-level matchup graph, including the counts expected under random pairing."""
    decks, pairs = build_deck_tables(deck_matches(archive))
    card_counts = (
        decks.selectExpr(f"explode({cards('deck')}) AS card", "seats")
        .groupBy("card")
        .agg(*sum_columns("seats"))
    )
    edges = (
        repartition_for_fanout(pairs, "source", "target")
        .selectExpr("*", f"{cards('target')} AS of_target")
        .selectExpr("*", f"explode({cards('source')}) AS a")
        .selectExpr("*", "explode(of_target) AS b")
        .groupBy(*exprs(*EDGE_ENDPOINTS))
        .agg(*exprs("sum(count) AS count", f"sum({EDGE_WINS}) AS wins"))
    )
    expected_sql = expected_meetings_sql(
        "seats_source", "seats_target", "all_seats", "source = target"
    )
    return (
        join_edge_endpoints(edges, card_counts, "card", "seats")
        .withColumn("all_seats", scalar(decks, "sum(seats)"))
        .selectExpr("source", "target", "count", "wins", f"{expected_sql} AS expected")
    )


def compute_pair_synergy(archive: DataFrame, min_seats: int = MIN_COUNT) -> DataFrame:
    """Compute co-occurrence ``lift`` and ``synergy`` (pair win rate / mean individual win rate) per card pair."""
    decks, totals = materialize_with_metrics(
        count_decks(deck_matches(archive)), _TOTAL_SEATS_SQL
    )
    card_sets = materialize(count_card_sets(decks, [1, 2]))
    pairs = with_leave_one_out(
        card_sets.filter(f"size = 2 AND seats >= {min_seats}"), "archetype"
    ).filter("card < core")
    pairs = pairs.selectExpr("card AS source", "core AS target", "seats", "wins")
    return join_edge_endpoints(
        pairs, card_sets.filter("size = 1"), "archetype", "seats", "wins"
    ).selectExpr(
        "source AS card_a",
        "target AS card_b",
        "seats",
        "wins",
        f"seats / seats_source * {totals.seats} / seats_target AS lift",
        "try_divide(wins / seats, (wins_source / seats_source + wins_target / seats_target) / 2) AS synergy",
    )


def estimate_swap_effects(archive: DataFrame) -> DataFrame:
    """Compare pairs of cards using the win rates of decks that share their other seven cards (the core).

    Each shared core is weighted by na * nb / (na + nb), the precision of its comparison.
    """
    decks = count_decks(deck_matches(archive)).filter(
        f"NOT {has_duplicate_cards('deck')}"
    )
    variants = materialize(
        with_leave_one_out(decks, "deck").selectExpr(
            "core", "card", "seats", "wins / seats AS rate"
        )
    )
    left, right = (
        variants.toDF("core", f"card_{side}", f"seats_{side}", f"rate_{side}")
        for side in "ab"
    )
    return (
        join_in_blocks(left, right, ["core"])
        .filter("card_a < card_b")
        .selectExpr("*", "double(seats_a) * seats_b / (seats_a + seats_b) AS weight")
        .groupBy("card_a", "card_b")
        .agg(
            *exprs(
                "count(*) AS cores",
                "sum(weight) AS weight",
                "sum(weight * rate_a) / sum(weight) AS rate_a",
                "sum(weight * rate_b) / sum(weight) AS rate_b",
            )
        )
    )


def find_closed_card_sets(archive: DataFrame, min_seats: int = MIN_COUNT) -> DataFrame:
    """Return closed frequent itemsets: frequent card sets that have no proper superset with the same support."""
    card_sets = count_card_sets(
        count_decks(deck_matches(archive)), archetype_sizes_from(1)
    )
    frequent_sets = materialize(card_sets.filter(f"seats >= {min_seats}"))
    subsets = with_leave_one_out(frequent_sets, "archetype").selectExpr(
        "core AS archetype", "seats"
    )
    closed_sets = frequent_sets.join(
        subsets.hint("merge"), ["archetype", "seats"], "left_anti"
    )
    return closed_sets.select("archetype", "size", "seats", "wins")


def mine_association_rules(
    archive: DataFrame,
    max_antecedent_size: int = 3,
    min_support_pct: int = 1,
    min_confidence: float = 0.5,
    min_seats: int = MIN_COUNT,
) -> DataFrame:
    """Mine association rules from ``antecedent`` cards to a ``consequent`` card, with their confidence and lift."""
    decks, totals = materialize_with_metrics(
        count_decks(deck_matches(archive)), _TOTAL_SEATS_SQL
    )
    card_sets = count_card_sets(decks, range(1, max_antecedent_size + 2))
    frequent_sets = materialize(
        card_sets.filter(
            f"seats >= {min_seats} AND 100 * seats >= {min_support_pct * totals.seats}"
        )
    )
    rules = with_leave_one_out(
        frequent_sets.filter("size > 1"), "archetype"
    ).selectExpr("core source", "card target", "seats")
    return (
        join_edge_endpoints(rules, frequent_sets, "archetype", "seats")
        .selectExpr(
            "source AS antecedent",
            "target AS consequent",
            "seats",
            "seats / seats_source AS confidence",
            f"seats / seats_source * {totals.seats} / seats_target AS lift",
        )
        .filter(f"confidence >= {min_confidence}")
    )
