"""Deck popularity and performance analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeet.functions import exprs, sum_columns
from deckmeet.functions.decks import distinct_cards
from deckmeet.functions.statistics import wilson_interval
from deckmeet.functions.times import week_start
from deckmeet.operators.card_sets import with_card_sets
from deckmeet.operators.deck_counts import (
    symmetrize_pairs,
    count_decks,
    build_deck_tables,
)
from deckmeet.operators.frames import (
    repartition_for_fanout,
    top_per_group,
    join_edge_endpoints,
)
from deckmeet.operators.matches import deck_matches
from deckmeet.operators.ordering import number_rows
from deckmeet.operators.pairs import join_in_blocks
from deckmeet.operators.report import MIN_COUNT
from deckmeet.sources.scratch import materialize

Z_95 = 1.96
NO_LEAGUE = -1


def compute_win_rates(
    archive: DataFrame, min_seats: int = MIN_COUNT, z: float = Z_95
) -> DataFrame:
    """Rank popular decks by the Wilson lower bound of their win rate, which penalizes small samples."""
    lower_sql, upper_sql = wilson_interval("wins", "seats", z)
    win_rates = (
        count_decks(deck_matches(archive))
        .filter(f"seats >= {min_seats}")
        .selectExpr(
            "*",
            "wins / seats AS win_rate",
            f"{lower_sql} AS rate_low",
            f"{upper_sql} AS rate_high",
        )
    )
    return number_rows(win_rates, F.round("rate_low", 9).desc(), "deck").drop("chunk")


def find_best_counters(
    archive: DataFrame,
    places: int = 3,
    min_meetings: int = 3,
    min_seats: int = MIN_COUNT,
) -> DataFrame:
    """For each popular deck, return the top ``places`` popular decks with a winning record against it.

    Counters are ranked by ``score``, their Laplace-smoothed win rate (one win and one loss added).
    """
    decks, pairs = build_deck_tables(deck_matches(archive))
    eligible_pairs = pairs.filter(f"source != target AND count >= {min_meetings}")
    candidates = (
        symmetrize_pairs(
            join_edge_endpoints(
                eligible_pairs, decks.filter(f"seats >= {min_seats}"), "deck"
            )
        )
        .filter("losses > wins")
        .selectExpr(
            "deck", "rival AS counter", "count AS meetings", "losses AS counter_wins"
        )
        .selectExpr("*", "(counter_wins + 1) / (meetings + 2) AS score")
    )
    top_counters = top_per_group(
        candidates, ["deck"], "score DESC, meetings DESC, counter", places
    )
    return top_counters.select(
        "deck", "position", "counter", "meetings", "counter_wins", "score"
    )


def rank_decks_by_week(archive: DataFrame, places: int = 20) -> DataFrame:
    """Return each week's most played decks, along with their rank and share in the previous week."""
    matches = deck_matches(archive).selectExpr(
        "*", f"{week_start('played_at')} AS week"
    )
    numbered = number_rows(
        count_decks(matches, by=["week"]), "week", F.desc("seats"), "deck"
    )
    weekly_stats = numbered.groupBy("week").agg(
        *exprs("min(position) - 1 AS earlier_rows", "sum(seats) AS all_seats")
    )
    # Safe to broadcast because there is only one row per calendar week.
    ranked = numbered.join(weekly_stats.hint("broadcast"), "week").selectExpr(
        "week",
        "position - earlier_rows AS position",
        "deck",
        "seats",
        "seats / all_seats AS share",
    )
    previous_week = ranked.selectExpr(
        "date_add(week, 7) AS week",
        "deck",
        "position AS previous_position",
        "share AS previous_share",
    )
    return (
        ranked.filter(f"position <= {places}")
        .join(previous_week, ["week", "deck"], "left")
        .fillna(0, ["previous_share"])
        .selectExpr("week", "int(position) AS position", "* EXCEPT (week, position)")
    )


def compute_deck_diversity(archive: DataFrame) -> DataFrame:
    """Compute deck diversity per league and game mode, per game mode, and overall.

    ``effective_decks`` is the exponential of the Shannon entropy. It is computed as N / exp(sum(n ln n) / N),
    which avoids calculating each deck's share before aggregating.
    """
    matches = deck_matches(archive, "league").fillna(NO_LEAGUE, ["league0", "league1"])
    rollup_sql = f"stack(3, 'league', game_mode, league, 'mode', game_mode, {NO_LEAGUE}, 'all', '', {NO_LEAGUE})"
    group_cols = ("level", "game_mode", "league")
    effective_decks_sql = "sum(seats) / exp(sum(seats * ln(seats)) / sum(seats))"
    return (
        count_decks(matches, by=["game_mode", "league"])
        .selectExpr(f"{rollup_sql} AS ({', '.join(group_cols)})", "deck", "seats")
        .groupBy(*group_cols, "deck")
        .agg(*sum_columns("seats"))
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "sum(seats) AS seats",
                "count(*) AS decks",
                "max(seats) / sum(seats) AS top_share",
                f"greatest(1d, least(double(count(*)), {effective_decks_sql})) AS effective_decks",
            )
        )
    )


def find_similar_decks(
    archive: DataFrame, min_shared: int = 6, min_seats: int = MIN_COUNT
) -> DataFrame:
    """Return all pairs of popular decks that share at least ``min_shared`` distinct cards.

    Decks are self-joined on their card subsets of that size, which gives no false positives or false negatives.
    Each pair is kept only for its lexicographically smallest shared subset, avoiding a separate deduplication pass.
    """
    popular_decks = count_decks(deck_matches(archive)).filter(f"seats >= {min_seats}")
    card_sets = materialize(
        with_card_sets(
            repartition_for_fanout(popular_decks, "deck"), [min_shared]
        ).select("archetype", "deck")
    )
    shared_cards_sql = (
        f"array_intersect({distinct_cards('deck_a')}, {distinct_cards('deck_b')})"
    )
    return (
        join_in_blocks(
            card_sets.toDF("archetype", "deck_a"),
            card_sets.toDF("archetype", "deck_b"),
            ["archetype"],
        )
        .filter(
            f"deck_a < deck_b AND archetype = concat_ws('', slice({shared_cards_sql}, 1, {min_shared}))"
        )
        .selectExpr("deck_a", "deck_b", f"size({shared_cards_sql}) AS shared")
    )
