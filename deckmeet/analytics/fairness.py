"""Matchmaking fairness metrics: trophy gaps, rematches and streak effects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deckmeet.functions import exprs, sum_columns
from deckmeet.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    seconds_to_micros,
    to_micros,
)
from deckmeet.operators.deck_counts import symmetrize_pairs, count_deck_pairs
from deckmeet.operators.dedup import DEDUP_WINDOW_SECONDS
from deckmeet.operators.matches import (
    deck_matches,
    explode_match_seats,
    player_matches,
    trophy_matches,
)
from deckmeet.operators.ordering import (
    exact_median,
    number_rows,
    with_preceding_aggregates,
)
from deckmeet.operators.streaks import with_streaks
from deckmeet.operators.validation import ORDERED_TAGS
from deckmeet.sources.scratch import materialize

TROPHY_GAP_BUCKETS = (0, 1, 100, 300, 1000)
MAX_STREAK_LENGTH = 5
# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_trophy_balance(
    archive: DataFrame, gap_buckets: Sequence[int] = TROPHY_GAP_BUCKETS
) -> DataFrame:
    """Compute the share of matches and the favourite and underdog wins per game mode and trophy gap bucket."""
    bucket_cases_sql = " ".join(
        f"WHEN gap >= {start} THEN {start}"
        for start in sorted(gap_buckets, reverse=True)
    )
    favourite_sql = (
        "CASE WHEN trophies0 > trophies1 THEN 0 WHEN trophies0 < trophies1 THEN 1 END"
    )
    return (
        trophy_matches(archive)
        .groupBy(*exprs("game_mode", f"CASE {bucket_cases_sql} END AS gap_from"))
        .agg(
            *exprs(
                "count(*) AS matches",
                "avg(gap) AS mean_gap",
                f"count_if(winner = {favourite_sql}) AS favourite_wins",
                f"count_if(winner = 1 - {favourite_sql}) AS outsider_wins",
            )
        )
        .selectExpr(
            "game_mode",
            "gap_from",
            "matches",
            "matches / sum(matches) OVER (PARTITION BY game_mode) AS share",
            "mean_gap",
            "favourite_wins",
            "outsider_wins",
        )
    )


def compute_trophy_gap_quantiles(archive: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 trophy gap per game mode using a mergeable quantile sketch."""
    quantiles_sql = (
        f"approx_percentile(gap, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS gaps"
    )
    mode_stats = (
        trophy_matches(archive)
        .groupBy("game_mode")
        .agg(*exprs("count(*) AS matches", quantiles_sql))
    )
    return mode_stats.selectExpr(
        "game_mode", "matches", "gaps[0] AS p50", "gaps[1] AS p90", "gaps[2] AS p99"
    )


def compute_rematch_intervals(
    archive: DataFrame, window_seconds: float = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Compute rematch counts and the time since each pair's previous match per game mode, using first rounds only.

    Rows up to ``window_seconds`` apart count as the same match. The previous match is found with an as-of lookup:
    each row's timestamp is shifted back by that tolerance and sorted with all timestamps for the same player pair.
    """
    pair_cols = ["tag_lo", "tag_hi"]
    pair_matches = materialize(
        player_matches(archive)
        .filter("round_no = 0")
        .groupBy(
            *exprs(*ORDERED_TAGS, f"{to_micros('played_at')} AS at_us", "game_mode")
        )
        .agg(*exprs("count(*) AS matches"))
    )
    events_sql = f"stack(2, at_us - {seconds_to_micros(window_seconds)}, false, at_us, true) AS (place, is_history)"
    timeline = number_rows(
        pair_matches.selectExpr("*", events_sql), *pair_cols, "place", "is_history"
    )
    intervals = materialize(
        with_preceding_aggregates(
            timeline, pair_cols, previous_us=("max", "if(is_history, at_us, NULL)")
        )
        .filter("NOT is_history")
        .groupBy(*exprs("game_mode", "at_us - previous_us AS wait_us"))
        .agg(*sum_columns("matches"))
    )
    counts = intervals.groupBy("game_mode").agg(
        *exprs(
            "sum(matches) AS matches",
            "sum(if(wait_us IS NOT NULL, matches, 0)) AS rematches",
            f"sum(if(wait_us <= {MICROS_PER_HOUR}, matches, 0)) AS within_hour",
        )
    )
    medians_us = exact_median(
        intervals.filter("wait_us IS NOT NULL"), ["game_mode"], "wait_us", "matches"
    )
    medians_seconds = medians_us.selectExpr(
        "game_mode", f"median / {MICROS_PER_SECOND} AS median_wait_s"
    )
    return counts.join(medians_seconds, "game_mode", "left")


def compute_threat_by_streak(
    archive: DataFrame, max_streak: int = MAX_STREAK_LENGTH
) -> DataFrame:
    """Aggregate results and mean opponent threat by the player's current streak of wins or non-wins.

    Threat is the opposing deck's win rate against the player's deck, excluding the current match (leave-one-out).
    If it rises with the streak, winning players are being matched against counter decks.
    """
    matches = deck_matches(archive, "utag")
    directed_pairs = symmetrize_pairs(count_deck_pairs(matches)).withColumnRenamed(
        "rival", "rival_deck"
    )
    matchup_stats = materialize(
        directed_pairs.groupBy("deck", "rival_deck").agg(
            *sum_columns("count", "losses")
        )
    )
    # Both seats of a mirror match contribute to the same matchup totals, so both must be excluded.
    match_losses_sql = "int(winner = 1 - seat) + int(won AND deck = rival_deck)"
    threat_sql = f"try_divide(losses - ({match_losses_sql}), count - if(deck = rival_deck, 2, 1))"
    return (
        with_streaks(explode_match_seats(matches))
        .join(matchup_stats, ["deck", "rival_deck"])
        .groupBy(
            *exprs(
                f"int(greatest(-{max_streak}, least({max_streak}, streak))) AS streak"
            )
        )
        .agg(
            *exprs(
                "count(*) AS seats",
                "count_if(won) AS wins",
                f"avg({threat_sql}) AS mean_threat",
            )
        )
    )
