"""Player analytics: profiles, Elo ratings and connected player pools.

The data can be heavily skewed, with one account in a large share of all matches. No step here collects a
player's history into a single task: histories are partially aggregated or split into chunks.
"""

from pyspark.sql import DataFrame

from deckmeet.functions import exprs, sum_columns
from deckmeet.operators.components import connected_components
from deckmeet.operators.frames import join_edge_endpoints
from deckmeet.operators.matches import deck_matches, explode_match_seats, player_matches
from deckmeet.operators.streaks import with_streaks
from deckmeet.sources.scratch import materialize, release

INITIAL_RATING = 1500
RATING_SCALE = 400
DAILY_K_FACTOR = 32

_EDGE_ENDPOINTS = ("least(utag0, utag1) AS source", "greatest(utag0, utag1) AS target")


def build_player_profiles(archive: DataFrame) -> DataFrame:
    """Summarise each player's results, main deck, opponents, longest win streak and latest trophies and clan."""
    seats = explode_match_seats(
        deck_matches(archive, "utag", "trophies", "ctag")
    ).filter("utag IS NOT NULL")
    player_stats = (
        with_streaks(
            seats.select(
                "utag", "played_at", "match_id", "seat", "won", "trophies", "ctag"
            )
        )
        .groupBy("utag")
        .agg(
            *exprs(
                "count(*) AS seats",
                "count_if(won) AS wins",
                "max(if(won, greatest(streak, 0) + 1, 0)) AS longest_win_run",
                "max(played_at) AS last_played",
                "max_by(trophies, position) FILTER (WHERE trophies IS NOT NULL) AS last_trophies",
                "max_by(ctag, position) FILTER (WHERE ctag IS NOT NULL) AS last_ctag",
            )
        )
    )
    deck_usage = (
        seats.groupBy("utag", "deck")
        .count()
        .groupBy("utag")
        .agg(
            *exprs(
                "count(*) AS decks",
                "min(struct(-count AS rank, deck)).deck AS main_deck",
            )
        )
    )
    opponent_counts = seats.groupBy("utag").agg(
        *exprs("count(DISTINCT rival_utag) AS opponents")
    )
    standing_cols = ("longest_win_run", "last_played", "last_trophies", "last_ctag")
    profiles = player_stats.join(deck_usage, "utag").join(opponent_counts, "utag")
    return profiles.select(
        "utag", "seats", "wins", "decks", "main_deck", "opponents", *standing_cols
    )


def compute_daily_elo_ratings(
    archive: DataFrame, k_factor: float = DAILY_K_FACTOR
) -> DataFrame:
    """Compute Elo ratings, updated daily by ``k_factor`` times the day's mean of actual minus expected score.

    Days are processed sequentially because each depends on the previous one; within a day, players update in parallel.
    """
    score_sql = "CASE winner WHEN 0 THEN int(utag0 < utag1) WHEN 1 THEN int(utag0 > utag1) ELSE 0.5d END"
    games = player_matches(archive).groupBy(
        *exprs("date(played_at) AS day", *_EDGE_ENDPOINTS)
    )
    games = games.agg(*exprs("count(*) AS played", f"sum({score_sql}) AS score"))
    games = materialize(games.hint("rebalance", "day"), partition_by="day")
    players = games.selectExpr("explode(array(source, target)) AS utag").distinct()
    ratings = materialize(
        players.selectExpr(
            "utag", "0L AS matches", "0L AS days", f"{INITIAL_RATING}d AS rating"
        )
    )

    residual_sql = f"score - played / (1 + pow(10, (rating_target - rating_source) / {RATING_SCALE}))"
    daily_update_aggs = exprs(
        "sum(matches) + coalesce(sum(played), 0) AS matches",
        "sum(days) + int(count(played) > 0) AS days",
        f"sum(rating) + coalesce({k_factor} * sum(surprise) / sum(played), 0) AS rating",
    )
    for (day,) in sorted(games.selectExpr("unix_date(day)").distinct().collect()):
        # Force a sort-merge join; otherwise Spark would broadcast the ratings or games through the driver for each day.
        residuals = (
            join_edge_endpoints(
                games.filter(f"day = date_from_unix_date({day})"),
                ratings.hint("merge"),
                "utag",
                "rating",
            )
            .selectExpr("*", f"{residual_sql} AS source_surprise")
            .selectExpr(
                "stack(2, source, source_surprise, target, -source_surprise) AS (utag, surprise)",
                "played",
            )
        )
        updated = (
            ratings.unionByName(residuals, allowMissingColumns=True)
            .groupBy("utag")
            .agg(*daily_update_aggs)
        )
        ratings, previous = materialize(updated), ratings
        release(previous)
    return ratings


def find_player_pools(archive: DataFrame) -> DataFrame:
    """Find connected components of the player match graph, labelling each ``pool`` with its smallest tag."""
    edges = materialize(
        player_matches(archive).groupBy(*exprs(*_EDGE_ENDPOINTS)).count()
    )
    members = materialize(connected_components(edges))
    match_counts = (
        edges.join(members, edges.source == members.vertex)
        .groupBy("component")
        .agg(*sum_columns("count"))
    )
    pool_stats = members.groupBy("component").agg(
        *exprs("min(vertex) AS pool", "count(*) AS pool_players")
    )
    return members.join(
        materialize(pool_stats.join(match_counts, "component")), "component"
    ).selectExpr("vertex AS utag", "pool", "pool_players", "count AS pool_matches")
