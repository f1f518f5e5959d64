"""Detect anomalous accounts such as bots, stand-ins and win traders.

Each account is scored on a few features. Features are standardized by their median and interquartile range across all
accounts, which are robust to outliers. Only unusually high values contribute to the score.
"""

from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.operators.matches import explode_match_seats, two_player_matches
from deckmeet.sources.scratch import materialize

# Each feature's SQL expression and minimum scale. The minimum keeps a low-variance feature from turning a small
# difference into a large z-score.
ACCOUNT_FEATURES = {
    # Log of matches played per active day.
    "volume": ("ln(seats / active_days)", 0.25),
    # Distinct clock hours with a match per active day; human players need to sleep.
    "hours": ("active_hours / active_days", 1.0),
    # Share of matches against the most frequent opponent, smoothed for short histories.
    "opponents": ("(most_against_one - 1) / (seats + 10)", 0.05),
    # Deviation of the win rate from 50%, in standard errors.
    "results": ("abs(wins - losses) / sqrt(wins + losses + 1)", 1.0),
    # The same statistic for the most one-sided record against a single opponent.
    "trading": ("most_one_sided", 0.75),
}

# Converts the interquartile range of a normal distribution to its standard deviation.
_IQR_TO_STDDEV = 0.7413


def score_accounts(archive: DataFrame) -> DataFrame:
    """Compute each account's robust z-scores, combined anomaly ``score`` and top feature (``main_trait``)."""
    features = _aggregate_account_stats(archive).selectExpr(
        "*", *(f"{sql} AS {name}" for name, (sql, _) in ACCOUNT_FEATURES.items())
    )
    accounts = materialize(features)
    quartiles = accounts.selectExpr(
        *(
            f"approx_percentile({name}, array(0.25, 0.5, 0.75))"
            for name in ACCOUNT_FEATURES
        )
    ).first()
    z_scores = []
    for (name, (_, min_scale)), feature_quartiles in zip(
        ACCOUNT_FEATURES.items(), quartiles, strict=True
    ):
        q1, median, q3 = feature_quartiles or (0.0, 0.0, 0.0)
        z_scores.append(
            f"({name} - {median}d) / {max(_IQR_TO_STDDEV * (q3 - q1), min_scale)}d AS {name}_z"
        )
    sum_of_squares = " + ".join(
        f"pow(greatest({name}_z, 0), 2)" for name in ACCOUNT_FEATURES
    )
    feature_structs = ", ".join(
        f"struct({name}_z AS z, '{name}' AS trait)" for name in ACCOUNT_FEATURES
    )
    return accounts.selectExpr(
        "utag", "seats", "wins", "active_days", *z_scores
    ).selectExpr(
        "*",
        f"sqrt({sum_of_squares}) AS score",
        f"greatest({feature_structs}).trait AS main_trait",
    )


def _aggregate_account_stats(archive: DataFrame) -> DataFrame:
    """Aggregate per-account counts in two stages, so a high-volume account is spread across many tasks."""
    seats = explode_match_seats(two_player_matches(archive, "utag")).filter(
        "utag IS NOT NULL"
    )
    activity_stats = (
        seats.groupBy(*exprs("utag", "date(played_at) AS day"))
        .agg(*exprs("bit_count(bit_or(shiftleft(1, hour(played_at)))) AS active_hours"))
        .groupBy("utag")
        .agg(*exprs("count(*) AS active_days", "sum(active_hours) AS active_hours"))
    )
    match_stats = (
        seats.groupBy("utag", "rival_utag")
        .agg(
            *exprs(
                "count(*) AS seats",
                "count_if(won) AS wins",
                "count_if(winner = 1 - seat) AS losses",
            )
        )
        .groupBy("utag")
        .agg(
            *exprs(
                "sum(seats) AS seats",
                "sum(wins) AS wins",
                "sum(losses) AS losses",
                "max(if(rival_utag IS NULL, 1, seats)) AS most_against_one",
                "max(if(rival_utag IS NULL, 0, abs(wins - losses) / sqrt(wins + losses + 1))) AS most_one_sided",
            )
        )
    )
    return activity_stats.join(match_stats, "utag")
