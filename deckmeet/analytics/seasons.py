"""Trends over time: shifts in card usage within a season, and deck pairing across seasons."""

from pyspark.sql import DataFrame

from deckmeet.functions import exprs, sum_columns
from deckmeet.functions.decks import CARDS_PER_DECK, cards
from deckmeet.functions.statistics import expected_meetings_sql
from deckmeet.operators.archiving import mark_archived
from deckmeet.operators.deck_counts import count_decks, build_deck_tables
from deckmeet.operators.dedup import deduplicate_reports
from deckmeet.operators.frames import join_edge_endpoints
from deckmeet.operators.matches import UNKNOWN_MODE, deck_matches
from deckmeet.operators.report import MIN_COUNT
from deckmeet.operators.validation import PAIR_KEY, parse_valid_reports, with_details
from deckmeet.sources.scratch import materialize

_SEASONS = ("old", "new")
_CARDS_PER_MATCH = 2 * CARDS_PER_DECK


def compute_card_usage_shifts(archive: DataFrame) -> DataFrame:
    """For each ``day`` except the first, compute Pearson's chi-square of card usage before it versus from it onward.

    Let p be the fraction of matches before the day, O a card's count before it and T its total count. The statistic
    is (sum(O^2 / T) - p * sum(O)) / (p * (1 - p)). Both sums are cumulative, so a card needs no row for days
    when it was not played. The final unpartitioned windows process only one row per day.
    """
    decks = count_decks(
        deck_matches(archive).selectExpr("*", "date(played_at) AS day"), by=["day"]
    )
    daily_cards = decks.selectExpr(
        "day", "seats", f"explode({cards('deck')}) AS card"
    ).groupBy("day", "card")
    running_total = "sum(seats) OVER (PARTITION BY card ORDER BY day)"
    card_total = "sum(seats) OVER (PARTITION BY card)"
    preceding_window = (
        "OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        daily_cards.agg(*sum_columns("seats"))
        .selectExpr(
            "day",
            "seats",
            f"(2 * {running_total} - seats) / {card_total} * seats AS growth",
        )
        .groupBy("day")
        .agg(
            *exprs(f"sum(seats) div {_CARDS_PER_MATCH} AS matches"),
            *sum_columns("growth"),
        )
        .selectExpr(
            "day",
            f"sum(matches) {preceding_window} AS matches_before",
            "sum(matches) OVER (ORDER BY day DESC) AS matches_after",
            f"sum(growth) {preceding_window} AS squares",
        )
        .filter("matches_before > 0")
        .selectExpr("*", "matches_before / (matches_before + matches_after) AS p")
        .selectExpr(
            "* EXCEPT (squares, p)",
            f"greatest(0d, (squares - p * {_CARDS_PER_MATCH} * matches_before) / (p * (1 - p))) AS chi_square",
        )
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY round(chi_square, 6) DESC, day) AS position",
        )
    )


def extract_new_season_matches(lines: DataFrame, archive: DataFrame) -> DataFrame:
    """Parse and deduplicate raw lines, returning the valid matches not yet archived, with their ``game_mode``."""
    matches = with_details(
        deduplicate_reports(parse_valid_reports(lines.select("raw")))
    )
    matches = materialize(
        matches.select(*PAIR_KEY, "played_at", "game_mode", "deck0", "deck1", "winner")
    )
    return (
        mark_archived(matches, archive)
        .filter("NOT archived")
        .fillna(UNKNOWN_MODE, ["game_mode"])
    )


def correlate_season_residuals(
    old_matches: DataFrame, new_matches: DataFrame, min_seats: int = MIN_COUNT
) -> DataFrame:
    """Compute, per game mode, the ``correlation`` of two seasons' residuals over all pairs of decks popular in both.

    A pair's Pearson residual is (meetings - expected) / sqrt(expected). To avoid enumerating unobserved pairs, each
    sum starts from a zero-meetings baseline derived from per-deck aggregates and is then corrected for observed pairs.
    """
    group_cols = ["game_mode"]
    season_dfs = (
        matches.selectExpr(
            *group_cols, f"'{season}' AS season", "deck0", "deck1", "winner"
        )
        for season, matches in zip(_SEASONS, (old_matches, new_matches), strict=True)
    )
    decks, pairs = build_deck_tables(
        DataFrame.union(*season_dfs), by=[*group_cols, "season"]
    )
    decks = (
        decks.groupBy(*group_cols, "deck")
        .pivot("season", list(_SEASONS))
        .sum("seats")
        .fillna(0)
    )
    mode_stats = materialize(
        decks.groupBy(*group_cols).agg(
            *exprs(*(f"sum({season}) div 2 AS {season}_matches" for season in _SEASONS))
        )
    )
    # The product of two decks' weights is their expected meeting count.
    weight_exprs = (
        f"{season} / sqrt(2 * {season}_matches) AS {season}" for season in _SEASONS
    )
    popular_decks = decks.filter(f"least(old, new) >= {min_seats}").join(
        mode_stats, group_cols
    )
    popular_decks = materialize(
        popular_decks.selectExpr(*group_cols, "deck", *weight_exprs)
    )

    root_sum_sql = "(pow(sum(sqrt({0})), 2) + (sqrt(2) - 1) * sum({0})) / 2"
    product_sum_sql = "pow(sum({}), 2) / 2"
    baseline = popular_decks.groupBy(*group_cols).agg(
        *exprs(
            "count(*) AS decks",
            f"-{root_sum_sql.format('old')} AS x",
            f"-{root_sum_sql.format('new')} AS y",
        ),
        *exprs(
            f"{product_sum_sql.format('old')} AS xx",
            f"{product_sum_sql.format('new')} AS yy",
        ),
        *exprs(f"{product_sum_sql.format('sqrt(old * new)')} AS xy"),
    )
    expected_exprs = (
        expected_meetings_sql(
            f"{season}_source", f"{season}_target", "1", "source = target"
        )
        for season in _SEASONS
    )
    observed = (
        pairs.groupBy(*group_cols, "source", "target")
        .pivot("season", list(_SEASONS))
        .sum("count")
        .fillna(0)
    )
    corrections = (
        join_edge_endpoints(observed, popular_decks, "deck", *_SEASONS, by=group_cols)
        .selectExpr(
            "*",
            *(
                f"sqrt({expr}) AS {alias}"
                for expr, alias in zip(expected_exprs, "ef", strict=True)
            ),
        )
        .selectExpr(*group_cols, "e", "f", "old / e AS x", "new / f AS y")
        .selectExpr(
            *group_cols,
            "x",
            "y",
            "x * (x - 2 * e) AS xx",
            "y * (y - 2 * f) AS yy",
            "x * y - x * f - y * e AS xy",
        )
    )
    moments = baseline.unionByName(corrections, allowMissingColumns=True).groupBy(
        *group_cols
    )
    has_variance = "pairs > 1 AND sxx > 1e-12 * (xx + old_matches) AND syy > 1e-12 * (yy + new_matches)"
    return (
        mode_stats.join(
            moments.agg(*sum_columns("decks", "x", "y", "xx", "yy", "xy")),
            group_cols,
            "left",
        )
        .selectExpr("*", "decks * (decks + 1) div 2 AS pairs")
        .selectExpr(
            "*",
            "xx - x * x / pairs AS sxx",
            "yy - y * y / pairs AS syy",
            "xy - x * y / pairs AS sxy",
        )
        .selectExpr(
            *mode_stats.columns,
            "decks",
            "pairs",
            f"if({has_variance}, sxy / sqrt(sxx * syy), NULL) AS correlation",
        )
        .fillna(0, ["decks", "pairs"])
    )
