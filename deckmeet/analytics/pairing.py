"""Statistical tests and rankings that check whether decks in the match archive are paired at random."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeet.functions import exprs, sum_columns
from deckmeet.functions.statistics import (
    expected_meetings_sql,
    correlation,
    prediction,
    slope,
)
from deckmeet.functions.times import week_start
from deckmeet.operators.deck_counts import count_decks, build_deck_tables
from deckmeet.operators.frames import fill_missing_groups, scalar, join_edge_endpoints
from deckmeet.operators.matches import deck_matches
from deckmeet.operators.ordering import number_rows
from deckmeet.operators.report import MIN_COUNT, build_full_deck_report
from deckmeet.sources.scratch import materialize

SWEEP_COUNTS = (1, 2, 5, 10, 20, 50, 100)
TROPHY_BAND = 2000

_EXPECTED_MEETINGS_SQL = expected_meetings_sql(
    "seats_source", "seats_target", "all_seats", "source = target"
)


def chi_square_by_mode(archive: DataFrame, min_seats: int = MIN_COUNT) -> DataFrame:
    """Run Pearson's chi-square test of independent pairing per game mode, pooling rare decks into one class.

    Expected meetings sum to the number of matches M, so the sum of (O - E)^2 / E over all class pairs
    equals sum(O^2 / E) - M. Unobserved pairs contribute nothing to that sum and need not be enumerated.
    """
    decks, pairs = build_deck_tables(deck_matches(archive), by=["game_mode"])
    labelled_decks = decks.selectExpr(
        "*", f"if(seats >= {min_seats}, deck, '') AS class"
    )
    classes = materialize(
        labelled_decks.groupBy("game_mode", "class").agg(*sum_columns("seats"))
    )
    mode_stats = classes.groupBy("game_mode").agg(
        *exprs("sum(seats) div 2 AS matches", "count(*) AS classes")
    )
    pair_keys = (
        "least(class_source, class_target) AS source",
        "greatest(class_source, class_target) AS target",
    )
    observed = join_edge_endpoints(
        pairs, labelled_decks, "deck", "class", by=["game_mode"]
    )
    observed = observed.groupBy("game_mode", *exprs(*pair_keys)).agg(
        *sum_columns("count")
    )
    # E is the product of the seat counts divided by 2M; the factor 2M is applied after aggregation.
    product_sql = expected_meetings_sql(
        "seats_source", "seats_target", "1", "source = target"
    )
    return (
        join_edge_endpoints(observed, classes, "class", "seats", by=["game_mode"])
        .groupBy("game_mode")
        .agg(*exprs(f"sum(pow(count, 2) / {product_sql}) AS ratios"))
        .join(mode_stats, "game_mode")
        .selectExpr(
            "game_mode",
            "matches",
            "classes",
            "if(classes = 1, 0d, greatest(0d, matches * (2 * ratios - 1))) AS chi_square",
            "classes * (classes - 1) div 2 AS degrees_of_freedom",
        )
    )


def fit_observed_vs_expected(
    archive: DataFrame, min_seats: int = MIN_COUNT
) -> DataFrame:
    """Regress observed on expected meetings over all pairs of popular decks, per game mode.

    The main report omits unobserved pairs and doubles the expected count of mirror matches, so its regression
    line is biased even under random pairing. Here random pairing gives slope 1 and intercept 0. A mode
    with fewer than two popular decks has a null fit.

    Unobserved pairs are not enumerated: they contribute nothing to sums involving observed counts, and the sums
    of the expected counts and of their squares are derived from power sums of the decks' seat counts.
    """
    group_cols = ["game_mode"]
    decks, pairs = build_deck_tables(deck_matches(archive), by=group_cols)
    power_sums = (
        f"sum(if(seats >= {min_seats}, pow(seats, {power}), 0)) AS power{power}"
        for power in (1, 2, 4)
    )
    expected = (
        decks.groupBy(*group_cols)
        .agg(
            *exprs(
                "sum(seats) AS all_seats",
                f"count_if(seats >= {min_seats}) AS decks",
                *power_sums,
            )
        )
        .selectExpr(
            "*",
            "decks * (decks + 1) div 2 AS pairs",
            "power1 * power1 / 2 / all_seats AS x",
            "(power2 * power2 / 2 - power4 / 4) / all_seats / all_seats AS xx",
        )
    )
    product_sql = expected_meetings_sql(
        "seats_source", "seats_target", "1", "source = target"
    )
    observed = (
        join_edge_endpoints(
            pairs, decks.filter(f"seats >= {min_seats}"), "deck", "seats", by=group_cols
        )
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "count(*) AS pairs_met",
                "sum(count) AS y",
                "sum(pow(count, 2)) yy",
                f"sum(count * {product_sql}) xy",
            )
        )
    )
    return (
        expected.join(observed, group_cols, "left")
        .fillna(0)
        .selectExpr("*", "if(decks > 1, pairs, NULL) AS n")
        .selectExpr(
            "*",
            "xx - x * x / n AS sxx",
            "yy - y / n * y AS syy",
            "xy / all_seats - x * y / n AS sxy",
        )
        .selectExpr(
            *group_cols,
            "decks",
            "pairs",
            "pairs_met",
            "try_divide(sxy, sqrt(sxx * syy)) AS correlation",
            "sxy / sxx AS slope",
            "(y - slope * x) / n AS intercept",
        )
    )


def find_overrepresented_pairs(
    archive: DataFrame, limit: int = 100, min_seats: int = MIN_COUNT
) -> DataFrame:
    """Return the top ``limit`` pairs of popular decks, ranked by descending Pearson residual ``z``."""
    decks, pairs = build_deck_tables(deck_matches(archive))
    top_pairs = (
        join_edge_endpoints(
            pairs, decks.filter(f"seats >= {min_seats}"), "deck", "seats"
        )
        .withColumn("all_seats", scalar(decks, "sum(seats)"))
        .selectExpr(
            "source",
            "target",
            "count",
            f"{_EXPECTED_MEETINGS_SQL} AS expected",
            "(count - expected) / sqrt(expected) AS z",
        )
        .selectExpr("-round(z, 9) AS rank", "*")
        .orderBy("rank", "source", "target")
        .limit(limit)
    )
    ranked_pairs = top_pairs.selectExpr(
        "posexplode(sort_array(collect_list(struct(*)))) AS (place, pair)"
    )
    return ranked_pairs.selectExpr("place + 1 AS position", "pair.*").drop("rank")


def find_missing_matchups(archive: DataFrame, min_seats: int = MIN_COUNT) -> DataFrame:
    """Find pairs of popular decks with no observed meetings but an expected count of at least one.

    With T total seats, a deck with c seats needs a partner with at least T / c seats, and at most c decks can be
    that large. The only candidates are therefore the top c decks by seats that also have at least sqrt(T)
    seats. This takes at most T lookups in total and avoids a cross join of the decks.
    """
    decks, pairs = build_deck_tables(deck_matches(archive))
    total_seats = decks.selectExpr("greatest(sum(seats), 1)").first()[0]
    ranked_decks = number_rows(
        decks.filter(f"seats >= {min_seats}"), F.desc("seats"), "deck"
    )
    candidate_partners = ranked_decks.filter(
        f"double(seats) * seats >= {total_seats}"
    ).selectExpr(
        "position AS partner_position", "deck AS partner", "seats AS partner_seats"
    )
    expected_pairs = (
        ranked_decks.selectExpr(
            "*", f"least(seats, position - 1, {candidate_partners.count()}) AS partners"
        )
        .filter("partners > 0")
        .selectExpr(
            "deck", "seats", "explode(sequence(1, partners)) AS partner_position"
        )
        .join(candidate_partners, "partner_position")
        .filter(f"double(seats) * partner_seats >= {total_seats}")
        .selectExpr(
            "least(deck, partner) AS source",
            "greatest(deck, partner) AS target",
            "if(deck < partner, seats, partner_seats) AS count_source",
            "if(deck < partner, partner_seats, seats) AS count_target",
        )
    )
    expected_sql = prediction("count_source", "count_target", f"{total_seats}L")
    return expected_pairs.join(pairs, ["source", "target"], "left_anti").selectExpr(
        "*", f"{expected_sql} AS prediction"
    )


def expected_within_trophy_bands(
    archive: DataFrame, band_width: int = TROPHY_BAND, min_seats: int = MIN_COUNT
) -> DataFrame:
    """Compare meetings of popular decks with overall (``plain``) and stratified (``adjusted``) expected counts.

    A stratum is a game mode and a band of the two players' summed trophies. If the adjusted expectation
    explains a count and the plain one does not, the decks meet because their players have similar trophy counts.
    """
    stratum_cols = ["game_mode", "band"]
    band_sql = f"coalesce(string(floor((bigint(trophies0) + trophies1) / {band_width})), 'unknown')"
    matches = deck_matches(archive, "trophies").selectExpr("*", f"{band_sql} AS band")
    decks, pairs = build_deck_tables(matches)
    stratum_decks = materialize(count_decks(matches, by=stratum_cols))
    totals = stratum_decks.groupBy(*stratum_cols).agg(*exprs("sum(seats) AS all_seats"))
    observed = (
        join_edge_endpoints(
            pairs, decks.filter(f"seats >= {min_seats}"), "deck", "seats"
        )
        .withColumn("all_seats", scalar(decks, "sum(seats)"))
        .selectExpr(
            "source",
            "target",
            "count",
            f"{_EXPECTED_MEETINGS_SQL} AS plain",
            # Only strata containing both decks contribute, so join on the rarer deck first to limit fan-out.
            "if(seats_source < seats_target, source, target) AS rarer",
            "if(seats_source < seats_target, target, source) AS commoner",
        )
    )
    return (
        observed.join(
            stratum_decks.join(totals, stratum_cols).selectExpr(
                "deck AS rarer", *stratum_cols, "seats AS a", "all_seats"
            ),
            "rarer",
        )
        .join(
            stratum_decks.selectExpr("deck AS commoner", *stratum_cols, "seats AS b"),
            ["commoner", *stratum_cols],
        )
        .groupBy("source", "target", "count", "plain")
        .agg(
            *exprs(
                f"sum({expected_meetings_sql('a', 'b', 'all_seats', 'source = target')}) AS adjusted"
            )
        )
    )


def fit_by_week_and_mode(archive: DataFrame, min_seats: int = MIN_COUNT) -> DataFrame:
    """Compute the correlation and regression slope of the full-deck report per week and game mode."""
    group_cols = ["week", "game_mode"]
    tables = build_deck_tables(
        deck_matches(archive).selectExpr("*", f"{week_start('played_at')} AS week"),
        by=group_cols,
    )
    fit_aggs = exprs(
        "count(*) AS pairs",
        f"{correlation('count', 'prediction')} AS correlation",
        f"{slope('count', 'prediction')} AS slope",
    )
    fits = (
        build_full_deck_report(tables, min_seats, by=group_cols)
        .groupBy(*group_cols)
        .agg(*fit_aggs)
    )
    match_counts = tables.pairs.groupBy(*group_cols).agg(
        *exprs("sum(count) AS matches")
    )
    return match_counts.join(fits, group_cols, "left").fillna(0, ["pairs"])


def sweep_support_threshold(
    archive: DataFrame, min_counts: Sequence[int] = SWEEP_COUNTS
) -> DataFrame:
    """Compute the report's coverage (decks, pairs and meetings) and correlation at each support threshold."""
    tables = build_deck_tables(deck_matches(archive))
    thresholds_sql = f"explode(array({', '.join(map(str, min_counts))})) AS min_count"
    decks_by_threshold = (
        tables.decks.selectExpr("seats", thresholds_sql)
        .filter("seats >= min_count")
        .groupBy("min_count")
    )
    pair_stats = (
        build_full_deck_report(tables, min(min_counts))
        .selectExpr("*", thresholds_sql)
        .filter("least(count_source, count_target) >= min_count")
        .groupBy("min_count")
        .agg(
            *exprs(
                "count(*) AS pairs",
                "sum(count) AS meetings",
                f"{correlation('count', 'prediction')} correlation",
            )
        )
    )
    coverage = decks_by_threshold.agg(*exprs("count(*) AS decks")).join(
        pair_stats, "min_count", "left"
    )
    return fill_missing_groups(
        coverage, "min_count", min_counts, ["decks", "pairs", "meetings"]
    )
