"""Recommend decks by collaborative filtering, measuring player similarity in a low-rank preference model."""

import logging

from pyspark.sql import DataFrame

from deckmeet.functions import exprs, sum_columns
from deckmeet.models.factors import factorize
from deckmeet.models.inner_products import BLOCK_ROWS, top_k_inner_products
from deckmeet.operators.deck_counts import count_decks
from deckmeet.operators.matches import deck_matches
from deckmeet.operators.report import MIN_COUNT
from deckmeet.sources.scratch import materialize

log = logging.getLogger(__name__)

NUM_FACTORS = 12


def recommend(
    archive: DataFrame,
    places: int = 3,
    num_factors: int = NUM_FACTORS,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``places`` popular decks that each player has not played, ranked by descending ``score``.

    Every seat is implicit positive feedback for its deck, including rare decks, and a win counts twice. Any deck with
    at least ten seats can be recommended. The ranking is exact, although most player-deck pairs are never scored.
    """
    usage = materialize(count_decks(deck_matches(archive, "utag"), by=["utag"]))
    ratings = usage.filter("utag IS NOT NULL").selectExpr(
        "utag", "deck", "log1p(seats + wins) AS value"
    )
    # L2-normalize each player's ratings so that an account that plays every deck does not dominate the factors.
    norms = materialize(
        ratings.groupBy("utag").agg(*exprs("sqrt(sum(value * value)) AS length"))
    )
    ratings = materialize(
        ratings.join(norms, "utag").selectExpr(
            "utag", "deck", "value / length AS value"
        )
    )
    player_factors, _ = factorize(ratings, "utag", "deck", num_factors, seed)

    # A deck's vector is the weighted sum of its players' factors, so it scores high when similar players use it.
    weighted_sums = ", ".join(
        f"coalesce(sum(value * vector[{axis}]), 0)" for axis in range(num_factors)
    )
    popular_decks = (
        usage.groupBy("deck").agg(*sum_columns("seats")).filter(f"seats >= {MIN_COUNT}")
    )
    deck_factors = materialize(
        ratings.join(player_factors, "utag")
        .unionByName(popular_decks, allowMissingColumns=True)
        .groupBy("deck")
        .agg(
            *exprs(
                f"array({weighted_sums}) AS vector", "count(seats) > 0 AS is_popular"
            )
        )
        .filter("is_popular")
    )
    column_mapping = {"utag": "asker", "deck": "offer"}
    ranking = top_k_inner_products(
        *(
            df.withColumnsRenamed(column_mapping)
            for df in (player_factors, deck_factors, ratings)
        ),
        places,
        block_rows,
    )
    log.info(
        "scored %.1f%% of all pairs of a player and a popular deck",
        100 * ranking.scored_share,
    )
    return ranking.best.toDF("utag", "position", "deck", "score")
