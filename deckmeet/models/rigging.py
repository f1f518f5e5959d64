"""Classifier two-sample test of whether matchmaking depends on decks (Lopez-Paz and Oquab, 2017).

Each match gets a negative sample (``decoy``): the same seat-0 deck against the seat-1 deck of another match
with the same game mode and trophy bands. If matchmaking ignores decks, real and negative samples are
indistinguishable. A classifier is trained to separate them and evaluated on held-out player pairs.
"""

from pyspark.sql import DataFrame

from deckmeet.functions import exprs, evaluate_once
from deckmeet.functions.decks import cards
from deckmeet.models.features import with_features, fit_predict_probability
from deckmeet.operators.frames import repartition_for_fanout
from deckmeet.operators.matches import deck_matches
from deckmeet.operators.ordering import number_rows
from deckmeet.sources.scratch import materialize

TROPHY_BAND = 250
HELD_OUT_PERCENT = 30
Z_SCORE_THRESHOLD = 3

_NUM_TOKEN_FEATURES = 2**16
_L2_PENALTY = 2000
_MAX_ITERATIONS = 15


def detect_deck_aware_pairing(
    archive: DataFrame, seed: int = 0, band_width: int = TROPHY_BAND
) -> DataFrame:
    """Measure, per game mode, how often the model scores a held-out match above its negative sample.

    ``accuracy`` counts ties as half and is 0.5 if matchmaking ignores decks. ``z`` is the sign test statistic,
    and ``deck_aware`` is true when it exceeds ``Z_SCORE_THRESHOLD``. ``without_decoy`` counts the pairings that
    are alone in their stratum and cannot be tested; ``accuracy`` is null if no pairing was tested.
    """
    samples = materialize(_with_negative_samples(archive, seed, band_width))
    pairings = (
        repartition_for_fanout(samples.filter("decoy IS NOT NULL"), "match_id")
        .selectExpr("*", "stack(2, 1d, deck1, 0d, decoy) AS (label, rival)")
        .selectExpr(
            "*",
            evaluate_once(
                f"{cards('deck0')} AS own_cards", f"{cards('rival')} AS rival_cards"
            ),
        )
    )
    card_pair_hash = "hash(game_mode, least(a, b), greatest(a, b))"
    pair_tokens = f"flatten(transform(own_cards, a -> transform(rival_cards, b -> {card_pair_hash})))"
    # Repeat the overlap token so that it can outweigh the 64 card-pair tokens under the same L2 penalty.
    overlap_tokens = "array_repeat(hash(game_mode, size(array_intersect(own_cards, rival_cards))), 8)"
    examples = with_features(
        pairings.selectExpr("*", f"{pair_tokens} || {overlap_tokens} AS tokens"),
        _NUM_TOKEN_FEATURES,
    )
    predictions = fit_predict_probability(
        examples.filter("NOT held_out"),
        examples.filter("held_out"),
        _L2_PENALTY,
        _MAX_ITERATIONS,
    )
    return (
        predictions.groupBy("game_mode", "match_id")
        .agg(*exprs("signum(sum(if(label = 1, p, -p))) AS verdict"))
        .unionByName(
            samples.filter("decoy IS NULL").select("game_mode", "match_id"),
            allowMissingColumns=True,
        )
        .groupBy("game_mode")
        .agg(
            *exprs(
                "count(verdict) AS held_out_matches",
                "count_if(verdict IS NULL) AS without_decoy",
                "(1 + avg(verdict)) / 2 AS accuracy",
                "coalesce(try_divide(sum(verdict), sqrt(sum(abs(verdict)))), 0) AS z",
            )
        )
        .selectExpr("*", f"z > {Z_SCORE_THRESHOLD} AS deck_aware")
    )


def _with_negative_samples(archive: DataFrame, seed: int, band_width: int) -> DataFrame:
    """Return distinct pairings with a ``decoy`` deck and a ``held_out`` flag.

    Each stratum is randomly ordered and cyclically shifted: a pairing takes the seat-1 deck of the next one, so
    real and decoy decks have the same distribution. A pairing alone in its stratum gets a null ``decoy``.
    """
    # Deduplicate: repeated rows and later rounds with the same decks represent a single matchmaking decision.
    pairings = (
        deck_matches(archive, "utag", "trophies")
        .groupBy(
            "game_mode",
            "utag0",
            "utag1",
            "deck0",
            "deck1",
            *exprs(
                f"floor(trophies0 / {band_width}) AS band0",
                f"floor(trophies1 / {band_width}) AS band1",
            ),
        )
        .agg(*exprs("min(match_id) AS match_id"))
    )
    split_key = "least(utag0, utag1), greatest(utag0, utag1), if(utag0 IS NULL AND utag1 IS NULL, match_id, 0)"
    stratified = pairings.selectExpr(
        *("match_id", "game_mode", "deck0", "deck1"),
        f"pmod(xxhash64({seed}, {split_key}), 100) < {HELD_OUT_PERCENT} AS held_out",
        "struct(game_mode, band0, band1, held_out) AS stratum",
        f"xxhash64({seed}, match_id) AS lot",
    )
    numbered = number_rows(stratified, "stratum", "lot")
    wraparound_exprs = exprs(
        "max(position) AS position",
        "if(count(*) > 1, min_by(deck1, position), NULL) AS decoy",
    )
    negatives = (
        numbered.groupBy("stratum")
        .agg(*wraparound_exprs)
        .union(numbered.selectExpr("stratum", "position - 1", "deck1"))
    )
    samples = numbered.join(negatives, ["position", "stratum"], "left")
    return samples.select(
        "match_id", "game_mode", "held_out", "deck0", "deck1", "decoy"
    )
