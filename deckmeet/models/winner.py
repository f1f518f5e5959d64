"""Predict the winner of a match from pre-match features."""

from pyspark.sql import DataFrame

from deckmeet.functions.decks import CARDS_PER_DECK, CARD_LENGTH, card_at
from deckmeet.models.features import with_features, fit_predict_probability
from deckmeet.operators.frames import ensure_min_parallelism
from deckmeet.operators.matches import deck_matches

# Player fields whose difference between the seats is a feature, mapped to the typical difference used for scaling.
STANDING_SCALES = {
    "trophies": 1000,
    "exp": 10,
    "league": 2,
    "bestleague": 2,
    "strength": 1,
}

_MAX_LEAD = 6
_NUM_TOKEN_FEATURES = 2**12
_L2_PENALTY = 200
_MAX_ITERATIONS = 30
_MIN_PROBABILITY = 1e-6


def predict_winners(archive: DataFrame, cutoff: str) -> DataFrame:
    """Train on decided matches before the UTC day ``cutoff`` and predict ``p_seat0`` for later ones.

    The model is a logistic regression on the differences in standing and on each side's cards, tower and number
    of upgrades. Training data is augmented with a seat-swapped copy of each match, so both sides share evidence.
    """
    matches = ensure_min_parallelism(
        deck_matches(
            archive.filter("winner IN (0, 1)"), "evo", "tower", *STANDING_SCALES
        )
    )
    before_cutoff = f"played_at < TIMESTAMP_NTZ'{cutoff}'"
    train_df = _build_seat_features(
        matches.filter(before_cutoff).selectExpr("*", "explode(array(0, 1)) AS side")
    )
    test_df = _build_seat_features(
        matches.filter(f"NOT {before_cutoff}").selectExpr("*", "0 AS side")
    )
    clipped_probability = (
        f"greatest({_MIN_PROBABILITY}d, least(1 - {_MIN_PROBABILITY}d, p))"
    )
    predictions = fit_predict_probability(
        train_df, test_df, _L2_PENALTY, _MAX_ITERATIONS
    )
    return predictions.selectExpr(
        "match_id", "winner", f"{clipped_probability} AS p_seat0"
    )


def _build_seat_features(matches: DataFrame) -> DataFrame:
    """Build each match's features and label relative to the seat in ``side``. Missing differences default to 0."""
    diff_exprs = []
    for name, scale in STANDING_SCALES.items():
        scaled_diff = f"coalesce(nanvl((double({name}0) - {name}1) / {scale}, 0), 0)"
        diff_exprs.append(
            f"(1 - 2 * side) * greatest(-{_MAX_LEAD}, least({_MAX_LEAD}, {scaled_diff})) AS {name}"
        )
    tokens = []
    for seat in (0, 1):
        categorical_features = [
            card_at(f"deck{seat}", slot) for slot in range(CARDS_PER_DECK)
        ]
        categorical_features += [
            f"'tower', tower{seat}",
            f"'upgrades', length(evo{seat}) div {CARD_LENGTH}",
        ]
        tokens += [
            f"hash(side = {seat}, {feature})" for feature in categorical_features
        ]
    examples = matches.selectExpr(
        "match_id",
        "winner",
        "double(winner = side) AS label",
        *diff_exprs,
        f"array({', '.join(tokens)}) AS tokens",
    )
    return with_features(examples, _NUM_TOKEN_FEATURES, list(STANDING_SCALES))
