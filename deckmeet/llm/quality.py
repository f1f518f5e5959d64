"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Spark counts the vote patterns over the whole corpus, and
expectation-maximisation on those counts estimates each function's accuracy. The posterior probabilities then serve
as soft labels for a logistic regression on hashed features, which also scores texts on which all functions abstain.
The regression is fitted on random shards of a sample in parallel, with parameter averaging (Zinkevich et al., 2010).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeet.llm.arrays import flatten_lists, slice_texts
from deckmeet.llm.columns import WORDS, restore_columns, stash_columns
from deckmeet.llm.text_profiles import STATISTICS, TextProfiles
from deckmeet.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from deckmeet.session import get_shuffle_partitions

SAMPLE_ROWS = 10_000
FEATURE_BITS = 16
MIN_SCORE = 0.5

_REGULARISATION = 1e-5
_GRADIENT_STEPS = 300
_ROWS_PER_FIT = 2500
_SLICE_BYTES = 1 << 20
# Data augmentation: one in this many sampled texts gets a copy with random letters from one of the alphabets below.
_CORRUPTION_MODULUS = 25
_CORRUPTION_ALPHABETS = ("bcdfghklmnprstvw", "bcdfgklmprstaeio")


class LabellingFunction(NamedTuple):
    """SQL predicates on ``STATISTICS``: vote bad if ``bad_if`` holds, else good if ``good_if`` holds, else abstain."""

    name: str
    bad_if: str
    good_if: str


LABELLING_FUNCTIONS = (
    LabellingFunction("few plain words", "words >= 4 AND plain < 0.6", "plain >= 0.85"),
    LabellingFunction("symbols", "symbolic > 0.2", "symbolic < 0.03"),
    LabellingFunction(
        "punctuation", "words >= 20 AND punctuated > 0.55", "punctuated < 0.35"
    ),
    LabellingFunction("shouting", "words >= 4 AND shouted > 0.4", "shouted < 0.1"),
    LabellingFunction(
        "separators", "words >= 4 AND letterless > 0.2", "letterless < 0.03"
    ),
    LabellingFunction(
        "stuttering", "words >= 6 AND echoed > 0.3", "words >= 6 AND echoed < 0.05"
    ),
    LabellingFunction(
        "few words in turn",
        "words >= 10 AND recent > 0.4",
        "words >= 10 AND recent < 0.2",
    ),
    LabellingFunction(
        "loops", "words >= 10 AND looped > 0.3", "words >= 30 AND looped < 0.1"
    ),
    LabellingFunction("no vowels", "words >= 10 AND unvoiced > 0.4", "unvoiced < 0.15"),
    LabellingFunction(
        "consonant clusters", "words >= 10 AND clustered > 0.35", "clustered < 0.25"
    ),
    LabellingFunction(
        "no common words", "words >= 80 AND reused < 0.01", "reused > 0.08"
    ),
)


class QualityModel(NamedTuple):
    """The estimated accuracies of the labelling functions, and the linear scorer trained on their posterior labels."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float


def fit_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_rows: int = SAMPLE_ROWS,
    feature_bits: int = FEATURE_BITS,
) -> QualityModel:
    """Fit a quality model on the non-blank values of ``text``. If there are none, every non-blank text will pass.

    The label model is fitted on all documents, collecting at most ``3 ** len(labelling_functions)`` rows. The scorer is
    fitted on at most ``sample_rows`` distinct, untruncated texts, sampled by hash. Corrupted copies of a few of them
    are labelled like any other text, so the scorer learns to reject gibberish even if the corpus has none.
    """
    vote_patterns = (
        with_votes(docs, labelling_functions).groupBy("votes").count().collect()
    )
    counts = np.array([count for _, count in vote_patterns], float)
    label_model = fit_label_model(
        np.array([votes for votes, _ in vote_patterns]).reshape(
            -1, len(labelling_functions)
        ),
        counts,
    )
    if not vote_patterns:
        return QualityModel(label_model, np.zeros(1 << feature_bits), np.inf)

    def fit_shard(shard: pa.Table) -> pa.Table:
        soft_labels = label_model.posterior(
            flatten_lists(shard["votes"].combine_chunks())[0].reshape(len(shard), -1)
        )
        return pa.table(
            {
                "fit": [
                    _fit_scorer(
                        shard["text"].combine_chunks(), soft_labels, feature_bits
                    )
                ]
            }
        )

    num_shards = -(-min(int(counts.sum()), sample_rows) // _ROWS_PER_FIT)
    votes_df = with_votes(
        _with_corrupted_copies(_sample_texts(docs, sample_rows)), labelling_functions
    )
    sharded_df = votes_df.selectExpr("*", f"pmod(hash(text), {num_shards}) AS share")
    sharded_df = sharded_df.repartitionById(
        get_shuffle_partitions(docs.sparkSession), "share"
    )
    shard_fits = (
        sharded_df.groupBy("share")
        .applyInArrow(fit_shard, "fit array<double>")
        .collect()
    )
    mean_coefficients = np.mean([row.fit for row in shard_fits], axis=0)
    return QualityModel(label_model, mean_coefficients[:-1], mean_coefficients[-1])


def with_votes(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
) -> DataFrame:
    """Return each non-blank ``text`` with a ``votes`` array holding one vote per labelling function."""

    @F.arrow_udf(f"struct<{', '.join(f'{name} double' for name in STATISTICS)}>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        batch_stats = [
            TextProfiles(texts[batch]).statistics()
            for batch in slice_texts(texts, _SLICE_BYTES)
        ]
        columns = [
            np.concatenate([stats[name] for stats in batch_stats])
            for name in STATISTICS
        ]
        return pa.StructArray.from_arrays(columns, STATISTICS)

    vote_exprs = (
        f"CASE WHEN {bad_if} THEN {BAD} WHEN {good_if} THEN {GOOD} ELSE {ABSTAIN} END"
        for _, bad_if, good_if in labelling_functions
    )
    stats_df = _select_non_blank_texts(docs).select(
        "text", compute_statistics("text").alias("statistics")
    )
    return stats_df.select("text", "statistics.*").selectExpr(
        "text", f"array({', '.join(vote_exprs)}) AS votes"
    )


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Return the probability that the full text is of good quality, or 0 if it is null or has no words."""
    weights = model.weights.astype(np.float32)
    intercept = model.intercept

    def score_slice(texts: pa.Array) -> np.ndarray:
        row_indices, feature_indices, values = TextProfiles(texts).features(
            len(weights).bit_length() - 1
        )
        logits = intercept + np.bincount(
            row_indices, weights[feature_indices] * values, len(texts)
        )
        return np.where(
            np.bincount(row_indices, minlength=len(texts)) > 0, sigmoid(logits), 0.0
        )

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    score_slice(texts[batch])
                    for batch in slice_texts(texts, _SLICE_BYTES)
                ]
            )
        )

    return score_texts(text)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``quality_score`` is greater than or equal to ``min_score``, preserving all columns.

    Each row is scored independently on its full text, without truncation. Duplicate rows therefore get the same result,
    nulls in other columns have no effect, and null and empty texts are dropped. Empty input gives empty output.
    """
    return restore_columns(
        stash_columns(docs, "text").filter(quality_score("text", model) >= min_score),
        docs,
    )


def _select_non_blank_texts(docs: DataFrame) -> DataFrame:
    return docs.select("text").filter(r"text RLIKE r'\S'")


def _sample_texts(docs: DataFrame, num_rows: int) -> DataFrame:
    """Return the ``num_rows`` distinct texts with the smallest hashes. Only hashes are shuffled to find the cutoff."""
    hashed_df = _select_non_blank_texts(docs).selectExpr(
        "text", "xxhash64(text) AS hash"
    )
    max_hash = (
        hashed_df.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(num_rows)
        .selectExpr("max(hash)")
        .first()[0]
    )
    return hashed_df.filter(f"hash <= {max_hash}L").dropDuplicates(["hash"])


def _with_corrupted_copies(sample_df: DataFrame) -> DataFrame:
    alphabet_sql = "if(hash % 2 = 0, '{}', '{}')".format(*_CORRUPTION_ALPHABETS)
    random_letters_sql = f"translate(left(md5(concat(hash, at)), length(word) + 2), '0123456789abcdef', {alphabet_sql})"
    corrupted_sql = rf"array_join(transform({WORDS}, (word, at) -> regexp_replace(word, r'\p{{Ll}}+', {random_letters_sql})), ' ')"
    return sample_df.selectExpr(
        f"explode(if(hash % {_CORRUPTION_MODULUS} = 0, array(text, {corrupted_sql}), array(text))) AS text"
    )


def _fit_scorer(texts: pa.Array, soft_labels: np.ndarray, bits: int) -> np.ndarray:
    """Fit a logistic regression by Nesterov accelerated gradient descent. Return the weights, then the intercept."""
    batch_features = [
        (batch.start, *TextProfiles(texts[batch]).features(bits))
        for batch in slice_texts(texts, _SLICE_BYTES)
    ]
    intercept_feature = (
        np.arange(len(texts)),
        np.full(len(texts), 1 << bits),
        np.ones(len(texts)),
    )
    row_indices, feature_indices, values = map(
        np.concatenate,
        zip(
            intercept_feature,
            *(
                (offset + row_indices, *rest)
                for offset, row_indices, *rest in batch_features
            ),
        ),
    )
    # The curvature of the loss is bounded by a quarter of the mean squared norm of the feature vectors.
    step_size = 4 * len(texts) / np.square(values).sum()
    weights = lookahead = np.zeros((1 << bits) + 1)
    for step in range(_GRADIENT_STEPS):
        errors = (
            sigmoid(np.bincount(row_indices, lookahead[feature_indices] * values))
            - soft_labels
        ) / len(texts)
        new_weights = lookahead - step_size * (
            np.bincount(feature_indices, errors[row_indices] * values)
            + _REGULARISATION * lookahead
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
