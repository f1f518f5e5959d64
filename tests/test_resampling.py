"""Test that blockwise resampling agrees with resampling the full dataset, using synthetic matches and points."""

import random

import numpy as np
import pytest

from deckmeet.analytics.resampling import (
    bootstrap_correlation,
    sample_block_draw_counts,
    overlap_permutation_test,
)
from tests.builders import DECK_A, DECK_C, make_archive_df, make_df, match
from tests.support import collect_sorted_rows


def test_block_draw_counts_form_single_multinomial_sample():
    draw_counts = np.array(
        [
            sample_block_draw_counts(block, 650, 100, 20_000, seed=1)
            for block in range(7)
        ]
    )
    probs = np.array([100] * 6 + [50]) / 650
    assert (draw_counts.sum(axis=0) == 650).all()
    assert draw_counts.mean(axis=1) == pytest.approx(650 * probs, rel=0.01)
    assert np.cov(draw_counts) == pytest.approx(
        650 * (np.diag(probs) - np.outer(probs, probs)), abs=3
    )


def test_blockwise_bootstrap_confidence_interval_is_within_reference_bounds(spark):
    rng = np.random.default_rng(2)
    expected_counts = rng.exponential(3, 1000).round(1)
    points = np.column_stack([rng.poisson(expected_counts), expected_counts])
    rows = [(1, int(count), prediction, True) for count, prediction in points]
    report_lines_df = make_df(
        spark,
        "report_id bigint, count bigint, prediction double, readable boolean",
        rows,
    )
    ((ci_low, ci_high),) = collect_sorted_rows(
        bootstrap_correlation(report_lines_df, block_rows=30), "corr_low", "corr_high"
    )
    correlations = [
        np.corrcoef(points[rng.integers(1000, size=1000)].T)[0, 1] for _ in range(4000)
    ]
    bounds = np.percentile(correlations, [2.5, 8, 92, 97.5])
    assert bounds[0] <= ci_low <= bounds[1] and bounds[2] <= ci_high <= bounds[3]


def test_blockwise_permutation_p_value_matches_hypergeometric_tail(spark):
    pairs = [(DECK_A, DECK_A), (DECK_C, DECK_C)] * 1520 + [
        (DECK_A, DECK_C),
        (DECK_C, DECK_A),
    ] * 1480
    random.Random(3).shuffle(pairs)
    result_df = overlap_permutation_test(
        make_archive_df(spark, [match(*decks) for decks in pairs]), block_rows=200
    )
    mirror_counts = np.random.default_rng(4).hypergeometric(3000, 3000, 3000, 100_000)
    assert collect_sorted_rows(result_df, "p_value") == [
        (pytest.approx(np.mean(np.abs(mirror_counts - 1500) >= 20), abs=0.05),)
    ]
