"""Tests that MaxScore matches brute-force scoring while reading fewer postings."""

import math
import random

import numpy as np
import pytest

from deckmeet.llm import queries
from deckmeet.llm.top_k import ShardIndex, build_postings, top_k
from deckmeet.llm.vectors import HIGHEST, LOWEST, quantize
from tests.builders import make_df
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_shard_index(matrix):
    return ShardIndex(
        len(matrix),
        build_postings(
            np.nonzero(matrix)[1], matrix[matrix != 0], np.count_nonzero(matrix, axis=1)
        ),
    )


@pytest.mark.parametrize(
    "lowest, highest, filled",
    [(1, 9, 1), (-9, 9, 1), (-1, 1, 0.5), (0, 50, 0.1), (-5, 0, 0.2)],
)
def test_shard_search_matches_brute_force(lowest, highest, filled):
    rng = np.random.default_rng(1)
    matrix = rng.integers(lowest, highest + 1, (300, 20)) * (
        rng.random((300, 20)) < filled
    )
    index = make_shard_index(matrix)
    rows = np.arange(1, 300)
    for k in (1, 5, 400) * 30:
        query = rng.integers(-3, 10, 20) * (rng.random(20) < rng.random())
        scores = matrix @ query
        expected = sorted(rows, key=lambda row: (-scores[row], row))[:k]
        actual_rows, actual_scores = index.search(np.arange(20), query, k, rows)
        assert (
            actual_rows.tolist() == expected
            and actual_scores.tolist() == scores[expected].tolist()
        )
        threshold = scores[rng.choice(expected)] + rng.integers(2)
        filtered_rows, _ = index.search(np.arange(20), query, k, rows, threshold)
        assert filtered_rows.tolist() == [
            row for row in expected if scores[row] >= threshold
        ]


def test_search_skips_most_postings_of_low_weight_terms():
    rng = np.random.default_rng(2)
    sparse_high_weights = rng.integers(50, 100, (5000, 4)) * (
        rng.random((5000, 4)) < 0.02
    )
    matrix = np.hstack([sparse_high_weights, rng.integers(1, 3, (5000, 12))])
    index = make_shard_index(matrix)
    index.search(np.arange(16), np.ones(16, np.int64), 5, np.arange(5000))
    assert index.postings_read < np.count_nonzero(matrix) / 20


def test_threshold_from_earlier_shards_reduces_postings_read():
    matrix = np.random.default_rng(4).integers(1, 100, (5000, 8))
    baseline_index = make_shard_index(matrix)
    thresholded_index = make_shard_index(matrix)
    for index, threshold in ((baseline_index, LOWEST), (thresholded_index, 780)):
        index.search(np.arange(8), np.ones(8, np.int64), 5, np.arange(5000), threshold)
    assert thresholded_index.postings_read < baseline_index.postings_read / 2


def test_scores_saturate_on_int64_overflow_and_are_otherwise_exact(spark):
    rows = [
        [2.0, 2.0],
        [1e30, 0.0],
        [2.0**62, 2.0**62],
        [-1e30, 0.0],
        [2.0**62, -(2.0**62)],
        [2.0**60, 1.0],
        [1.0],
    ]
    vectors = quantize(make_df(spark, EMBEDDINGS_SCHEMA, enumerate(rows)), 1)
    expected = [(1, HIGHEST), (2, HIGHEST), (5, 2**61 + 2), (6, 2), (4, 0), (3, LOWEST)]
    assert [
        row[2:]
        for row in collect_sorted_rows(top_k(vectors.filter("vec_id = 0"), vectors, 9))
    ] == expected


@pytest.mark.usefixtures("like_a_cluster")
def test_top_k_across_shards_and_blocks_is_exact_on_edge_cases(spark):
    rng = random.Random(3)
    valid_embeddings = {
        vec_id: [rng.randint(-8, 8) / 4 for _ in range(rng.choice([6, 6, 3]))]
        for vec_id in range(-20, 60)
    }
    valid_embeddings |= {vec_id: [0.75] * 6 for vec_id in range(60, 100)} | {
        100: [],
        101: [0.0] * 6,
    }
    invalid_rows = [
        (200, None),
        (201, [1.0, None]),
        (202, [math.nan]),
        (203, [-math.inf]),
        (None, [9.0]),
        (60, [-1.0] * 6),
    ]
    vectors = quantize(
        with_conflicting_columns(
            make_df(
                spark,
                EMBEDDINGS_SCHEMA,
                [*valid_embeddings.items(), (0, valid_embeddings[0]), *invalid_rows],
            )
        ),
        2,
    )
    quantized = {
        vec_id: [math.floor(2 * x) for x in embedding]
        for vec_id, embedding in valid_embeddings.items()
    }
    expected = []
    for query_id, query in quantized.items():
        products = {
            vec_id: [a * b for a, b in zip(query, weights)]
            for vec_id, weights in quantized.items()
        }
        top_matches = sorted(
            (-sum(products[vec_id]), vec_id)
            for vec_id in valid_embeddings
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, start=1)
        ]
    assert (
        collect_sorted_rows(
            top_k(vectors, vectors, 5, shard_postings=60, block_queries=50)
        )
        == expected
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    pair_df, empty_df = (
        quantize(make_df(spark, EMBEDDINGS_SCHEMA, rows), 1)
        for rows in ([(1, [2.0]), (2, [-3.0])], [])
    )
    expected = [(1, 1, 1, 4), (1, 2, 2, -6), (2, 1, 2, 9), (2, 2, 1, -6)]
    assert (
        collect_sorted_rows(top_k(pair_df, pair_df, 5, exclude_own=False)) == expected
    )
    assert (
        collect_sorted_rows(top_k(pair_df, empty_df, 5))
        == collect_sorted_rows(top_k(empty_df, pair_df, 5))
        == []
    )


def test_nearest_vectors_query_matches_reference_sql(spark, sample_tables):
    table_dir = f"{sample_tables}/sf0.1"
    result = queries.nearest_vectors(spark, table_dir).toArrow()
    expected = run_corpus_sql(table_dir, queries.NEAREST_VECTORS_SQL)
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)
