"""Tests that hard negative mining with the threshold algorithm matches brute-force scoring."""

import math
import random

import numpy as np
import pytest

from deckmeet.llm import queries
from deckmeet.llm.hard_negatives import SortedLists, mine_hard_negatives
from deckmeet.llm.vectors import HIGHEST, LOWEST, TopKCollector
from tests.builders import make_df
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, label int, weights array<bigint>"


def make_sorted_lists(matrix):
    return SortedLists(np.arange(len(matrix)), matrix, np.argsort(matrix.T))


def reference_triples(rows):
    for anchor_id, anchor_label, anchor in rows:
        dot_products = (
            (sum(a * b for a, b in zip(anchor, weights)), vec_id, label)
            for vec_id, label, weights in rows
        )
        ranked = sorted(
            (-min(max(score, LOWEST), HIGHEST), vec_id, label)
            for score, vec_id, label in dot_products
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[:5]:
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            for rank, (negative_id, score) in enumerate(hard_negatives[:3], start=1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@pytest.mark.parametrize(
    ("dimensions", "largest"),
    [(1, 3), (2, 1), (3, 50), (12, 9), (4, 2**20), (2, 2**40)],
)
def test_search_finds_top_k_per_score_range_with_ties(dimensions, largest):
    rng = np.random.default_rng(dimensions)
    matrix = rng.integers(-largest, largest + 1, (700, dimensions))
    sorted_lists = make_sorted_lists(matrix)
    for anchor in matrix[:40] * (rng.random((40, dimensions)) < 0.8):
        scores, eligible = (matrix.astype(object) @ anchor).clip(
            LOWEST, HIGHEST
        ), rng.random(700) < rng.random()
        score_ranges = [
            (LOWEST, HIGHEST),
            *(rng.choice(scores, 2) for _ in range(rng.integers(3))),
        ][rng.integers(2) :]
        collectors = [TopKCollector(3, low, high) for low, high in score_ranges]
        sorted_lists.search(anchor, eligible, collectors)
        for (low, high), collector in zip(score_ranges, collectors):
            rows_in_range = sorted(
                (-scores[row], row)
                for row in np.flatnonzero(eligible)
                if low <= scores[row] <= high
            )
            assert [
                (-int(score), row)
                for score, row in zip(collector.scores, collector.ids)
            ] == rows_in_range[:3]


def test_search_terminates_early_without_scoring_most_rows():
    matrix = (
        np.random.default_rng(1)
        .normal(0, [900, 500, 200, 20, 10], (20_000, 5))
        .astype(np.int64)
    )
    sorted_lists = make_sorted_lists(matrix)
    anchor = np.array([-9, 5, 0, 1, -1])
    max_score = (matrix @ anchor).max()
    sorted_lists.search(
        anchor,
        np.ones(len(matrix), bool),
        [TopKCollector(5), TopKCollector(3, max_score // 2, max_score * 9 // 10)],
    )
    assert sorted_lists.rows_scored < len(matrix) / 20


@pytest.mark.usefixtures("like_a_cluster")
def test_sharded_mining_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(2)
    vectors = [
        [rng.randint(-4, 4) for _ in range(rng.choice([5, 5, 2]))] for _ in range(80)
    ]
    vectors += [
        *[[3] * 5] * 40,
        [],
        [0] * 5,
        [HIGHEST, 1],
        [LOWEST],
        [2**61, -(2**61), 3],
    ]
    valid_rows = [
        (vec_id, rng.choice([0, 0, 0, 1, -2]), weights)
        for vec_id, weights in enumerate(vectors, start=-20)
    ]
    valid_rows += [(200, 7, [1] * 5), (201, 8, [1]), (202, 8, [-1])]
    invalid_rows = [
        (300, None, [1]),
        (301, 0, None),
        (302, 0, [1, None]),
        (None, 0, [9]),
        (200, 7, [0] * 5),
        valid_rows[0],
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, valid_rows + invalid_rows)
    )
    expected = sorted(reference_triples(valid_rows))
    assert (
        collect_sorted_rows(
            mine_hard_negatives(
                vectors_df, vectors_df, shard_cells=70, block_anchors=50
            )
        )
        == expected
    )
    assert len(expected) > 1000


def test_skips_embeddings_with_null_or_non_finite_components(spark):
    rows = [
        (0, 1, [1.0]),
        (1, 1, [1.0]),
        (2, 2, [0.7]),
        (3, 2, [0.49]),
        (4, 2, [0.96]),
        (5, None, [0.7]),
        (6, 2, None),
    ]
    rows += [
        (vec_id, 2, [0.7, invalid_value])
        for vec_id, invalid_value in enumerate([None, math.nan, math.inf], start=48)
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, "vec_id bigint, label int, embedding array<float>", rows)
    )
    assert collect_sorted_rows(queries.hard_negative_triples(embeddings_df)) == [
        (0, 1, 1, 2, 256 * 256, 256 * 179)
    ]


def test_empty_inputs_produce_no_triples_and_invalid_percentages_raise(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, 1, [1])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert (
        collect_sorted_rows(mine_hard_negatives(vectors_df, empty_df))
        == collect_sorted_rows(mine_hard_negatives(empty_df, vectors_df))
        == []
    )
    with pytest.raises(ValueError, match="percentages"):
        mine_hard_negatives(vectors_df, vectors_df, min_percent=95, max_percent=50)


def test_hard_negative_triples_match_reference_sql(spark, sample_tables):
    table_dir = f"{sample_tables}/sf0.1"
    result = queries.hard_negative_triples(
        queries.read_table(spark, table_dir, "embeddings")
    ).toArrow()
    expected = run_corpus_sql(table_dir, queries.HARD_NEGATIVE_TRIPLES_SQL)
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)
