"""Tests for row numbering and running aggregates across chunks, on skewed data with one hot key."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deckmeet.operators.ordering import (
    exact_median,
    number_rows,
    with_preceding_aggregates,
    with_run_start,
)
from tests.builders import make_df
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

_rng = random.Random(2)
ROWS = sorted(
    {(_rng.choice("abhhhhhhhhz"), _rng.randrange(-900, 900)) for _ in range(900)}
)


@pytest.fixture
def rows(spark):
    return make_df(spark, "key string, at_us bigint", ROWS).repartition(3)


def test_number_rows_follows_sort_order_and_splits_hot_key(rows):
    numbered = collect_sorted_rows(
        number_rows(rows, "key", F.desc("at_us")), "position", "key", "at_us", "chunk"
    )
    sorted_rows = sorted(ROWS, key=lambda row: (row[0], -row[1]))
    assert [row[:3] for row in numbered] == [
        (position, *row) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert max(Counter(chunk for *_, chunk in numbered).values()) < 0.4 * len(ROWS)


def test_preceding_aggregates_span_chunk_boundaries(rows):
    aggregates = {
        "total": ("sum", "at_us"),
        "first": ("min", "at_us"),
        "rare": ("max", "if(at_us < -850, at_us, NULL)"),
    }
    result_df = with_preceding_aggregates(
        number_rows(rows, "key", "at_us"), ["key"], **aggregates
    )
    expected, preceding = [], defaultdict(list)
    for key, value in ROWS:
        sparse_max = max((x for x in preceding[key] if x < -850), default=None)
        expected.append(
            (
                key,
                value,
                sum(preceding[key]),
                min(preceding[key], default=None),
                sparse_max,
            )
        )
        preceding[key].append(value)
    assert collect_sorted_rows(result_df, "key", "at_us", *aggregates) == expected


@pytest.mark.parametrize("gap", [3, 40])
def test_runs_span_chunk_boundaries(rows, gap):
    expected = []
    for key, value in ROWS:
        is_same_run = (
            expected and expected[-1][0] == key and value - expected[-1][1] <= gap
        )
        expected.append((key, value, expected[-1][2] if is_same_run else value))
    assert collect_sorted_rows(with_run_start(rows, ["key"], gap)) == expected


def test_median_is_exact_for_odd_and_even_counts(spark):
    weighted_rows = [(key, value, 1 + value % 3) for key, value in ROWS] + [
        ("even", 1, 2),
        ("even", 4, 2),
        ("one", 5, 1),
    ]
    values_by_key = defaultdict(list)
    for key, value, weight in weighted_rows:
        values_by_key[key] += [value] * weight
    medians_df = exact_median(
        make_df(spark, "key string, value bigint, n bigint", weighted_rows),
        ["key"],
        "value",
        "n",
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }
