"""Tests for both match cleaners and the time-gap deduplication used by the main cleaner."""

import random
from bisect import bisect

import pyarrow as pa
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from deckmeet.analytics.feed_quality import SWEEP_SECONDS
from deckmeet.operators.corroboration import find_corroborated_matches
from deckmeet.operators.dedup import clean_matches
from deckmeet.operators.thinning import BLOCK_ROWS, find_dropped_instants
from deckmeet.sources.scratch import materialize
from tests.builders import ABSENT, DECK_A, DECK_B, DECK_C, make_df, line, make_lines_df
from tests.support import collect_sorted_rows, dedup_by_time_gap

# Report times in seconds: (input, kept by clean_matches, kept by find_corroborated_matches).
CASES = [
    ([0], [0], []),
    ([0, 0], [0], []),
    ([0, 1], [0], [0]),
    ([0, 3], [0], [0]),
    ([0, 4], [0, 4], [0]),
    ([0, 2, 4, 6], [0, 4], [0, 4]),
    ([4, 5], [4], [4]),
    ([2, 5], [2], []),
    ([1, 4, 6], [1, 6], [1, 4]),
]


def make_case_lines(column_index):
    """Build sorted raw lines from one column of ``CASES``, using a separate round for each case."""
    return sorted(
        line(seconds, round=round_no)
        for round_no, case in enumerate(CASES)
        for seconds in case[column_index]
    )


def texts(df):
    return [raw for (raw,) in collect_sorted_rows(df, "raw")]


def assert_matches_sequential_dedup(spark, times_by_key, gaps, block_rows):
    timestamps_df = make_df(
        spark,
        "key int, at_us bigint",
        [(key, t) for key, times in enumerate(times_by_key) for t in times],
    )
    expected = []
    for key, times in enumerate(times_by_key):
        for gap in gaps:
            deduped = dedup_by_time_gap(times, gap)
            expected += [
                (key, gap, t, deduped[bisect(deduped, t) - 1])
                for t in set(times) - set(deduped)
            ]
    assert collect_sorted_rows(
        find_dropped_instants(timestamps_df, ["key"], gaps, block_rows)
    ) == sorted(expected)


def test_clean_matches_measures_gap_from_last_retained_report(spark):
    assert texts(
        clean_matches(make_lines_df(spark, make_case_lines(0)))
    ) == make_case_lines(1)


def test_corroboration_requires_two_distinct_lines_per_bucket(spark):
    assert texts(
        find_corroborated_matches(make_lines_df(spark, make_case_lines(0)))
    ) == make_case_lines(2)


def test_corroboration_accepts_lines_rejected_by_clean_matches(spark):
    invalid_lines = [
        line(seconds, decks=(DECK_A, DECK_B + "0"), winner=ABSENT) for seconds in (0, 1)
    ]
    assert (
        texts(find_corroborated_matches(make_lines_df(spark, invalid_lines)))
        == invalid_lines[:1]
    )


def test_dedup_key_ignores_seat_order_decks_and_winner(spark):
    duplicates = [
        line(),
        line(tags=("#P2", "#P1"), decks=(DECK_C, DECK_C), winner=1),
        line(winner=2),
    ]
    distinct = [
        line(tags=("#p1", "#P2")),
        line(tags=("#P1|#P2", "x")),
        line(tags=("#P1", "#P2|x")),
    ]
    assert texts(clean_matches(make_lines_df(spark, duplicates + distinct))) == sorted(
        [min(duplicates), *distinct]
    )


def test_cleaning_ignores_order_and_duplicates_and_is_idempotent(spark):
    rng = random.Random(3)
    seconds = [rng.randrange(4000) for _ in range(3000)]
    cleaned = texts(
        clean_matches(make_lines_df(spark, map(line, seconds * 2)).repartition(5))
    )
    assert cleaned == [line(second) for second in dedup_by_time_gap(seconds, 3)]
    assert texts(clean_matches(make_lines_df(spark, cleaned))) == cleaned


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    st.lists(st.lists(st.integers(-40, 40), max_size=60), min_size=25, max_size=25),
    st.integers(1, 30),
)
def test_blockwise_dedup_matches_sequential_dedup(spark, times_by_key, block_rows):
    assert_matches_sequential_dedup(spark, times_by_key, [0, 1, 3, 7, 45], block_rows)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("block", [BLOCK_ROWS, 70])
def test_dedup_is_exact_for_continuously_active_keys(spark, block):
    rng = random.Random(5)
    periodic_times = range(0, 40_000_000_000, 2_000_000)
    dense_times = [rng.randrange(1_900_000_000) for _ in range(60_000)]
    assert_matches_sequential_dedup(
        spark, [periodic_times, dense_times], [3_000_000], block
    )


def test_dedup_handles_a_million_timestamps_in_15_minutes_at_all_thresholds(spark):
    times = random.Random(6).sample(range(900_000_000), 1_000_000)
    gaps = [seconds * 1_000_000 for seconds in SWEEP_SECONDS]
    timestamps_df = spark.createDataFrame(pa.table({"at_us": times})).selectExpr(
        "1 AS key", "at_us"
    )
    dropped_sums_df = (
        find_dropped_instants(materialize(timestamps_df), ["key"], gaps)
        .groupBy("gap_us")
        .sum("at_us")
    )
    assert collect_sorted_rows(dropped_sums_df) == [
        (gap, sum(times) - sum(dedup_by_time_gap(times, gap))) for gap in gaps if gap
    ]
