"""Tests that incremental cleaning matches a full recompute and materializes raw lines only in its outputs."""

import random
from collections import defaultdict

import pytest

from deckmeet.jobs.incremental import plan_changes, write_changes
from deckmeet.sources.batches import BatchStore
from tests.builders import make_df, line
from tests.support import collect_sorted_rows, dedup_by_time_gap

SECONDS_PER_DAY = 86_400


def expected_clean_lines(reports):
    """Return the deduplicated raw lines for reports given as ``(round_no, seconds, winner)`` tuples."""
    lines_by_round = defaultdict(lambda: defaultdict(list))
    for round_no, seconds, winner in reports:
        lines_by_round[round_no][seconds].append(
            line(seconds, round=round_no, winner=winner)
        )
    return {
        min(lines[seconds])
        for lines in lines_by_round.values()
        for seconds in dedup_by_time_gap(lines, 3)
    }


@pytest.mark.parametrize("buckets", [2, 2**22])
def test_incremental_changes_match_full_recompute(
    spark, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr("deckmeet.operators.revision._KEY_BUCKETS", buckets)
    rng = random.Random(8)
    times = [
        *range(SECONDS_PER_DAY - 6, SECONDS_PER_DAY + 6),
        *range(5 * SECONDS_PER_DAY + 100, 5 * SECONDS_PER_DAY + 106),
    ]
    batches = [
        [
            (int(rng.expovariate(1 / 30)), rng.choice(times), rng.randrange(3))
            for _ in range(size)
        ]
        for size in (200, 200, 100, 0, 100, 30)
    ]
    store = BatchStore(spark, str(tmp_path))
    ingested = []
    for batch_ids in ([0, 1], [2, 3, 4, 5]):
        rows = [
            (line(seconds, round=round_no, winner=winner), n)
            for n in batch_ids
            for round_no, seconds, winner in batches[n]
        ]
        planned_dfs = plan_changes(
            store, batch_ids[0], make_df(spark, "raw string, delivery bigint", rows)
        )
        for batch_id in batch_ids:
            reports_df, changes_df = (
                df.filter(f"delivery = {batch_id}") for df in planned_dfs
            )
            before, after = expected_clean_lines(ingested), expected_clean_lines(
                ingested := ingested + batches[batch_id]
            )
            expected = [(raw, 1) for raw in after - before] + [
                (raw, -1) for raw in before - after
            ]
            assert collect_sorted_rows(changes_df, "raw", "change") == sorted(expected)
            with store.writing(batch_id):
                write_changes(store, batch_id, reports_df, changes_df)


def test_plan_changes_materializes_raw_lines_only_in_reports_and_changes(
    spark, tmp_path, written
):
    lines_df = make_df(
        spark, "raw string, delivery bigint", [(line(2), 0), (line(0), 1)]
    )
    plan_changes(BatchStore(spark, str(tmp_path)), 0, lines_df)
    assert sum("raw" in df.columns for df in written) == 2
