"""Tests that streaming jobs converge to the batch result despite out-of-order rows and crashes."""

import time
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deckmeet.jobs.incremental import stored_matches
from deckmeet.sources.batches import BatchStore
from deckmeet.sources.lines import stream_lines
from deckmeet.sources.tables import read_table, stream_table
from deckmeet.streaming import feed, logs, matches
from deckmeet.streaming.runner import RunningTotals
from tests.builders import make_archive_df, at, match, write_tables, write_text
from tests.odd_tables import make_edge_case_tables
from tests.support import collect_sorted_rows


class Job(NamedTuple):
    table: str
    start: Callable
    read: Callable


# Streaming jobs, keyed by the name of the SQL query that produces the expected final result.
JOBS = {
    "stream_quality_counters": Job(
        "match_lines", feed.start_outcome_counts, feed.outcome_counts
    ),
    "dedup_exact": Job("match_lines", feed.start_landing, feed.landed_lines),
    "stream_clean_matches": Job("match_lines", feed.start_cleaning, stored_matches),
    "stream_paired_reports": Job(
        "match_lines", feed.start_pairing, feed.paired_reports
    ),
    "stream_matchup_report": Job(
        "match_archive", matches.start_report, matches.current_report
    ),
    "stream_trending_decks": Job(
        "match_archive", matches.start_deck_chart, matches.deck_chart
    ),
    "stream_score_matches": Job(
        "match_archive", matches.start_scoring, matches.scored_matches
    ),
    "stream_player_sessions": Job(
        "match_archive", matches.start_sessions, matches.player_sessions
    ),
    "stream_job_costs": Job("job_logs", logs.start_cost_totals, logs.cost_totals),
}


@pytest.fixture(scope="module")
def table_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), make_edge_case_tables())


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between writing and committing it."""
    for path in (output_dir / "_checkpoint" / "commits").glob(f"*{batch_id}*"):
        path.unlink()


def test_running_totals_are_read_from_latest_snapshot_onward(spark, tmp_path):
    totals = RunningTotals({"raw": "string"}, {"count": "bigint"}, full_every=2)
    output_dir = str(tmp_path / "output")
    for index, lines in enumerate(["aab", "bc", "c", "ad"]):
        write_text(tmp_path / "inbox" / f"{index}.txt", lines)
    counts_df = (
        stream_lines(spark, str(tmp_path / "inbox"), files_per_batch=1)
        .groupBy("raw")
        .count()
    )
    totals.start(counts_df, output_dir, every=None).awaitTermination()
    assert collect_sorted_rows(totals.read(spark, output_dir)) == [
        ("a", 3),
        ("b", 2),
        ("c", 2),
        ("d", 1),
    ]
    assert {
        Path(file).parts[-3] for file in totals.read(spark, output_dir).inputFiles()
    } == {"batch=2", "batch=3"}


def test_log_stream_counts_arbitrarily_named_logs_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "output"
    original_write = BatchStore.write

    def write_logs_and_run(*file_names):
        for name in file_names:
            write_text(
                log_dir / name, [">>> Starting Job: Stats", "CPU time spent (ms)=10"]
            )
        logs.watch_log_folder(spark, str(log_dir), str(output_dir)).awaitTermination()

    def fail_after_writing_totals(store, batch_id, table, df):
        if table != "totals":
            raise OSError("connection lost")
        return original_write(store, batch_id, table, df)

    write_text(log_dir / "empty_1k_8.log", [])
    write_logs_and_run("_1k_8.log", ".a_1k_8.log", "a_1k_8.txt")
    delete_checkpoint_commit(output_dir, 0)
    write_logs_and_run(f"{'試' * 80}_1k_8.log")
    assert collect_sorted_rows(
        logs.cost_totals(spark, str(output_dir)), "dataset", "jobs", "cpu_ms"
    ) == [("1k", 3, 30)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="connection lost"
    ):
        patch.setattr(BatchStore, "write", fail_after_writing_totals)
        write_logs_and_run("b_1k_8.log")
    write_logs_and_run()
    assert collect_sorted_rows(
        logs.cost_totals(spark, str(output_dir)), "dataset", "jobs", "cpu_ms"
    ) == [("1k", 4, 40)]


def test_log_stream_discovers_files_added_after_start(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "output")
    log_dir.mkdir()
    query = logs.watch_log_folder(
        spark, str(log_dir), output_dir, every="200 milliseconds"
    )
    try:
        for name in ("a_1k_8.log", ".b_1k_8.log"):
            write_text(
                tmp_path / name, [">>> Starting Job: Stats", "CPU time spent (ms)=10"]
            )
            (log_dir / name).hardlink_to(tmp_path / name)
            # Wait for two triggers: the one in progress may have listed the directory before the log arrived.
            target_trigger_count, deadline = (
                len(query.recentProgress) + 2,
                time.monotonic() + 120,
            )
            while (
                len(query.recentProgress) < target_trigger_count
                and time.monotonic() < deadline
            ):
                query.awaitTermination(0.1)
    finally:
        query.stop()
    assert collect_sorted_rows(
        logs.cost_totals(spark, output_dir), "dataset", "jobs", "cpu_ms"
    ) == [("1k", 2, 20)]
    assert BatchStore(spark, output_dir).finished() == [0, 1]


def test_late_match_merges_two_sessions_across_midnight(spark, tmp_path):
    midnight = 86_400
    output_dir = str(tmp_path / "output")

    def write_matches_and_run(*seconds):
        matches_df = make_archive_df(
            spark, [match(seconds=second, tags=("#P1", None)) for second in seconds]
        )
        matches_df.write.mode("append").parquet(str(tmp_path / "match_archive.parquet"))
        matches.start_sessions(
            stream_table(spark, str(tmp_path), "match_archive"), output_dir
        ).awaitTermination()
        return collect_sorted_rows(
            matches.player_sessions(spark, output_dir), "started_at", "seats", "decks"
        )

    before_midnight = midnight - 1000
    after_midnight = midnight + 1000
    assert write_matches_and_run(5000, before_midnight, after_midnight) == [
        (at(5000), 1, 1),
        (at(before_midnight), 1, 1),
        (at(after_midnight), 1, 1),
    ]
    assert write_matches_and_run(midnight) == [
        (at(5000), 1, 1),
        (at(before_midnight), 3, 1),
    ]
