"""Tests for building the benchmark summary from a directory of run logs. All logs are synthetic."""

import logging

import pytest

from deckmeet.jobs.benchmarks import (
    read_latest_summary,
    get_last_rows,
    mine_logs,
    update_summary,
)
from deckmeet.operators.job_metrics import RUN_SETTINGS, with_run_settings
from deckmeet.schemas import TABLE_SCHEMAS
from deckmeet.sources.log_files import export_logs, read_logs
from deckmeet.sources.summary_files import HEADER
from tests.builders import make_df, write_text
from tests.support import collect_sorted_rows, read_part_lines


@pytest.fixture
def logs(spark, tmp_path):
    log_dir = tmp_path / "logs"
    log_lines = [
        "CPU time spent (ms)=1",
        ">>> Starting Job: Stats",
        "CPU time spent (ms)=20",
        "CPU time spent (ms)=30",
    ]
    write_text(
        log_dir / "bench_2M_7_a+b é%20.log",
        [*log_lines, ">>> Starting Job:", "", " Data Cleaning\r"],
    )
    write_text(log_dir / "notes.log", ["no jobs here"])
    write_text(log_dir / "bench_1k_8.log.bak", log_lines)
    return read_logs(spark, str(log_dir))


def test_run_settings_are_parsed_from_file_name(spark):
    cases = [
        ("bench_2M_7.log", "2M", 7, "ON"),
        ("bench_50k_6_mask_nocombine.log", "50k", 6, "ON"),
        ("bench_50k_8-mask.log", "50k", 0, "ON"),
        ("bench_50k_8_noCombiner.log", "50k", 8, "OFF"),
        ("notes_2M.log", "Unknown", 0, "ON"),
    ]
    logs_df = make_df(
        spark, TABLE_SCHEMAS["job_logs"], [(name, "") for name, *_ in cases]
    )
    assert (
        collect_sorted_rows(with_run_settings(logs_df), "log_file", *RUN_SETTINGS)
        == cases
    )


def test_update_summary_is_idempotent_and_replaces_only_logs_with_new_rows(
    spark, logs, tmp_path
):
    summary_dir = tmp_path / "summary"
    existing_lines = [
        "bench_2M_7_a+b é%20.log;2M;7;ON;Old;1;1;1;1;1;1",
        "notes.log;0010;0;ON;;12.0;;0.0;9007199254740993.0;1;2\r",
    ]
    write_text(summary_dir / "earlier.csv", [";".join(HEADER), *existing_lines])
    for _ in range(2):
        update_summary(logs, str(summary_dir))
    assert read_part_lines(summary_dir / "batch=1" / "summary") == [
        ";".join(HEADER),
        "notes.log;0010;0;ON;;12;;0;9007199254740993;1;2",
        "bench_2M_7_a+b é%20.log;2M;7;ON;Data Cleaning;0;0;0;0;0;0",
        "bench_2M_7_a+b é%20.log;2M;7;ON;Stats;0;0;0;0;20;0",
    ]


def test_missing_or_empty_summary_has_no_rows(spark, tmp_path):
    assert read_latest_summary(spark, str(tmp_path / "missing")).count() == 0
    write_text(tmp_path / "summary.csv", [])
    assert read_latest_summary(spark, str(tmp_path)).count() == 0


def test_update_summary_reports_invalid_file_names_and_logs_last_rows(
    logs, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, logger="deckmeet"):
        summary_df = update_summary(logs, str(tmp_path / "summary"))
    assert "such as notes.log" in caplog.text and "Data Cleaning" in caplog.text
    assert read_part_lines(tmp_path / "summary" / "batch=0" / "misnamed") == [
        "notes.log"
    ]
    assert collect_sorted_rows(get_last_rows(summary_df, 1), "job_name") == [("Stats",)]


def test_reads_empty_hidden_and_long_named_logs(spark, tmp_path):
    file_names = [".a_1k_8.log", "_100k_8.log", "a:b_1k_8.log", f"{'試' * 80}_1k_8.log"]
    for name in file_names:
        write_text(
            tmp_path / "logs" / name,
            [">>> Starting Job: Stats", f"Map input records={2**63}"],
        )
    write_text(tmp_path / "logs" / "empty.log", [])
    jobs_df = mine_logs(
        read_logs(spark, str(tmp_path / "logs")), str(tmp_path / "output")
    )
    assert collect_sorted_rows(jobs_df, "log_file", "map_input", "cpu_ms") == [
        (name, None, 0) for name in file_names
    ]
    assert read_part_lines(tmp_path / "output" / "misnamed") == ["empty.log"]


def test_export_logs_round_trips_file_names_without_path_traversal(spark, tmp_path):
    file_names = [
        "../up.log",
        "_a.log",
        "%2F" * 80 + ".log",
        "nul\0.log",
        "試" * 28 + ".log",
        "試" * 200 + ".log",
    ]
    rows = sorted((name, f"text of {name}") for name in file_names)
    export_logs(
        make_df(spark, TABLE_SCHEMAS["job_logs"], [*rows, ("..", ""), ("a/b.txt", "")]),
        str(tmp_path / "logs"),
    )
    assert collect_sorted_rows(read_logs(spark, str(tmp_path / "logs"))) == rows
    assert (tmp_path / "logs" / "_a.log").exists() and not (
        tmp_path / "up.log"
    ).exists()
