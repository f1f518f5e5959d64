"""Tests for the quarantine, sampling, archive and daily incremental jobs. Malformed lines are synthetic."""

from datetime import date

import pytest

from deckmeet.jobs import archive, feed, incremental
from deckmeet.operators.revision import current_matches
from deckmeet.operators.sampling import draw_nested_samples
from deckmeet.sources.batches import BatchStore
from tests.builders import (
    DECK_A,
    make_archive_df,
    at,
    make_df,
    line,
    make_lines_df,
    match,
    write_text,
)
from tests.support import collect_sorted_rows, read_part_lines

SECONDS_PER_DAY = 86_400


def test_quarantine_either_accepts_or_rejects_each_line(spark, tmp_path):
    rejected_df = feed.quarantine(
        make_lines_df(spark, [line(), "", line(), "{}"]), str(tmp_path / "output")
    )
    assert collect_sorted_rows(rejected_df) == [
        (1, "", "INVALID_JSON"),
        (3, "{}", "INVALID_FIELDS"),
    ]
    accepted_df = spark.read.parquet(str(tmp_path / "output" / "verdict=accepted"))
    assert collect_sorted_rows(accepted_df, "line_id", "raw") == [
        (0, line()),
        (2, line()),
    ]


def test_samples_are_nested_and_deterministic_per_seed(spark, tmp_path):
    lines = [
        line(tags=tags)
        for n in range(1500)
        for tags in ((f"#{n}", "#H"), ("#H", f"#{n}"))
    ]
    feed.write_samples(make_lines_df(spark, lines), str(tmp_path / "output"), seed=4)
    large_sample, small_sample = (
        set(read_part_lines(tmp_path / "output" / name)) for name in ("large", "small")
    )
    assert small_sample and small_sample < large_sample < set(lines)
    for seed, should_match in ((4, True), (5, False)):
        sample = {
            raw
            for (raw,) in collect_sorted_rows(
                draw_nested_samples(make_lines_df(spark, lines[::-1]), seed), "raw"
            )
        }
        assert (sample == large_sample) is should_match


def test_archive_appends_each_new_match_exactly_once(spark, tmp_path, monkeypatch):
    archive_dir = str(tmp_path / "archive")
    archive.create_archive(
        make_archive_df(
            spark, [match(seconds=10), match(seconds=10, tags=(None, "#P2"))]
        ),
        archive_dir,
    )
    new_player = {"utag": "#N", "deck": "0706050403020100", "trophies": 30}
    late_lines = [line(7, tags=("#P2", "#P1")), line(13, tags=("#P2", None))]
    lines_df = make_lines_df(
        spark,
        [
            *late_lines,
            line(13.5),
            line(SECONDS_PER_DAY, mode="open", players=[new_player, new_player]),
        ],
    )

    def write_then_fail(store, batch_id, table, df):
        df.write.parquet(f"{store.folder(batch_id)}/{table}")
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(BatchStore, "write", write_then_fail)
        archive.append_matches(lines_df, archive_dir)

    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    assert collect_sorted_rows(archive.append_matches(lines_df, archive_dir)) == [
        (first_day, 2, 1, 2, 3),
        (second_day, 0, 1, 0, 1),
    ]
    assert collect_sorted_rows(archive.append_matches(lines_df, archive_dir)) == [
        (first_day, 3, 0, 3, 3),
        (second_day, 1, 0, 1, 1),
    ]
    archive_df = archive.read_archive(spark, archive_dir).selectExpr(
        "*", "players[0].deck deck", "players[0].trophies trophies"
    )
    expected_new_rows = [(2, None, DECK_A, None), (3, "open", "0706050403020100", 30)]
    assert (
        collect_sorted_rows(archive_df, "match_id", "game_mode", "deck", "trophies")[2:]
        == expected_new_rows
    )


def test_archiving_drops_raw_column_after_cleaning(spark, tmp_path, written):
    archive_dir = str(tmp_path / "archive")
    archive.create_archive(make_archive_df(spark, [match()]), archive_dir)
    daily_counts_df = archive.append_matches(
        make_lines_df(spark, [line(1), line(9)]), archive_dir
    )
    assert collect_sorted_rows(daily_counts_df) == [(date(2024, 1, 1), 1, 1, 1, 2)]
    assert sum("raw" in df.columns for df in written) == 1


def test_delivery_metrics_upsert_one_row_per_day_relative_to_previous_day(
    spark, tmp_path
):
    state_dir = str(tmp_path / "state")
    rows = [(at(0), line(10)), (at(SECONDS_PER_DAY), line(8))]

    def ingest_and_get_metrics(*new_rows):
        rows.extend(new_rows)
        incremental.apply_deliveries(
            make_df(spark, "received_at timestamp_ntz, raw string", rows), state_dir
        )
        return [
            row[1:5]
            for row in collect_sorted_rows(
                incremental.get_delivery_metrics(spark, state_dir)
            )
        ]

    assert ingest_and_get_metrics() == [(1, 1, 0, 1), (1, 1, 1, 1)]
    assert ingest_and_get_metrics((at(SECONDS_PER_DAY + 60), line(6))) == [
        (1, 1, 0, 1),
        (2, 1, 0, 2),
    ]
    assert ingest_and_get_metrics((at(60), line(500))) == [(2, 1, 0, 1), (2, 2, 0, 3)]


def test_late_line_reprocesses_only_affected_day_partitions(spark, tmp_path):
    chain_seconds = range(SECONDS_PER_DAY - 10, SECONDS_PER_DAY + 10, 2)
    other_lines = [line(day * SECONDS_PER_DAY + 500) for day in range(6)]
    rows = [
        (at(9 * SECONDS_PER_DAY), raw)
        for raw in (*map(line, chain_seconds), *other_lines)
    ] + [(at(10 * SECONDS_PER_DAY), line(SECONDS_PER_DAY - 12))]
    rows.append((at(10 * SECONDS_PER_DAY), line(5 * SECONDS_PER_DAY + 499)))
    lines_df = make_df(spark, "received_at timestamp_ntz, raw string", rows)
    state_dir = tmp_path / "state"
    incremental.apply_deliveries(
        lines_df.filter("day(received_at) = 10"), str(state_dir)
    )
    # Corrupt the unaffected day partitions so that the job fails if it reads them.
    for table in ("reports", "changes"):
        for partition_dir in sorted((state_dir / "batch=0" / table).glob("day=*"))[2:5]:
            write_text(partition_dir / "part-broken.parquet", ["not Parquet"])
    incremental.apply_deliveries(lines_df, str(state_dir))

    store = BatchStore(spark, str(state_dir))
    days = sorted(incremental.CHANGES.days(store, 1))
    clean_df = current_matches(incremental.CHANGES.read(store, 1, [*days[:2], days[5]]))
    expected_lines = [
        *map(line, range(SECONDS_PER_DAY - 12, SECONDS_PER_DAY + 10, 4)),
        *other_lines[:2],
        line(5 * SECONDS_PER_DAY + 499),
    ]
    assert collect_sorted_rows(clean_df, "raw") == [
        (raw,) for raw in sorted(expected_lines)
    ]
