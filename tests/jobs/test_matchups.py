"""End-to-end tests for the matchups job: outputs, stages, failure recovery and invalid usage."""

import gzip

import pytest

from deckmeet.cli import main
from deckmeet.jobs import matchups
from tests.builders import ABSENT, DECK_A, DECK_B, DECK_C, line, write_text
from tests.support import collect_sorted_rows, read_part_lines

GAMES = [(DECK_A, DECK_B, 0)] * 6 + [(DECK_B, DECK_A, 0)] * 4
GAMES += [(DECK_A, DECK_B, 2), (DECK_A, DECK_A, 0), (DECK_A, DECK_C, 1)]
CLEAN_LINES = [
    line(60 * index, decks=decks, winner=winner)
    for index, (*decks, winner) in enumerate(GAMES)
]
# Synthetic duplicates and malformed lines.
DIRTY_LINES = [
    CLEAN_LINES[0],
    line(2, tags=("#P2", "#P1")),
    "",
    '{"date":',
    line(round=ABSENT),
    line(decks=("00", "01")),
]
EXPECTED_REPORT = [
    f"{DECK_A};{DECK_A};1;0;14;14;7.54",
    f"{DECK_A};{DECK_B};11;6;14;11;5.92",
]


@pytest.fixture
def feed(tmp_path):
    """Create an input directory with one uncompressed file and one gzipped file."""
    write_text(tmp_path / "feed" / "plain.json", CLEAN_LINES[:5] + DIRTY_LINES)
    (tmp_path / "feed" / "packed.json.gz").write_bytes(
        gzip.compress("\n".join(CLEAN_LINES[5:]).encode())
    )
    return str(tmp_path / "feed")


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_restart_skips_completed_stages_and_reruns_partial_stage(
    spark, feed, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"

    def fail_after_partial_write(graph, folder):
        write_text(output_dir / "graph" / "nodes" / "part-0.txt", [f"{DECK_A};999;999"])
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(matchups, "write_graph", fail_after_partial_write)
        matchups.run(spark, feed, str(output_dir))
    assert not (output_dir / "final").exists()
    with pytest.raises(FileNotFoundError, match="has not finished"):
        matchups.run(spark, feed, str(output_dir), stage="stats")

    clean_stage_mtimes = get_file_mtimes(output_dir / "clean")
    matchups.run(spark, feed, str(output_dir))
    assert get_file_mtimes(output_dir / "clean") == clean_stage_mtimes
    assert sorted(read_part_lines(output_dir / "final")) == EXPECTED_REPORT

    completed_run_mtimes = get_file_mtimes(output_dir)
    matchups.run(spark, feed, str(output_dir))
    with pytest.raises(ValueError, match="another output folder"):
        matchups.run(spark, feed, str(output_dir), matchups.Settings(min_size=7))
    assert get_file_mtimes(output_dir) == completed_run_mtimes


def test_staged_run_matches_report_built_from_raw(spark, feed, tmp_path):
    output_dir = str(tmp_path / "output")
    settings = matchups.Settings(min_size=6)
    matchups.run(spark, feed, output_dir, stage="clean")
    matchups.run(spark, "no longer needed", output_dir, settings, stage="graph")
    matchups.run(spark, "no longer needed", output_dir, stage="stats")
    assert collect_sorted_rows(
        matchups.read_run_report(spark, output_dir)
    ) == collect_sorted_rows(matchups.build_report_from_raw(spark, feed, settings))


def test_rejections_are_counted_when_nothing_is_accepted(spark, tmp_path):
    feed_path = write_text(tmp_path / "feed.json", ["", line(decks=(DECK_A, "00" * 8))])
    matchups.run(
        spark,
        feed_path,
        str(tmp_path / "output"),
        matchups.Settings(distinct_cards=True),
        stage="clean",
    )
    counts = matchups.read_rejected_counts(spark, str(tmp_path / "output"))
    assert {reason: n for reason, n in counts.items() if n} == {
        "INVALID_JSON": 1,
        "INVALID_DECK_DUPLICATE": 1,
    }
