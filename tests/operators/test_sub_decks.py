"""Tests for exact per-cell aggregation of sub-deck matchups. All decks are synthetic."""

import random
import re

import pytest

from deckmeet.operators import edge_cells, sub_decks
from deckmeet.operators.deck_counts import (
    DeckTables,
    count_deck_pairs,
    count_decks_from_pairs,
)
from deckmeet.operators.graph import build_graph
from deckmeet.operators.matches import deck_matches
from deckmeet.operators.report import build_sub_deck_report
from deckmeet.plans import exports
from deckmeet.sources.lines import read_lines
from tests.builders import DECK_A, DECK_C, make_archive_df, line, match, write_tables
from tests.operators.test_graph import reference_graph
from tests.support import collect_sorted_rows


def test_shuffles_deck_pairs_instead_of_exploded_matchups(spark, capsys):
    build_graph(
        deck_matches(make_archive_df(spark, [match()])), min_size=6
    ).edges.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]",
        re.sub(r"#\d+L?", "", capsys.readouterr().out),
    )
    assert {"deck", "rival"} <= set(shuffle_inputs[-1].split(", "))


def test_graph_matches_reference_with_many_cells_and_small_batches(spark, monkeypatch):
    monkeypatch.setattr(sub_decks, "_FEWEST_PAIRS_PER_CELL", 1)
    monkeypatch.setattr(edge_cells, "_MEETINGS_AT_ONCE", 50)
    rng = random.Random(2)
    cards = [
        "00",
        "0a",
        "0A",
        "a;",
        " \n",
        "\0\0",
        "é0",
        "￿0",
        "\U0001f600x",
        "zz",
        "z\0",
    ]
    decks = ["".join(rng.choices(cards, k=8)) for _ in range(15)]
    matches = [match(*rng.choices(decks, k=2), rng.randrange(3)) for _ in range(120)]
    graph = build_graph(deck_matches(make_archive_df(spark, matches)), min_size=6)
    assert collect_sorted_rows(graph.as_rows()) == reference_graph(matches, min_size=6)


@pytest.mark.parametrize("count", [2**23 - 1, 2**23, 2**40])
def test_edges_preserve_large_counts(spark, count):
    pairs_df = count_deck_pairs(
        deck_matches(make_archive_df(spark, [match(DECK_A, DECK_C)])),
        weight=f"{count}L",
    )
    report_df = build_sub_deck_report(
        DeckTables(count_decks_from_pairs(pairs_df), pairs_df), min_size=7
    )
    assert (
        collect_sorted_rows(report_df, "count", "wins", "count_source", "count_target")
        == [(count,) * 4] * 65
    )


def test_feed_export_writes_gzip_files_with_bounded_line_counts(spark, tmp_path):
    lines = [line(seconds) for seconds in range(25_000)]
    table_dir = write_tables(tmp_path, {"match_lines": [{"raw": raw} for raw in lines]})
    exported_df = read_lines(spark, exports.export_match_files(spark, table_dir))
    assert [file[-3:] for file in exported_df.inputFiles()] == [".gz", ".gz"]
    assert collect_sorted_rows(exported_df) == [(raw,) for raw in lines]
