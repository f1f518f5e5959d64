"""Tests for the graph, report and predictions, using worked examples and a brute-force reference."""

import gzip
import random
from collections import Counter
from itertools import combinations, product
from pathlib import Path
from urllib.parse import urlparse

import pytest

from deckmeet.functions.decks import archetype_sizes_from
from deckmeet.functions.statistics import prediction
from deckmeet.operators.deck_counts import build_deck_tables
from deckmeet.operators.graph import build_graph, merge_graphs
from deckmeet.operators.matches import deck_matches
from deckmeet.operators.report import build_graph_report, build_sub_deck_report
from deckmeet.plans.graphs import build_archetype_graph
from tests.builders import (
    DECK_A,
    DECK_B,
    DECK_C,
    make_archive_df,
    make_df,
    match,
    write_tables,
)
from tests.support import collect_sorted_rows

THIRTEEN_MATCHES = [
    *[match(DECK_A, DECK_B, 0)] * 6,
    *[match(DECK_B, "0706050403020100", 0)] * 4,
    match(DECK_A, DECK_B, 2),
    match(DECK_A, DECK_A, 0),
    match(DECK_A, DECK_C, 1),
]


def reference_graph(matches, min_size):
    """Compute node and edge counts and wins by enumerating every archetype and matchup in each match."""
    counts, wins = Counter(), Counter()
    for row in matches:
        decks = [
            sorted(player["deck"][i : i + 2] for i in range(0, 16, 2))
            for player in row["players"]
        ]
        for size in range(min_size, 9):
            first, second = (
                ["".join(subset) for subset in combinations(cards, size)]
                for cards in decks
            )
            occurrences = [
                (("node", size, a, ""), seat)
                for seat, side in enumerate((first, second))
                for a in side
            ]
            occurrences += [
                (("edge", size, min(a, b), max(a, b)), int(a >= b))
                for a, b in product(first, second)
            ]
            counts.update(key for key, _ in occurrences)
            wins.update(key for key, seat in occurrences if seat == row["winner"])
    return sorted((*key, count, wins[key]) for key, count in counts.items())


def test_full_deck_graph_matches_worked_example(spark):
    graph = build_graph(deck_matches(make_archive_df(spark, THIRTEEN_MATCHES)))
    assert collect_sorted_rows(graph.nodes) == [
        (8, DECK_A, 14, 7),
        (8, DECK_B, 11, 4),
        (8, DECK_C, 1, 1),
    ]
    assert collect_sorted_rows(graph.edges) == [
        (8, DECK_A, DECK_A, 1, 0),
        (8, DECK_A, DECK_B, 11, 6),
        (8, DECK_A, DECK_C, 1, 0),
    ]
    assert collect_sorted_rows(build_graph_report(graph)) == [
        (8, DECK_A, DECK_A, 1, 0, 14, 14, 7.54),
        (8, DECK_A, DECK_B, 11, 6, 14, 11, 5.92),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_graph_matches_reference_for_all_archetype_sizes(spark):
    rng = random.Random(11)
    decks = [
        DECK_A,
        DECK_B,
        "00" * 8,
        *("".join(f"{rng.randrange(10):02}" for _ in range(8)) for _ in range(6)),
    ]
    matches = THIRTEEN_MATCHES + [
        match(*rng.choices(decks, k=2), rng.randrange(3)) for _ in range(30)
    ]
    graph = build_graph(deck_matches(make_archive_df(spark, matches)), min_size=1)
    assert collect_sorted_rows(graph.as_rows()) == reference_graph(matches, min_size=1)


def test_sub_deck_graph_is_written_as_gzipped_text(spark, tmp_path):
    graph_df = build_archetype_graph(
        spark, write_tables(tmp_path, {"match_archive": THIRTEEN_MATCHES})
    )
    compressed = b"".join(
        Path(urlparse(file).path).read_bytes() for file in graph_df.inputFiles()
    )
    expected = reference_graph(THIRTEEN_MATCHES, min_size=7)
    assert collect_sorted_rows(graph_df) == expected
    expected_lines = (
        ";".join(str(field) for field in row[2:] if field != "") for row in expected
    )
    assert sorted(gzip.decompress(compressed).decode().splitlines()) == sorted(
        expected_lines
    )


def test_pruning_before_pairing_matches_full_graph_report(spark):
    matches_df = deck_matches(make_archive_df(spark, THIRTEEN_MATCHES))
    expected_df = build_graph_report(build_graph(matches_df, min_size=5), min_count=12)
    assert collect_sorted_rows(
        build_sub_deck_report(build_deck_tables(matches_df), min_size=5, min_count=12)
    ) == collect_sorted_rows(expected_df)


def test_merged_partial_graphs_match_full_graph(spark):
    split_dfs = (make_archive_df(spark, THIRTEEN_MATCHES[start::2]) for start in (0, 1))
    merged = merge_graphs(*(build_graph(deck_matches(df)) for df in split_dfs))
    assert collect_sorted_rows(merged.as_rows()) == reference_graph(
        THIRTEEN_MATCHES, min_size=8
    )


@pytest.mark.parametrize("min_size", [0, 9])
def test_rejects_out_of_range_archetype_sizes(min_size):
    with pytest.raises(ValueError, match="between 1 and 8"):
        archetype_sizes_from(min_size)


def test_predictions_round_half_up_at_any_magnitude(spark):
    cases = [
        (1, 1, 8, 0.13),
        (1, 29, 200, 0.15),
        (1, 201, 200, 1.01),
        (2, 1, 3, 0.67),
        (199_999_999, 199_999_999, 400_000_000, 99_999_999.0),
        (10**11, 10**11 + 1, 8 * 10**11, 12_500_000_000.13),
    ]
    counts_df = make_df(
        spark, "a bigint, b bigint, total bigint", [case[:3] for case in cases]
    )
    assert (
        collect_sorted_rows(counts_df.selectExpr("*", prediction("a", "b", "total")))
        == cases
    )
