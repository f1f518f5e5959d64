"""Test queries on small synthetic tables against hand-computed results, independent of the library's SQL."""

import math
import random

import pytest

from deckmeet.analytics.feed_quality import estimate_coverage
from deckmeet.analytics.network import count_cycles
from deckmeet.analytics.pairing import fit_observed_vs_expected
from deckmeet.analytics.seasons import (
    compute_card_usage_shifts,
    correlate_season_residuals,
)
from deckmeet.operators.matches import deck_matches
from tests.builders import (
    DECK_A,
    DECK_B,
    DECK_C,
    START_TIME,
    make_archive_df,
    make_df,
    line,
    match,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows

GRAPH, CLEANING = "Nodes & Edges", "Data Cleaning"
RARE = "2021222324252627"
RARER = "3031323334353637"

# Columns: log, dataset, minimum size, combiner, job, map input, map output, combine output, bytes, CPU and total time.
METRICS = [
    ("a.log", "1.5K", 8, "ON", f"{GRAPH} [x]", 100, 300, 120, 60, 30, 10),
    ("a.log", "1.5K", 8, "ON", GRAPH.upper(), 100, 300, 0, 40, 50, 20),
    ("a.log", "1.5K", 8, "ON", GRAPH, 100, 330, None, 0, 99, None),
    ("b.log", "1.5K", 8, "OFF", GRAPH, 100, 310, 7, 200, 20, 40),
    ("b.log", "whole", 8, "OFF", CLEANING, 5, None, 1, 1, 1, 7),
    ("b.log", " 40 ", 8, "ON", CLEANING, None, 1, 1, 1, 1, 9),
    ("b.log", "1.5K", 8, "on", GRAPH, 100, 1, 1, 1, 1, 1),
    ("b.log", "1.5K", 8, "ON", None, 100, 1, 1, 1, 1, 1),
    ("MASK_recurcif.log", "1M", 6, "ON", GRAPH, 9, 1, 1, 1, 1, 100),
    ("mask.log", "1M", 6, "ON", GRAPH, 9, 1, 1, 1, 1, 200),
    ("mask.log", "1M", 6, "ON", GRAPH.lower(), 9, 1, 1, 1, 1, 999),
    ("Recurcif.log", "1M", 6, "ON", GRAPH, 9, 1, 1, 1, 1, 400),
    ("Recurcif.log", "1M", 6, "ON", GRAPH, 10, 1, 1, 1, 1, None),
    ("other.log", "1M", 6, "ON", GRAPH, 11, 1, 1, 1, 1, 1),
]

# Run 1 is valid. Run 2 has a truncated node line and edge line, a duplicate node, and an edge with no target node.
NODES = [
    (1, f"{DECK_A};3;1"),
    (1, f"{DECK_C};1;1"),
    *[(2, f"{DECK_A};1;0")] * 2,
    (2, f"{DECK_B};5;0"),
    (2, "c;1"),
]
EDGES = [
    (1, f"{DECK_A};{DECK_A};1;0"),
    *((run, f"{DECK_A};{DECK_C};1;0") for run in (1, 2, 2)),
    (2, "a;b;1"),
]

LOG = f"""
>>> Starting Job: {GRAPH} [Combiner=ON, MinSize=7]
Map input records=2 Map output records=166
>>> Starting Job: {GRAPH} [Combiner=OFF, MinSize=7]
Map input records=2 Combine output records=1
>>> Starting Job: {GRAPH} [Combiner=OFF, MinSize=9]
"""

# Twenty matches: A has 20 appearances and 6 wins, C has 10 and 7, and two rare decks appear 5 times each.
MATCHES = [
    *[match(DECK_A, DECK_C, winner=1)] * 7,
    *[match(DECK_C, DECK_A, winner=1)] * 3,
    *[match(DECK_A, DECK_A)] * 3,
    *[match(RARE, DECK_A), match(RARER, DECK_A)] * 2,
    *[match(RARE, RARER)] * 3,
]
EXPECTED_DIVERSITY = (40, 4, 0.5, 2**1.75)

EXPECTED_RESULTS = {
    "shuffle_rows_pivot": [
        (GRAPH, 100, 310.0, (120 + 300 + 330) / 3),
        (CLEANING, 5, None, None),
    ],
    "slot_time_pivot": [
        (GRAPH, "1.5K", 1500, 40.0, 15.0),
        (CLEANING, "whole", None, 7.0, None),
        (CLEANING, " 40 ", 40, None, 9.0),
    ],
    "variant_time_pivot": [(9, 150.0, 400.0), (10, None, None)],
    "combiner_effect": [("1.5K", 8, 2, 1, 50 / 200, 40 / 20)],
    "audit_graph_files": [(1, 0, 0, 0, 0, 0, 0), (2, 1, 1, 1, 1, 2, 1)],
    "compare_graph_runs": [
        (2, 1, "node", DECK_A, "", "changed", 2, 0, 3, 1),
        (2, 1, "node", DECK_B, "", "added", 5, 0, None, None),
        (2, 1, "node", DECK_C, "", "removed", None, None, 1, 1),
        (2, 1, "edge", DECK_A, DECK_A, "removed", None, None, 1, 0),
        (2, 1, "edge", DECK_A, DECK_C, "changed", 2, 0, 1, 0),
    ],
    "audit_job_counters": [
        ("a_1k_7.log", 3, f"{GRAPH} [Combiner=OFF, MinSize=9]", "NO_COUNTERS"),
        *(
            ("a_1k_7.log", 2, f"{GRAPH} [Combiner=OFF, MinSize=7]", finding)
            for finding in (
                "NO_OUTPUT",
                "COMBINED_AGAIN",
                "WRONG_SETTINGS",
                "WRONG_FAN_OUT",
            )
        ),
    ],
    # Observed vs. expected counts for pairs of A, C and rare (R): AA 3 vs. 5, AC 10 vs. 5, AR 4 vs. 5, CC 0 vs. 1.25,
    # CR 0 vs. 2.5 and RR 3 vs. 1.25.
    "matchup_chi_square": [
        ("open", 20, 3, 4 / 5 + 25 / 5 + 1 / 5 + 1.25 + 2.5 + 1.75**2 / 1.25, 3)
    ],
    # The (expected, observed) points are (5, 3), (5, 10) and (1.25, 0).
    "unbiased_matchup_fit": [
        ("open", 2, 3, 2, 16.25 / math.sqrt(9.375 * 158 / 3), 6.5 / 3.75, -6.5 / 3)
    ],
    "surprising_matchups": [
        (1, DECK_A, DECK_C, 10, 5.0, math.sqrt(5)),
        (2, DECK_A, DECK_A, 3, 5.0, -2 / math.sqrt(5)),
    ],
    "best_counter_decks": [(DECK_A, 1, DECK_C, 10, 7, 8 / 12)],
    "closed_archetypes": [(DECK_A, 8, 20, 6), (DECK_C, 8, 10, 7)],
    "deck_diversity": [
        (*group, -1, *EXPECTED_DIVERSITY)
        for group in (("league", "open"), ("mode", "open"), ("all", ""))
    ],
    "card_pair_synergy": [
        (f"{prefix}{first}", f"{prefix}{second}", seats, wins, 40 / seats, 1.0)
        for prefix, seats, wins in ((0, 20, 6), (1, 10, 7))
        for second in range(8)
        for first in range(second)
    ],
}


@pytest.fixture(scope="module")
def table_dir(spark, tmp_path_factory):
    archive_rows = [
        {"match_id": match_id, **row} for match_id, row in enumerate(MATCHES)
    ]
    tables = {
        "job_metrics": METRICS,
        "node_lines": NODES,
        "edge_lines": EDGES,
        "match_archive": archive_rows,
    }
    return write_tables(
        tmp_path_factory.mktemp("tables"), tables | {"job_logs": [("a_1k_7.log", LOG)]}
    )


def test_random_pairing_fits_with_slope_one_and_intercept_zero(spark):
    rng = random.Random(1)
    decks = [f"{i:02d}" * 8 for i in range(60)]
    rows = [
        match(*rng.choices(decks, [1 / rank for rank in range(1, 61)], k=2))
        for _ in range(20_000)
    ]
    fits_df = fit_observed_vs_expected(
        make_archive_df(spark, [*rows, match() | {"game_mode": "lone"}])
    )
    assert collect_sorted_rows(fits_df, "game_mode", "decks", "slope", "intercept") == [
        ("lone", 0, None, None),
        ("open", 60, pytest.approx(1, abs=0.03), pytest.approx(0, abs=0.3)),
    ]


@pytest.mark.parametrize("list_length", [1, 1000])
def test_five_decks_that_each_beat_the_next_two_form_five_cycles(spark, list_length):
    decks = [f"{i:02d}" * 8 for i in range(5)]
    rows = [
        match(decks[i], decks[(i + offset) % 5]) for i in range(5) for offset in (1, 2)
    ] * 3
    counts_df = count_cycles(make_archive_df(spark, rows), list_length=list_length)
    assert collect_sorted_rows(counts_df) == [(deck, 6, 3) for deck in decks]


def test_day_with_largest_card_usage_shift_ranks_first(spark):
    rows = [
        match(deck, deck, seconds=86_400 * day)
        for day, deck in enumerate([DECK_A, DECK_A, DECK_C, DECK_C])
    ]
    shifts = collect_sorted_rows(
        compute_card_usage_shifts(make_archive_df(spark, rows)),
        "matches_before",
        "chi_square",
        "position",
    )
    assert_same_rows(shifts, [(1, 64 / 3, 2), (2, 64.0, 1), (3, 64 / 3, 3)])


def test_repeated_or_reversed_season_residuals_are_perfectly_correlated(spark):
    mirror_matches = [match(DECK_A, DECK_A), match(DECK_C, DECK_C)] * 5
    cross_matches = [match(DECK_A, DECK_C)] * 10

    def make_season_df(**rows_by_mode):
        return deck_matches(
            make_archive_df(
                spark,
                [
                    row | {"game_mode": mode}
                    for mode in rows_by_mode
                    for row in rows_by_mode[mode]
                ],
            )
        )

    old_df = make_season_df(
        fair=mirror_matches,
        gone=mirror_matches,
        repeats=mirror_matches,
        reverses=mirror_matches,
    )
    new_df = make_season_df(
        fair=mirror_matches + cross_matches,
        repeats=mirror_matches * 3,
        reverses=cross_matches,
    )
    expected = [("fair", 10, 20, 2, 3, None), ("gone", 10, 0, 0, 0, None)]
    expected += [("repeats", 10, 30, 2, 3, 1.0), ("reverses", 10, 10, 2, 3, -1.0)]
    assert_same_rows(
        collect_sorted_rows(correlate_season_residuals(old_df, new_df)), expected
    )


def test_coverage_deduplicates_reports_per_player_and_uses_date_and_mode_of_retained_record(
    spark,
):
    midnight, swapped_tags = 86_400, ("#P2", "#P1")
    reports = [
        ("#P1", line(midnight - 1, mode="open")),
        ("#P2", line(midnight + 2, tags=swapped_tags, mode="other")),
    ]
    reports += [("#P1", line(seconds, mode="open")) for seconds in (0, 0, 2, 4, 100)]
    reports += [
        ("#P2", line(200, mode="open")),
        ("#p1", line(300, mode="open")),
        (None, line(300, mode="open")),
    ]
    reports += [
        ("#P1", line(400, mode=7)),
        ("#P1", line(500, tags=("#P1", "#P1"))),
        ("#P2", "not JSON"),
    ]
    reports += [
        ("#P1", line(600, mode="")),
        ("#P2", line(600, mode="")),
        ("#P3", line(700, mode="")),
    ]
    assert collect_sorted_rows(
        estimate_coverage(make_df(spark, "reporter string, raw string", reports * 2))
    ) == [
        (START_TIME.date(), "", 2, 1, 0, 2.0, 1.0),
        (START_TIME.date(), "open", 6, 1, 4, 9.0, 6 / 9),
        (START_TIME.date(), "unknown", 1, 0, 1, None, None),
    ]


def test_coverage_estimate_accounts_for_unreported_matches(spark):
    rng = random.Random(3)
    reports = [
        (tag, line(10 * i))
        for i in range(4000)
        for tag in ("#P1", "#P2")
        if rng.random() < 0.4
    ]
    (estimate,) = estimate_coverage(
        make_df(spark, "reporter string, raw string", reports)
    ).collect()
    assert (estimate.estimated_matches, estimate.coverage) == pytest.approx(
        (4000, 1 - 0.6**2), rel=0.05
    )
