"""Tests that any archetype round-trips through graph and report files. All decks are synthetic."""

import gzip
from hypothesis import strategies as st

from deckmeet.jobs import matchups
from deckmeet.operators.graph import Graph
from tests.builders import DECK_A, line, write_text
from tests.support import collect_sorted_rows, read_part_lines

SPECIAL_STRINGS = [
    ";",
    "\n",
    "\r",
    "%",
    "%3B",
    "%25",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    chr(0xFDD0),
    "\\",
    "\0",
]
DECK_STRATEGY = st.lists(
    st.sampled_from(SPECIAL_STRINGS) | st.characters(codec="utf-8"),
    min_size=16,
    max_size=16,
).map("".join)
METRIC_EXPRS = (
    "2L AS count",
    "1L AS wins",
    "3L AS count_source",
    "4L AS count_target",
    "0.5D AS prediction",
)


def get_field_counts(folder):
    return {len(text.split(";")) for text in read_part_lines(folder)}


def test_matchups_report_escapes_special_characters_in_decks(spark, tmp_path):
    deck = "%3001020304050;\n"
    output_dir = tmp_path / "output"
    feed_path = write_text(
        tmp_path / "feed",
        [line(10 * index, decks=(deck, DECK_A)) for index in range(12)],
    )
    matchups.run(spark, feed_path, str(output_dir))
    assert read_part_lines(output_dir / "final") == [
        f"%253001020304050%3B%0A;{DECK_A};12;12;12;12;6.00"
    ]
    assert collect_sorted_rows(matchups.read_run_report(spark, str(output_dir))) == [
        (8, deck, DECK_A, 12, 12, 12, 12, 6.0)
    ]
