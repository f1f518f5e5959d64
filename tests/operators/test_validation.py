"""Tests for parsing and validation. All malformed lines are synthetic."""

import json
import random
import re
from datetime import datetime

from deckmeet.operators.validation import (
    parse_valid_reports,
    count_outcomes,
    explode_report_seats,
    validate_lines,
)
from tests.builders import ABSENT, DECK_A, line, make_lines_df
from tests.support import collect_sorted_rows

PLAYER = {"utag": "#P1", "deck": DECK_A}
DUPLICATE_CARD_DECK = "0000020304050607"

LINES_BY_OUTCOME = {
    "VALID": [
        line(),
        f" {line(extra=[1, {'a': None}])}\t",
        line(winner=None, round=None, tags=(None, None)),
        line(decks=("zzyyxxwwvvuuttss", DUPLICATE_CARD_DECK)),
        line(decks=(DECK_A, 1234567890123456)),
        line(decks=(DECK_A, "😀" * 16)),
    ],
    "INVALID_JSON": [
        "",
        "  ",
        '{"a":',
        line().replace('"', "'"),
        line(extra=float("nan")),
        line()[:-1] + ",}",
    ],
    "INVALID_FIELDS": [
        *("42", "null", "[1]", "{}", f"[{line()}]"),
        line(winner=ABSENT),
        line(winner=ABSENT, decks=(DECK_A, "00")),
        line(players=[PLAYER]),
        line(players=[PLAYER] * 3),
        line(players=PLAYER),
        line(players=[PLAYER, {"utag": "#P2"}]),
    ],
    "INVALID_DECK_SIZE": [
        *(
            line(decks=(DECK_A, deck))
            for deck in (DECK_A[:14], DECK_A + "0", None, {"a": "12345678"}, ["0" * 12])
        ),
        line(decks=(DECK_A, ""), date=None),
    ],
    "INVALID_DATE": [
        line(date=date)
        for date in (None, "2024-01-01", "2023-02-29T00:00:00Z", "2024-01-01T24:00:00Z")
    ],
}


def values(df, column):
    return [value for _, value in collect_sorted_rows(df, "line_id", column)]


def reference_validation_outcome(raw):
    """Return the outcome using Python's JSON parser, or None for trailing data, whose outcome is unspecified."""
    try:
        document = json.loads(raw)
    except json.JSONDecodeError as error:
        return None if error.msg == "Extra data" else "INVALID_JSON"
    match document:
        case {
            "date": date,
            "round": _,
            "winner": _,
            "players": [{"utag": _, "deck": a}, {"utag": _, "deck": b}],
        }:
            if not all(
                isinstance(deck, str | int) and len(str(deck)) == 16 for deck in (a, b)
            ):
                return "INVALID_DECK_SIZE"
            try:
                datetime.fromisoformat(
                    re.fullmatch(
                        r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d{1,9})?Z", date
                    )[1]
                )
            except (TypeError, ValueError):
                return "INVALID_DATE"
            return "VALID"
    return "INVALID_FIELDS"


def test_validation_reports_first_applicable_reason(spark):
    cases = [
        (raw, reason) for reason, lines in LINES_BY_OUTCOME.items() for raw in lines
    ]
    assert collect_sorted_rows(
        validate_lines(make_lines_df(spark, [raw for raw, _ in cases])), "raw", "reason"
    ) == sorted(cases)


def test_validation_matches_strict_parser_on_fuzzed_lines(spark):
    rng, lines = random.Random(9), []
    valid_line = line(
        extra={"list": [1.5e3, True, None, 'a\\"é'], "n": -10},
        players=[PLAYER | {"exp": 3}, PLAYER],
    )
    for _ in range(20_000):
        text = valid_line
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text))
            replacement = rng.choice(["", *"{}[]\",:\\0-.eE \t'/x"])
            num_removed = rng.choice([0, 1, 1, len(text)])
            text = text[:start] + replacement + text[start + num_removed :] or " "
        lines.append(text)
    expected = sorted(
        (raw, reason) for raw in lines if (reason := reference_validation_outcome(raw))
    )
    assert (
        collect_sorted_rows(
            validate_lines(make_lines_df(spark, [raw for raw, _ in expected])),
            "raw",
            "reason",
        )
        == expected
    )


def test_duplicate_cards_are_rejected_only_when_distinct_cards_is_set(spark):
    lines_df = make_lines_df(
        spark,
        [
            line(decks=(DECK_A, deck))
            for deck in (DUPLICATE_CARD_DECK, "0a0A020304050607")
        ],
    )
    assert values(validate_lines(lines_df), "reason") == ["VALID", "VALID"]
    assert values(validate_lines(lines_df, distinct_cards=True), "reason") == [
        "INVALID_DECK_DUPLICATE",
        "VALID",
    ]


def test_winner_is_coerced_to_an_integer(spark):
    cases = [
        (None, 0),
        ("x", 0),
        ("true", 0),
        ([1], 0),
        ("1", 1),
        ("1.9", 1),
        (True, 1),
        (1.9, 1),
        (-1.9, -1),
        (2, 2),
    ]
    reports_df = parse_valid_reports(
        make_lines_df(spark, [line(winner=raw_winner) for raw_winner, _ in cases])
    )
    assert values(reports_df, "winner") == [expected for _, expected in cases]


def test_extreme_values_do_not_fail_the_job(spark):
    extremes = [
        "1e999",
        '"1e999999999"',
        '"NaN"',
        "9" * 60,
        '"\\ud800"',
        "[" * 500 + "]" * 500,
    ]
    lines = [
        line(winner="?", round="?", tags=("?", "#P2")).replace('"?"', extreme)
        for extreme in extremes
    ]
    assert values(
        explode_report_seats(parse_valid_reports(make_lines_df(spark, lines))), "winner"
    ) == [0] * 2 * len(lines)


def test_tags_are_coerced_to_strings(spark):
    cases = [
        (" #a ", " #a "),
        (None, "null"),
        (False, "false"),
        (17, "17"),
        (1.0, "1.0"),
        ([1], ""),
        ("[1]", "[1]"),
    ]
    reports_df = parse_valid_reports(
        make_lines_df(spark, [line(tags=(raw_tag, "#P2")) for raw_tag, _ in cases])
    )
    assert values(reports_df, "utag0") == [expected for _, expected in cases]


def test_timestamps_are_truncated_to_microseconds_and_ignore_session_time_zone(spark):
    reports_df = parse_valid_reports(
        make_lines_df(spark, [line(date="2024-03-10T02:30:00.123456999Z")])
    )
    assert values(reports_df, "played_at") == [datetime(2024, 3, 10, 2, 30, 0, 123456)]


def test_type_mismatch_does_not_affect_other_fields(spark):
    mistyped_player = PLAYER | {
        "trophies": {"exp": 9},
        "exp": 4,
        "league": 2.0,
        "evo": 12,
        "strength": 11,
        "elixir": "1.5",
    }
    seats_df = explode_report_seats(
        parse_valid_reports(
            make_lines_df(
                spark, [line(players=[mistyped_player, PLAYER], game=1, mode="open")]
            )
        )
    )
    columns = (
        "seat",
        "won",
        "game",
        "game_mode",
        "trophies",
        "exp",
        "league",
        "evo",
        "strength",
        "elixir",
    )
    assert collect_sorted_rows(seats_df, *columns) == [
        (0, True, None, "open", None, 4, None, None, 11.0, None),
        (1, False, None, "open", None, None, None, None, None, None),
    ]


def test_count_outcomes_includes_zero_counts(spark):
    assert collect_sorted_rows(
        count_outcomes(make_lines_df(spark, [line(), line(), line(1), ""]))
    ) == [
        ("INVALID_DATE", 0, 0),
        ("INVALID_DECK_SIZE", 0, 0),
        ("INVALID_FIELDS", 0, 0),
        ("INVALID_JSON", 1, 1),
        ("VALID", 3, 2),
    ]


def test_floating_point_tags_use_shortest_double_representation(spark):
    tags = {
        "1.50": "1.5",
        "1e3": "1000.0",
        "1e7": "1.0E7",
        "0.0001": "1.0E-4",
        "10000000": "10000000",
    }
    lines_df = make_lines_df(
        spark, [line().replace('"#P1"', raw_tag) for raw_tag in tags]
    )
    assert values(parse_valid_reports(lines_df), "utag0") == list(tags.values())
