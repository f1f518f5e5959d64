"""Small edge-case tables for tests. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from tests.builders import ABSENT, DECK_A, DECK_B, DECK_C, START_TIME, at, line

POPULAR_DECKS = [
    DECK_A,
    DECK_B,
    DECK_C,
    "0706050403020100",
    "0000020304050607",
    "0a0A020304050607",
    "1111111111111111",
    "0010001e10203040",
    "é😀￮é;1\n2 3040506",
]
TAGS = [
    "#P1",
    "#P2",
    "#p1",
    " #P1",
    "#É",
    "😀",
    "￮",
    "",
    "null",
    None,
    *(f"#Q{n}" for n in range(12)),
]

# Start of daylight saving time in the test session's time zone.
DST_START_SECONDS = (datetime(2024, 3, 10, 2) - START_TIME).total_seconds()
PRE_EPOCH_SECONDS = (datetime(1969, 12, 31, 23, 59, 50) - START_TIME).total_seconds()
HOLDOUT_START_SECONDS = (datetime(2025, 3, 24) - START_TIME).total_seconds()


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        "match_lines": _make_match_lines(rng),
        "match_archive": _make_archive_rows(rng),
        "node_lines": _make_node_lines(rng),
        "edge_lines": _make_edge_lines(rng),
        "report_lines": _make_report_lines(rng),
        "job_logs": _make_job_logs(),
        "job_metrics": _make_job_metrics(rng),
    }


def _make_deck(rng: random.Random) -> str:
    if rng.random() < 0.8:
        return rng.choice(POPULAR_DECKS)
    return "".join(f"{card:02x}" for card in rng.sample(range(12), 8))


def _make_match_lines(rng: random.Random) -> list[tuple]:
    player = {"utag": "#F", "deck": DECK_A}
    mistyped_fields = {
        "trophies": "many",
        "exp": 2.5,
        "league": 2**31,
        "strength": "NaN",
        "elixir": 3,
        "evo": 12,
        "ctag": [1],
    }
    edge_case_winners = (None, "x", "1", "1.9", -1.9, True, False, [1], {}, 2)
    invalid_times = (
        "24:00:00Z",
        "23:59:60Z",
        "01:00:00+01:00",
        "01:00:00Z\n",
        "01:00:00.Z",
    )
    lines = [
        *(
            "",
            " \t",
            "42",
            "null",
            '"ok"',
            "[]",
            "{}",
            '{"a":',
            "{'date': 1}",
            '{"a": NaN}',
            '{"a": 1,}',
            '{"a": 01}',
        ),
        f"[{line()}]",
        f" {line(100)} \r",
        line(110)[:-1],
        *(line(200, **{key: ABSENT}) for key in ("date", "round", "winner", "players")),
        *(line(200 + n, winner=ABSENT, Winner=0) for n in range(2)),
        *(
            line(300, players=value)
            for value in (
                None,
                player,
                [player],
                [player, 1],
                [player, None],
                [player, {"utag": "#G"}],
            )
        ),
        *(
            line(310 + n, players=[player, player, extra])
            for n, extra in enumerate((player, 7))
        ),
        *(
            line(400, decks=(DECK_A, deck))
            for deck in (None, "", DECK_A[:14], DECK_A + "0")
        ),
        *(
            line(400, decks=(DECK_A, deck))
            for deck in ([DECK_A[:12]], {"a": "12345678"})
        ),
        line(410, decks=(DECK_A, 1234567890123456)),
        line(420, decks=("[0123456789abcd]", "{0123456789abcd}")),
        *(
            line(500 + 10 * n, winner=winner)
            for n, winner in enumerate(edge_case_winners)
        ),
        *(line(700, round=round_no) for round_no in (None, "0", "2", 1.5, "true")),
        *(
            line(800, tags=(tag, "#P2"))
            for tag in (None, 17, 1.5, True, [1], {"a": 1}, "[1]")
        ),
        *(
            line(date=date)
            for date in (
                None,
                5,
                "2024-01-01",
                "2024-01-01 00:00:00",
                "2023-02-29T00:00:00Z",
            )
        ),
        *(line(date=f"2024-01-01T{time}") for time in invalid_times),
        *(
            line(date=f"2024-02-29T10:00:0{sec}Z")
            for sec in ("0.000000999", "3.000000001", "3.000001", "6.1234567890")
        ),
        line(
            900,
            game=5,
            mode=None,
            type="duel",
            extra={"é": [1]},
            players=[player | mistyped_fields, player | {"score": -3}],
        ),
    ]
    seconds = 3000.0
    for _ in range(400):
        seconds += rng.choice([0, 1, 2, 3, 3, 2.999])
        lines.append(
            line(
                seconds,
                rng.sample(["#STUCK", "#P1"], 2),
                (_make_deck(rng), DECK_A),
                winner=rng.randrange(3),
            )
        )
    for _ in range(500):
        seconds = (
            rng.choice([890, 86390, DST_START_SECONDS - 10, PRE_EPOCH_SECONDS])
            + rng.randrange(40) / 2
        )
        decks = (_make_deck(rng), _make_deck(rng))
        lines.append(
            line(
                seconds, rng.choices(TAGS[:10], k=2), decks, winner=rng.randrange(-1, 3)
            )
        )
    lines += [
        *rng.sample(lines, 80),
        *[line(50)] * 60,
        json.dumps(json.loads(line(50)), sort_keys=True),
    ]
    rng.shuffle(lines)
    received_times = (
        at(DST_START_SECONDS)
        + timedelta(days=rng.choice([0, 1, 3]), minutes=rng.randrange(90))
        for _ in lines
    )
    return [
        (7 * n - 100, TAGS[n % 10], *row)
        for n, row in enumerate(zip(received_times, lines, strict=True))
    ]


def _make_archive_rows(rng: random.Random) -> list[dict]:
    def make_player(tag: str | None, deck: str | None) -> dict:
        return {
            "utag": tag,
            "deck": deck,
            "ctag": rng.choice([None, "#C1", "#C2"]),
            "trophies": rng.choice([None, -50, 0, 100, 1000, 1000, 1999, 2**31 - 1]),
            "league": rng.choice([None, -1, 1, 2]),
            "strength": rng.choice([None, 11.5, float("nan"), float("inf")]),
        }

    rows = []
    for _ in range(700):
        tags = rng.sample(
            ["#HOUSE" if rng.random() < 0.6 else rng.choice(TAGS), rng.choice(TAGS)], 2
        )
        rows.append([make_player(tag, _make_deck(rng)) for tag in tags])
    deck_chain = [
        "".join(f"{card:02x}" for card in range(start, start + 8))
        for start in range(100, 140)
    ]
    rows += [
        [make_player(f"#L{n:02}", deck), make_player(f"#L{n + 1:02}", DECK_C)]
        for n, deck in enumerate(deck_chain)
    ]
    player = make_player("#P1", DECK_A)
    rows += [
        None,
        [],
        [player],
        [player] * 4,
        [player, None],
        [player, make_player("#P2", None)],
        [player, make_player("#P2", "00")],
    ]
    time_offsets = [
        890,
        DST_START_SECONDS - 1800,
        DST_START_SECONDS,
        DST_START_SECONDS + 86400,
        PRE_EPOCH_SECONDS,
    ]
    time_offsets += [HOLDOUT_START_SECONDS - 10, HOLDOUT_START_SECONDS + 3590]
    return [
        {
            "match_id": 5000 - 3 * n,
            "played_at": at(rng.choice(time_offsets) + rng.randrange(40) / 2),
            "game_mode": (
                rng.choice(["open", "open", "open", "Fête", "unknown", None, ""])
                if n
                else "played once"
            ),
            "round_no": rng.choice([0, 0, 0, 1, None]),
            "winner": rng.choice([0, 0, 1, 1, 1, 2, -1, None]),
            "players": players,
        }
        for n, players in enumerate(rows)
    ]


def _make_node_lines(rng: random.Random) -> list[tuple]:
    names = [DECK_A, DECK_B, DECK_C, DECK_A + "0", "0010", "1e10", " 0010", "", "x"]
    rows = [
        (run_id, f"{name};{rng.choice([0, 9, 10, 201])};1")
        for run_id in (1, -2)
        for name in names
        for _ in range(2)
    ]
    edge_cases = ["", ";", "aa", "aa;10", "aa;10;", "aa;n/a;1", "aa;-10;1", "aa; 10;1"]
    edge_cases += ["bb;12;n/a", "cc;012;;x", "dd;11;2;x", "e%3B;12;3;percent-encoded"]
    edge_cases += [f"ff;{2**63};1", f"gg;{'0' * 30}12;{2**63}"]
    return [
        *rows,
        *((1, text) for text in edge_cases),
        (2**40, f"{DECK_A};4000000000;7"),
        (3, ""),
    ]


def _make_edge_lines(rng: random.Random) -> list[tuple]:
    names = [DECK_A, DECK_B, DECK_C, "0010", "1e10", "", "bb", "cc", "unknown"]
    rows = [
        (
            rng.choice([1, -2]),
            f"{rng.choice(names)};{rng.choice(names)};{rng.randrange(9)};1",
        )
        for _ in range(90)
    ]
    edge_cases = [
        "",
        ";;;",
        "bb;cc;1",
        "bb;cc;1;",
        "bb;cc;n/a;1",
        "bb;cc;1;n/a",
        "bb;cc;1.0;1",
        "bb;cc;3;2;x;;",
    ]
    edge_cases += [
        f"bb;cc;{2**63};1",
        f"bb;cc;1;{2**63}",
        "e%3B;gg;1;1;percent-encoded",
    ]
    return [
        *rows,
        *((1, text) for text in edge_cases),
        (2**40, f"{DECK_A};{DECK_A};2000000000;3"),
        (4, "aa;bb;1;1"),
    ]


def _make_report_lines(rng: random.Random) -> list[tuple]:
    def make_line(count: object, prediction: object) -> str:
        return f"0010;1e10;{count};0;10;10;{prediction}"

    random_lines = [
        make_line(count := rng.randrange(9), f"{count * rng.random() + 0.5:.2f}")
        for _ in range(80)
    ]
    edge_cases = [
        make_line(1, 1),
        make_line(3, "3.00"),
        make_line(0, "0.99"),
        make_line(7, "2.99;x"),
        '"a;b;2;x;;;6.5',
    ]
    malformed_lines = [
        "",
        make_line("n/a", 1),
        make_line(1, ""),
        make_line(1, "1."),
        make_line(1, "1e3"),
        make_line(-1, 1),
        make_line(" 1", 1),
    ]
    reports = {
        1: random_lines + edge_cases + malformed_lines,
        2: [make_line(count, "0.10") for count in range(12)],
        3: [make_line(3, f"{n / 7:.2f}") for n in range(12)],
        4: malformed_lines,
        -5: [make_line(1, "0.50")],
        2**40: random_lines[:12],
    }
    return [(report_id, text) for report_id, lines in reports.items() for text in lines]


def _make_job_logs() -> list[tuple]:
    counters = "Map input records=12\nMap input records=99\nReduce shuffle bytes=40\nCPU time spent (ms)=7\n"
    job_log = f">>> Starting Job: Nodes & Edges [é]  \n{counters}"
    return [
        ("bench_2M_7.log", f"Map output records=5\n{job_log}{job_log}"),
        ("bench_2M_7_NoCombiner.log", job_log.replace("\n", "\r\n")),
        (
            "bench_50k_8-mask.log",
            '>>> Starting Job:\n\n  Stats; "late" \nMap input records=x\nMap input records=3',
        ),
        ("bench.log_1k_+08_x_nocombine.log", f"{job_log}>>> Starting Job:"),
        ("_hidden__6.log", job_log),
        (".log", ">>> Starting Job:>>> Starting Job: \t\n"),
        (
            "../up a+b%20:[1]*_été_6.log",
            f"{job_log}Total time spent by all maps in occupied slots (ms)=9",
        ),
        ("notes.log", job_log.lower()),
        ("huge_3k_8.log", job_log.replace("(ms)=7", f"(ms)={2**63}")),
        ("empty_1k_8.log", ""),
        ("bench_1k_8.LOG", job_log),
        ("bench_1k_8.log.bak", job_log),
    ]


def _make_job_metrics(rng: random.Random) -> list[tuple]:
    files = [
        "bench_2M_7.log",
        "bench_2m_7.log",
        "empty_1k_8.log",
        "a_MASK.log",
        "b_Recurcif.log",
        "recurcif_mask",
        "",
    ]
    size_labels = [
        "50k",
        " 1.5M ",
        "1.2345K",
        "0.29k",
        "40000",
        "1.5",
        "whole",
        "",
        None,
        'a;"b"\nc',
    ]
    job_names = [
        "Data Cleaning",
        "nodes & edges",
        "Nodes & Edges [x]",
        "Data Cleaning, Nodes & Edges",
        "#1",
        "",
        None,
    ]
    rows = [
        (
            rng.choice(files),
            rng.choice(size_labels),
            rng.choice([8, 8, 6, 0, None]),
            rng.choice(["ON", "ON", "OFF", "on", None]),
            rng.choice(job_names),
            *(
                rng.choice([None, 0, 10, 20, 30, 500, 7000, 2**53 + 1])
                for _ in range(6)
            ),
        )
        for _ in range(400)
    ]
    return [*rows, *rows[:20], ("", *[None] * 10)]
