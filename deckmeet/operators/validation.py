"""Decoding and validating raw match lines.

Validation checks that a key is present, not that its value is meaningful: a ``null`` winner passes and
is read as seat 0. Lines are parsed inside the JVM, and malformed input never fails a job.
"""

from pyspark.sql import DataFrame

from deckmeet.functions import exprs, let
from deckmeet.functions.decks import DECK_LENGTH, has_duplicate_cards, sorted_deck
from deckmeet.functions.json_values import (
    CORRUPT_RECORD_FIELD,
    coerce_to_int,
    coerce_to_string,
    parse_strict_json,
    string_or_null,
)
from deckmeet.functions.text import digest
from deckmeet.functions.times import parse_iso_timestamp
from deckmeet.operators.frames import fill_missing_groups
from deckmeet.schemas import MATCH_LABELS, PLAYER_FIELDS, to_ddl

VALID = "VALID"
INVALID_JSON = "INVALID_JSON"
INVALID_FIELDS = "INVALID_FIELDS"
INVALID_DECK_SIZE = "INVALID_DECK_SIZE"
INVALID_DATE = "INVALID_DATE"
INVALID_DECK_DUPLICATE = "INVALID_DECK_DUPLICATE"

IS_VALID = f"reason = '{VALID}'"

# Maps each rejection reason to the condition that a decoded line must satisfy, in evaluation order.
CHECKS = {
    INVALID_JSON: "is_json",
    INVALID_FIELDS: "has_date AND player_count = 2 AND "
    + " AND ".join(
        f"{name} IS NOT NULL"
        for name in ("round_no", "winner", "utag0", "utag1", "deck0", "deck1")
    ),
    INVALID_DECK_SIZE: f"length(deck0) = {DECK_LENGTH} AND length(deck1) = {DECK_LENGTH}",
    INVALID_DATE: "played_at IS NOT NULL",
    INVALID_DECK_DUPLICATE: f"NOT ({has_duplicate_cards('deck0')} OR {has_duplicate_cards('deck1')})",
}

# The key shared by all reports of a match, regardless of player order.
PAIR_KEY = ("tag_lo", "tag_hi", "round_no")
ORDERED_TAGS = ("least(utag0, utag1) AS tag_lo", "greatest(utag0, utag1) AS tag_hi")

_REGULAR_JSON_SCHEMA = "date string, round int, winner int, players array<struct<utag string, deck string>>"
_SEAT_STRING_FIELDS = [(seat, name) for seat in (0, 1) for name in ("utag", "deck")]


def rejection_reasons(distinct_cards: bool = False) -> list[str]:
    """Return the possible rejection reasons, in evaluation order."""
    return [
        reason
        for reason in CHECKS
        if distinct_cards or reason != INVALID_DECK_DUPLICATE
    ]


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse the required fields of each ``raw`` line into columns; null means that the key is missing.

    Adds ``is_json``, ``has_date``, ``played_at``, ``round_no``, ``winner``, ``player_count`` and, for
    the first two players, ``utag0``, ``deck0``, ``utag1`` and ``deck1``.

    Nearly all lines match the expected schema and take the fast path, a streaming parser that skips the
    other keys. That parser cannot distinguish a null from a missing key, or malformed JSON from a schema
    mismatch, so the remaining lines fall back to being parsed as a variant.
    """
    seat_exprs = [
        f"get(doc.players, {seat}).{name}" for seat, name in _SEAT_STRING_FIELDS
    ]
    fast_path_checks = [
        f"doc.{CORRUPT_RECORD_FIELD} IS NULL",
        *(f"doc.{key} IS NOT NULL" for key in ("date", "round", "winner")),
    ]
    fast_path_checks += [f"left({expr}, 1) NOT IN ('[', '{{')" for expr in seat_exprs]
    fast_path_expr = _decoded_struct_sql(
        "true", "doc.date", "doc.round", "doc.winner", "doc.players", seat_exprs
    )

    def get_field(path: str, sql_type: str = "variant") -> str:
        return f"try_variant_get(tree, '$.{path}', '{sql_type}')"

    def get_string_field(path: str) -> str:
        return coerce_to_string(get_field(path), "raw", f"$.{path}")

    fallback_expr = _decoded_struct_sql(
        "tree IS NOT NULL",
        get_string_field("date"),
        coerce_to_int(get_field("round")),
        coerce_to_int(get_field("winner")),
        get_field("players", "array<variant>"),
        [
            get_string_field(f"players[{seat}].{name}")
            for seat, name in _SEAT_STRING_FIELDS
        ],
    )
    decoded_expr = f"if({' AND '.join(fast_path_checks)}, {fast_path_expr}, {let('tree', 'try_parse_json(raw)', fallback_expr)})"
    return lines.selectExpr(
        "*",
        f"inline(array({let('doc', parse_strict_json('raw', _REGULAR_JSON_SCHEMA), decoded_expr)}))",
    )


def validate_lines(lines: DataFrame, *, distinct_cards: bool = False) -> DataFrame:
    """Decode lines and add ``reason``: the first check that a line fails, or ``VALID``.

    ``distinct_cards`` enables the optional check that rejects decks with duplicate cards.
    """
    when_clauses = (
        f"WHEN ({CHECKS[reason]}) IS NOT TRUE THEN '{reason}'"
        for reason in rejection_reasons(distinct_cards)
    )
    return decode_lines(lines).selectExpr(
        "* EXCEPT (is_json, has_date, player_count)",
        f"CASE {' '.join(when_clauses)} ELSE '{VALID}' END AS reason",
    )


def as_reports(validated_lines: DataFrame) -> DataFrame:
    """Sort the cards in each deck of the validated lines and add the ``PAIR_KEY`` columns."""
    deck_exprs = (f"{sorted_deck(deck)} AS {deck}" for deck in ("deck0", "deck1"))
    return validated_lines.selectExpr(
        "* EXCEPT (deck0, deck1)", *deck_exprs, *ORDERED_TAGS
    )


def parse_valid_reports(lines: DataFrame, *, distinct_cards: bool = False) -> DataFrame:
    """Validate raw lines and return the valid ones as reports; see ``validate_lines`` and ``as_reports``."""
    return as_reports(
        validate_lines(lines, distinct_cards=distinct_cards)
        .filter(IS_VALID)
        .drop("reason")
    )


def filter_by_checks(lines: DataFrame, last_check: str) -> DataFrame:
    """Return the decoded lines that pass every check up to and including ``last_check``."""
    conditions = list(CHECKS.values())[: list(CHECKS).index(last_check) + 1]
    return decode_lines(lines).filter(" AND ".join(conditions))


def count_outcomes(lines: DataFrame) -> DataFrame:
    """Count total (``n``) and distinct (``distinct_lines``) lines per reason, with zeros for unused reasons.

    Lines are deduplicated by their SHA-256 digest, so 32 bytes are shuffled instead of the full line.
    """
    digest_counts = (
        validate_lines(lines)
        .groupBy("reason", *exprs(f"{digest('raw')} AS digest"))
        .count()
    )
    reason_counts = digest_counts.groupBy("reason").agg(
        *exprs("sum(count) AS n", "count(*) AS distinct_lines")
    )
    return fill_missing_groups(
        reason_counts, "reason", [*rejection_reasons(), VALID], ["n", "distinct_lines"]
    )


def with_details(reports: DataFrame) -> DataFrame:
    """Decode the remaining fields of valid reports: the match labels, and ``players`` in the archive schema.

    An optional value that does not fit its column type becomes null, as if it were missing.
    """

    # The parser would coerce any JSON value to a string, so string fields are read as variants and type-checked.
    def build_read_schema(fields: dict[str, str]) -> str:
        return to_ddl(
            {
                name: "variant" if sql_type == "string" else sql_type
                for name, sql_type in fields.items()
            }
        )

    def build_player_struct(seat: int) -> str:
        values = {name: f"doc.players[{seat}].{name}" for name in PLAYER_FIELDS}
        values |= {
            name: string_or_null(values[name])
            for name, sql_type in PLAYER_FIELDS.items()
            if sql_type == "string"
        }
        values["utag"] = f"utag{seat}"
        values["deck"] = f"coalesce({values['deck']}, deck{seat})"
        return f"struct({', '.join(f'{value} AS {name}' for name, value in values.items())})"

    schema = f"{build_read_schema(dict.fromkeys(MATCH_LABELS, 'string'))}, players array<struct<{build_read_schema(PLAYER_FIELDS)}>>"
    labels = ", ".join(
        f"{string_or_null(f'doc.{key}')} AS {column}"
        for key, column in MATCH_LABELS.items()
    )
    details_expr = f"struct({labels}, array({build_player_struct(0)}, {build_player_struct(1)}) AS players)"
    return reports.selectExpr(
        "*",
        f"inline(array({let('doc', parse_strict_json('raw', schema), details_expr)}))",
    )


def explode_report_seats(reports: DataFrame) -> DataFrame:
    """Explode each valid report into two fully typed rows, one per seat. Requires a ``line_id`` column."""
    player_exprs = {name: f"player.{name}" for name in PLAYER_FIELDS} | {
        "deck": "if(seat = 0, deck0, deck1) AS deck"
    }
    match_columns = (
        "line_id",
        "seat",
        "played_at",
        "game",
        "game_mode",
        "round_no",
        "match_type",
        "winner",
    )
    seats = with_details(reports).selectExpr(
        "*", "posexplode(players) AS (seat, player)"
    )
    return seats.selectExpr(
        *match_columns, "winner = seat AS won", *player_exprs.values()
    )


def _decoded_struct_sql(
    is_json: str,
    date: str,
    round_no: str,
    winner: str,
    players: str,
    seat_exprs: list[str],
) -> str:
    seat_fields = ", ".join(
        f"{expr} AS {name}{seat}"
        for expr, (seat, name) in zip(seat_exprs, _SEAT_STRING_FIELDS, strict=True)
    )
    return f"""struct(
        {is_json} AS is_json, {date} IS NOT NULL AS has_date, {parse_iso_timestamp(date)} AS played_at,
        {round_no} AS round_no, {winner} AS winner, array_size({players}) AS player_count, {seat_fields})"""
