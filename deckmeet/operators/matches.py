"""Views of the match archive.

A *match* row has one column per seat for each player field, such as ``deck0`` and ``deck1``. A *seat* row
describes one player in one match. Only the requested player fields are read from storage.
"""

from pyspark.sql import DataFrame

from deckmeet.functions.decks import DECK_LENGTH, sorted_deck

UNKNOWN_MODE = "unknown"


def two_player_matches(archive: DataFrame, *fields: str) -> DataFrame:
    """Return matches with exactly two players, flattening the player ``fields`` (at least one) into per-seat columns.

    A null winner or round defaults to 0, as it does in raw lines, and a null mode defaults to ``unknown``.
    """
    return archive.filter(f"size(players.{fields[0]}) = 2").selectExpr(
        "match_id",
        "played_at",
        f"coalesce(game_mode, '{UNKNOWN_MODE}') AS game_mode",
        "coalesce(round_no, 0) AS round_no",
        "coalesce(winner, 0) AS winner",
        *(
            f"get(players.{field}, {seat}) AS {field}{seat}"
            for field in fields
            for seat in (0, 1)
        ),
    )


def deck_matches(archive: DataFrame, *fields: str) -> DataFrame:
    """Return two-player matches with two complete decks, sorting the cards within ``deck0`` and ``deck1``."""
    return (
        two_player_matches(archive, "deck", *fields)
        .filter(f"length(deck0) = {DECK_LENGTH} AND length(deck1) = {DECK_LENGTH}")
        .selectExpr(
            "* EXCEPT (deck0, deck1)",
            f"{sorted_deck('deck0')} AS deck0",
            f"{sorted_deck('deck1')} AS deck1",
        )
    )


def player_matches(archive: DataFrame) -> DataFrame:
    """Return matches with distinct, non-null player tags ``utag0`` and ``utag1``, without validating decks."""
    return two_player_matches(archive, "utag").filter("utag0 != utag1")


def trophy_matches(archive: DataFrame) -> DataFrame:
    """Return matches where both trophy counts are non-null, with their absolute difference as ``gap``."""
    valid_matches = two_player_matches(archive, "trophies").filter(
        "trophies0 IS NOT NULL AND trophies1 IS NOT NULL"
    )
    return valid_matches.selectExpr("*", "abs(bigint(trophies0) - trophies1) AS gap")


def explode_match_seats(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows with ``seat`` and ``won``. Neither seat wins if the winner is not 0 or 1.

    Each column pair ``x0``, ``x1`` becomes the seat's own ``x`` and the other seat's ``rival_x``.
    """
    columns = matches.columns
    fields = [
        name[:-1]
        for name in columns
        if name.endswith("0") and f"{name[:-1]}1" in columns
    ]
    seat_columns = {f"{field}{seat}" for field in fields for seat in (0, 1)}
    return matches.selectExpr("*", "explode(array(0, 1)) AS seat").selectExpr(
        *(name for name in columns if name not in seat_columns),
        "seat",
        "winner = seat AS won",
        *(f"if(seat = 0, {field}0, {field}1) AS {field}" for field in fields),
        *(f"if(seat = 0, {field}1, {field}0) AS rival_{field}" for field in fields),
    )
