"""Win and non-win streaks in each player's history."""

from pyspark.sql import DataFrame

from deckmeet.operators.ordering import number_rows, with_preceding_aggregates


def with_streaks(seats: DataFrame) -> DataFrame:
    """Return the seats with a non-null player tag, adding ``streak`` and a ``position`` that orders each player's history.

    The streak is the length of the run immediately before the seat: positive for wins, negative for non-wins,
    and 0 for a player's first seat. It is the position of the last win minus that of the last non-win.
    """
    history = number_rows(
        seats.filter("utag IS NOT NULL"), "utag", "played_at", "match_id", "seat"
    )
    with_last_positions = with_preceding_aggregates(
        history,
        ["utag"],
        before_first=("min", "position - 1"),
        last_win=("max", "if(won, position, NULL)"),
        last_miss=("max", "if(won, NULL, position)"),
    )
    streak_expr = "coalesce(coalesce(last_win, before_first) - coalesce(last_miss, before_first), 0)"
    return with_last_positions.selectExpr(
        *seats.columns, "position", f"{streak_expr} AS streak"
    )
