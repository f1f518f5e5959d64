"""Player sessionization: a session is a maximal sequence of seats with gaps of at most 30 minutes.

Seats are first aggregated into slots, which are 30-minute tumbling windows. A slot cannot contain a session
gap, so sessions are sequences of slots. Slots are sessionized per day, where even a continuously active account
has only 48 of them. The sessions near midnight, at most two per player and day, are then merged across days.
"""

from pyspark.sql import DataFrame

from deckmeet.functions import exprs, sum_columns
from deckmeet.functions.times import (
    epoch_day,
    epoch_days_within,
    floor_to_multiple,
    interval,
    seconds_to_micros,
    to_micros,
)
from deckmeet.sources.scratch import materialize

SESSION_GAP_SECONDS = 30 * 60

_SPAN_SCHEMA = (
    "started_at timestamp_ntz, ended_at timestamp_ntz, seats bigint, wins bigint"
)
SLOTS_SCHEMA = f"utag string, slot bigint, deck string, {_SPAN_SCHEMA}"
SESSIONS_SCHEMA = f"utag string, {_SPAN_SCHEMA}, decks bigint"

START_DAY_EXPR = f"{epoch_day('started_at')} AS day"

_SPAN_AGGREGATES = ("min(started_at) AS started_at", "max(ended_at) AS ended_at")


def aggregate_activity_slots(seats: DataFrame) -> DataFrame:
    """Aggregate seats by player, slot and deck, excluding those with a null player tag."""
    slot_expr = f"{floor_to_multiple(to_micros('played_at'), seconds_to_micros(SESSION_GAP_SECONDS))} AS slot"
    aggregates = (
        "min(played_at) AS started_at",
        "max(played_at) AS ended_at",
        "count(*) AS seats",
        "count_if(won) AS wins",
    )
    return (
        seats.filter("utag IS NOT NULL")
        .groupBy(*exprs("utag", slot_expr, "deck"))
        .agg(*exprs(*aggregates))
    )


def sessionize_by_day(slots: DataFrame) -> DataFrame:
    """Group the output of ``aggregate_activity_slots`` into sessions split at midnight. A slot may have several rows."""
    spans = (
        slots.groupBy("utag", "slot")
        .agg(*exprs(*_SPAN_AGGREGATES))
        .selectExpr("*", START_DAY_EXPR)
    )
    return (
        slots.join(
            _with_session(spans, "utag, day").select("utag", "slot", "session"),
            ["utag", "slot"],
        )
        .groupBy("utag", "session")
        .agg(
            *exprs(*_SPAN_AGGREGATES),
            *sum_columns("seats", "wins"),
            *exprs("count(DISTINCT deck) AS decks"),
        )
        .drop("session")
    )


def merge_cross_day_sessions(sessions: DataFrame, slots: DataFrame) -> DataFrame:
    """Merge the sessions that ``sessionize_by_day`` split at midnight, recounting their distinct decks from ``slots``."""
    near_midnight = f"size({epoch_days_within('started_at', SESSION_GAP_SECONDS)} || {epoch_days_within('ended_at', SESSION_GAP_SECONDS)}) > 2"
    merged = materialize(
        _with_session(sessions.filter(near_midnight), "utag")
        .groupBy("utag", "session")
        .agg(
            *exprs(*_SPAN_AGGREGATES),
            *sum_columns("seats", "wins"),
            *exprs("if(count(*) = 1, max(decks), NULL) AS decks"),
        )
    )
    days_expr = (
        f"explode(sequence({epoch_day('started_at')}, {epoch_day('ended_at')})) AS day"
    )
    deck_counts = (
        slots.selectExpr("utag", "deck", "started_at", START_DAY_EXPR)
        .join(
            merged.filter("decks IS NULL").selectExpr(
                "utag", "session", "ended_at", days_expr
            ),
            ["utag", "day"],
        )
        .filter("started_at BETWEEN session AND ended_at")
        .groupBy("utag", "session")
        .agg(*exprs("count(DISTINCT deck) AS recount"))
    )
    merged_with_counts = merged.join(deck_counts, ["utag", "session"], "left")
    merged_with_counts = merged_with_counts.selectExpr(
        "* EXCEPT (session, decks, recount)", "coalesce(decks, recount) AS decks"
    )
    return sessions.filter(f"NOT ({near_midnight})").unionByName(merged_with_counts)


def _with_session(spans: DataFrame, partition_keys: str) -> DataFrame:
    """Add ``session``, the start time of the session that each span belongs to. Spans must not overlap."""
    window = f"OVER (PARTITION BY {partition_keys} ORDER BY started_at)"
    continues_session = (
        f"started_at <= lag(ended_at) {window} + {interval(SESSION_GAP_SECONDS)}"
    )
    with_starts = spans.selectExpr(
        "*", f"if({continues_session}, NULL, started_at) AS opening"
    )
    return with_starts.selectExpr(*spans.columns, f"max(opening) {window} AS session")
