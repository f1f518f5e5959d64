"""Streaming jobs that process matches as they are archived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deckmeet.functions import exprs
from deckmeet.functions.decks import DECK_LENGTH
from deckmeet.functions.statistics import prediction
from deckmeet.jobs.incremental import write_graph_and_report
from deckmeet.operators.frames import collect_distinct_values, top_per_group
from deckmeet.operators.graph import Graph, build_graph, merge_graphs
from deckmeet.operators.matches import deck_matches, explode_match_seats
from deckmeet.operators.report import MIN_COUNT, REPORT_COLUMNS, filter_frequent_nodes
from deckmeet.operators.sessions import (
    START_DAY_EXPR,
    SESSIONS_SCHEMA,
    SLOTS_SCHEMA,
    aggregate_activity_slots,
    merge_cross_day_sessions,
    sessionize_by_day,
)
from deckmeet.sources.batches import BatchStore
from deckmeet.sources.day_tables import DayPartitionedTable
from deckmeet.sources.report_files import latest_report
from deckmeet.sources.scratch import materialize, materialize_with_metrics
from deckmeet.streaming.runner import RunningTotals, start_foreach_batch

LEADERBOARD_WINDOW = "24 hours"
LEADERBOARD_SLIDE = "6 hours"
LEADERBOARD_TOP_N = 5

_WINDOW_COUNTS = RunningTotals(
    {"window_start": "timestamp_ntz", "deck": "string"},
    {"seats": "bigint", "wins": "bigint"},
)
_SLOTS_TABLE = DayPartitionedTable("slots", SLOTS_SCHEMA, "started_at")
_SESSIONS_TABLE = DayPartitionedTable(
    "sessions", f"{SESSIONS_SCHEMA}, version bigint", "started_at"
)
_SCORES_SCHEMA = "match_id bigint, source string, target string, past_meetings bigint, past_source_wins bigint, prediction double"


def start_report(
    archive: DataFrame,
    folder: str,
    every: str | None = None,
    min_count: int = MIN_COUNT,
) -> StreamingQuery:
    """Merge each micro-batch into the stored deck graph and write the report from the merged counts.

    Any new match changes the total and therefore every prediction, so each batch stores a full report snapshot.
    """

    def write_batch(batches: BatchStore, batch_id: int, matches: DataFrame) -> None:
        write_graph_and_report(batches, batch_id, build_graph(matches), min_count)
        batches.supersede(batch_id, [(batch_id - 1, "report")])

    return start_foreach_batch(
        deck_matches(archive).select("deck0", "deck1", "winner"),
        folder,
        write_batch,
        every,
    )


def current_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest report, covering all matches processed so far."""
    return latest_report(BatchStore(spark, folder)).select(*REPORT_COLUMNS)


def start_deck_chart(
    archive: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count each deck's appearances and wins in sliding windows, updating past windows for late-arriving matches."""
    counts = (
        explode_match_seats(deck_matches(archive))
        .groupBy(
            F.window("played_at", LEADERBOARD_WINDOW, LEADERBOARD_SLIDE).start.alias(
                "window_start"
            ),
            "deck",
        )
        .agg(*exprs("count(*) AS seats", "count_if(won) AS wins"))
    )
    return _WINDOW_COUNTS.start(counts, folder, every)


def deck_chart(
    spark: SparkSession, folder: str, places: int = LEADERBOARD_TOP_N
) -> DataFrame:
    """Return the leaderboard of the most played decks in each window."""
    leaderboard = top_per_group(
        _WINDOW_COUNTS.read(spark, folder), ["window_start"], "seats DESC, deck", places
    )
    return leaderboard.select("window_start", "position", "deck", "seats", "wins")


def start_scoring(
    archive: DataFrame,
    history: Graph,
    folder: str,
    every: str | None = None,
    min_count: int = MIN_COUNT,
) -> StreamingQuery:
    """Enrich each match with its decks' head-to-head record and the matchup count predicted from ``history``.

    The history is aggregated and materialized once, when the stream starts.
    """
    merged_graph = merge_graphs(history)
    edges = materialize(merged_graph.edges.filter(f"length(source) = {DECK_LENGTH}"))
    decks, totals = materialize_with_metrics(
        merged_graph.nodes.filter(f"length(archetype) = {DECK_LENGTH}"),
        "greatest(sum(count), 1) AS seats",
    )
    frequent_decks = filter_frequent_nodes(decks, min_count)

    def write_batch(batches: BatchStore, batch_id: int, matches: DataFrame) -> None:
        for endpoint in ("source", "target"):
            matches = matches.join(
                frequent_decks.selectExpr(
                    f"archetype AS {endpoint}", f"count AS count_{endpoint}"
                ),
                endpoint,
                "left",
            )
        scored_df = matches.join(edges, ["source", "target"], "left").selectExpr(
            "match_id",
            "source",
            "target",
            "coalesce(count, 0) AS past_meetings",
            "coalesce(wins, 0) AS past_source_wins",
            f"{prediction('count_source', 'count_target', f'{totals.seats}L')} AS prediction",
        )
        batches.write(batch_id, "scores", scored_df)

    endpoint_exprs = (
        "least(deck0, deck1) AS source",
        "greatest(deck0, deck1) AS target",
    )
    return start_foreach_batch(
        deck_matches(archive).selectExpr("match_id", *endpoint_exprs),
        folder,
        write_batch,
        every,
    )


def scored_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return all matches scored so far."""
    return BatchStore(spark, folder).read("scores", _SCORES_SCHEMA)


def start_sessions(
    archive: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally sessionize each player's matches. A late-arriving match may merge two sessions.

    Stored sessions are split at midnight, so a micro-batch recomputes only the affected (player, day) pairs,
    regardless of session length.
    """

    def write_batch(batches: BatchStore, batch_id: int, seats: DataFrame) -> None:
        new_slots = materialize(aggregate_activity_slots(seats))
        _SLOTS_TABLE.append(batches, batch_id, new_slots)
        slots = _SLOTS_TABLE.read(
            batches, batch_id, collect_distinct_values(new_slots, START_DAY_EXPR)
        ).selectExpr("*", START_DAY_EXPR)
        affected_slots = slots.join(
            new_slots.selectExpr("utag", START_DAY_EXPR).distinct(),
            ["utag", "day"],
            "left_semi",
        ).drop("day")
        _SESSIONS_TABLE.append(
            batches,
            batch_id,
            sessionize_by_day(affected_slots).selectExpr(
                "*", f"{batch_id}L AS version"
            ),
        )

    seats = explode_match_seats(deck_matches(archive, "utag")).select(
        "utag", "played_at", "deck", "won"
    )
    return start_foreach_batch(seats, folder, write_batch, every)


def player_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all player sessions so far, including those that may still be open."""
    batches = BatchStore(spark, folder)
    last_batch_id = batches.next_number() - 1
    session_versions = _SESSIONS_TABLE.read(batches, last_batch_id)
    slots = _SLOTS_TABLE.read(batches, last_batch_id)
    is_latest_expr = (
        "version = max(version) OVER (PARTITION BY utag, date(started_at)) AS is_newest"
    )
    return merge_cross_day_sessions(
        session_versions.selectExpr("*", is_latest_expr)
        .filter("is_newest")
        .drop("version", "is_newest"),
        slots,
    )
