"""Queries that run a streaming job over all available data in a table and return the job's output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deckmeet.jobs.incremental import stored_matches
from deckmeet.operators.validation import PAIR_KEY
from deckmeet.plans import exports
from deckmeet.sources.graph_files import read_graph
from deckmeet.sources.scratch import new_scratch_path
from deckmeet.sources.tables import stream_table
from deckmeet.streaming import feed, logs, matches


def stream_quality_counters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validate incoming lines and maintain hourly counts by outcome."""
    output_dir = _run_available_now(
        feed.start_outcome_counts, stream_table(spark, table_dir, "match_lines")
    )
    return feed.outcome_counts(spark, output_dir)


def stream_distinct_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingest the raw feed, deduplicating on raw text across deliveries."""
    output_dir = _run_available_now(
        feed.start_landing, stream_table(spark, table_dir, "match_lines")
    )
    return feed.landed_lines(spark, output_dir)


def stream_clean_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean matches incrementally, updating the result when a late-arriving report supersedes a retained one."""
    output_dir = _run_available_now(
        feed.start_cleaning, stream_table(spark, table_dir, "match_lines")
    )
    return stored_matches(spark, output_dir).select(*PAIR_KEY, "played_at", "raw")


def stream_paired_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pair the two players' reports of a match as they arrive and flag conflicts."""
    output_dir = _run_available_now(
        feed.start_pairing, stream_table(spark, table_dir, "match_lines")
    )
    return feed.paired_reports(spark, output_dir)


def stream_matchup_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Incrementally update the deck graph and its report as matches are archived."""
    output_dir = _run_available_now(
        matches.start_report, stream_table(spark, table_dir, "match_archive")
    )
    return matches.current_report(spark, output_dir)


def stream_trending_decks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank the five most played decks over sliding 24-hour windows."""
    output_dir = _run_available_now(
        matches.start_deck_chart, stream_table(spark, table_dir, "match_archive")
    )
    return matches.deck_chart(spark, output_dir)


def stream_score_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Enrich each incoming match with historical statistics for both decks from the stored graphs."""
    historical_graph = read_graph(spark, exports.export_graph_files(spark, table_dir))
    output_dir = new_scratch_path(spark)
    matches.start_scoring(
        stream_table(spark, table_dir, "match_archive"), historical_graph, output_dir
    ).awaitTermination()
    return matches.scored_matches(spark, output_dir)


def stream_player_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sessionize each player's matches as they arrive."""
    output_dir = _run_available_now(
        matches.start_sessions, stream_table(spark, table_dir, "match_archive")
    )
    return matches.player_sessions(spark, output_dir)


def stream_job_costs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream run logs from a directory and maintain cost totals by configuration and job."""
    output_dir = new_scratch_path(spark)
    logs.watch_log_folder(
        spark, exports.export_log_files(spark, table_dir), output_dir
    ).awaitTermination()
    return logs.cost_totals(spark, output_dir)


def _run_available_now(
    start_query: Callable[[DataFrame, str], StreamingQuery], stream_df: DataFrame
) -> str:
    """Run a streaming query over all available data and return its output directory."""
    output_dir = new_scratch_path(stream_df.sparkSession)
    start_query(stream_df, output_dir).awaitTermination()
    return output_dir
