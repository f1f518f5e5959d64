"""Streaming jobs that process the raw feed of match lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deckmeet.functions import exprs
from deckmeet.functions.text import digest
from deckmeet.functions.times import epoch_days_within, hour_start
from deckmeet.jobs.incremental import plan_changes, write_changes
from deckmeet.operators.dedup import DEDUP_WINDOW_SECONDS
from deckmeet.operators.frames import collect_distinct_values
from deckmeet.operators.report_pairs import (
    PAIRS_SCHEMA,
    SIDES_SCHEMA,
    pair_reports,
    normalize_report_sides,
)
from deckmeet.operators.validation import parse_valid_reports, validate_lines
from deckmeet.sources.batches import BatchStore
from deckmeet.sources.day_tables import DayPartitionedTable
from deckmeet.sources.scratch import materialize
from deckmeet.streaming.runner import RunningTotals, start_foreach_batch

_HOURLY_OUTCOMES = RunningTotals(
    {"hour_start": "timestamp_ntz", "reason": "string"}, {"n": "bigint"}
)
_SIDES_TABLE = DayPartitionedTable("sides", SIDES_SCHEMA, "played_at")
_DUPLICATE_SALT_BUCKETS = 64


def start_outcome_counts(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Validate lines as they arrive and count each outcome per hour of ``received_at``."""
    hour_expr = f"{hour_start('received_at')} AS hour_start"
    counts = (
        validate_lines(lines)
        .groupBy(*exprs(hour_expr, "reason"))
        .agg(*exprs("count(*) AS n"))
    )
    return _HOURLY_OUTCOMES.start(counts, folder, every)


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current hourly outcome counts, each with its ``share`` of the hourly total."""
    return _HOURLY_OUTCOMES.read(spark, folder).selectExpr(
        "*", "n / sum(n) OVER (PARTITION BY hour_start) AS share"
    )


def start_landing(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Ingest lines deduplicated on ``raw``, keeping the ``line_id`` of an arbitrary occurrence.

    The state store holds SHA-256 digests instead of full lines. To limit skew, lines are first deduplicated within
    salt buckets, so a line delivered millions of times reaches the final task only once per bucket.
    """
    deduplicated_df = (
        lines.selectExpr(
            "raw",
            "line_id",
            f"{digest('raw')} AS digest",
            f"pmod(hash(line_id), {_DUPLICATE_SALT_BUCKETS}) AS lane",
        )
        .dropDuplicates(["digest", "lane"])
        .dropDuplicates(["digest"])
        .select("raw", "line_id")
    )
    return start_foreach_batch(
        deduplicated_df,
        folder,
        lambda batches, batch_id, batch_df: batches.write(batch_id, "lines", batch_df),
        every,
    )


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all distinct lines ingested so far."""
    return BatchStore(spark, folder).read("lines", "raw string, line_id bigint")


def start_cleaning(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the clean matches, retracting those superseded by late-arriving reports.

    Each micro-batch is processed as one ``jobs.incremental`` delivery. Read the result with ``read_clean_matches``.
    """

    def write_batch(batches: BatchStore, batch_id: int, batch_df: DataFrame) -> None:
        reports, changes = plan_changes(
            batches, batch_id, batch_df.selectExpr("raw", f"{batch_id}L AS delivery")
        )
        write_changes(batches, batch_id, reports, changes)

    return start_foreach_batch(lines.select("raw"), folder, write_batch, every)


def start_pairing(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    seconds: float = DEDUP_WINDOW_SECONDS,
) -> StreamingQuery:
    """Pair the two players' reports of each match, appending the pair as soon as both have arrived.

    Each micro-batch is joined with the stored reports for the same days. Unlike a stream-stream
    join, this batch join allows skewed join keys to be split.
    """

    def write_batch(batches: BatchStore, batch_id: int, batch_df: DataFrame) -> None:
        new_reports = materialize(batch_df)
        days = collect_distinct_values(
            new_reports, f"explode({epoch_days_within('played_at', seconds)})"
        )
        previous_reports = _SIDES_TABLE.read(batches, batch_id - 1, days)
        _SIDES_TABLE.append(batches, batch_id, new_reports)
        batches.write(
            batch_id, "pairs", pair_reports(new_reports, previous_reports, seconds)
        )

    return start_foreach_batch(
        normalize_report_sides(parse_valid_reports(lines)), folder, write_batch, every
    )


def paired_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return all report pairs found so far."""
    return BatchStore(spark, folder).read("pairs", PAIRS_SCHEMA)
