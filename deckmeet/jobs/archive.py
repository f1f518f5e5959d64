"""Append cleaned matches to the match archive.

The archive is append-only: each run adds one batch of new matches and never rewrites existing batches.
Runs are atomic and idempotent: an interrupted run adds nothing, and a rerun skips archived matches.
"""

from pyspark.sql import DataFrame, SparkSession

from deckmeet.functions import exprs, sum_columns
from deckmeet.functions.times import within_time_bounds, time_bounds
from deckmeet.operators.archiving import as_archive_rows, decode_matches, mark_archived
from deckmeet.operators.dedup import DEDUP_WINDOW_SECONDS, deduplicate_reports
from deckmeet.operators.validation import parse_valid_reports
from deckmeet.schemas import TABLE_SCHEMAS
from deckmeet.sources.batches import BatchStore
from deckmeet.sources.scratch import materialize, materialize_with_metrics, release

_TABLE = "matches"


def create_archive(matches: DataFrame, folder: str) -> None:
    """Initialize an archive folder from matches that already conform to the archive schema."""
    store = BatchStore(matches.sparkSession, folder)
    with store.writing(0):
        store.write(0, _TABLE, matches)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all matches from an archive folder."""
    return BatchStore(spark, folder).read(_TABLE, TABLE_SCHEMAS["match_archive"])


def append_matches(
    lines: DataFrame, folder: str, seconds: float = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Clean raw lines and append the matches that are not yet in the archive.

    Returns counts per match date (``day``): previously ``archived`` rows, incoming matches ``added`` and
    ``skipped``, and the resulting ``total``.
    """
    spark = lines.sparkSession
    archive = read_archive(spark, folder)
    deduplicated = deduplicate_reports(
        parse_valid_reports(lines.select("raw")), seconds
    )
    matches, bounds = materialize_with_metrics(
        decode_matches(deduplicated), *time_bounds("played_at")
    )
    flagged = materialize(
        mark_archived(
            matches,
            archive.filter(within_time_bounds("played_at", bounds, seconds)),
            seconds,
        )
    )
    release(matches)

    max_match_id = archive.selectExpr("coalesce(max(match_id), 0)").first()[0]
    store = BatchStore(spark, folder)
    batch_id = store.next_number()
    with store.writing(batch_id):
        added = store.write(
            batch_id,
            _TABLE,
            as_archive_rows(flagged.filter("NOT archived"), max_match_id),
        )

    status_rows = (
        archive.selectExpr("played_at", "1 AS archived", "0 AS added", "0 AS skipped")
        .union(added.selectExpr("played_at", "0", "1", "0"))
        .union(flagged.filter("archived").selectExpr("played_at", "0", "0", "1"))
    )
    daily_counts = status_rows.groupBy(*exprs("date(played_at) AS day")).agg(
        *sum_columns("archived", "added", "skipped")
    )
    return daily_counts.selectExpr("*", "archived + added AS total")
