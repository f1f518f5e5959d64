"""Alternative cleaning strategy that keeps only matches corroborated by two distinct raw reports.

This is not equivalent to ``dedup``: a match reported only once is dropped, and a single burst of
reports can produce two output records, one for each of the two time grids.
"""

from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.functions.decks import CARDS_PER_DECK, archetype_size
from deckmeet.functions.text import digest
from deckmeet.functions.times import floor_to_multiple, to_micros
from deckmeet.operators.dedup import drop_exact_duplicates
from deckmeet.operators.validation import ORDERED_TAGS, PAIR_KEY, decode_lines

BUCKET_MILLIS = 5000


def filter_reports_leniently(lines: DataFrame) -> DataFrame:
    """Return lines that pass lenient validation, which allows a missing winner, extra players and a partial card."""
    not_null_checks = [
        f"{name} IS NOT NULL" for name in ("played_at", "round_no", "utag0", "utag1")
    ]
    deck_size_checks = [
        f"{archetype_size(deck)} = {CARDS_PER_DECK}" for deck in ("deck0", "deck1")
    ]
    valid_reports = decode_lines(lines).filter(
        " AND ".join(not_null_checks + deck_size_checks)
    )
    return valid_reports.selectExpr(
        *lines.columns, *ORDERED_TAGS, "round_no", "played_at"
    )


def with_time_buckets(
    reports: DataFrame, bucket_millis: int = BUCKET_MILLIS
) -> DataFrame:
    """Explode each report into two rows, one ``bucket`` per ``grid``. Grid 1 starts half a bucket after grid 0."""
    millis = f"{floor_to_multiple(to_micros('played_at'), 1000)} div 1000"
    buckets = f"array({millis} div {bucket_millis}, ({millis} - {bucket_millis // 2}) div {bucket_millis})"
    return reports.selectExpr("*", f"posexplode({buckets}) AS (grid, bucket)")


def find_corroborated_buckets(
    lines: DataFrame, bucket_millis: int = BUCKET_MILLIS
) -> DataFrame:
    """Return the minimum ``raw`` value for each pair key and bucket with at least two distinct values.

    Comparing the minimum and maximum digests avoids collecting each bucket's lines into a list.
    """
    reports = filter_reports_leniently(lines.select("raw")).selectExpr(
        "*", f"{digest('raw')} AS digest"
    )
    return (
        with_time_buckets(reports, bucket_millis)
        .groupBy(*PAIR_KEY, "grid", "bucket")
        .agg(
            *exprs(
                "min(struct(raw, played_at)) AS survivor",
                "min(digest) < max(digest) AS corroborated",
            )
        )
        .filter("corroborated")
        .select(*PAIR_KEY, "grid", "bucket", "survivor.played_at", "survivor.raw")
    )


def find_corroborated_matches(
    lines: DataFrame, bucket_millis: int = BUCKET_MILLIS
) -> DataFrame:
    """Return the distinct ``raw`` values selected from corroborated buckets."""
    return drop_exact_duplicates(find_corroborated_buckets(lines, bucket_millis))
