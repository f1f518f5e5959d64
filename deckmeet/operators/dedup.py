"""Deduplication of match reports.

Both players report each match, and a report may be resent. Duplicates share the two player tags and
the round, but their timestamps can differ by a few seconds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.functions.times import seconds_to_micros, to_micros
from deckmeet.operators.thinning import find_dropped_instants
from deckmeet.operators.validation import PAIR_KEY, parse_valid_reports
from deckmeet.schemas import REPORT_FIELDS
from deckmeet.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

DEDUP_WINDOW_SECONDS = 3


def drop_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the distinct ``raw`` values. Lines that differ in whitespace, key order or seat order are distinct."""
    return lines.select("raw").distinct()


def deduplicate_reports(
    reports: DataFrame,
    seconds: float = DEDUP_WINDOW_SECONDS,
    keys: Sequence[str] = PAIR_KEY,
    *,
    tally: bool = False,
) -> DataFrame:
    """For each key, keep the first report and every report more than ``seconds`` after the last retained one.

    Among reports with the same key and ``played_at``, the minimum ``raw`` value breaks the tie; ``tally`` adds
    their count as a column. The input is materialized first, so finding duplicates scans only keys and timestamps.
    Full rows are shuffled once, partitioned by key and timestamp, after map-side aggregation of duplicates.
    """
    timestamped = materialize(
        reports.selectExpr("*", f"{to_micros('played_at')} AS at_us"),
        compression=HIGH_COMPRESSION_CODEC,
    )
    other_columns = ", ".join(name for name in reports.columns if name != "raw")
    candidates = timestamped.groupBy("at_us", *keys).agg(
        *exprs(f"min(struct(raw, {other_columns})) AS report", "count(*) AS tally")
    )
    deduplicated = candidates.join(
        find_dropped_instants(timestamped, keys, [seconds_to_micros(seconds)]),
        ["at_us", *keys],
        "left_anti",
    )
    return deduplicated.select(
        *(f"report.{name}" for name in reports.columns), *(["tally"] if tally else [])
    )


def clean_matches(
    lines: DataFrame,
    *,
    seconds: float = DEDUP_WINDOW_SECONDS,
    distinct_cards: bool = False,
) -> DataFrame:
    """Validate and deduplicate raw lines, returning one report per match with the ``REPORT_FIELDS`` columns."""
    reports = parse_valid_reports(lines.select("raw"), distinct_cards=distinct_cards)
    return deduplicate_reports(reports.select(*REPORT_FIELDS), seconds)
