"""Reconciliation of the reports submitted by the two players in a match."""

from pyspark.sql import DataFrame

from deckmeet.functions.times import floor_to_multiple, seconds_to_micros, to_micros
from deckmeet.operators.dedup import DEDUP_WINDOW_SECONDS
from deckmeet.operators.pairs import join_in_blocks
from deckmeet.operators.validation import PAIR_KEY

SIDES_SCHEMA = (
    "tag_lo string, tag_hi string, round_no int, played_at timestamp_ntz, line_id bigint, "
    "lo_sits_first boolean, decks string, result int"
)
PAIRS_SCHEMA = "line_lo bigint, line_hi bigint, gap_us bigint, same_decks boolean, same_result boolean"


def normalize_report_sides(reports: DataFrame) -> DataFrame:
    """Normalize each report's decks and result to the perspective of the lower player tag, excluding self-matches."""
    return reports.filter("utag0 != utag1").selectExpr(
        *PAIR_KEY,
        "played_at",
        "line_id",
        "utag0 < utag1 AS lo_sits_first",
        "if(utag0 < utag1, deck0 || deck1, deck1 || deck0) AS decks",
        "CASE WHEN winner NOT IN (0, 1) THEN -1 WHEN utag0 < utag1 THEN winner ELSE 1 - winner END AS result",
    )


def pair_reports(
    new_sides: DataFrame,
    existing_sides: DataFrame,
    seconds: float = DEDUP_WINDOW_SECONDS,
) -> DataFrame:
    """Pair ``normalize_report_sides`` rows with the same key and opposite seat order, at most ``seconds`` apart.

    Only pairs with at least one row from ``new_sides`` are returned, each once. The time range condition is
    implemented as an equi-join on time buckets to avoid an all-pairs comparison for players who report all day.
    """
    max_gap_us = seconds_to_micros(seconds)
    bucket_us = max(2 * max_gap_us, 1)
    at_us = to_micros("played_at")
    side_struct = f"struct(line_id, {at_us} AS at_us, decks, result)"
    probe_buckets = f"array_distinct(array({floor_to_multiple(f'{at_us} - {max_gap_us}', bucket_us)}, {floor_to_multiple(f'{at_us} + {max_gap_us}', bucket_us)}))"
    probes = new_sides.selectExpr(
        *PAIR_KEY,
        "lo_sits_first",
        f"{side_struct} AS own",
        f"explode({probe_buckets}) AS slot",
    )
    candidates = (
        new_sides.selectExpr("*", "true AS is_new")
        .unionByName(existing_sides.selectExpr("*", "false AS is_new"))
        .selectExpr(
            *PAIR_KEY,
            "NOT lo_sits_first AS lo_sits_first",
            f"{side_struct} AS other",
            f"{floor_to_multiple(at_us, bucket_us)} AS slot",
            "is_new",
        )
    )
    return (
        join_in_blocks(probes, candidates, [*PAIR_KEY, "slot", "lo_sits_first"])
        .filter(
            f"abs(own.at_us - other.at_us) <= {max_gap_us} AND (lo_sits_first OR NOT is_new)"
        )
        .selectExpr(
            "if(lo_sits_first, own, other) AS lo", "if(lo_sits_first, other, own) AS hi"
        )
        .selectExpr(
            "lo.line_id AS line_lo",
            "hi.line_id AS line_hi",
            "hi.at_us - lo.at_us AS gap_us",
            "lo.decks = hi.decks AS same_decks",
            "lo.result = hi.result AS same_result",
        )
    )
