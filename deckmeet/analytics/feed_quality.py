"""Data quality metrics for the raw feed and the cleaning step.

When lines are only compared for equality, their SHA-256 digests are shuffled instead of the raw text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deckmeet.functions import exprs, let, evaluate_once
from deckmeet.functions.decks import sorted_deck
from deckmeet.functions.json_values import json_type, parse_strict_json, string_or_null
from deckmeet.functions.text import digest
from deckmeet.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    from_micros,
    seconds_to_micros,
    to_micros,
)
from deckmeet.operators.corroboration import find_corroborated_buckets
from deckmeet.operators.dedup import DEDUP_WINDOW_SECONDS, clean_matches
from deckmeet.operators.frames import fill_missing_groups
from deckmeet.operators.ordering import with_run_start
from deckmeet.operators.thinning import find_dropped_instants
from deckmeet.operators.validation import (
    IS_VALID,
    ORDERED_TAGS,
    PAIR_KEY,
    parse_valid_reports,
    validate_lines,
)
from deckmeet.sources.scratch import materialize, materialize_with_metrics

SWEEP_SECONDS = (0, 1, 2, 3, 5, 10, 300)
DELAY_MINUTES = (1, 5, 15, 60, 6 * 60, 24 * 60, 3 * 24 * 60, 7 * 24 * 60)

_PAIR_TIMESTAMP_KEY = [*PAIR_KEY, "at_us"]
_AT_US = f"{to_micros('played_at')} AS at_us"


def classify_lines(
    lines: DataFrame, window_seconds: float = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Replace ``raw`` with the cleaning outcome (``fate``), ``kept_line_id`` and the time gap to it (``gap_us``).

    Each line is ``rejected``, ``kept``, or dropped as a duplicate of a kept line. A duplicate is labeled ``copy`` if
    its text is identical, ``agrees`` if it has the same players, decks and result, and ``conflicts`` otherwise.
    """
    seat_structs = (
        f"struct(utag{n} AS utag, {sorted_deck(f'deck{n}')} AS deck, winner = {n} AS won)"
        for n in (0, 1)
    )
    reported_result_sql = f"sort_array(array({', '.join(seat_structs)})) AS claim"
    validated = validate_lines(lines).selectExpr(
        "*", *ORDERED_TAGS, _AT_US, reported_result_sql
    )
    candidates = materialize(
        validated.filter(IS_VALID)
        .groupBy(*_PAIR_TIMESTAMP_KEY)
        .agg(*exprs("min(struct(raw, line_id, claim)) AS first"))
        .selectExpr(
            *_PAIR_TIMESTAMP_KEY,
            f"struct(first.line_id, {digest('first.raw')} AS digest, first.claim) AS kept",
        )
    )
    kept_line_lookup = materialize(
        candidates.select(*_PAIR_TIMESTAMP_KEY)
        .join(
            find_dropped_instants(
                candidates, PAIR_KEY, [seconds_to_micros(window_seconds)]
            ),
            _PAIR_TIMESTAMP_KEY,
            "left",
        )
        .selectExpr(*_PAIR_TIMESTAMP_KEY, "coalesce(kept_us, at_us) AS kept_us")
        .join(candidates.withColumnRenamed("at_us", "kept_us"), [*PAIR_KEY, "kept_us"])
    )
    outcome_sql = f"""CASE
        WHEN NOT {IS_VALID} THEN 'rejected'
        WHEN line_id = kept.line_id THEN 'kept'
        WHEN digest = kept.digest THEN 'copy'
        WHEN claim = kept.claim THEN 'agrees'
        ELSE 'conflicts' END"""
    return (
        validated.selectExpr("*", f"{digest('raw')} AS digest")
        .join(kept_line_lookup, _PAIR_TIMESTAMP_KEY, "left")
        .selectExpr(
            *lines.columns,
            f"{outcome_sql} AS fate",
            "kept.line_id AS kept_line_id",
            "at_us - kept_us AS gap_us",
        )
        .drop("raw")
    )


def trace_duplicates(
    lines: DataFrame, window_seconds: float = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Return the lines dropped as duplicates, each with its ``relation`` to the kept line."""
    duplicates = classify_lines(lines, window_seconds).filter(
        "fate NOT IN ('rejected', 'kept')"
    )
    return duplicates.selectExpr(
        "line_id", "kept_line_id", "gap_us", "fate AS relation"
    )


def sweep_duplicate_threshold(
    lines: DataFrame, thresholds_seconds: Sequence[int] = SWEEP_SECONDS
) -> DataFrame:
    """Count the valid lines ``kept`` and ``dropped`` at each deduplication threshold in one pass over the feed."""
    timestamp_counts, totals = materialize_with_metrics(
        parse_valid_reports(lines).groupBy(*PAIR_KEY, *exprs(_AT_US)).count(),
        "count(*) AS instants",
        "coalesce(sum(count), 0) AS lines",
    )
    dropped_counts = (
        find_dropped_instants(
            timestamp_counts,
            PAIR_KEY,
            [seconds_to_micros(seconds) for seconds in thresholds_seconds],
        )
        .groupBy(*exprs(f"int(gap_us div {MICROS_PER_SECOND}) AS seconds"))
        .count()
    )
    return fill_missing_groups(
        dropped_counts, "seconds", thresholds_seconds, ["count"]
    ).selectExpr(
        "seconds",
        f"{totals.instants} - count AS kept",
        f"{totals.lines - totals.instants} + count AS dropped",
    )


def reconcile_cleaners(lines: DataFrame) -> DataFrame:
    """Count the distinct lines kept by both cleaning methods, or by only one, per match ``day``."""
    key_exprs = ("date(played_at) AS day", f"{digest('raw')} AS digest")
    main_lines = clean_matches(lines).selectExpr(*key_exprs, "true AS main")
    alternative_lines = find_corroborated_buckets(lines).selectExpr(
        *key_exprs, "false AS main"
    )
    return (
        main_lines.union(alternative_lines)
        .groupBy("day", "digest")
        .agg(*exprs("any(main) AS main", "any(NOT main) AS alternative"))
        .groupBy("day")
        .agg(
            *exprs(
                "count_if(main AND alternative) AS in_both",
                "count_if(NOT alternative) AS main_only",
                "count_if(NOT main) AS alternative_only",
            )
        )
    )


def find_long_bursts(
    lines: DataFrame, window_seconds: float = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Sessionize reports by key and return bursts longer than the dedup window, where cleaning keeps multiple lines."""
    gap_us = seconds_to_micros(window_seconds)
    timestamp_counts = materialize(
        parse_valid_reports(lines)
        .groupBy(*PAIR_KEY, *exprs(_AT_US))
        .agg(
            *exprs(
                "count(*) AS lines",
                f"count(DISTINCT {digest('raw')}) AS distinct_lines",
            )
        )
    )
    dropped = materialize(
        find_dropped_instants(timestamp_counts, PAIR_KEY, [gap_us]).select(
            *_PAIR_TIMESTAMP_KEY, "kept_us"
        )
    )
    # The second timestamp in a burst is always dropped, so keys with no dropped timestamps can be skipped.
    candidates = timestamp_counts.join(
        materialize(dropped.select(*PAIR_KEY).distinct()), list(PAIR_KEY), "left_semi"
    )
    return (
        with_run_start(
            candidates.join(dropped, _PAIR_TIMESTAMP_KEY, "left"), PAIR_KEY, gap_us
        )
        .groupBy(*PAIR_KEY, "run_start")
        .agg(
            *exprs(
                "max(at_us) AS run_end",
                "sum(lines) AS lines",
                "sum(distinct_lines) AS distinct_lines",
                "count_if(kept_us IS NULL) AS kept",
            )
        )
        .filter(f"run_end - run_start > {gap_us}")
        .selectExpr(
            *PAIR_KEY,
            f"{from_micros('run_start')} AS started_at",
            f"{from_micros('run_end')} AS ended_at",
            "lines",
            "distinct_lines",
            "kept",
        )
    )


def summarize_reporter_quality(
    lines: DataFrame, window_seconds: float = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Count ``classify_lines`` outcomes per ``reporter`` to find sources of invalid, duplicate or conflicting lines."""
    outcome_aliases = {
        "rejected": "rejected",
        "kept": "kept",
        "copy": "copies",
        "agrees": "agreeing",
        "conflicts": "conflicting",
    }
    count_exprs = (
        f"count_if(fate = '{outcome}') AS {alias}"
        for outcome, alias in outcome_aliases.items()
    )
    return (
        classify_lines(lines, window_seconds)
        .groupBy("reporter")
        .agg(*exprs("count(*) AS lines", *count_exprs))
    )


def estimate_coverage(
    lines: DataFrame, window_seconds: float = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Count cleaned ``matches`` and estimate their share of all matches played, per ``day`` and ``game_mode``.

    This is a capture-recapture estimate: a match can reach the feed through either player's history, so the two
    histories are samples of the same population. If each player reports independently with probability p, the
    ratio of ``by_both`` to ``by_one`` is p / (2 * (1 - p)), which determines p and hence ``estimated_matches``.
    The estimate is null if no match was reported by both players. A dropped duplicate counts as a report of the
    corresponding kept match, whose line determines the day and game mode. Matches where both players have the same
    tag are excluded.
    """
    game_mode_sql = f"nvl({let('mode', parse_strict_json('raw', 'mode variant') + '.mode', string_or_null('mode'))}, 'unknown')"
    reporter_aggs = ("any(by_lo) AS by_lo", "any(by_hi) AS by_hi")
    reports_by_timestamp = materialize(
        parse_valid_reports(lines)
        .filter("tag_lo != tag_hi")
        .selectExpr(
            *PAIR_KEY,
            _AT_US,
            "raw",
            "reporter <=> tag_lo AS by_lo",
            "reporter <=> tag_hi AS by_hi",
        )
        .groupBy(*_PAIR_TIMESTAMP_KEY)
        .agg(*exprs("min(raw) AS raw", *reporter_aggs))
        .selectExpr("* EXCEPT (raw)", f"{game_mode_sql} AS game_mode")
    )
    estimate_sql = "if(by_both > 0, greatest(pow(by_one + 2 * by_both, 2) / (4 * by_both), matches), NULL)"
    return (
        reports_by_timestamp.join(
            find_dropped_instants(
                reports_by_timestamp, PAIR_KEY, [seconds_to_micros(window_seconds)]
            ),
            _PAIR_TIMESTAMP_KEY,
            "left",
        )
        .groupBy(*PAIR_KEY, *exprs("coalesce(kept_us, at_us) AS kept_us"))
        .agg(*exprs("min_by(game_mode, at_us) AS game_mode", *reporter_aggs))
        .groupBy(*exprs(f"date({from_micros('kept_us')}) AS day"), "game_mode")
        .agg(
            *exprs(
                "count(*) AS matches",
                "count_if(by_lo AND by_hi) AS by_both",
                "count_if(by_lo != by_hi) by_one",
            )
        )
        .selectExpr(
            "*",
            f"{estimate_sql} AS estimated_matches",
            f"matches / {estimate_sql} AS coverage",
        )
    )


def compute_delivery_delays(
    lines: DataFrame, thresholds_minutes: Sequence[int] = DELAY_MINUTES
) -> DataFrame:
    """Return the count and ``share`` of valid lines received within each delay threshold (``within_minutes``).

    Use this to decide how long to wait for late-arriving data before treating a match day's metrics as final.
    """
    delay_sql = f"{to_micros('received_at')} - {to_micros('played_at')}"
    arrival_counts_sql = ", ".join(
        f"struct({minutes}, count_if({delay_sql} <= {minutes * MICROS_PER_MINUTE}))"
        for minutes in thresholds_minutes
    )
    return (
        parse_valid_reports(lines)
        .selectExpr("count(*) AS all_lines", f"array({arrival_counts_sql}) AS arrived")
        .selectExpr("all_lines", "inline(arrived) AS (within_minutes, lines)")
        .selectExpr("within_minutes", "lines", "try_divide(lines, all_lines) AS share")
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile the keys and JSON types in match and player objects, with counts and first and last seen times.

    A feed has few distinct schemas, so lines are first aggregated by their list of keys and types, and only
    the distinct lists are exploded.
    """

    def build_fields_sql(variant_sql: str, scope: str) -> str:
        entries_sql = f"coalesce(map_entries(try_cast({variant_sql} AS map<string, variant>)), array())"
        field_sql = f"struct('{scope}' AS scope, entry.key AS field, {json_type('entry.value')} AS json_type)"
        return f"transform({entries_sql}, entry -> {field_sql})"

    players_sql = (
        "coalesce(try_variant_get(tree, '$.players', 'array<variant>'), array())"
    )
    schema_sql = f"{build_fields_sql('tree', 'match')} || flatten(transform({players_sql}, player -> {build_fields_sql('player', 'player')}))"
    time_range_aggs = ("min(first_seen) AS first_seen", "max(last_seen) AS last_seen")
    return (
        lines.selectExpr("received_at", evaluate_once("try_parse_json(raw) AS tree"))
        .groupBy(*exprs(f"{schema_sql} AS shape"))
        .agg(
            *exprs(
                "count(*) AS n",
                "min(received_at) AS first_seen",
                "max(received_at) AS last_seen",
            )
        )
        .selectExpr(
            "*",
            "stack(2, shape, n, 0L, array_distinct(shape), 0L, n) AS (fields, occurrences, lines)",
        )
        .selectExpr("*", "inline(fields)")
        .groupBy("scope", "field", "json_type")
        .agg(
            *exprs(
                "sum(occurrences) AS occurrences",
                "sum(lines) AS lines",
                *time_range_aggs,
            )
        )
    )
