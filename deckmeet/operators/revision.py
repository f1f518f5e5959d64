"""Incremental updates to the deduplicated matches as new reports arrive.

A late-arriving report can sort ahead of a kept report, replace it, and thereby restore a third that had
been dropped. Only keys with a new report can change, and only from that report's timestamp until the key's
next inactivity gap, so nothing else is recomputed. The output is a changelog: ``change`` is 1 for a line
that a ``delivery`` inserts into the clean matches and -1 for one that it retracts.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeet.functions import exprs, evaluate_once
from deckmeet.functions.times import (
    epoch_day,
    epoch_days_within,
    interval,
    seconds_to_micros,
    to_micros,
)
from deckmeet.operators.dedup import DEDUP_WINDOW_SECONDS
from deckmeet.operators.frames import collect_distinct_values
from deckmeet.operators.thinning import find_dropped_instants
from deckmeet.operators.validation import PAIR_KEY
from deckmeet.schemas import REPORT_FIELDS
from deckmeet.sources.scratch import materialize

CHANGE_FIELDS = {**REPORT_FIELDS, "delivery": "bigint", "change": "bigint"}

# New deliveries are numbered as steps from 1. Known reports use step 0, and the clean ones are repeated at step -1.
_KNOWN, _CLEAN = 0, -1
_INSTANT_KEY = (*PAIR_KEY, "at_us")
# Number of hash buckets used to approximate a set of keys with a set of bounded size.
_KEY_BUCKETS = 2**22


def current_matches(changes: DataFrame) -> DataFrame:
    """Return the lines that were inserted and not retracted by a later delivery.

    Retractions are materialized separately so that Spark knows their size and avoids shuffling the lines when they are few.
    """
    inserts = changes.filter("change > 0").alias("added")
    retractions = materialize(
        changes.filter("change < 0").select(*PAIR_KEY, "played_at", "delivery")
    ).alias("withdrawn")
    same_match = " AND ".join(
        f"added.{name} = withdrawn.{name}" for name in (*PAIR_KEY, "played_at")
    )
    retracted_later = F.expr(f"{same_match} AND withdrawn.delivery > added.delivery")
    return inserts.join(retractions, retracted_later, "left_anti").select(
        *REPORT_FIELDS
    )


def find_affected_days(
    new_reports: DataFrame,
    known_days: set[int],
    read_known_reports: Callable[[set[int]], DataFrame],
    window_seconds: float = DEDUP_WINDOW_SECONDS,
) -> set[int]:
    """Return the days within the new reports' dedup window, plus each following day that their keys carry over into."""
    window_days_expr = f"explode({epoch_days_within('played_at', window_seconds)})"
    days = collect_distinct_values(new_reports, window_days_expr)
    while boundary_days := {day for day in days if day + 1 in known_days - days}:
        window_end_day = epoch_day(f"played_at + {interval(window_seconds)}")
        boundary_reports = read_known_reports(boundary_days).filter(
            f"{window_end_day} > {epoch_day('played_at')}"
        )
        if not (
            new_days := collect_distinct_values(
                boundary_reports.join(new_reports, list(PAIR_KEY), "left_semi"),
                window_days_expr,
            )
            - days
        ):
            break
        days |= new_days
    return days


def compute_match_changes(
    new_reports: DataFrame,
    known_reports: DataFrame,
    clean_matches: DataFrame,
    days: Collection[int],
    window_seconds: float = DEDUP_WINDOW_SECONDS,
) -> DataFrame:
    """Return the changes that new reports make to ``clean_matches``, the deduplicated ``known_reports``.

    Both cover only the ``days`` returned by ``find_affected_days``. ``new_reports`` may span several deliveries,
    numbered from 0 in its ``delivery`` column. They are processed together: a key is deduplicated once per
    delivery that affects it, using the reports received so far, and each result is compared with the previous
    one. This needs only keys and timestamps. Full lines are shuffled once, to find the minimum line per instant.
    """
    deliveries = sorted(collect_distinct_values(new_reports, "delivery")) or [0]
    deliveries_sql = f"array({', '.join(f'{delivery}L' for delivery in deliveries)})"
    last_step = len(deliveries)

    def with_arrival(reports: DataFrame, step: int | str) -> DataFrame:
        return reports.selectExpr(
            *REPORT_FIELDS,
            f"{to_micros('played_at')} AS at_us",
            f"int({step}) AS arrival",
        )

    new = with_arrival(new_reports, f"array_position({deliveries_sql}, delivery)")
    known = with_arrival(known_reports, _KNOWN)
    affected_instants = _find_instants_to_recompute(
        new.union(known),
        with_arrival(clean_matches, _CLEAN),
        days,
        seconds_to_micros(window_seconds),
    )
    # Hash collisions are harmless: an unaffected known key has no new lines or dropped instants, so it emits no changes.
    bucket_expr = f"pmod(xxhash64({', '.join(PAIR_KEY)}), {_KEY_BUCKETS}) AS bucket"
    affected_buckets = (
        affected_instants.filter(f"arrival = {_KNOWN}")
        .selectExpr(bucket_expr)
        .distinct()
    )
    known_candidates = (
        known.selectExpr("*", bucket_expr)
        .join(affected_buckets.hint("broadcast"), "bucket", "left_semi")
        .drop("bucket")
    )

    line_expr = f"struct(raw, {', '.join(name for name in REPORT_FIELDS if name not in ('raw', *PAIR_KEY))}) AS line"
    min_line_per_step = ", ".join(
        f"min(line) FILTER (WHERE arrival = {step})" for step in range(last_step + 1)
    )
    instants = (
        new.unionByName(known_candidates)
        .selectExpr(*_INSTANT_KEY, "arrival", line_expr)
        .unionByName(
            _find_dropped_per_step(
                affected_instants, last_step, seconds_to_micros(window_seconds)
            ),
            allowMissingColumns=True,
        )
        .groupBy(*_INSTANT_KEY)
        .agg(
            *exprs(
                f"array({min_line_per_step}) AS lines",
                f"{_step_flags_sql('dropped_at', last_step)} AS dropped",
            )
        )
    )
    previous_line, current_line = (
        f"if(dropped[{step}], NULL, array_min(slice(lines, 1, {step} + 1)))"
        for step in ("step - 1", "step")
    )
    return (
        instants.selectExpr("*", f"explode(sequence(1, {last_step})) AS step")
        .filter("lines[step] IS NOT NULL OR dropped[step] != dropped[step - 1]")
        .selectExpr(
            *PAIR_KEY,
            f"{deliveries_sql}[step - 1] AS delivery",
            evaluate_once(f"{previous_line} AS was", f"{current_line} AS now"),
        )
        .filter("was.raw IS DISTINCT FROM now.raw")
        .selectExpr(
            *PAIR_KEY, "delivery", "stack(2, was, -1L, now, 1L) AS (line, change)"
        )
        .filter("line IS NOT NULL")
        .select("*", "line.*")
        .select(*CHANGE_FIELDS)
    )


def _find_instants_to_recompute(
    reports: DataFrame, clean_matches: DataFrame, days: Collection[int], gap_us: int
) -> DataFrame:
    """Return the instants to deduplicate again, with their ``arrival`` and the ``steps`` at which their key gets new reports.

    New keys with a single instant cannot have conflicts and are excluded.
    """
    # Each run of consecutive days is processed independently, because the days between runs are not loaded.
    day_to_run_sql = ", ".join(
        f"{day}L, {day - index}" for index, day in enumerate(sorted(days or [0]))
    )
    # Join on a struct so that no downstream operator can reuse the partitioning, which leaves Spark free to
    # split skewed partitions.
    join_key = f"struct({', '.join(PAIR_KEY)}, map({day_to_run_sql})[{epoch_day('played_at')}] AS run) AS key"
    arrival_aggregates = exprs(
        f"min(at_us) FILTER (WHERE arrival > {_KNOWN}) AS since",
        f"sort_array(collect_set(arrival) FILTER (WHERE arrival > {_KNOWN})) AS steps",
        f"min(at_us) < max(at_us) OR min(arrival) = {_KNOWN} AS is_contested",
    )
    affected_keys = materialize(
        reports.groupBy(*exprs(join_key))
        .agg(*arrival_aggregates)
        .filter("since IS NOT NULL AND is_contested")
    )
    return materialize(
        reports.union(clean_matches)
        .selectExpr(join_key, "at_us", "arrival")
        .join(affected_keys, "key")
        # A clean match just before the first new report cannot change, but may suppress later reports.
        .filter(f"at_us >= since - if(arrival = {_CLEAN}, {gap_us}, 0)")
        .select("key.*", "at_us", "arrival", "steps")
    )


def _find_dropped_per_step(
    affected_instants: DataFrame, last_step: int, gap_us: int
) -> DataFrame:
    """Return one row per instant and step (``dropped_at``) after which it is within ``gap_us`` of a kept instant."""
    instants_per_step = (
        affected_instants.selectExpr("*", "posexplode(steps) AS (place, step)")
        .filter("arrival <= step")
        .selectExpr(
            *_INSTANT_KEY,
            "step",
            f"coalesce(get(steps, place + 1) - 1, {last_step}) AS through",
        )
    )
    dropped_before = (
        affected_instants.filter(f"arrival <= {_KNOWN}")
        .groupBy(*_INSTANT_KEY, *exprs("steps[0] - 1 AS through"))
        .agg(*exprs("min(arrival) AS step"))
        .filter(f"step = {_KNOWN}")
    )
    dropped_after = find_dropped_instants(
        instants_per_step, (*PAIR_KEY, "step", "through"), [gap_us]
    ).select(*dropped_before.columns)
    return dropped_before.union(dropped_after).selectExpr(
        *_INSTANT_KEY, "explode(sequence(step, through)) AS dropped_at"
    )


def _step_flags_sql(step_column: str, last_step: int) -> str:
    """Build a SQL aggregate that flags whether each step from 0 to ``last_step`` occurs in ``step_column``."""
    return f"array({', '.join(f'max({step_column} <=> {step})' for step in range(last_step + 1))})"
