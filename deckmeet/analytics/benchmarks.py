"""Comparisons of benchmark runs based on the benchmark summary metrics."""

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeet.functions import exprs
from deckmeet.functions.decks import CARDS_PER_DECK, archetype_sizes_from
from deckmeet.functions.text import contains_ignore_case, parse_size_label
from deckmeet.operators.job_metrics import COUNTER_LABELS

CLEANING_JOB = "Data Cleaning"
GRAPH_JOB = "Nodes & Edges"
COMPARED_JOBS = (CLEANING_JOB, GRAPH_JOB)

# Log file name keywords that identify the sub-deck generator used by a run. The first match takes precedence.
GENERATOR_KEYWORDS = {"mask": "mask", "recursive": "recurcif"}
GENERATOR_MIN_SIZE = 6


def compare_shuffled_rows(
    metrics: DataFrame, keywords: Sequence[str] = COMPARED_JOBS
) -> DataFrame:
    """Return the mean shuffled row count with the combiner off and on, per job keyword and input size."""
    shuffled_rows_sql = (
        "if(combiner = 'ON' AND combine_output > 0, combine_output, map_output)"
    )
    runs = _filter_full_deck_runs(metrics, keywords).filter("map_input IS NOT NULL")
    means = runs.groupBy("keyword", "map_input").agg(
        *_means_by_combiner(shuffled_rows_sql, "rows")
    )
    return means.orderBy("keyword", "map_input")


def compare_slot_time(
    metrics: DataFrame, keywords: Sequence[str] = COMPARED_JOBS
) -> DataFrame:
    """Return the mean job time with the combiner off and on, per job keyword and dataset, smallest dataset first."""
    return (
        _filter_full_deck_runs(metrics, keywords)
        .filter("dataset IS NOT NULL")
        .groupBy("keyword", "dataset")
        .agg(*_means_by_combiner("total_ms", "ms"))
        .selectExpr(
            "keyword",
            "dataset",
            f"{parse_size_label('dataset')} AS dataset_rows",
            "off_ms",
            "on_ms",
        )
        .orderBy("keyword", F.asc_nulls_last("dataset_rows"), "dataset")
    )


def compare_generators(
    metrics: DataFrame, min_size: int = GENERATOR_MIN_SIZE
) -> DataFrame:
    """Return the mean graph job time per sub-deck generator and input size, with the combiner on."""
    when_clauses = (
        f"WHEN {contains_ignore_case('log_file', keyword)} THEN '{name}'"
        for name, keyword in GENERATOR_KEYWORDS.items()
    )
    return (
        metrics.filter(
            f"contains(job_name, '{GRAPH_JOB}') AND min_size = {min_size} AND combiner = 'ON'"
        )
        .selectExpr(
            "map_input", "total_ms", f"CASE {' '.join(when_clauses)} END AS generator"
        )
        .filter("map_input IS NOT NULL AND generator IS NOT NULL")
        .groupBy("map_input")
        .agg(
            *exprs(
                *(
                    f"avg(total_ms) FILTER (WHERE generator = '{name}') AS {name}_ms"
                    for name in GENERATOR_KEYWORDS
                )
            )
        )
        .orderBy("map_input")
    )


def compare_combiner_costs(metrics: DataFrame) -> DataFrame:
    """Return the combiner-on to combiner-off ratios of the graph job's shuffle bytes and CPU time."""

    def build_ratio_sql(counter: str) -> str:
        return f"avg({counter}) FILTER (WHERE combiner = 'ON') / avg({counter}) FILTER (WHERE combiner = 'OFF')"

    return (
        metrics.filter(
            f"{contains_ignore_case('job_name', GRAPH_JOB)} AND shuffle_bytes > 0 AND cpu_ms > 0"
        )
        .filter("dataset IS NOT NULL AND min_size IS NOT NULL")
        .groupBy("dataset", "min_size")
        .agg(
            *exprs(
                "count_if(combiner = 'ON') AS runs_on",
                "count_if(combiner = 'OFF') AS runs_off",
                f"{build_ratio_sql('shuffle_bytes')} AS bytes_ratio",
                f"{build_ratio_sql('cpu_ms')} AS cpu_ratio",
            )
        )
        .filter("runs_on > 0 AND runs_off > 0")
    )


def audit_counters(jobs: DataFrame) -> DataFrame:
    """Flag missing counters, impossible values and mismatched settings, returning one row per job and ``finding``.

    A graph job's name encodes its settings, which determine how many records it emits per match: for each size,
    the archetypes of both decks plus their cross product.
    """
    graph_job_pattern = (
        rf"r'\A{GRAPH_JOB} \[Combiner=(ON|OFF), MinSize=([1-{CARDS_PER_DECK}])\]\z'"
    )
    records_per_size = [
        comb(CARDS_PER_DECK, size) * (comb(CARDS_PER_DECK, size) + 2)
        for size in archetype_sizes_from(1)
    ]
    fanout_sql = f"array({', '.join(str(sum(records_per_size[start:])) for start in range(CARDS_PER_DECK))})[own_size - 1]"
    checks = {
        "NO_COUNTERS": " AND ".join(f"{counter} = 0" for counter in COUNTER_LABELS),
        "NO_OUTPUT": "map_input > 0 AND map_output = 0",
        "COMBINED_AGAIN": "combine_output > map_output",
        "WRONG_SETTINGS": "own_size IS NOT NULL AND (own_combiner != combiner OR own_size != min_size)",
        "WRONG_FAN_OUT": f"map_output != cast(map_input AS decimal(19)) * {fanout_sql}",
    }
    findings_sql = ", ".join(
        f"if({condition}, '{finding}', NULL)" for finding, condition in checks.items()
    )
    return jobs.selectExpr(
        "*",
        f"regexp_extract(job_name, {graph_job_pattern}, 1) AS own_combiner",
        f"try_cast(regexp_extract(job_name, {graph_job_pattern}, 2) AS int) AS own_size",
    ).selectExpr(
        "log_file",
        "job_no",
        "job_name",
        f"explode(array_compact(array({findings_sql}))) AS finding",
    )


def _filter_full_deck_runs(metrics: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return full-deck runs (``min_size`` 8), with one row for each ``keyword`` found in the job name."""
    matched_keywords = F.array(
        *(
            F.when(F.expr(contains_ignore_case("job_name", keyword)), keyword)
            for keyword in keywords
        )
    )
    runs = metrics.filter(f"min_size = {CARDS_PER_DECK} AND combiner IN ('ON', 'OFF')")
    return runs.withColumn("keyword", F.explode(matched_keywords)).filter(
        "keyword IS NOT NULL"
    )


def _means_by_combiner(value_sql: str, unit: str) -> list[Column]:
    return exprs(
        f"avg({value_sql}) FILTER (WHERE combiner = 'OFF') AS off_{unit}",
        f"avg({value_sql}) FILTER (WHERE combiner = 'ON') AS on_{unit}",
    )
