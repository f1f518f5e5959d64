"""Main pipeline: build the report of observed and expected matchup counts from raw match lines.

Each of the three stages writes one subfolder of the output folder and reads only the previous stage::

    clean   clean/                       one report per match, as Parquet
    graph   graph/nodes, graph/edges     archetype counts, as text
    stats   final/                       the report, as text

Rerunning the job skips completed stages and recomputes the rest.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from deckmeet.functions.decks import CARDS_PER_DECK, archetype_sizes_from
from deckmeet.functions.times import seconds_to_micros
from deckmeet.operators.deck_counts import build_deck_tables
from deckmeet.operators.dedup import (
    DEDUP_WINDOW_SECONDS,
    clean_matches,
    deduplicate_reports,
)
from deckmeet.operators.graph import build_graph
from deckmeet.operators.report import (
    MIN_COUNT,
    build_graph_report,
    build_sub_deck_report,
)
from deckmeet.operators.validation import (
    IS_VALID,
    PAIR_KEY,
    as_reports,
    rejection_reasons,
    validate_lines,
)
from deckmeet.schemas import REPORT_FIELDS, to_ddl
from deckmeet.sources import folders
from deckmeet.sources.graph_files import read_graph, write_graph
from deckmeet.sources.lines import read_lines
from deckmeet.sources.measuring import run_with_observed_metrics
from deckmeet.sources.report_files import read_report, write_report

log = logging.getLogger(__name__)

STAGE_FOLDERS = {"clean": "clean", "graph": "graph", "stats": "final"}
ALL_STAGES = "all"


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    ``min_size`` is the smallest archetype size to count, and ``min_count`` is the minimum number of occurrences
    for an archetype to appear in the report. ``seconds`` is the deduplication window for reports of the same
    match. ``distinct_cards`` rejects decks with duplicate cards.
    """

    min_size: int = CARDS_PER_DECK
    min_count: int = MIN_COUNT
    seconds: float = DEDUP_WINDOW_SECONDS
    distinct_cards: bool = False

    def __post_init__(self) -> None:
        archetype_sizes_from(self.min_size)
        seconds_to_micros(self.seconds)


DEFAULTS = Settings()


def run(
    spark: SparkSession,
    input_path: str,
    output: str,
    settings: Settings = DEFAULTS,
    stage: str = ALL_STAGES,
) -> None:
    """Run the given stage, or all stages, on the JSON Lines files at ``input_path``.

    Raises before any downstream stage starts if the input is missing, a stage fails, or a completed stage
    was built with a different input path or settings.
    """
    if stage not in (*STAGE_FOLDERS, ALL_STAGES):
        raise ValueError(
            f"stage must be one of {', '.join(STAGE_FOLDERS)} or {ALL_STAGES}, got {stage!r}"
        )
    clean_folder, graph_folder, report_folder = (
        stage_folder(output, name) for name in STAGE_FOLDERS
    )
    if stage in ("clean", ALL_STAGES):
        config = {
            "input": input_path,
            "seconds": settings.seconds,
            "distinct_cards": settings.distinct_cards,
        }
        _run_stage(
            spark,
            clean_folder,
            config,
            lambda: _run_clean_stage(spark, input_path, clean_folder, settings),
        )
    if stage in ("graph", ALL_STAGES):
        config = {
            **_read_stage_config(spark, clean_folder),
            "min_size": settings.min_size,
        }
        _run_stage(
            spark,
            graph_folder,
            config,
            lambda: _run_graph_stage(spark, output, graph_folder, settings),
        )
    if stage in ("stats", ALL_STAGES):
        config = {
            **_read_stage_config(spark, graph_folder),
            "min_count": settings.min_count,
        }
        _run_stage(
            spark,
            report_folder,
            config,
            lambda: _run_stats_stage(spark, graph_folder, report_folder, settings),
        )


def build_report_from_raw(
    spark: SparkSession, input_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the same report as ``run``, without persisting the clean lines or the edges of rare archetypes.

    Below size 8 those edges make up most of the graph, so this is cheaper when only the report is needed.
    """
    lines = read_lines(spark, input_path)
    matches = clean_matches(
        lines, seconds=settings.seconds, distinct_cards=settings.distinct_cards
    )
    return build_sub_deck_report(
        build_deck_tables(matches), settings.min_size, settings.min_count
    )


def stage_folder(output: str, stage: str) -> str:
    """Return the output folder of a stage."""
    return f"{output}/{STAGE_FOLDERS[stage]}"


def read_clean_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read the clean matches written by a run."""
    return spark.read.schema(to_ddl(REPORT_FIELDS)).parquet(
        stage_folder(output, "clean")
    )


def read_run_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the report written by a run."""
    return read_report(spark, stage_folder(output, "stats")).drop("readable")


def read_rejected_counts(spark: SparkSession, output: str) -> dict[str, int]:
    """Return the number of lines rejected by a run's clean stage, keyed by reason."""
    return folders.read_completion_metadata(spark, stage_folder(output, "clean"))[
        "counters"
    ]


def describe_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Return row counts and column sums for each output of a completed run."""
    graph = read_graph(spark, stage_folder(output, "graph"))
    summary = read_clean_matches(spark, output).selectExpr(
        "'clean' AS output",
        "count(*) AS n_rows",
        "bigint(NULL) AS count_sum",
        "bigint(NULL) AS wins_sum",
    )
    for name, df in {
        "nodes": graph.nodes,
        "edges": graph.edges,
        "final": read_run_report(spark, output),
    }.items():
        summary = summary.union(
            df.selectExpr(
                f"'{name}'",
                "count(*)",
                "coalesce(sum(count), 0)",
                "coalesce(sum(wins), 0)",
            )
        )
    return summary


def _run_clean_stage(
    spark: SparkSession, input_path: str, folder: str, settings: Settings
) -> dict[str, int]:
    """Write the clean matches and count the rejected lines in a single pass over the input.

    Rejected lines go through the same shuffle with their fields nulled, collapse to one row per reason, and are
    counted in the final Spark stage. Counting in an earlier stage would double-count when a lost task is retried.
    """
    validated = as_reports(
        validate_lines(
            read_lines(spark, input_path), distinct_cards=settings.distinct_cards
        )
    )
    masked = validated.selectExpr(
        "reason", *(f"if({IS_VALID}, {name}, NULL) AS {name}" for name in REPORT_FIELDS)
    )
    deduplicated = deduplicate_reports(
        masked, settings.seconds, (*PAIR_KEY, "reason"), tally=True
    )
    reasons = rejection_reasons(settings.distinct_cards)
    count_exprs = (
        f"coalesce(sum(if(reason = '{reason}', tally, 0)), 0) AS {reason}"
        for reason in reasons
    )

    def write_valid(df: DataFrame) -> None:
        df.filter(IS_VALID).select(*REPORT_FIELDS).write.parquet(folder)

    return run_with_observed_metrics(write_valid, deduplicated, *count_exprs).asDict()


def _run_graph_stage(
    spark: SparkSession, output: str, folder: str, settings: Settings
) -> None:
    write_graph(
        build_graph(read_clean_matches(spark, output), settings.min_size), folder
    )


def _run_stats_stage(
    spark: SparkSession, graph_folder: str, folder: str, settings: Settings
) -> None:
    write_report(
        build_graph_report(read_graph(spark, graph_folder), settings.min_count), folder
    )


def _read_stage_config(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the input path and settings recorded for a completed stage."""
    if not folders.is_finished(spark, folder):
        raise FileNotFoundError(f"the earlier stage has not finished: {folder}")
    return folders.read_completion_metadata(spark, folder)["recipe"]


def _run_stage(
    spark: SparkSession,
    folder: str,
    recipe: dict[str, Any],
    work: Callable[[], dict[str, int] | None],
) -> None:
    if folders.is_finished(spark, folder):
        if (stored_config := _read_stage_config(spark, folder)) != recipe:
            raise ValueError(
                f"{folder} was made with {stored_config}, not {recipe}; choose another output folder"
            )
        log.info("keeping %s, which is finished", folder)
        return
    with folders.writing(spark, folder, redo=True) as metadata:
        metadata.update(recipe=recipe, counters=work() or {})
    log.info("wrote %s %s", folder, metadata["counters"] or "")
