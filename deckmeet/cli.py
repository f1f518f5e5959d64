"""Command-line interface with one subcommand per job. Each only parses its arguments and calls the library."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from deckmeet.jobs import archive, benchmarks, feed, graphs, incremental, matchups
from deckmeet.operators.fit import fit_by_size, fit_reports
from deckmeet.plans import named_queries
from deckmeet.session import build_session
from deckmeet.sources.lines import read_lines
from deckmeet.sources.log_files import read_logs
from deckmeet.sources.report_files import read_report
from deckmeet.sources.tables import read_table
from deckmeet.streaming import logs

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("deckmeet").setLevel(logging.INFO)
    try:
        result = arguments.command(
            SparkSession.getActiveSession() or build_session(), arguments
        )
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    return 0


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build the report of observed and expected meetings from raw match lines, in resumable stages."""
    matchups.run(
        spark,
        arguments.input,
        arguments.output,
        _build_settings(arguments),
        arguments.stage,
    )


def _check(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Compute the fit per archetype size directly from raw match lines, without writing output."""
    return fit_by_size(
        matchups.build_report_from_raw(
            spark, arguments.input, _build_settings(arguments)
        ),
        arguments.min_size,
    )


def _fit(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Compute the correlation and regression line of a stored report."""
    return fit_reports(read_report(spark, arguments.report))


def _corroborate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Keep only the matches that were reported in two different forms."""
    feed.write_corroborated_matches(spark, arguments.input, arguments.output)


def _quarantine(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Split raw lines into accepted and rejected records, and count them by rejection reason."""
    return (
        feed.quarantine(read_lines(spark, arguments.input), arguments.output)
        .groupBy("reason")
        .count()
    )


def _sample(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write nested 10 percent and 1 percent samples of the feed."""
    feed.write_samples(
        read_lines(spark, arguments.input), arguments.output, arguments.seed
    )


def _archive(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Clean raw lines and append the new matches to an archive directory."""
    return archive.append_matches(
        read_lines(spark, arguments.input), arguments.archive
    ).orderBy("day", ascending=False)


def _daily(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Incrementally update the stored clean matches, graph and report with new days from the match_lines table."""
    incremental.apply_deliveries(
        read_table(spark, arguments.tables, "match_lines"), arguments.output
    )
    return incremental.get_delivery_metrics(spark, arguments.output).orderBy(
        "day", ascending=False
    )


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge matches from the match_archive table into stored graphs."""
    graphs.merge_runs(
        arguments.graph,
        read_table(spark, arguments.tables, "match_archive"),
        arguments.output,
    )


def _report_runs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write a report for each run in a directory of node and edge files."""
    graphs.report_runs(spark, arguments.graph, arguments.output)


def _metrics(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Update the benchmark summary from a directory of run logs."""
    benchmarks.update_summary(read_logs(spark, arguments.logs), arguments.summary)


def _costs(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Ingest new log files from a directory and update the stored cost totals."""
    logs.watch_log_folder(
        spark, arguments.logs, arguments.output, arguments.every
    ).awaitTermination()
    return logs.cost_totals(spark, arguments.output).orderBy("cpu_ms", ascending=False)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame | None:
    """Run a named query on a directory of tables, and show or write its result."""
    result = named_queries()[arguments.name](spark, arguments.tables)
    if arguments.output is None:
        return result
    result.write.parquet(arguments.output)
    return None


def _build_settings(arguments: argparse.Namespace) -> matchups.Settings:
    return matchups.Settings(
        arguments.min_size,
        arguments.min_count,
        arguments.seconds,
        arguments.distinct_cards,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deckmeet", description="Match-up analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    run_parser = add_command("run", _run, "input", "output")
    run_parser.add_argument(
        "--stage",
        choices=[*matchups.STAGE_FOLDERS, matchups.ALL_STAGES],
        default=matchups.ALL_STAGES,
    )
    defaults = matchups.DEFAULTS
    for job_parser in (run_parser, add_command("check", _check, "input")):
        job_parser.add_argument(
            "--min-size",
            type=int,
            default=defaults.min_size,
            help="smallest archetype, 1 to 8 cards",
        )
        job_parser.add_argument(
            "--min-count",
            type=int,
            default=defaults.min_count,
            help="fewest appearances to be reported",
        )
        job_parser.add_argument(
            "--seconds",
            type=float,
            default=defaults.seconds,
            help="reports this close are one match",
        )
        job_parser.add_argument(
            "--distinct-cards",
            action="store_true",
            help="reject decks that hold a card twice",
        )
    add_command("fit", _fit, "report")
    add_command("corroborate", _corroborate, "input", "output")
    add_command("quarantine", _quarantine, "input", "output")
    add_command("sample", _sample, "input", "output").add_argument(
        "--seed", type=int, default=0
    )
    add_command("archive", _archive, "input", "archive")
    add_command("daily", _daily, "tables", "output")
    add_command("merge", _merge, "graph", "tables", "output")
    add_command("report-runs", _report_runs, "graph", "output")
    add_command("metrics", _metrics, "logs", "summary")
    add_command("costs", _costs, "logs", "output").add_argument(
        "--every", help="keep watching, for example '1 minute'"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=sorted(named_queries()), metavar="name")
    query_parser.add_argument("tables")
    query_parser.add_argument(
        "--output", help="a new folder for the result, as Parquet"
    )
    return parser
