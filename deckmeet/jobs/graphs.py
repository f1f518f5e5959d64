"""Jobs that build, report on, merge and compare stored graphs.

A graph folder contains ``nodes`` and ``edges``. Each holds either the text files of a single run, or
multiple runs partitioned as ``run_id=<number>``.
"""

from pyspark.sql import DataFrame, SparkSession

from deckmeet.analytics.graph_audit import run_differences
from deckmeet.functions.decks import CARDS_PER_DECK
from deckmeet.operators.graph import build_graph, merge_graphs
from deckmeet.operators.matches import deck_matches
from deckmeet.operators.report import MIN_COUNT, build_graph_report
from deckmeet.sources import folders
from deckmeet.sources.graph_files import read_graph, read_graph_lines, write_graph
from deckmeet.sources.report_files import write_report

RUN_KEY = "run_id"


def write_archive_graph(
    archive: DataFrame,
    output: str,
    min_size: int = CARDS_PER_DECK,
    *,
    gzip: bool = False,
) -> None:
    """Build the graph of archived matches and write it to a graph folder; ``gzip`` compresses the output files."""
    graph = build_graph(deck_matches(archive), min_size)
    with folders.writing(archive.sparkSession, output) as metadata:
        metadata["min_size"] = min_size
        write_graph(graph, output, gzip=gzip)


def report_runs(
    spark: SparkSession, graph_folder: str, output: str, min_count: int = MIN_COUNT
) -> None:
    """Write a report for each stored run to ``output/run_id=<number>`` in a single pass."""
    report = build_graph_report(
        read_graph(spark, graph_folder, RUN_KEY), min_count, by=[RUN_KEY]
    )
    with folders.writing(spark, output) as metadata:
        metadata["min_count"] = min_count
        write_report(report, output, RUN_KEY)


def merge_runs(
    graph_folder: str, archive: DataFrame, output: str, min_size: int = CARDS_PER_DECK
) -> None:
    """Merge all stored runs with the graph of newly archived matches, without reprocessing old matches."""
    spark = archive.sparkSession
    merged = merge_graphs(
        read_graph(spark, graph_folder), build_graph(deck_matches(archive), min_size)
    )
    with folders.writing(spark, output):
        write_graph(merged, output)


def compare_runs(spark: SparkSession, graph_folder: str, output: str) -> DataFrame:
    """Diff each stored run against the previous one, write the result to ``output/differences`` and return it."""
    with folders.writing(spark, output):
        differences = run_differences(*read_graph_lines(spark, graph_folder, RUN_KEY))
        differences.write.parquet(f"{output}/differences")
    return spark.read.schema(differences.schema).parquet(f"{output}/differences")
