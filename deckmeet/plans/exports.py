"""Export tables, row for row, as job input files. Each function returns the new output directory."""

from pyspark.sql import SparkSession

from deckmeet.jobs.graphs import RUN_KEY
from deckmeet.operators.frames import ensure_min_parallelism
from deckmeet.sources.lines import write_lines
from deckmeet.sources.log_files import export_logs
from deckmeet.sources.scratch import new_scratch_path
from deckmeet.sources.summary_files import write_summary
from deckmeet.sources.tables import read_table

REPORT_KEY = "report_id"

_MATCH_LINES_PER_FILE = 20_000


def export_match_files(spark: SparkSession, table_dir: str) -> str:
    """Export ``match_lines`` as gzipped JSON Lines files."""
    output_dir = new_scratch_path(spark)
    write_lines(
        read_table(spark, table_dir, "match_lines"),
        output_dir,
        gzip_lines=_MATCH_LINES_PER_FILE,
    )
    return output_dir


def export_graph_files(spark: SparkSession, table_dir: str) -> str:
    """Export ``node_lines`` and ``edge_lines`` as a graph directory partitioned by run."""
    output_dir = new_scratch_path(spark)
    write_lines(
        read_table(spark, table_dir, "node_lines"), f"{output_dir}/nodes", RUN_KEY
    )
    write_lines(
        read_table(spark, table_dir, "edge_lines"), f"{output_dir}/edges", RUN_KEY
    )
    return output_dir


def export_report_files(spark: SparkSession, table_dir: str) -> str:
    """Export ``report_lines`` as text files partitioned by report."""
    output_dir = new_scratch_path(spark)
    write_lines(read_table(spark, table_dir, "report_lines"), output_dir, REPORT_KEY)
    return output_dir


def export_log_files(spark: SparkSession, table_dir: str) -> str:
    """Export ``job_logs`` as one file per log."""
    output_dir = new_scratch_path(spark)
    export_logs(
        ensure_min_parallelism(read_table(spark, table_dir, "job_logs")), output_dir
    )
    return output_dir


def export_summary_files(spark: SparkSession, table_dir: str) -> str:
    """Export ``job_metrics`` as a benchmark summary."""
    output_dir = new_scratch_path(spark)
    write_summary(read_table(spark, table_dir, "job_metrics"), output_dir)
    return output_dir
