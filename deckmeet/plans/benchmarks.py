"""Queries over benchmark run logs and the benchmark summary."""

from pyspark.sql import DataFrame, SparkSession

from deckmeet.analytics import benchmarks
from deckmeet.jobs.benchmarks import mine_logs, update_summary
from deckmeet.models.job_cpu import cross_validate_cpu
from deckmeet.operators.job_metrics import (
    RUN_SETTINGS,
    extract_job_metrics,
    upsert_metrics,
    with_run_settings,
)
from deckmeet.plans import exports
from deckmeet.sources.log_files import read_logs
from deckmeet.sources.scratch import new_scratch_path
from deckmeet.sources.tables import read_table


def log_job_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse a directory of run logs into one row per job, with the run's settings and six counters."""
    return mine_logs(
        read_logs(spark, exports.export_log_files(spark, table_dir)),
        new_scratch_path(spark),
    )


def update_job_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Update the stored benchmark summary from a directory of run logs."""
    logs = read_logs(spark, exports.export_log_files(spark, table_dir))
    return update_summary(logs, exports.export_summary_files(spark, table_dir))


def log_run_metadata(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse each run's dataset, minimum size and combiner setting from its log file name."""
    return with_run_settings(read_table(spark, table_dir, "job_logs")).select(
        "log_file", *RUN_SETTINGS
    )


def metrics_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert metrics from the log table into the summary table, replacing the rows of each log that yields new ones."""
    new_metrics = extract_job_metrics(read_table(spark, table_dir, "job_logs"))
    return upsert_metrics(_read_job_metrics(spark, table_dir), new_metrics)


def shuffle_rows_pivot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare shuffled row counts with the combiner off and on, by input size."""
    return benchmarks.compare_shuffled_rows(_read_job_metrics(spark, table_dir))


def slot_time_pivot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare job slot time with the combiner off and on, by dataset."""
    return benchmarks.compare_slot_time(_read_job_metrics(spark, table_dir))


def variant_time_pivot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare the graph job's time under the two sub-deck generators, by input size."""
    return benchmarks.compare_generators(_read_job_metrics(spark, table_dir))


def combiner_effect(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare the combiner's shuffle savings with its CPU cost."""
    return benchmarks.compare_combiner_costs(metrics_upsert(spark, table_dir))


def audit_job_counters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Check run logs for jobs whose counters are missing, impossible or recorded under the wrong settings."""
    return benchmarks.audit_counters(
        extract_job_metrics(
            read_logs(spark, exports.export_log_files(spark, table_dir))
        )
    )


def predict_job_cpu(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict each job's CPU time at each input size from its other sizes (leave-one-out cross-validation)."""
    return cross_validate_cpu(_read_job_metrics(spark, table_dir))


def _read_job_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "job_metrics")
