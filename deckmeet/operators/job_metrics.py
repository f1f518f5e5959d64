"""Extraction of job counters from the console logs of benchmark runs."""

import re

from pyspark.sql import DataFrame

from deckmeet.functions import exprs, sum_columns
from deckmeet.functions.text import contains_ignore_case
from deckmeet.schemas import JOB_METRIC_FIELDS

JOB_MARKER = ">>> Starting Job:"

# Hadoop labels for the job counters included in the summary.
COUNTER_LABELS = {
    "map_input": "Map input records",
    "map_output": "Map output records",
    "combine_output": "Combine output records",
    "shuffle_bytes": "Reduce shuffle bytes",
    "cpu_ms": "CPU time spent (ms)",
    "total_ms": "Total time spent by all maps in occupied slots (ms)",
}

RUN_SETTINGS = ("dataset", "min_size", "combiner")

_FIRST_LINE = r"regexp_extract(section, r'(?U)\A\s*+([^\r\n]*\S)', 1)"


def with_run_settings(logs: DataFrame) -> DataFrame:
    """Filter to ``.log`` files and parse run settings from names like ``PREFIX_DATASET_MINSIZE_VARIANT.log``.

    For a name with fewer than three parts, ``well_named`` is false and the settings are ``Unknown``, 0 and ``ON``.
    """
    name_parts = "split(replace(file_name, '.log', ''), '_')"
    return logs.filter("endswith(file_name, '.log')").selectExpr(
        "file_name AS log_file",
        f"if(size({name_parts}) >= 3, get({name_parts}, 1), 'Unknown') AS dataset",
        f"coalesce(try_cast(get({name_parts}, 2) AS int), 0) AS min_size",
        f"if({contains_ignore_case(f'get({name_parts}, 3)', 'nocombine')}, 'OFF', 'ON') AS combiner",
        f"size({name_parts}) >= 3 AS well_named",
        "log_text",
    )


def parse_log_sections(logs: DataFrame) -> DataFrame:
    """Split each log into one row per section, numbered by ``job_no``. Section 0 is the text before the first job.

    The job name is the section's first non-blank line. Each counter uses its first occurrence and defaults to 0;
    a value that overflows ``bigint`` is null.
    """
    counter_exprs = (
        rf"try_cast('0' || regexp_extract(section, r'{re.escape(label)}=(\d+)', 1) AS bigint) AS {name}"
        for name, label in COUNTER_LABELS.items()
    )
    return (
        with_run_settings(logs)
        .selectExpr(
            "*", f"posexplode(split(log_text, '{JOB_MARKER}')) AS (job_no, section)"
        )
        .selectExpr(
            "log_file",
            "well_named",
            "job_no",
            *RUN_SETTINGS,
            f"{_FIRST_LINE} AS job_name",
            *counter_exprs,
        )
    )


def filter_job_sections(sections: DataFrame) -> DataFrame:
    """Filter the output of ``parse_log_sections`` to job sections."""
    return sections.filter("job_no > 0").drop("well_named")


def extract_job_metrics(logs: DataFrame) -> DataFrame:
    """Return one row per job in each log, with the run settings, job name and counters."""
    return filter_job_sections(parse_log_sections(logs))


def upsert_metrics(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert metrics by ``log_file``, replacing all existing rows for each log present in ``updates``."""
    unchanged = existing.join(
        updates.select("log_file").distinct(), "log_file", "left_anti"
    )
    return updates.select(*JOB_METRIC_FIELDS).unionByName(unchanged)


def aggregate_job_costs(metrics: DataFrame) -> DataFrame:
    """Aggregate cost metrics by run settings and job name."""
    return metrics.groupBy(*RUN_SETTINGS, "job_name").agg(
        *exprs(
            "count(*) AS jobs",
            "count_if(cpu_ms = 0) AS without_cpu",
            "sum(cpu_ms) AS cpu_ms",
            "sum(shuffle_bytes) AS shuffle_bytes",
            "max(total_ms) AS max_total_ms",
        )
    )


def merge_costs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the ``aggregate_job_costs`` results for two sets of logs."""
    agg_exprs = (
        *sum_columns("jobs", "without_cpu", "cpu_ms", "shuffle_bytes"),
        *exprs("max(max_total_ms) AS max_total_ms"),
    )
    return left.unionByName(right).groupBy(*RUN_SETTINGS, "job_name").agg(*agg_exprs)
