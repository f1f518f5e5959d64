"""Update the benchmark summary from a folder of run logs.

Each update writes a full snapshot as a new batch in the summary folder, so readers never see a partial
update and earlier versions are retained. Before the first update, the summary is read from any top-level
``.csv`` files in the folder.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from deckmeet.operators.job_metrics import (
    filter_job_sections,
    parse_log_sections,
    upsert_metrics,
)
from deckmeet.sources.batches import BatchStore
from deckmeet.sources.lines import write_lines
from deckmeet.sources.measuring import run_with_observed_metrics
from deckmeet.sources.scratch import materialize
from deckmeet.sources.summary_files import (
    SUMMARY_SORT_COLUMNS,
    read_summary,
    write_summary,
)

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


def mine_logs(logs: DataFrame, output: str) -> DataFrame:
    """Return the job metrics parsed from logs, and write invalid log file names as text to ``output/misnamed``."""
    sections = materialize(parse_log_sections(logs))
    misnamed = sections.where("job_no = 0 AND NOT well_named").selectExpr(
        "log_file AS raw"
    )
    misnamed_path = f"{output}/misnamed"
    count, example = run_with_observed_metrics(
        lambda df: write_lines(df, misnamed_path),
        misnamed,
        "count(*) n",
        "min(raw) one",
    )
    if count:
        log.warning(
            "%d logs, such as %s, are not named PREFIX_DATASET_MINSIZE.log; see %s",
            count,
            example,
            misnamed_path,
        )
    return filter_job_sections(sections)


def update_summary(logs: DataFrame, summary_folder: str) -> DataFrame:
    """Upsert job metrics by log file and return the persisted summary. Logs that yield no rows replace nothing."""
    spark = logs.sparkSession
    store = BatchStore(spark, summary_folder)
    existing_summary = read_latest_summary(spark, summary_folder)
    batch_id = store.next_number()
    with store.writing(batch_id):
        new_metrics = mine_logs(logs, store.folder(batch_id))
        write_summary(
            upsert_metrics(existing_summary, new_metrics),
            f"{store.folder(batch_id)}/summary",
        )
    summary = read_latest_summary(spark, summary_folder)
    log.info(
        "the summary now ends with:\n%s",
        get_last_rows(summary).toPandas().to_string(index=False),
    )
    return summary


def read_latest_summary(spark: SparkSession, summary_folder: str) -> DataFrame:
    """Read the latest committed version of the summary."""
    store = BatchStore(spark, summary_folder)
    committed_ids = store.finished()
    return read_summary(
        spark,
        (
            f"{store.folder(committed_ids[-1])}/summary"
            if committed_ids
            else summary_folder
        ),
    )


def get_last_rows(summary: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the last ``num_rows`` rows of a summary, in its stored sort order."""
    return (
        summary.orderBy(*SUMMARY_SORT_COLUMNS, ascending=False)
        .limit(num_rows)
        .orderBy(*SUMMARY_SORT_COLUMNS)
    )
