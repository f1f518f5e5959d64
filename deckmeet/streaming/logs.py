"""Streaming job that aggregates costs from benchmark logs.

Each batch stores a full snapshot of the totals, one row per run configuration and job, superseding the previous one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deckmeet.operators.job_metrics import (
    extract_job_metrics,
    aggregate_job_costs,
    merge_costs,
)
from deckmeet.sources.batches import BatchStore
from deckmeet.sources.log_files import list_logs, read_listed_logs
from deckmeet.sources.paths import require_path_exists
from deckmeet.sources.scratch import materialize_with_metrics, temporary_scratch
from deckmeet.streaming.runner import start_foreach_batch, start_polling

_TABLE_SCHEMAS = {
    "totals": "dataset string, min_size int, combiner string, job_name string, "
    "jobs bigint, without_cpu bigint, cpu_ms bigint, shuffle_bytes bigint, max_total_ms bigint",
    "counted": "file string",
}


def start_cost_totals(
    logs: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain cost totals per run configuration and job from a stream of complete logs."""
    return start_foreach_batch(logs, folder, _merge_log_batch, every)


def watch_log_folder(
    spark: SparkSession, log_folder: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Poll a directory for new ``.log`` files and update the cost totals. Logs must be complete when they appear.

    Spark's file stream source skips hidden files, so each trigger anti-joins the directory listing with the files
    already processed. File names and totals are committed in the same batch, so a crash cannot double-count or
    lose a log. No batch is written when there are no new logs.
    """
    require_path_exists(spark, log_folder, "log folder")
    batches = BatchStore(spark, folder)

    def process_new_logs() -> None:
        processed_files = _read_latest_snapshot(batches, "counted")
        batch_id = batches.next_number()
        with temporary_scratch(spark):
            unprocessed_files = list_logs(spark, log_folder).join(
                processed_files, "file", "anti"
            )
            new_files, metrics = materialize_with_metrics(
                unprocessed_files, "count(*) AS logs"
            )
            if metrics.logs:
                with batches.writing(batch_id):
                    _merge_log_batch(
                        batches, batch_id, read_listed_logs(new_files, log_folder)
                    )
                    _replace(
                        batches, batch_id, "counted", processed_files.union(new_files)
                    )

    return start_polling(spark, folder, process_new_logs, every)


def cost_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost totals for all logs processed so far."""
    return _read_latest_snapshot(BatchStore(spark, folder), "totals")


def _merge_log_batch(batches: BatchStore, number: int, logs: DataFrame) -> None:
    _replace(
        batches,
        number,
        "totals",
        merge_costs(
            aggregate_job_costs(extract_job_metrics(logs)),
            _read_latest_snapshot(batches, "totals"),
        ),
    )


def _read_latest_snapshot(batches: BatchStore, table: str) -> DataFrame:
    return batches.read(table, _TABLE_SCHEMAS[table], batches.finished()[-1:])


def _replace(
    batches: BatchStore, number: int, table: str, snapshot_df: DataFrame
) -> None:
    batches.write(number, table, snapshot_df)
    batches.supersede(number, [(number - 1, table)])
