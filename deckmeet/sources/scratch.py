"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives the
optimizer accurate size statistics for choosing between a broadcast join and a shuffle join.
Each application uses its own subdirectory, which is deleted when the application exits.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Row, SparkSession

from deckmeet.session import temporary_settings
from deckmeet.sources.measuring import run_with_observed_metrics
from deckmeet.sources.paths import get_file_system

# Stores raw lines in about half the space that the default Parquet codec needs.
HIGH_COMPRESSION_CODEC = "zstd"

_APPLICATION_FOLDER = f"deckmeet-{uuid.uuid4().hex}"
# A materialized table's shuffle files are never read again, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[str]] = ContextVar("folders_of_block")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    root = f"{_get_scratch_root(spark).rstrip('/')}/{_APPLICATION_FOLDER}"
    fs, hadoop_path = get_file_system(spark, root)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    folder = f"{root}/{uuid.uuid4().hex[:12]}"
    _scoped_folders.get([]).append(folder)
    return folder


def materialize(
    rows: DataFrame, partition_by: str | None = None, **options: str | int
) -> DataFrame:
    """Compute a DataFrame once, write it to scratch space with any writer ``options`` and read it back."""
    folder = new_scratch_path(rows.sparkSession)
    _write_parquet(rows, folder, partition_by, **options)
    return _read_materialized_table(rows, folder)


def materialize_with_metrics(
    rows: DataFrame, *metric_exprs: str, **options: str | int
) -> tuple[DataFrame, Row]:
    """Like ``materialize``, but also return SQL aggregates observed during the write."""
    folder = new_scratch_path(rows.sparkSession)
    metrics = run_with_observed_metrics(
        lambda observed_df: _write_parquet(observed_df, folder, **options),
        rows,
        *metric_exprs,
    )
    return _read_materialized_table(rows, folder), metrics


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and release the scratch space used by its intermediate steps."""
    folder = new_scratch_path(spark)
    with temporary_scratch(spark):
        _write_parquet(result_df := compute(), folder)
    return _read_materialized_table(result_df, folder)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            _delete_scratch_folder(table.sparkSession, folder)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch directories and tables created inside the block."""
    created_dirs: list[str] = []
    token = _scoped_folders.set(created_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_dirs:
            _delete_scratch_folder(spark, folder)


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory allocated by ``new_scratch_path`` in this application."""
    fs, hadoop_path = get_file_system(spark, folder)
    fs.delete(hadoop_path, True)


def _write_parquet(
    rows: DataFrame, folder: str, partition_by: str | None = None, **options: str | int
) -> None:
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**options).parquet(folder, partitionBy=partition_by)


def _read_materialized_table(rows: DataFrame, folder: str) -> DataFrame:
    table = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _table_folders[table] = folder
    return table


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a hidden directory in its warehouse."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir}/_checkpoints"
