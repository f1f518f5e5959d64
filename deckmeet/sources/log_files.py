"""Read and write directories of run logs, with one text file per run.

Spark's file sources skip empty files and names that start with a dot or an underscore. These are still valid logs, so
the driver lists the directory and the executors read the files through ``pyarrow.fs``.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from deckmeet.operators.frames import repartition_for_fanout
from deckmeet.sources.paths import (
    get_file_system,
    resolve_folder_uri,
    require_path_exists,
)

_LOG_SUFFIX = ".log"
_SCHEMA = "file_name string, log_text string"
_LOGS_PER_BATCH = 50

# Invalid file names are replaced with a hash. The original name is stored in a sidecar file with this extra suffix.
_NAME_SUFFIX = ".name"
_HASHED_NAME_PREFIX = "renamed-"
_MAX_NAME_BYTES = 255


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``.log`` file in a directory into one row of ``file_name`` and ``log_text``."""
    require_path_exists(spark, folder, "log folder")
    return read_listed_logs(list_logs(spark, folder), folder)


def list_logs(spark: SparkSession, folder: str) -> DataFrame:
    """List the names of a directory's ``.log`` files in a ``file`` column."""
    fs, root = FileSystem.from_uri(resolve_folder_uri(spark, folder))
    entries = fs.get_file_info(FileSelector(root))
    file_names = [
        entry.base_name
        for entry in entries
        if entry.is_file and entry.base_name.endswith(_LOG_SUFFIX)
    ]
    return spark.createDataFrame(pa.table({"file": pa.array(file_names, pa.string())}))


def read_listed_logs(listing: DataFrame, folder: str) -> DataFrame:
    """Like ``read_logs``, for a subset of the files returned by ``list_logs``."""
    uri = resolve_folder_uri(listing.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _read_files(
            uri, chain.from_iterable(batch["file"].to_pylist() for batch in batches)
        )

    return repartition_for_fanout(listing).mapInArrow(read_partition, _SCHEMA)


def export_logs(logs: DataFrame, folder: str) -> None:
    """Write each row's ``log_text`` to its ``file_name`` in a new directory. Task retries are idempotent."""
    fs, hadoop_path = get_file_system(logs.sparkSession, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{folder} already exists")
    fs.mkdirs(hadoop_path)
    uri = resolve_folder_uri(logs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                if (safe_name := _to_safe_file_name(name)) != name:
                    _write_text(arrow_fs, f"{root}/{safe_name}{_NAME_SUFFIX}", name)
                _write_text(arrow_fs, f"{root}/{safe_name}", text)
        yield from ()

    export_df = logs.select("file_name", "log_text").mapInArrow(
        write_partition, "file_name string"
    )
    export_df.write.format("noop").mode("append").save()


def _read_files(uri: str, file_names: Iterable[str]) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)

    def get_original_name(file: str) -> str:
        sidecar_path = f"{root}/{file}{_NAME_SUFFIX}"
        return (
            _read_text(fs, sidecar_path)
            if file.startswith(_HASHED_NAME_PREFIX)
            and fs.get_file_info(sidecar_path).is_file
            else file
        )

    for file_batch in batched(file_names, _LOGS_PER_BATCH):
        log_texts = [_read_text(fs, f"{root}/{file}") for file in file_batch]
        yield pa.record_batch(
            {
                "file_name": list(map(get_original_name, file_batch)),
                "log_text": log_texts,
            }
        )


def _to_safe_file_name(name: str) -> str:
    if (
        name.strip(".")
        and not {"/", "\0"} & set(name)
        and len(name.encode()) <= _MAX_NAME_BYTES
    ):
        return name
    return f"{_HASHED_NAME_PREFIX}{hashlib.sha256(name.encode()).hexdigest()}{_LOG_SUFFIX if name.endswith(_LOG_SUFFIX) else ''}"


def _read_text(fs: FileSystem, path: str) -> str:
    with fs.open_input_stream(path, compression=None) as file:
        return file.read().decode(errors="replace")


def _write_text(fs: FileSystem, path: str, text: str) -> None:
    with fs.open_output_stream(path, compression=None) as file:
        file.write(text.encode())
