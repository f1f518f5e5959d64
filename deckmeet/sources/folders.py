"""Commit output directories with a completion marker.

A directory is complete once it contains the marker file, which is written last and stores metadata
about the run. Incomplete directories are ignored, and output is never overwritten.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from deckmeet.sources.paths import exists, get_file_system
from deckmeet.sources.scratch import temporary_scratch

COMPLETION_MARKER = "_FINISHED.json"


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains the completion marker."""
    return exists(spark, f"{folder}/{COMPLETION_MARKER}")


def read_completion_metadata(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the run metadata from a directory's completion marker."""
    return read_json(spark, f"{folder}/{COMPLETION_MARKER}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = get_file_system(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a new JSON file under a temporary name, then rename it so that readers never see a partial file."""
    fs, temp_path = get_file_system(spark, f"{path}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()
    _rename(spark, f"{path}.draft", path)


@contextmanager
def writing(
    spark: SparkSession, folder: str, *, redo: bool = False
) -> Iterator[dict[str, Any]]:
    """Manage a write to a new directory, adding the completion marker only if the block succeeds.

    Metadata added to the yielded dictionary is stored in the marker, and scratch space used in the block is
    released. ``redo`` is for subdirectories whose names a restartable job generates: instead of raising an
    error, an incomplete one is renamed to a hidden path and kept for inspection.
    """
    if exists(spark, folder):
        if not redo or is_finished(spark, folder):
            raise FileExistsError(f"{folder} already exists")
        parent, name = folder.rsplit("/", 1)
        _rename(
            spark,
            folder,
            f"{parent}/_unfinished-{name.replace('=', '-')}-{uuid.uuid4().hex[:8]}",
        )
    metadata: dict[str, Any] = {}
    with temporary_scratch(spark):
        yield metadata
    write_json(spark, f"{folder}/{COMPLETION_MARKER}", metadata)


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = get_file_system(spark, path)
    if not fs.rename(hadoop_path, get_file_system(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")
