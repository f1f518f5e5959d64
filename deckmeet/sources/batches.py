"""Storage for the numbered output batches of incremental and streaming jobs.

Each batch is a ``batch=<number>`` directory with one subdirectory per table, committed atomically by
writing a completion marker. A job that fails mid-batch therefore leaves the previous state intact, and
retries are idempotent because a job can detect and skip a batch that is already committed.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from deckmeet.sources import folders
from deckmeet.sources.paths import get_file_system
from deckmeet.sources.scratch import HIGH_COMPRESSION_CODEC
from deckmeet.sources.tables import create_empty_table

_BATCH_DIR_PREFIX = "batch="


@dataclass(frozen=True)
class BatchStore:
    """A store of batches under one root directory. Concurrent writers are not supported."""

    spark: SparkSession
    root: str
    _written: set[int] = field(default_factory=set, init=False)
    _superseded: dict[int, list[tuple[int, str]]] = field(
        default_factory=dict, init=False
    )

    def folder(self, number: int) -> str:
        """Return the directory path of a batch."""
        return f"{self.root}/{_BATCH_DIR_PREFIX}{number}"

    def finished(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        fs, marker_glob = get_file_system(
            self.spark, f"{self.root}/{_BATCH_DIR_PREFIX}*/{folders.COMPLETION_MARKER}"
        )
        dir_names = (
            marker.getPath().getParent().getName()
            for marker in fs.globStatus(marker_glob) or ()
        )
        return sorted(
            int(dir_name.removeprefix(_BATCH_DIR_PREFIX)) for dir_name in dir_names
        )

    def next_number(self) -> int:
        """Return the number following the latest committed batch, or 0 if there is none."""
        return max(self.finished(), default=-1) + 1

    def is_finished(self, number: int) -> bool:
        """Return whether a batch has been committed."""
        return folders.is_finished(self.spark, self.folder(number))

    @contextmanager
    def writing(self, number: int) -> Iterator[dict[str, Any]]:
        """Open a batch for writing and commit it on successful exit; see ``folders.writing``."""
        self._superseded[number] = []
        with folders.writing(self.spark, self.folder(number), redo=True) as metadata:
            yield metadata
        self._written.add(number)
        for earlier_batch, subdir in self._superseded.pop(number - 1, []):
            if earlier_batch in self._written:
                fs, path = get_file_system(
                    self.spark, f"{self.folder(earlier_batch)}/{subdir}"
                )
                fs.delete(path, True)

    def supersede(self, number: int, subdirs: Sequence[tuple[int, str]]) -> None:
        """Mark subdirectories of earlier batches as superseded by the batch being written.

        They are retained for one more batch to protect in-flight reads, then deleted only if this instance
        wrote them. Output from previous runs is never deleted.
        """
        self._superseded[number].extend(subdirs)

    def write(
        self,
        number: int,
        table_name: str,
        rows: DataFrame,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write a Parquet table to a batch and return a DataFrame backed by the written files."""
        path = f"{self.folder(number)}/{table_name}"
        rows.write.parquet(
            path, partitionBy=partition_by, compression=HIGH_COMPRESSION_CODEC
        )
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(
        self, table_name: str, schema: str, batch_numbers: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a Parquet table from the given batches, defaulting to all committed batches."""
        batch_numbers = self.finished() if batch_numbers is None else batch_numbers
        return self.read_folders(
            [(number, table_name) for number in batch_numbers], schema
        )

    def read_folders(
        self, subdirs: Sequence[tuple[int, str]], schema: str
    ) -> DataFrame:
        """Read Parquet data from the given ``(batch number, subdirectory)`` pairs."""
        if not subdirs:
            return create_empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *(f"{self.folder(number)}/{subdir}" for number, subdir in subdirs)
        )
