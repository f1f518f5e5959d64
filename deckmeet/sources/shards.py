"""Store tables as numbered shards that tasks read on demand from shared storage.

Running many queries against a large index requires matching each query block with many shards. A shuffle would
replicate the index once per block, and a broadcast would route it through the driver. Stored shards are written once.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame

from deckmeet.sources.paths import resolve_folder_uri
from deckmeet.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class StoredShards:
    """A reference to stored shards that is cheap to serialize with every task."""

    uri: str

    def read(self, number: int) -> pa.Table | None:
        """Read one shard, or return ``None`` if it has no rows. Row order is not guaranteed."""
        fs, root = FileSystem.from_uri(self.uri)
        parts = []
        for entry in fs.get_file_info(
            FileSelector(f"{root}/shard={number}", allow_not_found=True)
        ):
            if entry.extension == "parquet":
                with fs.open_input_file(entry.path) as file:
                    parts.append(pq.ParquetFile(file).read(use_threads=False))
        if not parts and fs.get_file_info(root).type == FileType.NotFound:
            raise FileNotFoundError(
                f"the shards at {self.uri} are gone, or out of this executor's reach"
            )
        return pa.concat_tables(parts) if parts else None


def store_shards(df: DataFrame) -> StoredShards:
    """Write a DataFrame to scratch space, partitioned by ``shard``. Each shard must fit in a task's memory."""
    folder = new_scratch_path(df.sparkSession)
    df.write.partitionBy("shard").parquet(folder)
    return StoredShards(resolve_folder_uri(df.sparkSession, folder))
