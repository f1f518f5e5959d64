"""Build and store sharded indexes once on the executors, then search them with blocks of queries.

An index is a list of NumPy arrays for one shard of the data. Tasks load the indexes sequentially from shared storage,
so they are never shuffled or sent through the driver, regardless of the number of queries.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deckmeet.session import get_shuffle_partitions
from deckmeet.sources.shards import StoredShards, store_shards

QUERIES_PER_BLOCK = 256

# Maximum number of shards searched per task, which limits the work lost when an executor fails.
_SHARDS_PER_GROUP = 256

Arrays = list[np.ndarray]


class ShardedIndex(NamedTuple):
    """Stored indexes for shard ids 0 to ``shards - 1``."""

    stored: StoredShards
    shards: int

    def load(self, shard_ids: Iterable[int]) -> Iterator[Arrays]:
        """Yield the arrays of each requested non-empty shard, with signed integers upcast to int64."""
        for shard_id in shard_ids:
            if (row := self.stored.read(shard_id)) is not None:
                with np.load(io.BytesIO(row["arrays"][0].as_py())) as archive:
                    yield [
                        array.astype(np.int64) if array.dtype.kind == "i" else array
                        for array in archive.values()
                    ]


def store_indexes(
    df: DataFrame,
    key: str,
    shards: int,
    build_index: Callable[[pa.Table], Iterable[np.ndarray]],
) -> ShardedIndex:
    """Hash-partition rows into shards by a unique ``key``, and store the result of ``build_index`` for each shard."""

    def build_shard(shard: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        np.savez(buffer, *map(_downcast_integers, build_index(shard)))
        return pa.table({"shard": shard["shard"][:1], "arrays": [buffer.getvalue()]})

    partitioned = _repartition_evenly(
        df.selectExpr("*", f"int(pmod(xxhash64({key}), {shards})) AS shard"),
        "shard",
        shards,
    )
    return ShardedIndex(
        store_shards(
            partitioned.groupBy("shard").applyInArrow(
                build_shard, "shard int, arrays binary"
            )
        ),
        shards,
    )


def search_shards(
    queries: DataFrame,
    key: str,
    indexes: ShardedIndex,
    search: Callable[[pa.Table, Iterator[Arrays]], pa.Table],
    schema: str,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Run ``search`` on each block of the materialized ``queries`` against all indexes, and return the results.

    Each call covers one shard group (``lane``) and can carry state from shard to shard. Every query is shuffled once
    per group, so there are only as many groups as needed to use all cores and to limit the work per task.
    """
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        queries.count() // queries_per_block + 1, ceil(num_cores / indexes.shards)
    )
    num_groups = min(
        indexes.shards,
        max(ceil(num_cores / num_blocks), ceil(indexes.shards / _SHARDS_PER_GROUP)),
    )

    def search_shard_group(block: pa.Table) -> pa.Table:
        return search(
            block,
            indexes.load(range(block["lane"][0].as_py(), indexes.shards, num_groups)),
        )

    replicated = queries.selectExpr(
        "*", f"explode(sequence(0, {num_groups - 1})) AS lane"
    )
    keyed = replicated.selectExpr(
        "*", f"int(pmod(hash({key}), {num_blocks}) * {num_groups} + lane) AS cell"
    )
    return (
        _repartition_evenly(keyed, "cell", num_blocks * num_groups)
        .groupBy("cell")
        .applyInArrow(search_shard_group, schema)
    )


def _repartition_evenly(df: DataFrame, group_col: str, num_groups: int) -> DataFrame:
    """Distribute groups evenly across partitions by id. Hash partitioning the ids would cause skew."""
    return df.repartitionById(
        min(num_groups, get_shuffle_partitions(df.sparkSession)), group_col
    )


def _downcast_integers(array: np.ndarray) -> np.ndarray:
    if array.dtype.kind != "i":
        return array
    return array.astype(
        np.min_scalar_type(min(int(array.min(initial=0)), ~int(array.max(initial=0))))
    )
