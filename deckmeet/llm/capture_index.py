"""A two-level index of text lines that start with a key and a space, as used for web archive captures.

The lines are range-partitioned into sorted shards. Each shard is a file of compressed blocks followed by a sparse
directory with the first key of each block. A lookup binary-searches the shards and then a directory, and reads only the
blocks that may contain the key. A hot key spans multiple blocks and shards, which different tasks write and read.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from deckmeet.llm.shared_files import SharedFolder
from deckmeet.operators.frames import repartition_for_fanout

BLOCK_LINES = 1000

_BYTE_RANGE_SCHEMA = "file string, offset bigint, length bigint"


class Shard(NamedTuple):
    """A shard's first key, and the file and byte range of its directory."""

    first_key: str
    file: str
    offset: int
    length: int


def write_index(
    lines_df: DataFrame, uri: str, block_lines: int = BLOCK_LINES
) -> list[Shard]:
    """Write the ``line`` column under ``index/`` and return the shards in order, one per partition.

    Keys must not contain spaces or control characters, so that sorting by line also sorts by key.
    """
    sorted_df = (
        lines_df.select("line").repartitionByRange("line").sortWithinPartitions("line")
    )
    write_partition = partial(_write_shard, uri=uri, block_lines=block_lines)
    return sorted(
        Shard(*row)
        for row in sorted_df.mapInArrow(
            write_partition, f"first_key string, {_BYTE_RANGE_SCHEMA}"
        ).collect()
    )


def lookup_keys(keys_df: DataFrame, uri: str, shards: Sequence[Shard]) -> DataFrame:
    """Return every ``line`` for each distinct ``key``. Keys are range-partitioned so a task reads few directories."""
    blocks_df = locate_blocks(keys_df, uri, shards)
    return repartition_for_fanout(blocks_df, "file", "offset").mapInArrow(
        partial(_read_blocks, uri=uri), "line string"
    )


def locate_blocks(keys_df: DataFrame, uri: str, shards: Sequence[Shard]) -> DataFrame:
    """Return the blocks that a lookup must read, each with the ``keys`` to look up in it."""
    sorted_df = (
        keys_df.select("key")
        .distinct()
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    return sorted_df.mapInArrow(
        partial(_search_directories, uri=uri, shards=shards),
        f"{_BYTE_RANGE_SCHEMA}, keys array<string>",
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    blocks = batched(
        chain.from_iterable(batch["line"].to_pylist() for batch in batches), block_lines
    )
    if not (first_block := next(blocks, None)):
        return
    with SharedFolder(uri) as folder, folder.create("index", ".cdxj.gz") as file:
        directory = []
        for block in chain([first_block], blocks):
            byte_range = file.append(_encode_lines(block))
            directory.append(
                f"{_extract_key(block[0])} {byte_range.offset} {byte_range.length}"
            )
        shard = Shard(
            _extract_key(first_block[0]), *file.append(_encode_lines(directory))
        )
    yield pa.RecordBatch.from_pylist([shard._asdict()])


def _search_directories(
    batches: Iterator[pa.RecordBatch], uri: str, shards: Sequence[Shard]
) -> Iterator[pa.RecordBatch]:
    shard_first_keys = [shard.first_key for shard in shards]
    with SharedFolder(uri) as folder:
        for batch in batches:
            for shard_idx, keys in _group_keys_by_range(
                shard_first_keys, batch["key"].to_pylist()
            ).items():
                _, file, *directory_range = shards[shard_idx]
                block_first_keys, offsets, lengths = zip(
                    *(
                        line.split(" ")
                        for line in _decode_lines(folder.read(file, *directory_range))
                    )
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "file": file,
                            "offset": int(offsets[block_idx]),
                            "length": int(lengths[block_idx]),
                            "keys": block_keys,
                        }
                        for block_idx, block_keys in _group_keys_by_range(
                            block_first_keys, keys
                        ).items()
                    ]
                )


def _group_keys_by_range(
    first_keys: Sequence[str], keys: Iterable[str]
) -> dict[int, list[str]]:
    """Assign each key to the ranges that may contain it: those that start with the key, and the preceding range."""
    keys_by_range = defaultdict(list)
    for key in keys:
        for range_idx in range(
            max(bisect_left(first_keys, key) - 1, 0), bisect_right(first_keys, key)
        ):
            keys_by_range[range_idx].append(key)
    return keys_by_range


def _read_blocks(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    with SharedFolder(uri) as folder:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            lines = _decode_lines(
                folder.read(block["file"], block["offset"], block["length"])
            )
            # "!" sorts immediately after the space, so it gives an exclusive upper bound for the key's lines.
            matches = (
                lines[bisect_left(lines, f"{key} ") : bisect_left(lines, f"{key}!")]
                for key in block["keys"]
            )
            yield pa.record_batch(
                {"line": pa.array(chain.from_iterable(matches), pa.string())}
            )


def _extract_key(line: str) -> str:
    return line.partition(" ")[0]


def _encode_lines(lines: Iterable[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def _decode_lines(content: bytes) -> list[str]:
    return content.decode().split("\n")[:-1]
