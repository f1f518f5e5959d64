"""Tables appended in batches and partitioned by day, so that per-batch cost does not grow with history.

Each batch writes one subdirectory (a part) per day and a manifest of the batches that contain each day's rows.
Once a day has enough parts, the newest are compacted into the next batch. Compaction is size-tiered: an older part
is included only once the newer ones total at least its size in bytes, so both the number of parts per day and
write amplification stay logarithmic.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeet.functions.times import epoch_day
from deckmeet.sources.batches import BatchStore
from deckmeet.sources.folders import read_json, write_json
from deckmeet.sources.paths import list_child_names, get_folder_size_bytes

_MIN_PARTS_TO_COMPACT = 4
_PARTS = "_PARTS.json"
_DAY_PARTITION_PREFIX = "day="

# Maps each epoch day to its parts as (batch number, size in bytes), oldest first.
PartsByDay = dict[int, list[tuple[int, int]]]


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table stored under ``name`` in each batch with the given ``schema``, partitioned by day on the ``time`` column."""

    name: str
    schema: str
    time: str

    def days(self, store: BatchStore, number: int) -> set[int]:
        """Return the epoch days that have rows as of a batch. The set is empty before batch 0."""
        return set(self._parts(store, number))

    def read(
        self, store: BatchStore, number: int, days: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table as of a batch, optionally pruned to the given day partitions."""
        parts_by_day = {
            day: parts
            for day, parts in self._parts(store, number).items()
            if days is None or day in days
        }
        return store.read_folders(self._folders(parts_by_day), self.schema)

    def append(
        self, store: BatchStore, number: int, rows: DataFrame, *, gather: bool = True
    ) -> None:
        """Append ``rows`` to the previous batch's snapshot as batch ``number``, compacting eligible parts.

        With ``gather=False``, only rows for days being compacted are rebalanced into fewer files. The rest are
        written without a shuffle, which suits wide rows from a stored table; ``rows`` is scanned twice.
        """
        parts_by_day = self._parts(store, number - 1)
        parts_to_compact = {
            day: selected
            for day, parts in parts_by_day.items()
            if (selected := _select_parts_to_compact(parts))
        }
        existing_df = store.read_folders(self._folders(parts_to_compact), self.schema)
        existing_df, new_df = (
            df.selectExpr("*", f"{epoch_day(self.time)} AS day")
            for df in (existing_df, rows)
        )
        should_rebalance = F.lit(gather) | F.col("day").isin(list(parts_to_compact))
        rebalanced_df = existing_df.unionByName(new_df.filter(should_rebalance)).hint(
            "rebalance", "day"
        )
        store.write(
            number,
            self.name,
            rebalanced_df.unionByName(new_df.filter(~should_rebalance)),
            "day",
        )
        table_dir = f"{store.folder(number)}/{self.name}"
        for name in list_child_names(store.spark, table_dir):
            if name.startswith(_DAY_PARTITION_PREFIX):
                day = int(name.removeprefix(_DAY_PARTITION_PREFIX))
                parts, compacted_parts = parts_by_day.get(
                    day, []
                ), parts_to_compact.get(day, [])
                parts_by_day[day] = [
                    *parts[: len(parts) - len(compacted_parts)],
                    (number, get_folder_size_bytes(store.spark, f"{table_dir}/{name}")),
                ]
        write_json(store.spark, f"{table_dir}/{_PARTS}", list(parts_by_day.items()))
        store.supersede(number, self._folders(parts_to_compact))

    def _parts(self, store: BatchStore, number: int) -> PartsByDay:
        return (
            dict(read_json(store.spark, f"{store.folder(number)}/{self.name}/{_PARTS}"))
            if number >= 0
            else {}
        )

    def _folders(self, parts_by_day: PartsByDay) -> list[tuple[int, str]]:
        return [
            (number, f"{self.name}/{_DAY_PARTITION_PREFIX}{day}")
            for day, parts in parts_by_day.items()
            for number, _ in parts
        ]


def _select_parts_to_compact(parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return the longest suffix of ``parts`` whose oldest part is no larger than the rest combined.

    Return an empty list if no such suffix has at least ``_MIN_PARTS_TO_COMPACT`` parts.
    """
    for start in range(len(parts) - _MIN_PARTS_TO_COMPACT + 1):
        if parts[start][1] <= sum(size_bytes for _, size_bytes in parts[start + 1 :]):
            return parts[start:]
    return []
