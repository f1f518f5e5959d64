"""Skew-resistant ranking and running aggregates.

A window function sends all rows of a key to one task. This module instead splits the globally sorted rows
into similarly sized *chunks*, so a hot key spans many chunks. Windows are evaluated within each chunk and
combined with one summary row that aggregates the preceding chunks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from deckmeet.functions import exprs
from deckmeet.sources.scratch import materialize

# Chunks are hash-partitioned, so several small chunks per task balance the load better than one large chunk.
_CHUNKS_PER_PARTITION = 8

# SQL templates that merge an aggregate over preceding chunks with its value within the current chunk.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def number_rows(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Add each row's 1-based ``position`` in the global sort order and its ``chunk`` ID.

    Range partitioning samples its bounds, so the sorted rows are materialized before anything is derived from
    them. Only one row per partition is collected to the driver.
    """
    sorted_rows = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    partition_stats = sorted(
        sorted_rows.groupBy("part").agg(*exprs("min(serial)", "count(*)")).collect()
    )
    offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_row_id
        total_rows += row_count
    position_expr = f"serial + array({', '.join(f'{offset}L' for offset in offsets)})[part] AS position"
    chunk_size = total_rows // (_CHUNKS_PER_PARTITION * len(offsets)) + 1
    return sorted_rows.selectExpr(
        "* EXCEPT (part, serial)", position_expr, f"position div {chunk_size} AS chunk"
    )


def with_preceding_aggregates(
    numbered: DataFrame, keys: Sequence[str], **aggregates: tuple[str, str]
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key.

    ``numbered`` must come from ``number_rows`` with a sort order that starts with ``keys``, which must be
    non-null. Specify each aggregate as ``name=(function, SQL expression)``, where the function is ``sum``, ``min``
    or ``max``. With no preceding values, ``sum`` is 0 and the others are null.
    """
    key_list = ", ".join(keys)
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cross_chunk_window = f"OVER (PARTITION BY {key_list} ORDER BY chunk {window_frame})"
    in_chunk_window = (
        f"OVER (PARTITION BY {key_list}, chunk ORDER BY position {window_frame})"
    )
    prefix_aggregates = (
        numbered.groupBy(*keys, "chunk")
        .agg(
            *exprs(
                *(
                    f"{function}({value}) AS {name}"
                    for name, (function, value) in aggregates.items()
                )
            )
        )
        .selectExpr(
            *keys,
            "chunk",
            f"count(*) {cross_chunk_window} > 0 AS continues",
            *(
                f"{function}({name}) {cross_chunk_window} AS carried_{name}"
                for name, (function, _) in aggregates.items()
            ),
        )
        .filter("continues")
    )
    # Only a chunk's first key can appear in preceding chunks, so at most one row per chunk is broadcast.
    return numbered.join(
        prefix_aggregates.hint("broadcast"), [*keys, "chunk"], "left"
    ).selectExpr(
        *numbered.columns,
        *(
            _MERGE_TEMPLATES[function].format(
                f"carried_{name}", f"{function}({value}) {in_chunk_window}"
            )
            + f" AS {name}"
            for name, (function, value) in aggregates.items()
        ),
    )


def with_run_start(
    events: DataFrame, keys: Sequence[str], max_gap_us: int
) -> DataFrame:
    """Sessionize events by key, adding the first ``at_us`` of each row's session as ``run_start``.

    A session continues while consecutive timestamps for a key are at most ``max_gap_us`` apart.
    """
    lagged = with_preceding_aggregates(
        number_rows(events, *keys, "at_us"), keys, previous_us=("max", "at_us")
    )
    with_boundaries = materialize(
        lagged.selectExpr(
            "*", f"if(at_us - previous_us <= {max_gap_us}, NULL, at_us) AS own_start"
        )
    )
    with_previous_start = with_preceding_aggregates(
        with_boundaries, keys, earlier_start=("max", "own_start")
    )
    return with_previous_start.selectExpr(
        *events.columns, "coalesce(own_start, earlier_start) AS run_start"
    )


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute the ``median`` per key, counting each value ``weight`` times. Even totals average the middle two."""
    numbered = number_rows(histogram, *keys, value)
    totals = materialize(numbered.groupBy(*keys).agg(*exprs(f"sum({weight}) AS total")))
    return (
        with_preceding_aggregates(numbered, keys, below=("sum", weight))
        .join(totals, list(keys))
        .filter(f"2 * below <= total AND 2 * (below + {weight}) >= total")
        .groupBy(*keys)
        .agg(*exprs(f"avg({value}) AS median"))
    )
