"""Best-fit bin packing of document chunks into training sequences, in bulk-synchronous steps.

A chunk longer than half the capacity starts its own sequence. In each step, the remaining chunks and the gaps (free
space) of open sequences are range-sorted and ranked. A sweep from longest to shortest assigns each chunk to the
smallest gap that fits it, or to a new sequence if there is none. Rows of equal size are interchangeable, so the sweep
processes whole rank ranges at once. Each chunk then derives its gap from its rank and is grouped with that gap in a
window partition of at most ``capacity`` chunks.

A gap is filled until its remaining space is smaller than the last chunk placed. The remainder becomes a gap in the next
step, and any chunk for which it is the best fit is deferred. Gaps therefore at least halve with each step, and at most
log2(capacity) steps produce the same sequence count and fill levels as single-machine best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.llm.columns import restore_columns, stash_columns
from deckmeet.operators.ordering import number_rows
from deckmeet.sources.scratch import materialize

SEQUENCE_TOKENS = 1024


class _GapGroup(NamedTuple):
    """Equal-sized gaps at consecutive ranks. ``must_await`` marks new gaps that cannot be filled until a later step."""

    size: int
    must_await: bool
    first: int
    number: float


class _PieceAllocation(NamedTuple):
    """An allocation of equal-sized chunks ranked in [``first``, ``stop``) to consecutive gaps, ``each`` per gap."""

    size: int
    first: int
    stop: int
    first_gap: int
    each: int


def pack(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, filling sequences contiguously from 0.

    Existing columns with those two names are overwritten, and the rest are preserved. Duplicate rows are packed
    separately, and rows of equal length are placed in input order. A row whose length is null, below 1 or above
    ``capacity`` gets nulls. Sequence ids are not consecutive. Empty input produces no rows.
    """
    staged = materialize(
        stash_columns(
            chunks, "bigint(length) AS size", "monotonically_increasing_id() AS id"
        )
    )
    is_short = f"size BETWEEN 1 AND {capacity // 2}"
    is_long = f"size BETWEEN {capacity // 2 + 1} AND {capacity}"
    entries = staged.filter(f"size BETWEEN 1 AND {capacity - 1}").selectExpr(
        "id", f"{is_long} AS is_gap", f"least(size, {capacity} - size) AS size"
    )
    packed = staged.filter(f"({is_short}) IS NOT TRUE").selectExpr(
        "*",
        f"if({is_long}, id, NULL) AS sequence_id",
        f"if({is_long}, 0L, NULL) AS offset",
    )
    if step_placements := list(_fill_gaps(entries, capacity)):
        packed = packed.unionByName(
            staged.filter(is_short).join(reduce(DataFrame.union, step_placements), "id")
        )
    return restore_columns(packed, chunks, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids``, the ``doc_ids`` and the ``offsets`` of its chunks.

    Each group is bounded by the sequence capacity, even for long or heavily duplicated documents. Unassigned chunks
    are dropped, null ``ids`` are treated as empty, and a null ``doc_id`` is kept in ``doc_ids``. Other columns are
    ignored, and empty input produces no rows.
    """
    chunks_expr = "sort_array(collect_list(struct(offset, doc_id, nvl(ids, X'') AS ids))) AS pieces"
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(*exprs(chunks_expr))
    )
    ids_expr = "aggregate(pieces.ids, X'', (joined, own) -> concat(joined, own)) AS ids"
    return sequences.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def _fill_gaps(entries: DataFrame, capacity: int) -> Iterator[DataFrame]:
    """Yield the placements made in each step. An entry is either a pending chunk or a gap keyed by its sequence id."""
    while allocations := list(
        _plan_allocations(entries.groupBy("is_gap", "size").count().collect(), capacity)
    ):
        placements = materialize(
            _assign_placements(
                number_rows(entries, *exprs("NOT is_gap", "-size", "id")),
                allocations,
                capacity,
            )
        )
        yield placements.filter("offset IS NOT NULL").select(
            "id", "sequence_id", "offset"
        )
        # Drop gaps that went unused or could still fit their last chunk's size: no deferred chunk needs them.
        entries = placements.filter(
            "offset IS NULL OR rest BETWEEN 1 AND size - 1"
        ).selectExpr(
            "if(offset IS NULL, id, sequence_id) AS id",
            "offset IS NOT NULL AS is_gap",
            "nvl(rest, size) AS size",
        )


def _plan_allocations(
    histogram: list[tuple[bool, int, int]], capacity: int
) -> Iterator[_PieceAllocation]:
    """Yield allocations for the chunks that can be placed in this step, given the gap and chunk counts by size.

    Ranks start at 1, with gaps before chunks and sizes descending. New sequences are ranked after all existing entries.
    """
    gaps = [_GapGroup(capacity, False, 1 + sum(count for *_, count in histogram), inf)]
    rank = 1
    for is_gap, size, count in sorted(histogram, reverse=True):
        stop = rank + count
        if is_gap:
            insort(gaps, _GapGroup(size, False, rank, count))
            rank = stop
        while rank < stop:
            best_fit = gaps.pop(bisect_left(gaps, (size,)))
            chunks_per_gap = min(best_fit.size // size, stop - rank)
            gaps_used = min(best_fit.number, (stop - rank) // chunks_per_gap)
            remainder = best_fit.size - chunks_per_gap * size
            if not best_fit.must_await:
                yield _PieceAllocation(
                    size,
                    rank,
                    rank + gaps_used * chunks_per_gap,
                    best_fit.first,
                    chunks_per_gap,
                )
            if gaps_used < best_fit.number:
                insort(
                    gaps,
                    best_fit._replace(
                        first=best_fit.first + gaps_used,
                        number=best_fit.number - gaps_used,
                    ),
                )
            insort(
                gaps,
                _GapGroup(
                    remainder,
                    best_fit.must_await or remainder < size,
                    best_fit.first,
                    gaps_used,
                ),
            )
            rank += gaps_used * chunks_per_gap


def _assign_placements(
    ranked: DataFrame, allocations: list[_PieceAllocation], capacity: int
) -> DataFrame:
    """Return each chunk's placement and the space left after it. ``offset`` and ``rest`` are null if it is deferred."""
    # There are at most a few allocations per size, so the table is small enough to broadcast.
    allocations_df = ranked.sparkSession.createDataFrame(
        pa.table(list(zip(*allocations)), names=_PieceAllocation._fields)
    ).hint("broadcast")
    join_condition = exprs(
        "entry.size = lot.size AND position >= lot.first AND position < lot.stop"
    )
    slot_expr = "nvl(first_gap + (position - lot.first) div each, position) AS slot"
    slotted = ranked.alias("entry").join(
        allocations_df.alias("lot"), join_condition, "left"
    )
    slotted = slotted.selectExpr(
        "id",
        "is_gap",
        "entry.size",
        "position",
        slot_expr,
        "each IS NOT NULL AS is_placed",
    )
    slot_window = "OVER (PARTITION BY slot ORDER BY position)"
    filled_expr = f"if(is_placed, sum(if(is_gap, {capacity} - size, size)) {slot_window}, NULL) AS filled"
    return (
        slotted.selectExpr(
            "id",
            "is_gap",
            "size",
            f"first(id) {slot_window} AS sequence_id",
            filled_expr,
        )
        .filter("NOT is_gap")
        .selectExpr(
            "id",
            "size",
            "sequence_id",
            "filled - size AS offset",
            f"{capacity} - filled AS rest",
        )
    )
