"""A bounded-size sketch that gives an upper bound on the weight of any term.

Like a Bloom filter, it has one-sided error. Each term hashes to two slots, each slot stores the maximum weight of its
terms, and a lookup returns the minimum of the two. If the sketch is over capacity, bounds get looser but remain valid.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deckmeet.functions import exprs

SKETCH_BYTES = 64 << 20

_SLOTS_PER_TERM = 512
_CHUNK_BITS = 18
_MAX_SLOT_VALUE = 255


def build_sketch(bounds: DataFrame, max_bytes: int = SKETCH_BYTES) -> np.ndarray:
    """Build a sketch from a materialized DataFrame of hashed ``term`` and positive ``bound``.

    Only the sketch itself is collected to the driver.
    """
    bits = min(_SLOTS_PER_TERM * bounds.count() + 2, max(max_bytes, 2)).bit_length() - 1
    chunk_bits = min(bits, _CHUNK_BITS)

    def build_chunk(slots: pa.Table) -> pa.Table:
        levels = np.zeros(1 << chunk_bits, np.uint8)
        levels[slots["slot"].to_numpy() % len(levels)] = slots["level"].to_numpy()
        return pa.table({"chunk": slots["chunk"][:1], "levels": [levels.tobytes()]})

    slot_exprs = ", ".join(
        f"shiftright(term, {shift}) & {(1 << bits) - 1}" for shift in _hash_shifts(bits)
    )
    slot_updates = bounds.selectExpr(
        f"explode(array({slot_exprs})) AS slot",
        f"ceil(least(bound, 1) * {_MAX_SLOT_VALUE}) AS level",
    )
    slots = slot_updates.groupBy(
        *exprs(f"slot div {1 << chunk_bits} AS chunk", "slot")
    ).agg(*exprs("max(level) AS level"))
    sketch = np.zeros((1 << bits - chunk_bits, 1 << chunk_bits), np.uint8)
    for chunk, levels in (
        slots.groupBy("chunk")
        .applyInArrow(build_chunk, "chunk bigint, levels binary")
        .collect()
    ):
        sketch[chunk] = np.frombuffer(levels, np.uint8)
    return sketch.ravel()


def upper_bounds(sketch: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return an upper bound on each term's weight, capped at 1. Unknown terms usually get 0."""
    levels = (
        sketch[terms >> shift & len(sketch) - 1]
        for shift in _hash_shifts(len(sketch).bit_length() - 1)
    )
    return np.minimum(*levels) / _MAX_SLOT_VALUE


def _hash_shifts(bits: int) -> tuple[int, int]:
    return 64 - bits, max(64 - 2 * bits, 0)
