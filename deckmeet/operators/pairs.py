"""Many-to-many joins that require the full Cartesian product of rows within each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.operators.frames import repartition_for_fanout
from deckmeet.sources.scratch import materialize

BLOCK_ROWS = 250


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Inner-join two DataFrames of distinct rows, distributing each hot key's row pairs across many tasks.

    Adaptive query execution splits a partition only if its input is large, but a few thousand rows per side produce
    millions of pairs. Both sides of a hot key are therefore hashed into blocks, and each block pair is joined separately.
    """
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    block_count_exprs = (
        f"ceil(count_if(is_left) / {block_rows}) lefts",
        f"ceil(count_if(NOT is_left) / {block_rows}) rights",
    )
    hot_keys = materialize(
        tagged_keys.groupBy(*keys)
        .agg(*exprs(*block_count_exprs))
        .filter("lefts * rights > 1")
    )
    join_keys = [*keys, "lefts_block", "rights_block"]

    def partition_into_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_expr = f"pmod(xxhash64({', '.join(df.columns)}), coalesce({side}, 1)) AS {side}_block"
        replicate_expr = (
            f"explode(sequence(0, coalesce({other_side}, 1) - 1)) AS {other_side}_block"
        )
        return repartition_for_fanout(
            df.join(hot_keys, list(keys), "left").selectExpr(
                *df.columns, block_expr, replicate_expr
            ),
            *join_keys,
        )

    return (
        partition_into_blocks(left, "lefts", "rights")
        .join(partition_into_blocks(right, "rights", "lefts"), join_keys)
        .drop(*join_keys[-2:])
    )
