"""Benchmark samples of the raw feed."""

from pyspark.sql import DataFrame

from deckmeet.operators.validation import IS_VALID, validate_lines

_HASH_BUCKETS = 1_000_000_000


def draw_nested_samples(
    lines: DataFrame, seed: int = 0, large: float = 0.1, small: float = 0.01
) -> DataFrame:
    """Return a large sample of lines, with ``in_small`` flagging those that are also in a nested small sample.

    Sampling is by player pair rather than by line, so all reports of a match stay together and each sample
    preserves the feed's duplicate rate. Rejected lines are sampled by their raw text. Selection uses a seeded
    hash, which needs no shuffle and does not depend on row order.
    """
    if not 0 <= small <= large <= 1:
        raise ValueError(f"expected 0 <= small <= large <= 1, got {small} and {large}")
    pair_hash = f"xxhash64({seed}L, least(utag0, utag1), greatest(utag0, utag1))"
    bucket_expr = (
        f"pmod(if({IS_VALID}, {pair_hash}, xxhash64({seed}L, raw)), {_HASH_BUCKETS})"
    )
    large_sample = validate_lines(lines).filter(
        f"{bucket_expr} < {round(large * _HASH_BUCKETS)}"
    )
    return large_sample.selectExpr(
        *lines.columns, f"{bucket_expr} < {round(small * _HASH_BUCKETS)} AS in_small"
    )
