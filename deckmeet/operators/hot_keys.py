"""Salted joins for skewed keys.

Adaptive query execution splits a skewed partition only above a size threshold, and only when both sides of the join
come directly from a shuffle. This module profiles the key distribution first and assigns each hot key a number of
*salts* proportional to its row count. Its rows on the skewed side are distributed across the salts, and its few rows
on the other side are replicated once per salt. Other keys are joined as usual. The salt counts are literals in the
query plan, so Spark can still estimate the size of the other side and broadcast it if it is small.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeet.functions import exprs, sum_columns
from deckmeet.session import get_shuffle_partitions

# Each salt covers at most 1/N of an average task's load, so a few salts hashed to one task do not overload it.
_SHARES_PER_TASK = 4
# Keys are counted by hash slot to bound the aggregation size. With this many slots, few keys collide with a hot key.
_SLOTS_PER_SHARE = 64
_JOIN_TYPES = ("inner", "left", "semi", "anti")


class SkewProfile:
    """Profile of the skewed values of ``keys`` in ``rows``, with each row weighted by the SQL expression ``weight``.

    Profiling takes one pass over those columns. It affects only load balancing, never the join result, so it can
    use existing counts or a table that is cheaper to scan than the one being joined.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], weight: str = "1") -> None:
        max_salts = _SHARES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        # Cast to the profiled types, because equal numbers of different types hash differently.
        cast_keys = ", ".join(
            f"try_cast({key} AS {dtype})" for key, dtype in rows.select(*keys).dtypes
        )
        self._keys = list(keys)
        self._slot = f"pmod(xxhash64({cast_keys}), {max_salts * _SLOTS_PER_SHARE})"
        slot_loads = rows.groupBy(*exprs(f"{self._slot} AS slot")).agg(
            *exprs(f"nvl(sum({weight}), 0) AS load")
        )
        # Fewer than ``max_salts`` slots can exceed ``1 / max_salts`` of the total load, regardless of table size.
        top_loads = dict(
            slot_loads.rollup("slot")
            .agg(*sum_columns("load"))
            .orderBy(F.desc("load"))
            .take(max_salts + 1)
        )
        total = top_loads.pop(None, 0)
        self._salts = {
            slot: ceil(load * max_salts / total)
            for slot, load in top_loads.items()
            if load * max_salts > total
        }

    def join(
        self,
        skewed: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Compute ``skewed.join(lookup, [*keys, *also], how)`` with salting. ``lookup`` must have few rows per key.

        Each row's salt is derived from its partition ID, which spreads even exact duplicates and is stable
        across task retries. Null keys are also salted, and never match.
        """
        if how not in _JOIN_TYPES:
            raise ValueError(f"how must be one of {', '.join(_JOIN_TYPES)}")
        if not self._salts:
            return skewed.join(lookup, [*self._keys, *also], how)
        map_entries = ", ".join(
            f"{slot}L, {num_salts}" for slot, num_salts in self._salts.items()
        )
        # Check IN first: a list of literals uses a hash lookup, whereas a map lookup is a linear scan.
        num_salts = f"if({self._slot} IN ({', '.join(map(str, self._salts))}), map({map_entries})[{self._slot}], 1)"
        salted = skewed.selectExpr("*", f"spark_partition_id() % {num_salts} AS _salt")
        replicated = lookup.selectExpr(
            "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
        )
        return salted.join(replicated, [*self._keys, *also, "_salt"], how).drop("_salt")


def salted_join(
    skewed: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Profile ``skewed`` and apply ``SkewProfile.join``. This scans the join keys of ``skewed`` twice."""
    return SkewProfile(skewed, keys).join(skewed, lookup, how)
