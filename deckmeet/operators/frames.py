"""Small general-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame

from deckmeet.session import get_shuffle_partitions


def scalar(df: DataFrame, agg_expr: str) -> Column:
    """Return a SQL aggregate over all rows as a scalar subquery, usable as a column in any other DataFrame."""
    return df.selectExpr(agg_expr).scalar()


def collect_distinct_values(df: DataFrame, expression: str) -> set:
    """Collect the distinct values of a low-cardinality SQL expression, such as a date."""
    return {value for (value,) in df.selectExpr(expression).distinct().collect()}


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Adaptive query execution sizes tasks by their input, so it would coalesce a small input into a single
    task even when the output is large.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if it has too few input splits.

    A large table already has enough splits and is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group by the SQL ``order_by`` clause, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a large group is never shuffled in full.
    """
    position_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS position"
    return df.selectExpr("*", position_expr).filter(f"position <= {limit}")


def fill_missing_groups(
    summary: DataFrame,
    key: str,
    values: Iterable[int | str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Return one summary row per listed key value, filling ``count_columns`` with zero for missing groups."""
    expected_keys = summary.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(repr, values))})) AS {key}"
    )
    return expected_keys.join(summary, key, "left").fillna(0, list(count_columns))


def join_edge_endpoints(
    edges: DataFrame, nodes: DataFrame, key: str, *columns: str, by: Sequence[str] = ()
) -> DataFrame:
    """Inner-join both ``source`` and ``target`` of each edge to the ``key`` column of ``nodes``.

    Each of the node ``columns`` is added twice, as ``<column>_source`` and ``<column>_target``.
    """
    for endpoint in ("source", "target"):
        endpoint_nodes = nodes.selectExpr(
            *by,
            f"{key} AS {endpoint}",
            *(f"{name} AS {name}_{endpoint}" for name in columns),
        )
        edges = edges.join(endpoint_nodes, [*by, endpoint])
    return edges
