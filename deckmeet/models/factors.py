"""Truncated singular value decomposition of a sparse matrix, by subspace iteration (Halko et al., 2011).

Every step is a join and a sum with map-side partial aggregation, so even a row or column with a third of all entries
does not overload a task. Vectors stay distributed; only the small Gram matrix is collected to the driver.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from deckmeet.functions import exprs, evaluate_once
from deckmeet.functions.arrays import dot_product
from deckmeet.sources.scratch import materialize, release

NUM_ITERATIONS = 3


class Factors(NamedTuple):
    """A ``vector`` per row and per column, whose inner product approximates the matrix entry."""

    rows: DataFrame
    columns: DataFrame


def factorize(
    entries: DataFrame, row_key: str, column_key: str, dimensions: int, seed: int = 0
) -> Factors:
    """Factorize a sparse matrix given as one ``value`` per ``row_key`` and ``column_key``.

    The column vectors form an orthonormal basis, and a row's vector is its projection onto that basis.
    ``entries`` is scanned several times.
    """

    def multiply(vectors: DataFrame, join_key: str, group_key: str) -> DataFrame:
        weighted_sums = ", ".join(
            f"sum(value * vector[{axis}])" for axis in range(dimensions)
        )
        return materialize(
            entries.join(vectors, join_key)
            .groupBy(group_key)
            .agg(*exprs(f"array({weighted_sums}) AS vector"))
        )

    random_vector_expr = f"transform(sequence(1, {dimensions}), axis -> xxhash64({seed}, {row_key}, axis) / 1e19) AS vector"
    row_factors = materialize(
        entries.select(row_key).distinct().selectExpr(row_key, random_vector_expr)
    )
    for _ in range(NUM_ITERATIONS):
        column_factors = _orthonormalize(
            multiply(row_factors, row_key, column_key), dimensions
        )
        release(row_factors)
        row_factors = multiply(column_factors, column_key, row_key)
    return Factors(row_factors, column_factors)


def _orthonormalize(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Orthonormalize the axes and order them by descending eigenvalue. Axes beyond the rank become zero."""
    gram = np.zeros((dimensions, dimensions))
    by_axis = vectors.selectExpr("vector", "posexplode(vector) AS (axis, own)").groupBy(
        "axis"
    )
    for axis, *sums in by_axis.agg(
        *exprs(
            *(f"sum(own * vector[{other_axis}])" for other_axis in range(dimensions))
        )
    ).collect():
        gram[axis] = sums
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvectors /= np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues[-1], eigenvalues, np.inf)
    )
    matrix_sql = ", ".join(
        f"array({', '.join(f'{weight}D' for weight in axis)})"
        for axis in eigenvectors.T[::-1]
    )
    projection_expr = f"transform(array({matrix_sql}), axis -> {dot_product('axis', 'before')}) AS vector"
    return vectors.withColumnRenamed("vector", "before").selectExpr(
        "* EXCEPT (before)", evaluate_once(projection_expr)
    )
