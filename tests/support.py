"""Result comparison helpers and single-machine reference implementations of the core algorithms."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from deckmeet.plans.statements import prepend_ctes
from deckmeet.schemas import TABLE_SCHEMAS


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats to 7 significant digits to ignore rounding error."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                value is not None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        is_close = actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_close, f"{actual_row} != {expected_row}"


def run_sql(table_dir: str, sql: str) -> pa.Table:
    """Run a complete SQL statement in DuckDB against the Parquet tables in ``table_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{table_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def select(table_dir: str, cte_names: str, sql: str) -> list[tuple]:
    """Run a ``SELECT`` against the named library CTEs and return the sorted rows."""
    return collect_sorted_rows(
        run_sql(table_dir, prepend_ctes(f"-- uses: {cte_names}\n{sql}"))
    )


def read_part_lines(folder: Path) -> list[str]:
    """Read the lines of all part files under ``folder``, in file path order."""
    return [
        line
        for path in sorted(folder.rglob("part-*"))
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def dedup_by_time_gap(timestamps: Iterable, gap) -> list:
    """Keep the earliest timestamp and each one more than ``gap`` after the last retained timestamp."""
    retained = []
    for timestamp in sorted(timestamps):
        if not retained or timestamp - retained[-1] > gap:
            retained.append(timestamp)
    return retained


def reference_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each vertex in ``edges`` to the smallest vertex in its connected component."""
    components: dict = {}
    for a, b in edges:
        larger, smaller = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    min_vertices: dict = {}
    return {
        vertex: min_vertices.setdefault(id(components[vertex]), vertex)
        for vertex in sorted(components)
    }


def reference_louvain_modularity(edges: list[tuple]) -> float:
    """Return the modularity reached by sequential Louvain, which moves one vertex at a time."""
    total_degree = 2 * len(edges)
    while True:
        adjacency = defaultdict(Counter)
        for a, b in edges:
            adjacency[a][b] += 1
            adjacency[b][a] += 1
        labels = {vertex: vertex for vertex in adjacency}
        community_degrees = {
            vertex: neighbors.total() for vertex, neighbors in adjacency.items()
        }
        for vertex in list(adjacency) * 10:
            degree, weight_to_community = adjacency[vertex].total(), Counter(
                {labels[vertex]: 0}
            )
            for neighbor, weight in adjacency[vertex].items():
                weight_to_community[labels[neighbor]] += weight * (neighbor != vertex)
            community_degrees[labels[vertex]] -= degree
            gains = {
                label: weight - degree * community_degrees[label] / total_degree
                for label, weight in weight_to_community.items()
            }
            labels[vertex] = max(gains, key=gains.get)
            community_degrees[labels[vertex]] += degree
        if len(set(labels.values())) == len(labels):
            return sum(
                adjacency[vertex][vertex] / total_degree
                - (community_degrees[vertex] / total_degree) ** 2
                for vertex in adjacency
            )
        edges = [(labels[a], labels[b]) for a, b in edges]
