"""Reference SQL for the queries, run in DuckDB against views named after the tables.

The statements are written for clarity rather than scale and share no code with the Spark implementation, so the
tests use them as an independent check. ``sql/<query>.sql`` contains a query's final ``SELECT``. A ``-- uses: a, b``
directive prepends the common table expressions (CTEs) in ``sql/steps/a.sql`` and ``sql/steps/b.sql``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query_sql(query_name: str) -> str:
    """Load a query's complete SQL statement, including its CTEs."""
    return prepend_ctes((_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8"))


def prepend_ctes(select_sql: str) -> str:
    """Prepend a ``WITH`` clause containing the direct and transitive CTE dependencies of a ``SELECT``, if any."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for cte_names in _USES_PATTERN.findall(sql):
            for cte_name in cte_names.split(", "):
                cte_sql = (_SQL_DIR / "steps" / f"{cte_name}.sql").read_text(
                    encoding="utf-8"
                )
                collect_ctes(cte_sql)
                ctes.setdefault(cte_name, cte_sql.strip())

    collect_ctes(select_sql)
    return (
        "WITH RECURSIVE\n{}\n{}".format(",\n".join(ctes.values()), select_sql)
        if ctes
        else select_sql
    )
