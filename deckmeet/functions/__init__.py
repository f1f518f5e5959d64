"""Column expressions built as Spark SQL strings.

Each function takes column names or SQL expressions and returns SQL for ``selectExpr``, ``where`` or
``expr``. A SQL string is sent to the JVM in a single call, regardless of the expression's size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``groupBy`` and ``agg``."""
    return [F.expr(expression) for expression in expressions]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return exprs(*(f"sum({name}) AS {name}" for name in columns))


def evaluate_once(*columns: str) -> str:
    """Wrap expensive ``expression AS name`` columns in a generator so they are evaluated once per row.

    The optimizer inlines a plain expression into every filter that references it, but it does not
    push those filters down through a generator.
    """
    return f"inline(array(struct({', '.join(columns)})))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
