"""Collect DataFrame metrics during a write, without a second pass over the data."""

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, Row

from deckmeet.functions import exprs


def run_with_observed_metrics(
    action: Callable[[DataFrame], None], df: DataFrame, *metric_exprs: str
) -> Row:
    """Run an action on a DataFrame and return the SQL aggregates observed during execution.

    The action should not shuffle the data: retried tasks are counted exactly once only in the final stage.
    """
    observation = Observation()
    action(df.observe(observation, *exprs(*metric_exprs)))
    try:
        return Row(**observation.get)
    except Py4JJavaError:
        # Adaptive query execution prunes stages with empty output, along with their observed metrics.
        return df.selectExpr(*metric_exprs).first()
