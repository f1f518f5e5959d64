"""Model a job's CPU time as a function of its input size."""

from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.sources.scratch import materialize

MIN_INPUT_SIZES = 5

# Terms of the normal equations for `time = startup + rate * input`. Each point is weighted by the
# inverse square of its time, so the fit minimizes relative error.
_REGRESSION_TERMS = {
    "w": "pow(actual_ms, -2)",
    "wx": "map_input * pow(actual_ms, -2)",
    "wxx": "pow(map_input / actual_ms, 2)",
    "wy": "1 / actual_ms",
    "wxy": "map_input / actual_ms",
}


def cross_validate_cpu(
    metrics: DataFrame, min_sizes: int = MIN_INPUT_SIZES
) -> DataFrame:
    """Predict each job's mean ``cpu_ms`` per input size, using leave-one-out cross-validation over its sizes.

    The model is a fixed startup cost plus a cost per record. Fitting needs only five sums per job, so a
    size is held out by subtracting its terms. If the linear fit gives no positive prediction, fall back
    to time proportional to input.
    """
    observations = materialize(
        metrics.filter("job_name IS NOT NULL AND map_input > 0 AND cpu_ms > 0")
        .groupBy("job_name", "map_input")
        .agg(*exprs("count(*) AS runs", "avg(cpu_ms) AS actual_ms"))
    )
    aggregations = exprs(
        "count(*) AS sizes",
        *(f"sum({term}) AS all_{name}" for name, term in _REGRESSION_TERMS.items()),
    )
    job_totals = materialize(
        observations.groupBy("job_name")
        .agg(*aggregations)
        .filter(f"sizes >= {min_sizes}")
    )
    linear_expr = "try_divide((wy * wxx - wx * wxy) + (w * wxy - wx * wy) * map_input, w * wxx - wx * wx)"
    proportional_expr = "greatest(1d, try_divide(wxy, wxx) * map_input)"
    return (
        observations.join(job_totals, "job_name")
        .selectExpr(
            *observations.columns,
            *(
                f"all_{name} - {term} AS {name}"
                for name, term in _REGRESSION_TERMS.items()
            ),
        )
        .selectExpr(
            *observations.columns,
            f"if({linear_expr} > 0, {linear_expr}, {proportional_expr}) AS predicted_ms",
        )
    )
