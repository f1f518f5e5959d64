"""Feature engineering and scoring shared by the classifiers.

Tokens are hashed into a fixed number of features, so no vocabulary is collected, the model's size does not
depend on the data, and unseen cards need no special handling.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from deckmeet.session import temporary_settings
from deckmeet.sources.scratch import materialize_with_metrics, release, new_scratch_path

# Examples are several times larger in memory than on disk, so tasks are sized by row count rather than bytes.
EXAMPLES_PER_TASK = 100_000

_FILES_PER_TASK = 4
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def with_features(
    rows: DataFrame, num_token_features: int, numeric_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the ``features`` vector from the array column ``tokens`` and any numeric columns."""
    hashed = HashingTF(
        inputCol="tokens", outputCol="hashed", numFeatures=num_token_features
    ).transform(rows)
    if not numeric_columns:
        return hashed.withColumnRenamed("hashed", "features")
    assembled = VectorAssembler(
        inputCols=[*numeric_columns, "hashed"], outputCol="features"
    ).transform(hashed)
    # Clear the per-feature column metadata added by VectorAssembler, which every task would otherwise have to load.
    return assembled.withMetadata("features", {}).drop("hashed")


def fit_predict_probability(
    train_df: DataFrame, scored: DataFrame, penalty: float, passes: int
) -> DataFrame:
    """Fit a logistic regression of ``label`` on ``features`` and add ``p``, the probability of label 1, to ``scored``.

    ``penalty`` is the precision of a Gaussian prior on each weight, so regularization weakens as the training
    set grows. The classes are balanced by construction, so ``p`` is 0.5 when there are no training rows.
    """
    spark = train_df.sparkSession
    examples, metrics = materialize_with_metrics(
        train_df.select("label", "features"),
        "count(*) AS examples",
        maxRecordsPerFile=EXAMPLES_PER_TASK // _FILES_PER_TASK,
    )
    if not metrics.examples:
        return scored.selectExpr("*", "0.5d AS p")
    estimator = LogisticRegression(
        regParam=penalty / metrics.examples,
        standardization=False,
        maxIter=passes,
        tol=1e-4,
    )
    # Save and reload the model to drop its training summary, which holds the session and cannot be sent to executors.
    model_path = new_scratch_path(spark)
    num_tasks = max(
        spark.sparkContext.defaultParallelism, -(-metrics.examples // EXAMPLES_PER_TASK)
    )
    with temporary_settings(spark, {_MIN_PARTITIONS_CONF: str(num_tasks)}):
        model = estimator.fit(examples)
    model.save(model_path)
    release(examples)
    predictions = LogisticRegressionModel.load(model_path).transform(scored)
    return predictions.select(
        *scored.columns, vector_to_array("probability")[1].alias("p")
    )
