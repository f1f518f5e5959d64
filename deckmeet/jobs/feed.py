"""Jobs that validate, clean and sample the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from deckmeet.operators.corroboration import find_corroborated_matches
from deckmeet.operators.sampling import draw_nested_samples
from deckmeet.operators.validation import IS_VALID, validate_lines
from deckmeet.sources import folders
from deckmeet.sources.lines import read_lines, write_lines
from deckmeet.sources.scratch import materialize


def quarantine(lines: DataFrame, output: str) -> DataFrame:
    """Split lines, in one pass, into ``output/verdict=accepted`` and ``output/verdict=rejected``.

    Both are Parquet, with the input's columns and the ``reason``. Returns the stored rejected lines.
    """
    spark = lines.sparkSession
    validated = validate_lines(lines).selectExpr(
        *lines.columns, "reason", f"if({IS_VALID}, 'accepted', 'rejected') AS verdict"
    )
    with folders.writing(spark, output):
        validated.write.partitionBy("verdict").parquet(output)
    return (
        spark.read.schema(validated.schema)
        .parquet(output)
        .filter("verdict = 'rejected'")
        .drop("verdict")
    )


def write_corroborated_matches(
    spark: SparkSession, input_path: str, output: str
) -> None:
    """Run the alternative, corroboration-based cleaner from JSON Lines to JSON Lines, with no intermediate storage."""
    corroborated = find_corroborated_matches(read_lines(spark, input_path))
    with folders.writing(spark, output):
        write_lines(corroborated, output)


def write_samples(lines: DataFrame, output: str, seed: int = 0) -> DataFrame:
    """Write a 10% sample to ``output/large`` and a nested 1% sample to ``output/small``.

    Both are JSON Lines files that the main job can read. Returns the large sample with an ``in_small`` flag.
    """
    sample = materialize(draw_nested_samples(lines, seed))
    with folders.writing(lines.sparkSession, output) as metadata:
        metadata["seed"] = seed
        write_lines(sample, f"{output}/large")
        write_lines(sample.filter("in_small"), f"{output}/small")
    return sample
