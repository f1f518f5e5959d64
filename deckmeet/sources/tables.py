"""Read the seven Parquet tables in a table directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from deckmeet.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{table_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, table_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream, with at most ``files_per_batch`` files per micro-batch."""
    # The braces make the path a glob, which lets the streaming source accept a single file as well as a directory.
    pattern = f"{table_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    return spark.sql(f"SELECT inline(cast(NULL AS array<struct<{schema}>>)) LIMIT 0")
