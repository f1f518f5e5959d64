"""Read and write text files as DataFrames with one ``raw`` line per row."""

from pyspark.sql import DataFrame, SparkSession

from deckmeet.sources.paths import require_path_exists

# Split on line feeds only: a carriage return is valid whitespace inside a JSON document.
_LINE_END = "\n"
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def read_lines(
    spark: SparkSession, path: str, partition_column: str | None = None
) -> DataFrame:
    """Read all lines from a file, directory or glob, inferring compression from the file extension.

    If given, ``partition_column`` is read from partition directories named ``<partition_column>=<number>``.
    It defaults to 0 when the input has no such partitions.
    """
    require_path_exists(spark, path, "input")
    lines = spark.read.text(path, lineSep=_LINE_END)
    if partition_column is None:
        return lines.selectExpr("value AS raw")
    partition_expr = partition_column if partition_column in lines.columns else "0"
    return lines.selectExpr(
        f"bigint({partition_expr}) AS {partition_column}", "value AS raw"
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from text files as they arrive in a directory."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder, lineSep=_LINE_END).selectExpr("value AS raw")


def write_lines(
    lines: DataFrame,
    folder: str,
    partition_column: str | None = None,
    gzip_lines: int | None = None,
) -> None:
    """Write the ``raw`` column to a new directory, partitioned by ``partition_column`` if given.

    ``gzip_lines`` enables gzip compression and caps the lines per file, because gzip files are not splittable.
    """
    partition_columns = [partition_column] if partition_column else []
    options = {**_GZIP_OPTIONS, "maxRecordsPerFile": gzip_lines} if gzip_lines else {}
    lines.select(*partition_columns, "raw").write.options(**options).partitionBy(
        *partition_columns
    ).text(folder, lineSep=_LINE_END)
