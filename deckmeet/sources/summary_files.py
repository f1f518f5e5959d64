"""Read and write the benchmark summary as semicolon-delimited CSV with a header."""

from pyspark.sql import DataFrame, SparkSession

from deckmeet.schemas import JOB_METRIC_FIELDS, to_ddl
from deckmeet.sources.paths import list_child_names
from deckmeet.sources.tables import create_empty_table

# Column headers of the summary file, in the order of JOB_METRIC_FIELDS.
HEADER = (
    "Log File",
    "Dataset",
    "MinSize",
    "Combiner",
    "Job Name",
    "Map Input",
    "Map Output",
    "Combine Output",
    "Shuffle Bytes",
    "CPU Time (ms)",
    "Total Time (ms)",
)

# Output sort order. Columns after the first four are only tiebreakers.
SUMMARY_SORT_COLUMNS = tuple(
    dict.fromkeys(("dataset", "combiner", "min_size", "job_name", *JOB_METRIC_FIELDS))
)

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's top-level ``.csv`` files. Return an empty DataFrame if the summary is missing or empty.

    Counters may be empty or formatted like ``12.0``. An empty field is read as null, and ``""`` as an empty string.
    """
    paths = [
        f"{folder}/{name}"
        for name in list_child_names(spark, folder)
        if name.endswith(".csv")
    ]
    if not paths:
        return create_empty_table(spark, to_ddl(JOB_METRIC_FIELDS))
    string_schema = to_ddl(dict.fromkeys(JOB_METRIC_FIELDS, "string"))
    # With the default nullValue, the reader would also parse a quoted empty string as null.
    raw_df = spark.read.csv(
        paths, string_schema, multiLine=True, nullValue="\0", **_CSV_OPTIONS
    )
    return raw_df.selectExpr(
        *(
            (
                name
                if data_type == "string"
                else f"try_cast(try_cast({name} AS decimal(38, 10)) AS {data_type}) AS {name}"
            )
            for name, data_type in JOB_METRIC_FIELDS.items()
        )
    )


def write_summary(metrics: DataFrame, folder: str) -> None:
    """Write a summary to a new directory, sorted by ``SUMMARY_SORT_COLUMNS`` across files in file name order."""
    metrics.select(*JOB_METRIC_FIELDS).orderBy(*SUMMARY_SORT_COLUMNS).toDF(
        *HEADER
    ).write.csv(folder, **_CSV_OPTIONS)
