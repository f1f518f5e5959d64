"""Read and write semicolon-delimited text files with a fixed number of fields per line.

Cards are unvalidated strings, so an archetype may contain characters that the line format cannot represent. These
are percent-encoded on write, and a marker file in the directory records the encoding. Files without the marker come
from external sources, and their fields are read without decoding.
"""

import posixpath
import re
from collections.abc import Sequence
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmeet.functions.text import percent_decode, percent_encoded
from deckmeet.sources.folders import write_json
from deckmeet.sources.lines import read_lines, write_lines
from deckmeet.sources.paths import exists

ENCODING_MARKER = "_ENCODING.json"

# Captures a file's parent directory without the URI scheme, because Spark uses both "scheme:/" and "scheme:///".
_PARENT_DIR_PATTERN = r"^[^:]*:/*(.*)/"
_LINES_PER_GZIP_FILE = 250_000


def write_fields(
    df: DataFrame,
    folder: str,
    text_columns: Sequence[str],
    numeric_columns: Sequence[str],
    partition_column: str | None = None,
    *,
    gzip: bool = False,
) -> None:
    """Write one line per row to a new directory, text columns before numeric ones, and add the encoding marker."""
    line_expr = f"concat_ws(';', {', '.join([*map(percent_encoded, text_columns), *numeric_columns])}) AS raw"
    write_lines(
        df.selectExpr("*", line_expr),
        folder,
        partition_column,
        _LINES_PER_GZIP_FILE if gzip else None,
    )
    write_json(
        df.sparkSession, f"{folder}/{ENCODING_MARKER}", {"texts": "percent-encoded"}
    )


def read_field_lines(
    spark: SparkSession, path: str, partition_column: str | None = None
) -> DataFrame:
    """Like ``read_lines``, with an ``encoded`` flag. The input may mix directories with and without the marker."""

    @cache
    def has_encoding_marker(folder: str) -> bool:
        parent, name = posixpath.split(folder)
        return ("=" in name and has_encoding_marker(parent)) or exists(
            spark, f"{unquote(folder)}/{ENCODING_MARKER}"
        )

    lines = read_lines(spark, path, partition_column)
    encoded_by_dir = {
        re.match(_PARENT_DIR_PATTERN, file)[1]: has_encoding_marker(
            posixpath.dirname(file)
        )
        for file in lines.inputFiles()
    }
    encoded_dirs = [
        folder for folder, is_encoded in encoded_by_dir.items() if is_encoded
    ]
    if len(encoded_dirs) in (0, len(encoded_by_dir)):
        return lines.withColumn("encoded", F.lit(bool(encoded_dirs)))
    return lines.withColumn(
        "encoded",
        F.regexp_extract("_metadata.file_path", _PARENT_DIR_PATTERN, 1).isin(
            encoded_dirs
        ),
    )


def split_fields(lines: DataFrame, *text_columns: str) -> DataFrame:
    """Replace ``raw`` with a ``fields`` array and extract the leading fields as ``text_columns``.

    Trailing empty fields are dropped. The text columns are percent-decoded where ``encoded`` is true; if that
    column is missing, nothing is decoded.
    """
    is_encoded_expr = "encoded" if "encoded" in lines.columns else "false"
    field_exprs = {
        name: f"get(fields, {index})" for index, name in enumerate(text_columns)
    }
    decoded_exprs = (
        f"if({is_encoded_expr}, {percent_decode(field)}, {field}) AS {name}"
        for name, field in field_exprs.items()
    )
    trimmed_expr = "if(endswith(raw, ';'), trim(TRAILING ';' FROM raw), raw)"
    return (
        lines.selectExpr("*", f"split({trimmed_expr}, ';') AS fields")
        .selectExpr("*", *decoded_exprs)
        .drop("raw", "encoded")
    )
