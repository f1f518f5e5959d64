"""SQL expressions and column helpers shared by the corpus operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeet.functions import let

# Split ``text`` into words on ASCII whitespace. Splitting on one character is much faster than matching each word.
WORDS = (
    r"array_remove(split(regexp_replace(coalesce(text, ''), r'[\t-\r]', ' '), ' '), '')"
)

# A non-null key that distinguishes rows with the same ``doc_id`` but different text.
ROW_KEY = "concat_ws(':', string(doc_id), string(xxhash64(text))) AS row_key"


def literal(text: str) -> str:
    """Quote a Python string as a SQL literal, escaped to prevent Spark variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def prefix_sums(values: str) -> str:
    """Return SQL for the inclusive prefix sums of a ``bigint`` array."""
    return _prefix_scan(values, "own + nvl({}, 0)")


def span_gaps(spans: str, end: str) -> str:
    """Return SQL for the (``start``, ``stop``) gaps before, between and after ``spans``; the last stops at ``end``.

    Requires at least one span. Spans may be unsorted, and overlapping or adjacent spans have no gap between them.
    """
    running_max_stops = let(
        "stops", "ordered.stop", _prefix_scan("stops", "greatest(own, {})")
    )
    gap_template = "if(start < stop OR start IS NULL OR stop IS NULL, named_struct('start', nvl(start, 0), 'stop', {}), NULL)"
    gaps = f"""zip_with(
        array_prepend({running_max_stops}, NULL), ordered.start, (start, stop) -> {gap_template.format(f"nvl(stop, {end})")})"""
    return let("ordered", f"sort_array({spans})", f"array_compact({gaps})")


def remove_word_spans(text: str, spans: str) -> str:
    """Return SQL that removes the words in the (``start``, ``stop``) spans, along with their trailing whitespace."""
    gap_words = "slice(words, int(gap.start) + 1, int(gap.stop - gap.start))"
    remaining_words = (
        f"transform({span_gaps(spans, 'size(words)')}, gap -> {gap_words})"
    )
    return let(
        "words",
        rf"regexp_extract_all({text}, r'\G\s*+\S++\s*+', 0)",
        f"array_join(flatten({remaining_words}), '')",
    )


def _prefix_scan(values: str, combine_template: str) -> str:
    """Return SQL for a prefix scan that doubles its stride each step. An appending fold would take quadratic time."""
    return f"""aggregate(
        sequence(0, int(log2(greatest(size({values}), 1)))), {values},
        (known, step) -> transform(known, (own, at) -> {combine_template.format("get(known, at - shiftleft(1, step))")}))"""


def stash_columns(df: DataFrame, *working_exprs: str) -> DataFrame:
    """Add ``working_exprs`` as columns, keeping the input columns under temporary names to avoid collisions."""
    selected_df = df.selectExpr("*", *working_exprs)
    num_input_cols = len(df.columns)
    return selected_df.toDF(
        *(f"input_{index}" for index in range(num_input_cols)),
        *selected_df.columns[num_input_cols:],
    )


def restore_columns(
    processed_df: DataFrame, original_df: DataFrame, *result_cols: str
) -> DataFrame:
    """Restore the columns stashed from ``original_df``. ``result_cols`` replace same-named columns or are appended."""
    restored_cols = (
        (
            F.col(name.lower())
            if name.lower() in result_cols
            else F.col(f"input_{index}").alias(name)
        )
        for index, name in enumerate(original_df.columns)
    )
    original_names = {name.lower() for name in original_df.columns}
    return processed_df.select(
        *restored_cols, *(name for name in result_cols if name not in original_names)
    )
