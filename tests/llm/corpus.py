"""Test data builders for corpus input. All generated text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_arrow_table, make_df

_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprstvz"
    for vowel in ("a", "e", "i", "o", "u", "é")
]
_STOP_WORDS = ["the", "of", "and", "to", "in", "is"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
id size position words spans row_key input_0 component source target depth need hash votes share statistics gaps
findings candidates scores domain prefix address alias allows best turns parts payload content original line key
terms shard block scan windows lane cell hints digest item slot
""".split()


def words(rng: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return [generate_word() for _ in range(count)]


def generate_prose(rng: random.Random, word_count: int) -> str:
    """Generate random sentences with ``word_count`` words in total."""
    sentences = []
    while word_count:
        sentence_length = min(word_count, rng.randint(5, 15))
        sentences.append(
            " ".join(words(rng, sentence_length)).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        word_count -= sentence_length
    return "".join(sentences).rstrip()


def make_docs_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS`` and a column that needs quoting, each with its name as its value."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMNS, "a.b c")
            if name not in df.columns
        ),
    )


def assert_conflicting_columns_preserved(result: pa.Table) -> None:
    assert all(
        set(result[name].to_pylist()) == {name}
        for name in (*CONFLICTING_COLUMNS, "a.b c")
    )


def write_corpus_table(
    folder: Path, name: str, schema: str, rows: Iterable[tuple]
) -> str:
    pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def run_corpus_sql(table_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(table_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
