"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages except the last
preserve the ``documents`` schema. ``run`` writes each stage's output as Parquet to the shared checkpoint directory
and reads it back for the next stage, so an executor failure never causes a completed stage to be recomputed.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmeet.llm.decontamination import decontaminate, split_question_answer
from deckmeet.llm.near_dedup import drop_near_duplicates
from deckmeet.llm.packing import pack
from deckmeet.llm.quality import fit_quality_model, filter_by_quality
from deckmeet.llm.queries import tokenize_with_defaults, read_table
from deckmeet.llm.secret_examples import generate_synthetic_findings
from deckmeet.llm.secret_scan import fit_secret_model, redact_secrets
from deckmeet.operators.frames import ensure_min_parallelism
from deckmeet.session import build_session
from deckmeet.sources.scratch import materialize_result, release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects, including null and empty texts.

    Texts are scored without truncation, and duplicate rows are all kept or all dropped. Other columns pass through
    regardless of their names or null values. Empty input produces empty output.
    """
    return filter_by_quality(docs, fit_quality_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ``doc_id`` per SimHash group.

    Texts are fingerprinted without truncation; null and empty texts form one group. Other columns pass through
    regardless of their names or null values. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept.

    Texts are searched without truncation, and duplicate rows are all kept or all dropped. Other columns pass through
    regardless of their names or null values. Empty input produces empty output.
    """
    return decontaminate(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and set ``n_chars`` to the redacted text's length (null for null text). No rows are dropped.

    Each text, including duplicates, is scanned independently and without truncation; null and empty texts are
    unchanged. Other columns pass through regardless of their names or null values. Empty input produces empty output.
    """
    redacted = redact_secrets(
        docs, fit_secret_model(generate_synthetic_findings(spark)), path="source"
    )
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ``ids`` and position in a sequence.

    A null or empty text yields only the end token, and long texts are split into as many chunks as needed. Every row
    is packed, including duplicates and rows without an ID. Other columns are ignored. Empty input produces no rows.
    """
    return pack(tokenize_with_defaults(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, releasing intermediate data once each stage is materialized."""
    current_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        current_df, previous_df = (
            materialize_result(
                spark, partial(stage, spark, ensure_min_parallelism(current_df), sf_dir)
            ),
            current_df,
        )
        release(previous_df)
    return current_df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
