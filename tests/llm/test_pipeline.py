"""End-to-end tests that the packed sequences reflect every stage. The documents and secret token are synthetic."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from deckmeet.llm.secret_scan import REDACTED
from deckmeet.sources.scratch import materialize
from tests.builders import make_arrow_table, make_df
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TOKEN = "".join(random.Random(0).choices("0123456789abcdef", k=40))


def write_input_tables(folder, documents, benchmark_texts):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, documents), folder / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", enumerate(benchmark_texts)),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_packs_only_clean_deduplicated_documents_with_secrets_redacted(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text, clean_docs = generate_prose(rng, 30), {
        doc_id: generate_prose(rng, rng.randint(100, 400)) for doc_id in range(60)
    }
    clean_docs |= {
        60: generate_prose(rng, 20_000),
        None: generate_prose(rng, 100),
        61: f'{generate_prose(rng, 100)} token = "{TOKEN}"',
    }
    dropped_texts = [
        *(" | ".join(generate_prose(rng, 80).split()) for _ in range(12)),
        None,
        "",
        f"{generate_prose(rng, 100)} {benchmark_text}",
    ]
    dropped_texts += [*[clean_docs[0]] * 30, f"{clean_docs[60]} More."]
    rows = [
        (*row, None, None, None)
        for row in (
            *clean_docs.items(),
            (1, clean_docs[1]),
            *enumerate(dropped_texts, start=100),
        )
    ]
    chunks_df = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, rows, [benchmark_text, None])
    )
    token_ids_by_doc = defaultdict(list)
    for doc_id, _, token_bytes in collect_sorted_rows(
        chunks_df, "doc_id", "piece", "ids"
    ):
        token_ids_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = {
        doc_id: text.replace(TOKEN, REDACTED) for doc_id, text in clean_docs.items()
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_stages_handle_edge_cases_and_preserve_schema_until_packing(spark, tmp_path):
    text = f'{generate_prose(random.Random(2), 100)} token = "{TOKEN}"'
    rows = [
        (None, None, None, None, None),
        (1, "", "en", "web", 0),
        *[(2, text, "en", "web", len(text))] * 2,
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    table_dir = write_input_tables(tmp_path, [], [])
    *filtered_dfs, packed_df = (
        materialize(stage(spark, docs_df, table_dir))
        for _, stage in corpus_pipeline.STAGES
    )
    assert [df.dtypes for df in filtered_dfs] == [docs_df.dtypes] * 4
    all_doc_ids = [(None,), (1,), (2,), (2,)]
    doc_ids_by_stage = [
        collect_sorted_rows(df, "doc_id") for df in (*filtered_dfs, packed_df)
    ]
    assert doc_ids_by_stage == [[(2,), (2,)], [(1,), (2,)], *[all_doc_ids] * 3]
    assert collect_sorted_rows(filtered_dfs[-1], "n_chars") == [
        (None,),
        (0,),
        *[(len(text.replace(TOKEN, REDACTED)),)] * 2,
    ]


def test_empty_corpus_produces_no_sequences_and_cleans_up_intermediate_checkpoints(
    spark, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_input_tables(tmp_path, [], []))
        )
        == []
    )
    assert len(set(checkpoint_dir.glob("*/*")) - existing_paths) == 1
