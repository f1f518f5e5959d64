"""Tests that chunks match the tokenizer's output and pack exactly as tightly as sequential best-fit decreasing."""

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from tokenizers import Tokenizer

from deckmeet.llm import packing, queries
from deckmeet.llm.packing import assemble_sequences, pack
from deckmeet.llm.tokenizing import (
    build_encoder,
    extract_merge_ranks,
    tokenize_and_chunk,
)
from tests.builders import make_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def get_tokenizer_path(name=queries.TOKENIZER_NAME):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def token_ids_to_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        starts = [
            0,
            *range((len(token_ids) - 1) % capacity + 1, len(token_ids), capacity),
        ]
        for chunk_index, (start, stop) in enumerate(
            zip(starts, [*starts[1:], len(token_ids)])
        ):
            yield doc_id, chunk_index, start, stop - start, token_ids_to_bytes(
                token_ids[start:stop]
            )


def best_fit_decreasing(lengths, capacity):
    """Return the remaining capacity of each sequence after best-fit decreasing packing."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length)
    return gaps


def collect_validated_sequences(packed, capacity):
    """Return the chunk lengths per sequence, asserting that chunks are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id]) and offset + length <= capacity
        sequences[sequence_id].append(length)
    return sorted(sequences.values())


def make_lengths_df(spark, lengths):
    return make_df(spark, "length bigint", [(length,) for length in lengths])


@pytest.mark.parametrize(
    ("name", "has_ranks"),
    [(queries.TOKENIZER_NAME, True), ("word_bpe_49k.json", False)],
)
def test_fast_encoder_matches_reference_tokenizer(name, has_ranks):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    rng = random.Random(1)
    ranks = extract_merge_ranks(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = build_encoder(tokenizer_json, ranks)
    fragments = [*" \n\t\r\x0b\x1c\x00\x85\xa0\u2028\u3000'sSé1².!-中😀\u0301"]
    fragments += ["'ll", "  ", "the", "ing", "...", "<|endoftext|>"]
    unicode_chars = [
        chr(code_point)
        for code_point in range(0, 0x32000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += [
        generate_prose(rng, 5000),
        "ab" * 50_000,
        " " * 100_000 + "x",
        "".join(f"{char}'s  {char}" for char in unicode_chars),
    ]
    assert (ranks is not None) == has_ranks
    for text in texts:
        assert encode(text) == token_ids_to_bytes(
            tokenizer.encode(text, add_special_tokens=False).ids
        ), ascii(text[:50])


def test_edge_case_documents_round_trip_through_packing(spark):
    rng = random.Random(2)
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, " a" * 127),
        (6, generate_prose(rng, 20_000)),
    ]
    rows += [(None, "no id"), (7, "twice"), (7, "twice"), (7, generate_prose(rng, 40))]
    packed = pack(
        tokenize_and_chunk(
            with_conflicting_columns(make_docs_df(spark, rows)),
            get_tokenizer_path(),
            2,
            64,
        ),
        64,
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids")
    )
    packed = packed.toArrow()
    placements = collect_sorted_rows(
        packed, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    actual = [
        (*chunk, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *chunk, length, sequence_id, offset in placements
    ]
    assert sort_rows(actual) == sort_rows(reference_chunks(rows, 64))
    assert len(collect_validated_sequences(packed, 64)) == len(sequences)


def test_assigns_each_chunk_to_best_fitting_sequence(spark):
    packed = pack(
        with_conflicting_columns(make_lengths_df(spark, [6, 7, 8, 10, 2, 3, 4, 4])), 10
    ).toArrow()
    assert collect_validated_sequences(packed, 10) == [
        [4],
        [6, 4],
        [7, 3],
        [8, 2],
        [10],
    ]
    assert_conflicting_columns_preserved(packed)


@pytest.mark.parametrize("common", [2, 40, 64])
def test_packing_matches_best_fit_decreasing_on_skewed_lengths(
    spark, like_a_cluster, common
):
    rng = random.Random(common)
    lengths = [rng.randint(16, 128) for _ in range(4000)] + [common] * 2000
    sequences = collect_validated_sequences(
        pack(make_lengths_df(spark, lengths), 128), 128
    )
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert sorted(128 - sum(sequence) for sequence in sequences) == best_fit_decreasing(
        lengths, 128
    )


@pytest.mark.parametrize(
    "lengths", [[1, 2, 3, 4, 5] * 2000, range(1, 45), [*range(1, 270)] * 75], ids=len
)
def test_packing_short_chunks_matches_best_fit_decreasing_with_few_sorts(
    spark, monkeypatch, lengths
):
    monkeypatch.setattr(
        packing, "number_rows", number_rows_spy := Mock(wraps=packing.number_rows)
    )
    sequences = collect_validated_sequences(pack(make_lengths_df(spark, lengths)), 1024)
    assert sorted(
        1024 - sum(sequence) for sequence in sequences
    ) == best_fit_decreasing(lengths, 1024)
    assert number_rows_spy.call_count <= 5


def test_assemble_sequences_skips_unassigned_chunks(spark):
    rows = [
        (7, 1, None, token_ids_to_bytes([5])),
        (7, 0, 3, token_ids_to_bytes([4])),
        (7, 2, 3, None),
        (None, None, 4, token_ids_to_bytes([6])),
    ]
    packed_df = with_conflicting_columns(
        make_df(
            spark, "sequence_id bigint, offset bigint, doc_id bigint, ids binary", rows
        )
    )
    assert collect_sorted_rows(assemble_sequences(packed_df)) == [
        (7, token_ids_to_bytes([4, 5]), [3, None, 3], [0, 1, 2])
    ]
    assert collect_sorted_rows(assemble_sequences(packed_df.limit(0))) == []


def test_chunks_with_invalid_lengths_get_null_placement(spark):
    lengths = [None, -1, 0, 11]
    assert collect_sorted_rows(pack(make_lengths_df(spark, lengths), 10)) == [
        (length, None, None) for length in lengths
    ]


def test_empty_input_produces_no_chunks(spark):
    assert (
        collect_sorted_rows(
            pack(
                tokenize_and_chunk(
                    make_docs_df(spark, []), get_tokenizer_path(), 2, 64
                ),
                64,
            )
        )
        == []
    )


def test_packed_pieces_query_packs_every_chunk(spark, sample_tables):
    table_dir = f"{sample_tables}/sf0.001"
    chunks = list(
        reference_chunks(
            collect_sorted_rows(
                run_corpus_sql(table_dir, "SELECT doc_id, text FROM documents")
            ),
            1024,
        )
    )
    packed = queries.packed_pieces(spark, table_dir).toArrow()
    expected = [(*chunk, zlib.crc32(token_bytes)) for *chunk, token_bytes in chunks]
    assert (
        collect_sorted_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert len(collect_validated_sequences(packed, 1024)) == len(
        best_fit_decreasing([chunk[3] for chunk in chunks], 1024)
    )
