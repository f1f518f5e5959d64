"""Tests that substring deduplication matches a brute-force comparison of all word windows."""

import random
from statistics import median

import pytest

from deckmeet.llm import queries
from deckmeet.llm.substring_dedup import (
    bucket_edges,
    plan_shuffle,
    remove_duplicate_spans,
    find_duplicate_edges,
    find_duplicate_spans,
    compact_unitigs,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    run_corpus_sql,
    with_conflicting_columns,
    words,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_covered_words(rows, window):
    """Yield each row's doc_id, words, and the word positions covered by a window also found under a lower doc_id."""
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(tokens) - window + 1):
            first_doc_by_ngram.setdefault(tuple(tokens[start : start + window]), doc_id)
    for doc_id, tokens in tokenized:
        starts = range(len(tokens) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_ngram[tuple(tokens[start : start + window])] < doc_id
        ]
        yield doc_id, tokens, {
            start + offset for start in duplicate_starts for offset in range(window)
        }


def make_edge_case_corpus():
    rng = random.Random(1)
    base = words(rng, 120)
    passage = words(rng, 60)
    long_doc = words(rng, 60_000)
    near_duplicates = [
        [word if rng.random() > 0.03 else "x" for word in base] for _ in range(60)
    ]
    quoting_docs = [
        words(rng, 20) + passage[rng.randrange(30) :] + words(rng, 9) for _ in range(20)
    ]
    texts = [
        *near_duplicates,
        *[base] * 40,
        *quoting_docs,
        long_doc,
        long_doc[7:50_000] + passage * 3,
        ["so"] * 40,
        ["so"] * 14,
        base[:12],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    mixed_whitespace = "\t \x0b" + "\r\n\x0c".join(passage) + " \u00a0 "
    same_id_rows = [
        (600, " ".join(tokens))
        for tokens in (
            base[:30] + passage[:30],
            passage[:30] + base[30:70],
            words(rng, 30),
        )
    ]
    blank_rows = [(700, None), (701, ""), (702, " ")]
    return [
        *rows,
        rows[5],
        *same_id_rows,
        (601, same_id_rows[2][1]),
        (2**62, mixed_whitespace),
        (None, rows[0][1]),
        *blank_rows,
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_removed_words_match_reference_for_every_row(spark):
    rows = make_edge_case_corpus()
    result = remove_duplicate_spans(
        with_conflicting_columns(make_docs_df(spark, rows))
    ).toArrow()
    expected = [
        (
            doc_id,
            len(covered),
            [word for pos, word in enumerate(tokens) if pos not in covered],
        )
        for doc_id, tokens, covered in reference_covered_words(rows, 13)
    ]
    deduplicated = collect_sorted_rows(result, "doc_id", "n_removed", "text")
    actual = (
        (doc_id, n_removed, (text or "").encode().split())
        for doc_id, n_removed, text in deduplicated
    )
    assert sort_rows(actual) == sort_rows(expected)
    assert {
        (doc_id, text) for doc_id, n_removed, text in deduplicated if not n_removed
    } <= set(rows)
    assert_conflicting_columns_preserved(result)


def assert_spans_are_exact(spans, rows, window):
    spans = collect_sorted_rows(spans, "doc_id", "start", "stop")
    actual = [
        (doc_id, pos) for doc_id, start, stop in spans for pos in range(start, stop)
    ]
    assert actual == [
        (doc_id, pos)
        for doc_id, _, covered in reference_covered_words(rows, window)
        for pos in sorted(covered)
    ]


@pytest.mark.parametrize(
    ("bits", "slice_bytes"), [(3, 1 << 20), (16, 1 << 20), (14, 200)]
)
def test_fingerprint_collisions_do_not_affect_spans(spark, bits, slice_bytes):
    rng = random.Random(bits)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefgh", k=rng.randrange(30))))
        for doc_id in range(150)
    ]
    assert_spans_are_exact(
        find_duplicate_spans(make_docs_df(spark, rows), 4, bits, slice_bytes), rows, 4
    )


def test_paths_split_into_unitigs_at_branch_points(spark):
    docs = make_docs_df(
        spark,
        [(1, "a b c d e f g"), (2, "a b c d e x"), (3, "y c d e f g")],
        partitions=1,
    )
    traversals = compact_unitigs(
        find_duplicate_edges(bucket_edges(docs, plan_shuffle(docs), window=2))
    )
    assert collect_sorted_rows(
        traversals, "doc_id", "position", "source_id", "source_position", "length"
    ) == [
        (2, 0, 1, 0, 2),
        (2, 2, 1, 2, 2),
        (3, 1, 1, 2, 2),
        (3, 3, 1, 4, 2),
    ]


def test_multi_hop_shuffle_matches_single_hop(spark):
    docs = make_docs_df(
        spark, [row for row in make_edge_case_corpus() if row[0] is not None]
    )
    plans = plan_shuffle(docs, 8192), plan_shuffle(docs)
    multi_hop, single_hop = (
        collect_sorted_rows(
            find_duplicate_edges(bucket_edges(docs, plan, 13)), "doc_id", "position"
        )
        for plan in plans
    )
    assert multi_hop == single_hop and [len(plan.spans) for plan in plans] == [3, 1]


def test_passage_repeated_in_every_slice_does_not_skew_buckets(spark):
    rng = random.Random(4)
    passage = words(rng, 14)
    rows = [(doc_id, " ".join(words(rng, 400) + passage)) for doc_id in range(1000)]
    docs = make_docs_df(spark, rows)
    buckets = bucket_edges(docs, plan_shuffle(docs, 4096), 13).selectExpr(
        "bucket", "length(open) AS size"
    )
    sizes = [
        size for _, size in collect_sorted_rows(buckets.groupBy("bucket").sum("size"))
    ]
    assert len(sizes) > 500 and max(sizes) < 1.3 * median(sizes)
    assert_spans_are_exact(find_duplicate_spans(docs, slice_bytes=4096), rows, 13)


def test_preserves_whitespace_around_removed_span(spark):
    docs = make_docs_df(spark, [(1, "b c"), (2, " a\n\nb c\td  e\n")])
    assert collect_sorted_rows(remove_duplicate_spans(docs, window=2)) == [
        (1, "b c", 0),
        (2, " a\n\nd  e\n", 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_duplicate_spans(make_docs_df(spark, []))) == []


def test_substring_dedup_query_matches_reference_sql(spark, sample_tables):
    table_dir = f"{sample_tables}/sf0.001"
    result = queries.substring_dedup(spark, table_dir)
    expected = run_corpus_sql(table_dir, queries.SUBSTRING_DEDUP_SQL)
    assert result.columns == expected.column_names
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)
