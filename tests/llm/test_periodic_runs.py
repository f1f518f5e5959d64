"""Tests that grammar-based run detection matches a brute-force search over periods. Repetitive texts are synthetic."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from deckmeet.llm import queries
from deckmeet.llm.periodic_runs import collapse_runs, find_runs, detect_runs, text_runs
from deckmeet.llm.re_pair import compress
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    get_physical_plan,
    run_corpus_sql,
    with_conflicting_columns,
    words,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_runs(sequence, min_length=6, min_exponent=4):
    """Return (start, length, smallest period) for every periodic run."""
    ids = np.unique(sequence, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(ids) // min_exponent + 1):
        for start, stop in (
            np.flatnonzero(np.diff(np.r_[0, ids[period:] == ids[:-period], 0]))
            .reshape(-1, 2)
            .tolist()
        ):
            if stop + period - start >= max(min_length, min_exponent * period):
                min_periods.setdefault((start, stop + period - start), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_digests(doc_id, sequence):
    """Return the expected ``run_digests`` row for a sequence of words given as bytes."""
    runs = reference_runs(sequence)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = b" ".join(
        word for i, word in enumerate(sequence) if i not in dropped_positions
    )
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs).encode()
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        sha256(serialized_runs).hexdigest(),
        sha256(collapsed_text).hexdigest(),
    )


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc"[: rng.randint(1, 3)], k=rng.randrange(5))
    parts = (
        generate_nested_repeats(rng, depth - 1) * rng.randint(1, 6)
        for _ in range(rng.randint(1, 3))
    )
    return [word for part in parts for word in part[: rng.randrange(150)]]


@pytest.mark.parametrize(("min_length", "min_exponent"), [(6, 4), (1, 2), (10, 3)])
def test_runs_match_brute_force_regardless_of_batching(min_length, min_exponent):
    rng = random.Random(min_length)
    sequences = [generate_nested_repeats(rng, rng.randrange(4)) for _ in range(600)]
    texts = pa.array(map(" ".join, sequences))
    expected = [
        reference_runs(sequence, min_length, min_exponent) for sequence in sequences
    ]
    for batch_slice in (slice(None), *(slice(i, i + 1) for i in range(40))):
        actual = text_runs(texts[batch_slice], min_length, min_exponent).to_pylist()
        assert [[tuple(run.values()) for run in runs] for runs in actual] == expected[
            batch_slice
        ]
    assert sum(map(len, expected)) > 1000


def test_fibonacci_and_thue_morse_sequences_have_no_runs():
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 20_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(1 << 14)]
    assert text_runs(
        pa.array(map(" ".join, (fibonacci, thue_morse))), 6, 4
    ).to_pylist() == [[], []]


def test_re_pair_merges_most_frequent_pairs_first_and_expansions_match_text():
    text = b"xabcyabczabcwab"
    grammar = compress(np.frombuffer(text, np.uint8), np.zeros(len(text)))
    expansions = [text[start:stop] for start, stop in zip(grammar.start, grammar.stop)]
    assert {
        expansion: uses for expansion, uses in zip(expansions, grammar.uses) if uses > 1
    } == {b"ab": 4, b"abc": 3}
    assert expansions[-1] == text and grammar.uses.sum() == len(text) - 1
    assert all(
        text.startswith(expansion, offset)
        for expansion, offset in zip(
            np.repeat(expansions, grammar.uses), grammar.places
        )
    )


def test_long_periodic_sequence_compresses_to_few_rules():
    sequence = np.tile(np.arange(50), 2000)
    assert len(compress(sequence, np.zeros_like(sequence)).uses) < 80


def test_collapse_runs_keeps_first_period_and_preserves_other_text(spark):
    non_repeating_text = " ".join(
        f"{word}{i}" for i, word in enumerate(words(random.Random(1), 30_000))
    )
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "so so so so so"),
        (5, "a b a b a b a"),
        (6, "so So " * 3),
        (7, non_repeating_text),
    ]
    collapse_cases = [
        (None, " go\n\nno\tno no\r\nno no no  end\n", " go\n\nno\tend\n"),
        *[(8, "a b a b a b a b a", "a b ")] * 2,
        (8, "x é é é é é é " * 4 + "y", "x é y"),
        (9, "a " * 6 + "b a " * 4, "a b "),
        (10, f"{non_repeating_text}\n" * 5, f"{non_repeating_text}\n"),
        (
            11,
            "".join(f"{i} " * 6 for i in range(20_000)),
            "".join(f"{i} " for i in range(20_000)),
        ),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*unchanged_rows, *(row[:2] for row in collapse_cases)])
    ).selectExpr("*", "1 AS runs")
    result = collapse_runs(docs_df).toArrow()
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(
        [*unchanged_rows, *(row[::2] for row in collapse_cases)]
    )
    assert_conflicting_columns_preserved(result)
    runs = collect_sorted_rows(find_runs(docs_df))
    assert Counter(doc_id for doc_id, *_ in runs) == {
        None: 1,
        8: 7,
        9: 2,
        10: 1,
        11: 20_000,
    }
    assert [run for run in runs if run[0] in (9, 10)] == [
        (9, 0, 6, 1),
        (9, 5, 9, 2),
        (10, 0, 150_000, 30_000),
    ]


def test_empty_input_produces_no_runs(spark):
    empty_df = make_docs_df(spark, [])
    assert (
        collect_sorted_rows(find_runs(empty_df))
        == collect_sorted_rows(queries.run_digests(empty_df))
        == []
    )


def test_rejects_min_exponent_of_one():
    with pytest.raises(ValueError, match="min_exponent"):
        detect_runs("text", min_exponent=1)


def test_run_digests_match_reference_in_single_udf_pass(spark, sample_tables):
    rng = random.Random(2)
    rows = collect_sorted_rows(
        run_corpus_sql(f"{sample_tables}/sf0.001", "SELECT doc_id, text FROM documents")
    )
    rows += [
        (None, None),
        (-1, ""),
        *((-2, "\n ".join(generate_nested_repeats(rng, 3))) for _ in range(100)),
    ]
    digests_df = queries.run_digests(
        with_conflicting_columns(make_docs_df(spark, rows))
    )
    assert get_physical_plan(digests_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(digests_df) == sort_rows(
        reference_digests(doc_id, (text or "").encode().split())
        for doc_id, text in rows
    )
