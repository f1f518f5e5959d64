"""Tests that decontamination detects exactly the leaked benchmark items. Items and documents are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deckmeet.llm import queries
from deckmeet.llm.block_max_wand import build_index, search
from deckmeet.llm.decontamination import (
    LeakRule,
    BenchmarkIndex,
    decontaminate,
    find_leaks,
    split_question_answer,
)
from deckmeet.llm.term_sketch import build_sketch, upper_bounds
from tests.builders import make_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = "Which river flows through the old town of Straßburg before it joins a much larger one?"
ANSWER = "The Ill flows through it and joins the Rhine."


class ReadCountingSequence(np.ndarray):
    reads = 0

    def __getitem__(self, key):
        self.reads += 1
        return super().__getitem__(key)


@pytest.mark.parametrize("block_postings", [1, 4, 64])
def test_wand_returns_every_item_above_the_threshold(block_postings):
    rng = np.random.default_rng(block_postings)
    matrix = rng.exponential(size=(40, 300)) * (
        rng.random((40, 300)) < np.linspace(0.02, 0.6, 40)[:, None]
    )
    index = build_index(*np.nonzero(matrix), matrix[matrix > 0], block_postings)
    for threshold in (0.1, 3, 6, 12) * 10:
        query = rng.choice(len(index.terms), rng.integers(15), replace=False)
        scores = matrix[index.terms[query]].sum(axis=0)
        expected = {item: scores[item] for item in np.flatnonzero(scores >= threshold)}
        assert dict(search(index, query, threshold)) == pytest.approx(expected)


def test_wand_skips_blocks_with_max_score_below_threshold():
    matrix = np.ones((2, 1000))
    matrix[:, 500] = 5
    index = build_index(*np.nonzero(matrix), matrix.ravel(), block_postings=10)
    index = index._replace(weights=index.weights.view(ReadCountingSequence))
    assert list(search(index, np.array([0, 1]), 8)) == [(500, 10)]
    assert index.weights.reads == 20


def test_reports_question_and_answer_overlap_separately(spark):
    rng = random.Random(1)
    items = [
        (1, QUESTION, ANSWER),
        (2, "What is the largest moon of Saturn?", "Titan"),
        (3, "Why?", "Because"),
    ]
    texts = [
        f"{generate_prose(rng, 30_000)} {QUESTION.upper().replace(' ', ' ... ')} Answer:\n{ANSWER}",
        f"{QUESTION} {generate_prose(rng, 200)}",
        "Quiz: what is the largest moon of Saturn? It is called Titan.",
        f"{ANSWER} Why? Because.",
        " ".join(sorted(f"{QUESTION} {ANSWER}".split())),
    ]
    leaks_df = find_leaks(
        make_docs_df(spark, enumerate(texts)), make_df(spark, ITEMS_SCHEMA, items)
    )
    overlaps = collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    assert overlaps == [(0, 1, 1.0, 1.0), (1, 1, 1.0, 0.0), (2, 2, 1.0, 1.0)]


def runs(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def reference_overlaps(question, answer, ngram_item_counts, doc):
    """Scan every passage and return the question and answer overlaps, or None if the default rule finds no leak."""
    item_ngrams = runs(question + answer)
    positions = range(len(question) + len(answer))
    weights = [
        1
        / max(ngram_item_counts[ngram] for ngram in item_ngrams[max(i - 4, 0) : i + 1])
        for i in positions
    ]
    min_weight = min(13, 0.8 * max(sum(weights[i : i + 64]) for i in positions)) - 1e-9
    question_positions = set(positions[: len(question)])
    answer_positions = set(positions[len(question) :])

    def sum_weights(word_positions):
        return sum(weights[i] for i in word_positions)

    def find_matched_positions(words):
        text_ngrams = set(runs(words))
        return {
            i + offset
            for i, ngram in enumerate(item_ngrams)
            if ngram in text_ngrams
            for offset in range(5)
        }

    matched_positions = set()
    for passage in (doc[start : start + 132] for start in range(0, len(doc), 64)):
        has_short_answer = len(answer) < 5 and any(
            passage[i : i + len(answer)] == answer for i in range(len(passage))
        )
        ngram_hits = find_matched_positions(passage)
        short_answer_hits = answer_positions if has_short_answer else set()
        if (
            sum_weights(ngram_hits | short_answer_hits) >= min_weight
            and sum_weights(ngram_hits) >= min_weight / 2
        ):
            matched_positions |= find_matched_positions(doc) | short_answer_hits
    overlaps = [
        sum_weights(matched_positions & part) / sum_weights(part) if part else None
        for part in (question_positions, answer_positions)
    ]
    question_leaked, answer_leaked = (
        (overlap or 0) >= threshold - 1e-9
        for overlap, threshold in zip(overlaps, (0.5, 0.8))
    )
    return overlaps if question_leaked or (answer_leaked and len(answer) >= 5) else None


@pytest.mark.parametrize("sizes", [{}, {"shard_words": 300, "sketch_bytes": 256}])
def test_indexed_retrieval_matches_brute_force(spark, sizes):
    rng = random.Random(2)
    vocabulary = [f"w{rank}" for rank in range(60)]
    weights = [1 / (rank + 1) for rank in range(60)]

    def sample_words(*lengths):
        return rng.choices(vocabulary, weights, k=rng.choice(lengths))

    instructions = [[], [], sample_words(8), sample_words(20)]
    items = [
        (
            rng.choice(instructions) + sample_words(5, 9, 20, 40, 200),
            sample_words(0, 1, 3, 6, 25),
        )
        for _ in range(40)
    ]
    items += [
        items[0],
        ([], sample_words(20)),
        (instructions[3], sample_words(2)),
        (items[1][0], sample_words(9)),
    ]
    docs = []
    for _ in range(150):
        (question, answer), doc = rng.choice(items), []
        for part in (question, question + answer, answer):
            doc += (
                sample_words(*range(70))
                + part[rng.choice([0, rng.randrange(30)]) :][
                    : rng.choice([4, 9, 15, 150])
                ]
            )
        docs.append(doc)
    distinct_items = {(tuple(question), tuple(answer)) for question, answer in items}
    ngram_item_counts = Counter(
        ngram
        for question, answer in distinct_items
        for ngram in set(runs(question + answer))
    )
    expected = [
        (doc_id, item_id, *overlaps)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (overlaps := reference_overlaps(*item, ngram_item_counts, doc))
    ]
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(item_id, *map(" ".join, item)) for item_id, item in enumerate(items)],
    )
    leaks_df = BenchmarkIndex(items_df, **sizes).find_leaks(
        make_docs_df(spark, enumerate(map(" ".join, docs)))
    )
    assert_same_rows(
        collect_sorted_rows(
            leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
        ),
        expected,
    )
    assert 40 < len(expected) < 130


def test_ignores_shared_instruction_but_flags_item_specific_text(spark):
    rng = random.Random(3)
    instruction = "Read the following question carefully and then choose the one best answer from the options."
    items = [
        (
            item_id,
            f"{instruction} {generate_prose(rng, rng.choice([4, 12, 40]))}",
            generate_prose(rng, 2),
        )
        for item_id in range(500)
    ]
    clean_texts = [
        f"{generate_prose(rng, 50)} {instruction} {generate_prose(rng, 50)}"
        for _ in range(20)
    ]
    contaminated_rows = [
        (item_id, f"{generate_prose(rng, 70)} {question} {answer}")
        for item_id, question, answer in items[:100]
    ]
    contaminated_rows += [
        (item_id, f"{question.removeprefix(instruction)} {answer}")
        for item_id, question, answer in items[100:200]
    ]
    leaks_df = find_leaks(
        make_docs_df(spark, [*enumerate(clean_texts, start=1000), *contaminated_rows]),
        make_df(spark, ITEMS_SCHEMA, items),
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (item_id, item_id) for item_id in range(200)
    ]


def test_question_and_answer_thresholds_are_independent_and_inclusive(spark):
    question, answer = ([f"{prefix}{i}" for i in range(100)] for prefix in "qa")
    texts = map(
        " ".join,
        (
            question[:29],
            question[:30],
            answer[:59],
            answer[:60],
            question[:29] + answer[:59],
        ),
    )
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, " ".join(question), " ".join(answer))])
    leaks_df = find_leaks(
        make_docs_df(spark, enumerate(texts)),
        items_df,
        LeakRule(min_question=0.3, min_answer=0.6),
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "question_overlap", "answer_overlap"
    ) == [(1, 0.3, 0.0), (3, 0.0, 0.6)]


@pytest.mark.parametrize("shard_words", [5, 10_000])
def test_decontaminate_scans_once_and_preserves_clean_rows_with_nulls_and_duplicates(
    spark, caplog, shard_words
):
    other_answer = "Name the seven bridges that the walkers of the town could not cross in one round"
    items = [
        (1, QUESTION, ANSWER),
        (1, QUESTION, ANSWER),
        (None, None, other_answer),
        (2, None, None),
        (3, "", ""),
    ]
    index = BenchmarkIndex(
        with_conflicting_columns(
            make_df(spark, ITEMS_SCHEMA, [*items, (4, "Clean?", "Yes")])
        ),
        shard_words=shard_words,
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "clean"),
        (3, "clean"),
        (3, "clean"),
        (5, QUESTION[:60]),
    ]
    docs_df = make_docs_df(
        spark,
        [
            *clean_rows,
            (3, QUESTION),
            (None, QUESTION),
            (4, other_answer),
            (4, other_answer),
        ],
    )
    read_count = spark.sparkContext.accumulator(0)
    docs_df = docs_df.withColumn(
        "text", F.udf(lambda text: read_count.add(1) or text)("text")
    )
    result = index.decontaminate(with_conflicting_columns(docs_df)).toArrow()
    assert (
        collect_sorted_rows(result, "doc_id", "text") == sort_rows(clean_rows)
        and read_count.value == 10
    )
    assert_conflicting_columns_preserved(result)
    assert (
        collect_sorted_rows(index.unchecked) == [(2, 0), (3, 0), (4, 2)]
        and "3 items are below 5 words" in caplog.text
    )


@pytest.mark.parametrize(("max_bytes", "false_share"), [(1 << 30, 0.01), (1000, 1)])
def test_sketch_never_underestimates_bounds(spark, max_bytes, false_share):
    rng = np.random.default_rng(4)
    (terms, absent_terms), bounds = (
        rng.integers(-(2**63), 2**63 - 1, (2, 9000)),
        rng.random(9000) ** 4 * 2,
    )
    sketch = build_sketch(
        make_df(spark, "term bigint, bound double", zip(terms.tolist(), bounds)),
        max_bytes,
    )
    assert (
        len(sketch) <= max_bytes
        and (upper_bounds(sketch, terms) >= bounds.clip(max=1)).all()
    )
    assert (upper_bounds(sketch, absent_terms) > 0).mean() <= false_share


def test_empty_inputs_produce_no_leaks(spark):
    assert (
        collect_sorted_rows(
            find_leaks(
                make_docs_df(spark, []),
                make_df(spark, ITEMS_SCHEMA, [(1, QUESTION, ANSWER)]),
            )
        )
        == []
    )
    assert collect_sorted_rows(
        decontaminate(
            make_docs_df(spark, [(1, QUESTION)]), make_df(spark, ITEMS_SCHEMA, [])
        )
    ) == [(1, QUESTION)]


def test_split_uses_last_sentence_as_answer(spark):
    benchmark_df = make_df(
        spark,
        "item_id bigint, text string",
        enumerate(["One. Two?\nThree. ", "Only one. ", "", None]),
    )
    expected = [
        (0, "One. Two?\n", "Three. "),
        (1, "Only one. ", ""),
        (2, "", ""),
        (3, None, None),
    ]
    assert (
        collect_sorted_rows(
            split_question_answer(with_conflicting_columns(benchmark_df))
        )
        == expected
    )
    long_text_df = make_df(
        spark, "item_id bigint, text string", [(None, "One. " * 100_000)] * 2
    )
    assert (
        collect_sorted_rows(split_question_answer(long_text_df), "answer")
        == [("One. ",)] * 2
        and collect_sorted_rows(split_question_answer(long_text_df.limit(0))) == []
    )


def test_benchmark_leaks_query_finds_quoted_items(spark, sample_tables):
    table_dir = f"{sample_tables}/sf0.01"
    sql = "SELECT doc_id, item_id FROM documents doc JOIN benchmark item ON contains(upper(doc.text), upper(item.text))"
    leaks_df = queries.benchmark_leaks(spark, table_dir)
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == collect_sorted_rows(
        run_corpus_sql(table_dir, sql)
    )
