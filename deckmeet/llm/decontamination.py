"""Detect benchmark test items that have leaked into training documents.

Each document is split into overlapping passages, and each passage is a block-max WAND query for all items above a
threshold in the BM25 index from ``item_index``. The corpus is scanned once, regardless of the number of items:

1. WAND exits early if the upper bounds of all query terms sum to less than the threshold. This check runs during the
   corpus scan, using a broadcast sketch of the bounds, and rules out most documents.
2. The rest are *candidates*. They are deduplicated and joined with the term directory to find shards that could match.
3. Each candidate is routed to those shards, where its passages are searched and its overlap with every retrieved item
   is verified.

A single text, term or item can occur in much of the corpus, so joins on these keys are salted to handle skew.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deckmeet.functions import exprs, evaluate_once
from deckmeet.functions.text import digest
from deckmeet.llm.arrays import unflatten_lists, slice_texts
from deckmeet.llm.block_max_wand import search, lookup_term_ids
from deckmeet.llm.columns import restore_columns, stash_columns
from deckmeet.llm.item_index import (
    NGRAM_SIZE,
    STRIDE_WORDS,
    BenchmarkItem,
    ItemShard,
    hash_words,
    index_items,
    hash_ngrams,
    build_term_directory,
    extract_text_terms,
    tokenize_items,
)
from deckmeet.llm.sharded_search import ShardedIndex
from deckmeet.llm.term_sketch import SKETCH_BYTES, build_sketch, upper_bounds
from deckmeet.operators.hot_keys import salted_join
from deckmeet.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

SHARD_WORDS = 1 << 18

# Allow for rounding error when comparing sums of weights, so that a sum equal to the threshold always passes.
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-9
_SLICE_BYTES = 2 << 20
_LEAK_METRICS = ("score", "question_overlap", "answer_overlap")
_LEAK_SCHEMA = pa.schema(
    {"digest": pa.binary(), "item": pa.int64()}
    | dict.fromkeys(_LEAK_METRICS, pa.float64())
)


class LeakRule(NamedTuple):
    """Thresholds for flagging an item as leaked. Case and punctuation are ignored, and words are weighted by rarity.

    First, a single passage must match ``min_words`` of the item's weight in runs of at least five words or, for a
    lower-weight item, ``min_share`` of its highest-weighted 64 words. Second, the whole document must contain
    ``min_question`` of the question's weight, or ``min_answer`` of the answer's. An answer too short to form a run
    counts if it appears in full in such a passage, but the question threshold must still be met.
    """

    min_words: int = 13
    min_share: float = 0.8
    min_question: float = 0.5
    min_answer: float = 0.8


DEFAULT_RULE = LeakRule()


def split_question_answer(benchmark_df: DataFrame) -> DataFrame:
    """Split each multi-sentence ``text`` into a ``question`` and an ``answer``, which is its last sentence.

    Any other text, even an empty one, becomes the question, and a null text gives two nulls. Each input row gives one
    row with its ``item_id``, regardless of length or duplicates. Other columns are ignored, and empty input returns
    no rows.
    """
    question_expr = r"regexp_extract(text, r'(?s)^(.*[.?!]\s)\s*\S', 1)"
    questions_df = benchmark_df.selectExpr(
        "item_id",
        "text",
        evaluate_once(f"coalesce(nullif({question_expr}, ''), text) AS question"),
    )
    return questions_df.selectExpr(
        "item_id", "question", "substring(text, length(question) + 1) AS answer"
    )


class BenchmarkIndex:
    """A reusable search index of test items (``item_id``, ``question``, ``answer``).

    Null questions and answers are treated as empty, and other columns are ignored. Items with the same words count
    once for weighting, and each of their IDs is reported once. Items shorter than five words are skipped because they
    could match by chance: ``unchecked`` lists the ``item_id`` and number of ``words`` of each, and a warning is
    logged. Shard and sketch sizes do not affect the results.
    """

    def __init__(
        self,
        items: DataFrame,
        rule: LeakRule = DEFAULT_RULE,
        shard_words: int = SHARD_WORDS,
        sketch_bytes: int = SKETCH_BYTES,
    ) -> None:
        tokenized_df, metrics = materialize_with_metrics(
            tokenize_items(items), "count_if(size(terms) = 0) AS unchecked"
        )
        if metrics.unchecked:
            log.warning(
                "%d items are below %d words and are not sought; see Suite.unchecked",
                *metrics,
                NGRAM_SIZE,
            )
        self.unchecked = tokenized_df.where("size(terms) = 0").selectExpr(
            "item_id", "size(words) AS words"
        )
        self._rule = rule
        self._ids = tokenized_df.select("item", "item_id").distinct()
        self._indexes = index_items(
            tokenized_df, rule.min_words, rule.min_share, shard_words
        )
        self._directory = materialize(
            build_term_directory(items.sparkSession, self._indexes)
        )
        self._sketch = items.sparkSession.sparkContext.broadcast(
            build_sketch(self._directory, sketch_bytes)
        )

    def find_leaks(self, docs_df: DataFrame) -> DataFrame:
        """Return one row for each document and each item that has leaked into its ``text``.

        The columns are ``doc_id``, ``item_id``, the best passage's scaled BM25 ``score``, and the matched fractions of
        weight, ``question_overlap`` and ``answer_overlap``, each null if that part is empty. Null and empty texts never
        match. Each row is evaluated independently and in full, regardless of its length or ID. Other columns are
        ignored, and the result is empty if either table is empty.
        """
        candidates_df = materialize(
            self._screen(docs_df.select("doc_id", "text")).where("digest IS NOT NULL")
        )
        leaks_df = salted_join(self._leaks(candidates_df), self._ids, ["item"])
        return salted_join(candidates_df, leaks_df, ["digest"]).select(
            "doc_id", "item_id", *_LEAK_METRICS
        )

    def decontaminate(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows of ``docs_df`` for which ``find_leaks`` reports no leak, with all their columns.

        The prefilter output is materialized so that only candidate rows are shuffled.
        """
        screened_df = materialize(self._screen(stash_columns(docs_df, "text")))
        candidates_df = screened_df.where("digest IS NOT NULL")
        clean_candidates_df = salted_join(
            candidates_df, self._leaks(candidates_df), ["digest"], "anti"
        )
        return restore_columns(
            screened_df.where("digest IS NULL").unionByName(clean_candidates_df),
            docs_df,
        )

    def _screen(self, docs_df: DataFrame) -> DataFrame:
        """Prefilter documents, tagging candidates with a text ``digest`` and ``hints``, their possibly indexed terms.

        In all other rows, ``digest`` and ``text`` are set to null.
        """
        sketch = self._sketch

        @F.arrow_udf("array<bigint>")
        def candidate_terms_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _find_candidate_terms(texts[chunk], sketch.value)
                    for chunk in slice_texts(texts, _SLICE_BYTES)
                ]
            )

        # As in ``evaluate_once``, the generator prevents downstream filters from re-evaluating the UDF.
        with_terms_df = docs_df.select(
            "*", F.explode(F.array(candidate_terms_udf("text"))).alias("hints")
        )
        screened_df = with_terms_df.withColumn(
            "text", F.expr("if(size(hints) > 0, text, NULL)")
        )
        return screened_df.withColumn("digest", F.expr(digest("text")))

    def _leaks(self, candidates_df: DataFrame) -> DataFrame:
        """Return the verified (text ``digest``, ``item``) pairs. A hot shard is spread across many tasks."""
        deduplicated_df = materialize(
            candidates_df.select("digest", "text", "hints").dropDuplicates(["digest"])
        )
        terms_df = deduplicated_df.selectExpr(
            "digest", "explode(array_distinct(hints)) AS term"
        )
        term_bounds_df = salted_join(terms_df, self._directory, ["term"])
        target_shards_df = (
            term_bounds_df.groupBy("digest", "shard")
            .agg(*exprs("sum(bound) AS bound"))
            .where(f"bound >= {_THRESHOLD_TOLERANCE_FACTOR}")
        )
        routed_df = deduplicated_df.join(
            materialize(target_shards_df), "digest"
        ).select("digest", "shard", "text")
        partitioned_df = routed_df.repartitionByRange(
            "shard", "digest"
        ).sortWithinPartitions("shard")
        verify = partial(_search_shards, indexes=self._indexes, rule=self._rule)
        return materialize(
            partitioned_df.mapInArrow(verify, from_arrow_schema(_LEAK_SCHEMA))
        )


def find_leaks(
    docs_df: DataFrame, items: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Build a single-use index of ``items`` and run ``BenchmarkIndex.find_leaks``."""
    return BenchmarkIndex(items, rule).find_leaks(docs_df)


def decontaminate(
    docs_df: DataFrame, items: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Build a single-use index of ``items`` and run ``BenchmarkIndex.decontaminate``."""
    return BenchmarkIndex(items, rule).decontaminate(docs_df)


def _find_candidate_terms(texts: pa.Array, sketch: np.ndarray) -> pa.ListArray:
    """Return each text's terms that have a positive bound, from passages whose summed bounds meet the threshold."""
    words, row_indices = hash_words(texts)
    terms, starts = extract_text_terms(words, row_indices)
    bounds = upper_bounds(sketch, terms)
    terms, starts, bounds = (array[bounds > 0] for array in (terms, starts, bounds))
    text_starts = np.searchsorted(row_indices, row_indices[starts])
    row_indices = row_indices[starts]
    # Number the strides across the whole batch, leaving an unused index between consecutive texts.
    strides = (
        (starts - text_starts) // STRIDE_WORDS
        + text_starts // STRIDE_WORDS
        + 2 * row_indices
    )
    passages = _find_candidate_passages(strides, bounds)
    candidate_mask = np.isin(strides, np.r_[passages, passages + 1])
    return unflatten_lists(
        terms[candidate_mask],
        np.bincount(row_indices[candidate_mask], minlength=len(texts)),
    )


def _find_candidate_passages(strides: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the first stride of each passage in which WAND could find a pivot."""
    stride_bounds = np.r_[np.bincount(strides, bounds), 0]
    return np.flatnonzero(
        stride_bounds[:-1] + stride_bounds[1:] >= _THRESHOLD_TOLERANCE_FACTOR**2
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], indexes: ShardedIndex, rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    load_shard = lru_cache(1)(partial(ItemShard.load, indexes))
    for sub_batch in (
        batch[chunk]
        for batch in batches
        for chunk in slice_texts(batch["text"], _SLICE_BYTES)
    ):
        words, row_indices = hash_words(sub_batch["text"])
        texts = np.split(
            words, np.searchsorted(row_indices, np.arange(1, len(sub_batch)))
        )
        queries = zip(
            sub_batch["digest"].to_pylist(), sub_batch["shard"].to_pylist(), texts
        )
        leaks = [
            (key, *leak)
            for key, shard_id, text in queries
            for leak in _find_leaks_in_text(text, load_shard(shard_id), rule)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(leaks, pa.struct(_LEAK_SCHEMA)))


def _find_leaks_in_text(
    words: np.ndarray, shard: ItemShard, rule: LeakRule
) -> Iterator[tuple]:
    terms = hash_ngrams(words)
    positions, term_ids = lookup_term_ids(shard.postings, terms)
    terms = terms[positions]
    strides = positions // STRIDE_WORDS
    scores = defaultdict(float)
    answer_found = defaultdict(bool)
    for stride in _find_candidate_passages(
        strides, shard.postings.term_max[term_ids]
    ).tolist():
        term_slice = slice(*np.searchsorted(strides, [stride, stride + 2]))
        passage = words[stride * STRIDE_WORDS :][: 2 * STRIDE_WORDS + NGRAM_SIZE - 1]
        for item_idx, score in search(
            shard.postings,
            np.unique(term_ids[term_slice]),
            _THRESHOLD_TOLERANCE_FACTOR**2,
        ):
            item = shard.item(item_idx)
            ngram_mask = _shared_ngram_mask(item, terms[term_slice])
            has_answer = _answer_in_passage(item.short_answer, passage)
            meets_threshold = (
                item.weights[_mark_answer_words(item, ngram_mask, has_answer)].sum()
                >= _THRESHOLD_TOLERANCE_FACTOR * item.needed
            )
            if (
                meets_threshold
                and item.weights[ngram_mask].sum()
                >= _THRESHOLD_TOLERANCE_FACTOR * item.needed_in_runs
            ):
                scores[item_idx] = max(score, scores[item_idx])
                answer_found[item_idx] |= has_answer
    for item_idx, score in scores.items():
        item = shard.item(item_idx)
        question_overlap, answer_overlap = _compute_overlaps(
            item,
            _mark_answer_words(
                item, _shared_ngram_mask(item, terms), answer_found[item_idx]
            ),
        )
        answer_leaked = (
            answer_overlap is not None
            and not len(item.short_answer)
            and answer_overlap >= _THRESHOLD_TOLERANCE_FACTOR * rule.min_answer
        )
        if answer_leaked or (
            question_overlap is not None
            and question_overlap >= _THRESHOLD_TOLERANCE_FACTOR * rule.min_question
        ):
            yield shard.keys[item_idx], score, question_overlap, answer_overlap


def _shared_ngram_mask(item: BenchmarkItem, terms: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the item's words that are covered by an n-gram in ``terms``."""
    return np.convolve(np.isin(hash_ngrams(item.words), terms), np.ones(NGRAM_SIZE)) > 0


def _mark_answer_words(
    item: BenchmarkItem, match_mask: np.ndarray, has_answer: bool
) -> np.ndarray:
    return match_mask | (
        has_answer & (np.arange(len(match_mask)) >= item.question_words)
    )


def _answer_in_passage(answer: np.ndarray, passage: np.ndarray) -> bool:
    return (
        len(answer) > 0
        and (sliding_window_view(passage, len(answer)) == answer).all(axis=1).any()
    )


def _compute_overlaps(
    item: BenchmarkItem, match_mask: np.ndarray
) -> Iterator[float | None]:
    """Yield the matched fraction of the question's weight, then of the answer's."""
    for part in slice(item.question_words), slice(item.question_words, None):
        yield (
            np.average(match_mask[part], weights=item.weights[part])
            if len(match_mask[part])
            else None
        )
