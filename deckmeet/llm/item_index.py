"""A sharded BM25 index of benchmark items, with word 5-grams as terms. Executors build and persist the shards.

Items in a benchmark often share an instruction, which is not evidence of contamination. A word's *weight* is therefore
the reciprocal of the highest document frequency (number of distinct items) among the n-grams that cover it, and a
term's BM25 weight is likewise divided by its document frequency. Each item's term weights are then normalized by a
lower bound on the score of any passage with enough weighted overlap. This makes the threshold 1 for every item, and
retrieval finds every match that a brute-force comparison of all passages with all items would.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmeet.functions import exprs
from deckmeet.llm.arrays import (
    flatten_lists,
    combine_hashes,
    unflatten_lists,
    concat_ranges,
    split_words,
)
from deckmeet.llm.block_max_wand import InvertedIndex, build_index
from deckmeet.llm.sharded_search import Arrays, ShardedIndex, store_indexes
from deckmeet.sources.scratch import materialize, materialize_with_metrics

NGRAM_SIZE = 5
# Passages are two strides long and start at every stride, so any span of up to one stride lies within some passage.
STRIDE_WORDS = 64

_BM25_K1, _BM25_B = 1.2, 0.75

# Scripts without spaces (kana and Han) count one word per character.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_WORD_OR_NEWLINE_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[\n{_CJK_RANGES}]")
_NEWLINE_HASH = xxhash.xxh3_64_intdigest(b"\n")


class BenchmarkItem(NamedTuple):
    """The hashed ``words`` of a question and answer, their ``weights``, and the overlap ``needed`` to flag a leak."""

    words: np.ndarray
    weights: np.ndarray
    question_words: int
    needed: float

    @property
    def short_answer(self) -> np.ndarray:
        """The answer's words if it is shorter than one n-gram, otherwise an empty array."""
        answer = self.words[self.question_words :]
        return answer if len(answer) < NGRAM_SIZE else answer[:0]

    @property
    def needed_in_runs(self) -> float:
        """The weight required from n-gram matches. A short answer counts without one, for up to half of ``needed``."""
        return max(
            self.needed
            - self.weights[len(self.words) - len(self.short_answer) :].sum(),
            self.needed / 2,
        )


class ItemShard(NamedTuple):
    """A shard of items and their inverted index. ``keys`` identifies the items; ``starts`` holds their word offsets."""

    keys: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    question_words: np.ndarray
    needed: np.ndarray
    postings: InvertedIndex

    @classmethod
    def load(cls, indexes: ShardedIndex, shard_id: int) -> Self | None:
        """Load a persisted shard, or return ``None`` if it is empty."""
        num_item_fields = len(cls._fields) - 1
        return next(
            (
                cls(*arrays[:num_item_fields], InvertedIndex(*arrays[num_item_fields:]))
                for arrays in indexes.load([shard_id])
            ),
            None,
        )

    def item(self, item_idx: int) -> BenchmarkItem:
        span = slice(self.starts[item_idx], self.starts[item_idx + 1])
        return BenchmarkItem(
            self.words[span],
            self.weights[span],
            self.question_words[item_idx],
            self.needed[item_idx],
        )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash, ignoring case and punctuation, and its row index. Null texts have no words."""
    vocabulary, word_ids, rows = split_words(texts)
    tokens = _WORD_OR_NEWLINE_PATTERN.findall(
        "\n".join([*vocabulary.to_numpy(zero_copy_only=False), ""]).casefold()
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, tokens)), np.uint64, len(tokens)
    )
    ends = np.flatnonzero(hashes == _NEWLINE_HASH)
    counts = (np.diff(ends, prepend=-1) - 1)[word_ids]
    return hashes[concat_ranges(ends[word_ids] - counts, counts)].view(
        np.int64
    ), np.repeat(rows, counts)


def hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Return the hash of every complete n-gram, in order of start position."""
    num_ngrams = max(len(words) - NGRAM_SIZE + 1, 0)
    return combine_hashes(
        *(
            words[offset : offset + num_ngrams].view(np.uint64)
            for offset in range(NGRAM_SIZE)
        )
    ).view(np.int64)


def extract_text_terms(
    words: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that do not cross a text boundary, and the index of each term's first word."""
    starts = np.flatnonzero(rows[: 1 - NGRAM_SIZE] == rows[NGRAM_SIZE - 1 :])
    return hash_ngrams(words)[starts], starts


def tokenize_items(items: DataFrame) -> DataFrame:
    """Return each ``item_id`` with its ``words``, ``terms``, ``question_words`` and the deduplication key ``item``."""

    @F.arrow_udf(
        "struct<words array<bigint>, terms array<bigint>, question_words bigint>"
    )
    def tokenize(questions: pa.Array, full_texts: pa.Array) -> pa.Array:
        (words, rows), count_per_item = hash_words(full_texts), partial(
            np.bincount, minlength=len(full_texts)
        )
        terms, starts = extract_text_terms(words, rows)
        _, question_rows = hash_words(questions)
        list_arrays = unflatten_lists(words, count_per_item(rows)), unflatten_lists(
            terms, count_per_item(rows[starts])
        )
        return pa.StructArray.from_arrays(
            [*list_arrays, count_per_item(question_rows)],
            ["words", "terms", "question_words"],
        )

    text_cols = exprs("string(question)", "concat_ws(' ', question, answer)")
    tokenized = items.select("item_id", tokenize(*text_cols).alias("own"))
    return tokenized.selectExpr(
        "item_id", "own.*", "xxhash64(own.words, own.question_words) AS item"
    )


def index_items(
    tokenized_items: DataFrame, min_words: int, min_share: float, shard_words: int
) -> ShardedIndex:
    """Persist ``ItemShard`` arrays for all distinct items that have a term. Document frequencies span all shards."""
    distinct_items = (
        tokenized_items.filter("size(terms) > 0")
        .drop("item_id")
        .dropDuplicates(["item"])
    )
    distinct_items, suite_stats = materialize_with_metrics(
        distinct_items, "count(*) AS items", "nvl(sum(size(words)), 0) AS words"
    )
    item_terms = distinct_items.selectExpr(
        "item", "explode(array_distinct(terms)) AS term"
    )
    shared_term_counts = materialize(
        item_terms.groupBy("term").count().filter("count > 1")
    )
    shared_by_item = (
        item_terms.join(shared_term_counts, "term")
        .groupBy("item")
        .agg(*exprs("collect_list(array(term, count)) AS shared"))
    )
    enriched_items = distinct_items.drop("terms").join(shared_by_item, "item", "left")
    build_shard = partial(
        _build_shard, suite=tuple(suite_stats), min_words=min_words, min_share=min_share
    )
    return store_indexes(
        enriched_items, "item", suite_stats.words // shard_words + 1, build_shard
    )


def build_term_directory(spark: SparkSession, indexes: ShardedIndex) -> DataFrame:
    """Return one row per ``term`` and ``shard`` containing it, with the term's maximum weight there as ``bound``."""

    def list_shard_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            if shard := ItemShard.load(indexes, shard_id):
                terms = shard.postings.terms
                bounds = shard.postings.term_max
                yield pa.record_batch(
                    {
                        "term": terms,
                        "shard": np.full(len(terms), shard_id),
                        "bound": bounds,
                    }
                )

    shard_ids = spark.range(indexes.shards, numPartitions=indexes.shards)
    return shard_ids.mapInArrow(
        list_shard_terms, "term bigint, shard bigint, bound double"
    )


def _build_shard(
    shard: pa.Table, suite: tuple[int, int], min_words: int, min_share: float
) -> Arrays:
    words, sizes = flatten_lists(shard["words"].combine_chunks())
    starts = np.r_[0, np.cumsum(sizes)]
    question_words = shard["question_words"].to_numpy()
    items, postings = [], []
    for item_idx, (item_words, shared) in enumerate(
        zip(np.split(words, starts[1:-1]), shard["shared"].to_pylist())
    ):
        terms, _, term_indices, term_freqs = np.unique_all(hash_ngrams(item_words))
        doc_freqs, (shared_terms, shared_counts) = (
            np.ones(len(terms)),
            np.array(shared or [], np.int64).reshape(-1, 2).T,
        )
        doc_freqs[np.searchsorted(terms, shared_terms)] = shared_counts
        items.append(
            _build_weighted_item(
                item_words,
                doc_freqs[term_indices],
                question_words[item_idx],
                min_words,
                min_share,
            )
        )
        scores = _bm25(term_freqs, doc_freqs, len(item_words), *suite) / doc_freqs
        scores /= _score_lower_bound(items[-1], (scores / term_freqs)[term_indices])
        postings.append((terms, np.full(len(terms), item_idx), scores))
    weights = np.concatenate([item.weights for item in items])
    thresholds = np.array([item.needed for item in items], float)
    index = build_index(*map(np.concatenate, zip(*postings)))
    return [
        shard["item"].to_numpy(),
        starts,
        words,
        weights,
        question_words,
        thresholds,
        *index,
    ]


def _build_weighted_item(
    words: np.ndarray,
    doc_freqs: np.ndarray,
    question_words: int,
    min_words: int,
    min_share: float,
) -> BenchmarkItem:
    """Compute an item's word weights and overlap threshold from the document frequency of each position's n-gram."""
    max_doc_freqs = np.ones(len(words))
    for offset in range(NGRAM_SIZE):
        window = max_doc_freqs[offset : offset + len(doc_freqs)]
        np.maximum(window, doc_freqs, out=window)
    weights = 1 / max_doc_freqs
    max_stride_weight = np.convolve(weights, np.ones(STRIDE_WORDS)).max()
    return BenchmarkItem(
        words, weights, question_words, min(min_words, min_share * max_stride_weight)
    )


def _bm25(
    term_freqs: np.ndarray,
    doc_freqs: np.ndarray,
    item_length: int,
    total_items: int,
    total_words: int,
) -> np.ndarray:
    idf = np.log1p((total_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = _BM25_K1 * (
        1 - _BM25_B + _BM25_B * item_length * total_items / total_words
    )
    return idf * term_freqs * (_BM25_K1 + 1) / (term_freqs + length_norm)


def _score_lower_bound(item: BenchmarkItem, scores: np.ndarray) -> float:
    """Return a fractional-knapsack lower bound on the summed ``scores`` of any n-grams covering the required weight."""
    ngram_weights = np.convolve(item.weights, np.ones(NGRAM_SIZE), "valid")
    order = np.argsort(scores / ngram_weights)
    return max(
        np.interp(
            item.needed_in_runs,
            ngram_weights[order].cumsum(),
            scores[order].cumsum(),
            left=0,
        ),
        scores.min(),
    )
