"""Exact top-k search by integer inner product, using MaxScore (Turtle and Flood, 1995).

Vectors are sparse: distinct ``terms`` and their integer ``weights``, which may be negative. Candidates are
hash-partitioned into shards of bounded size, whose inverted indexes are built once and stored. Each task searches many
shards for a block of queries, carrying the score threshold from one shard to the next. Spark merges the results.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deckmeet.llm.arrays import flatten_lists, run_starts
from deckmeet.llm.sharded_search import (
    QUERIES_PER_BLOCK,
    Arrays,
    store_indexes,
    search_shards,
)
from deckmeet.llm.vectors import (
    HIGHEST,
    LOWEST,
    TopKCollector,
    select_integer_dtype,
    deduplicate_vectors,
    clip_to_int64,
    score_bound,
)
from deckmeet.operators.frames import top_per_group
from deckmeet.sources.scratch import materialize, materialize_with_metrics, release

POSTINGS_PER_SHARD = 1 << 20

# Candidates per result to score fully up front, which raises the threshold before most postings are read.
_CANDIDATES_PER_RESULT = 8


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own: bool = True,
    shard_postings: int = POSTINGS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id``, ``terms`` and ``weights``. Ties go to the smaller id, and ``exclude_own`` skips the
    candidate with the query's own id. Missing terms have weight 0, so vectors may be empty or differ in length. Rows
    with any null or with mismatched array lengths are dropped, and duplicate ids keep the greatest row. Scores
    saturate at the int64 limits. Other columns are ignored; if either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    candidates, metrics = materialize_with_metrics(
        _clean_vectors(candidates), "nvl(sum(size(terms) + 1), 0) AS postings"
    )
    indexes = store_indexes(
        candidates, "vec_id", metrics.postings // shard_postings + 1, _build_shard
    )
    release(candidates)
    search_fn = partial(_search_shard_group, k=k, exclude_own=exclude_own)
    schema = "query_id bigint, vec_id bigint, score bigint"
    hits = search_shards(
        materialize(_clean_vectors(queries)),
        "vec_id",
        indexes,
        search_fn,
        schema,
        block_queries,
    )
    ranked = top_per_group(hits, ["query_id"], "score DESC, vec_id", k)
    return ranked.selectExpr("query_id", "position AS rank", "vec_id", "score")


class Postings(NamedTuple):
    """Posting lists: ``rows`` and ``weights`` sorted by term and row, with the start offset of each distinct term."""

    terms: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    weights: np.ndarray


def build_postings(
    terms: np.ndarray, weights: np.ndarray, lengths: np.ndarray
) -> Postings:
    """Build posting lists from concatenated sparse vectors with the given ``lengths``."""
    order = np.argsort(terms, kind="stable")
    starts = run_starts(terms[order])
    return Postings(
        terms[order[starts]],
        starts,
        np.repeat(np.arange(len(lengths)), lengths)[order],
        weights[order],
    )


class ShardIndex:
    """Inverted index over a shard of ``size`` rows, with per-term weight bounds and a count of postings read."""

    def __init__(self, size: int, postings: Postings) -> None:
        self._terms, starts, self._rows, self._weights = postings
        self._size, self._starts = size, np.r_[starts, len(self._rows)]
        self._cells = (
            np.repeat(np.arange(len(starts)), np.diff(self._starts)) * self._size
            + self._rows
        )
        self._highest = np.maximum.reduceat(self._weights, starts).clip(min=0)
        self._lowest = np.minimum.reduceat(self._weights, starts).clip(max=0)
        self.postings_read = 0

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        rows: np.ndarray,
        min_score: int = LOWEST,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one query's top ``k`` among ``rows`` scoring at least ``min_score``, and their scores.

        ``rows`` must be sorted in ascending order.
        """
        terms, weights, bounds = self._by_bound(terms, weights)
        remaining_bounds = np.cumsum(bounds[::-1])[::-1]
        scores = np.zeros(self._size, weights.dtype)

        # Scan the highest-bound terms first, then fully score the top rows so far to seed the threshold.
        num_seed_terms = np.count_nonzero(
            (remaining_bounds > bounds.sum() // 2) & (remaining_bounds >= min_score)
        )
        self._traverse(terms[:num_seed_terms], weights[:num_seed_terms], scores)
        seed_rows = rows[_top_k_indices(scores[rows], _CANDIDATES_PER_RESULT * k)]
        seed_scores = clip_to_int64(
            scores[seed_rows]
            + self._probe(terms[num_seed_terms:], weights[num_seed_terms:], seed_rows)
        )
        threshold = max(
            min_score,
            int(seed_scores[_top_k_indices(seed_scores, k)].min(initial=HIGHEST)),
        )

        # The bounds of the non-essential terms sum to less than the threshold, so a row with only those cannot reach it.
        num_essential = max(
            num_seed_terms, np.count_nonzero(remaining_bounds >= threshold)
        )
        self._traverse(
            terms[num_seed_terms:num_essential],
            weights[num_seed_terms:num_essential],
            scores,
        )
        for i in range(num_essential, len(terms)):
            rows = rows[clip_to_int64(scores[rows] + remaining_bounds[i]) >= threshold]
            scores[rows] += self._probe(terms[i : i + 1], weights[i : i + 1], rows)

        scores = clip_to_int64(scores)
        rows = rows[scores[rows] >= threshold]
        top_rows = rows[np.argsort(~scores[rows], kind="stable")[:k]]
        return top_rows, scores[top_rows]

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return indices, weights and score upper bounds of the query terms in this shard, by descending bound."""
        _, term_indices, query_indices = np.intersect1d(
            self._terms, terms, assume_unique=True, return_indices=True
        )
        max_weights = self._highest[term_indices]
        min_weights = self._lowest[term_indices]
        weights = weights[query_indices].astype(
            select_integer_dtype(
                score_bound(weights[query_indices], min_weights, max_weights)
            )
        )
        bounds = np.maximum(weights * max_weights, weights * min_weights)
        order = np.argsort(-bounds)
        return term_indices[order], weights[order], bounds[order]

    def _traverse(
        self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        for start, stop, weight in zip(
            self._starts[terms], self._starts[terms + 1], weights
        ):
            rows = slice(None) if stop - start == self._size else self._rows[start:stop]
            scores[rows] += weight * self._weights[start:stop].astype(
                scores.dtype, copy=False
            )
            self.postings_read += stop - start

    def _probe(
        self, terms: np.ndarray, weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute the score contribution of ``terms`` to each of ``rows`` by binary search in the posting lists.

        A direct offset lookup is tried first. It succeeds when a term occurs in every row, as with dense embeddings.
        """
        keys = terms[:, None] * self._size + rows
        positions = self._starts[terms, None] + rows
        needs_search = self._cells.take(positions, mode="clip") != keys
        positions[needs_search] = np.searchsorted(self._cells, keys[needs_search])
        posting_weights = self._weights.take(positions, mode="clip") * (
            self._cells.take(positions, mode="clip") == keys
        )
        self.postings_read += keys.size
        return (weights[:, None] * posting_weights).sum(axis=0)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = "size(terms) = size(weights) AND size(array_compact(concat(terms, weights))) = 2 * size(terms)"
    typed = vectors.selectExpr(
        "bigint(vec_id)",
        *(f"cast({name} AS array<bigint>)" for name in ("terms", "weights")),
    )
    return deduplicate_vectors(typed.filter(is_valid))


def _build_shard(shard: pa.Table) -> Arrays:
    shard = shard.sort_by("vec_id")
    postings = build_postings(
        flatten_lists(shard["terms"].combine_chunks())[0],
        *flatten_lists(shard["weights"].combine_chunks()),
    )
    return [shard["vec_id"].to_numpy(), *postings]


def _search_shard_group(
    block: pa.Table, shards: Iterator[Arrays], k: int, exclude_own: bool
) -> pa.Table:
    collectors = {
        query_id: TopKCollector(k) for query_id in block["vec_id"].to_pylist()
    }
    for ids, *postings in shards:
        index = ShardIndex(len(ids), Postings(*postings))
        for (query_id, collector), terms, weights in zip(
            collectors.items(), block["terms"], block["weights"]
        ):
            candidate_rows = (
                np.flatnonzero(ids != query_id) if exclude_own else np.arange(len(ids))
            )
            rows, scores = index.search(
                terms.values.to_numpy(),
                weights.values.to_numpy(),
                k,
                candidate_rows,
                collector.bar,
            )
            collector.offer(ids[rows], scores)
    hits = (
        np.stack(
            [np.full(len(collector.ids), query_id), collector.ids, collector.scores]
        )
        for query_id, collector in collectors.items()
    )
    return pa.table(list(np.hstack(list(hits))), names=["query_id", "vec_id", "score"])


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values, in arbitrary order."""
    return (
        np.argpartition(values, -k)[-k:] if k < len(values) else np.arange(len(values))
    )
