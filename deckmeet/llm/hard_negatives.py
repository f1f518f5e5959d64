"""Exact hard negative mining for contrastive training, using the threshold algorithm (Fagin et al., 2001).

A hard negative has a different label from its anchor and scores nearly as high as one of the anchor's positives. One
that scores just as high is more likely mislabelled than hard, so each positive defines a *window* of eligible scores.

Each candidate shard is stored once, with one list of its rows per dimension, sorted by that component. For each anchor,
the search scans each list in the direction given by the sign of the anchor's component and fully scores every new row.
The last components read give an upper bound on the scores of all unseen rows. The search stops once that *threshold* is
strictly below each window's k-th score, so that no tie is missed. Windows carry their top k from shard to shard, and
Spark merges the results across groups of shards.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.llm.arrays import flatten_lists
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

SHARD_CELLS = 1 << 20

# Scan the sorted lists to a geometrically increasing depth, checking the threshold after each step.
_FIRST_DEPTH, _DEPTH_GROWTH = 8, 4
# Below this limit, float32 sums integers exactly and is several times faster than integer arithmetic.
_FLOAT32_EXACT_INT_LIMIT = 2**24
_HIT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")


def mine_hard_negatives(
    anchors_df: DataFrame,
    candidates_df: DataFrame,
    num_positives: int = 5,
    num_negatives: int = 3,
    min_percent: int = 50,
    max_percent: int = 95,
    shard_cells: int = SHARD_CELLS,
    block_anchors: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Mine training triplets from two tables of ``vec_id``, an integer ``label`` and an array of integer ``weights``.

    Candidates are ranked by inner product with the anchor, with ties broken by the smaller ID. An anchor's positives
    are its top ``num_positives`` candidates with the same label and a different ID. Each positive is paired with up to
    ``num_negatives`` top candidates that have a different label and score from ``min_percent`` to ``max_percent`` of
    the positive's score. A positive that scores below zero therefore has no negatives. Returns ``anchor_id``,
    ``positive_id``, a one-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows containing any null are dropped, and duplicate IDs are resolved by keeping the greatest row. Missing components
    are treated as 0, so vectors may be empty or differ in length. Scores saturate at 64 bits. Other columns are
    ignored, and the result is empty if either table is empty. Shard and block sizes do not affect the result.
    """
    if (
        min(num_positives, num_negatives) < 1
        or not 0 <= min_percent < max_percent <= 100
    ):
        raise ValueError(
            "counts must be positive, and percentages rise between 0 and 100"
        )
    candidates_df, metrics = materialize_with_metrics(
        _prepare_labelled_vectors(candidates_df),
        "nvl(count(*) * max(size(weights) + 1), 0) cells",
    )
    indexes = store_indexes(
        candidates_df, "vec_id", metrics.cells // shard_cells + 1, _build_shard
    )
    release(candidates_df)

    def find_top_k(queries_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        search = partial(_search_anchor_block, k=k, same_label=same_label)
        schema = ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        hits_df = search_shards(
            queries_df, "vec_id", indexes, search, schema, block_anchors
        )
        return top_per_group(
            hits_df, ["anchor_id", "positive_id"], "score DESC, vec_id", k
        )

    anchors_df = materialize(_prepare_labelled_vectors(anchors_df))
    # When searching for positives, use the anchor as a placeholder positive with an unbounded score window.
    unbounded_window = _score_window_sql(
        "0L", f"bigint({LOWEST})", f"bigint({HIGHEST})"
    )
    positives_df = find_top_k(
        anchors_df.selectExpr("*", f"array({unbounded_window}) AS windows"),
        num_positives,
        same_label=True,
    )
    low, high = (
        f"cast(score AS decimal(19)) * {percent} / 100"
        for percent in (min_percent, max_percent)
    )
    score_window = _score_window_sql(
        "score", f"bigint(ceil({low}))", f"bigint(floor({high}))"
    )
    windows_df = (
        positives_df.groupBy("anchor_id")
        .agg(*exprs(f"collect_list({score_window})"))
        .toDF("vec_id", "windows")
    )
    triplets_df = find_top_k(
        materialize(anchors_df.join(windows_df, "vec_id")),
        num_negatives,
        same_label=False,
    )
    renamed_df = triplets_df.withColumnsRenamed(
        {"position": "rank", "vec_id": "negative_id", "score": "negative_score"}
    )
    return renamed_df.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


class SortedLists:
    """An index of ``vectors`` with row indices in ascending ``order`` per dimension. Counts the rows it scores."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, order: np.ndarray) -> None:
        self._ids = ids
        self._rising = order
        self._falling = order[:, ::-1]
        self._extremes = (vectors.min(axis=0), vectors.max(axis=0))
        self._vectors_as = cache(vectors.astype)
        self.rows_scored = 0

    def search(
        self,
        weights: Sequence[int],
        eligible: np.ndarray,
        collectors: Sequence[TopKCollector],
    ) -> None:
        """Offer the collectors the ``eligible`` rows that could enter their top k for an anchor with these weights."""
        anchor = np.zeros(len(self._rising), np.int64)
        anchor[: len(weights)] = weights[: len(anchor)]
        bound = score_bound(anchor, *self._extremes)
        vectors = self._vectors_as(
            np.float32
            if bound < _FLOAT32_EXACT_INT_LIMIT
            else select_integer_dtype(bound)
        )
        # All rows tie for an all-zero anchor, so scanning any single list is enough to find them.
        positive_dims = np.flatnonzero(anchor > 0) if anchor.any() else [0]
        negative_dims = np.flatnonzero(anchor < 0)
        dimensions = np.r_[positive_dims, negative_dims]
        anchor = anchor.astype(vectors.dtype)

        unseen, depth, threshold = eligible.copy(), 0, HIGHEST
        while unseen.any() and (
            collectors := [
                collector
                for collector in collectors
                if min(threshold, collector.high) >= collector.bar
            ]
        ):
            step = slice(depth, depth := max(_FIRST_DEPTH, _DEPTH_GROWTH * depth))
            scanned_rows = np.concatenate(
                [self._falling[positive_dims, step], self._rising[negative_dims, step]]
            )
            prev_unseen = unseen.copy()
            unseen[scanned_rows] = False
            new_rows = np.flatnonzero(prev_unseen != unseen)
            ids = self._ids[new_rows]
            scores = clip_to_int64(vectors.take(new_rows, axis=0) @ anchor)
            for collector in collectors:
                collector.offer(ids, scores)
            (threshold,) = clip_to_int64(
                vectors[scanned_rows[:, -1], dimensions][None] @ anchor[dimensions]
            )
            self.rows_scored += len(new_rows)


def _prepare_labelled_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id)", "bigint(label)", "cast(weights AS array<bigint>)"
    )
    return deduplicate_vectors(
        typed_df.filter(
            "label IS NOT NULL AND size(array_compact(weights)) = array_size(weights)"
        )
    )


def _score_window_sql(positive_score: str, low: str, high: str) -> str:
    return f"struct(vec_id AS positive_id, {positive_score} AS positive_score, {low} AS low, {high} AS high)"


def _build_shard(shard: pa.Table) -> Arrays:
    weights, lengths = flatten_lists(shard["weights"].combine_chunks())
    vectors = np.zeros((len(shard), max(lengths.max(), 1)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = weights
    return [
        shard["label"].to_numpy(),
        shard["vec_id"].to_numpy(),
        vectors,
        np.argsort(vectors.T.copy()),
    ]


def _search_anchor_block(
    block: pa.Table, shards: Iterator[Arrays], k: int, same_label: bool
) -> pa.Table:
    anchors = block.to_pylist()
    collectors_by_anchor = [
        [
            TopKCollector(k, window["low"], window["high"])
            for window in anchor["windows"]
        ]
        for anchor in anchors
    ]
    for labels, ids, *arrays in shards:
        sorted_lists = SortedLists(ids, *arrays)
        for anchor, collectors in zip(anchors, collectors_by_anchor):
            label_matches = labels == anchor["label"]
            sorted_lists.search(
                anchor["weights"],
                (
                    label_matches & (ids != anchor["vec_id"])
                    if same_label
                    else ~label_matches
                ),
                collectors,
            )
    hits = [
        (anchor["vec_id"], window["positive_id"], window["positive_score"], *hit)
        for anchor, collectors in zip(anchors, collectors_by_anchor)
        for window, collector in zip(anchor["windows"], collectors)
        for hit in zip(collector.ids, collector.scores)
    ]
    return pa.table(
        list(np.array(hits, np.int64).reshape(-1, len(_HIT_COLUMNS)).T),
        names=_HIT_COLUMNS,
    )
