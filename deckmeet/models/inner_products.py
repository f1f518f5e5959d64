"""Exact top-k maximum inner product search that scores only a small fraction of all pairs.

An inner product is bounded by the product of the two norms. Candidates (``offer``) are sorted by descending norm,
and each query (``asker``) stops at the first one whose bound is below its current k-th best score (Teflioudi et al.,
2015). Candidates are stored in blocks. Every query searches the first block, then uses that result to prune the
remaining blocks.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from deckmeet.functions import exprs
from deckmeet.functions.arrays import dot_product
from deckmeet.operators.frames import repartition_for_fanout, top_per_group
from deckmeet.operators.ordering import number_rows
from deckmeet.sources.scratch import materialize, materialize_with_metrics
from deckmeet.sources.shards import StoredShards, store_shards

BLOCK_ROWS = 4000

# Number of candidates scored between checks of the pruning bound.
_TILE_ROWS = 8
# Widen the bound by more than the floating-point error of an inner product.
_NORM_SAFETY_FACTOR = 1 + 1e-9
_NORM = f"sqrt({dot_product('vector', 'vector')}) * {_NORM_SAFETY_FACTOR}D AS norm"
_SEARCH_RESULT_SCHEMA = "asker string, vector array<double>, norm double, offers array<string>, scores array<double>, scored bigint"


class Ranking(NamedTuple):
    """Top-k rows (``asker``, 1-based ``position``, ``offer``, ``score``) and the fraction of all pairs scored."""

    best: DataFrame
    scored_share: float


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    excluded_pairs: DataFrame,
    places: int,
    block_rows: int = BLOCK_ROWS,
) -> Ranking:
    """Return the top ``places`` candidates (``offer``, ``vector``) for each query (``asker``, ``vector``).

    Both inputs need unique string IDs, and ties are broken by ascending ``offer``. ``excluded_pairs`` lists the
    (``asker``, ``offer``) pairs to skip. They are grouped per block, so a query may exclude any number of candidates.
    """
    ranked = number_rows(
        candidates.selectExpr("offer", "vector", _NORM), *exprs("-norm", "offer")
    ).selectExpr(
        "offer",
        "vector",
        "norm",
        f"(position - 1) div {block_rows} AS shard",
        f"(position - 1) % {block_rows} AS row",
    )
    max_norms = [
        norm
        for _, norm in sorted(
            ranked.filter("row = 0").select("shard", "norm").collect()
        )
    ]
    exclusions = (
        excluded_pairs.join(ranked, "offer")
        .groupBy("asker", "shard")
        .agg(*exprs("collect_list(row) AS barred"))
    )
    exclusions, search_partition = materialize(exclusions), partial(
        _search_batches, blocks=store_shards(ranked), places=places
    )

    def search(block_queries: DataFrame) -> tuple[DataFrame, Row]:
        partitioned = (
            repartition_for_fanout(block_queries, "asker", "shard")
            .join(exclusions, ["asker", "shard"], "left")
            .sortWithinPartitions("shard")
        )
        return materialize_with_metrics(
            partitioned.mapInArrow(search_partition, _SEARCH_RESULT_SCHEMA),
            "count(*) visits",
            "nvl(sum(scored), 0) pairs",
        )

    results, first_pass_metrics = search(
        queries.selectExpr(
            "asker", "vector", _NORM, "0L AS shard", "double('-infinity') AS floor"
        )
    )
    num_scored = first_pass_metrics.pairs
    if len(max_norms) > 1:
        unpruned_blocks_expr = f"filter(array({', '.join(f'{max_norm}D' for max_norm in max_norms)}), own -> own * norm >= floor)"
        second_pass_queries = results.selectExpr(
            "asker", "vector", "norm", "element_at(scores, -1) AS floor"
        )
        second_pass_results, second_pass_metrics = search(
            second_pass_queries.selectExpr(
                "*", f"posexplode({unpruned_blocks_expr}) AS (shard, longest)"
            ).filter("shard > 0")
        )
        results = results.union(second_pass_results)
        num_scored = num_scored + second_pass_metrics.pairs
    hits = results.selectExpr(
        "asker", "inline(arrays_zip(offers, scores)) AS (offer, score)"
    )
    top_k = top_per_group(
        hits.filter("score > double('-infinity')"),
        ["asker"],
        "score DESC, offer",
        places,
    )
    return Ranking(
        top_k.select("asker", "position", "offer", "score"),
        num_scored / max(first_pass_metrics.visits * ranked.count(), 1),
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch], blocks: StoredShards, places: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["shard"].unique().to_pylist():
            if (block := blocks.read(shard)) is not None:
                yield _search_block(
                    batch.filter(pc.equal(batch["shard"], shard)),
                    block.sort_by("row"),
                    places,
                )


def _search_block(
    queries: pa.RecordBatch, block: pa.Table, places: int
) -> pa.RecordBatch:
    """Return each query's top ``places`` candidates within one block. Unfilled positions have a score of -inf."""
    query_vectors, candidate_vectors = (
        pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
        for table in (queries, block)
    )
    query_norms = queries["norm"].to_numpy()
    thresholds = queries["floor"].to_numpy()
    candidate_norms = block["norm"].to_numpy()
    id_order = pc.sort_indices(block["offer"]).to_numpy()
    id_ranks = np.argsort(id_order)
    exclusion_mask = np.zeros((len(queries), len(block)), bool)
    exclusion_mask[
        queries["barred"].value_parent_indices().to_numpy(),
        queries["barred"].flatten().to_numpy(),
    ] = True

    top_scores = np.full((len(queries), places), -np.inf)
    top_id_ranks = np.zeros((len(queries), places), np.int64)
    active = np.arange(len(queries))
    num_scored = np.zeros(len(queries), np.int64)
    for start in range(0, len(block), _TILE_ROWS):
        active = active[
            query_norms[active] * candidate_norms[start]
            >= np.maximum(thresholds[active], top_scores[active, -1])
        ]
        if not len(active):
            break
        tile = slice(start, start + _TILE_ROWS)
        scores = np.where(
            exclusion_mask[active, tile],
            -np.inf,
            np.vecdot(query_vectors[active, None], candidate_vectors[tile]),
        )
        num_scored[active] += scores.shape[1]
        needs_update = scores.max(axis=1) >= top_scores[active, -1]
        rows = active[needs_update]
        scores = scores[needs_update]
        merged_id_ranks = np.hstack(
            [top_id_ranks[rows], np.broadcast_to(id_ranks[tile], scores.shape)]
        )
        merged_scores = np.hstack([top_scores[rows], scores])
        order = np.lexsort([merged_id_ranks, -merged_scores])[:, :places]
        top_scores[rows], top_id_ranks[rows] = np.take_along_axis(
            merged_scores, order, 1
        ), np.take_along_axis(merged_id_ranks, order, 1)

    offsets = np.arange(len(queries) + 1, dtype=np.int32) * places
    top_ids = block["offer"].combine_chunks().take(id_order[top_id_ranks.ravel()])
    flat_columns = {"offers": top_ids, "scores": top_scores.ravel()}
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }
    return pa.record_batch(
        {name: queries[name] for name in ("asker", "vector", "norm")}
        | list_columns
        | {"scored": num_scored}
    )
