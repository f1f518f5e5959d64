"""Remove substrings that already occur in an earlier document, using a compacted De Bruijn graph.

A window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a walk along these
edges. An edge is identified by its *source*, the document and position of its first occurrence.

1. Group edges by a 64-bit fingerprint and keep only those duplicated in a later document. Each slice of the corpus
   resolves its own duplicates locally and forwards an edge for one document only, as does each shuffle round on the
   way to the edge's bucket. An edge shared by all documents therefore arrives from at most a few thousand of them.
2. Join each duplicate edge with its successor to find the junctions, where a walk enters or leaves a path. The
   nonbranching paths between junctions become *unitigs*. Source positions increase by one along such a path, so it
   is compacted in a single step instead of by pointer jumping.
3. Merge the unitigs that a document traverses consecutively, at a fixed offset from one source, into a *candidate
   span*, and compare the digest of its text with that of the source's. A mismatch indicates a fingerprint collision,
   and the few affected documents are compared window by window.

All copies of a passage share the same source, so every join on a source is salted to handle skew.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from deckmeet.functions import exprs, let
from deckmeet.llm.arrays import (
    SLICE_BYTES,
    hash_strings,
    run_starts,
    slice_by_budget,
    split_words,
    slice_texts,
)
from deckmeet.llm.columns import ROW_KEY, WORDS, restore_columns, stash_columns
from deckmeet.operators.hot_keys import SkewProfile, salted_join
from deckmeet.session import get_shuffle_partitions
from deckmeet.sources.scratch import materialize, materialize_with_metrics, release

WINDOW_WORDS = 13

_SOURCE_COLUMNS = ["source_id", "source_position"]
_EDGE_COLUMNS = ["doc_id", "position", *_SOURCE_COLUMNS]
_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "open": pa.binary(), "settled": pa.binary()}
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_MASK = (1 << 21) - 1
_BUCKETS_PER_TASK = 4
# Minimum text size whose edges justify a separate block.
_BLOCK_TEXT_BYTES = 1024
# Approximate size of packed edges relative to their text.
_EDGE_EXPANSION_FACTOR = 4
# A row holds at most this value squared spans of a text, no matter how often the text is duplicated.
_SPAN_BIN_WIDTH = 1024

_Batches = Iterator[pa.RecordBatch]
_Partitioner = Callable[[np.ndarray, np.ndarray], _Batches]


class ShufflePlan(NamedTuple):
    """A multi-round shuffle of edges from text slices to buckets of the same size.

    ``spans`` holds the width of the target bucket range for each round, in decreasing order.
    """

    slice_bytes: int
    buckets: int
    spans: list[int]


def remove_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``, and add their word count as ``n_removed``.

    All rows and other columns are preserved; an existing ``n_removed`` column is overwritten. Each word is removed
    with its trailing whitespace. Texts without duplicates, including nulls, are unchanged.
    """
    spans = find_duplicate_spans(docs, window).groupBy("row_key")
    spans = spans.agg(*exprs("sort_array(collect_list(struct(start, stop))) AS spans"))
    gaps = "zip_with(concat(array(0), spans.stop), concat(spans.start, array(size(words))), (a, b) -> {})"
    kept_text = f"array_join(flatten({gaps.format('slice(words, a + 1, b - a)')}), '')"
    deduped_text = let(
        "words", r"regexp_extract_all(text, r'\s*+\S++\s*+', 0)", kept_text
    )
    result = stash_columns(docs, ROW_KEY, "text").join(
        materialize(spans), "row_key", "left"
    )
    result = result.selectExpr(
        "* EXCEPT (text)",
        f"if(spans IS NULL, text, {deduped_text}) AS text",
        "coalesce(aggregate(spans, 0L, (words, span) -> words + span.stop - span.start), 0) AS n_removed",
    )
    return restore_columns(result, docs, "text", "n_removed")


def find_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    fingerprint_bits: int = 64,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Find the maximal spans of words covered by windows that also occur in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``row_key`` and the word positions ``start`` (0-based) and ``stop`` (exclusive). The result
    is exact for any ``slice_bytes`` and ``fingerprint_bits``; fewer bits only mean more rechecking.

    Null, empty and short texts have no windows, and long texts are read in full. Rows with the same id, including
    duplicate rows, are never matched against each other. Rows with a null id are ignored. Empty input gives no rows.
    """
    if window < 1 or not 1 <= fingerprint_bits <= 64:
        raise ValueError(
            "window must be positive and fingerprint_bits between 1 and 64"
        )
    texts = docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text", ROW_KEY
    )
    plan = plan_shuffle(texts, slice_bytes)
    edges = materialize(
        find_duplicate_edges(bucket_edges(texts, plan, window, fingerprint_bits))
    )
    candidates = materialize(_merge_adjacent_traversals(compact_unitigs(edges), window))
    release(edges)
    digests = materialize(_compute_span_digests(candidates, texts))
    checked_spans, metrics = materialize_with_metrics(
        _verify_spans(candidates, digests), "count_if(NOT verified) AS failed"
    )
    release(candidates, digests)
    spans = checked_spans.where("verified").select(
        "doc_id", "row_key", "position", "words"
    )
    if metrics.failed:
        recheck_texts = texts.join(
            _find_docs_to_recheck(checked_spans, len(plan.spans)), "doc_id", "semi"
        )
        spans = spans.unionByName(_find_exact_duplicate_windows(recheck_texts, window))
    return _merge_overlaps(spans)


def plan_shuffle(texts: DataFrame, slice_bytes: int = SLICE_BYTES) -> ShufflePlan:
    """Plan buckets that fit in task memory, using multi-round radix partitioning to avoid tiny blocks."""
    text_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    buckets = max(
        text_bytes // slice_bytes,
        _BUCKETS_PER_TASK * get_shuffle_partitions(texts.sparkSession),
    )
    spans = [1]
    fan_out = max(slice_bytes // _BLOCK_TEXT_BYTES, 2)
    while spans[0] * fan_out < buckets:
        spans.insert(0, spans[0] * fan_out)
    return ShufflePlan(slice_bytes, buckets, spans)


def bucket_edges(
    texts: DataFrame, plan: ShufflePlan, window: int, fingerprint_bits: int = 64
) -> DataFrame:
    """Shuffle edges into packed blocks, partitioned by ``bucket``.

    ``open`` holds unresolved edges, and ``settled`` holds edges already resolved as duplicates during the shuffle.
    """
    first_partitioner, *later_partitioners = (
        partial(_partition_edges, buckets=plan.buckets, span=span)
        for span in plan.spans
    )
    scatter = partial(
        _scatter_edges,
        size=plan.slice_bytes,
        window=window,
        bits=fingerprint_bits,
        deal=first_partitioner,
    )
    blocks = texts.select("doc_id", "text").mapInArrow(
        scatter, from_arrow_schema(_BLOCK_SCHEMA)
    )
    for partitioner in later_partitioners:
        shuffled = blocks.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        blocks = shuffled.mapInArrow(
            partial(_repartition_blocks, size=plan.slice_bytes, deal=partitioner),
            blocks.schema,
        )
    return blocks.selectExpr("int(bucket)", "open", "settled").repartitionById(
        get_shuffle_partitions(texts.sparkSession), "bucket"
    )


def find_duplicate_edges(blocks: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``position`` and source of each window whose fingerprint occurs in an earlier document."""
    return blocks.groupBy("bucket").applyInArrow(
        _find_bucket_duplicates, ", ".join(f"{name} bigint" for name in _EDGE_COLUMNS)
    )


def compact_unitigs(edges: DataFrame) -> DataFrame:
    """Compact duplicate edges into one row per document traversal of a unitig of ``length`` edges."""
    outgoing = edges.select(_EDGE_COLUMNS).alias("leaving")
    incoming = edges.selectExpr(
        "doc_id", "position + 1", "source_id", "source_position + 1"
    ).toDF(*_EDGE_COLUMNS)
    vertices = outgoing.join(incoming.alias("entering"), _EDGE_COLUMNS, "full")
    junctions = vertices.where(
        "leaving.doc_id IS NULL OR entering.doc_id IS NULL"
    ).select(_SOURCE_COLUMNS)
    next_junction = (
        "lead(source_position) OVER (PARTITION BY source_id ORDER BY source_position)"
    )
    unitigs = junctions.distinct().selectExpr(
        *_SOURCE_COLUMNS, f"{next_junction} - source_position AS length"
    )
    return salted_join(edges, materialize(unitigs), _SOURCE_COLUMNS)


def _scatter_edges(
    batches: _Batches, size: int, window: int, bits: int, deal: _Partitioner
) -> _Batches:
    for batch in batches:
        for row_slice in slice_texts(batch["text"], size):
            yield from deal(
                _fingerprint_windows(batch[row_slice], window, bits),
                np.empty((0, len(_EDGE_COLUMNS)), np.int64),
            )


def _repartition_blocks(batches: _Batches, size: int, deal: _Partitioner) -> _Batches:
    for batch in batches:
        block_sizes = sum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            for column in ("open", "settled")
        )
        for row_slice in slice_by_budget(block_sizes, _EDGE_EXPANSION_FACTOR * size):
            yield from deal(
                _unpack(batch["open"][row_slice], 3),
                _unpack(batch["settled"][row_slice], 4),
            )


def _partition_edges(
    edges: np.ndarray, settled: np.ndarray, buckets: int, span: int
) -> _Batches:
    """Move local duplicates from ``edges`` to ``settled``, and yield blocks for each range of ``span`` buckets.

    Unresolved edges are partitioned by fingerprint, and resolved duplicates by document id.
    """
    duplicate_indices, duplicates = _link_to_sources(edges)
    edges = np.delete(edges, duplicate_indices, axis=0)
    settled = np.concatenate([settled, duplicates])
    for column, rows, multiplier in (
        ("open", edges, 1),
        ("settled", settled, _ODD_MULTIPLIER),
    ):
        bucket_ids = (
            (rows[:, 0].view(np.uint64) * multiplier >> 32) * buckets >> 32
        ) // span
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets // span)), kind="stable"
        )
        starts = run_starts(bucket_ids[order])
        groups = zip(
            bucket_ids[order[starts]].tolist(),
            np.split(rows.take(order, axis=0), starts[1:]),
        )
        yield pa.RecordBatch.from_pylist(
            [
                {"bucket": bucket_id, column: _pack(group)}
                for bucket_id, group in groups
            ],
            _BLOCK_SCHEMA,
        )


def _find_bucket_duplicates(blocks: pa.Table) -> pa.Table:
    _, duplicates = _link_to_sources(_unpack(blocks["open"], 3))
    edges = np.concatenate([duplicates, _unpack(blocks["settled"], 4)])
    return pa.table(list(edges.T), names=_EDGE_COLUMNS)


def _fingerprint_windows(docs: pa.RecordBatch, window: int, bits: int) -> np.ndarray:
    """Return one (fingerprint, doc_id, position) row per window."""
    words = split_words(docs["text"])
    hashes = hash_strings(words.vocabulary)[words.ids]
    num_windows = max(len(hashes) - window + 1, 0)
    fingerprints = np.zeros(num_windows, np.uint64)
    for offset in range(window):
        fingerprints *= _ODD_MULTIPLIER
        fingerprints += hashes[offset : offset + num_windows]
    fingerprints &= np.uint64(2**64 - 2 ** (64 - bits))
    starts = np.flatnonzero(words.rows[:num_windows] == words.rows[window - 1 :])
    rows = words.rows[starts]
    positions = starts - np.searchsorted(words.rows, np.arange(len(docs)))[rows]
    return np.column_stack(
        [
            fingerprints[starts].view(np.int64),
            docs["doc_id"].to_numpy()[rows],
            positions,
        ]
    )


def _link_to_sources(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of edges that also occur in an earlier document, and their own and source locations."""
    order = _prefilter_duplicates(edges[:, 0])
    order = order[np.argsort(edges[order, 0])]
    sizes = np.diff(run_starts(edges[order, 0]), append=len(order))
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    doc_ids = edges[order, 1]
    positions = edges[order, 2]
    starts = np.cumsum(sizes) - sizes
    source_ids = np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
    is_duplicate = doc_ids > source_ids
    first_positions = np.minimum.reduceat(
        np.where(is_duplicate, np.iinfo(np.int64).max, positions), starts
    )
    links = np.column_stack(
        [doc_ids, positions, source_ids, np.repeat(first_positions, sizes)]
    )
    return order[is_duplicate], links.take(
        np.flatnonzero(is_duplicate)[np.argsort(order[is_duplicate])], axis=0
    )


def _prefilter_duplicates(fingerprints: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate fingerprints, plus a few false positives.

    Prefiltering pays off because ``np.sort`` is much faster than ``np.argsort``.
    """
    sorted_values = np.sort(fingerprints)
    bitmap = np.zeros(_PREFILTER_MASK + 1, bool)
    bitmap[
        sorted_values[1:][sorted_values[1:] == sorted_values[:-1]] & _PREFILTER_MASK
    ] = True
    return np.flatnonzero(bitmap[fingerprints & _PREFILTER_MASK])


def _pack(rows: np.ndarray) -> bytes:
    """Serialize integers by byte plane, so that shuffle compression removes their unused high bytes."""
    return rows.view(np.uint8).T.tobytes()


def _unpack(blocks: pa.Array | pa.ChunkedArray, num_columns: int) -> np.ndarray:
    planes = (
        np.frombuffer(block.as_buffer() or b"", np.uint8).reshape(8 * num_columns, -1)
        for block in blocks
    )
    return (
        np.concatenate([block.T.ravel() for block in planes])
        .view(np.int64)
        .reshape(-1, num_columns)
    )


def _merge_adjacent_traversals(traversals: DataFrame, window: int) -> DataFrame:
    """Merge consecutive unitig traversals into candidate spans.

    Uses gaps and islands: within a span, the position minus the running edge count is constant.
    """
    running_length = "sum(length) OVER (PARTITION BY doc_id, source_id, shift ORDER BY position ROWS UNBOUNDED PRECEDING)"
    return (
        traversals.selectExpr(
            "doc_id",
            "source_id",
            "source_position - position AS shift",
            "position",
            "length",
        )
        .repartition("doc_id", "source_id", "shift")
        .distinct()
        .selectExpr("*", f"position + length - {running_length} AS stretch")
        .groupBy("doc_id", "source_id", "shift", "stretch")
        .agg(
            *exprs("min(position) AS position", f"sum(length) + {window - 1} AS words")
        )
        .selectExpr(
            "doc_id",
            "position",
            "source_id",
            "position + shift AS source_position",
            "words",
        )
    )


def _span_digest_sql(position: str, length: str) -> str:
    """Build SQL for the SHA-256 of a slice of the word array ``spelling``, or null if the slice runs past the end."""
    span_text = f"array_join(slice(spelling, int({position}) + 1, int({length})), ' ')"
    return f"if({position} + {length} <= size(spelling), unhex(sha2({span_text}, 256)), NULL)"


def _compute_span_digests(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Hash each candidate span and its source span. A text is tokenized once per bin of span start and length."""
    span_and_source = (
        "stack(2, doc_id, position, source_id, source_position) AS (doc_id, position)"
    )
    spans = candidates.selectExpr(span_and_source, "words")
    spans = spans.groupBy(
        *exprs(
            "doc_id", f"position div {_SPAN_BIN_WIDTH}", f"words div {_SPAN_BIN_WIDTH}"
        )
    )
    spans = spans.agg(*exprs("collect_set(struct(position, words)) AS places"))
    digest = _span_digest_sql("at.position", "at.words")
    span_digests = f"transform(places, at -> struct(at.position AS position, at.words AS words, {digest} AS digest))"
    return texts.join(spans, "doc_id").selectExpr(
        "doc_id", "row_key", f"inline({let('spelling', WORDS, span_digests)})"
    )


def _verify_spans(candidates: DataFrame, digests: DataFrame) -> DataFrame:
    source_digests = digests.selectExpr(
        "doc_id AS source_id",
        "position AS source_position",
        "words",
        "digest",
        "1 AS found",
    )
    candidate_digests = candidates.join(digests, ["doc_id", "position", "words"])
    joined = SkewProfile(candidates, [*_SOURCE_COLUMNS, "words"]).join(
        candidate_digests, source_digests, "left", also=["digest"]
    )
    return joined.selectExpr(
        "doc_id",
        "row_key",
        "position",
        "words",
        "source_id",
        "found IS NOT NULL AS verified",
    )


def _find_docs_to_recheck(checked_spans: DataFrame, num_rounds: int) -> DataFrame:
    """Return document ids that cover the true first occurrence of every window in a span that failed verification.

    That occurrence either also failed or is in a source document. Each shuffle round may link a source to an earlier
    source, so links are followed once per round.
    """
    doc_ids = checked_spans.where("NOT verified").selectExpr(
        "explode(array(doc_id, source_id)) AS doc_id"
    )
    for _ in range(num_rounds):
        doc_ids = materialize(
            doc_ids.union(
                checked_spans.join(doc_ids, "doc_id", "semi").select("source_id")
            ).distinct()
        )
    return doc_ids


def _find_exact_duplicate_windows(texts: DataFrame, window: int) -> DataFrame:
    digests = let(
        "spelling",
        WORDS,
        f"transform(spelling, (word, at) -> {_span_digest_sql('at', str(window))})",
    )
    windows = texts.selectExpr(
        "doc_id", "row_key", f"posexplode({digests}) AS (position, digest)"
    )
    windows = materialize(windows.where("digest IS NOT NULL"))
    sources = windows.groupBy("digest").agg(*exprs("min(doc_id) AS source_id"))
    duplicates = salted_join(windows, materialize(sources), ["digest"]).where(
        "doc_id > source_id"
    )
    return duplicates.selectExpr("doc_id", "row_key", "position", f"{window} AS words")


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY row_key ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr(
            "doc_id",
            "row_key",
            "int(position) AS start",
            "int(position + words) AS stop",
        )
        .selectExpr("*", f"start > {prev_max_stop} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS span")
        .groupBy("doc_id", "row_key", "span")
        .agg(*exprs("min(start) AS start", "max(stop) AS stop"))
        .drop("span")
    )
