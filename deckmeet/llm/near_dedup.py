"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated before the search. Each is assigned to one shard per bit mask, and any two within the
maximum Hamming distance agree under at least one mask (Manku, Jain and Das Sarma, 2007). An oversized shard is split
into several trees of bounded size, each of which is searched against the other parts of its shard. The trees are
materialized as a table, which Spark broadcasts if its measured size allows and shuffles otherwise. Each task emits a
spanning forest of its matches instead of every matching pair, and distributed connected components merges the forests.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeet.functions import exprs
from deckmeet.llm import bk_trees
from deckmeet.llm.arrays import flatten_lists, unflatten_lists
from deckmeet.llm.columns import ROW_KEY, restore_columns, stash_columns
from deckmeet.operators.components import connected_components
from deckmeet.operators.frames import repartition_for_fanout
from deckmeet.sources.scratch import materialize, materialize_with_metrics, release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TREE_SIZE = 2048

_HASH_SEED = 42
# Shuffling a fingerprint to one more shard costs about as much as visiting this many nodes.
_VISITS_PER_SHUFFLE = 32


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per ``group_near_duplicates`` group: the one with the smallest ``doc_id``."""
    canonical_keys = (
        group_near_duplicates(docs, shingle_words, max_distance)
        .filter("is_first")
        .select("row_key")
    )
    distinct_rows = stash_columns(docs, ROW_KEY).dropDuplicates(["row_key"])
    return restore_columns(
        distinct_rows.join(materialize(canonical_keys), "row_key", "semi"), docs
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ by at most ``max_distance`` bits.

    Returns ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` (the group's smallest id) and ``is_first`` for
    each row. Only ``doc_id`` and ``text`` are read, and empty input produces no rows.

    Null and empty texts have fingerprint 0 and are linked like any other; long texts are hashed in full. Null ids sort
    last within a group, and ties are broken by the smaller ``row_key``. Exact duplicate rows get identical results.
    """
    fingerprinted = docs.select(
        "doc_id", F.expr(ROW_KEY), simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprinted = materialize(fingerprinted)
    components = connected_components(
        build_hamming_edges(fingerprinted, max_distance)
    ).withColumnRenamed("vertex", "fingerprint")
    grouped = fingerprinted.join(materialize(components), "fingerprint", "left")
    grouped = materialize(
        grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_rows = grouped.groupBy("component").agg(
        *exprs("min(struct(doc_id IS NULL, doc_id, row_key)) AS first")
    )
    return grouped.join(materialize(canonical_rows), "component").selectExpr(
        "doc_id",
        "row_key",
        "fingerprint",
        "first.doc_id AS component_id",
        "row_key = first.row_key AS is_first",
    )


def simhash(text_col: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text shorter than ``shingle_words`` forms a single shingle, and a text with
    no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary())
        return pa.array(
            [
                _compute_fingerprint(text.as_py().lower().split(), shingle_words)
                for text in encoded
            ],
            pa.int64(),
        )

    return compute_fingerprints(text_col)


def build_hamming_edges(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges (``source``, ``target``) between ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    fingerprints, metrics = materialize_with_metrics(
        df.select("fingerprint").distinct(), "count(*) AS points"
    )
    trees = materialize(
        _build_shard_trees(
            fingerprints, build_shard_masks(metrics.points, max_distance), tree_size
        )
    )
    release(fingerprints)
    probes = trees.selectExpr(
        "shard",
        "part AS probe_part",
        "points AS probes",
        "explode(sequence(0, part)) AS part",
    )
    searches = repartition_for_fanout(
        probes.join(trees.drop("parts"), ["shard", "part"]),
        "shard",
        "part",
        "probe_part",
    )
    return searches.mapInArrow(
        partial(_find_edges_in_batches, radius=max_distance),
        "source bigint, target bigint",
    )


def build_shard_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Split the 64 bits into blocks and return a signed mask for each way of excluding ``max_distance`` blocks.

    More blocks give more, smaller shards. Any block count finds all matches, so the one with the lowest estimated
    cost for ``num_fingerprints`` is used.
    """

    def estimate_cost(num_blocks: int) -> float:
        return comb(num_blocks, max_distance) * (
            _VISITS_PER_SHUFFLE
            + num_fingerprints / 2 ** (64 - 64 * max_distance / num_blocks)
        )

    num_blocks = min(range(max_distance + 1, 65), key=estimate_cost)
    block_combinations = combinations(range(num_blocks), max_distance)
    return [
        _bits_to_int(~np.isin(np.arange(64) % num_blocks, excluded))
        for excluded in block_combinations
    ]


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return _bits_to_int(bit_counts > len(hashes) // 2)


def _bits_to_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits).tobytes(), signed=True)


def _build_shard_trees(
    fingerprints: DataFrame, masks: list[int], tree_size: int
) -> DataFrame:
    shard_keys = ", ".join(
        f"xxhash64({index}, fingerprint & {mask}L)" for index, mask in enumerate(masks)
    )
    sharded = fingerprints.selectExpr(
        "fingerprint", f"explode(array({shard_keys})) AS shard"
    )
    oversized_shards = (
        sharded.groupBy("shard")
        .agg(*exprs(f"ceil(count(*) / {tree_size}) AS parts"))
        .filter("parts > 1")
    )
    shard_parts = (
        sharded.join(materialize(oversized_shards), "shard", "left")
        .fillna(1, ["parts"])
        .groupBy(*exprs("shard", "parts", "pmod(xxhash64(fingerprint), parts) AS part"))
        .agg(*exprs("sort_array(collect_list(fingerprint)) AS points"))
        .filter("parts > 1 OR size(points) > 1")
    )
    return shard_parts.mapInArrow(
        _build_tree_batches,
        "shard bigint, parts bigint, part bigint, points array<bigint>, edges array<bigint>",
    )


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points, sizes = flatten_lists(batch["points"])
        yield batch.append_column(
            "edges", unflatten_lists(bk_trees.build_trees(points, sizes), sizes)
        )


def _find_edges_in_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (points, sizes), (edges, _), (probes, probe_counts) = (
            flatten_lists(batch[name]) for name in ("points", "edges", "probes")
        )
        fingerprints, vertices = np.unique(np.r_[points, probes], return_inverse=True)
        parents = np.arange(len(fingerprints))
        tree_ids = np.repeat(np.arange(len(batch)), probe_counts)
        for probe_indices, match_indices in bk_trees.search(
            points, edges, sizes, probes, tree_ids, radius
        ):
            _union_sets(
                parents, vertices[len(points) + probe_indices], vertices[match_indices]
            )
        is_child = parents != np.arange(len(fingerprints))
        yield pa.record_batch(
            {
                "source": fingerprints[is_child],
                "target": fingerprints[parents[is_child]],
            }
        )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each vertex pair in place, compressing paths so every vertex points to its set's minimum."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents
