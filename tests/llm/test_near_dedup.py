"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from deckmeet.llm import bk_trees, queries
from deckmeet.llm.near_dedup import (
    drop_near_duplicates,
    build_hamming_edges,
    group_near_duplicates,
    build_shard_masks,
)
from tests.builders import make_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    run_corpus_sql,
    with_conflicting_columns,
    words,
)
from tests.support import sort_rows, collect_sorted_rows, reference_connected_components


def reference_simhash(text):
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[start : start + 4] for start in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows):
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_connected_components(
        find_near_pairs([fingerprint for _, fingerprint in hashed_rows], 4)
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(row for row in hashed_rows if row[0] is not None):
        min_doc_ids.setdefault(components.get(fingerprint, fingerprint), doc_id)
    return sort_rows(
        (doc_id, fingerprint, min_doc_ids.get(components.get(fingerprint, fingerprint)))
        for doc_id, fingerprint in hashed_rows
    )


def generate_clustered_points(rng, num_clusters, cluster_size, max_bit_flips):
    centres = [rng.getrandbits(64) for _ in range(num_clusters)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips)))
        for _ in range(num_clusters * cluster_size)
    )
    points = (centre ^ mask for centre, mask in zip(centres * cluster_size, flip_masks))
    return np.array(list(set(points)), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 4, 63])
def test_bk_tree_search_finds_exactly_the_points_within_radius(radius):
    points = np.r_[generate_clustered_points(random.Random(1), 5, 80, 5), 0, -1]
    tree_sizes = np.array([1, 150, len(points) - 151])
    edges = bk_trees.build_trees(points, tree_sizes)
    tree_ids = np.arange(len(points)) % 3
    matches = [
        pair
        for batch in bk_trees.search(
            points, edges, tree_sizes, points, tree_ids, radius
        )
        for pair in zip(*batch)
    ]
    within_radius = (
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= radius
    )
    assert sorted(matches) == list(
        zip(
            *np.nonzero(
                within_radius & (tree_ids[:, None] == np.repeat(range(3), tree_sizes))
            )
        )
    )


@pytest.mark.parametrize("points", [0, 10**6, 10**11])
def test_any_four_bit_difference_is_ignored_by_some_shard_mask(points):
    rng = random.Random(2)
    masks = build_shard_masks(points, 4)
    for _ in range(500):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & difference == 0 for mask in masks)
    assert points / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 1000


@pytest.mark.usefixtures("like_a_cluster")
def test_splitting_skewed_shards_preserves_connected_components(spark):
    rng = random.Random(3)
    points = [
        *generate_clustered_points(rng, 1, 500, 4).tolist(),
        *generate_clustered_points(rng, 100, 4, 4).tolist(),
    ]
    edges = collect_sorted_rows(
        build_hamming_edges(
            make_df(spark, "fingerprint bigint", [(point,) for point in points]),
            tree_size=32,
        )
    )
    pairs = find_near_pairs(points, 4)
    assert reference_connected_components(edges) == reference_connected_components(
        pairs
    )
    assert len(edges) < len(pairs) / 10


def make_edge_case_corpus():
    rng = random.Random(4)
    base_words = words(rng, 400)
    long_text = " ".join(words(rng, 20_000))
    near_duplicates = [
        " ".join(word if rng.random() > 0.004 else "x" for word in base_words)
        for _ in range(30)
    ]
    texts = [
        *near_duplicates,
        *["Same Text É"] * 20,
        "same\ttext É",
        "same text é",
        long_text,
        f"{long_text} end",
        None,
        "",
        " \n",
        "one",
    ]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (30, texts[30]),
        (30, "another text"),
        (None, "one"),
        (None, "no id"),
    ]


def test_grouping_matches_brute_force_on_edge_cases(spark):
    groups = group_near_duplicates(make_docs_df(spark, make_edge_case_corpus()))
    groups = collect_sorted_rows(groups, "doc_id", "fingerprint", "component_id")
    assert sort_rows(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in groups
    ) == reference_groups(make_edge_case_corpus())


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_docs_df(spark, make_edge_case_corpus()))
    ).toArrow()
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in reference_groups(
            make_edge_case_corpus()
        )
        if doc_id == component_id
    }
    actual = (
        (doc_id, reference_simhash(text))
        for doc_id, text in collect_sorted_rows(deduplicated, "doc_id", "text")
    )
    assert sort_rows(actual) == sort_rows(expected)
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_produces_no_rows(spark):
    assert collect_sorted_rows(drop_near_duplicates(make_docs_df(spark, []))) == []


def test_simhash_groups_query_matches_brute_force(spark, sample_tables):
    table_dir = f"{sample_tables}/sf0.001"
    expected = reference_groups(
        collect_sorted_rows(
            run_corpus_sql(table_dir, "SELECT doc_id, text FROM documents")
        )
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, table_dir)) == expected_hex
