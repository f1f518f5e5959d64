"""Build card embeddings from card co-occurrence.

Each card is represented by its positive pointwise mutual information (PPMI) with every other card, and
these vectors are projected onto their principal axes (Levy and Goldberg, 2014).
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from deckmeet.functions import exprs, let
from deckmeet.functions.arrays import dot_product
from deckmeet.models.factors import factorize
from deckmeet.operators.card_sets import count_card_sets, with_leave_one_out
from deckmeet.operators.deck_counts import count_decks
from deckmeet.operators.frames import (
    repartition_for_fanout,
    top_per_group,
    join_edge_endpoints,
)
from deckmeet.operators.matches import deck_matches
from deckmeet.sources.scratch import materialize, materialize_with_metrics

DIMENSIONS = 32
BLOCK_ROWS = 2000


def build_card_embeddings(
    archive: DataFrame, dimensions: int = DIMENSIONS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return every ``card`` with its ``seats``, a unit-length ``vector`` and its best ``substitute``.

    A substitute has a similar vector but rarely appears in the same deck: cosine ``similarity`` is discounted by
    ``together``, the fraction of the rarer card's seats that contain both. Every other card is scored, however rare,
    in blocks of about ``block_rows`` cards. A card with no positive PMI with any other card gets a zero vector.
    """
    deck_counts, deck_metrics = materialize_with_metrics(
        count_decks(deck_matches(archive)), "coalesce(sum(seats), 0) AS seats"
    )
    card_sets = materialize(count_card_sets(deck_counts, [1, 2]))
    cards = card_sets.where("size = 1").selectExpr("archetype AS card", "seats")
    pairs = with_leave_one_out(card_sets.where("size = 2"), "archetype").selectExpr(
        "card source", "core target", "seats"
    )
    cooccurrences = materialize(
        join_edge_endpoints(pairs, cards, "card", "seats").selectExpr(
            "source",
            "target",
            f"greatest(0, ln(seats / seats_source * {deck_metrics.seats} / seats_target)) AS value",
            "seats / least(seats_source, seats_target) AS together",
            "seats / sqrt(seats_source) / sqrt(seats_target) AS closeness",
        )
    )
    card_factors = factorize(cooccurrences, "source", "target", dimensions).rows.toDF(
        "card", "reduced"
    )
    normalize_expr = "transform(reduced, x -> coalesce(try_divide(x, norm), 0d))"
    unit_vector_expr = let(
        "norm", f"sqrt({dot_product('reduced', 'reduced')})", normalize_expr
    )
    vector_expr = (
        f"coalesce({unit_vector_expr}, array_repeat(0d, {dimensions})) AS vector"
    )
    vectors, card_metrics = materialize_with_metrics(
        cards.join(card_factors, "card", "left").selectExpr(
            "card", "seats", vector_expr
        ),
        "count(*) AS cards",
    )
    candidates = _best_substitute_per_block(
        vectors, cooccurrences, card_metrics.cards // block_rows + 1
    )
    substitutes = top_per_group(
        candidates, ["card"], "similarity * (1 - together) DESC, substitute", 1
    ).drop("position")
    return vectors.join(substitutes, "card", "left")


def _best_substitute_per_block(
    vectors: DataFrame, cooccurrences: DataFrame, blocks: int
) -> DataFrame:
    """Return each card's best substitute within every block of cards, breaking ties by ascending name."""
    block_keys = ["source_block", "target_block"]
    source_block_expr, target_block_expr = (
        f"int(pmod(hash({endpoint}), {blocks})) AS {endpoint}_block"
        for endpoint in ("source", "target")
    )
    all_source_blocks, all_target_blocks = (
        f"explode(sequence(0, {blocks - 1})) AS {key}" for key in block_keys
    )
    partners = cooccurrences.groupBy(*exprs("source", target_block_expr))
    partners = partners.agg(*exprs("collect_list(struct(target, together)) AS shared"))
    partners = partners.selectExpr(
        "source",
        "target_block",
        "shared.target AS partners",
        "shared.together AS shares",
    )
    sources = vectors.selectExpr(
        "card AS source", "vector AS vector_source"
    ).selectExpr("*", source_block_expr, all_target_blocks)
    sources = sources.join(partners, ["source", "target_block"], "left")
    targets = vectors.selectExpr(
        "card AS target", "vector AS vector_target"
    ).selectExpr("*", target_block_expr, all_source_blocks)

    def score_block_pair(
        source_pdf: pd.DataFrame, target_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if source_pdf.empty or target_pdf.empty:
            return pd.DataFrame()
        target_pdf = target_pdf.set_index("target").sort_index()
        # Unlike matmul, einsum uses the same summation order for every pair, so ties do not depend on the blocking.
        similarity = np.einsum(
            "ik,jk->ij",
            np.stack(source_pdf.vector_source),
            np.stack(target_pdf.vector_target),
        )
        overlap = np.zeros_like(similarity)
        pairs = (
            source_pdf[["partners", "shares"]].dropna().explode(["partners", "shares"])
        )
        overlap[pairs.index, target_pdf.index.get_indexer(pairs.partners)] = (
            pairs.shares
        )
        scores = similarity * (1 - overlap)
        self_indices = target_pdf.index.get_indexer(source_pdf.source)
        scores[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf
        best_indices = source_pdf.index, scores.argmax(axis=1)
        substitutes = pd.DataFrame(
            {"card": source_pdf.source, "substitute": target_pdf.index[best_indices[1]]}
        )
        return substitutes.assign(
            similarity=similarity[best_indices], together=overlap[best_indices]
        )[np.isfinite(scores[best_indices])]

    block_pairs = (
        repartition_for_fanout(sources, *block_keys)
        .groupBy(*block_keys)
        .cogroup(repartition_for_fanout(targets, *block_keys).groupBy(*block_keys))
    )
    return block_pairs.applyInPandas(
        score_block_pair,
        "card string, substitute string, similarity double, together double",
    )
