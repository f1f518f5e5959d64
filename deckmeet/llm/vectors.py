"""Utilities for integer vectors and exact inner products.

Weights and scores are 64-bit integers. Out-of-range values *saturate* to the nearest representable value, so an
extreme component neither fails a search nor wraps around.
"""

import numpy as np
from pyspark.sql import DataFrame

from deckmeet.functions import exprs

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def quantize(embeddings: DataFrame, scale: float, *passthrough_cols: str) -> DataFrame:
    """Quantize each ``embedding`` to a vector (``vec_id``, ``terms``, ``weights``), mapping x to floor(scale * x).

    Embeddings that are null or contain a null or non-finite component are dropped. An empty embedding yields an empty
    vector, and duplicates are preserved. Other columns are kept only if listed in ``passthrough_cols``.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    valid_embeddings = embeddings.select(
        "vec_id", "embedding", *passthrough_cols
    ).filter(is_finite)
    weights = (
        f"transform(embedding, x -> floor({float(scale)}D * double(x))) AS weights"
    )
    return valid_embeddings.selectExpr(
        "vec_id",
        "transform(embedding, (x, at) -> at) AS terms",
        weights,
        *passthrough_cols,
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the greatest row per ``vec_id``, comparing the other columns in order. Rows with a null id are dropped."""
    max_vector = f"max(struct({', '.join(name for name in vectors.columns if name != 'vec_id')})) AS vector"
    return (
        vectors.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(*exprs(max_vector))
        .select("vec_id", "vector.*")
    )


def score_bound(weights: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> float:
    """Bound the magnitude of any partial inner product of ``weights`` with a vector between ``lower`` and ``upper``."""
    return (np.abs(1.0 * weights) * np.maximum(upper, -1.0 * lower)).sum()


def select_integer_dtype(bound: float) -> type:
    """Return int64 if it safely holds sums up to a ``score_bound``, otherwise object (slow, unbounded Python ints)."""
    return np.int64 if bound < 2.0**62 else object


def clip_to_int64(scores: np.ndarray) -> np.ndarray:
    """Convert integer scores to int64, clipping out-of-range values."""
    return (scores.clip(LOWEST, HIGHEST) if scores.dtype == object else scores).astype(
        np.int64, copy=False
    )


class TopKCollector:
    """Collect the top ``k`` candidates with scores in ``[min_score, max_score]``; ties go to the smaller id.

    ``bar`` is the current threshold: the minimum score a new candidate needs to be considered.
    """

    def __init__(
        self, k: int, min_score: int = LOWEST, max_score: int = HIGHEST
    ) -> None:
        self.k = k
        self.bar = min_score
        self.high = max_score
        self.ids = self.scores = np.empty(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top ``k``. Each candidate must be offered at most once."""
        if len(
            eligible := np.flatnonzero((scores >= self.bar) & (scores <= self.high))
        ):
            ids = np.concatenate([self.ids, ids[eligible]])
            scores = np.concatenate([self.scores, scores[eligible]])
            top_indices = np.lexsort([ids, ~scores])[: self.k]
            self.ids, self.scores = ids[top_indices], scores[top_indices]
            if len(top_indices) == self.k:
                self.bar = int(self.scores[-1])
