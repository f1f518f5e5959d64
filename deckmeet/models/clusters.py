"""Cluster decks into broad types using k-means on their cards."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.functions.decks import distinct_cards
from deckmeet.operators.deck_counts import count_decks
from deckmeet.operators.matches import deck_matches
from deckmeet.sources.scratch import materialize, materialize_with_metrics

NUM_CLUSTERS = 12

_NUM_CARD_FEATURES = 2**11
_MAX_ITERATIONS = 15


def deck_types(
    archive: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each deck's ``cluster`` and its squared ``distance`` to the cluster's seat-weighted centroid.

    Each distinct deck is one weighted point. Clustering uses hashed card features to bound the model
    size; distances are then computed on the original, unhashed cards.
    """
    decks = count_decks(deck_matches(archive)).selectExpr(
        "deck", "seats", f"{distinct_cards('deck')} AS cards"
    )
    decks, metrics = materialize_with_metrics(decks, "count(*) AS decks")
    if not metrics.decks:
        return decks.selectExpr("deck", "seats", "0 AS cluster", "0d AS distance")
    features = HashingTF(
        inputCol="cards", outputCol="features", numFeatures=_NUM_CARD_FEATURES
    ).transform(decks)
    model = KMeans(
        k=num_clusters,
        weightCol="seats",
        predictionCol="cluster",
        maxIter=_MAX_ITERATIONS,
        seed=seed,
    ).fit(features)
    return _with_centroid_distances(
        materialize(model.transform(features).drop("features"))
    )


def _with_centroid_distances(clustered_decks: DataFrame) -> DataFrame:
    """Compute the squared distance to centroid m: the sum of m^2 over all cards, plus 1 - 2m per card in the deck."""
    deck_cards = clustered_decks.selectExpr(
        "deck", "seats", "cluster", "posexplode(cards) AS (place, card)"
    )
    cluster_window = "OVER (PARTITION BY cluster)"
    centroids = materialize(
        deck_cards.groupBy("cluster", "card")
        .agg(
            *exprs(
                "sum(seats) AS holding", "sum(if(place = 0, seats, 0)) AS counted_here"
            )
        )
        .selectExpr(
            "cluster", "card", f"holding / sum(counted_here) {cluster_window} AS mean"
        )
        .selectExpr("*", f"sum(mean * mean) {cluster_window} AS squared_norm")
    )
    return (
        deck_cards.join(centroids, ["cluster", "card"])
        .groupBy("deck", "seats", "cluster")
        .agg(*exprs("greatest(0d, max(squared_norm) + sum(1 - 2 * mean)) AS distance"))
    )
