"""Graph analytics on the full-deck match-up graph: rankings, cycles, families, k-core and communities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeet.functions import exprs, sum_columns
from deckmeet.functions.statistics import expected_meetings_sql
from deckmeet.operators.card_sets import with_leave_one_out
from deckmeet.operators.communities import louvain
from deckmeet.operators.components import connected_components, k_core
from deckmeet.operators.deck_counts import (
    symmetrize_pairs,
    count_deck_pairs,
    count_decks,
    build_deck_tables,
)
from deckmeet.operators.fixed_point import solve_fixed_point
from deckmeet.operators.frames import scalar, join_edge_endpoints
from deckmeet.operators.matches import deck_matches
from deckmeet.operators.report import MIN_COUNT
from deckmeet.sources.scratch import materialize

DAMPING = 0.85
PRIOR_WINS = 5
CORE_NEIGHBOURS = 4

# PageRank iterations between materializations. An even number also damps oscillation within pairs of decks.
_STEPS_PER_PASS = 4


def pagerank(archive: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute each deck's PageRank ``score``, treating every loss as an edge from the loser to the winner.

    Dangling nodes (decks without losses) teleport uniformly, as the damping term does. Both therefore only scale
    the solution of ``value = 1 + damping * inflow``, which is solved first and then normalised.

    Only decks with both wins and losses are iterated, using compact surrogate keys. A deck without wins always has
    the value 1, and one without losses has no outgoing edges, so its value is computed in one final step.
    """
    matchups = symmetrize_pairs(materialize(count_deck_pairs(deck_matches(archive))))
    non_mirror_aggs = exprs(
        *(f"sum(if(deck != rival, {name}, 0)) AS {name}" for name in ("wins", "losses"))
    )
    decks = materialize(
        matchups.groupBy("deck")
        .agg(*non_mirror_aggs)
        .withColumn("id", F.monotonically_increasing_id())
    )
    loss_edges = matchups.filter("deck != rival AND losses > 0").selectExpr(
        "deck AS source", "rival AS target", "losses"
    )
    transitions = materialize(
        join_edge_endpoints(
            loss_edges, decks, "deck", "id", "wins", "losses"
        ).selectExpr(
            "id_source AS loser",
            "id_target AS winner",
            "losses / losses_source AS share",
            "wins_source > 0 AS varies",
            "losses_target > 0 AS passed_on",
        )
    )
    # Contributions from decks without wins are constant, so store their sum on a zero-weight self-loop.
    all_edges = materialize(
        transitions.groupBy(
            *exprs("if(varies, loser, winner) AS loser"), "winner", "passed_on"
        )
        .agg(
            *exprs(
                "sum(if(varies, share, 0)) AS share",
                "sum(if(varies, 0, share)) AS fixed",
            )
        )
        .sortWithinPartitions("loser", "winner")
    )
    active_edges = all_edges.filter("passed_on AND winner IS NOT NULL")

    def propagate_ranks(edges: DataFrame, ranks: DataFrame) -> DataFrame:
        # Unlike plain equality, <=> forces a new shuffle of both sides, which Spark needs to split the skewed
        # partition of a popular deck across tasks. All iterations reuse one shuffle of the edges.
        return (
            edges.join(ranks.hint("shuffle_hash"), F.expr("loser <=> id"), "left")
            .groupBy(*exprs("winner AS id"))
            .agg(
                *exprs(
                    f"1 + {damping}d * sum(share * coalesce(value, 0) + fixed) AS value"
                )
            )
        )

    def run_iterations(ranks: DataFrame) -> DataFrame:
        for _ in range(_STEPS_PER_PASS):
            ranks = propagate_ranks(active_edges, ranks)
        return ranks.toDF("id", "walked")

    initial_ranks = decks.filter("wins > 0 AND losses > 0").selectExpr(
        "id", "1d + wins AS value"
    )
    converged_ranks = propagate_ranks(
        all_edges, solve_fixed_point(initial_ranks, "id", run_iterations, "walked")
    )
    ranks = materialize(
        decks.join(converged_ranks, "id", "left").selectExpr(
            "deck", "coalesce(value, 1d) AS value"
        )
    )
    return ranks.withColumn("total", scalar(ranks, "sum(value)")).selectExpr(
        "deck", "value / total AS score"
    )


def bradley_terry(archive: DataFrame, prior_wins: int = PRIOR_WINS) -> DataFrame:
    """Estimate each deck's Bradley-Terry ``strength``, where s beats t with probability s / (s + t).

    As a prior, each deck gets ``prior_wins`` wins and as many losses against an opponent of strength 1. At the
    likelihood maximum, a deck's wins and losses are equal when each is weighted by the probability of the opposite
    outcome. Each iteration updates the log strength by a fraction of the log of their ratio (Newman, 2023).
    """
    pairs = materialize(
        count_deck_pairs(deck_matches(archive).filter("winner IN (0, 1)"))
    ).filter("source != target")
    deck_stats = materialize(
        symmetrize_pairs(pairs)
        .groupBy("deck")
        .agg(*exprs("sum(count) AS games", "sum(wins) AS wins"))
    )

    def sum_weighted_outcomes(log_strengths: DataFrame) -> DataFrame:
        weighted = join_edge_endpoints(
            pairs, log_strengths, "deck", "value"
        ).selectExpr(
            "source",
            "target",
            "count",
            "wins / (1 + exp(value_source - value_target)) AS wins",
            "target_wins / (1 + exp(value_target - value_source)) AS target_wins",
        )
        return (
            symmetrize_pairs(weighted)
            .groupBy("deck")
            .agg(*sum_columns("wins", "losses"))
        )

    wins_sql = f"coalesce(wins, 0) + {prior_wins} / (1 + exp(value))"
    losses_sql = f"coalesce(losses, 0) + {prior_wins} / (1 + exp(-value))"
    initial = deck_stats.selectExpr(
        "deck", f"ln((wins + {prior_wins}) / (games - wins + {prior_wins})) AS value"
    )
    log_strengths = solve_fixed_point(
        initial,
        "deck",
        sum_weighted_outcomes,
        f"(value + 0.75d * ln(({wins_sql}) / ({losses_sql})))",
    )
    return deck_stats.join(log_strengths, "deck").selectExpr(
        "deck", "games", "wins", "exp(value) AS strength"
    )


def count_cycles(
    archive: DataFrame, min_seats: int = MIN_COUNT, list_length: int = 1000
) -> DataFrame:
    """Count each popular deck's ``triangles`` of non-tied pairs and the directed ``cycles`` among them.

    Each edge goes in the adjacency list of the deck with fewer seats, so intersecting the lists of adjacent decks
    finds each triangle exactly once. Neighbours are hashed into enough buckets to limit every list to about
    ``list_length`` entries, and lists are intersected per bucket.
    """
    decks, pairs = build_deck_tables(deck_matches(archive))
    popular_decks = decks.filter(f"seats >= {min_seats}")
    is_ascending = "seats_source <= seats_target"
    edges = materialize(
        join_edge_endpoints(
            pairs.filter("source != target AND wins != target_wins"),
            popular_decks,
            "deck",
            "seats",
        ).selectExpr(
            f"if({is_ascending}, source, target) AS source",
            f"if({is_ascending}, target, source) AS target",
            f"(wins > target_wins) = ({is_ascending}) AS source_wins",
        )
    )
    max_out_degree = (
        edges.groupBy("source").count().selectExpr("coalesce(max(count), 0)").first()[0]
    )
    adjacency_lists = materialize(
        edges.groupBy(
            *exprs(
                "source AS deck",
                f"pmod(hash(target), {max_out_degree // list_length + 1}) AS lane",
            )
        ).agg(
            *exprs(
                "collect_list(target) FILTER (WHERE source_wins) AS beats",
                "collect_list(target) FILTER (WHERE NOT source_wins) AS loses",
            )
        )
    )
    common_neighbours = (
        "array_intersect(beats_source || loses_source, beats_target || loses_target)"
    )
    # A third deck closes a cycle if it loses to the pair's loser and beats the pair's winner.
    cycle_neighbours = """if(source_wins,
        array_intersect(beats_target, loses_source), array_intersect(beats_source, loses_target))"""
    triangle_counts = (
        edges.join(
            adjacency_lists.toDF("source", "lane", "beats_source", "loses_source"),
            "source",
        )
        .join(
            adjacency_lists.toDF("target", "lane", "beats_target", "loses_target"),
            ["target", "lane"],
        )
        .selectExpr(
            "source",
            "target",
            f"posexplode(array({common_neighbours}, {cycle_neighbours})) AS (is_cycle, thirds)",
        )
        .selectExpr(
            "is_cycle",
            "size(thirds) AS found",
            "posexplode(array(source, target) || thirds) AS (place, deck)",
        )
        .selectExpr("deck", "is_cycle", "if(place < 2, found, 1) AS found")
        .groupBy("deck")
        .agg(
            *exprs(
                "sum(found * (1 - is_cycle)) AS triangles",
                "sum(found * is_cycle) AS cycles",
            )
        )
    )
    return popular_decks.select("deck").join(triangle_counts, "deck", "left").fillna(0)


def find_deck_families(archive: DataFrame) -> DataFrame:
    """Find connected components of decks that differ by one card, labelling each ``family`` with its smallest deck.

    Decks that share seven cards each get one edge to the smallest of them, instead of pairwise edges.
    """
    decks = materialize(count_decks(deck_matches(archive)))
    cores = with_leave_one_out(decks.select("deck"), "deck")
    representatives = (
        cores.groupBy("core")
        .agg(*exprs("min(deck) AS target", "count(*) AS decks"))
        .filter("decks > 1")
    )
    edges = cores.join(materialize(representatives), "core").selectExpr(
        "deck AS source", "target"
    )
    components = connected_components(edges).withColumnRenamed("vertex", "deck")
    members = materialize(
        decks.join(components, "deck", "left").selectExpr(
            "deck", "seats", "coalesce(component, deck) AS component"
        )
    )
    family_stats = members.groupBy("component").agg(
        *exprs(
            "min(deck) AS family",
            "count(*) AS family_decks",
            "sum(seats) AS family_seats",
        )
    )
    return members.join(materialize(family_stats), "component").select(
        "deck", "family", "family_decks", "family_seats"
    )


def core(archive: DataFrame, min_neighbours: int = CORE_NEIGHBOURS) -> DataFrame:
    """Return the k-core: the largest set of decks that each have at least ``min_neighbours`` neighbours in it."""
    pairs = count_deck_pairs(deck_matches(archive))
    return k_core(pairs, min_neighbours).selectExpr(
        "vertex AS deck", "neighbours", "count AS meetings"
    )


def detect_communities(archive: DataFrame) -> DataFrame:
    """Assign every deck to a Louvain ``community``, labelled with its smallest deck.

    ``inner_meetings`` counts matches within the community, ``expected_meetings`` is the expected count under random
    pairing, and ``lift`` is their ratio. Lift is biased upward because the communities are fitted to the same data.
    """
    decks, pairs = build_deck_tables(deck_matches(archive))
    members = materialize(
        decks.join(
            louvain(pairs).selectExpr("vertex AS deck", "community AS label"), "deck"
        )
    )
    intra_community_counts = (
        join_edge_endpoints(pairs, members, "deck", "label")
        .filter("label_source = label_target")
        .groupBy(*exprs("label_source AS label"))
        .agg(*exprs("sum(count) AS inner_meetings"))
    )
    community_stats = (
        members.groupBy("label")
        .agg(
            *exprs(
                "min(deck) AS community",
                "count(*) AS community_decks",
                "sum(seats) AS community_seats",
            )
        )
        .join(intra_community_counts, "label", "left")
        .fillna(0)
        .withColumn("all_seats", scalar(decks, "sum(seats)"))
        .selectExpr(
            "* EXCEPT (all_seats)",
            f"{expected_meetings_sql('community_seats', 'community_seats', 'all_seats', 'true')} AS expected_meetings",
            "inner_meetings / expected_meetings AS lift",
        )
    )
    return (
        members.select("label", "deck", "seats")
        .join(materialize(community_stats), "label")
        .drop("label")
    )
