"""Deck and card queries on the match archive."""

from pyspark.sql import DataFrame, SparkSession

from deckmeet.analytics import cards, decks, network
from deckmeet.models.clusters import deck_types
from deckmeet.models.completion import evaluate_deck_completion
from deckmeet.models.embeddings import DIMENSIONS, build_card_embeddings
from deckmeet.models.winner import predict_winners
from deckmeet.sources.tables import read_table

# Models are trained on matches before this date and evaluated on the season's last week.
HOLDOUT_START_DATE = "2025-03-24"


def deck_win_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank popular decks by a conservative estimate of their win rate."""
    return decks.compute_win_rates(_read_archive(spark, table_dir))


def best_counter_decks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the three decks with the best record against each popular deck."""
    return decks.find_best_counters(_read_archive(spark, table_dir))


def weekly_deck_trends(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank the 20 most played decks per week, with their week-over-week change."""
    return decks.rank_decks_by_week(_read_archive(spark, table_dir))


def deck_diversity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute deck diversity by league and game mode, with subtotals."""
    return decks.compute_deck_diversity(_read_archive(spark, table_dir))


def approx_similar_decks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the pairs of popular decks that share at least six cards."""
    return decks.find_similar_decks(_read_archive(spark, table_dir))


def deck_pagerank(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank decks by PageRank, with edges directed from loser to winner."""
    return network.pagerank(_read_archive(spark, table_dir))


def deck_strengths(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate each deck's opponent-adjusted strength with a Bradley-Terry model."""
    return network.bradley_terry(_read_archive(spark, table_dir))


def counter_cycles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the directed 3-cycles (rock-paper-scissors matchups) that include each popular deck."""
    return network.count_cycles(_read_archive(spark, table_dir))


def deck_families(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group decks into connected components linked by single-card swaps."""
    return network.find_deck_families(_read_archive(spark, table_dir))


def cluster_decks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster decks into 12 types by card composition."""
    return deck_types(_read_archive(spark, table_dir))


def complete_decks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train a model to suggest a deck's eighth card and evaluate it on the holdout period."""
    return evaluate_deck_completion(_read_archive(spark, table_dir), HOLDOUT_START_DATE)


def predict_winner(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train a model on earlier matches and predict the winners in the holdout period."""
    return predict_winners(_read_archive(spark, table_dir), HOLDOUT_START_DATE)


def card_matchup_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute observed matchups, wins and expected matchups for each pair of opposing cards."""
    return cards.compute_card_matchups(_read_archive(spark, table_dir))


def card_pair_synergy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find card pairs that co-occur and win more often than their individual rates predict."""
    return cards.compute_pair_synergy(_read_archive(spark, table_dir))


def card_swap_effects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the effect of a card swap by comparing the win rates of otherwise identical decks."""
    return cards.estimate_swap_effects(_read_archive(spark, table_dir))


def closed_archetypes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find closed frequent itemsets of cards: those with no proper superset of equal support."""
    return cards.find_closed_card_sets(_read_archive(spark, table_dir))


def card_association_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mine association rules with up to three antecedent cards and one consequent card."""
    return cards.mine_association_rules(_read_archive(spark, table_dir))


def card_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train card embeddings and return one column per dimension, along with each card's best substitute."""
    dimension_exprs = (f"vector[{i}] AS dim_{i}" for i in range(DIMENSIONS))
    return build_card_embeddings(_read_archive(spark, table_dir)).selectExpr(
        "* EXCEPT (vector)", *dimension_exprs
    )


def _read_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "match_archive")
