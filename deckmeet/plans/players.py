"""Player queries on the match archive."""

from pyspark.sql import DataFrame, SparkSession

from deckmeet.analytics import players
from deckmeet.models.accounts import score_accounts
from deckmeet.models.recommender import recommend
from deckmeet.sources.tables import read_table


def player_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summarize each player's results, main deck, opponents and latest known standing."""
    return players.build_player_profiles(_read_archive(spark, table_dir))


def player_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute daily Elo ratings as a measure of player skill independent of trophies."""
    return players.compute_daily_elo_ratings(_read_archive(spark, table_dir))


def player_pools(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find isolated player pools (connected components), which random pairing would not produce."""
    return players.find_player_pools(_read_archive(spark, table_dir))


def recommend_decks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recommend to each player three popular decks that they have not played."""
    return recommend(_read_archive(spark, table_dir))


def unusual_accounts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute account anomaly scores from match volume, active hours, opponents and results."""
    return score_accounts(_read_archive(spark, table_dir))


def _read_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "match_archive")
