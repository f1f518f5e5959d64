"""Queries that test matchmaking randomness and fairness on the match archive."""

from pyspark.sql import DataFrame, SparkSession

from deckmeet.analytics import fairness, network, pairing, seasons
from deckmeet.analytics.resampling import overlap_permutation_test
from deckmeet.models.rigging import detect_deck_aware_pairing
from deckmeet.operators.matches import deck_matches
from deckmeet.plans import exports
from deckmeet.sources.lines import read_lines
from deckmeet.sources.tables import read_table


def matchup_chi_square(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run a chi-square test of independence on deck pairings for each game mode."""
    return pairing.chi_square_by_mode(_read_archive(spark, table_dir))


def unbiased_matchup_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Regress observed on unbiased expected matchup counts per game mode, including zero-count pairs."""
    return pairing.fit_observed_vs_expected(_read_archive(spark, table_dir))


def surprising_matchups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank the 100 most overrepresented deck pairs relative to random pairing."""
    return pairing.find_overrepresented_pairs(_read_archive(spark, table_dir))


def missing_matchups(spark: SparkSession, table_dir: str) -> DataFrame:
    """List matchups between popular decks that are expected under random pairing but never observed."""
    return pairing.find_missing_matchups(_read_archive(spark, table_dir))


def matchups_adjusted_for_trophies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute expected matchup counts stratified by game mode and trophy band, alongside the unadjusted values."""
    return pairing.expected_within_trophy_bands(_read_archive(spark, table_dir))


def weekly_fit_by_mode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Regress observed on expected matchup counts by week and game mode."""
    return pairing.fit_by_week_and_mode(_read_archive(spark, table_dir))


def detect_deck_shift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the day with the largest shift in card usage, e.g. after a balance change."""
    return seasons.compute_card_usage_shifts(_read_archive(spark, table_dir))


def replicate_pairing_excess(spark: SparkSession, table_dir: str) -> DataFrame:
    """Check whether deck pairs over- or underrepresented in the archive show the same deviation in the feed."""
    archive_df = _read_archive(spark, table_dir)
    lines_df = read_lines(spark, exports.export_match_files(spark, table_dir))
    return seasons.correlate_season_residuals(
        deck_matches(archive_df),
        seasons.extract_new_season_matches(lines_df, archive_df),
    )


def support_threshold_sweep(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the report's coverage and correlation across a range of minimum deck support thresholds."""
    return pairing.sweep_support_threshold(_read_archive(spark, table_dir))


def matchmaking_permutation_test(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run a permutation test per game mode for unusually high or low card overlap between opposing decks."""
    return overlap_permutation_test(_read_archive(spark, table_dir))


def detect_rigged_pairing(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train a classifier to distinguish real from shuffled pairings and evaluate it on held-out matches."""
    return detect_deck_aware_pairing(_read_archive(spark, table_dir))


def matchup_communities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Detect communities of decks that are paired with each other more often than expected by chance."""
    return network.detect_communities(_read_archive(spark, table_dir))


def matchup_core(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract the 4-core of the matchup graph, in which every deck has faced at least four other members."""
    return network.core(_read_archive(spark, table_dir))


def counter_decks_after_streaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Check whether players on a winning streak are matched against decks that counter theirs."""
    return fairness.compute_threat_by_streak(_read_archive(spark, table_dir))


def pairing_balance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the trophy balance between opponents and the favourite's win rate for each game mode."""
    return fairness.compute_trophy_balance(_read_archive(spark, table_dir))


def approx_trophy_gap_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute approximate trophy gap quantiles for each game mode."""
    return fairness.compute_trophy_gap_quantiles(_read_archive(spark, table_dir))


def quick_rematches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the frequency of player rematches and the time between them for each game mode."""
    return fairness.compute_rematch_intervals(_read_archive(spark, table_dir))


def _read_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "match_archive")
