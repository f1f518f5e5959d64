"""Queries on the raw feed: validation, both cleaning pipelines, their individual steps and data quality metrics."""

from pyspark.sql import DataFrame, SparkSession

from deckmeet.analytics import feed_quality
from deckmeet.jobs import archive, feed, incremental, matchups
from deckmeet.operators import corroboration, dedup, validation
from deckmeet.operators.frames import ensure_min_parallelism
from deckmeet.operators.validation import PAIR_KEY
from deckmeet.plans import exports
from deckmeet.sources.lines import read_lines
from deckmeet.sources.scratch import new_scratch_path, temporary_scratch
from deckmeet.sources.tables import read_table

_CLEAN_COLUMNS = (*PAIR_KEY, "played_at", "raw")


def clean_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the cleaning stage: validate raw lines and deduplicate to one report per match."""
    return _run_cleaning_stage(spark, table_dir, matchups.Settings()).select(
        *_CLEAN_COLUMNS
    )


def clean_matches_distinct_cards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the cleaning stage with the optional check that rejects decks with duplicate cards."""
    return _run_cleaning_stage(
        spark, table_dir, matchups.Settings(distinct_cards=True)
    ).select(*_CLEAN_COLUMNS)


def clean_store(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the clean matches and read back the parsed columns used as input to the graph stage."""
    return _run_cleaning_stage(spark, table_dir, matchups.Settings()).drop("raw")


def clean_corroborated_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the alternative cleaning pipeline, which keeps only matches corroborated by two distinct reports."""
    output_dir = new_scratch_path(spark)
    with temporary_scratch(spark):
        feed.write_corroborated_matches(
            spark, exports.export_match_files(spark, table_dir), output_dir
        )
    return read_lines(spark, output_dir)


def quarantine_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantine invalid lines, recording the first failed check for each."""
    rejected_df = feed.quarantine(
        _read_match_lines(spark, table_dir), new_scratch_path(spark)
    )
    return rejected_df.select("line_id", "reason", "raw")


def quality_counters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count total and distinct raw lines by validation outcome."""
    return validation.count_outcomes(
        ensure_min_parallelism(_read_match_lines(spark, table_dir))
    )


def parse_match_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse valid lines into typed rows, one per seat."""
    return validation.explode_report_seats(
        validation.parse_valid_reports(
            ensure_min_parallelism(_read_match_lines(spark, table_dir))
        )
    )


def append_to_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    """Append clean matches to a copy of the archive, skipping existing ones, and return daily counts."""
    archive_dir = new_scratch_path(spark)
    archive.create_archive(read_table(spark, table_dir, "match_archive"), archive_dir)
    return archive.append_matches(_read_match_lines(spark, table_dir), archive_dir)


def daily_incremental_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Process the feed incrementally and return per-delivery change metrics for the clean matches and the report."""
    output_dir = new_scratch_path(spark)
    incremental.apply_deliveries(
        _read_match_lines(spark, table_dir), output_dir, gzip=True
    )
    return incremental.get_delivery_metrics(spark, output_dir)


def sample_match_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write nested 10% and 1% samples of the feed, keeping all reports of a match together."""
    return feed.write_samples(
        _read_match_lines(spark, table_dir).select("line_id", "raw"),
        new_scratch_path(spark),
    )


def duplicate_lineage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Map each dropped duplicate to the retained line and flag whether the two agree."""
    return feed_quality.trace_duplicates(_read_match_lines(spark, table_dir))


def dedup_threshold_sweep(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count clean matches across a range of deduplication time thresholds."""
    return feed_quality.sweep_duplicate_threshold(_read_match_lines(spark, table_dir))


def compare_cleaners(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reconcile the outputs of the main and alternative cleaning pipelines by day."""
    return feed_quality.reconcile_cleaners(_read_match_lines(spark, table_dir))


def report_bursts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find report bursts long enough that deduplication retains the same match more than once."""
    return feed_quality.find_long_bursts(_read_match_lines(spark, table_dir))


def json_field_census(spark: SparkSession, table_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in the feed to detect schema drift."""
    return feed_quality.profile_json_fields(
        ensure_min_parallelism(_read_match_lines(spark, table_dir))
    )


def reporter_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count each reporter's lines that were rejected, retained, duplicated or in conflict with the retained report."""
    return feed_quality.summarize_reporter_quality(_read_match_lines(spark, table_dir))


def estimate_feed_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the feed's coverage of all matches played from how often both players report a match."""
    return feed_quality.estimate_coverage(
        ensure_min_parallelism(_read_match_lines(spark, table_dir))
    )


def delivery_delays(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the cumulative share of lines delivered within a minute, an hour or several days of the match."""
    return feed_quality.compute_delivery_delays(_read_match_lines(spark, table_dir))


def scan_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse the required fields of every line, valid or not; missing or malformed values become null."""
    return validation.decode_lines(
        _read_match_lines(spark, table_dir).select("line_id", "raw")
    ).drop("raw")


def filter_valid_json(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keep the lines that are strict JSON."""
    return _read_lines_passing_checks(spark, table_dir, validation.INVALID_JSON)


def filter_required_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keep the lines that have all required keys and exactly two players."""
    return _read_lines_passing_checks(spark, table_dir, validation.INVALID_FIELDS)


def filter_deck_size(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keep the lines that have all required fields and two 16-character decks."""
    return _read_lines_passing_checks(spark, table_dir, validation.INVALID_DECK_SIZE)


def filter_distinct_cards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keep the valid lines in which neither deck contains duplicate cards."""
    return _read_lines_passing_checks(
        spark, table_dir, validation.INVALID_DECK_DUPLICATE
    )


def pair_key(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each valid line's pair key, which is shared by all reports of the same match."""
    return _read_accepted_reports(spark, table_dir).select("line_id", *PAIR_KEY)


def canonical_deck(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each valid line's two decks in canonical form, with the cards sorted."""
    return _read_accepted_reports(spark, table_dir).select("line_id", "deck0", "deck1")


def dedup_exact(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deduplicate the feed on raw text."""
    return dedup.drop_exact_duplicates(_read_match_lines(spark, table_dir))


def dedup_time_threshold(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deduplicate to one line per match, breaking ties between exact duplicates by lowest ``line_id``."""
    reports_df = _read_accepted_reports(spark, table_dir).select(
        "line_id", *PAIR_KEY, "played_at", "raw"
    )
    return dedup.deduplicate_reports(reports_df).drop("raw")


def dual_time_buckets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Assign each line accepted by the alternative cleaning pipeline to a bucket on both time grids."""
    reports_df = corroboration.filter_reports_leniently(
        _read_match_lines(spark, table_dir)
    )
    return corroboration.with_time_buckets(reports_df).select(
        "line_id", *PAIR_KEY, "grid", "bucket"
    )


def dedup_corroborated(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the retained line for each time bucket corroborated by two distinct raw lines."""
    return corroboration.find_corroborated_buckets(_read_match_lines(spark, table_dir))


def _read_match_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "match_lines")


def _read_accepted_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    return validation.parse_valid_reports(_read_match_lines(spark, table_dir))


def _read_lines_passing_checks(
    spark: SparkSession, table_dir: str, last_check: str
) -> DataFrame:
    return validation.filter_by_checks(
        _read_match_lines(spark, table_dir), last_check
    ).select("line_id", "raw")


def _run_cleaning_stage(
    spark: SparkSession, table_dir: str, settings: matchups.Settings
) -> DataFrame:
    output_dir = new_scratch_path(spark)
    with temporary_scratch(spark):
        matchups.run(
            spark,
            exports.export_match_files(spark, table_dir),
            output_dir,
            settings,
            stage="clean",
        )
    return matchups.read_clean_matches(spark, output_dir)
