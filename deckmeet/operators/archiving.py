"""Identify clean matches that are not yet archived and convert them to the archive schema."""

from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.functions.times import floor_to_multiple, seconds_to_micros, to_micros
from deckmeet.operators.dedup import DEDUP_WINDOW_SECONDS
from deckmeet.operators.matches import two_player_matches
from deckmeet.operators.ordering import number_rows
from deckmeet.operators.validation import ORDERED_TAGS, PAIR_KEY, with_details

_DETAIL_COLUMNS = (
    "played_at",
    "game",
    "game_mode",
    "round_no",
    "match_type",
    "winner",
    "players",
)


def mark_archived(
    clean_matches: DataFrame,
    archive: DataFrame,
    tolerance_seconds: float = DEDUP_WINDOW_SECONDS,
) -> DataFrame:
    """Add ``archived``: whether the archive has a match with the same tags and round within ``tolerance_seconds``.

    The archive is aggregated to its min and max timestamp per key and time bucket. A bucket is no wider than
    the tolerance, so if any of its timestamps is within tolerance of a match, its min or max is too. Each match
    therefore joins to at most three buckets, however often its players met.
    """
    tolerance_us = seconds_to_micros(tolerance_seconds)
    bucket_width_us = max(tolerance_us, 1)
    played_at_us = to_micros("played_at")
    buckets = (
        two_player_matches(archive, "utag")
        .fillna("null", ["utag0", "utag1"])
        .groupBy(
            *exprs(
                *ORDERED_TAGS,
                "round_no",
                f"{floor_to_multiple(played_at_us, bucket_width_us)} AS slot",
            )
        )
        .agg(
            *exprs(
                f"min({played_at_us}) AS first_us", f"max({played_at_us}) AS last_us"
            )
        )
    )
    archived_keys = (
        clean_matches.selectExpr(
            *PAIR_KEY,
            "played_at",
            f"explode(array(-{bucket_width_us}, 0, {bucket_width_us})) AS shift",
        )
        .selectExpr(
            "*", f"{floor_to_multiple(played_at_us, bucket_width_us)} + shift AS slot"
        )
        .join(buckets, [*PAIR_KEY, "slot"])
        .filter(
            f"least(abs({played_at_us} - first_us), abs({played_at_us} - last_us)) <= {tolerance_us}"
        )
        .selectExpr(*PAIR_KEY, "played_at", "true AS archived")
        .distinct()
    )
    return clean_matches.join(archived_keys, [*PAIR_KEY, "played_at"], "left").fillna(
        False, ["archived"]
    )


def decode_matches(clean_matches: DataFrame) -> DataFrame:
    """Decode clean matches and keep only their tags and the archive columns, which are smaller than the raw lines."""
    return with_details(clean_matches).select("tag_lo", "tag_hi", *_DETAIL_COLUMNS)


def as_archive_rows(decoded: DataFrame, last_id: int) -> DataFrame:
    """Convert ``decode_matches`` output to the archive schema, assigning IDs after ``last_id`` in time order."""
    return number_rows(decoded, "played_at", *PAIR_KEY).selectExpr(
        f"{last_id}L + position AS match_id", *_DETAIL_COLUMNS
    )
