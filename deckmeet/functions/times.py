"""Time arithmetic on ``timestamp_ntz`` values interpreted as UTC.

These expressions never convert to a time-zone-aware timestamp, so results do not depend on the session
time zone or its daylight saving transitions.
"""

from pyspark.sql import Row

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z\z"
)


def parse_iso_timestamp(text: str) -> str:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.fraction]Z``, truncating to microseconds. Any other text yields null."""
    return f"if({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"


def to_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the epoch."""
    return f"(({timestamp} - {_EPOCH}) div INTERVAL '0.000001' SECOND)"


def from_micros(micros: str | int) -> str:
    """Convert microseconds since the epoch to a timestamp."""
    return f"timestampadd(MICROSECOND, {micros}, {_EPOCH})"


def floor_to_multiple(value: str, step: int) -> str:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return f"({value} - pmod({value}, {step}))"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return from_micros(floor_to_multiple(to_micros(timestamp), MICROS_PER_HOUR))


def epoch_day(timestamp: str) -> str:
    """Convert a timestamp to days since the epoch."""
    return f"bigint(unix_date(date({timestamp})))"


def epoch_days_within(timestamp: str, seconds: float) -> str:
    """Return the epoch days that overlap the window of ``seconds`` on either side of a timestamp."""
    first_day, last_day = (
        epoch_day(f"{timestamp} {sign} {interval(seconds)}") for sign in "-+"
    )
    return f"sequence({first_day}, {last_day})"


def week_start(timestamp: str) -> str:
    """Return the date of the Monday that starts the timestamp's week."""
    return f"trunc(date({timestamp}), 'week')"


def seconds_to_micros(seconds: float) -> int:
    """Convert a non-negative duration in seconds to whole microseconds."""
    if seconds < 0:
        raise ValueError(f"a duration cannot be negative, got {seconds}")
    return round(seconds * MICROS_PER_SECOND)


def interval(seconds: float) -> str:
    """Convert a duration in seconds to a SQL interval literal."""
    return f"INTERVAL {seconds_to_micros(seconds)} MICROSECONDS"


def time_bounds(timestamp: str) -> list[str]:
    """Return aggregates for the ``earliest`` and ``latest`` timestamps, as expected by ``within_time_bounds``."""
    return [
        f"string(min({timestamp})) AS earliest",
        f"string(max({timestamp})) AS latest",
    ]


def within_time_bounds(timestamp: str, bounds: Row, seconds: float) -> str:
    """Check whether a timestamp falls within ``bounds``, with a tolerance of ``seconds`` on either side.

    The bounds are inlined as literals, so predicate pushdown lets the scan skip files outside the range.
    """
    if bounds.earliest is None:
        return "false"
    lower_bound_filter = (
        f"{timestamp} >= TIMESTAMP_NTZ'{bounds.earliest}' - {interval(seconds)}"
    )
    return f"{lower_bound_filter} AND {timestamp} <= TIMESTAMP_NTZ'{bounds.latest}' + {interval(seconds)}"
