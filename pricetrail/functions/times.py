"""Date and time expressions that use UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 24 * 3600

# Shops are scraped four times a day, in runs that start at 00:00, 06:00, 12:00 and 18:00 UTC.
RUN_SECONDS = 6 * 3600

# ISO 8601 extended or basic format: a date with optional time, fractional seconds and offset.
_ISO_8601 = (
    r"\A(\d{4})-?(\d{2})-?(\d{2})"
    r"(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp column to its UTC date."""
    return F.date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))


def run_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its six-hour collection run."""
    return F.timestamp_seconds(period_number(timestamp, RUN_SECONDS) * RUN_SECONDS)


def date_range(start: Column, end: Column) -> Column:
    """Return the array of dates from `start` to `end` inclusive, or null if `end` is before `start`."""
    return F.when(start <= end, F.sequence(start, end))


def get_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a timezone-aware datetime."""
    return timestamp.astimezone(UTC).date()


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time.min, UTC)


def is_in_date_range(timestamp: Column, start: date, end: date) -> Column:
    """Check whether `timestamp` is within the UTC dates `start` to `end` inclusive. Supports predicate pushdown."""
    return (timestamp >= F.lit(start_of_day(start))) & (
        timestamp < F.lit(start_of_day(end + timedelta(days=1)))
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""

    def get_group(group: int, default: str = "") -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_8601, group), F.lit("")),
            F.lit(default),
        )

    date_part = F.concat_ws("-", get_group(1), get_group(2), get_group(3))
    time_part = F.concat_ws(
        ":", get_group(4, "00"), get_group(5, "00"), get_group(6, "00")
    )
    return F.format_string(
        "%sT%s.%s%s", date_part, time_part, get_group(7, "0"), get_group(8, "Z")
    ).try_cast("timestamp")
