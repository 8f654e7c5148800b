"""Time arithmetic that is independent of the session and system time zones."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

DEFAULT_PERIOD_MINUTES = 5
_COMMON_PERIOD_MINUTES = (5, 15, 30, 60)

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_STRICT_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
_ISO_LENIENT_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(instant: Column | str, micros: Column | int) -> Column:
    """Add elapsed microseconds to an instant, unaffected by daylight saving time transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + micros)


def floor_time(instant: Column | str, interval: timedelta) -> Column:
    """Round ``instant`` down to the start of its UTC-aligned ``interval``."""
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def period_micros(period: Column | str) -> Column:
    """Convert a ``PT<n>M`` averaging period to microseconds. Other values default to five minutes."""
    period_col = F.col(period) if isinstance(period, str) else period
    parsed_minutes = F.regexp_extract(period_col, r"^PT(\d{1,9})M\z", 1).try_cast(
        "bigint"
    )
    # Check the common periods first so that nearly all rows skip the regex.
    common_cases = [
        F.when(period_col == f"PT{minutes}M", minutes)
        for minutes in _COMMON_PERIOD_MINUTES
    ]
    return F.coalesce(
        *common_cases, parsed_minutes, F.lit(DEFAULT_PERIOD_MINUTES)
    ) * to_micros(MINUTE)


def period_midpoint(period_end: Column | str, period: Column | str) -> Column:
    """Return the midpoint of an averaging period, the instant that its mean best represents."""
    return add_micros(period_end, -F.shiftright(period_micros(period), 1))


def local_to_instant(wall_time: Column, zone: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` wall-clock time in ``zone`` to an instant."""
    # Avoid a cast: it uses the session time zone, where this time may fall in a DST gap.
    seconds = (wall_time - F.expr(_NTZ_EPOCH)).cast("decimal(20, 6)")
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), zone)


def to_local_time(instant: Column | str, zone: Column | None = None) -> Column:
    """Convert ``instant`` to a ``TIMESTAMP_NTZ`` wall-clock time in ``zone`` (default: UTC)."""
    local_ts = instant if zone is None else F.from_utc_timestamp(instant, zone)
    return F.timestamp_add("MICROSECOND", F.unix_micros(local_ts), F.expr(_NTZ_EPOCH))


def to_local_date(instant: Column | str, zone: Column | None = None) -> Column:
    """Return the calendar date of ``instant`` in ``zone`` (default: UTC)."""
    local_ts = instant if zone is None else F.from_utc_timestamp(instant, zone)
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_ts) / DAY.total_seconds()).cast("int")
    )


def utc_offset_minutes(instant: Column | str, zone: Column) -> Column:
    """Return the UTC offset of ``zone`` at ``instant`` in minutes; negative west of Greenwich."""
    offset_micros = micros_between(instant, F.from_utc_timestamp(instant, zone))
    return (offset_micros / to_micros(MINUTE)).cast("int")


def format_utc_prefix(instant: Column | str, length: int) -> Column:
    """Return a prefix of the UTC form ``2026-11-01T01:00:00``: length 7 for month, 13 for hour."""
    text = F.substring(to_local_time(instant).cast("string"), 1, length)
    return F.replace(text, F.lit(" "), F.lit("T"))


def format_utc_timestamp(instant: Column | str) -> Column:
    """Format an instant as ISO 8601 in UTC, e.g. ``2026-11-01T01:00:00.000000Z``."""
    fraction = F.pmod(F.unix_micros(instant), F.lit(1_000_000)).cast("string")
    return F.concat(
        format_utc_prefix(instant, 19), F.lit("."), F.lpad(fraction, 6, "0"), F.lit("Z")
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input returns null."""
    # Spark's cast requires separators and seconds, and defaults to the session time zone.
    with_separators = F.regexp_replace(
        text, _ISO_LENIENT_PATTERN, "$1-$2-$3T$4:$5:$6.$7 $8"
    )
    with_seconds = F.replace(with_separators, F.lit(":."), F.lit(":00."))
    with_zone = F.regexp_replace(with_seconds, " $", "Z")
    normalized = F.when(text.rlike(_ISO_STRICT_PATTERN), text).when(
        text.rlike(_ISO_LENIENT_PATTERN), with_zone
    )
    return normalized.try_cast("timestamp")
