"""Calendar arithmetic on timezone-naive timestamps.

Built-ins such as ``date_trunc`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the session time zone,
which shifts values around daylight-saving transitions. These helpers avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for audit entries."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would interpret ``value`` in the system time zone."""
    return F.lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def _epoch() -> Column:
    return time_literal(datetime(1970, 1, 1))


def date_of(ts: str) -> Column:
    return F.col(ts).cast("date")


def plus_hours(ts: Column, hours: Column | int) -> Column:
    return ts + F.make_dt_interval(hours=F.lit(hours))


def hour_start(ts: str) -> Column:
    """Truncate a timestamp to the hour."""
    return plus_hours(date_of(ts).cast("timestamp_ntz"), F.hour(ts))


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def epoch_micros(ts: str) -> Column:
    """Convert to epoch microseconds, which window range frames compare much faster than timestamps and intervals."""
    return micros_between(_epoch(), F.col(ts))


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed hours, rounded to two decimal places."""
    return F.round(micros_between(start, end) / MICROS_PER_HOUR, 2)


def to_instant(ts: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type that watermarks require."""
    return F.timestamp_micros(epoch_micros(ts))


def from_epoch_micros(micros: Column) -> Column:
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * micros


def from_instant(instant: str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(F.unix_micros(instant))


def calendar_columns(*names: str) -> dict[str, Column]:
    """Return the requested calendar columns derived from ``ts``. Day of week is 1 (Sunday) to 7 (Saturday)."""
    date = date_of("ts")
    columns = {
        "activity_date": date,
        "hour_of_day": F.hour("ts"),
        "day_of_week": F.dayofweek(date),
    }
    return {name: columns[name] for name in names}
