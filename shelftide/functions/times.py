"""Date and time helpers. Timestamps are ``timestamp_ntz`` values in UTC, independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return F.lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    """Return a date literal."""
    return F.lit(value.isoformat()).cast("date")


def interval_seconds(count: float) -> Column:
    """Return an interval of ``count`` seconds, with microsecond precision."""
    return F.expr(f"INTERVAL '{count:.6f}' SECOND")


def interval_hours(count: int | Column) -> Column:
    """Return an interval of ``count`` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def interval_days(count: int | Column) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return F.make_dt_interval(days=F.lit(count))


def next_microsecond(timestamp: Column) -> Column:
    """Return the next representable timestamp, which turns an exclusive lower bound into an inclusive one."""
    return timestamp + interval_seconds(0.000001)


def within_last(column: str, lookback: Column, as_of: datetime) -> Column:
    """Return whether a timestamp is in the lookback window ending at ``as_of`` (start exclusive, end inclusive)."""
    end = timestamp_lit(as_of)
    return (F.col(column) > end - lookback) & (F.col(column) <= end)


def last_hours_range(count: int, as_of: datetime) -> tuple[datetime, datetime]:
    """Return the inclusive bounds of the ``count`` hours ending at ``as_of``, clamped to ``datetime.min``."""
    end = as_utc(as_of)
    if count > (end - datetime.min) // timedelta(hours=1):
        return datetime.min, end
    return end - timedelta(hours=count, microseconds=-1), end


def last_days_range(count: int, end_date: date) -> tuple[datetime, datetime]:
    """Return the inclusive bounds of the ``count`` full days up to and including ``end_date``."""
    return last_hours_range(24 * count, datetime.combine(end_date, datetime.max.time()))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.to_date(column).cast("timestamp_ntz") + interval_hours(F.hour(column))


def truncate_to_week(column: str) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return F.date_sub(F.to_date(column), F.weekday(F.to_date(column)))


def to_utc_ntz(timestamp_ltz: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return from_micros(F.unix_micros(timestamp_ltz))


def to_zoned_timestamp(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a time-zone-aware ``timestamp``, as required by watermarks."""
    return F.timestamp_seconds(
        (timestamp - timestamp_lit(_EPOCH)).cast("decimal(18,6)")
    )


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.unix_micros(to_zoned_timestamp(timestamp))


def from_micros(count: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_lit(_EPOCH) + count * interval_seconds(0.000001)
