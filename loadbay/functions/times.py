"""Timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 24 * 60 * 60


def _microsecond_interval(micros: Column) -> Column:
    return expr("INTERVAL '0.000001' SECOND") * micros


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + _microsecond_interval(
        unix_micros(timestamp)
    )


def utc_instant(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return concat(timestamp_ntz.cast("string"), lit("Z")).cast("timestamp_ltz")


def to_utc_date(timestamp: Column) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def floor_instant(timestamp: Column) -> Column:
    """Round a timestamp down to a whole second."""
    return timestamp_seconds(unix_seconds(timestamp))


def floor_wall_clock(timestamp_ntz: Column) -> Column:
    """Round a ``timestamp_ntz`` down to a whole second.

    ``date_trunc`` would convert through the session time zone and shift times that fall in a DST
    gap. The cast here is only used for the fractional second, which is the same in every zone.
    """
    fraction_micros = pmod(
        unix_micros(timestamp_ntz.cast("timestamp_ltz")), _MICROS_PER_SECOND
    )
    return timestamp_ntz - _microsecond_interval(fraction_micros)


def cut_toward_epoch(timestamp: Column) -> Column:
    """Truncate to a whole second toward the Unix epoch, so pre-1970 timestamps round up."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - micros % _MICROS_PER_SECOND)


def whole_second_text(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating toward the Unix epoch."""
    return to_utc_timestamp_ntz(cut_toward_epoch(timestamp)).cast("string")
