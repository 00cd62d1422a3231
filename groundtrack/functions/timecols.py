"""Time arithmetic on instants that does not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_micros(value: datetime) -> int:
    """Exact microseconds since 1970-01-01 UTC of an aware datetime."""
    if value.tzinfo is None:
        raise ValueError("instants must carry a time zone")
    return (value - _UNIX_EPOCH) // timedelta(microseconds=1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("double") / 1e6


def instant_literal(value: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def days_since(ts: Column | str, origin: datetime) -> Column:
    """Fractional days from origin to the instant."""
    return (F.unix_micros(_col(ts)) - F.lit(epoch_micros(origin))).cast("double") / (_MICROS_PER_DAY * 1.0)
