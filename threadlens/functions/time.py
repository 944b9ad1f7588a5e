"""Time expressions on Unix-second columns.

They work on epoch arithmetic rather than on the session time zone, so an
hour or a day is always the UTC one whatever the session is set to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(epoch_seconds: Column | str) -> Column:
    """The UTC hour that contains a Unix-second time, as a timestamp."""
    secs = F.floor(_col(epoch_seconds) / HOUR) * HOUR
    return F.timestamp_seconds(secs)


def utc_day(epoch_seconds: Column | str) -> Column:
    """The UTC date of a Unix-second time."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / DAY).cast("int"))


def epoch_seconds(ts: Column | str) -> Column:
    """A timestamp as Unix seconds, microseconds kept as the fraction."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def hour_label(epoch_secs: Column | str) -> Column:
    """The UTC hour of a Unix-second time as text 'yyyy-MM-ddTHH'."""
    secs = F.floor(_col(epoch_secs)).cast("long")
    day = F.date_from_unix_date(F.floor(secs / DAY).cast("int"))
    hour = F.floor(F.pmod(secs, F.lit(DAY)) / HOUR).cast("int")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), F.lpad(hour.cast("string"), 2, "0"))


def plain_decimal(c: Column | str) -> Column:
    """A double as plain decimal text, as Python's ``str`` writes whole numbers.

    No exponent, at least one fractional digit, no trailing zeros beyond it:
    1709251200.0 and 1709251200.5. Spark's own cast would write 1.7092512E9.
    """
    x = _col(c)
    text = F.regexp_replace(x.cast("decimal(38,9)").cast("string"), "0+\\z", "")
    text = F.regexp_replace(text, "\\.\\z", ".0")
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(text)


def to_utc(value: str | dt.datetime) -> dt.datetime:
    """Parse an as-of parameter ('2024-03-20 12:00:00' or a datetime) as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def unix(value: str | dt.datetime) -> float:
    return to_utc(value).timestamp()


def run_hour_label(value: str | dt.datetime) -> str:
    return to_utc(value).strftime("%Y-%m-%dT%H")


def utc_timestamp_literal(value: str | dt.datetime) -> Column:
    """A timezone-independent timestamp literal for a UTC instant."""
    return F.timestamp_micros(F.lit(int(round(unix(value) * 1_000_000))))
