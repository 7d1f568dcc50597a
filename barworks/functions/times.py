"""Parsing of provider and lake time text into UTC wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day, optionally with seconds and a fraction, followed by a zone:
# ``Z``, ``UTC``, ``±hh:mm`` or ``±hh``.  Group 1 is the local part, group 2 the zone.
_ZONED = r"^(.*\d:\d\d(?::\d\d(?:\.\d+)?)?) ?(Z|UTC|[+-]\d\d(?::?\d\d)?)$"
_OFFSET = r"([+-])(\d\d):?(\d\d)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bar_time(text: Column | str, wall_clock: bool = False) -> Column:
    """Parse bar time text to ``TIMESTAMP_NTZ``.

    Text with a zone (``Z`` or ``±hh:mm``) is converted to UTC, unless
    ``wall_clock`` keeps the time as written; text without a zone is taken as
    written and a bare ``yyyy-MM-dd`` means midnight.  Text that does not
    parse gives NULL.  The result does not depend on the session time zone.
    """
    s = F.trim(_col(text))
    local_text = F.regexp_extract(s, _ZONED, 1)
    zone = F.regexp_extract(s, _ZONED, 2)
    zoned = local_text != ""
    local = local_text.try_cast("timestamp_ntz")
    whole = s.try_cast("timestamp_ntz")
    if wall_clock:
        return F.when(zoned, local).otherwise(whole)
    sign = F.when(F.regexp_extract(zone, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    secs = F.when(zone.isin("Z", "UTC"), F.lit(0)).otherwise(
        sign * (F.regexp_extract(zone, _OFFSET, 2).cast("int") * 3600
                + F.coalesce(F.regexp_extract(zone, _OFFSET, 3).try_cast("int"), F.lit(0)) * 60))
    utc = F.timestamp_add("SECOND", -secs, local)
    return F.when(zoned, utc).otherwise(whole)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def minute_bucket(ts: Column | str, minutes: int) -> Column:
    """Start of the ``minutes``-wide window of the hour containing ``ts``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.minute(t) - F.minute(t) % minutes, F.lit(0))


def day_bucket(ts: Column | str) -> Column:
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def week_bucket(ts: Column | str) -> Column:
    """Monday 00:00 of the ISO week containing ``ts``."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7).cast("timestamp_ntz")


def month_bucket(ts: Column | str) -> Column:
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def parse_number(text: Column | str) -> Column:
    """Text to double when it is a number, else NULL.

    Spark's cast follows Java and also reads ``1d``, ``2f`` or hexadecimal
    ``0x1p3``; those are not numbers in provider or lake text.
    """
    t = _col(text)
    last = F.lower(F.substring(F.trim(t), -1, 1))
    java_only = last.isin("d", "f") | F.lower(t).contains("x")
    return F.when(~java_only, t.try_cast("double"))
