"""Text renderings of bars: JSON rows and display lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_time(ts: Column | str) -> Column:
    """ISO-8601 ``yyyy-MM-ddTHH:mm:ss``, with microseconds only when non-zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(c, "SSSSSS")
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(frac == "000000", whole).otherwise(F.concat(whole, F.lit("."), frac))


def bar_json(ts: str = "timestamp", fields=("open", "high", "low", "close", "volume")) -> Column:
    """JSON object of a bar: ISO time and the price fields, NULLs written explicitly."""
    return F.to_json(F.struct(iso_time(ts).alias("timestamp"), *[F.col(f) for f in fields]),
                     {"ignoreNullFields": "false"})


def _money(c: Column) -> Column:
    """Two decimals, half away from zero, thousands not grouped; NULL prints ``n/a``."""
    return F.when(c.isNull(), F.lit("n/a")).otherwise(
        F.concat(F.lit("$"), F.format_string("%.2f", F.round(c, 2))))


def format_bar_line(ts: str = "timestamp") -> Column:
    """``yyyy-MM-dd HH:mm: Open $o, High $h, Low $l, Close $c, Volume v``.

    Prices have two decimals rounded half away from zero; volume prints as an
    integer; a missing value prints ``n/a``.
    """
    vol = F.when(F.col("volume").isNull(), F.lit("n/a")).otherwise(
        F.format_string("%d", F.round(F.col("volume"), 0).cast("long")))
    return F.concat(
        F.date_format(F.col(ts), "yyyy-MM-dd HH:mm"), F.lit(": Open "), _money(F.col("open")),
        F.lit(", High "), _money(F.col("high")), F.lit(", Low "), _money(F.col("low")),
        F.lit(", Close "), _money(F.col("close")), F.lit(", Volume "), vol)
