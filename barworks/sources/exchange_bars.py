"""Bars of every source in one form, so that they can be compared and stand in for each other.

``symbol`` is in upper case, ``interval`` the provider's code, ``timestamp`` exchange time
(UTC-05:00 all year) whether or not the source writes the offset, and missing values are NULL.
``version`` is a struct that is greater for the later of two statements of the same bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.times import nan_to_null, parse_bar_time
from barworks.operators.lake_merge import snapshot_updates
from barworks.operators.lookup import literal_map
from barworks.schemas import LABEL_TO_INTERVAL, OHLCV
from barworks.sources.payloads import accepted_points

#: Codes for the names that payloads and the lake use.
CODES = {"1min": "1m", "5min": "5m", "15min": "15m", "30min": "30m", "60min": "1h", **LABEL_TO_INTERVAL}


def _code(interval: Column) -> Column:
    return F.coalesce(F.try_element_at(literal_map(CODES), interval), interval)


def _version(at: Column | None = None, number: Column | None = None, path: Column | None = None) -> Column:
    parts = {"at": (at, "timestamp_ntz"), "path": (path, "string"), "number": (number, "bigint")}
    return F.struct(*[(F.lit(None) if c is None else c).cast(kind).alias(k) for k, (c, kind) in parts.items()]).alias("version")


def _bars(rows: DataFrame, interval: Column, timestamp: Column, version: Column) -> DataFrame:
    return rows.select(F.upper("symbol").alias("symbol"), _code(interval).alias("interval"), timestamp.alias("timestamp"),
                       version, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in OHLCV])


def provider_bars(raw: DataFrame) -> DataFrame:
    """All fetched bars, repeats kept; the later fetch is the later version."""
    return _bars(raw, F.col("interval"), parse_bar_time("bar_time", wall_clock=True), _version(F.col("fetched_at"), F.col("fetch_id")))


def payload_bars(payloads: DataFrame) -> DataFrame:
    """Bars of all accepted JSON replies."""
    interval = F.when(F.col("function") == "TIME_SERIES_DAILY", "1d").otherwise(F.col("interval"))
    return _bars(accepted_points(payloads), interval, parse_bar_time("time", wall_clock=True),
                 _version(F.col("fetched_at"), F.col("payload_id")))


def lake_bars(objects: DataFrame) -> DataFrame:
    """Bars of all snapshot files without a bad line; the greater key and then the later line is the later version."""
    updates, _ = snapshot_updates(objects, wall_clock=True)
    return _bars(updates, F.col("timeframe"), F.col("timestamp"), _version(path=F.col("file_path"), number=F.col("line")))
