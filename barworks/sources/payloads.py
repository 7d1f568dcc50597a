"""JSON replies of the intraday/daily price provider.

A reply is an object with ``Meta Data`` and a ``Time Series (...)`` object
keyed by exchange time (dates for daily series), each point holding string
fields ``1. open`` to ``5. volume``.  Failures carry ``Error Message`` or
``Information`` instead; ``Note`` warns about call frequency beside a valid
series.  Everything here is row-local (no shuffle): the checks over a
payload's points use higher-order functions on the parsed map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.text import json_object
from barworks.functions.times import parse_number
from barworks.operators.lookup import literal_map
from barworks.schemas import OHLCV

SERIES = "map<string,map<string,string>>"


def _parsed(body: Column) -> Column:
    return json_object(body)


def _series_key_any(top: Column) -> Column:
    """First key starting with ``Time Series`` (keys in sorted order), else NULL."""
    return F.try_element_at(F.array_sort(F.filter(F.map_keys(top), lambda k: k.startswith("Time Series"))), F.lit(1))


def _series(top: Column, key: Column) -> Column:
    return F.from_json(F.element_at(top, key), SERIES)


def _field(point: Column, name: str) -> Column:
    """Value of a point field (keys already without their ``N. `` prefix)."""
    return F.element_at(point, F.lit(name))


def _strip_prefixes(series: Column) -> Column:
    """Every point's field names without the ``N. `` prefix (``1. open`` -> ``open``)."""
    return F.transform_values(series, lambda _k, point: F.transform_keys(
        point, lambda k, _v: F.regexp_replace(k, r"^\d+\.\s*", "")))


def _point_ok(point: Column) -> Column:
    checks = [parse_number(_field(point, c)).isNotNull() for c in OHLCV]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return F.coalesce(ok, F.lit(False))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Status per payload, first failing check wins.

    ``invalid_json``, ``error`` (``Error Message``), ``information``,
    ``missing_series`` (no ``Time Series...`` key), ``empty_series``, else
    ``ok``; ``warning`` marks an ok payload with a ``Note``.  ``n_points`` and
    ``first_key`` describe the series when there is one.
    """
    top = _parsed(F.col("body"))
    key = _series_key_any(top)
    series = _series(top, key)
    size = F.when(series.isNull(), F.lit(0)).otherwise(F.size(series))
    n_points = F.when(key.isNotNull(), size)
    status = (F.when(top.isNull(), "invalid_json")
              .when(F.map_contains_key(top, "Error Message"), "error")
              .when(F.map_contains_key(top, "Information"), "information")
              .when(key.isNull(), "missing_series")
              .when(size <= 0, "empty_series")
              .otherwise("ok"))
    return payloads.select(
        "payload_id", status.alias("status"),
        ((status == "ok") & F.map_contains_key(top, "Note")).alias("warning"),
        n_points.cast("int").alias("n_points"),
        F.array_min(F.map_keys(series)).alias("first_key"))


def _expected_key(function: Column, interval: Column) -> Column:
    return F.when(function == "TIME_SERIES_DAILY", F.lit("Time Series (Daily)")) \
        .otherwise(F.concat(F.lit("Time Series ("), interval, F.lit(")")))


def _points(payloads: DataFrame, key: Column) -> DataFrame:
    """Parse each body once, pick the series under ``key``, and check all of its points."""
    staged = payloads.withColumn("_top", _parsed(F.col("body")))
    staged = staged.withColumn("_series", _strip_prefixes(F.from_json(F.element_at(F.col("_top"), key), SERIES)))
    return staged.withColumn("_all_ok", F.forall(F.map_values(F.col("_series")), _point_ok))


def _bar_columns(point: Column) -> list[Column]:
    return [parse_number(_field(point, c)).alias(c) for c in OHLCV]


def parse_series(payloads: DataFrame, function: str) -> DataFrame:
    """One bar per point of each payload of ``function`` whose whole series parses.

    One value that is not a number voids its payload; unparseable bodies give
    no rows.  The point key is exchange time as written (a date means
    midnight).
    """
    sel = payloads.where(F.col("function") == function)
    key = _expected_key(F.col("function"), F.col("interval"))
    staged = _points(sel, key).where(F.col("_series").isNotNull() & F.col("_all_ok"))
    pts = staged.select("payload_id", "symbol", "interval", F.explode("_series").alias("k", "p"))
    return pts.select("payload_id", "symbol", "interval", F.col("k").try_cast("timestamp_ntz").alias("timestamp"),
                      *_bar_columns(F.col("p")))


def parse_intraday_json(payloads: DataFrame) -> DataFrame:
    return parse_series(payloads, "TIME_SERIES_INTRADAY")


def parse_daily_json(payloads: DataFrame) -> DataFrame:
    return parse_series(payloads, "TIME_SERIES_DAILY").drop("interval")


def _with_reason(payloads: DataFrame) -> DataFrame:
    """Parsed payloads with ``_reason``, the first check that rejects them (NULL if accepted)."""
    key = _expected_key(F.col("function"), F.col("interval"))
    top = F.col("_top")
    reason = (F.when(top.isNull(), "invalid_json")
              .when(F.map_contains_key(top, "Error Message"), "error")
              .when(F.map_contains_key(top, "Information"), "information")
              .when(~F.map_contains_key(top, key) | F.col("_series").isNull(), "missing_series")
              .when(F.size("_series") <= 0, "empty_series")
              .when(~F.col("_all_ok"), "bad_value"))
    return _points(payloads, key).withColumn("_reason", reason)


def ingest_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payloads into accepted bar rows and a quarantine of rejected payloads.

    Rejection reasons, first match wins: ``invalid_json``, ``error``,
    ``information``, ``missing_series`` (no ``Time Series (Daily)`` /
    ``Time Series (<interval>)`` key for the payload's function),
    ``empty_series``, ``bad_value``.  Accepted rows carry ``warning`` =
    ``note`` when the reply had a ``Note``.
    """
    staged = _with_reason(payloads)
    top = F.col("_top")
    quarantine = staged.where(F.col("_reason").isNotNull()).select("payload_id", F.col("_reason").alias("reason"))
    good = staged.where(F.col("_reason").isNull())
    rows = good.select("payload_id", "symbol", "interval",
                       F.when(F.map_contains_key(top, "Note"), F.lit("note")).alias("warning"),
                       F.explode("_series").alias("k", "p"))
    accepted = rows.select("payload_id", "symbol", "interval",
                           F.col("k").try_cast("timestamp_ntz").alias("timestamp"),
                           *_bar_columns(F.col("p")), "warning")
    return accepted, quarantine


def accepted_points(payloads: DataFrame) -> DataFrame:
    """Points of accepted payloads with their ``time`` as written and all that identifies the payload."""
    good = _with_reason(payloads).where(F.col("_reason").isNull())
    points = good.select("payload_id", "fetched_at", "function", "symbol", "interval", F.explode("_series").alias("time", "p"))
    return points.select("payload_id", "fetched_at", "function", "symbol", "interval", "time", *_bar_columns(F.col("p")))


#: Interval code and look-back of the history provider for each intraday interval.
REFETCH = {"1min": ("1m", "1d"), "5min": ("5m", "5d"), "15min": ("15m", "5d"), "30min": ("30m", "5d")}


def refetch_plan(payloads: DataFrame) -> DataFrame:
    """One history fetch per symbol, function and interval whose newest payload was rejected.

    Other intraday intervals, NULL included, are fetched hourly.  Each task
    hands on one body per group, and only the newest bodies are parsed.
    """
    newest = payloads.groupBy("symbol", "function", "interval").agg(
        F.max_by(F.struct("payload_id", "body"), F.struct("fetched_at", "payload_id")).alias("p"))
    rejected = _with_reason(newest.select("symbol", "function", "interval", "p.*")).where(F.col("_reason").isNotNull())
    daily = F.col("function") == "TIME_SERIES_DAILY"

    def window(part: int, day: str, hour: str) -> Column:
        known = literal_map({interval: codes[part] for interval, codes in REFETCH.items()})
        return F.when(daily, day).otherwise(F.coalesce(F.try_element_at(known, F.col("interval")), F.lit(hour)))

    return rejected.select("payload_id", "symbol", F.col("_reason").alias("reason"),
                           window(0, "1d", "1h").alias("provider_interval"), window(1, "1y", "60d").alias("lookback"))
