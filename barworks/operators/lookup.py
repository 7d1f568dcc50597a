"""Bar requests: timeframe resolution, fetch windows and table fallbacks.

Requests are rows, so every lookup of the request API becomes one lazy plan
over all requests: literal maps for the vocabularies, semi/anti joins for the
"does this series exist" probes, and a priority search for the fallbacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.schemas import (FALLBACK_ORDER, HOURLY_CLAMPED, LABEL_TO_INTERVAL,
                              LABEL_TO_LOOKBACK, LABELS, PERIOD_TO_LABEL)


def literal_map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def resolve_timeframe_col(period: Column, timeframe: Column) -> Column:
    """A known period (``1h 1d 1w 1m``, exact) maps to its label; else the timeframe as given."""
    return F.coalesce(F.try_element_at(literal_map(PERIOD_TO_LABEL), period), timeframe)


def resolve_timeframe(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", resolve_timeframe_col(F.col("period"), F.col("timeframe"))
                           .alias("timeframe_used"))


def resolve_fetch_window(requests: DataFrame, label_col: str = "timeframe",
                         lookback_col: str | None = None) -> DataFrame:
    """Provider interval code and look-back per request; unknown labels mean daily.

    When a requested look-back column is given, hourly requests for a year or
    more (``1y 2y 5y 10y max``) are clamped to ``60d``, the longest hourly
    history the provider serves.
    """
    label = F.when(F.col(label_col).isin(*LABELS), F.col(label_col)).otherwise(F.lit("daily"))
    interval = F.element_at(literal_map(LABEL_TO_INTERVAL), label)
    default_lb = F.element_at(literal_map(LABEL_TO_LOOKBACK), label)
    if lookback_col is None:
        lookback = default_lb
    else:
        asked = F.coalesce(F.col(lookback_col), default_lb)
        lookback = F.when((label == "hourly") & asked.isin(*HOURLY_CLAMPED), F.lit("60d")).otherwise(asked)
    return requests.select("request_id", interval.alias("interval"), lookback.alias("lookback"))


def request_plan(watch: DataFrame) -> DataFrame:
    """One fetch request per watch-list symbol and stored timeframe.

    The four timeframes are a literal array exploded per symbol, so no join is
    needed to pair them.
    """
    specs = F.array(*[F.struct(F.lit(lb).alias("timeframe"),
                               F.lit(LABEL_TO_INTERVAL[lb]).alias("interval"),
                               F.lit(LABEL_TO_LOOKBACK[lb]).alias("lookback")) for lb in LABELS])
    return (watch.select("symbol", F.explode(specs).alias("s"))
            .select("symbol", "s.timeframe", "s.interval", "s.lookback"))


def filter_bars(bars: DataFrame, symbols: DataFrame, timeframe: str | None = None) -> DataFrame:
    """Bars whose symbol is in ``symbols`` (exact, case-sensitive) and, if given, of one timeframe."""
    out = bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi").select(*bars.columns)
    if timeframe is not None:
        out = out.where(F.col("timeframe") == timeframe)
    return out


def _series_keys(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", "timeframe").distinct().withColumn("_v2", F.lit(True))


def _legacy_symbols(legacy: DataFrame) -> DataFrame:
    return legacy.select("symbol").distinct().withColumn("_legacy", F.lit(True))


def resolve_sources(requests: DataFrame, bars: DataFrame, legacy: DataFrame,
                    fallback: Sequence[str] | None = FALLBACK_ORDER) -> DataFrame:
    """Per request: the timeframe whose rows answer it and where they come from.

    Candidates are the resolved timeframe, then (if ``fallback``) the fallback
    labels in order.  The resolved timeframe is answered by the timeframe table
    if its series has rows, else by the symbol's legacy rows; a fallback label
    is answered the same way.  The first answered candidate wins.  Requests no
    candidate answers get NULL ``timeframe_used`` and ``source``.
    """
    resolved = resolve_timeframe_col(F.col("period"), F.col("timeframe"))
    labels = [F.struct(F.lit(0).alias("pos"), resolved.alias("cand"))]
    for i, lb in enumerate(fallback or [], start=1):
        labels.append(F.struct(F.lit(i).alias("pos"), F.lit(lb).alias("cand")))
    cands = requests.select("request_id", "symbol", F.explode(F.array(*labels)).alias("c")) \
        .select("request_id", "symbol", "c.pos", "c.cand")
    series = _series_keys(bars).withColumnRenamed("symbol", "_s").withColumnRenamed("timeframe", "_t")
    keyed = (cands.join(series, (F.col("symbol") == F.col("_s")) & (F.col("cand") == F.col("_t")), "left")
             .drop("_s", "_t")
             .join(_legacy_symbols(legacy), "symbol", "left"))
    answered = F.when(F.col("_v2"), F.lit("v2")).when(F.col("_legacy"), F.lit("legacy"))
    best = (keyed.where(answered.isNotNull())
            .groupBy("request_id")
            .agg(F.min(F.struct("pos", F.when(F.col("_v2"), 0).otherwise(1).alias("r"),
                                F.col("cand"), answered.alias("source"))).alias("b")))
    return (requests.select("request_id", "symbol", *[c for c in ("limit_rows",) if c in requests.columns])
            .join(best, "request_id", "left")
            .select("*", F.col("b.cand").alias("timeframe_used"), F.col("b.source").alias("source"))
            .drop("b"))


def rows_for_sources(resolved: DataFrame, bars: DataFrame, legacy: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The bar rows answering each resolved request: its series, or its symbol's legacy rows."""
    v2 = (resolved.where(F.col("source") == "v2").alias("r")
          .join(bars.alias("b"), (F.col("r.symbol") == F.col("b.symbol"))
                & (F.col("r.timeframe_used") == F.col("b.timeframe")))
          .select("r.*", *[F.col(f"b.{c}") for c in columns]))
    old = (resolved.where(F.col("source") == "legacy").alias("r")
           .join(legacy.alias("l"), F.col("r.symbol") == F.col("l.symbol"))
           .select("r.*", *[F.col(f"l.{c}") for c in columns]))
    return v2.unionByName(old)


def bars_with_legacy_fallback(requests: DataFrame, bars: DataFrame, legacy: DataFrame) -> DataFrame:
    """Rows per request from the timeframe table if its series has rows, else legacy rows.

    Legacy rows are stamped with the requested timeframe; the two sources are
    never mixed within a request, and no limit is applied.
    """
    resolved = resolve_sources(requests, bars, legacy, fallback=None)
    rows = rows_for_sources(resolved, bars, legacy, ["timestamp", "open", "high", "low", "close", "volume"])
    return rows.select("request_id", "timestamp", F.col("timeframe_used").alias("timeframe"), "source",
                       "open", "high", "low", "close", "volume")


def timeframe_fallback(requests: DataFrame, bars: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per request, the resolved timeframe if it yields rows, else the first fallback that does."""
    return resolve_sources(requests, bars, legacy).select("request_id", "timeframe_used")
