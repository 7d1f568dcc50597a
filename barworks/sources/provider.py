"""Provider history rows: normalising, conforming, de-duplicating and fetching.

A fetch returns every bar of its look-back, so successive fetches overlap and
a bar appears once per fetch; a retried fetch repeats its rows exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from barworks.session import ship_library

from barworks.functions.times import nan_to_null, parse_bar_time
from barworks.schemas import INDICATORS, OHLCV


def normalize_history(raw: DataFrame, time_col: str = "bar_time", wall_clock: bool = False) -> DataFrame:
    """Provider rows in the bar schema: parsed UTC ``timestamp``, ``timeframe`` = interval code.

    Prices and volume have NaN turned into NULL; dividends, splits and other
    provider columns are dropped.  Repeated rows are kept.
    """
    return raw.select(
        "fetch_id", "fetched_at", "symbol", F.col("interval").alias("timeframe"),
        parse_bar_time(time_col, wall_clock).alias("timestamp"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in OHLCV])


def conform_bars(raw: DataFrame, time_col: str = "bar_time", timeframe_col: str = "interval",
                 wall_clock: bool = False, strict: bool = False) -> DataFrame:
    """Conform raw bar rows to the stored bar schema.

    Known columns only; the time is parsed; prices, volume and indicators are
    cast to double with NaN as NULL; columns missing from the input are NULL.
    With ``strict`` a missing price column is an error instead.
    """
    present = set(raw.columns)
    if strict:
        missing = [c for c in OHLCV if c not in present]
        if missing:
            raise ValueError(f"bar rows lack required columns: {missing}")

    def num(c: str):
        if c in present:
            return nan_to_null(F.col(c).cast("double")).alias(c)
        return F.lit(None).cast("double").alias(c)

    return raw.select(
        F.col("symbol"), F.col(timeframe_col).alias("timeframe"),
        parse_bar_time(time_col, wall_clock).alias("timestamp"),
        *[num(c) for c in OHLCV + INDICATORS])


def dedupe_provider_bars(raw: DataFrame, wall_clock: bool = False) -> DataFrame:
    """One row per ``(symbol, interval, timestamp)``: the version of the latest fetch.

    Ties on ``fetched_at`` go to the larger ``fetch_id``.  ``versions`` counts
    distinct fetches holding the bar; ``revised`` says whether their OHLCV
    differ (NaN equals NaN).  It is one partial/final aggregation: each task
    reduces its rows per key before the shuffle.
    """
    keyed = raw.select("symbol", "interval", parse_bar_time("bar_time", wall_clock).alias("timestamp"),
                       "fetched_at", "fetch_id", *OHLCV)
    values = F.struct(*[F.col(c) for c in OHLCV])
    agg = keyed.groupBy("symbol", "interval", "timestamp").agg(
        F.max_by(F.struct(*[F.col(c) for c in OHLCV], F.col("fetch_id")),
                 F.struct("fetched_at", "fetch_id")).alias("w"),
        F.count_distinct("fetch_id").alias("versions"),
        F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    return agg.select("symbol", "interval", "timestamp", *[F.col(f"w.{c}").alias(c) for c in OHLCV],
                      F.col("w.fetch_id").alias("fetch_id"), "versions",
                      (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("revised"))


def latest_versions(bars: DataFrame, keys=("symbol", "timeframe", "timestamp"),
                    order=("fetched_at", "fetch_id")) -> DataFrame:
    """Keep, per key, the row of the newest fetch (one partial/final aggregation)."""
    others = [c for c in bars.columns if c not in keys]
    agg = bars.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]),
                                           F.struct(*[F.col(c) for c in order])).alias("w"))
    return agg.select(*keys, *[F.col(f"w.{c}").alias(c) for c in others])


FETCH_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("bar_time", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in OHLCV],
    T.StructField("error", T.StringType()),
])


def fetch_bars(requests: DataFrame, fetcher: Callable[[str, str, str], pd.DataFrame],
               partitions: int | None = None) -> DataFrame:
    """Fetch bars for each ``(symbol, interval, lookback)`` request with a caller's client.

    ``fetcher(symbol, interval, lookback)`` returns a pandas frame with
    ``Date`` or ``Datetime`` and ``Open High Low Close Volume`` columns.  Work
    is spread over ``partitions`` tasks; a request whose fetch fails becomes a
    single row with ``error`` set, and empty results are dropped.  External
    calls may repeat when a task is retried, so materialise the result once
    before using it twice.
    """
    ship_library(requests.sparkSession)
    reqs = requests.select("symbol", "interval", "lookback")
    if partitions:
        reqs = reqs.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = [f.name for f in FETCH_SCHEMA.fields]
        for batch in batches:
            out = []
            for sym, interval, lookback in zip(batch["symbol"], batch["interval"], batch["lookback"]):
                try:
                    got = fetcher(sym, interval, lookback)
                except Exception as exc:
                    out.append(pd.DataFrame([{"symbol": sym, "interval": interval, "error": str(exc)}]))
                    continue
                if got is None or len(got) == 0:
                    continue
                got = got.reset_index() if "Date" not in got.columns and "Datetime" not in got.columns else got
                tcol = "Datetime" if "Datetime" in got.columns else "Date"
                frame = pd.DataFrame({
                    "symbol": sym, "interval": interval,
                    "bar_time": got[tcol].astype(str),
                    **{c: pd.to_numeric(got[c.capitalize()], errors="coerce") for c in OHLCV},
                })
                frame["error"] = None
                out.append(frame)
            if out:
                frame = pd.concat(out, ignore_index=True).reindex(columns=cols)
                for c in OHLCV:
                    frame[c] = pd.to_numeric(frame[c], errors="coerce").astype("float64")
                for c in ("symbol", "interval", "bar_time", "error"):
                    frame[c] = frame[c].astype(object).where(frame[c].notna(), None)
                yield frame

    return reqs.mapInPandas(run, FETCH_SCHEMA)


def fetch_from_archive(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Serve fetch requests from recorded provider replies instead of the network.

    Each ``(symbol, interval)`` request gets the rows of the newest recorded
    fetch for it (retried copies once); requests with nothing recorded are
    dropped, as empty provider results are.
    """
    latest = archive.groupBy("symbol", "interval").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    chosen = requests.select("symbol", "interval", "lookback").join(latest, ["symbol", "interval"])
    rows = archive.join(chosen.select("fetch_id", "lookback"), "fetch_id").dropDuplicates(["fetch_id", "bar_time"])
    return rows.select("symbol", "interval", "lookback", "fetch_id", "fetched_at", "bar_time", *OHLCV)


def revision_report(raw: DataFrame, wall_clock: bool = False) -> DataFrame:
    """Per fetch: how many of its bars the next fetch of the same bar returned differently.

    Versions of a bar ``(symbol, interval, time)`` are ordered by fetch time
    (ties: fetch id); a bar of a fetch counts as revised when the next version
    has different OHLCV (NaN equal to NaN).  ``max_close_change`` is the largest
    absolute change of close to the next version.  A retried fetch's repeated
    rows count once; a fetch's symbol is reported in its smallest spelling.  Each bar's versions form one small window partition.
    """
    rows = raw.dropDuplicates(["fetch_id", "bar_time"]).select(
        "fetch_id", "fetched_at", "symbol", "interval", parse_bar_time("bar_time", wall_clock).alias("timestamp"),
        F.struct(*[F.col(c) for c in OHLCV]).alias("v"), F.col("close"))
    w = Window.partitionBy("symbol", "interval", "timestamp").orderBy("fetched_at", "fetch_id")
    nxt = rows.withColumn("_next_v", F.lead("v").over(w)).withColumn("_next_close", F.lead("close").over(w))
    revised = F.col("_next_v").isNotNull() & ~F.col("_next_v").eqNullSafe(F.col("v"))
    change = F.abs(F.col("_next_close") - F.col("close"))
    return nxt.groupBy("fetch_id").agg(
        F.min("symbol").alias("symbol"), F.min("interval").alias("interval"),
        F.count(F.lit(1)).alias("bars"),
        F.sum(F.when(revised, 1).otherwise(0)).cast("long").alias("revised"),
        F.max(F.when(revised & ~F.isnan(change), change)).alias("max_close_change"))
