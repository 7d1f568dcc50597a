"""Performance of each symbol beside the market's, and the range in which the next close is likely to lie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.operators.indicators import CHUNK_ROWS, LOOKBACK, in_chunks

#: Earlier bars that a forecast needs.
LEAST_BARS = 60


def _daily(bars: DataFrame) -> DataFrame:
    return bars.where((F.col("timeframe") == "daily") & (F.col("close") > 0) & ~F.isnan("close"))


def market_index(returns: DataFrame) -> DataFrame:
    """Level of an index that moves by the mean ``return`` of all symbols each ``day``, from 1.

    Only one row per calendar day reaches the running product.
    """
    days = returns.groupBy("day").agg(F.avg("return").alias("mean"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", F.exp(F.sum(F.log1p(F.coalesce("mean", F.lit(0.0)))).over(so_far)).alias("level"))


def market_comparison(bars: DataFrame, months: tuple[int, ...] = (1, 3, 6)) -> DataFrame:
    """Change of each symbol's daily close over some months up to its newest one, and the market's between the same days.

    A day counts with its latest close.  A symbol without a close that old has no row for those months.
    """
    closes = _daily(bars).groupBy("symbol", F.to_date("timestamp").alias("day")) \
        .agg(F.max_by("close", F.struct("timestamp", "id")).alias("close"))
    series = Window.partitionBy("symbol")
    returns = closes.withColumn("return", F.col("close") / F.lag("close").over(series.orderBy("day")) - 1)
    point = F.struct("day", "close", "level")
    levels = returns.join(market_index(returns), "day").withColumn("newest", F.max("day").over(series))

    def start(m: int) -> Column:
        return F.struct(F.lit(m).alias("months"), F.max(F.when(F.col("day") <= F.add_months("newest", -m), point)).alias("a"))

    found = levels.groupBy("symbol").agg(F.max(point).alias("z"), F.array(*map(start, months)).alias("starts")) \
        .select("symbol", "z", F.inline("starts")).where(F.col("a").isNotNull())
    change, market = ((F.col(f"z.{c}") / F.col(f"a.{c}") - 1) * 100 for c in ("close", "level"))
    return found.select("symbol", "months", F.col("a.day").alias("start_date"), F.col("z.day").alias("end_date"),
                        change.alias("change_pct"), market.alias("market_pct"), (change - market).alias("excess_pct"))


def forecast_range(bars: DataFrame, probability: float = 0.8, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """For every daily bar with 60 earlier ones, the range that holds the next close with ``probability``.

    The range spans the middle of the changes over the last 199 bars of the series, so later bars never alter it.
    The k-th smallest of n past changes has a share of k / (n + 1) of all changes below it; values between two ranks are interpolated.
    """
    rows = Window.partitionBy("symbol", "_chunk").orderBy("timestamp", "id")
    recent = rows.rowsBetween(1 - LOOKBACK, 0)
    changes = in_chunks(_daily(bars).select("symbol", "timestamp", "id", "close", "volume"), ["symbol"], "timestamp", chunk_rows, ["id"]) \
        .withColumn("change", F.col("close") / F.lag("close").over(rows) - 1) \
        .select("symbol", "timestamp", "close", "_own", F.array_sort(F.collect_list("change").over(recent)).alias("past")) \
        .where(F.col("_own") & (F.size("past") >= LEAST_BARS))

    def bound(share: float) -> Column:
        rank = share * (F.size("past") + 1) - 1
        below = F.floor(rank).cast("int")
        low, high = F.get("past", below), F.get("past", below + 1)
        return F.col("close") * (1 + low + (rank - below) * (high - low))

    tail = (1 - probability) / 2
    return changes.select("symbol", "timestamp", "close", bound(tail).alias("range_low"), bound(1 - tail).alias("range_high"))
