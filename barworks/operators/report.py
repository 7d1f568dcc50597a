"""Newest technical figures of every series: averages, RSI, MACD, support and resistance.

Smoothed figures depend on all earlier bars, ``S = S + a * (x - S)``.  A step is a
linear map of the state, and so is any run of steps.  Every month of a series is therefore
reduced on its own, by many tasks at once, to what it does to any state before it;
then the few months of each series are applied in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.schemas import OHLCV

FAST, SLOW, SIGNAL, STRENGTH = 2 / 13, 2 / 27, 2 / 10, 1 / 14
#: Fewest changes of close for a relative strength.
LEAST_CHANGES = 14
#: Bars that support and resistance look at.
RANGE_BARS = 20
SERIES = ["symbol", "timeframe"]


def _step(old: Column, x: Column, rate: float) -> Column:
    return old + rate * (x - old)


def _struct(**values: Column) -> Column:
    return F.struct(*[v.cast("double").alias(k) for k, v in values.items()])


def _reduced_month(closes: Column) -> Column:
    """What the closes of a month do to any state before them.

    ``fast`` and ``slow`` and ``signal`` start from zero.  What was there before is multiplied by ``keep_…``;
    ``fast_in_signal`` and ``slow_in_signal`` say how much of the old averages ends up in the signal.
    ``rise`` and ``fall`` cover the changes within the month.
    """
    zero, one = F.lit(0.0), F.lit(1.0)
    start = _struct(last=closes[0], fast=zero, slow=zero, signal=zero, keep_fast=one, keep_slow=one, keep_signal=one,
                    fast_in_signal=zero, slow_in_signal=zero)

    def step(s: Column, x: Column) -> Column:
        fast, slow = _step(s["fast"], x, FAST), _step(s["slow"], x, SLOW)
        keep_fast, keep_slow = s["keep_fast"] * (1 - FAST), s["keep_slow"] * (1 - SLOW)
        return _struct(last=x, fast=fast, slow=slow, signal=_step(s["signal"], fast - slow, SIGNAL), keep_fast=keep_fast,
                       keep_slow=keep_slow, keep_signal=s["keep_signal"] * (1 - SIGNAL),
                       fast_in_signal=_step(s["fast_in_signal"], keep_fast, SIGNAL),
                       slow_in_signal=_step(s["slow_in_signal"], keep_slow, SIGNAL))

    def change(s: Column, x: Column) -> Column:
        return _struct(last=x, rise=_step(s["rise"], F.greatest(x - s["last"], zero), STRENGTH),
                       fall=_step(s["fall"], F.greatest(s["last"] - x, zero), STRENGTH), keep=s["keep"] * (1 - STRENGTH))

    later = F.slice(closes, 2, F.greatest(F.size(closes) - 1, F.lit(0)))
    return F.struct(closes[0].alias("first"), F.get(closes, F.lit(1)).alias("second"), F.size(closes).cast("double").alias("n"), F.aggregate(closes, start, step).alias("trend"),
                    F.aggregate(later, _struct(last=closes[0], rise=zero, fall=zero, keep=one), change).alias("changes"))


def _after_all(months: Column) -> Column:
    """State after all months in order.  The first close starts both averages, its successor the changes."""
    first = months[0]["first"]
    start = _struct(last=first, n=F.lit(0), fast=first, slow=first, signal=F.lit(0.0), rise=F.lit(0.0), fall=F.lit(0.0))

    def apply(s: Column, m: Column) -> Column:
        t, c = m["trend"], m["changes"]

        def moved(up: bool) -> Column:
            # The change into the month comes first.  The first change of all starts the average.
            into, within = m["first"] - s["last"], F.coalesce(m["second"] - m["first"], F.lit(0.0))
            into, within = (F.greatest(x if up else -x, F.lit(0.0)) for x in (into, within))
            return F.when(s["n"] == 0, within).when(s["n"] == 1, into).otherwise(_step(s["rise" if up else "fall"], into, STRENGTH))

        return _struct(
            last=t["last"], n=s["n"] + m["n"], fast=s["fast"] * t["keep_fast"] + t["fast"], slow=s["slow"] * t["keep_slow"] + t["slow"],
            signal=s["signal"] * t["keep_signal"] + s["fast"] * t["fast_in_signal"] - s["slow"] * t["slow_in_signal"] + t["signal"],
            rise=moved(True) * c["keep"] + c["rise"], fall=moved(False) * c["keep"] + c["fall"])

    return F.aggregate(months, start, apply)


def smoothed_figures(bars: DataFrame) -> DataFrame:
    """``rsi_14``, ``macd`` and ``macd_signal`` after the newest bar of each series; closes must be known."""
    month = F.struct(*SERIES, F.trunc(F.to_date("timestamp"), "month").alias("month"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("timestamp", "id", "close"))), lambda r: r["close"])
    months = bars.groupBy(month.alias("m")).agg(ordered.alias("closes")).select("m", _reduced_month(F.col("closes")).alias("r"))
    whole = F.transform(F.array_sort(F.collect_list(F.struct(F.col("m.month").alias("month"), "r"))), lambda x: x["r"])
    state = months.groupBy(*[F.col(f"m.{c}").alias(c) for c in SERIES]).agg(whole.alias("months")) \
        .select(*SERIES, _after_all(F.col("months")).alias("s"))
    moved = F.col("s.rise") + F.col("s.fall")
    return state.select(*SERIES, F.when((F.col("s.n") > LEAST_CHANGES) & (moved > 0), 100 * F.col("s.rise") / moved).alias("rsi_14"),
                        (F.col("s.fast") - F.col("s.slow")).alias("macd"), F.col("s.signal").alias("macd_signal"))


def technical_report(bars: DataFrame) -> DataFrame:
    """One row per series, for its newest bar with a close.

    Averages need all their closes.  ``support`` and ``resistance`` are the lowest low and highest high
    of the newest 20 bars.  The relative strength needs 14 changes, and one that isn't zero.
    """
    known = bars.where(F.col("close").isNotNull() & ~F.isnan("close")).select(*SERIES, "timestamp", "id", *OHLCV)
    newest = Window.partitionBy(*SERIES).orderBy(F.col("timestamp").desc(), F.col("id").desc())
    top = known.withColumn("back", F.row_number().over(newest)).where("back <= 200")

    def average(n: int) -> Column:
        within = F.when(F.col("back") <= n, F.col("close"))
        return F.when(F.count(within) == n, F.avg(within)).alias(f"sma_{n}")

    recent = F.col("back") <= RANGE_BARS
    levels = top.groupBy(*SERIES).agg(
        *[F.max(F.when(F.col("back") == 1, F.col(c))).alias(c) for c in ("timestamp", "close")], *map(average, (20, 50, 200)),
        F.min(F.when(recent, F.col("low"))).alias("support"), F.max(F.when(recent, F.col("high"))).alias("resistance"))
    smooth = smoothed_figures(known)
    on = reduce(lambda a, b: a & b, [levels[c].eqNullSafe(smooth[c]) for c in SERIES])
    return levels.join(smooth, on).select(*[levels[c] for c in SERIES], "timestamp", "close", "sma_20", "sma_50", "sma_200", "rsi_14",
                                          "macd", "macd_signal", "support", "resistance")
