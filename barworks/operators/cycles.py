"""Rising and falling phases of every series.

A phase turns once the close has moved a fifth away from its extreme.  Finding the turns needs the closes in
order, but not all of them: within a run of bars that span less than such a move, only the first
highest and the first lowest can matter, whatever came before.  Every month of a series is cut into such runs
by its own task, so what is left to walk through depends on how far prices moved, not on how many bars there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES = ["symbol", "timeframe"]
#: Quotients to the lowest and highest close at which a phase turns.
RISE, FALL = 1.2, 0.8


def _further(x: Column, old: Column, up: bool) -> Column:
    return F.when(x["close"] > old["close"] if up else x["close"] < old["close"], x).otherwise(old)


def _narrow_runs(bars: Column) -> Column:
    """The first highest and first lowest bar of each run that spans less than a turn."""
    start = F.struct(bars[0].alias("high"), bars[0].alias("low"), F.slice(bars, 1, 0).alias("done"))

    def step(s: Column, x: Column) -> Column:
        high, low = _further(x, s["high"], True), _further(x, s["low"], False)
        narrow = (high["close"] / low["close"] < RISE) & (low["close"] / high["close"] > FALL)
        return F.when(narrow, F.struct(high.alias("high"), low.alias("low"), s["done"].alias("done"))).otherwise(
            F.struct(x.alias("high"), x.alias("low"), F.concat(s["done"], F.array(s["high"], s["low"])).alias("done")))

    return F.aggregate(bars, start, step, lambda s: F.concat(s["done"], F.array(s["high"], s["low"])))


def _turns(bars: Column) -> Column:
    """Bars at which phases start, then the extreme so far; ``up`` says which way the last phase runs."""
    start = F.struct(bars[0].alias("high"), bars[0].alias("low"), F.lit(None).cast("boolean").alias("up"), F.slice(bars, 1, 0).alias("turns"))

    def step(s: Column, x: Column) -> Column:
        high, low = _further(x, s["high"], True), _further(x, s["low"], False)
        rises = F.coalesce(~s["up"], F.lit(True)) & (x["close"] / low["close"] >= RISE)
        falls = F.coalesce(s["up"], F.lit(True)) & (x["close"] / high["close"] <= FALL)
        turned = F.struct(x.alias("high"), x.alias("low"), rises.alias("up"),
                          F.array_append(s["turns"], F.when(rises, low).otherwise(high)).alias("turns"))
        return F.when(rises | falls, turned).otherwise(
            F.struct(high.alias("high"), low.alias("low"), s["up"].alias("up"), s["turns"].alias("turns")))

    return F.aggregate(bars, start, step, lambda s: F.struct(
        s["up"].alias("up"), F.array_append(s["turns"], F.when(s["up"], s["high"]).otherwise(s["low"])).alias("turns")))


def price_cycles(bars: DataFrame) -> DataFrame:
    """One row per phase; the last one of a series isn't ``confirmed`` and ends at its extreme so far.

    Closes that are missing or not above zero are left out.  Series that never moved by a fifth have no rows.
    """
    bar = F.struct("timestamp", "id", "close")
    known = bars.where((F.col("close") > 0) & ~F.isnan("close"))
    months = known.groupBy(*SERIES, F.trunc(F.to_date("timestamp"), "month").alias("month")) \
        .agg(F.array_sort(F.collect_list(bar)).alias("bars"))
    runs = months.select(*SERIES, F.explode(_narrow_runs(F.col("bars"))).alias("bar"))
    series = runs.groupBy(*SERIES).agg(F.array_sort(F.collect_set("bar")).alias("bars"))
    found = series.select(*SERIES, _turns(F.col("bars")).alias("t")).where(F.col("t.up").isNotNull())
    last = F.size("t.turns") - 1
    phases = found.select(*SERIES, F.col("t.up").alias("up"), last.alias("last"), F.col("t.turns").alias("turns"),
                          F.explode(F.sequence(F.lit(1), last)).alias("n"))
    begin, end = F.get("turns", F.col("n") - 1), F.get("turns", F.col("n"))
    # Phases alternate, so the direction follows from the distance to the last one.
    up = F.col("up") == ((F.col("last") - F.col("n")) % 2 == 0)
    return phases.select(*SERIES, begin["timestamp"].alias("started_at"), end["timestamp"].alias("ended_at"),
                         F.when(up, "up").otherwise("down").alias("direction"), begin["close"].alias("start_close"),
                         end["close"].alias("end_close"), ((end["close"] / begin["close"] - 1) * 100).alias("change_pct"),
                         (F.col("n") < F.col("last")).alias("confirmed"))
