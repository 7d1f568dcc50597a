"""Checks of stored bar series: bars that are missing and series that are no longer updated.

Bars start in exchange time (UTC-05:00 all year): hourly ones at 09:30 to
15:30 on weekdays, daily ones on each weekday, weekly ones on Mondays and
monthly ones on the first, the last three at midnight.  All of these fall on
the same date in UTC.  There are no holidays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.times import minute_bucket
from barworks.operators.lookup import literal_map
from barworks.schemas import LABEL_TO_INTERVAL, LABELS

LABEL_OF = {**{label: label for label in LABELS}, **{code: label for label, code in LABEL_TO_INTERVAL.items()}}
#: Minutes after 00:00 UTC at which bars start.
HOURLY_STARTS = [14 * 60 + 30 + 60 * h for h in range(7)]
MIDNIGHT = 5 * 60


def _at(day: Column, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz"))


def bar_starts(label: Column, first: Column, last: Column) -> Column:
    """Array of the UTC starts of all bars of a timeframe from date ``first`` to date ``last``."""
    weekday = {"hourly": lambda d: F.weekday(d) < 5, "daily": lambda d: F.weekday(d) < 5,
               "weekly": lambda d: F.weekday(d) == 0, "monthly": lambda d: F.dayofmonth(d) == 1}
    days = F.filter(F.sequence(first, last), lambda d: F.coalesce(
        *[F.when(label == name, due(d)) for name, due in weekday.items()], F.lit(False)))
    minutes = F.when(label == "hourly", F.array(*map(F.lit, HOURLY_STARTS))).otherwise(F.array(F.lit(MIDNIGHT)))
    return F.flatten(F.transform(days, lambda d: F.transform(minutes, lambda m: _at(d, m))))


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Expected bars between the oldest and newest of each series that are not stored.

    An hourly bar is stored if a row has exactly its start; a longer one if a
    row has its UTC date.  Series of other timeframes are not checked.  Both
    sides of the join are keyed by bar start, so a long series spreads over all tasks.
    """
    label = F.try_element_at(literal_map(LABEL_OF), F.col("timeframe"))
    known = bars.where(label.isNotNull() & F.col("timestamp").isNotNull())
    slot = F.when(label == "hourly", F.col("timestamp")).otherwise(_at(F.to_date("timestamp"), F.lit(MIDNIGHT)))
    stored = known.select("symbol", "timeframe", slot.alias("expected_at"))
    spans = known.groupBy("symbol", "timeframe").agg(F.min("timestamp").alias("oldest"),
                                                     F.max("timestamp").alias("newest"))
    due = spans.select("symbol", "timeframe", "oldest", "newest",
                       F.explode(bar_starts(label, F.to_date("oldest"), F.to_date("newest"))).alias("expected_at")) \
        .where(F.col("expected_at").between(F.col("oldest"), F.col("newest")))
    d, s = due.alias("d"), stored.alias("s")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("symbol", "timeframe", "expected_at")]
    return d.join(s, same, "left_anti").select("symbol", "timeframe", "expected_at")


def stale_series(watch: DataFrame, bars: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per watch-list symbol and timeframe, the newest stored bar and whether the hourly refresh missed a later one.

    ``as_of`` is a UTC time; by default the newest ``created_at``.  ``expected``
    is the latest bar start up to the full hour before it.  Series
    without bars are stale.  Daily and longer bars are compared by date.
    """
    if as_of is None:
        as_of = bars.agg(F.max("created_at").cast("string")).first()[0]
    now = F.lit(as_of).cast("timestamp_ntz")
    last_run = minute_bucket(now, 60)
    newest = bars.where(F.col("timeframe").isin(LABELS)).groupBy("symbol", "timeframe") \
        .agg(F.max("timestamp").alias("newest"))
    series = watch.select("symbol").distinct() \
        .withColumn("timeframe", F.explode(F.array(*map(F.lit, LABELS))))
    # The longest gap between two starts is a month of 31 days.
    starts = bar_starts(F.col("timeframe"), F.date_sub(F.to_date(last_run), 31), F.to_date(last_run))
    expected = F.array_max(F.filter(starts, lambda t: t <= last_run))
    late = F.when(F.col("timeframe") == "hourly", F.col("newest") < F.col("expected")) \
        .otherwise(F.to_date("newest") < F.to_date("expected"))
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("newest"), now) / 1_000_000).cast("long")
    return series.join(newest, ["symbol", "timeframe"], "left").withColumn("expected", expected).select(
        "symbol", "timeframe", "newest", "expected", age.alias("age_seconds"),
        (F.col("newest").isNull() | F.coalesce(late, F.lit(False))).alias("stale"))
