"""Compares two bar tables by summaries, so that only weeks that differ are joined bar by bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions.times import week_bucket
from barworks.schemas import OHLCV

SERIES = ["symbol", "timeframe"]


def _weeks(bars: DataFrame, prefix: str) -> DataFrame:
    """Per series and week, the number of bars and two sums over their hashes, whatever their order."""
    row = [F.col("timestamp"), *map(F.col, OHLCV)]
    first, second = F.xxhash64(*row), F.xxhash64(F.lit("again"), *row)
    return bars.groupBy(*SERIES, week_bucket("timestamp").alias("week")).agg(
        F.count(F.lit(1)).alias(f"{prefix}_bars"), F.bit_xor(first).alias(f"{prefix}_xor"),
        F.sum(second.cast("decimal(20,0)")).alias(f"{prefix}_sum"))


def compare_weeks(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """All weeks of both tables with their numbers of bars, and whether they are the ``same``.

    Both hold one row per symbol, timeframe and timestamp.  Equal summaries of different bars have a chance below 2**-64.
    """
    a, b = _weeks(expected, "expected"), _weeks(stored, "stored")
    on = [a[c].eqNullSafe(b[c]) for c in [*SERIES, "week"]]
    joined = a.join(b, on[0] & on[1] & on[2], "full_outer")
    count = [F.coalesce(f"{p}_bars", F.lit(0)).alias(f"{p}_bars") for p in ("expected", "stored")]
    same = (F.col("expected_bars") == F.col("stored_bars")) & (F.col("expected_xor") == F.col("stored_xor")) \
        & (F.col("expected_sum") == F.col("stored_sum"))
    return joined.select(*[F.coalesce(a[c], b[c]).alias(c) for c in [*SERIES, "week"]], *count, F.coalesce(same, F.lit(False)).alias("same"))


def differences(expected: DataFrame, stored: DataFrame, weeks: DataFrame) -> DataFrame:
    """Bars that are ``missing``, ``extra`` or ``differing`` in ``stored``, from the weeks that aren't the same."""
    odd = weeks.where("not same").select(*SERIES, "week")

    def within(bars: DataFrame, side: str) -> DataFrame:
        rows = bars.select(*SERIES, "timestamp", F.struct(*OHLCV).alias(side))
        week = week_bucket("timestamp")
        return rows.join(odd, rows["symbol"].eqNullSafe(odd["symbol"]) & rows["timeframe"].eqNullSafe(odd["timeframe"])
                         & week.eqNullSafe(odd["week"]), "left_semi")

    a, b = within(expected, "expected"), within(stored, "stored")
    keys = [*SERIES, "timestamp"]
    on = [a[c].eqNullSafe(b[c]) for c in keys]
    problem = F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "extra") \
        .when(~F.col("expected").eqNullSafe(F.col("stored")), "differing")
    return a.join(b, on[0] & on[1] & on[2], "full_outer").select(
        *[F.coalesce(a[c], b[c]).alias(c) for c in keys], problem.alias("problem"), "expected.*").where("problem is not null")


def series_summary(weeks: DataFrame, found: DataFrame) -> DataFrame:
    """Per series, its bars on both sides and those missing, extra or differing."""
    totals = weeks.groupBy(*SERIES).agg(F.sum("expected_bars").alias("lake_bars"), F.sum("stored_bars").alias("stored_bars"))
    kinds = ("missing", "extra", "differing")
    wrong = found.groupBy(*SERIES).agg(*[F.count_if(F.col("problem") == k).alias(f"{k}_bars") for k in kinds])
    on = [totals[c].eqNullSafe(wrong[c]) for c in SERIES]
    counts = [F.coalesce(f"{k}_bars", F.lit(0)).alias(f"{k}_bars") for k in kinds]
    return totals.join(wrong, on[0] & on[1], "left").select(*[totals[c] for c in SERIES], "lake_bars", "stored_bars", *counts) \
        .withColumn("complete", (F.col("missing_bars") == 0) & (F.col("differing_bars") == 0))
