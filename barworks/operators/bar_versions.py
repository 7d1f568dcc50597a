"""What providers said about each bar, and when: versions over time and differences between two providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.schemas import OHLCV

BAR = ["symbol", "interval", "timestamp"]


def bar_history(bars: DataFrame) -> DataFrame:
    """One row per bar and unbroken run of equal values, valid from ``valid_from`` until before ``valid_to``.

    ``bars`` are in the form of :mod:`barworks.sources.exchange_bars`.  Of fetches at the same moment the
    greatest id counts.  Repeated rows are merged before the shuffle, and the versions of one bar are a small window.
    """
    values = F.struct(*OHLCV)
    stated = bars.groupBy(*BAR, F.col("version.at").alias("valid_from")) \
        .agg(F.max_by(values, F.struct("version", values)).alias("v"))
    versions = Window.partitionBy(*BAR).orderBy("valid_from")
    # A struct of NULLs isn't NULL itself, so only a bar's first version has no predecessor.
    changed = stated.withColumn("before", F.lag("v").over(versions)).where(~F.col("before").eqNullSafe(F.col("v")))
    return changed.select(*BAR, "valid_from", F.lead("valid_from").over(versions).alias("valid_to"), "v.*")


def known_at(history: DataFrame, moment: str) -> DataFrame:
    """The bars as they were known at a UTC moment, from a bar history."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).select(*BAR, *OHLCV)


def paired_bars(first: DataFrame, second: DataFrame) -> DataFrame:
    """Newest version of each bar from both providers side by side, NULL where one lacks it.

    Both are reduced in one aggregation, so they are shuffled once and not joined.
    """
    both = first.withColumn("is_first", F.lit(True)).unionByName(second.withColumn("is_first", F.lit(False)))
    values = F.struct(*OHLCV)
    order = F.struct("version", values)
    return both.groupBy(*BAR).agg(F.max_by(values, F.when(F.col("is_first"), order)).alias("first"),
                                  F.max_by(values, F.when(~F.col("is_first"), order)).alias("second"))


def differing(pairs: DataFrame) -> DataFrame:
    """Bars that both providers have, with other values."""
    return pairs.where(F.col("first").isNotNull() & F.col("second").isNotNull() & ~F.col("first").eqNullSafe(F.col("second")))


def agreement(pairs: DataFrame) -> DataFrame:
    """Per symbol and interval, how many bars each provider has, how many both have, and how far those differ."""
    common = F.col("first").isNotNull() & F.col("second").isNotNull()
    return pairs.groupBy("symbol", "interval").agg(
        F.count("first").alias("first_bars"), F.count("second").alias("second_bars"), F.count_if(common).alias("common_bars"),
        F.count_if(common & ~F.col("first").eqNullSafe(F.col("second"))).alias("differing_bars"),
        F.max(F.abs(F.col("first.close") - F.col("second.close"))).alias("max_close_diff"))
