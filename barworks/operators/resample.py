"""Resampling of fine bars into coarser grains.

Bars are first summed up in windows of five minutes.  Every grain is made of
whole such windows, so only these are copied to the grains and aggregated
again; a hot symbol spreads over its many buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions.times import day_bucket, minute_bucket, month_bucket, week_bucket

# Output grains, named by the provider's interval codes.
GRAINS = ["5m", "15m", "30m", "1h", "1d", "1wk", "1mo"]


def _bucket(grain: str, ts):
    if grain.endswith("m") and grain != "1mo":
        return minute_bucket(ts, int(grain[:-1]))
    return {"1h": lambda t: minute_bucket(t, 60), "1d": day_bucket,
            "1wk": week_bucket, "1mo": month_bucket}[grain](ts)


def resample_bars(bars: DataFrame, grains=GRAINS, keys=("symbol",)) -> DataFrame:
    """OHLCV per ``(symbol, grain, bucket)``: first open, last close, max high, min low, summed volume.

    ``n`` counts the input bars of the bucket; NaN or NULL volume adds 0.
    """
    first = bars.groupBy(*keys, minute_bucket("timestamp", 5).alias("five")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum(F.coalesce(F.nanvl(F.col("volume"), F.lit(0.0)), F.lit(0.0))).alias("volume"),
        F.count(F.lit(1)).alias("n"))
    buckets = F.array(*[F.struct(F.lit(g).alias("grain"), _bucket(g, F.col("five")).alias("bucket")) for g in grains])
    return first.withColumn("g", F.explode(buckets)) \
        .groupBy(*keys, F.col("g.grain").alias("grain"), F.col("g.bucket").alias("bucket")).agg(
            F.min_by("open", "first").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "last").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("n").alias("n"))
