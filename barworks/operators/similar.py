"""Periods whose returns ran most like the newest ones of chosen symbols, over all series and exactly.

Two windows differ at least as much as their means and spreads do.  That bound costs a few sums
per window, so the few windows with the least bounds are measured first, and whatever has a greater bound than the
worst of those can't be among the nearest and is never compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.operators.indicators import CHUNK_ROWS, add_indicators, in_chunks
from barworks.session import scratch_path

#: Bars of a window.
LENGTH = 20
#: Room for rounding errors of the bound.
SLACK = 1e-9


def return_windows(bars: DataFrame, length: int = LENGTH, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every run of ``length`` neighbouring bars of a symbol with all returns known.

    ``symbol``, ``start``, ``end``, ``last_id``, the ``returns`` oldest first, and their ``mean`` and ``spread``
    (population standard deviation).
    """
    rated = add_indicators(bars, ["symbol"], columns=["daily_return"], chunk_rows=chunk_rows, ties=["id"])
    rows = Window.partitionBy("symbol", "_chunk").orderBy("timestamp", "id")
    run = rows.rowsBetween(1 - length, 0)
    out = in_chunks(rated, ["symbol"], "timestamp", chunk_rows, ["id"]).select(
        "_own", "symbol", F.first("timestamp").over(run).alias("start"), F.col("timestamp").alias("end"), F.col("id").alias("last_id"),
        F.collect_list("daily_return").over(run).alias("returns"))
    total = F.aggregate("returns", F.lit(0.0), lambda s, x: s + x)
    out = out.where(F.col("_own") & (F.size("returns") == length)).drop("_own").withColumn("mean", total / length)
    squares = F.aggregate("returns", F.lit(0.0), lambda s, x: s + (x - F.col("mean")) * (x - F.col("mean")))
    return out.withColumn("spread", F.sqrt(squares / length))


def _distance(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))


def similar_periods(bars: DataFrame, symbols: DataFrame, count: int = 5, length: int = LENGTH, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """For each of the ``symbols``, the ``count`` windows of any symbol nearest to its newest one.

    Only windows that end before that one begins count.  Ties go to the smaller symbol, then to the earlier end.
    ``symbols`` is a short list: its newest windows travel to every task.
    """
    path = scratch_path(bars.sparkSession, "return-windows")
    return_windows(bars, length, chunk_rows).write.parquet(path)
    windows = bars.sparkSession.read.parquet(path)
    newest = windows.join(F.broadcast(symbols.select("symbol").distinct()), "symbol", "left_semi").groupBy("symbol").agg(
        F.max_by(F.struct("start", "returns", "mean", "spread"), F.struct("end", "last_id")).alias("own"))
    pairs = windows.select(F.col("symbol").alias("match_symbol"), F.col("end").alias("match_end"), "last_id", "returns", "mean", "spread") \
        .join(F.broadcast(newest), F.col("match_end") < F.col("own.start"))
    apart = [(F.col(c) - F.col(f"own.{c}")) * (F.col(c) - F.col(f"own.{c}")) for c in ("mean", "spread")]
    bound = F.sqrt(length * reduce(lambda a, b: a + b, apart)) * (1 - SLACK) - SLACK
    distance = _distance(F.col("returns"), F.col("own.returns"))
    bounded = pairs.withColumn("bound", bound)
    # Any few windows give a valid limit; those with the least bounds give a low one.
    first = bounded.withColumn("r", F.row_number().over(Window.partitionBy("symbol").orderBy("bound"))).where(F.col("r") <= count)
    limits = first.groupBy("symbol").agg(F.when(F.count(F.lit(1)) == count, F.max(distance)).alias("limit"))
    near = bounded.join(F.broadcast(limits), "symbol").where(F.col("limit").isNull() | (F.col("bound") <= F.col("limit")))
    order = Window.partitionBy("symbol").orderBy("distance", "match_symbol", "match_end", "last_id")
    return near.select("symbol", "match_symbol", "match_end", "last_id", distance.alias("distance")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count) \
        .select("symbol", "rank", "match_symbol", "match_end", "distance")
