"""Counts, time ranges and inventories of the stored bar tables.

All of these are partial/final hash aggregations: each task pre-aggregates its
rows before the shuffle, so a hot symbol costs one row per task on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.operators.ranking import number_in_order


def table_status(bars: DataFrame) -> DataFrame:
    """Exactly one row: ``total_records`` and ``has_data``, also for an empty table."""
    return (bars.agg(F.count(F.lit(1)).alias("total_records"))
            .withColumn("has_data", F.col("total_records") > 0))


def series_counts(bars: DataFrame) -> DataFrame:
    """Rows per stored ``(symbol, timeframe)`` series."""
    return bars.groupBy("symbol", "timeframe").agg(F.count(F.lit(1)).alias("n"))


def symbol_status(bars: DataFrame) -> DataFrame:
    """Per symbol: ``n``, ``earliest_data``, ``latest_data`` and ``rank`` by count.

    The ranking is a distributed numbering of the per-symbol aggregate.
    """
    agg = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("earliest_data"),
        F.max("timestamp").alias("latest_data"))
    ranked = number_in_order(agg, [F.col("n").desc(), F.col("symbol").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def symbol_time_span(bars: DataFrame) -> DataFrame:
    """Per symbol: earliest and latest bar and the whole seconds between them."""
    agg = bars.groupBy("symbol").agg(F.min("timestamp").alias("earliest"),
                                     F.max("timestamp").alias("latest"))
    return agg.withColumn("span_seconds",
                          F.timestamp_diff("SECOND", F.col("earliest"), F.col("latest")).cast("long"))


def distinct_symbols(bars: DataFrame) -> DataFrame:
    """Distinct symbols with ``position`` 1.. in ascending binary order."""
    d = bars.select("symbol").distinct()
    return number_in_order(d, [F.col("symbol").asc()], "position").withColumn("position",
                                                                              F.col("position").cast("int"))


def _table_report(bars: DataFrame, name: str) -> DataFrame:
    per_symbol = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"))
    # Summed from the rows per symbol, whose shuffle Spark reuses, so the table is read once.
    total = per_symbol.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest")).withColumn("symbol", F.lit(None).cast("string"))
    both = per_symbol.unionByName(total)
    return both.select(
        F.lit(name).alias("table"), "symbol", "n", "earliest", "latest",
        F.timestamp_diff("SECOND", F.col("earliest"), F.col("latest")).cast("long").alias("span_seconds"),
        (F.col("n") > 0).alias("has_data"))


def data_status_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per ``(table, symbol)`` counts and time range, plus a total row per table.

    The total row has ``symbol`` NULL and exists even for an empty table.
    """
    parts = [_table_report(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def newest_rows(bars: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest rows of a table, ``position`` 1 = newest, ties by symbol."""
    from barworks.operators.ranking import newest_overall
    ties = [F.col("symbol").asc()] + ([F.col("timeframe").asc()] if "timeframe" in bars.columns else [])
    return newest_overall(bars, n, "timestamp", ties)
