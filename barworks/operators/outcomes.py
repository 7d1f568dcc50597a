"""How prices moved after an analysis: an as-of join of questions to the closes known at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hour of the day, UTC, from which a daily close is known.
CLOSES_AT = 21


def daily_closes(bars: DataFrame) -> DataFrame:
    """One close per symbol and date, with the moment it becomes known."""
    day = F.to_date("timestamp")
    found = bars.where((F.col("timeframe") == "daily") & F.col("close").isNotNull()).groupBy("symbol", day.alias("day")) \
        .agg(F.max_by("close", F.struct("timestamp", "id")).alias("close"))
    return found.select("symbol", F.timestamp_add("HOUR", F.lit(CLOSES_AT), F.col("day").cast("timestamp_ntz")).alias("at"), "close")


def known_at(prices: DataFrame, questions: DataFrame) -> DataFrame:
    """Each question (``symbol``, ``at``, ``ref``) with ``known``: the newest price at its moment, or null.

    Prices and questions are sorted together and the last price is carried on, so no pairs are made and no
    later price can count.  A symbol is cut into months, each of which starts with the last price before it.
    """
    price = F.struct(F.col("at"), F.col("close"))
    month = F.trunc(F.to_date("at"), "month").alias("month")
    events = prices.select("symbol", "at", price.alias("price"), F.lit(None).alias("ref")) \
        .unionByName(questions.select("symbol", "at", F.lit(None).cast("struct<at: timestamp_ntz, close: double>").alias("price"), "ref")) \
        .select("*", month)
    months = events.groupBy("symbol", "month").agg(F.max("price").alias("last"))
    earlier = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("symbol", "month", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # Of one moment, prices come first: what becomes known then is known.
    so_far = Window.partitionBy("symbol", "month").orderBy("at", F.col("price").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return events.join(carried, ["symbol", "month"]) \
        .select("symbol", "at", "ref", F.coalesce(F.last("price", ignorenulls=True).over(so_far), "carried").alias("known")) \
        .where("ref is not null")


def analysis_outcomes(analyses: DataFrame, bars: DataFrame, days: int = 7) -> DataFrame:
    """Per analysis and symbol, the close known when it was made, the one ``days`` later, and the change in percent.

    The later close is null until the symbol has one that becomes known then or afterwards, and if it is the first one still.
    """
    prices = daily_closes(bars)
    asked = analyses.select("id", F.explode(F.array_distinct("symbols")).alias("symbol"), "created_at").where("symbol is not null")

    def moment(later: int) -> Column:
        at = F.timestamp_add("DAY", F.lit(later), F.col("created_at"))
        return F.struct(at.alias("at"), F.struct("id", F.lit(later > 0).alias("later")).alias("ref"))

    questions = asked.select("symbol", F.inline(F.array(moment(0), moment(days))))
    newest = prices.groupBy("symbol").agg(F.max("at").alias("newest"))
    found = known_at(prices, questions).join(newest, "symbol", "left").groupBy("ref.id", "symbol").agg(
        F.max(F.when(~F.col("ref.later"), F.col("known"))).alias("base"),
        F.max(F.when(F.col("ref.later") & (F.col("newest") >= F.col("at")), F.col("known"))).alias("later"))
    later = F.when(~F.col("later.at").eqNullSafe(F.col("base.at")), F.col("later.close"))
    return found.select("id", "symbol", F.col("base.close").alias("base_close"), later.alias("later_close")) \
        .withColumn("change_pct", F.when(F.col("base_close") != 0, (F.col("later_close") / F.col("base_close") - 1) * 100))
