"""Fills gaps of stored series with bars that some source already holds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.operators.health import LABEL_OF, bar_gaps
from barworks.operators.lookup import literal_map
from barworks.operators.ranking import number_in_order
from barworks.schemas import OHLCV
from barworks.session import scratch_path
from barworks.sources.store import Store

FILLED = "filled_bars"
KEY = ["symbol", "timeframe", "timestamp"]
STORED_SCHEMA = "id BIGINT, symbol STRING, timeframe STRING, timestamp TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, " \
                "close DOUBLE, volume DOUBLE, created_at TIMESTAMP_NTZ"
#: Hours from exchange time to UTC.
OFFSET = 5


def _slot(symbol: Column, timeframe: Column, exchange_time: Column) -> Column:
    """What a bar and a gap must share: hourly bars the exact time, longer ones the date."""
    label = F.try_element_at(literal_map(LABEL_OF), timeframe)
    start = F.when(label == "hourly", exchange_time).otherwise(F.to_date(exchange_time).cast("timestamp_ntz"))
    return F.struct(F.upper(symbol).alias("symbol"), label.alias("label"), start.alias("start"))


def find_bars(gaps: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Each gap with the newest bar of the first source that has one with a close, or NULLs.

    Sources are in the form of :mod:`barworks.sources.exchange_bars`.  Only bars that fall into a gap are
    shuffled on; where the gaps are few, Spark sends them to the sources instead.
    """
    missing = gaps.withColumn("slot", _slot(F.col("symbol"), F.col("timeframe"), F.timestamp_add("HOUR", F.lit(-OFFSET), F.col("expected_at"))))
    found = None
    for place, (name, bars) in enumerate(sources.items()):
        known = bars.where(F.col("close").isNotNull()).select(
            _slot(F.col("symbol"), F.col("interval"), F.col("timestamp")).alias("slot"), F.lit(-place).alias("place"), "version",
            F.struct(F.lit(name).alias("source"), *OHLCV).alias("bar"))
        found = known if found is None else found.unionByName(known)
    wanted = found.join(missing.select("slot").distinct(), "slot", "left_semi")
    best = wanted.groupBy("slot").agg(F.max_by("bar", F.struct("place", "version", "bar")).alias("bar"))
    return missing.join(best, "slot", "left").select("symbol", "timeframe", "expected_at", "bar.*")


def stored_bars(bars: DataFrame, store: Store) -> DataFrame:
    """The stored bars together with those filled in so far."""
    filled = store.read(store.state(), FILLED, STORED_SCHEMA)
    return bars.select(*filled.columns).unionByName(filled)


def repair_gaps(bars: DataFrame, sources: Mapping[str, DataFrame], store: Store) -> DataFrame:
    """List the gaps of the stored bars with what fills them, and add those bars to the store.

    Filled bars are appended beside ``bars``, which stay as they are.  They appear in one commit, so a run that
    stops halfway adds nothing; a second run finds only the gaps that no source can fill.
    """
    spark, state = store.spark, store.state()
    known = stored_bars(bars, store)
    gaps, repaired = scratch_path(spark, "gaps"), scratch_path(spark, "repaired")
    bar_gaps(known).write.parquet(gaps)
    find_bars(spark.read.parquet(gaps), sources).write.parquet(repaired)
    result = spark.read.parquet(repaired)
    new = result.where("source is not null").withColumnRenamed("expected_at", "timestamp").select(*KEY, *OHLCV)
    if not new.isEmpty():
        newest = known.agg(F.max("id")).first()[0]
        numbered = number_in_order(new, KEY, "id", (newest or 0) + 1).withColumn("created_at", F.localtimestamp())
        store.commit(state, added={FILLED: store.write(numbered)})
    return result
