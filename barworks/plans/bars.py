"""Jobs over the stored bar tables: indicators, latest bars, status reports.

Each job reads whole tables from ``tables_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions import formatting
from barworks.operators import indicators, ranking, status
from barworks.operators.lookup import filter_bars as _filter_bars
from barworks.plans.sqltext import indicators_cte
from barworks.session import scratch_path
from barworks.sources.tables import read_table

INDICATOR_OUT = ["sma_20", "sma_50", "sma_200", "daily_return", "volatility_10d", "volume_change", "rs_50"]


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "warehouse_bars")


def _legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_bars")


# ---------------------------------------------------------------- indicators

def add_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven indicators recomputed over every stored series (stored values ignored)."""
    bars = _bars(spark, tables_dir).select("id", "symbol", "timeframe", "timestamp", "close", "volume")
    return indicators.add_indicators(bars).select("id", *INDICATOR_OUT)


def _one_indicator(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    bars = _bars(spark, tables_dir).select("id", "symbol", "timeframe", "timestamp", "close", "volume")
    return indicators.add_indicators(bars, columns=[name]).select("id", name)


def sma_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bar moving average of close per stored series."""
    return _one_indicator(spark, tables_dir, "sma_20")


def sma_50(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-bar moving average of close per stored series."""
    return _one_indicator(spark, tables_dir, "sma_50")


def sma_200(spark: SparkSession, tables_dir: str) -> DataFrame:
    """200-bar moving average of close per stored series."""
    return _one_indicator(spark, tables_dir, "sma_200")


def daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change of close from the previous bar, gaps filled forward."""
    return _one_indicator(spark, tables_dir, "daily_return")


def volatility_10d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of the last ten bar returns."""
    return _one_indicator(spark, tables_dir, "volatility_10d")


def volume_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change of volume from the previous bar, gaps filled forward."""
    return _one_indicator(spark, tables_dir, "volume_change")


def rs_50(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close divided by its 50-bar moving average."""
    return _one_indicator(spark, tables_dir, "rs_50")


def latest_bars_with_indicators(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Newest ``n`` hourly bars per symbol, indicators computed over the full series first."""
    bars = _bars(spark, tables_dir).where(F.col("timeframe") == "hourly") \
        .select("symbol", "timeframe", "timestamp", "open", "high", "low", "close", "volume")
    enriched = indicators.add_indicators(bars)
    top = ranking.latest_bars(enriched, n)
    return top.select("symbol", F.col("position").cast("int"), "timestamp", "open", "high", "low", "close",
                      "volume", *INDICATOR_OUT)


def bar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar and change features of every stored hourly bar."""
    bars = _bars(spark, tables_dir).where(F.col("timeframe") == "hourly") \
        .select("symbol", "timeframe", "timestamp", "close", "volume")
    return indicators.bar_features(bars).select(
        "symbol", "timestamp", F.col("day_of_week").cast("int"), F.col("hour").cast("int"),
        "price_change_pct", "volume_change_pct", "metadata")


# ---------------------------------------------------------------- selections

def latest_bars(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Newest ``n`` bars per stored series, returned oldest first."""
    bars = _bars(spark, tables_dir).select("symbol", "timeframe", "timestamp", "open", "high", "low",
                                           "close", "volume")
    return ranking.latest_bars(bars, n).select(
        "symbol", "timeframe", F.col("position").cast("int"), "timestamp", "open", "high", "low", "close",
        "volume")


def newest_sample(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` newest stored bars overall, ties by symbol then timeframe."""
    bars = _bars(spark, tables_dir).select("symbol", "timeframe", "timestamp", "close")
    return status.newest_rows(bars, n).select("position", "symbol", "timeframe", "timestamp", "close")


def filter_bars(spark: SparkSession, tables_dir: str, timeframe: str | None = None) -> DataFrame:
    """Stored bars of the symbols named by the bar requests (exact match)."""
    bars = _bars(spark, tables_dir).select("id", "symbol", "timeframe", "timestamp", "open", "high", "low",
                                           "close", "volume")
    chosen = read_table(spark, tables_dir, "bar_requests").select("symbol")
    return _filter_bars(bars, chosen, timeframe)


def to_json_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored bar as a JSON row with an ISO time and explicit nulls."""
    return _bars(spark, tables_dir).select("id", formatting.bar_json().alias("json"))


def format_bar_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One display line per legacy bar."""
    return _legacy(spark, tables_dir).select("id", formatting.format_bar_line().alias("line"))


# ---------------------------------------------------------------- status

def table_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total stored bar rows and whether there are any."""
    return status.table_status(_bars(spark, tables_dir))


def series_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored series."""
    return status.series_counts(_bars(spark, tables_dir))


def symbol_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per legacy symbol: count, earliest and latest bar, rank by count."""
    return status.symbol_status(_legacy(spark, tables_dir))


def symbol_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per legacy symbol: earliest and latest bar and the span in seconds."""
    return status.symbol_time_span(_legacy(spark, tables_dir))


def distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct symbols of the legacy table."""
    return status.distinct_symbols(_legacy(spark, tables_dir))


def data_status_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per table and symbol: counts and time ranges, plus a total row per table.

    The lake inventory and the newest rows of each table are written to ``out_dir``.
    """
    out = out_dir or scratch_path(spark, "status")
    for name, part in data_status_extras(spark, tables_dir).items():
        part.write.parquet(f"{out}/{name}")
    return status.data_status_report({"legacy": _legacy(spark, tables_dir), "v2": _bars(spark, tables_dir)})


def data_status_extras(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The other parts of the status report: lake inventory and newest rows per table."""
    from barworks.sources import lake
    objects = read_table(spark, tables_dir, "lake_objects")
    return {
        "lake_inventory": lake.lake_inventory(objects),
        "newest_v2": status.newest_rows(_bars(spark, tables_dir), 3),
        "newest_legacy": status.newest_rows(_legacy(spark, tables_dir), 3),
    }


# ---------------------------------------------------------------- reference SQL

_IND = indicators_cte("warehouse_bars")

ADD_INDICATORS_SQL = f"""WITH {_IND}
SELECT id, sma_20_ AS sma_20, sma_50_ AS sma_50, sma_200_ AS sma_200, daily_return_ AS daily_return,
       volatility_10d_ AS volatility_10d, volume_change_ AS volume_change, rs_50_ AS rs_50 FROM ind"""

SMA_20_SQL = f"WITH {_IND} SELECT id, sma_20_ AS sma_20 FROM ind"
SMA_50_SQL = f"WITH {_IND} SELECT id, sma_50_ AS sma_50 FROM ind"
SMA_200_SQL = f"WITH {_IND} SELECT id, sma_200_ AS sma_200 FROM ind"
DAILY_RETURN_SQL = f"WITH {_IND} SELECT id, daily_return_ AS daily_return FROM ind"
VOLATILITY_10D_SQL = f"WITH {_IND} SELECT id, volatility_10d_ AS volatility_10d FROM ind"
VOLUME_CHANGE_SQL = f"WITH {_IND} SELECT id, volume_change_ AS volume_change FROM ind"
RS_50_SQL = f"WITH {_IND} SELECT id, rs_50_ AS rs_50 FROM ind"

LATEST_BARS_WITH_INDICATORS_SQL = f"""WITH hourly AS (SELECT * FROM warehouse_bars WHERE timeframe = 'hourly'),
{indicators_cte("hourly")},
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS rk,
                  count(*) OVER (PARTITION BY symbol) AS cnt FROM ind)
SELECT symbol, CAST(least(cnt, 100) - rk + 1 AS INTEGER) AS position, timestamp, open, high, low, close, volume,
       sma_20_ AS sma_20, sma_50_ AS sma_50, sma_200_ AS sma_200, daily_return_ AS daily_return,
       volatility_10d_ AS volatility_10d, volume_change_ AS volume_change, rs_50_ AS rs_50
FROM ranked WHERE rk <= 100"""

BAR_FEATURES_SQL = f"""WITH hourly AS (SELECT * FROM warehouse_bars WHERE timeframe = 'hourly'),
{indicators_cte("hourly")}
SELECT symbol, timestamp, CAST(dayofweek(timestamp) AS INTEGER) AS day_of_week,
       CAST(hour(timestamp) AS INTEGER) AS hour, daily_return_ AS price_change_pct,
       volume_change_ AS volume_change_pct,
       CAST(json_object('symbol', symbol, 'timeframe', timeframe) AS VARCHAR) AS metadata
FROM ind"""

LATEST_BARS_SQL = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY timestamp DESC) AS rk,
         count(*) OVER (PARTITION BY symbol, timeframe) AS cnt FROM warehouse_bars)
SELECT symbol, timeframe, CAST(least(cnt, 100) - rk + 1 AS INTEGER) AS position, timestamp,
       open, high, low, close, volume FROM ranked WHERE rk <= 100"""

NEWEST_SAMPLE_SQL = """SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, symbol, timeframe) AS INTEGER) AS position,
       symbol, timeframe, timestamp, close
FROM warehouse_bars ORDER BY timestamp DESC, symbol, timeframe LIMIT 3"""

FILTER_BARS_SQL = """SELECT id, symbol, timeframe, timestamp, open, high, low, close, volume
FROM warehouse_bars WHERE symbol IN (SELECT symbol FROM bar_requests)"""

TABLE_STATUS_SQL = """SELECT count(*) AS total_records, count(*) > 0 AS has_data FROM warehouse_bars"""

SERIES_COUNTS_SQL = """SELECT symbol, timeframe, count(*) AS n FROM warehouse_bars GROUP BY symbol, timeframe"""

SYMBOL_STATUS_SQL = """SELECT symbol, count(*) AS n, min(timestamp) AS earliest_data, max(timestamp) AS latest_data,
       CAST(row_number() OVER (ORDER BY count(*) DESC, symbol) AS INTEGER) AS rank
FROM legacy_bars GROUP BY symbol"""

SYMBOL_TIME_SPAN_SQL = """SELECT symbol, min(timestamp) AS earliest, max(timestamp) AS latest,
       CAST(epoch(max(timestamp)) - epoch(min(timestamp)) AS BIGINT) AS span_seconds
FROM legacy_bars GROUP BY symbol"""

DISTINCT_SYMBOLS_SQL = """SELECT symbol, CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS position
FROM (SELECT DISTINCT symbol FROM legacy_bars)"""

DATA_STATUS_REPORT_SQL = """WITH t AS (
  SELECT 'legacy' AS tbl, symbol, timestamp FROM legacy_bars
  UNION ALL SELECT 'v2', symbol, timestamp FROM warehouse_bars),
per AS (SELECT tbl, symbol, count(*) AS n, min(timestamp) AS earliest, max(timestamp) AS latest FROM t GROUP BY tbl, symbol),
tot AS (SELECT x.tbl, NULL::VARCHAR AS symbol, count(t.timestamp) AS n, min(t.timestamp) AS earliest, max(t.timestamp) AS latest
        FROM (VALUES ('legacy'), ('v2')) x(tbl) LEFT JOIN t ON t.tbl = x.tbl GROUP BY x.tbl)
SELECT tbl AS "table", symbol, n, earliest, latest,
       CAST(epoch(latest) - epoch(earliest) AS BIGINT) AS span_seconds, n > 0 AS has_data
FROM (SELECT * FROM per UNION ALL SELECT * FROM tot)"""

FORMAT_BAR_LINE_SQL = """SELECT id, strftime(timestamp, '%Y-%m-%d %H:%M') || ': Open ' ||
  coalesce('$' || printf('%.2f', round(CAST(open AS DECIMAL(38, 10)), 2)), 'n/a') || ', High ' ||
  coalesce('$' || printf('%.2f', round(CAST(high AS DECIMAL(38, 10)), 2)), 'n/a') || ', Low ' ||
  coalesce('$' || printf('%.2f', round(CAST(low AS DECIMAL(38, 10)), 2)), 'n/a') || ', Close ' ||
  coalesce('$' || printf('%.2f', round(CAST(close AS DECIMAL(38, 10)), 2)), 'n/a') || ', Volume ' ||
  coalesce(CAST(CAST(round(volume) AS BIGINT) AS VARCHAR), 'n/a') AS line
FROM legacy_bars"""
