"""Jobs over bar requests: timeframe resolution, fetch windows, fallbacks, the bar service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.functions.formatting import bar_json
from barworks.operators import lookup, ranking
from barworks.sources.tables import read_table, watch_list


def _requests(spark, tables_dir):
    return read_table(spark, tables_dir, "bar_requests")


def resolve_timeframe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored timeframe label each request asks for."""
    return lookup.resolve_timeframe(_requests(spark, tables_dir))


def resolve_fetch_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider interval and look-back for each request's timeframe label."""
    return lookup.resolve_fetch_window(_requests(spark, tables_dir))


def request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fetch request per watch-list symbol and stored timeframe."""
    return lookup.request_plan(watch_list(read_table(spark, tables_dir, "symbols")))


def bars_with_legacy_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars per request from the timeframe table, else the symbol's legacy rows."""
    return lookup.bars_with_legacy_fallback(_requests(spark, tables_dir),
                                            read_table(spark, tables_dir, "warehouse_bars"),
                                            read_table(spark, tables_dir, "legacy_bars"))


def timeframe_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the first timeframe that has bars."""
    return lookup.timeframe_fallback(_requests(spark, tables_dir),
                                     read_table(spark, tables_dir, "warehouse_bars"),
                                     read_table(spark, tables_dir, "legacy_bars"))


def bar_query(requests: DataFrame, bars: DataFrame, legacy: DataFrame, default_limit: int = 100) -> DataFrame:
    """Answer every request with its newest bars as JSON rows, oldest first.

    The timeframe is resolved from period and label, the timeframe table is
    preferred to the legacy table, and an empty request falls back to the first
    non-empty of daily, hourly, weekly, monthly.  Each request keeps its newest
    ``limit_rows`` bars (NULL means ``default_limit``).
    """
    resolved = lookup.resolve_sources(requests, bars, legacy) \
        .withColumn("limit_rows", F.coalesce(F.col("limit_rows"), F.lit(default_limit)))
    cols = ["timestamp", "open", "high", "low", "close", "volume"]
    # No request needs more than the largest limit, so each series is cut to that
    # many newest bars (a group limit on both sides of the shuffle) before it is
    # joined to the requests; a popular series is not copied whole per request.
    most = requests.agg(F.max(F.coalesce(F.col("limit_rows"), F.lit(default_limit)))).first()[0] or default_limit
    bars = ranking.newest_per_group(bars, ["symbol", "timeframe"], int(most)).drop("rank")
    legacy = ranking.newest_per_group(legacy, ["symbol"], int(most)).drop("rank")
    rows = lookup.rows_for_sources(resolved.where(F.col("source").isNotNull()), bars, legacy, cols)
    newest_first = Window.partitionBy("request_id").orderBy(F.col("timestamp").desc())
    top = rows.withColumn("rank", F.row_number().over(newest_first)).where(F.col("rank") <= F.col("limit_rows"))
    return ranking.oldest_first_positions(top, ["request_id"]).select(
        "request_id", F.col("position").cast("int"), "timeframe_used", "source", "timestamp",
        bar_json().alias("json"))


def bar_query_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar request answered with its newest bars as JSON rows."""
    return bar_query(_requests(spark, tables_dir), read_table(spark, tables_dir, "warehouse_bars"),
                     read_table(spark, tables_dir, "legacy_bars"))


_RESOLVED = """CASE period WHEN '1h' THEN 'hourly' WHEN '1d' THEN 'daily' WHEN '1w' THEN 'weekly'
  WHEN '1m' THEN 'monthly' ELSE timeframe END"""

RESOLVE_TIMEFRAME_SQL = f"SELECT request_id, {_RESOLVED} AS timeframe_used FROM bar_requests"

RESOLVE_FETCH_WINDOW_SQL = """SELECT request_id,
  CASE timeframe WHEN 'hourly' THEN '1h' WHEN 'weekly' THEN '1wk' WHEN 'monthly' THEN '1mo' ELSE '1d' END AS interval,
  CASE timeframe WHEN 'hourly' THEN '60d' WHEN 'weekly' THEN '5y' WHEN 'monthly' THEN '10y' ELSE '1y' END AS lookback
FROM bar_requests"""

REQUEST_PLAN_SQL = """SELECT s.symbol, t.timeframe, t.interval, t.lookback
FROM symbols s, (VALUES ('hourly', '1h', '60d'), ('daily', '1d', '1y'), ('weekly', '1wk', '5y'),
                        ('monthly', '1mo', '10y')) t(timeframe, interval, lookback)
WHERE s.watch_rank IS NOT NULL"""

_REQ = f"""req AS (SELECT request_id, symbol, {_RESOLVED} AS tf, coalesce(limit_rows, 100) AS lim FROM bar_requests),
v2s AS (SELECT DISTINCT symbol, timeframe FROM warehouse_bars),
legs AS (SELECT DISTINCT symbol FROM legacy_bars)"""

BARS_WITH_LEGACY_FALLBACK_SQL = f"""WITH {_REQ},
pick AS (SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM v2s WHERE v2s.symbol = r.symbol AND v2s.timeframe = r.tf)
                          THEN 'v2' WHEN r.symbol IN (SELECT symbol FROM legs) THEN 'legacy' END AS source FROM req r)
SELECT p.request_id, b.timestamp, p.tf AS timeframe, 'v2' AS source, b.open, b.high, b.low, b.close, b.volume
FROM pick p JOIN warehouse_bars b ON b.symbol = p.symbol AND b.timeframe = p.tf WHERE p.source = 'v2'
UNION ALL
SELECT p.request_id, l.timestamp, p.tf, 'legacy', l.open, l.high, l.low, l.close, l.volume
FROM pick p JOIN legacy_bars l ON l.symbol = p.symbol WHERE p.source = 'legacy'"""

_PICK = f"""{_REQ},
cand AS (SELECT request_id, symbol, lim, 0 AS pos, tf AS cand FROM req
         UNION ALL SELECT request_id, symbol, lim, x.pos, x.cand FROM req,
           (VALUES (1, 'daily'), (2, 'hourly'), (3, 'weekly'), (4, 'monthly')) x(pos, cand)),
ok AS (SELECT c.*, CASE WHEN v.symbol IS NOT NULL THEN 'v2' WHEN l.symbol IS NOT NULL THEN 'legacy' END AS source
       FROM cand c LEFT JOIN v2s v ON v.symbol = c.symbol AND v.timeframe = c.cand
       LEFT JOIN legs l ON l.symbol = c.symbol),
best AS (SELECT request_id, cand AS tf_used, source, symbol, lim FROM (
           SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY pos) AS rn FROM ok WHERE source IS NOT NULL)
         WHERE rn = 1)"""

TIMEFRAME_FALLBACK_SQL = f"""WITH {_PICK}
SELECT r.request_id, b.tf_used AS timeframe_used FROM bar_requests r LEFT JOIN best b USING (request_id)"""

# The bar rows each request is answered with; the JSON text itself is checked by
# parsing it back, since number spelling differs between engines.
BAR_QUERY_SERVICE_ROWS_SQL = f"""WITH {_PICK},
rows_ AS (
  SELECT b.request_id, b.lim, b.tf_used, b.source, w.timestamp, w.open, w.high, w.low, w.close, w.volume
  FROM best b JOIN warehouse_bars w ON w.symbol = b.symbol AND w.timeframe = b.tf_used WHERE b.source = 'v2'
  UNION ALL
  SELECT b.request_id, b.lim, b.tf_used, b.source, l.timestamp, l.open, l.high, l.low, l.close, l.volume
  FROM best b JOIN legacy_bars l ON l.symbol = b.symbol WHERE b.source = 'legacy'),
rk AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY timestamp DESC) AS r,
              count(*) OVER (PARTITION BY request_id) AS cnt FROM rows_)
SELECT request_id, CAST(least(cnt, lim) - r + 1 AS INTEGER) AS position, tf_used AS timeframe_used, source, timestamp,
       open, high, low, close, volume
FROM rk WHERE r <= lim"""
