"""Jobs over provider fetches, provider JSON payloads and coin-quote snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators import merge, resample
from barworks.plans.sqltext import bar_time_sql, is_nan_sql, nan_null_sql, number_sql
from barworks.session import scratch_path
from barworks.sources import payloads, provider, quotes
from barworks.sources.tables import read_table


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, "provider_bars")


def normalize_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider rows in the bar schema, repeats kept."""
    return provider.normalize_history(_raw(spark, tables_dir))


def conform_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider rows conformed to the stored bar schema (indicators NULL)."""
    return provider.conform_bars(_raw(spark, tables_dir))


def dedupe_provider_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each provider bar with its version count and revision flag."""
    return provider.dedupe_provider_bars(_raw(spark, tables_dir))


def revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider fetch: bars it returned and how many a later fetch revised."""
    return provider.revision_report(_raw(spark, tables_dir))


def minute_bars(raw: DataFrame) -> DataFrame:
    """Latest version of each 1-minute bar, rows without all four prices dropped."""
    ones = provider.normalize_history(raw.where(F.col("interval") == "1m"))
    latest = provider.latest_versions(ones.drop("timeframe"), keys=("symbol", "timestamp"))
    return latest.dropna(subset=["open", "high", "low", "close"])


def resample_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-minute provider bars resampled to 5, 15, 30, 60 minutes, day, ISO week and month."""
    return resample.resample_bars(minute_bars(_raw(spark, tables_dir)))


def upsert_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily provider bars merged into the legacy table; last write wins for all five values."""
    target = read_table(spark, tables_dir, "legacy_bars").select(
        "symbol", "timestamp", "open", "high", "low", "close", "volume", "id")
    updates = provider.normalize_history(_raw(spark, tables_dir).where(F.col("interval") == "1d"))
    base = target.agg(F.max("id")).first()[0]
    return merge.upsert_legacy_bars(target, updates, -1 if base is None else base)


def fetch_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars for every watch-list symbol and stored interval, served from the recorded fetches."""
    from barworks.operators.lookup import request_plan
    from barworks.sources.tables import watch_list
    reqs = request_plan(watch_list(read_table(spark, tables_dir, "symbols")))
    return provider.fetch_from_archive(reqs, _raw(spark, tables_dir))


def _payloads(spark, tables_dir):
    return read_table(spark, tables_dir, "provider_payloads")


def classify_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted / warned / rejected status of every provider payload; rejected ones are also written apart."""
    out = out_dir or scratch_path(spark, "classified")
    payloads.classify_payloads(_payloads(spark, tables_dir)).write.parquet(f"{out}/payloads")
    classified = spark.read.parquet(f"{out}/payloads")
    classified.where("status != 'ok'").select("payload_id", F.col("status").alias("reason")).write.parquet(f"{out}/quarantine")
    return classified


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payloads with the first failing reason."""
    return payloads.ingest_payloads(_payloads(spark, tables_dir))[1]


def parse_intraday_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per point of every intraday payload whose series parses whole."""
    return payloads.parse_intraday_json(_payloads(spark, tables_dir))


def parse_daily_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per point of every daily payload whose series parses whole."""
    return payloads.parse_daily_json(_payloads(spark, tables_dir))


def payload_ingest(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Bars of accepted payloads, notes kept as warnings; rejected ones are written to ``quarantine_dir`` with a reason."""
    accepted, rejected = payloads.ingest_payloads(_payloads(spark, tables_dir))
    rejected.write.parquet(quarantine_dir or scratch_path(spark, "quarantine"))
    return accepted


def _quotes(spark, tables_dir):
    return quotes.read_quote_snapshots(read_table(spark, tables_dir, "quote_objects"))


def read_quote_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed coin quotes with coin, date and time from the key."""
    return _quotes(spark, tables_dir)


def records_updated_on(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Quotes updated on ``as_of`` (default: the day of the most recent update)."""
    q = _quotes(spark, tables_dir)
    if as_of is None:
        newest = q.agg(F.max("last_updated")).first()[0]
        if newest is None:
            return quotes.records_updated_on(q, dt.date(1970, 1, 1)).limit(0)
        as_of = newest.date()
    return quotes.records_updated_on(q, as_of)


# ---------------------------------------------------------------- reference SQL

_TS = bar_time_sql("bar_time")

NORMALIZE_HISTORY_SQL = f"""SELECT fetch_id, fetched_at, symbol, interval AS timeframe, {_TS} AS timestamp,
  {nan_null_sql('open')} AS open, {nan_null_sql('high')} AS high, {nan_null_sql('low')} AS low,
  {nan_null_sql('close')} AS close, {nan_null_sql('volume')} AS volume FROM provider_bars"""

CONFORM_BARS_SQL = f"""SELECT symbol, interval AS timeframe, {_TS} AS timestamp,
  {nan_null_sql('open')} AS open, {nan_null_sql('high')} AS high, {nan_null_sql('low')} AS low,
  {nan_null_sql('close')} AS close, {nan_null_sql('volume')} AS volume,
  NULL::DOUBLE AS sma_20, NULL::DOUBLE AS sma_50, NULL::DOUBLE AS sma_200, NULL::DOUBLE AS daily_return,
  NULL::DOUBLE AS volatility_10d, NULL::DOUBLE AS volume_change, NULL::DOUBLE AS rs_50 FROM provider_bars"""

DEDUPE_PROVIDER_BARS_SQL = f"""WITH k AS (SELECT *, {_TS} AS ts FROM provider_bars),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, interval, ts ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
             count(DISTINCT fetch_id) OVER (PARTITION BY symbol, interval, ts) AS versions,
             count(DISTINCT (CAST(open AS VARCHAR),
                             CAST(high AS VARCHAR),
                             CAST(low AS VARCHAR),
                             CAST(close AS VARCHAR),
                             CAST(volume AS VARCHAR)))
               OVER (PARTITION BY symbol, interval, ts) AS nvals
      FROM k)
SELECT symbol, interval, ts AS timestamp, open, high, low, close, volume, fetch_id, versions, nvals > 1 AS revised
FROM r WHERE rn = 1"""

RESAMPLE_BARS_SQL = f"""WITH k AS (SELECT symbol, {_TS} AS ts, fetched_at, fetch_id, {nan_null_sql('open')} AS open,
    {nan_null_sql('high')} AS high, {nan_null_sql('low')} AS low, {nan_null_sql('close')} AS close, volume
  FROM provider_bars WHERE interval = '1m'),
v AS (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM k),
b AS (SELECT symbol, ts, open, high, low, close, CASE WHEN volume IS NULL OR {is_nan_sql('volume')} THEN 0 ELSE volume END AS volume
      FROM v WHERE rn = 1 AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL),
g AS (
  SELECT *, '5m' AS grain, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket FROM b
  UNION ALL SELECT *, '15m', time_bucket(INTERVAL 15 MINUTE, ts) FROM b
  UNION ALL SELECT *, '30m', time_bucket(INTERVAL 30 MINUTE, ts) FROM b
  UNION ALL SELECT *, '1h', date_trunc('hour', ts) FROM b
  UNION ALL SELECT *, '1d', date_trunc('day', ts) FROM b
  UNION ALL SELECT *, '1wk', date_trunc('week', ts) FROM b
  UNION ALL SELECT *, '1mo', date_trunc('month', ts) FROM b)
SELECT symbol, grain, CAST(bucket AS TIMESTAMP) AS bucket, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, sum(volume) AS volume, count(*) AS n
FROM g GROUP BY symbol, grain, bucket"""

UPSERT_BARS_SQL = f"""WITH u AS (SELECT symbol, {_TS} AS timestamp, {nan_null_sql('open')} AS open,
    {nan_null_sql('high')} AS high, {nan_null_sql('low')} AS low, {nan_null_sql('close')} AS close,
    {nan_null_sql('volume')} AS volume, fetched_at, fetch_id FROM provider_bars WHERE interval = '1d'),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                     FROM u) WHERE rn = 1),
m AS (SELECT coalesce(t.symbol, w.symbol) AS symbol, coalesce(t.timestamp, w.timestamp) AS timestamp,
             CASE WHEN w.symbol IS NOT NULL THEN w.open ELSE t.open END AS open,
             CASE WHEN w.symbol IS NOT NULL THEN w.high ELSE t.high END AS high,
             CASE WHEN w.symbol IS NOT NULL THEN w.low ELSE t.low END AS low,
             CASE WHEN w.symbol IS NOT NULL THEN w.close ELSE t.close END AS close,
             CASE WHEN w.symbol IS NOT NULL THEN w.volume ELSE t.volume END AS volume, t.id
      FROM legacy_bars t FULL OUTER JOIN w ON t.symbol = w.symbol AND t.timestamp = w.timestamp)
SELECT symbol, timestamp, open, high, low, close, volume, id FROM m WHERE id IS NOT NULL
UNION ALL
SELECT symbol, timestamp, open, high, low, close, volume,
       (SELECT coalesce(max(id), -1) FROM legacy_bars) + row_number() OVER (ORDER BY symbol, timestamp) AS id
FROM m WHERE id IS NULL"""

_P = """WITH p AS (SELECT *, json_valid(body) AS ok FROM provider_payloads),
k AS (SELECT *, CASE WHEN ok AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys FROM p)"""

CLASSIFY_PAYLOADS_SQL = f"""{_P},
s AS (SELECT *, list_sort(list_filter(keys, lambda x: starts_with(x, 'Time Series')))[1] AS skey FROM k),
t AS (SELECT *, CASE WHEN skey IS NOT NULL AND json_type(json_extract(body, '$."' || skey || '"')) = 'OBJECT'
                     THEN json_keys(json_extract(body, '$."' || skey || '"')) END AS pkeys FROM s),
c AS (SELECT *, CASE WHEN keys IS NULL THEN 'invalid_json' WHEN list_contains(keys, 'Error Message') THEN 'error'
       WHEN list_contains(keys, 'Information') THEN 'information' WHEN skey IS NULL THEN 'missing_series'
       WHEN coalesce(len(pkeys), 0) = 0 THEN 'empty_series' ELSE 'ok' END AS status FROM t)
SELECT payload_id, status, status = 'ok' AND list_contains(keys, 'Note') AS warning,
       CASE WHEN skey IS NOT NULL THEN CAST(coalesce(len(pkeys), 0) AS INTEGER) END AS n_points,
       list_min(pkeys) AS first_key
FROM c"""

_POINTS = f"""{_P},
e AS (SELECT *, CASE WHEN function = 'TIME_SERIES_DAILY' THEN 'Time Series (Daily)'
                     ELSE 'Time Series (' || interval || ')' END AS ekey FROM k),
s AS (SELECT *, CASE WHEN list_contains(keys, ekey) AND json_type(json_extract(body, '$."' || ekey || '"')) = 'OBJECT'
                     THEN json_extract(body, '$."' || ekey || '"') END AS series FROM e),
pt AS (SELECT payload_id, symbol, interval, function, pk,
              {number_sql("json_extract_string(series, '$.\"' || pk || '\".\"1. open\"')")} AS open,
              {number_sql("json_extract_string(series, '$.\"' || pk || '\".\"2. high\"')")} AS high,
              {number_sql("json_extract_string(series, '$.\"' || pk || '\".\"3. low\"')")} AS low,
              {number_sql("json_extract_string(series, '$.\"' || pk || '\".\"4. close\"')")} AS close,
              {number_sql("json_extract_string(series, '$.\"' || pk || '\".\"5. volume\"')")} AS volume
       FROM (SELECT *, unnest(json_keys(series)) AS pk FROM s WHERE series IS NOT NULL)),
good AS (SELECT payload_id FROM pt GROUP BY payload_id
         HAVING bool_and(open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                         AND volume IS NOT NULL))"""

PARSE_INTRADAY_JSON_SQL = f"""{_POINTS}
SELECT payload_id, symbol, interval, TRY_CAST(pk AS TIMESTAMP) AS timestamp, open, high, low, close, volume
FROM pt WHERE function = 'TIME_SERIES_INTRADAY' AND payload_id IN (SELECT payload_id FROM good)"""

PARSE_DAILY_JSON_SQL = f"""{_POINTS}
SELECT payload_id, symbol, TRY_CAST(pk AS TIMESTAMP) AS timestamp, open, high, low, close, volume
FROM pt WHERE function = 'TIME_SERIES_DAILY' AND payload_id IN (SELECT payload_id FROM good)"""

PAYLOAD_INGEST_SQL = f"""{_POINTS}
SELECT pt.payload_id, pt.symbol, pt.interval, TRY_CAST(pk AS TIMESTAMP) AS timestamp, open, high, low, close, volume,
       CASE WHEN list_contains(s.keys, 'Note') THEN 'note' END AS warning
FROM pt JOIN s USING (payload_id)
WHERE pt.payload_id IN (SELECT payload_id FROM good)
  AND NOT list_contains(s.keys, 'Error Message') AND NOT list_contains(s.keys, 'Information')"""

# Why each payload is rejected, for statements that go on from ``reasons``.
PAYLOAD_REASONS = f"""{_POINTS},
reasons AS (SELECT *, CASE WHEN keys IS NULL THEN 'invalid_json' WHEN list_contains(keys, 'Error Message') THEN 'error'
  WHEN list_contains(keys, 'Information') THEN 'information' WHEN series IS NULL THEN 'missing_series'
  WHEN len(json_keys(series)) = 0 THEN 'empty_series'
  WHEN payload_id NOT IN (SELECT payload_id FROM good) THEN 'bad_value' END AS reason FROM s)"""

_Q = """CASE WHEN json_valid(body) THEN body END"""

READ_QUOTE_SNAPSHOTS_SQL = f"""WITH q AS (SELECT path, {_Q} AS b FROM quote_objects)
SELECT path, NULLIF(regexp_extract(path, '^([^/]+)/(\\d{{4}}-\\d{{2}}-\\d{{2}})/([^/]+)\\.json$', 1), '') AS coin,
  TRY_CAST(NULLIF(regexp_extract(path, '^([^/]+)/(\\d{{4}}-\\d{{2}}-\\d{{2}})/([^/]+)\\.json$', 2), '') AS DATE) AS quote_date,
  NULLIF(regexp_extract(path, '^([^/]+)/(\\d{{4}}-\\d{{2}}-\\d{{2}})/([^/]+)\\.json$', 3), '') AS quote_time,
  json_extract_string(b, '$.id') AS id, json_extract_string(b, '$.symbol') AS symbol,
  json_extract_string(b, '$.name') AS name, TRY_CAST(json_extract(b, '$.market_cap_rank') AS INTEGER) AS market_cap_rank,
  TRY_CAST(json_extract(b, '$.current_price') AS DOUBLE) AS current_price,
  TRY_CAST(json_extract(b, '$.market_cap') AS DOUBLE) AS market_cap,
  TRY_CAST(json_extract(b, '$.high_24h') AS DOUBLE) AS high_24h,
  TRY_CAST(json_extract(b, '$.low_24h') AS DOUBLE) AS low_24h,
  {bar_time_sql("json_extract_string(b, '$.last_updated')")} AS last_updated
FROM q"""

RECORDS_UPDATED_ON_SQL = f"""WITH r AS ({READ_QUOTE_SNAPSHOTS_SQL}),
d AS (SELECT CAST(CAST(max(last_updated) AS DATE) AS TIMESTAMP) AS day FROM r)
SELECT path, coin, last_updated, current_price FROM r, d
WHERE last_updated >= d.day AND last_updated < d.day + INTERVAL 1 DAY"""

FETCH_BARS_SQL = """WITH req AS (SELECT s.symbol, t.interval, t.lookback FROM symbols s,
    (VALUES ('1h', '60d'), ('1d', '1y'), ('1wk', '5y'), ('1mo', '10y')) t(interval, lookback) WHERE s.watch_rank IS NOT NULL),
latest AS (SELECT symbol, interval, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM provider_bars GROUP BY ALL),
chosen AS (SELECT r.*, l.fetch_id FROM req r JOIN latest l USING (symbol, interval)),
rows_ AS (SELECT DISTINCT ON (p.fetch_id, p.bar_time) p.*, c.lookback FROM provider_bars p JOIN chosen c USING (fetch_id))
SELECT symbol, interval, lookback, fetch_id, fetched_at, bar_time, open, high, low, close, volume FROM rows_"""

REVISION_REPORT_SQL = f"""WITH r AS (SELECT DISTINCT ON (fetch_id, bar_time) * FROM provider_bars),
k AS (SELECT fetch_id, fetched_at, symbol, interval, {_TS} AS ts, close,
             (CAST(open AS VARCHAR), CAST(high AS VARCHAR), CAST(low AS VARCHAR), CAST(close AS VARCHAR),
              CAST(volume AS VARCHAR)) AS v FROM r),
n AS (SELECT *, lead(v) OVER w AS nv, lead(close) OVER w AS nc FROM k
      WINDOW w AS (PARTITION BY symbol, interval, ts ORDER BY fetched_at, fetch_id))
SELECT fetch_id, min(symbol) AS symbol, min(interval) AS interval, count(*) AS bars,
       CAST(sum(CASE WHEN nv IS NOT NULL AND nv IS DISTINCT FROM v THEN 1 ELSE 0 END) AS BIGINT) AS revised,
       max(CASE WHEN nv IS NOT NULL AND nv IS DISTINCT FROM v AND NOT {is_nan_sql('abs(nc - close)')}
                THEN abs(nc - close) END) AS max_close_change
FROM n GROUP BY fetch_id"""
