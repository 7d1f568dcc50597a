"""Jobs that watch over stored data: gaps, stale series, rejected payloads and what users ask about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.operators import health, interest
from barworks.plans.provider import PAYLOAD_REASONS
from barworks.sources import payloads
from barworks.sources.tables import read_table, watch_list


def bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that each refreshed series should have but lacks."""
    return health.bar_gaps(read_table(spark, tables_dir, "refreshed_bars"))


def stale_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch-list series with the age of their newest bar, flagged if the refresh failed to update them."""
    return health.stale_series(watch_list(read_table(spark, tables_dir, "symbols")),
                               read_table(spark, tables_dir, "refreshed_bars"))


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History fetches that replace payloads whose newest reply was rejected."""
    return payloads.refetch_plan(read_table(spark, tables_dir, "provider_payloads"))


def symbol_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions and chats that name each symbol, per day."""
    return interest.symbol_interest(read_table(spark, tables_dir, "chat_messages"),
                                    read_table(spark, tables_dir, "symbols"))


# Bar starts of a day ``d`` for every timeframe, as UTC times.
_DUE = """(VALUES ('hourly', 'hourly'), ('1h', 'hourly'), ('daily', 'daily'), ('1d', 'daily'), ('weekly', 'weekly'),
  ('1wk', 'weekly'), ('monthly', 'monthly'), ('1mo', 'monthly')) g(timeframe, label),
  (SELECT unnest(range(TIMESTAMP '2000-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY)) AS d) c,
  (SELECT unnest(range(7)) AS h) x"""
_START = """CASE WHEN label = 'hourly' THEN d + INTERVAL 870 MINUTE + to_hours(h) ELSE d + INTERVAL 5 HOUR END"""
_IS_DUE = """CASE label WHEN 'hourly' THEN isodow(d) < 6 WHEN 'daily' THEN isodow(d) < 6 AND h = 0
  WHEN 'weekly' THEN isodow(d) = 1 AND h = 0 ELSE day(d) = 1 AND h = 0 END"""

BAR_GAPS_SQL = f"""WITH due AS (SELECT timeframe, label, {_START} AS expected_at FROM {_DUE} WHERE {_IS_DUE}),
span AS (SELECT symbol, timeframe, min(timestamp) AS a, max(timestamp) AS z FROM refreshed_bars GROUP BY ALL)
SELECT s.symbol, s.timeframe, due.expected_at
FROM span s JOIN due ON due.timeframe = s.timeframe AND due.expected_at BETWEEN s.a AND s.z
WHERE NOT EXISTS (SELECT 1 FROM refreshed_bars b
  WHERE b.symbol IS NOT DISTINCT FROM s.symbol AND b.timeframe = s.timeframe
    AND CASE WHEN label = 'hourly' THEN b.timestamp = due.expected_at
             ELSE CAST(b.timestamp AS DATE) = CAST(due.expected_at AS DATE) END)"""

STALE_SERIES_SQL = f"""WITH run AS (SELECT max(created_at) AS as_of FROM refreshed_bars),
due AS (SELECT label, max({_START}) AS expected FROM {_DUE}, run
        WHERE {_IS_DUE} AND timeframe = label AND {_START} <= date_trunc('hour', as_of) GROUP BY label),
newest AS (SELECT symbol, timeframe, max(timestamp) AS newest FROM refreshed_bars GROUP BY ALL)
SELECT s.symbol, due.label AS timeframe, newest, expected,
       CAST(floor((epoch_us(as_of) - epoch_us(newest)) / 1000000) AS BIGINT) AS age_seconds,
       newest IS NULL OR CASE WHEN due.label = 'hourly' THEN newest < expected
                              ELSE CAST(newest AS DATE) < CAST(expected AS DATE) END AS stale
FROM (SELECT DISTINCT symbol FROM symbols WHERE watch_rank IS NOT NULL) s CROSS JOIN due CROSS JOIN run
LEFT JOIN newest n ON n.symbol = s.symbol AND n.timeframe = due.label"""

REFETCH_PLAN_SQL = f"""{PAYLOAD_REASONS},
newest AS (SELECT * FROM reasons QUALIFY row_number() OVER (PARTITION BY symbol, function, interval
                                                  ORDER BY fetched_at DESC NULLS LAST, payload_id DESC NULLS LAST) = 1)
SELECT payload_id, symbol, reason,
  CASE WHEN function = 'TIME_SERIES_DAILY' THEN '1d' WHEN interval IN ('1min', '5min', '15min', '30min')
       THEN replace(interval, 'min', 'm') ELSE '1h' END AS provider_interval,
  CASE WHEN function = 'TIME_SERIES_DAILY' THEN '1y' WHEN interval = '1min' THEN '1d'
       WHEN interval IN ('5min', '15min', '30min') THEN '5d' ELSE '60d' END AS lookback
FROM newest WHERE reason IS NOT NULL"""

SYMBOL_INTEREST_SQL = r"""WITH q AS (SELECT chat_id, turn, message_text, min(created_at) AS t FROM chat_messages
           WHERE NOT is_bot GROUP BY ALL)
SELECT s.symbol, CAST(q.t AS DATE) AS day, count(*) AS questions, count(DISTINCT chat_id) AS chats
FROM q JOIN (SELECT DISTINCT symbol FROM symbols) s ON CASE WHEN contains(lower(message_text), lower(s.symbol))
  THEN regexp_matches(lower(message_text),
                      '(^|[^\p{L}\p{Nd}])' || regexp_escape(lower(s.symbol)) || '($|[^\p{L}\p{Nd}])') END
GROUP BY ALL"""
