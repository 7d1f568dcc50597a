"""Jobs over everything that was ever said about a bar: versions, disagreements between providers, and gaps to fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.operators import bar_versions, gap_repair
from barworks.plans.monitoring import BAR_GAPS_SQL
from barworks.plans.provider import PAYLOAD_INGEST_SQL
from barworks.plans.refresh import LAKE_UPDATES_SQL
from barworks.plans.sqltext import nan_null_sql
from barworks.schemas import OHLCV
from barworks.session import scratch_path
from barworks.sources import exchange_bars
from barworks.sources.store import Store
from barworks.sources.tables import read_table


def bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each provider bar with the time it was valid."""
    return bar_versions.bar_history(exchange_bars.provider_bars(read_table(spark, tables_dir, "provider_bars")))


def compare_providers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where both providers disagree, per symbol and interval; ``out_dir/differing`` lists each such bar with both values."""
    out = out_dir or scratch_path(spark, "providers")
    bar_versions.paired_bars(exchange_bars.provider_bars(read_table(spark, tables_dir, "provider_bars")),
                             exchange_bars.payload_bars(read_table(spark, tables_dir, "provider_payloads"))) \
        .write.parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    bar_versions.differing(pairs).write.parquet(f"{out}/differing")
    return bar_versions.agreement(pairs)


def repair_gaps(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The gaps of the refreshed series and the bars that fill them, which are added to the store at ``store_dir``."""
    sources = {"provider": exchange_bars.provider_bars(read_table(spark, tables_dir, "provider_bars")),
               "payload": exchange_bars.payload_bars(read_table(spark, tables_dir, "provider_payloads")),
               "lake": exchange_bars.lake_bars(read_table(spark, tables_dir, "lake_objects"))}
    return gap_repair.repair_gaps(read_table(spark, tables_dir, "refreshed_bars"), sources,
                                  Store(spark, store_dir or scratch_path(spark, "filled")))


# ---------------------------------------------------------------- reference SQL


def _exchange_time(text: str) -> str:
    return f"TRY_CAST(regexp_replace(trim({text}), ' ?(Z|[+-]\\d\\d:\\d\\d)$', '') AS TIMESTAMP)"


_VALUES = ", ".join(f"{nan_null_sql(c)} AS {c}" for c in OHLCV)
_ROW = f"({', '.join(OHLCV)})"
_LIST = ", ".join(OHLCV)

_PROVIDER = f"""SELECT upper(symbol) AS symbol, interval, {_exchange_time('bar_time')} AS ts, fetched_at, fetch_id AS n, {_VALUES}
  FROM provider_bars"""

_PAYLOAD = f"""SELECT upper(p.symbol) AS symbol, CASE WHEN function = 'TIME_SERIES_DAILY' THEN '1d' WHEN p.interval = '60min' THEN '1h'
    ELSE replace(p.interval, 'min', 'm') END AS interval, a.timestamp AS ts, fetched_at, p.payload_id AS n, {_VALUES}
  FROM ({PAYLOAD_INGEST_SQL}) a JOIN provider_payloads p USING (payload_id)"""

BAR_HISTORY_SQL = f"""WITH f AS ({_PROVIDER}),
s AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY symbol, interval, ts, fetched_at ORDER BY n DESC) = 1),
b AS (SELECT *, row_number() OVER w AS k, lag({_ROW}) OVER w AS before FROM s WINDOW w AS (PARTITION BY symbol, interval, ts ORDER BY fetched_at)),
c AS (SELECT * FROM b WHERE k = 1 OR before IS DISTINCT FROM {_ROW})
SELECT symbol, interval, ts AS timestamp, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY symbol, interval, ts ORDER BY fetched_at) AS valid_to, {_LIST} FROM c"""

_NEWEST = "QUALIFY row_number() OVER (PARTITION BY symbol, interval, ts ORDER BY fetched_at DESC, n DESC) = 1"

COMPARE_PROVIDERS_SQL = f"""WITH a AS (SELECT *, true AS here FROM ({_PROVIDER}) {_NEWEST}), b AS (SELECT *, true AS here FROM ({_PAYLOAD}) {_NEWEST})
SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.interval, b.interval) AS interval, count(a.here) AS first_bars,
       count(b.here) AS second_bars, count(*) FILTER (WHERE a.here AND b.here) AS common_bars,
       count(*) FILTER (WHERE a.here AND b.here AND ({" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in OHLCV)})) AS differing_bars,
       max(abs(a.close - b.close)) AS max_close_diff
FROM a FULL OUTER JOIN b ON a.symbol IS NOT DISTINCT FROM b.symbol AND a.interval IS NOT DISTINCT FROM b.interval
  AND a.ts IS NOT DISTINCT FROM b.ts GROUP BY 1, 2"""

_LABELS = "MAP {'1h': 'hourly', '1d': 'daily', '1wk': 'weekly', '1mo': 'monthly', '60min': 'hourly'}"


def _label(name: str) -> str:
    return f"coalesce({_LABELS}[{name}], {name})"


REPAIR_GAPS_SQL = f"""WITH {LAKE_UPDATES_SQL},
g AS (SELECT *, {_label('timeframe')} AS label, expected_at - INTERVAL 5 HOUR AS local FROM ({BAR_GAPS_SQL})),
known AS (SELECT 1 AS place, 'provider' AS source, symbol, interval, ts, fetched_at, n, '' AS ord, {_LIST} FROM ({_PROVIDER})
  UNION ALL SELECT 2, 'payload', symbol, interval, ts, fetched_at, n, '', {_LIST} FROM ({_PAYLOAD})
  UNION ALL SELECT 3, 'lake', upper(sym), tf, {_exchange_time('timestamp')}, NULL, NULL, ord, {_VALUES} FROM u),
offers AS (SELECT *, {_label('interval')} AS label FROM known WHERE close IS NOT NULL)
SELECT g.symbol, g.timeframe, g.expected_at, k.source, {", ".join(f"k.{c}" for c in OHLCV)}
FROM g LEFT JOIN offers k ON upper(g.symbol) = k.symbol AND g.label = k.label
  AND CASE WHEN g.label = 'hourly' THEN g.local = k.ts ELSE CAST(g.local AS DATE) = CAST(k.ts AS DATE) END
QUALIFY row_number() OVER (PARTITION BY g.symbol, g.timeframe, g.expected_at
  ORDER BY place, fetched_at DESC NULLS LAST, n DESC NULLS LAST, ord DESC) = 1"""
