"""Jobs that check the stored bars against the lake and report technical figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators import cycles, lake_merge, market, merge, outcomes, reconcile, report, similar
from barworks.plans.refresh import LAKE_UPDATES_SQL
from barworks.schemas import OHLCV
from barworks.session import scratch_path
from barworks.sources.tables import read_table, watch_list

KEY = ["symbol", "timeframe", "timestamp"]


def reconcile_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per series, how many bars of the lake the store has, lacks or holds with other values.

    The bars to load again are written to ``out_dir``.
    """
    updates, _ = lake_merge.snapshot_updates(read_table(spark, tables_dir, "lake_objects"))
    stored = read_table(spark, tables_dir, "refreshed_bars")
    return reconciled(merge.winning_updates(updates, KEY, lake_merge.ORDER, OHLCV), stored, out_dir)


def reconciled(lake: DataFrame, stored: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Compare the lake's bars with stored ones, of which the greatest ``id`` counts, and write what must be loaded again."""
    spark, out = lake.sparkSession, out_dir or scratch_path(lake.sparkSession, "reconciled")
    lake.write.parquet(f"{out}/lake")
    merge.winning_updates(stored, KEY, ["id"], OHLCV).write.parquet(f"{out}/stored")
    expected, kept = (spark.read.parquet(f"{out}/{name}") for name in ("lake", "stored"))
    reconcile.compare_weeks(expected, kept).write.parquet(f"{out}/weeks")
    weeks = spark.read.parquet(f"{out}/weeks")
    reconcile.differences(expected, kept, weeks).write.parquet(f"{out}/differences")
    found = spark.read.parquet(f"{out}/differences")
    found.where("problem != 'extra'").write.parquet(f"{out}/reload")
    return reconcile.series_summary(weeks, found)


def technical_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest technical figures of every stored series."""
    return report.technical_report(read_table(spark, tables_dir, "warehouse_bars"))


def similar_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past periods whose hourly returns ran most like the newest ones of each watch-list symbol."""
    bars = read_table(spark, tables_dir, "refreshed_bars").where(F.col("timeframe") == "hourly")
    return similar.similar_periods(bars, watch_list(read_table(spark, tables_dir, "symbols")))


def analysis_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the prices of each saved analysis' symbols moved in the week after it."""
    return outcomes.analysis_outcomes(read_table(spark, tables_dir, "analyses"), read_table(spark, tables_dir, "refreshed_bars"))


def market_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's change over one, three and six months beside the whole market's."""
    return market.market_comparison(read_table(spark, tables_dir, "refreshed_bars"))


def price_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rising and falling phases of every stored series."""
    return cycles.price_cycles(read_table(spark, tables_dir, "refreshed_bars"))


def forecast_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every daily bar, the range that holds the next close in four of five cases."""
    return market.forecast_range(read_table(spark, tables_dir, "refreshed_bars"))


# ---------------------------------------------------------------- reference SQL

_DIFFERS = " OR ".join(f"l.{c} IS DISTINCT FROM s.{c}" for c in OHLCV)

RECONCILE_STORE_SQL = f"""WITH {LAKE_UPDATES_SQL},
expected AS (SELECT sym AS symbol, tf AS timeframe, ts AS timestamp, {", ".join(OHLCV)}, true AS here
      FROM u QUALIFY row_number() OVER (PARTITION BY sym, tf, ts ORDER BY ord DESC) = 1),
kept AS (SELECT symbol, timeframe, timestamp, {", ".join(OHLCV)}, true AS here
      FROM refreshed_bars QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, timestamp ORDER BY id DESC) = 1),
both_sides AS (SELECT coalesce(l.symbol, s.symbol) AS symbol, coalesce(l.timeframe, s.timeframe) AS timeframe, l.here AS a, s.here AS b,
             l.here AND s.here AND ({_DIFFERS}) AS differs
      FROM expected l FULL OUTER JOIN kept s ON l.symbol IS NOT DISTINCT FROM s.symbol AND l.timeframe IS NOT DISTINCT FROM s.timeframe
        AND l.timestamp IS NOT DISTINCT FROM s.timestamp)
SELECT symbol, timeframe, count(a) AS lake_bars, count(b) AS stored_bars, count(*) FILTER (WHERE b IS NULL) AS missing_bars,
       count(*) FILTER (WHERE a IS NULL) AS extra_bars, count(*) FILTER (WHERE differs) AS differing_bars,
       count(*) FILTER (WHERE b IS NULL OR differs) = 0 AS complete
FROM both_sides GROUP BY ALL"""

SIMILAR_PERIODS_SQL = """WITH b AS (SELECT * FROM refreshed_bars WHERE timeframe = 'hourly'),
f AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY timestamp, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM b),
p AS (SELECT *, lag(c) OVER (PARTITION BY symbol ORDER BY timestamp, id) AS before FROM f),
r AS (SELECT symbol, timestamp, id, CASE WHEN before <> 0 THEN (c / before - 1) * 100 END AS r FROM p),
w AS (SELECT symbol, timestamp, id, first_value(timestamp) OVER x AS start, count(r) OVER x AS n, list(r) OVER x AS v
      FROM r WINDOW x AS (PARTITION BY symbol ORDER BY timestamp, id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
k AS (SELECT * FROM w WHERE n = 20),
q AS (SELECT DISTINCT k.* FROM k JOIN symbols s ON s.symbol = k.symbol AND s.watch_rank IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY k.symbol ORDER BY k.timestamp DESC, k.id DESC) = 1),
d AS (SELECT q.symbol, k.symbol AS match_symbol, k.timestamp AS match_end, k.id, list_distance(q.v, k.v) AS distance
      FROM q JOIN k ON k.timestamp < q.start)
SELECT symbol, CAST(rank AS INTEGER) AS rank, match_symbol, match_end, distance
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY distance, match_symbol, match_end, id) AS rank FROM d) WHERE rank <= 5"""

ANALYSIS_OUTCOMES_SQL = """WITH p AS (SELECT symbol, CAST(CAST(timestamp AS DATE) AS TIMESTAMP) + INTERVAL 21 HOUR AS at, close
  FROM refreshed_bars WHERE timeframe = 'daily' AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(timestamp AS DATE) ORDER BY timestamp DESC, id DESC) = 1),
a AS (SELECT id, unnest(list_distinct(symbols)) AS symbol, created_at, created_at + INTERVAL 7 DAY AS later FROM analyses),
b AS (SELECT a.*, p.at AS base_at, p.close AS base_close FROM a ASOF LEFT JOIN p ON a.symbol = p.symbol AND a.created_at >= p.at),
l AS (SELECT b.*, p.at AS later_at, p.close AS l FROM b ASOF LEFT JOIN p ON b.symbol = p.symbol AND b.later >= p.at),
r AS (SELECT id, symbol, base_close, CASE WHEN later_at IS DISTINCT FROM base_at
        AND EXISTS (SELECT 1 FROM p WHERE p.symbol = l.symbol AND p.at >= l.later) THEN l END AS later_close FROM l)
SELECT *, CASE WHEN base_close <> 0 THEN (later_close / base_close - 1) * 100 END AS change_pct FROM r"""

MARKET_COMPARISON_SQL = """WITH c AS (SELECT symbol, CAST(timestamp AS DATE) AS day, close FROM refreshed_bars
  WHERE timeframe = 'daily' AND close > 0 AND lower(CAST(close AS VARCHAR)) <> 'nan'
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(timestamp AS DATE) ORDER BY timestamp DESC, id DESC) = 1),
r AS (SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS r, max(day) OVER (PARTITION BY symbol) AS newest FROM c),
d AS (SELECT day, coalesce(avg(r), 0) AS mean FROM r GROUP BY day),
i AS (SELECT day, product(1 + mean) OVER (ORDER BY day) AS level FROM d),
p AS (SELECT r.*, level FROM r JOIN i USING (day)),
a AS (SELECT p.*, m.months FROM p, (VALUES (1), (3), (6)) m(months) WHERE day <= newest - to_months(m.months)
  QUALIFY row_number() OVER (PARTITION BY symbol, m.months ORDER BY day DESC) = 1)
SELECT a.symbol, a.months, a.day AS start_date, z.day AS end_date, (z.close / a.close - 1) * 100 AS change_pct,
       (z.level / a.level - 1) * 100 AS market_pct, (z.close / a.close - z.level / a.level) * 100 AS excess_pct
FROM a JOIN p z ON z.symbol IS NOT DISTINCT FROM a.symbol AND z.day = a.newest"""
