"""SQL fragments shared by the reference statements of the jobs (DuckDB dialect)."""

from __future__ import annotations


_ZONED = r"^(.*\d:\d\d(?::\d\d(?:\.\d+)?)?)(Z|[+-]\d\d:?\d\d)$"
_OFFSET = r"([+-])(\d\d):?(\d\d)$"


def bar_time_sql(x: str) -> str:
    """Bar time text to a UTC timestamp: zones applied, bare dates at midnight."""
    t = f"trim({x})"
    local = f"regexp_extract({t}, '{_ZONED}', 1)"
    zone = f"regexp_extract({t}, '{_ZONED}', 2)"
    secs = (f"(CASE WHEN {zone} = 'Z' THEN 0 ELSE "
            f"(CASE WHEN regexp_extract({zone}, '{_OFFSET}', 1) = '-' THEN -1 ELSE 1 END) * "
            f"(CAST(regexp_extract({zone}, '{_OFFSET}', 2) AS BIGINT) * 3600 + "
            f"CAST(regexp_extract({zone}, '{_OFFSET}', 3) AS BIGINT) * 60) END)")
    return (f"(CASE WHEN {local} <> '' THEN TRY_CAST({local} AS TIMESTAMP) - to_seconds({secs}) "
            f"ELSE TRY_CAST({t} AS TIMESTAMP) END)")


def is_nan_sql(x: str) -> str:
    """NaN test that survives DuckDB's statistics folding (Parquet stats omit NaN)."""
    return f"(lower(CAST({x} AS VARCHAR)) = 'nan')"


def nan_null_sql(x: str) -> str:
    return f"(CASE WHEN {is_nan_sql(x)} THEN NULL ELSE {x} END)"


def series_window(frame: str = "", keys: str = "symbol, timeframe", order: str = "timestamp") -> str:
    return f"(PARTITION BY {keys} ORDER BY {order} {frame})"


def indicators_cte(source: str, keys: str = "symbol, timeframe", extra: str = "") -> str:
    """CTE text computing all indicators over ``source`` as ``ind``."""
    def w(frame: str = "") -> str:
        return series_window(frame, keys)

    def rows(n: int) -> str:
        return f"ROWS BETWEEN {n} PRECEDING AND CURRENT ROW"

    def sma(n: int) -> str:
        return (f"CASE WHEN count(close) OVER {w(rows(n - 1))} = {n} "
                f"THEN avg(close) OVER {w(rows(n - 1))} END")

    cum = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return f"""
ind_a AS (
  SELECT *{extra},
    {sma(20)} AS sma_20_, {sma(50)} AS sma_50_, {sma(200)} AS sma_200_,
    last_value(close IGNORE NULLS) OVER {w(cum)} AS c_ff,
    last_value(volume IGNORE NULLS) OVER {w(cum)} AS v_ff
  FROM {source}),
ind_b AS (
  SELECT *, lag(c_ff) OVER {w()} AS c_prev, lag(v_ff) OVER {w()} AS v_prev FROM ind_a),
ind_c AS (
  SELECT *,
    CASE WHEN c_prev <> 0 THEN (c_ff / c_prev - 1) * 100 END AS daily_return_,
    CASE WHEN v_prev <> 0 THEN (v_ff / v_prev - 1) * 100 END AS volume_change_
  FROM ind_b),
ind AS (
  SELECT *,
    CASE WHEN count(daily_return_) OVER {w(rows(9))} = 10
         THEN stddev_samp(daily_return_) OVER {w(rows(9))} END AS volatility_10d_,
    CASE WHEN sma_50_ <> 0 THEN close / sma_50_ END AS rs_50_
  FROM ind_c)"""


NUMBER_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$|^\s*[+-]?(NaN|Infinity|inf)\s*$"


def number_sql(x: str) -> str:
    """Text to double when it is a number, else NULL."""
    return f"(CASE WHEN regexp_matches({x}, '{NUMBER_RE}') THEN TRY_CAST({x} AS DOUBLE) END)"
