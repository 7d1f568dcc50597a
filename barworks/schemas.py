"""Column sets and fixed vocabularies of the bar tables."""

from __future__ import annotations

OHLCV = ["open", "high", "low", "close", "volume"]

# Indicator columns in the order the stored table holds them.
INDICATORS = ["sma_20", "sma_50", "sma_200", "daily_return", "volatility_10d",
              "volume_change", "rs_50"]

BAR_COLUMNS = ["symbol", "timeframe", "timestamp"] + OHLCV + INDICATORS

# Stored timeframe labels and the provider codes and look-backs fetched for them.
LABEL_TO_INTERVAL = {"hourly": "1h", "daily": "1d", "weekly": "1wk", "monthly": "1mo"}
LABEL_TO_LOOKBACK = {"hourly": "60d", "daily": "1y", "weekly": "5y", "monthly": "10y"}
INTERVAL_TO_LABEL = {v: k for k, v in LABEL_TO_INTERVAL.items()}
LABELS = ["hourly", "daily", "weekly", "monthly"]

# Request periods understood by the bar query (1m is one month here).
PERIOD_TO_LABEL = {"1h": "hourly", "1d": "daily", "1w": "weekly", "1m": "monthly"}

# Order in which the bar query tries other timeframes when a series is empty.
FALLBACK_ORDER = ["daily", "hourly", "weekly", "monthly"]

# Look-backs an hourly history request cannot have; they are clamped to 60d.
HOURLY_CLAMPED = ["1y", "2y", "5y", "10y", "max"]

# Lake CSV header: fixed leading columns, then the indicators the batch had.
SNAPSHOT_HEADER = ["symbol", "timestamp", "timeframe"] + OHLCV

NUMERIC_CSV_COLUMNS = OHLCV + INDICATORS
