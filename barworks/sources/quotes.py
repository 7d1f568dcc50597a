"""Coin-quote snapshots: flat JSON objects stored at ``{COIN}/{yyyy-MM-dd}/{HH-mm-ss}.json``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions.times import parse_bar_time

QUOTE_SCHEMA = ("id STRING, symbol STRING, name STRING, image STRING, market_cap_rank INT, "
                "current_price DOUBLE, market_cap DOUBLE, fully_diluted_valuation DOUBLE, "
                "total_volume DOUBLE, high_24h DOUBLE, low_24h DOUBLE, price_change_24h DOUBLE, "
                "price_change_percentage_24h DOUBLE, market_cap_change_24h DOUBLE, "
                "market_cap_change_percentage_24h DOUBLE, circulating_supply DOUBLE, total_supply DOUBLE, "
                "max_supply DOUBLE, ath DOUBLE, ath_change_percentage DOUBLE, ath_date STRING, atl DOUBLE, "
                "atl_change_percentage DOUBLE, atl_date STRING, last_updated STRING")

_KEY = r"^([^/]+)/(\d{4}-\d{2}-\d{2})/([^/]+)\.json$"


def read_quote_snapshots(objects: DataFrame) -> DataFrame:
    """Typed quote rows with coin, date and time taken from the object key.

    Missing fields are NULL; a body that does not parse still gives its row,
    with NULL fields.  ``last_updated`` is converted to a UTC timestamp.
    """
    q = F.from_json(F.col("body"), QUOTE_SCHEMA)
    return objects.select(
        "path",
        F.nullif(F.regexp_extract("path", _KEY, 1), F.lit("")).alias("coin"),
        F.nullif(F.regexp_extract("path", _KEY, 2), F.lit("")).try_cast("date").alias("quote_date"),
        F.nullif(F.regexp_extract("path", _KEY, 3), F.lit("")).alias("quote_time"),
        q["id"].alias("id"), q["symbol"].alias("symbol"), q["name"].alias("name"),
        q["market_cap_rank"].alias("market_cap_rank"), q["current_price"].alias("current_price"),
        q["market_cap"].alias("market_cap"), q["high_24h"].alias("high_24h"), q["low_24h"].alias("low_24h"),
        parse_bar_time(q["last_updated"]).alias("last_updated"))


def records_updated_on(quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """Quotes whose ``last_updated`` falls on ``as_of`` (UTC, half-open day)."""
    start = F.lit(as_of.isoformat()).cast("date").cast("timestamp_ntz")
    end = F.lit((as_of + dt.timedelta(days=1)).isoformat()).cast("date").cast("timestamp_ntz")
    lu = F.col("last_updated")
    return quotes.where((lu >= start) & (lu < end)) \
        .select("path", "coin", "last_updated", "current_price")
