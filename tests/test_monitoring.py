"""Expected values worked out by hand for gaps, stale series, refetches and symbol interest."""

from __future__ import annotations

import datetime as dt

from barworks.operators.health import bar_gaps, stale_series
from barworks.operators.interest import symbol_interest
from barworks.sources.payloads import refetch_plan

BARS = "symbol string, timeframe string, timestamp timestamp_ntz, created_at timestamp_ntz"


def march(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    """2030-03-01 is a Friday."""
    return dt.datetime(2030, 3, day, hour, minute)


def test_gaps_skip_the_weekend_and_longer_bars_count_by_date(spark):
    rows = [("A", "hourly", march(1, 19, 30)), ("A", "hourly", march(4, 15, 30)), ("A", "hourly", march(4, 15, 30)),
            ("A", "1d", march(1)), ("A", "1d", march(5, 5)), (None, "daily", march(4, 5)), ("A", "odd", march(1))]
    got = bar_gaps(spark.createDataFrame([(*r, None) for r in rows], BARS)).collect()
    assert sorted(map(tuple, got)) == [
        ("A", "1d", march(4, 5)), ("A", "hourly", march(1, 20, 30)), ("A", "hourly", march(4, 14, 30))]


def test_series_are_stale_when_the_last_run_missed_a_bar(spark):
    rows = [("A", "hourly", march(1, 20, 30), march(4, 15, 10)), ("A", "daily", march(4), march(4, 6)),
            ("A", "monthly", march(1, 5), march(1, 6))]
    got = stale_series(spark.createDataFrame([("A",), ("A",)], "symbol string"), spark.createDataFrame(rows, BARS))
    assert sorted(map(tuple, got.collect())) == [
        ("A", "daily", march(4), march(4, 5), 54_600, False),
        ("A", "hourly", march(1, 20, 30), march(4, 14, 30), 240_000, True),
        ("A", "monthly", march(1, 5), march(1, 5), 295_800, False),
        ("A", "weekly", None, march(4, 5), None, True)]


def test_only_groups_whose_newest_payload_is_rejected_are_fetched_again(spark):
    good = '{"Time Series (5min)": {"2030-03-01 10:00:00": {"1. open": "1", "2. high": "1", "3. low": "1", ' \
           '"4. close": "1", "5. volume": "1"}}}'
    rows = [(1, march(1), "A", "5min", "{"), (2, march(2), "A", "5min", good),
            (3, march(1), "B", "5min", good), (4, march(1), "B", "5min", '{"Information": "later"}'),
            (5, march(1), "B", None, "{")]
    df = spark.createDataFrame([(*r[:3], "TIME_SERIES_INTRADAY", *r[3:]) for r in rows], (
        "payload_id long, fetched_at timestamp_ntz, symbol string, function string, interval string, body string"))
    assert sorted(map(tuple, refetch_plan(df).collect())) == [
        (4, "B", "information", "5m", "5d"), (5, "B", "invalid_json", "1h", "60d")]


def test_symbols_count_as_whole_words_and_repeated_questions_once(spark):
    # Chat turns made up for this test.
    rows = [("c1", 0, False, "Is v. over BRK.B?", march(2)), ("c1", 0, False, "Is v. over BRK.B?", march(1)),
            ("c1", 2, False, "V2 or éV", march(1)), ("c1", 4, False, "brk, b", march(1)), ("c2", 0, True, "V", march(1)),
            ("c1", 6, False, "V V", march(1)), ("c3", 0, False, None, march(1))]
    messages = spark.createDataFrame(
        rows, "chat_id string, turn long, is_bot boolean, message_text string, created_at timestamp_ntz")
    symbols = spark.createDataFrame([("V",), ("BRK.B",), ("V",), (None,)], "symbol string")
    assert sorted(map(tuple, symbol_interest(messages, symbols).collect())) == [
        ("BRK.B", march(1).date(), 1, 1), ("V", march(1).date(), 2, 1)]
