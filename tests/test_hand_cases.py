"""Hand-worked cases: tiny inputs built here, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barworks.functions import text
from barworks.functions.times import parse_bar_time
from barworks.operators import lookup, ranking, resample, status
from barworks.sources import lake, payloads

T0 = dt.datetime(2024, 1, 1)


def series(spark, closes, volumes=None):
    volumes = volumes or [1.0] * len(closes)
    rows = [("AAA", "daily", T0 + dt.timedelta(days=i), None if c is None else float(c),
             None if v is None else float(v)) for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, "symbol string, timeframe string, timestamp timestamp_ntz, close double, "
                                       "volume double")


def column(df, name):
    return [r[name] for r in df.orderBy("timestamp").collect()]


def test_resample_takes_first_open_and_last_close(spark):
    ticks = [(T0 + dt.timedelta(minutes=i), p, s) for i, (p, s) in enumerate([(10, 1), (12, 2), (9, 3), (11, 4)])]
    df = spark.createDataFrame([("AAA", t, float(p), float(p), float(p), float(p), float(s)) for t, p, s in ticks],
                               "symbol string, timestamp timestamp_ntz, open double, high double, low double, "
                               "close double, volume double")
    r = resample.resample_bars(df, grains=["1d"]).first()
    assert (r.open, r.high, r.low, r.close, r.volume, r.n) == (10, 12, 9, 11, 10, 4)


def test_resample_conserves_volume_at_every_grain(spark):
    rows = [("AAA", T0 + dt.timedelta(minutes=7 * i), 1.0, 2.0, 0.5, 1.5, float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp_ntz, open double, high double, "
                                     "low double, close double, volume double")
    sums = resample.resample_bars(df).groupBy("grain").agg(F.sum("volume").alias("v")).collect()
    assert {r.grain: r.v for r in sums} == {g: float(sum(range(500))) for g in resample.GRAINS}


def test_week_buckets_start_on_monday(spark):
    df = spark.createDataFrame([("AAA", dt.datetime(2024, 1, 7, 15), 1.0, 1.0, 1.0, 1.0, 1.0)],
                               "symbol string, timestamp timestamp_ntz, open double, high double, low double, "
                               "close double, volume double")
    assert resample.resample_bars(df, grains=["1wk"]).first().bucket == dt.datetime(2024, 1, 1)


def test_latest_bars_keeps_the_newest_oldest_first(spark):
    df = series(spark, [1, 2, 3, 4, 5])
    out = ranking.latest_bars(df, 3).orderBy("position").collect()
    assert [r.timestamp.day for r in out] == [3, 4, 5] and [r.position for r in out] == [1, 2, 3]


def test_table_status_has_one_row_for_an_empty_table(spark):
    empty = series(spark, [1]).limit(0)
    r = status.table_status(empty).collect()
    assert len(r) == 1 and r[0].total_records == 0 and r[0].has_data is False


@pytest.mark.parametrize("raw,wall,expected", [
    ("2024-03-08 09:30:00-05:00", False, dt.datetime(2024, 3, 8, 14, 30)),
    ("2024-03-08 09:30:00-05:00", True, dt.datetime(2024, 3, 8, 9, 30)),
    ("2024-03-08 09:30:00", False, dt.datetime(2024, 3, 8, 9, 30)),
    ("2024-03-08", False, dt.datetime(2024, 3, 8)),
    ("2024-03-08T09:30:00.000Z", False, dt.datetime(2024, 3, 8, 9, 30)),
    ("not a time", False, None),
])
def test_parse_bar_time(spark, raw, wall, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(parse_bar_time("s", wall).alias("t")).first().t
    assert got == expected


def test_known_period_overrides_timeframe(spark):
    req = spark.createDataFrame([(1, "AAA", "1w", "daily", None), (2, "AAA", "7d", "Daily", None)],
                                "request_id long, symbol string, period string, timeframe string, limit_rows int")
    got = {r.request_id: r.timeframe_used for r in lookup.resolve_timeframe(req).collect()}
    assert got == {1: "weekly", 2: "Daily"}


def _bars(spark, rows):
    return spark.createDataFrame(rows, "symbol string, timeframe string, timestamp timestamp_ntz, open double, "
                                       "high double, low double, close double, volume double")


def _legacy(spark, rows):
    return spark.createDataFrame(rows, "symbol string, timestamp timestamp_ntz, open double, high double, "
                                       "low double, close double, volume double")


def test_legacy_rows_are_labelled_with_the_request(spark):
    req = spark.createDataFrame([(1, "AAA", None, "weekly", None)],
                                "request_id long, symbol string, period string, timeframe string, limit_rows int")
    out = lookup.bars_with_legacy_fallback(req, _bars(spark, []).limit(0),
                                           _legacy(spark, [("AAA", T0, 1.0, 1.0, 1.0, 1.0, 1.0)])).collect()
    assert [(r.timeframe, r.source) for r in out] == [("weekly", "legacy")]


def test_empty_request_falls_back_in_order(spark):
    req = spark.createDataFrame([(1, "AAA", None, "monthly", None)],
                                "request_id long, symbol string, period string, timeframe string, limit_rows int")
    stored = _bars(spark, [("AAA", "hourly", T0, 1.0, 1.0, 1.0, 1.0, 1.0),
                           ("AAA", "weekly", T0, 1.0, 1.0, 1.0, 1.0, 1.0)])
    out = lookup.timeframe_fallback(req, stored, _legacy(spark, []).limit(0)).collect()
    assert out[0].timeframe_used == "hourly"


@pytest.mark.parametrize("question,expected", [
    ("give me the market", ["V", "MA"]),
    ("hello", ["AAPL", "MSFT", "GOOG", "AMZN"]),
])
def test_mentioned_symbols_match_substrings(spark, question, expected):
    watch = ["AAPL", "MSFT", "GOOG", "AMZN", "META", "TSLA", "JPM", "BAC", "V", "MA"]
    df = spark.createDataFrame([(question,)], "q string")
    assert df.select(text.mentioned_symbols("q", watch).alias("s")).first().s == expected


def test_tags_are_case_sensitive(spark):
    watch = ["AAPL", "MSFT", "MA"]
    df = spark.createDataFrame([("aapl and MACD",)], "a string")
    assert df.select(text.tag_symbols("a", watch).alias("s")).first().s == ["MA"]


def test_time_period_prefers_hourly(spark):
    df = spark.createDataFrame([("Daily and HOURLY moves",)], "a string")
    assert df.select(text.classify_time_period("a").alias("p")).first().p == "hourly"


def test_reply_without_candidates_is_kept_as_is(spark):
    df = spark.createDataFrame([('{"candidates": []}',), ('{"candidates":[{"content":{"parts":[{"text":"hi"}]}}]}',)],
                               "b string")
    assert [r.t for r in df.select(text.extract_completion("b").alias("t")).collect()] == ['{"candidates": []}', "hi"]


def test_note_beside_a_series_is_accepted_with_a_warning(spark):
    body = ('{"Note": "slow down", "Time Series (60min)": {"2024-01-02 10:00:00": {"1. open": "10.0", '
            '"2. high": "12.0", "3. low": "9.5", "4. close": "11.0", "5. volume": "300"}}}')
    df = spark.createDataFrame([(1, "AAA", "TIME_SERIES_INTRADAY", "60min", body)],
                               "payload_id long, symbol string, function string, interval string, body string")
    c = payloads.classify_payloads(df).first()
    accepted, rejected = payloads.ingest_payloads(df)
    assert (c.status, c.warning, c.n_points) == ("ok", True, 1)
    assert accepted.first().warning == "note" and rejected.count() == 0


def test_one_bad_value_voids_the_payload(spark):
    # made-up provider reply for the test: the second point's close is "None"
    body = ('{"Time Series (Daily)": {"2024-01-02": {"1. open": "1", "2. high": "2", "3. low": "0.5", '
            '"4. close": "1.5", "5. volume": "9"}, "2024-01-03": {"1. open": "1", "2. high": "2", '
            '"3. low": "0.5", "4. close": "None", "5. volume": "9"}}}')
    df = spark.createDataFrame([(1, "AAA", "TIME_SERIES_DAILY", None, body)],
                               "payload_id long, symbol string, function string, interval string, body string")
    accepted, rejected = payloads.ingest_payloads(df)
    assert accepted.count() == 0 and rejected.first().reason == "bad_value"


def _objects(spark, files):
    return spark.createDataFrame([(p, T0, len(c), c) for p, c in files],
                                 "path string, modification_time timestamp_ntz, length long, content string")


def test_each_file_binds_by_its_own_header(spark):
    short = "symbol,timestamp,timeframe,open,high,low,close,volume,daily_return,volume_change\nA,2024-01-01,1d,1,2,0.5,1.5,10,,7\n"
    long = ("symbol,timestamp,timeframe,open,high,low,close,volume,sma_20,sma_50,sma_200,daily_return,"
            "volatility_10d,volume_change,rs_50\nA,2024-01-02,1d,1,2,0.5,1.5,10,3,4,5,6,7,8,9\n")
    rows = {r.file_path: r for r in lake.scan_lake(_objects(spark, [("A/daily/a.csv", short),
                                                                     ("A/daily/b.csv", long)])).collect()}
    a, b = rows["A/daily/a.csv"], rows["A/daily/b.csv"]
    assert a.volume_change == 7 and a.sma_200 is None and a.daily_return is None
    assert (b.sma_200, b.daily_return, b.rs_50) == (5, 6, 9)


def test_distributed_numbering_is_dense_and_ordered(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("k")).repartition(9)
    got = ranking.number_in_order(df, [F.col("k").desc()], "n").collect()
    pairs = sorted((r.n, r.k) for r in got)
    assert [n for n, _ in pairs] == list(range(1, 2001))
    assert [k for _, k in pairs] == list(range(1999, -1, -1))
