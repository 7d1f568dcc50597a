"""Versions of bars, gap repair, price cycles and forecasts, against plain loops on small or stored rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barworks.operators import bar_versions, cycles, market
from barworks.plans import history, reports
from barworks.sources.tables import read_table

BARS = "symbol string, timeframe string, timestamp timestamp_ntz, id long, close double"


def walked_phases(closes):
    """Phases as (start, end, direction, confirmed) positions, looking at every close in turn."""
    high = low = 0
    way, turns = None, []
    for i, c in enumerate(closes):
        high, low = (i if c > closes[high] else high), (i if c < closes[low] else low)
        if way != "up" and c / closes[low] >= 1.2:
            turns.append((low, "up"))
            way, high, low = "up", i, i
        elif way != "down" and c / closes[high] <= 0.8:
            turns.append((high, "down"))
            way, high, low = "down", i, i
    ends = [t[0] for t in turns[1:]] + [high if way == "up" else low]
    return [(a, z, d, n < len(turns) - 1) for n, ((a, d), z) in enumerate(zip(turns, ends, strict=True))] if turns else []


def assert_phases(found, series):
    want = set()
    for key, rows in series.items():
        rows.sort(key=lambda r: (r[0], r[1]))
        for a, z, way, confirmed in walked_phases([r[2] for r in rows]):
            want.add((*key, rows[a][0], rows[z][0], way, rows[a][2], rows[z][2], confirmed))
    got = [(r.symbol, r.timeframe, r.started_at, r.ended_at, r.direction, r.start_close, r.end_close, r.confirmed) for r in found]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_cycles_of_stored_series(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    series = defaultdict(list)
    for r in read_table(spark, tables, "refreshed_bars").distinct().collect():
        if r.close is not None and r.close > 0:
            series[r.symbol, r.timeframe].append((r.timestamp, r.id, r.close))
    assert_phases(reports.price_cycles(spark, tables).collect(), series)


def test_price_cycles_of_rough_and_flat_series(spark):
    rng, rows = random.Random(5), []
    # Made-up walks: steps around the turning point, few distinct closes, and one that never moves.
    for s, step in enumerate([0.01, 0.05, 0.1, 0.2, 0.5, 0.0] * 5):
        close = 10.0
        for i in range(150):
            close = max(1.0, round(close * (1 + rng.uniform(-step, step)), 1 if s % 2 else 6))
            rows.append((f"S{s}", "daily", dt.datetime(2030, 1, 1) + dt.timedelta(days=i), i, close))
    series = defaultdict(list)
    for symbol, timeframe, at, i, close in rows:
        series[symbol, timeframe].append((at, i, close))
    assert_phases(cycles.price_cycles(spark.createDataFrame(rows, BARS)).collect(), series)
    assert cycles.price_cycles(spark.createDataFrame([], BARS)).count() == 0


def test_forecasts_hold_four_of_five_next_closes_and_ignore_later_bars(spark, sf001):
    bars = read_table(spark, sf001, "refreshed_bars").where("timeframe = 'daily' and close > 0")
    found = defaultdict(list)
    for r in market.forecast_range(bars).collect():
        assert r.range_low <= r.range_high
        found[r.symbol].append(r)
    hits = []
    for rows in found.values():
        rows.sort(key=lambda r: r.timestamp)
        own = [a.range_low <= b.close <= a.range_high for a, b in zip(rows, rows[1:], strict=False)]
        assert len(own) < 200 or 0.7 <= sum(own) / len(own) <= 0.9
        hits += own
    assert 0.75 <= sum(hits) / len(hits) <= 0.85
    cut = "timestamp < timestamp_ntz '2031-01-01'"
    early, same = (sorted(map(tuple, df.collect())) for df in (market.forecast_range(bars.where(cut)), market.forecast_range(bars).where(cut)))
    assert early and early == same
    assert sorted(map(tuple, market.forecast_range(bars, chunk_rows=40).where(cut).collect())) == same


def test_versions_change_with_values_only(spark):
    bar = dt.datetime(2030, 1, 2)
    closes = [1.0, 1.0, None, None, 2.0, 1.0]
    rows = [("A", "1d", bar, (dt.datetime(2030, 2, d), "", d), c, c, c, c, c) for d, c in enumerate(closes, 1)]
    # A lesser fetch of the same moment doesn't count, and neither do copies.
    rows += [("A", "1d", bar, (dt.datetime(2030, 2, 5), "", 0), *[9.0] * 5), rows[0]]
    frame = spark.createDataFrame(rows, "symbol string, interval string, timestamp timestamp_ntz, version struct<at: timestamp_ntz, "
                                        "path: string, number: long>, open double, high double, low double, close double, volume double")
    versions = bar_versions.bar_history(frame)
    found = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.close) for r in versions.orderBy("valid_from").collect()]
    assert found == [(1, 3, 1.0), (3, 5, None), (5, 6, 2.0), (6, None, 1.0)]
    known = {day: [r.close for r in bar_versions.known_at(versions, f"2030-02-0{day}").collect()] for day in (2, 3, 5, 9)}
    assert known == {2: [1.0], 3: [None], 5: [2.0], 9: [1.0]}
    assert bar_versions.known_at(versions, "2030-01-31").count() == 0


def test_differing_bars_are_written_with_both_values(spark, sf001, tmp_path):
    found = history.compare_providers(spark, sf001, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out" / "differing"))
    assert written.count() == found.agg(F.sum("differing_bars")).first()[0] > 0
    assert written.where("first <=> second").count() == 0
