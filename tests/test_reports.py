"""Reports, reconciliation, saved exchanges and mirrored objects, against plain loops on small or stored rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barworks.functions.text import json_object
from barworks.operators import documents, ivf_index, similar
from barworks.plans import bars, reports, vectors
from barworks.sources.tables import read_table
from tests.compare import compare


def smoothed(values, rate):
    out = []
    for x in values:
        out.append(out[-1] + rate * (x - out[-1]) if out else x)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_technical_report_equals_a_plain_loop(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    series = defaultdict(list)
    for r in read_table(spark, tables, "warehouse_bars").collect():
        if r.close is not None and r.close == r.close:
            series[r.symbol, r.timeframe].append(r)
    found = {(r.symbol, r.timeframe): r for r in reports.technical_report(spark, tables).collect()}
    assert found.keys() == series.keys()
    for key, rows in series.items():
        rows.sort(key=lambda r: (r.timestamp, r.id))
        close = [r.close for r in rows]
        macd = [a - b for a, b in zip(smoothed(close, 2 / 13), smoothed(close, 2 / 27), strict=True)]
        moves = [b - a for a, b in zip(close, close[1:], strict=False)]
        up, down = (smoothed([max(s * m, 0) for m in moves], 1 / 14)[-1:] or [0] for s in (1, -1))
        strength = 100 * up[0] / (up[0] + down[0]) if len(moves) >= 14 and up[0] + down[0] else None
        lows, highs = ([v for v in (getattr(r, c) for r in rows[-20:]) if v is not None] for c in ("low", "high"))
        want = [close[-1], *(sum(close[-n:]) / n if len(close) >= n else None for n in (20, 50, 200)), strength, macd[-1],
                smoothed(macd, 2 / 10)[-1], min(lows, default=None), max(highs, default=None)]
        assert found[key].timestamp == rows[-1].timestamp
        for got, value in zip(tuple(found[key])[3:], want, strict=True):
            assert (got is None) == (value is None) and (value is None or abs(got - value) < 1e-6), key


def test_similar_periods_in_small_chunks(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    bars = read_table(spark, tables, "refreshed_bars").where("timeframe = 'hourly'")
    watch = read_table(spark, tables, "symbols").where("watch_rank is not null")
    whole, cut = (sorted(map(tuple, similar.similar_periods(bars, watch, chunk_rows=n).collect())) for n in (100_000, 50))
    assert whole and [r[:4] for r in whole] == [r[:4] for r in cut]


def test_month_documents_list_bars_in_order(spark):
    rows = [("A", dt.datetime(2030, 1, d), i, 1.0, 2.0, 0.5, float(i), 7.0) for i, d in ((2, 3), (1, 3), (3, 1))]
    bars_ = spark.createDataFrame(rows, "symbol string, timestamp timestamp_ntz, id long, open double, high double, low double, "
                                        "close double, volume double")
    found = documents.source_documents(spark.createDataFrame([], "id long, content string"), bars_).first()
    line = "2030-01-0{} 00:00: Open $1.00, High $2.00, Low $0.50, Close ${}.00, Volume 7".format
    assert (found.source_id, found.content) == ("A/2030-01", "\n".join(["A", line(1, 3), line(3, 1), line(3, 2)]))


def test_the_vector_index_is_built_once(spark, data_root, tmp_path, monkeypatch):
    tables = os.path.join(data_root, "sf0.01")
    first = sorted(vectors.ivf_search(spark, tables, index_dir=str(tmp_path)).collect())
    monkeypatch.setattr(ivf_index.vectors, "ivf_cells", None)
    assert first and first == sorted(vectors.ivf_search(spark, tables, index_dir=str(tmp_path)).collect())


def test_only_whole_json_objects_count(spark):
    good = ['{"a": 1}', ' \n{"a": 1}\n ']
    bad = ['{"a": 1} x', '{"a": 1} x }', '{"a": 1}] x', '{"a": 1},{}] x', '{"a": 1},{"b": 2}', "[1]", "", "null", '{"a": 1', '{"a": 1}}', None]
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "t string, good boolean")
    assert rows.where(json_object("t").isNotNull() != F.col("good")).collect() == []


def test_months_are_reduced_alike_whatever_their_length(spark):
    days = [dt.datetime(2030, 1, 31) + dt.timedelta(days=29 * i) for i in range(20)]
    rows = [("A", "daily", d, i, 1.0, 1.0, 1.0, float(i % 5), 1.0) for i, d in enumerate(days)]
    bars = spark.createDataFrame(rows, "symbol string, timeframe string, timestamp timestamp_ntz, id long, open double, high double, "
                                       "low double, close double, volume double")
    moves = [float(b[7] - a[7]) for a, b in zip(rows, rows[1:], strict=False)]
    up, down = (smoothed([max(s * m, 0) for m in moves], 1 / 14)[-1] for s in (1, -1))
    assert abs(reports.report.technical_report(bars).first().rsi_14 - 100 * up / (up + down)) < 1e-9
