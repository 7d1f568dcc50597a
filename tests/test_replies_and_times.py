"""Recorded model replies, time zone forms and times in JSON, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from barworks.functions.times import parse_bar_time


def test_time_zone_forms_are_converted(spark):
    forms = ["2024-03-08 09:30:00-05", "2024-03-08 09:30:00 -05:00", "2024-03-08 14:30:00 UTC", "2024-03-08 14:30:00+00"]
    got = spark.createDataFrame([(f,) for f in forms], "t string").select(parse_bar_time("t")).collect()
    assert [r[0] for r in got] == [dt.datetime(2024, 3, 8, 14, 30)] * 4
