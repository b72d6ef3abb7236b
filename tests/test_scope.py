"""Feeds are cut to the wanted months and locations."""

from __future__ import annotations

import datetime as dt

from mailmetrics.operators.scope import filter_scope


def test_rows_of_the_wanted_locations_stay_once(spark):
    month = dt.date(2024, 1, 1)
    feed = spark.createDataFrame([(i % 50 or None, month, i) for i in range(500)], "company_loc_id long, period date, x long")
    wanted = spark.createDataFrame([(i,) for i in range(5, 50, 5)] * 2 + [(None,)], "company_loc_id long")
    assert filter_scope(feed, [month], wanted).count() == 90
    assert filter_scope(feed, [dt.date(2024, 2, 1)], wanted).count() == 0
    assert filter_scope(feed, None, wanted.limit(0)).count() == 0
