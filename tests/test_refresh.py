"""Refreshing a stored summary: which old rows survive, idempotence and statuses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from helpers import make_df
from mailmetrics.plans.refresh import refresh_summary
from mailmetrics.plans.requests import refresh_status
from mailmetrics.schemas import SUMMARY, SUMMARY_FEEDS

AS_OF = dt.date(2024, 6, 15)


def _old_summary(spark):
    rows = [(1, 1, dt.date(2023, m, 1), c, D(m), None, None) for m in (1, 2) for c in range(1, 11)]
    rows += [(2, 2, dt.date(2023, m, 1), c, D(c), None, None) for m in (1, 2) for c in range(10, 21)]
    return spark.createDataFrame(rows, SUMMARY)


def _tables(spark):
    t = {n: make_df(spark, n, []) for n in SUMMARY_FEEDS}
    t["combined_totals"] = make_df(spark, "combined_totals", [
        dict(company_loc_id=1, period=dt.date(2024, 6, 1), seamless_eligible=D("300"))])
    return t


def _requests(spark, pairs):
    return make_df(spark, "summary_requests", [dict(request_id=i, company_loc_id=loc, program_id=p)
                                               for i, (loc, p) in enumerate(pairs)])


def _pairs(df):
    out = {}
    for r in df.collect():
        out[(r.company_loc_id, r.program_id)] = out.get((r.company_loc_id, r.program_id), 0) + 1
    return out


def test_requested_scope_replaces_only_requested_pairs(spark, tmp_path):
    old = _old_summary(spark)
    req = _requests(spark, [(1, 1), (1, 1)])
    first = refresh_summary(old, _tables(spark), req, AS_OF, str(tmp_path / "a"))
    assert _pairs(first) == {(1, 1): 20, (2, 2): 22}
    assert {r.period for r in first.where("company_loc_id = 1").collect()} == {dt.date(2024, 6, 1), dt.date(2024, 5, 1)}
    again = refresh_summary(first, _tables(spark), req, AS_OF, str(tmp_path / "b"))
    assert sorted(again.collect()) == sorted(first.collect())


def test_scope_all_wipes_every_old_row(spark, tmp_path):
    out = refresh_summary(_old_summary(spark), _tables(spark), _requests(spark, [(1, 1)]), AS_OF,
                          str(tmp_path / "a"), scope="all")
    assert _pairs(out) == {(1, 1): 20}


def test_null_program_changes_nothing(spark, tmp_path):
    old = _old_summary(spark)
    req = _requests(spark, [(1, None)])
    for scope in ("requested", "all"):
        out = refresh_summary(old, _tables(spark), req, AS_OF, str(tmp_path / scope), scope=scope)
        assert sorted(out.collect()) == sorted(old.collect())
    assert [r.status for r in refresh_status(req).collect()] == ["Incomplete"]


def test_reruns_with_missing_locations_add_nothing(spark, tmp_path):
    req = _requests(spark, [(None, 1), (None, 2), (1, 1)])
    runs = [_old_summary(spark)]
    for name in "abc":
        runs.append(refresh_summary(runs[-1], _tables(spark), req, AS_OF, str(tmp_path / name)))
    assert sorted(map(repr, runs[1].collect())) == sorted(map(repr, runs[2].collect())) == sorted(map(repr, runs[3].collect()))
    assert {r.status for r in spark.read.parquet(f"{tmp_path}/a_status/attempt=*").collect()} == {"Complete"}
