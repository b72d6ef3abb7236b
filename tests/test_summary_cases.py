"""Hand-traced scorecard cases, in both the corrected and the legacy (as written) mode."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from helpers import make_df
from mailmetrics.plans.move_update import move_update_summary
from mailmetrics.plans.seamless import seamless_summary

JUN, MAY = dt.date(2024, 6, 1), dt.date(2024, 5, 1)
AS_OF = dt.date(2024, 6, 15)


def _empty_feeds(spark):
    return {n: make_df(spark, n, []) for n in
            ["combined_totals", "mailed_errors", "kul_errors", "redirect93_errors",
             "unmatched_errors", "owner_errors"]}


def _by_category(df):
    out = {}
    for r in df.collect():
        out[(r.company_loc_id, r.period, r.category_id)] = (
            r.summary_value, r.summary_pct, r.summary_owner)
    return out


@pytest.fixture(scope="module")
def seamless_tables(spark):
    t = _empty_feeds(spark)
    t["combined_totals"] = make_df(spark, "combined_totals", [
        dict(company_loc_id=1, period=JUN, seamless_eligible=D("300"), seamless_scanned=D("280"))])
    mailed = [(10, 10), (12, 10), (0, 10), (None, 10), (4, 10), (0, 0), (5, None)]
    t["mailed_errors"] = make_df(spark, "mailed_errors", [
        dict(company_loc_id=1, period=JUN, statement_piece_count=s, job_piece_count=j) for s, j in mailed]
        + [dict(company_loc_id=1, period=MAY, statement_piece_count=1, job_piece_count=2)])
    t["kul_errors"] = make_df(spark, "kul_errors", [dict(company_loc_id=1, period=JUN)] * 2)
    t["redirect93_errors"] = make_df(spark, "redirect93_errors", [dict(company_loc_id=1, period=JUN)])
    t["unmatched_errors"] = make_df(spark, "unmatched_errors", [dict(company_loc_id=1, period=JUN)] * 2)
    return t


def _values(result, loc, period, ids):
    return [result[(loc, period, c)][0] for c in ids]


SEAMLESS_IDS = [22, 1, 4, 5, 6, 7, 8, 9, 2, 3]


@pytest.mark.parametrize("mode,may_rate", [("corrected", D("0")), ("as_written", D("3.33"))])
def test_seamless_hand_traced(spark, seamless_tables, mode, may_rate):
    req = make_df(spark, "summary_requests", [dict(request_id=1, company_loc_id=1, program_id=1)])
    out = _by_category(seamless_summary(seamless_tables, req, AS_OF, mode=mode))
    assert len(out) == 20
    assert _values(out, 1, JUN, SEAMLESS_IDS) == [300, 280, 3, 2, 1, 3, 1, 2, 10, D("3.33")]
    assert _values(out, 1, MAY, SEAMLESS_IDS) == [None, None, 0, 0, 0, 0, 1, 0, 1, may_rate]
    assert all(v[1] is None and v[2] is None for v in out.values())


def test_seamless_skips_null_and_move_update_programs(spark, seamless_tables):
    req = make_df(spark, "summary_requests", [
        dict(request_id=1, company_loc_id=1, program_id=None),
        dict(request_id=2, company_loc_id=1, program_id=2),
        dict(request_id=3, company_loc_id=None, program_id=4),
        dict(request_id=4, company_loc_id=1, program_id=3),
        dict(request_id=5, company_loc_id=1, program_id=3)])
    rows = seamless_summary(seamless_tables, req, AS_OF).collect()
    # Program 3 for location 1 and program 4 for the NULL location: 2 units x 2 months x 10.
    assert len(rows) == 40
    null_loc = [r for r in rows if r.company_loc_id is None]
    assert {r.summary_value for r in null_loc if r.category_id in (22, 1)} == {None}


OWNERS = {
    (2, JUN): [40, 25, 15, 10, 5, 3, 2],
    (2, MAY): [30, 20, 10],
    (3, JUN): [9],
    (4, JUN): [5, 5, 5, 5, 5, 5],
    (4, MAY): [4, 2],
    (5, JUN): [8, None, None],
    (5, MAY): [3, 2],
}
ELIGIBLE = {(2, JUN): "10000", (2, MAY): "40000", (3, JUN): "1000", (4, JUN): "1000",
            (4, MAY): "0", (5, JUN): "1000", (5, MAY): "1000"}


@pytest.fixture(scope="module")
def mu_tables(spark):
    t = _empty_feeds(spark)
    t["combined_totals"] = make_df(spark, "combined_totals", [
        dict(company_loc_id=loc, period=p, move_update_eligible=D(v)) for (loc, p), v in ELIGIBLE.items()])
    rows = []
    for (loc, p), counts in OWNERS.items():
        for i, c in enumerate(counts):
            name = chr(ord("A") + i)
            rows.append(dict(company_loc_id=loc, period=p, mail_owner_crid=name,
                             mail_owner_name=name, mu_error_count=c))
    t["owner_errors"] = make_df(spark, "owner_errors", rows)
    return t


PAD = (D(0), D(0), "")
MU_IDS = [10, 13, 15, 16, 17, 18, 19, 20, 11, 12, 14]


def _slot(v, p, name):
    return (None if v is None else D(v), None if p is None else D(p), name)


def _bare(v):
    return (None if v is None else D(v), None, None)


def _expected_corrected():
    return {
        (2, JUN): [_bare(10000), _bare(7), _slot(40, "40.00", "A"), _slot(25, "25.00", "B"),
                   _slot(15, "15.00", "C"), _slot(10, "10.00", "D"), _slot(5, "5.00", "E"),
                   _slot(5, "5.00", None), _bare(100), _bare(1), _bare(4)],
        (2, MAY): [_bare(40000), _bare(3), _slot(30, "50.00", "A"), _slot(20, "33.33", "B"),
                   _slot(10, "16.67", "C"), PAD, PAD, _slot(0, "0.00", None), _bare(60),
                   _bare("0.15"), _bare(0)],
        (3, JUN): [_bare(1000), _bare(1), _slot(9, "100.00", "A"), PAD, PAD, PAD, PAD,
                   _slot(0, "0.00", None), _bare(9), _bare("0.9"), _bare("0.32")],
        (3, MAY): [_bare(None), _bare(0)] + [_bare(0)] * 9,
        (4, JUN): [_bare(1000), _bare(6)] + [_slot(5, "16.67", n) for n in "ABCDE"]
                  + [_slot(5, "16.67", None), _bare(30), _bare(3), _bare(2)],
        (4, MAY): [_bare(0), _bare(2), _slot(4, "66.67", "A"), _slot(2, "33.33", "B"), PAD, PAD, PAD,
                   _slot(0, "0.00", None), _bare(6), _bare(0), _bare(0)],
        (5, JUN): [_bare(1000), _bare(3), _slot(8, "100.00", "A"), _slot(0, "0.00", "B"),
                   _slot(0, "0.00", "C"), PAD, PAD, _slot(0, "0.00", None), _bare(8),
                   _bare("0.8"), _bare("0.24")],
        (5, MAY): [_bare(1000), _bare(2), _slot(3, "60.00", "A"), _slot(2, "40.00", "B"), PAD, PAD, PAD,
                   _slot(0, "0.00", None), _bare(5), _bare("0.5"), _bare(0)],
    }


def _expected_as_written():
    exp = _expected_corrected()
    exp[(2, JUN)] = [_bare(10000), _bare(7)] + [_slot(v, f"{v}.00", None) for v in (40, 25, 15, 10, 5)] \
        + [_slot(5, "5.00", None), _bare(100), _bare(1), _bare(4)]
    exp[(2, MAY)] = [_bare(40000), _bare(3), _slot(30, "20.00", None), _slot(20, "13.33", None), PAD, PAD,
                     PAD, _slot(5, "3.33", None), _bare(150), _bare("0.375"), _bare(4)]
    exp[(3, JUN)] = [_bare(1000), _bare(1)] + [_bare(0)] * 9
    exp[(4, JUN)] = [_bare(1000), _bare(6)] + [_slot(5, "16.67", None)] * 6 + [_bare(30), _bare(3), _bare(2)]
    exp[(4, MAY)] = [_bare(0), _bare(2), _slot(4, "11.76", None), PAD, PAD, PAD, PAD,
                     _slot(5, "14.71", None), _bare(34), _bare(3), _bare("2.27")]
    exp[(5, JUN)] = [_bare(1000), _bare(3), _slot(8, None, None), _slot(None, None, None), PAD, PAD, PAD,
                     _slot(0, None, None), _bare(None), _bare(None), _bare(0)]
    exp[(5, MAY)] = [_bare(1000), _bare(2), _slot(3, None, None), PAD, PAD, PAD, PAD,
                     _slot(0, None, None), _bare(None), _bare(None), _bare(0)]
    return exp


def _norm(t):
    return tuple(x.normalize() if isinstance(x, D) else x for x in t)


@pytest.mark.parametrize("mode", ["corrected", "as_written"])
def test_move_update_hand_traced(spark, mu_tables, mode):
    req = make_df(spark, "summary_requests", [
        dict(request_id=i, company_loc_id=loc, program_id=2) for i, loc in enumerate([2, 3, 4, 5, 5])])
    out = _by_category(move_update_summary(mu_tables, req, AS_OF, mode=mode))
    assert len(out) == 4 * 2 * 11
    expected = _expected_corrected() if mode == "corrected" else _expected_as_written()
    for (loc, period), values in expected.items():
        got = [_norm(out[(loc, period, c)]) for c in MU_IDS]
        assert got == [_norm(v) for v in values], (loc, period)


def test_rounding_is_exact_half_up(spark):
    from pyspark.sql import functions as F
    from mailmetrics.functions.decimals import percent_half_up
    df = spark.createDataFrame([(23, 160), (1, 8), (-23, 160)], "a long, b long")
    got = [r[0] for r in df.select(percent_half_up(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [D("14.38"), D("12.50"), D("-14.38")]
