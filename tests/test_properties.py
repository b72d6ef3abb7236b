"""Scorecard properties over generated owner and totals rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import make_df, rows_of
from mailmetrics.plans.move_update import move_update_summary
from mailmetrics.plans.seamless import seamless_summary
from mailmetrics.schemas import SUMMARY_FEEDS

AS_OF = dt.date(2024, 6, 15)
MONTHS = [dt.date(2024, 6, 1), dt.date(2024, 5, 1)]

owner_rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(MONTHS), st.sampled_from("ABCDEFGH"),
                                st.one_of(st.none(), st.integers(0, 40))), max_size=40)
totals_rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(MONTHS),
                                 st.one_of(st.none(), st.integers(0, 5000))), max_size=8)
mailed_rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(MONTHS),
                                 st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.integers(0, 5))),
                       max_size=30)


def _tables(spark, owners, totals, mailed):
    t = {n: make_df(spark, n, []) for n in SUMMARY_FEEDS}
    t["owner_errors"] = make_df(spark, "owner_errors", [
        dict(company_loc_id=loc, period=p, mail_owner_crid=c, mail_owner_name=c.lower(), mu_error_count=n)
        for loc, p, c, n in owners])
    t["combined_totals"] = make_df(spark, "combined_totals", [
        dict(company_loc_id=loc, period=p, seamless_eligible=None if v is None else D(v),
             move_update_eligible=None if v is None else D(v * 3)) for loc, p, v in totals])
    t["mailed_errors"] = make_df(spark, "mailed_errors", [
        dict(company_loc_id=loc, period=p, statement_piece_count=s, job_piece_count=j) for loc, p, s, j in mailed])
    return t


def _requests(spark, pairs):
    return make_df(spark, "summary_requests", [dict(request_id=i, company_loc_id=loc, program_id=p)
                                               for i, (loc, p) in enumerate(pairs)])


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(owners=owner_rows, totals=totals_rows, mailed=mailed_rows)
def test_move_update_invariants(spark, owners, totals, mailed):
    t = _tables(spark, owners, totals, mailed)
    both = move_update_summary(t, _requests(spark, [(1, 2), (2, 2)]), AS_OF)
    rows = both.collect()
    assert len(rows) == 2 * 2 * 11
    by_key = {}
    for r in rows:
        by_key.setdefault((r.company_loc_id, r.period), {})[r.category_id] = r.summary_value
    for values in by_key.values():
        assert sum(values[c] for c in range(15, 21)) == values[11]
    single = [move_update_summary(t, _requests(spark, [(loc, 2)]), AS_OF) for loc in (1, 2)]
    assert rows_of(both) == sorted(rows_of(single[0]) + rows_of(single[1]), key=repr)
    shuffled = {n: df.repartition(3) for n, df in t.items()}
    assert rows_of(move_update_summary(shuffled, _requests(spark, [(1, 2), (2, 2)]), AS_OF)) == rows_of(both)


@SETTINGS
@given(owners=owner_rows, totals=totals_rows, mailed=mailed_rows)
def test_seamless_invariants(spark, owners, totals, mailed):
    t = _tables(spark, owners, totals, mailed)
    rows = seamless_summary(t, _requests(spark, [(1, 1), (3, 4), (2, None)]), AS_OF).collect()
    assert len(rows) == 2 * 2 * 10
    by_key = {}
    for r in rows:
        by_key.setdefault((r.company_loc_id, r.program_id, r.period), {})[r.category_id] = r.summary_value
    for v in by_key.values():
        assert v[2] == v[4] + v[6] + v[7] + v[8] + v[9]
        assert v[3] >= 0
