"""Approximate and learned jobs checked against exact answers computed here."""

from __future__ import annotations

import duckdb
import pytest

from mailmetrics import jobs

FEEDS = ["combined_totals", "mailed_errors", "kul_errors", "redirect93_errors", "unmatched_errors",
         "owner_errors"]


def _duck(data_dir, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_owner_estimate_within_five_percent(spark, data_root, folder):
    d = str(data_root / folder)
    con = _duck(d, FEEDS)
    exact = dict((p, (c, n)) for p, c, n in con.execute("""
        WITH r AS (SELECT period, mail_owner_crid FROM mailed_errors UNION ALL SELECT period, mail_owner_crid
          FROM kul_errors UNION ALL SELECT period, mail_owner_crid FROM redirect93_errors UNION ALL
          SELECT period, mail_owner_crid FROM unmatched_errors UNION ALL SELECT period, mail_owner_crid FROM owner_errors)
        SELECT period, count(DISTINCT mail_owner_crid), count(*) FROM r GROUP BY period""").fetchall())
    got = {r.period: (r.approx_crids, r.exact_rows) for r in jobs.approx_distinct_owner_crids(spark, d).collect()}
    assert set(got) == set(exact)
    for p, (approx, rows) in got.items():
        assert abs(approx - exact[p][0]) <= 0.05 * exact[p][0]
        assert rows == exact[p][1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_within_two_percent(spark, data_root, folder):
    d = str(data_root / folder)
    con = _duck(d, FEEDS)
    got = {r.table_name: (r.p50, r.p90, r.p99) for r in jobs.approx_load_delay_quantiles(spark, d).collect()}
    for t in FEEDS:
        delays = sorted(x for (x,) in con.execute(
            f"SELECT (epoch_us(loaded_at) - epoch_us(period::TIMESTAMP)) / 86400000000.0 FROM {t}").fetchall())
        n = len(delays)
        for q, est in zip([0.5, 0.9, 0.99], got[t]):
            k = 0
            while (k + 1) < q * n:
                k += 1
            exact = delays[k]
            assert abs(est - exact) <= 0.02 * abs(exact), (t, q, est, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_owner_crids_bounds(spark, data_root, folder):
    d = str(data_root / folder)
    con = _duck(d, ["mailed_errors"])
    shares = dict(con.execute("""SELECT mail_owner_crid, count(*) / (SELECT count(*) FROM mailed_errors)
                                 FROM mailed_errors GROUP BY 1""").fetchall())
    got = {r.mail_owner_crid: r.row_share for r in jobs.approx_heavy_owner_crids(spark, d).collect()}
    for crid, share in shares.items():
        if share >= 0.005:
            assert crid in got
        if share < 0.004:
            assert crid not in got
    for crid, est in got.items():
        assert abs(est - shares[crid]) <= 0.0005


def _components_by_brute_force(rows):
    import re
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for crid, name in rows:
        if crid is None:
            continue
        parent.setdefault(crid, crid)
        if name is not None:
            key = re.sub(r"\s+", " ", name).strip().lower()
            by_name.setdefault(key, []).append(crid)
    for crids in by_name.values():
        for c in crids[1:]:
            a, b = find(crids[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for c in parent:
        comps.setdefault(find(c), []).append(c)
    return {c: (min(m), len(m)) for m in comps.values() for c in m}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_owner_components_match_union_find(spark, data_root, folder):
    d = str(data_root / folder)
    rows = _duck(d, ["owner_errors"]).execute("SELECT mail_owner_crid, mail_owner_name FROM owner_errors").fetchall()
    expected = _components_by_brute_force(rows)
    got = {r.mail_owner_crid: (r.component_crid, r.component_size)
           for r in jobs.owner_crid_components(spark, d).collect()}
    assert got == expected


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    if not pos or not neg:
        return None
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_breach_forecast_beats_last_rate(spark, data_root, folder):
    import datetime as dt
    d = str(data_root / folder)
    forecast = {r.company_loc_id: r.breach_probability for r in jobs.allowance_breach_forecast(spark, d).collect()}
    assert all(0.0 <= p <= 1.0 for p in forecast.values())
    wide = {(r.company_loc_id, r.period): float(r.error_rate) for r in jobs.move_update_scorecard_wide(spark, d).collect()}
    nov, dec = dt.date(2024, 11, 1), dt.date(2024, 12, 1)
    assert set(forecast) == {loc for loc, p in wide if p == nov}
    locs = [loc for loc in forecast if (loc, dec) in wide]
    labels = [wide[(loc, dec)] > 0.5 for loc in locs]
    model_auc = _auc([forecast[loc] for loc in locs], labels)
    rate_auc = _auc([wide[(loc, nov)] for loc in locs], labels)
    if model_auc is not None:
        assert model_auc >= rate_auc - 0.02
