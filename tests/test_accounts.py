"""Contact list, purge and directory moves on small hand-built tables."""

from __future__ import annotations

import pytest

from helpers import make_df
from mailmetrics.plans.contacts import email_list
from mailmetrics.plans.purge import purge_company, purge_company_batch, purge_impact, rewrite_directory


def _companies(spark, emails):
    return make_df(spark, "company", [dict(company_id=i + 1, company_name=f"c{i}", company_email=e)
                                      for i, e in enumerate(emails)])


@pytest.mark.parametrize("emails,seed,corrected,as_written", [
    (["a@x", "b@x", "c@x"], "", "c@x;b@x;a@x;", "c@x;b@x;a@x;"),
    (["a@x", "a@x"], "z@x", "a@x;a@x;z@x", "a@x;a@x;z@x"),
    (["a@x", ""], "", ";a@x;", ";a@x;"),
    ([], "z@x", "z@x", "z@x"),
    (["a@x", None, "c@x"], "", "c@x;a@x;", None),
    (["a@x"], None, "a@x;", None),
    (["a@x, b@x", " B@X "], "", " B@X ;a@x, b@x;", " B@X ;a@x, b@x;"),
])
def test_email_list_cases(spark, emails, seed, corrected, as_written):
    company = _companies(spark, emails)
    assert email_list(company, seed).collect()[0][0] == corrected
    assert email_list(company, seed, mode="as_written").collect()[0][0] == as_written


def test_email_list_refuses_to_exceed_max_length(spark):
    company = _companies(spark, ["a@x", "b@x"])
    assert email_list(company, max_length=8).collect()[0][0] == "b@x;a@x;"
    with pytest.raises(Exception, match="longer than 7"):
        email_list(company, max_length=7).collect()


@pytest.fixture(scope="module")
def account_tables(spark):
    t = {
        "company": make_df(spark, "company", [dict(company_id=i, company_name=f"c{i}") for i in (44, 45, 46)]),
        "company_crid": make_df(spark, "company_crid", [
            dict(company_crid_id=crid, company_id=c, crid=f"{crid:09d}") for c, crid in [(44, 1), (44, 2), (45, 3), (47, 4)]]),
        "incident": make_df(spark, "incident", [
            dict(incident_id=i, company_crid_id=c, incident_type="t", status="open")
            for i, c in [(10, 1), (11, 2), (12, 3), (13, None)]]),
        "incident_document": make_df(spark, "incident_document", [
            dict(document_id=k, incident_id=i, directory="/data/Suppdoc/", file_name="f")
            for k, i in enumerate([11, 12, None])]),
        "known_undocumented_mail": make_df(spark, "known_undocumented_mail", [
            dict(kul_id=k, company_crid_id=c, imb="1", piece_count=1) for k, c in enumerate([1, 3, 3])]),
        "incident_detail": spark.createDataFrame([(10,), (10,), (12,), (99,)], "incident_id long"),
        "app_user": spark.createDataFrame([(2,), (3,), (4,), (None,)], "company_crid_id long"),
    }
    for name in ("logs", "authorize_log", "authorize_subscription", "subscription"):
        t[name] = spark.createDataFrame([(1,), (2,)], "id long")
    return t


def _col(df, c):
    return sorted((r[c] for r in df.collect()), key=lambda v: (v is None, v))


def test_purge_hand_traced(spark, account_tables, tmp_path):
    report, out = purge_company(account_tables, [44, 46, 47], str(tmp_path / "purge"), wipe=("logs", "subscription"))
    assert _col(out["company"], "company_id") == [45, 46]
    assert sorted((r.company_id, r.company_crid_id) for r in out["company_crid"].collect()) == [(45, 3), (47, 4)]
    assert _col(out["incident"], "incident_id") == [12, 13]
    assert _col(out["incident_detail"], "incident_id") == [12, 99]
    assert _col(out["incident_document"], "incident_id") == [12, None]
    assert _col(out["known_undocumented_mail"], "company_crid_id") == [3, 3]
    assert _col(out["app_user"], "company_crid_id") == [3, 4, None]
    assert out["logs"].count() == 0 and out["subscription"].count() == 0
    assert out["authorize_log"].count() == 2 and out["authorize_subscription"].count() == 2
    got = {r.table_name: (r.rows_before, r.rows_deleted, r.rows_after) for r in report.collect()}
    assert got["company"] == (3, 1, 2) and got["incident_document"] == (3, 1, 2)
    assert out["company_crid"].columns == account_tables["company_crid"].columns


def test_purge_is_idempotent_and_commits_once(spark, account_tables, tmp_path):
    _, first = purge_company(account_tables, [44], str(tmp_path / "a"))
    again = dict(account_tables, **{k: v for k, v in first.items()})
    report, second = purge_company(again, [44], str(tmp_path / "b"))
    assert all(r.rows_deleted == 0 for r in report.collect())
    _, rerun = purge_company(account_tables, [44], str(tmp_path / "a"))
    assert sorted(rerun["incident"].collect()) == sorted(first["incident"].collect())


def test_batch_report_equals_single_purges(spark, account_tables, tmp_path):
    report, _ = purge_company_batch(account_tables, [44, 45, 46, 47], str(tmp_path / "batch"))
    got = {r.company_id: (r.crids, r.incidents, r.documents, r.kul_reports, r.company_deleted)
           for r in report.collect()}
    assert got == {44: (2, 2, 1, 1, True), 45: (1, 1, 1, 2, True), 46: (0, 0, 0, 0, False),
                   47: (0, 0, 0, 0, False)}
    impact = {r.company_id: (r.crids, r.incidents, r.documents, r.kul_reports)
              for r in purge_impact(account_tables).collect()}
    assert impact == {44: (2, 2, 1, 1), 45: (1, 1, 1, 2), 46: (0, 0, 0, 0)}


def test_directory_moves(spark):
    doc = make_df(spark, "incident_document", [
        dict(document_id=i, directory=d) for i, d in enumerate(
            ["/data/Suppdoc/x", "/data/SuppdocPRO/x", "Suppdoc_old", "/data/suppdoc/", None])])
    moved = [r.directory for r in rewrite_directory(doc).orderBy("document_id").collect()]
    assert moved == ["/data/SuppdocPRO/x", "/data/SuppdocPROPRO/x", "SuppdocPRO_old", "/data/suppdoc/", None]
    back = [r.directory for r in rewrite_directory(doc, "SuppdocPRO", "Suppdoc").orderBy("document_id").collect()]
    assert back == ["/data/Suppdoc/x", "/data/Suppdoc/x", "Suppdoc_old", "/data/suppdoc/", None]


def test_email_list_by_group(spark):
    company = spark.createDataFrame(
        [(1, "a@x", "east"), (2, "b@x", "west"), (3, "c@x", "east"), (4, None, "west")],
        "company_id long, company_email string, region string")
    got = {r.region: r.email_list for r in email_list(company, "", by=["region"]).collect()}
    assert got == {"east": "c@x;a@x;", "west": "b@x;"}


def test_command_line_shows_a_job(sf0001, capsys, spark):
    from mailmetrics.__main__ import main
    main(["request_dedup", sf0001, "--show", "3"])
    out = capsys.readouterr().out
    assert "request_count" in out and "last_request_id" in out
