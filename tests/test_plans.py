"""Plan shape: no Python UDFs, filters and pruning reach the scans, one scan per feed."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from mailmetrics import jobs

READ_ONLY_JOBS = [
    "seamless_summary", "seamless_summary_as_written", "move_update_summary", "move_update_summary_as_written",
    "refresh_status", "request_dedup", "unknown_location_requests", "reporting_periods", "email_list",
    "purge_impact", "orphan_accounts", "kul_by_company", "document_storage_by_company",
    "owner_errors_by_company", "chosen_totals", "seamless_scorecard_wide", "move_update_scorecard_wide",
    "location_error_history", "worst_seamless_locations", "top_owners_overall", "move_update_cost_by_month",
    "owner_name_conflicts", "owner_duplicate_rows", "duplicate_totals_report", "orphan_error_rows",
    "mail_class_error_mix", "payment_bucket_counts", "error_counts_by_location_period", "owner_ranking",
    "top_owner_slots", "top_and_other_errors", "load_summary_inputs", "late_error_rows",
    "approx_load_delay_quantiles", "approx_distinct_owner_crids", "approx_heavy_owner_crids",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_udf_and_no_pair_joins(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas",
                   "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, f"{name} plan holds {marker}"


def test_scorecard_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(jobs.seamless_summary(spark, sf0001))
    assert "PushedFilters: [In(period, [2024-11-01,2024-12-01])" in plan
    mailed_scans = [line for line in plan.splitlines()
                    if line.startswith("ReadSchema") and "statement_piece_count" in line]
    assert len(mailed_scans) == 1
    assert "mail_owner_crid" not in mailed_scans[0]


def test_top_five_is_limited_before_the_shuffle(spark, sf0001):
    plan = plan_of(jobs.move_update_summary(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_history_reports_aggregate_partially(spark, sf0001):
    plan = plan_of(jobs.error_counts_by_location_period(spark, sf0001))
    exchanges = [line for line in plan.splitlines() if line.startswith("(") and line.endswith(") Exchange")]
    assert len(exchanges) == 1
    assert "partial_count" in plan


def test_move_update_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(jobs.move_update_summary(spark, sf0001))
    owner_scans = [line for line in plan.splitlines()
                   if line.startswith("ReadSchema") and "mu_error_count" in line]
    assert owner_scans and all("loaded_at" not in line for line in owner_scans)
    # The request queue has no months; every scan of a feed is cut to the wanted ones.
    scans = [part for part in plan.split("Scan parquet")[1:] if "combined_totals" in part or "owner_errors" in part]
    assert len(scans) >= len(owner_scans)
    assert all("In(period, [2024-11-01,2024-12-01])" in part.split("ReadSchema")[0] for part in scans)


@pytest.mark.parametrize("name", ["seamless_summary", "move_update_summary"])
def test_feeds_are_reduced_before_they_are_shuffled(spark, sf0001, name):
    """Also where no table is small enough to be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = [line for line in plan.splitlines() if not re.search(r"- (\*\(\d+\) )?(Project|Filter|ColumnarToRow|Sort) ", line)]
    for exchange, below in zip(lines, lines[1:]):
        assert not ("Exchange" in exchange and "FileScan" in below and "_errors.parquet" in below), below
