"""Every job with a SQL statement of its result agrees with DuckDB on the shared tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck_rows, rows_of
from mailmetrics import jobs
from mailmetrics.plans import (
    accounts, charges, contacts, move_update, purge, quality, refresh, reports, requests, restatement, seamless,
)

FEEDS = ["combined_totals", "mailed_errors", "kul_errors", "redirect93_errors", "unmatched_errors",
         "owner_errors"]
QUEUE = ["summary_requests", *FEEDS]
ACCOUNTS = ["company", "company_crid", "incident", "incident_document", "known_undocumented_mail"]

CASES = {
    "seamless_summary": (jobs.seamless_summary, seamless.SEAMLESS_SUMMARY_SQL, QUEUE),
    "seamless_summary_as_written": (jobs.seamless_summary_as_written,
                                    seamless.SEAMLESS_SUMMARY_AS_WRITTEN_SQL, QUEUE),
    "move_update_summary": (jobs.move_update_summary, move_update.MOVE_UPDATE_SUMMARY_SQL, QUEUE),
    "summary_all_locations": (jobs.summary_all_locations, refresh.SUMMARY_ALL_LOCATIONS_SQL, FEEDS),
    "summary_backfill": (jobs.summary_backfill, refresh.SUMMARY_BACKFILL_SQL, FEEDS),
    "summary_stored_layout": (jobs.summary_stored_layout, refresh.SUMMARY_STORED_LAYOUT_SQL, QUEUE),
    "refresh_status": (jobs.refresh_status, requests.REFRESH_STATUS_SQL, QUEUE),
    "request_dedup": (jobs.request_dedup, requests.REQUEST_DEDUP_SQL, QUEUE),
    "unknown_location_requests": (jobs.unknown_location_requests, requests.UNKNOWN_LOCATION_REQUESTS_SQL, QUEUE),
    "reporting_periods": (jobs.reporting_periods, requests.REPORTING_PERIODS_SQL, QUEUE),
    "reporting_periods_as_written": (jobs.reporting_periods_as_written,
                                     requests.REPORTING_PERIODS_AS_WRITTEN_SQL, QUEUE),
    "email_list": (jobs.email_list, contacts.EMAIL_LIST_SQL, ["company"]),
    "email_list_as_written": (jobs.email_list_as_written, contacts.EMAIL_LIST_AS_WRITTEN_SQL, ["company"]),
    "purge_keys": (jobs.purge_keys, purge.PURGE_KEYS_SQL, ACCOUNTS),
    "purge_company": (jobs.purge_company, purge.PURGE_COMPANY_SQL, ACCOUNTS),
    "purge_company_rows": (jobs.purge_company_rows, purge.PURGE_COMPANY_ROWS_SQL, ACCOUNTS),
    "purge_company_crid_rows": (jobs.purge_company_crid_rows, purge.PURGE_COMPANY_CRID_ROWS_SQL, ACCOUNTS),
    "purge_incident_rows": (jobs.purge_incident_rows, purge.PURGE_INCIDENT_ROWS_SQL, ACCOUNTS),
    "purge_document_rows": (jobs.purge_document_rows, purge.PURGE_DOCUMENT_ROWS_SQL, ACCOUNTS),
    "purge_kul_rows": (jobs.purge_kul_rows, purge.PURGE_KUL_ROWS_SQL, ACCOUNTS),
    "purge_app_user_rows": (jobs.purge_app_user_rows, purge.PURGE_APP_USER_ROWS_SQL, [*ACCOUNTS, "app_user"]),
    "purge_incident_detail_rows": (jobs.purge_incident_detail_rows, purge.PURGE_INCIDENT_DETAIL_ROWS_SQL, [*ACCOUNTS, "incident_detail"]),
    "purge_impact": (jobs.purge_impact, purge.PURGE_IMPACT_SQL, ACCOUNTS),
    "purge_company_batch": (jobs.purge_company_batch, purge.PURGE_COMPANY_BATCH_SQL, ACCOUNTS),
    "rewrite_document_directory": (jobs.rewrite_document_directory, purge.REWRITE_DOCUMENT_DIRECTORY_SQL, ACCOUNTS),
    "restore_document_directory": (jobs.restore_document_directory, purge.RESTORE_DOCUMENT_DIRECTORY_SQL, ACCOUNTS),
    "orphan_accounts": (jobs.orphan_accounts, accounts.ORPHAN_ACCOUNTS_SQL, ACCOUNTS),
    "kul_by_company": (jobs.kul_by_company, accounts.KUL_BY_COMPANY_SQL, ACCOUNTS),
    "document_storage_by_company": (jobs.document_storage_by_company,
                                    accounts.DOCUMENT_STORAGE_BY_COMPANY_SQL, ACCOUNTS),
    "owner_errors_by_company": (jobs.owner_errors_by_company, accounts.OWNER_ERRORS_BY_COMPANY_SQL,
                                ["company_crid", "owner_errors"]),
    "purge_archive": (jobs.purge_archive, purge.PURGE_ARCHIVE_SQL, list(purge.ROW_IDS)),
    "restore_purged_companies": (jobs.restore_purged_companies, purge.RESTORE_COMPANIES_SQL, list(purge.ROW_IDS)),
    "company_error_statement": (jobs.company_error_statement, accounts.COMPANY_ERROR_STATEMENT_SQL, ["company_crid", *FEEDS]),
    "excess_cost_chargeback": (jobs.excess_cost_chargeback, charges.EXCESS_COST_CHARGEBACK_SQL, FEEDS),
    "excess_cost_notices": (jobs.excess_cost_notices, charges.EXCESS_COST_NOTICES_SQL, [*ACCOUNTS, "app_user", *FEEDS]),
    "chosen_totals": (jobs.chosen_totals, reports.CHOSEN_TOTALS_SQL, FEEDS),
    "seamless_scorecard_wide": (jobs.seamless_scorecard_wide, reports.SEAMLESS_SCORECARD_WIDE_SQL, FEEDS),
    "location_error_history": (jobs.location_error_history, reports.LOCATION_ERROR_HISTORY_SQL, FEEDS),
    "worst_seamless_locations": (jobs.worst_seamless_locations, reports.WORST_SEAMLESS_LOCATIONS_SQL, FEEDS),
    "move_update_scorecard_wide": (jobs.move_update_scorecard_wide, reports.MOVE_UPDATE_SCORECARD_WIDE_SQL, FEEDS),
    "move_update_cost_by_month": (jobs.move_update_cost_by_month, reports.MOVE_UPDATE_COST_BY_MONTH_SQL, FEEDS),
    "top_owners_overall": (jobs.top_owners_overall, reports.TOP_OWNERS_OVERALL_SQL, FEEDS),
    "owner_name_conflicts": (jobs.owner_name_conflicts, reports.OWNER_NAME_CONFLICTS_SQL, FEEDS),
    "owner_duplicate_rows": (jobs.owner_duplicate_rows, reports.OWNER_DUPLICATE_ROWS_SQL, FEEDS),
    "duplicate_totals_report": (jobs.duplicate_totals_report, reports.DUPLICATE_TOTALS_REPORT_SQL, FEEDS),
    "orphan_error_rows": (jobs.orphan_error_rows, reports.ORPHAN_ERROR_ROWS_SQL, FEEDS),
    "mail_class_error_mix": (jobs.mail_class_error_mix, reports.MAIL_CLASS_ERROR_MIX_SQL, FEEDS),
    "payment_bucket_counts": (jobs.payment_bucket_counts, reports.PAYMENT_BUCKET_COUNTS_SQL, FEEDS),
    "error_counts_by_location_period": (jobs.error_counts_by_location_period,
                                        reports.ERROR_COUNTS_BY_LOCATION_PERIOD_SQL, FEEDS),
    "owner_ranking": (jobs.owner_ranking, reports.OWNER_RANKING_SQL, FEEDS),
    "top_owner_slots": (jobs.top_owner_slots, reports.TOP_OWNER_SLOTS_SQL, FEEDS),
    "top_and_other_errors": (jobs.top_and_other_errors, reports.TOP_AND_OTHER_ERRORS_SQL, FEEDS),
    "load_summary_inputs": (jobs.load_summary_inputs, quality.LOAD_SUMMARY_INPUTS_SQL, FEEDS),
    "quarantine_error_rows": (jobs.quarantine_error_rows, quality.QUARANTINE_ERROR_ROWS_SQL, FEEDS),
    "late_error_rows": (jobs.late_error_rows, quality.LATE_ERROR_ROWS_SQL, FEEDS),
    "restatement_diff": (jobs.restatement_diff, restatement.RESTATEMENT_DIFF_SQL, FEEDS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, folder):
    job, sql, tables = CASES[name]
    data_dir = str(data_root / folder)
    assert_same_rows(rows_of(job(spark, data_dir)), duck_rows(sql, data_dir, tables))
