"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet folder per table (``<data_dir>/<table>.parquet``).
The defaults here are the production ones: reports as of 2024-12-15, the legacy
reconciliation runs as of 2024-01-15, purges of company 44. Jobs that write
(refresh, backfill, purge, rewrites) put their output in a fresh folder under the
cluster's shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailmetrics.operators import keys as keyops
from mailmetrics.plans import (
    accounts, charges, contacts, forecast, move_update, owners, purge, quality, refresh, reports, requests,
    restatement, seamless,
)
from mailmetrics.session import new_run_dir
from mailmetrics.sources.files import committed_path, stage_table, write_once
from mailmetrics.sources.tables import load_tables

AS_OF = dt.date(2024, 12, 15)
LEGACY_AS_OF = dt.date(2024, 1, 15)
HISTORY_START = dt.date(2023, 1, 1)
HISTORY_END = dt.date(2024, 12, 1)
RESTATED_MONTH = dt.date(2024, 11, 1)
RESTATED_CUTOFF = dt.date(2024, 12, 1)

SUMMARY_INPUTS = ["summary_requests", "combined_totals", "mailed_errors", "kul_errors",
                  "redirect93_errors", "unmatched_errors", "owner_errors"]
SEAMLESS_INPUTS = SUMMARY_INPUTS[:-1]
MOVE_UPDATE_INPUTS = ["summary_requests", "combined_totals", "owner_errors"]


def _tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return load_tables(spark, data_dir, names)


def seamless_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seamless scorecard rows for the queued requests, as of 2024-12-15."""
    t = _tables(spark, data_dir, SEAMLESS_INPUTS)
    return seamless.seamless_summary(t, t["summary_requests"], AS_OF)


def seamless_summary_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seamless rows as the legacy procedure wrote them, as of 2024-01-15."""
    t = _tables(spark, data_dir, SEAMLESS_INPUTS)
    return seamless.seamless_summary(t, t["summary_requests"], LEGACY_AS_OF, mode="as_written")


def move_update_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move Update scorecard rows for the queued program-2 requests, as of 2024-12-15."""
    t = _tables(spark, data_dir, MOVE_UPDATE_INPUTS)
    return move_update.move_update_summary(t, t["summary_requests"], AS_OF)


def move_update_summary_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move Update rows as the legacy loop wrote them, as of 2024-01-15."""
    t = _tables(spark, data_dir, MOVE_UPDATE_INPUTS)
    return move_update.move_update_summary(t, t["summary_requests"], LEGACY_AS_OF, mode="as_written")


def refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete/Incomplete status and branch of every queued request."""
    return requests.refresh_status(_tables(spark, data_dir, ["summary_requests"])["summary_requests"])


def request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue collapsed into distinct (location, program) work units."""
    return requests.request_dedup(_tables(spark, data_dir, ["summary_requests"])["summary_requests"])


def unknown_location_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests naming a location that no feed knows."""
    t = _tables(spark, data_dir, SUMMARY_INPUTS)
    return requests.unknown_location_requests(t["summary_requests"], t)


def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two reporting months of every request with a program."""
    return requests.reporting_periods(_tables(spark, data_dir, ["summary_requests"])["summary_requests"])


def reporting_periods_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting months as the legacy procedure derived them."""
    return requests.reporting_periods(_tables(spark, data_dir, ["summary_requests"])["summary_requests"],
                                      mode="as_written")


def summary_stored_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards for the queue as of 2024-12-15, appended to an export in the stored layout."""
    t = _tables(spark, data_dir, SUMMARY_INPUTS)
    export = f"{new_run_dir(spark, 'summary_stored_layout')}/export"
    rows = refresh.summary_rows(t, t["summary_requests"], AS_OF)
    return refresh.export_stored_layout(rows, export, AS_OF.isoformat())


def summary_all_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both scorecards for every known location as of 2024-12-15, stored by period."""
    t = _tables(spark, data_dir, SUMMARY_INPUTS)
    return refresh.summary_all_locations(t, AS_OF, new_run_dir(spark, "summary_all_locations"))


def summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full scorecard history, 2023-01 to 2024-12, for every known location."""
    t = _tables(spark, data_dir, SUMMARY_INPUTS)
    return refresh.summary_backfill(t, HISTORY_START, HISTORY_END, new_run_dir(spark, "summary_backfill"))


ACCOUNT_INPUTS = ["company", "company_crid", "incident", "incident_document", "known_undocumented_mail"]
PURGE_IDS = (44,)


def email_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All company emails, newest company first, as one contact string."""
    return contacts.email_list(_tables(spark, data_dir, ["company"])["company"])


def email_list_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact string as the legacy procedure built it (NULL on any NULL email)."""
    return contacts.email_list(_tables(spark, data_dir, ["company"])["company"], mode="as_written")


def purge_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge company 44; rows before, deleted and after per account table."""
    return purge.purge_company(_tables(spark, data_dir, ACCOUNT_INPUTS), PURGE_IDS, new_run_dir(spark, "purge_company"))[0]


def _surviving(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One account table after the purge; only the key set is written."""
    t = _tables(spark, data_dir, sorted({*ACCOUNT_INPUTS, name}))
    return purge.surviving_tables(t, purge_keys(spark, data_dir))[name]


def purge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frozen (company, CRID) key set of a purge of company 44."""
    t = _tables(spark, data_dir, ["company", "company_crid"])
    keys = keyops.purge_keys(t["company"], t["company_crid"], purge.ids_frame(spark, PURGE_IDS))
    return stage_table(keys, f"{new_run_dir(spark, 'purge_keys')}/keys")


def purge_company_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company table after purging company 44."""
    return _surviving(spark, data_dir, "company")


def purge_company_crid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CRID table after purging company 44."""
    return _surviving(spark, data_dir, "company_crid")


def purge_incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident table after purging company 44."""
    return _surviving(spark, data_dir, "incident")


def purge_document_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident-document table after purging company 44."""
    return _surviving(spark, data_dir, "incident_document")


def purge_kul_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known-undocumented-mail table after purging company 44."""
    return _surviving(spark, data_dir, "known_undocumented_mail")


def purge_app_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table after purging company 44."""
    return _surviving(spark, data_dir, "app_user")


def purge_incident_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident-detail table after purging company 44."""
    return _surviving(spark, data_dir, "incident_detail")


def purge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that a purge of company 44 will delete, saved whole beforehand."""
    return purge.archive_purge(_tables(spark, data_dir, list(purge.ROW_IDS)), PURGE_IDS, new_run_dir(spark, "purge_archive"))[0]


def restore_purged_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the companies divisible by 7, put those divisible by 21 back, and count rows per table."""
    t, run = _tables(spark, data_dir, list(purge.ROW_IDS)), new_run_dir(spark, "restore_purged_companies")
    purged = t["company"].where(F.col("company_id") % 7 == 0).select("company_id")
    archive = purge.archive_purge(t, purged, run)[1]
    surviving = purge.surviving_tables(t, spark.read.parquet(committed_path(spark, f"{run}/keys")))
    return purge.restore_companies(surviving, archive, purged.where(F.col("company_id") % 3 == 0), f"{run}/restored")[0]


def purge_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, what purging it alone would delete."""
    return purge.purge_impact(_tables(spark, data_dir, ACCOUNT_INPUTS))


def purge_company_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge every company whose id is a multiple of 7 in one pass; per-company report.

    The multiple-of-7 rule only chooses which companies to purge; every table is read whole.
    """
    t = _tables(spark, data_dir, ACCOUNT_INPUTS)
    chosen = t["company"].select("company_id").where(F.col("company_id") % 7 == 0)
    return purge.purge_company_batch(t, chosen, new_run_dir(spark, "purge_company_batch"))[0]


def rewrite_document_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents moved to the production folder ('Suppdoc' -> 'SuppdocPRO'), written anew."""
    doc = _tables(spark, data_dir, ["incident_document"])["incident_document"]
    return write_once(purge.rewrite_directory(doc), new_run_dir(spark, "rewrite_document_directory"))


def restore_document_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents moved back ('SuppdocPRO' -> 'Suppdoc'), written anew."""
    doc = _tables(spark, data_dir, ["incident_document"])["incident_document"]
    return write_once(purge.rewrite_directory(doc, "SuppdocPRO", "Suppdoc"),
                      new_run_dir(spark, "restore_document_directory"))


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows whose parent reference dangles."""
    return accounts.orphan_accounts(_tables(spark, data_dir, ACCOUNT_INPUTS))


def kul_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-undocumented-mail reports per company."""
    return accounts.kul_by_company(_tables(spark, data_dir, ["company_crid", "known_undocumented_mail"]))


def document_storage_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and bytes per company."""
    return accounts.document_storage_by_company(
        _tables(spark, data_dir, ["company_crid", "incident", "incident_document"]))


def owner_errors_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move Update errors charged to each company through its CRIDs."""
    return accounts.owner_errors_by_company(_tables(spark, data_dir, ["company_crid", "owner_errors"]))


def company_error_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's monthly errors from all five error feeds."""
    return accounts.company_error_statement(_tables(spark, data_dir, ["company_crid", *SUMMARY_INPUTS[2:]]))


def excess_cost_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move Update cost above the allowance, charged to the owners whose errors caused it."""
    return charges.excess_cost_chargeback(_tables(spark, data_dir, ["combined_totals", "owner_errors"]))


def excess_cost_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same cost per company and month, with the addresses to notify."""
    return charges.excess_cost_notices(_tables(spark, data_dir, ["company", "company_crid", "app_user", "combined_totals", "owner_errors"]))


REPORT_FEEDS = ["combined_totals", "mailed_errors", "kul_errors", "redirect93_errors",
                "unmatched_errors", "owner_errors"]


def chosen_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals row used per location-month, with how many competed."""
    return reports.chosen_totals(_tables(spark, data_dir, ["combined_totals"])["combined_totals"])


def seamless_scorecard_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seamless figures per location-month with totals, one wide row each."""
    return reports.seamless_scorecard_wide(_tables(spark, data_dir, REPORT_FEEDS))


def move_update_scorecard_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move Update figures per location-month with any input, one wide row each."""
    return reports.move_update_scorecard_wide(_tables(spark, data_dir, REPORT_FEEDS))


def location_error_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Seamless error rate per location and its change from the month before."""
    return reports.location_error_history(_tables(spark, data_dir, REPORT_FEEDS))


def worst_seamless_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's ten locations with the highest Seamless error rate."""
    return reports.worst_seamless_locations(_tables(spark, data_dir, REPORT_FEEDS))


def top_owners_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's twenty owners with most Move Update errors."""
    return reports.top_owners_overall(_tables(spark, data_dir, ["owner_errors"]))


def move_update_cost_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Move Update errors, eligible pieces, breaches and excess cost."""
    return reports.move_update_cost_by_month(_tables(spark, data_dir, REPORT_FEEDS))


def owner_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner CRIDs reported under more than one name."""
    return reports.owner_name_conflicts(_tables(spark, data_dir, ["owner_errors"])["owner_errors"])


def owner_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner CRIDs listed more than once in a location-month."""
    return reports.owner_duplicate_rows(_tables(spark, data_dir, ["owner_errors"])["owner_errors"])


def duplicate_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-months with several totals rows."""
    return reports.duplicate_totals_report(_tables(spark, data_dir, ["combined_totals"])["combined_totals"])


def orphan_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rows of location-months without a totals row."""
    return reports.orphan_error_rows(_tables(spark, data_dir, REPORT_FEEDS))


def mail_class_error_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment buckets per month and normalised mail class."""
    return reports.mail_class_error_mix(_tables(spark, data_dir, ["mailed_errors"])["mailed_errors"])


def payment_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment buckets per location-month, with overlaps and gaps."""
    return reports.payment_bucket_counts(_tables(spark, data_dir, ["mailed_errors"])["mailed_errors"])


def error_counts_by_location_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the four error feeds per location-month."""
    return reports.error_counts_by_location_period(_tables(spark, data_dir, REPORT_FEEDS))


def owner_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every owner row ranked within its location-month."""
    return reports.owner_ranking(_tables(spark, data_dir, ["owner_errors"])["owner_errors"])


def top_owner_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five owner slots per location-month."""
    return reports.top_owner_slots(_tables(spark, data_dir, ["owner_errors"])["owner_errors"])


def top_and_other_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the five top owner rows and of the rest per location-month."""
    return reports.top_and_other(_tables(spark, data_dir, ["owner_errors"])["owner_errors"])


def load_summary_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-checked read of the six feeds with volume and dirt figures."""
    return quality.load_summary_inputs(_tables(spark, data_dir, REPORT_FEEDS))


def quarantine_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that can never count, set aside per feed and reason."""
    t = _tables(spark, data_dir, REPORT_FEEDS)
    return quality.quarantine_error_rows(t, new_run_dir(spark, "quarantine_error_rows"))[0]


def late_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded after their month left the refresh window."""
    return quality.late_error_rows(_tables(spark, data_dir, REPORT_FEEDS))


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate load-delay percentiles per feed."""
    return quality.approx_load_delay_quantiles(_tables(spark, data_dir, REPORT_FEEDS))


def approx_distinct_owner_crids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct owner CRIDs per month."""
    return quality.approx_distinct_owner_crids(_tables(spark, data_dir, REPORT_FEEDS))


def approx_heavy_owner_crids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner CRIDs with a large share of mailed errors."""
    return quality.heavy_owner_crids(_tables(spark, data_dir, ["mailed_errors"])["mailed_errors"])


def owner_crid_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner CRIDs grouped through shared names."""
    return owners.owner_crid_components(_tables(spark, data_dir, ["owner_errors"])["owner_errors"])


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """November 2024 values as known on 1 December versus now."""
    return restatement.restatement_diff(_tables(spark, data_dir, REPORT_FEEDS), RESTATED_MONTH, RESTATED_CUTOFF)


def allowance_breach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """December 2024 breach probability per location, learned from the months before."""
    return forecast.allowance_breach_forecast(_tables(spark, data_dir, REPORT_FEEDS),
                                              RESTATED_MONTH, RESTATED_CUTOFF)
