"""Declared schemas of the input tables and of the summary table.

Readers check that every declared column is present with a compatible type,
cast it to the declared type and keep any further columns untouched.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOC_PERIOD = [
    T.StructField("company_loc_id", T.LongType()),
    T.StructField("period", T.DateType()),
]
LOADED = T.StructField("loaded_at", T.TimestampType())
AMOUNT = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "summary_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("company_loc_id", T.LongType()),
        T.StructField("program_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requested_by", T.StringType()),
    ]),
    "combined_totals": T.StructType(LOC_PERIOD + [
        T.StructField("seamless_eligible", AMOUNT),
        T.StructField("seamless_scanned", AMOUNT),
        T.StructField("move_update_eligible", AMOUNT),
        T.StructField("source_file", T.StringType()),
        LOADED,
    ]),
    "mailed_errors": T.StructType(LOC_PERIOD + [
        T.StructField("error_id", T.LongType()),
        T.StructField("mail_owner_crid", T.StringType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("mail_class", T.StringType()),
        T.StructField("statement_piece_count", T.IntegerType()),
        T.StructField("job_piece_count", T.IntegerType()),
        LOADED,
    ]),
    "kul_errors": T.StructType(LOC_PERIOD + [
        T.StructField("imb", T.StringType()),
        T.StructField("mail_owner_crid", T.StringType()),
        T.StructField("piece_count", T.IntegerType()),
        LOADED,
    ]),
    "redirect93_errors": T.StructType(LOC_PERIOD + [
        T.StructField("imb", T.StringType()),
        T.StructField("mail_owner_crid", T.StringType()),
        T.StructField("scanned_at", T.TimestampType()),
        T.StructField("facility_zip", T.StringType()),
        LOADED,
    ]),
    "unmatched_errors": T.StructType(LOC_PERIOD + [
        T.StructField("imb", T.StringType()),
        T.StructField("mail_owner_crid", T.StringType()),
        T.StructField("scanned_at", T.TimestampType()),
        LOADED,
    ]),
    "owner_errors": T.StructType(LOC_PERIOD + [
        T.StructField("mail_owner_crid", T.StringType()),
        T.StructField("mail_owner_name", T.StringType()),
        T.StructField("mu_error_count", T.IntegerType()),
        LOADED,
    ]),
    "company": T.StructType([
        T.StructField("company_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("company_email", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "company_crid": T.StructType([
        T.StructField("company_crid_id", T.LongType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("crid", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "incident": T.StructType([
        T.StructField("incident_id", T.LongType()),
        T.StructField("company_crid_id", T.LongType()),
        T.StructField("incident_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("description", T.StringType()),
    ]),
    "incident_document": T.StructType([
        T.StructField("document_id", T.LongType()),
        T.StructField("incident_id", T.LongType()),
        T.StructField("directory", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]),
    "known_undocumented_mail": T.StructType([
        T.StructField("kul_id", T.LongType()),
        T.StructField("company_crid_id", T.LongType()),
        T.StructField("period", T.DateType()),
        T.StructField("imb", T.StringType()),
        T.StructField("piece_count", T.IntegerType()),
        T.StructField("reported_at", T.TimestampType()),
    ]),
}

# The six per-location, per-month inputs of the two scorecards.
SUMMARY_FEEDS = ["combined_totals", "mailed_errors", "kul_errors",
                 "redirect93_errors", "unmatched_errors", "owner_errors"]
# The four feeds whose rows are counted as errors.
ERROR_FEEDS = ["mailed_errors", "kul_errors", "redirect93_errors", "unmatched_errors"]
# Account tables reached by a company purge.
ACCOUNT_TABLES = ["company", "company_crid", "incident", "incident_document",
                  "known_undocumented_mail"]

SUMMARY = T.StructType([
    T.StructField("company_loc_id", T.LongType()),
    T.StructField("program_id", T.LongType()),
    T.StructField("period", T.DateType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("summary_value", T.DecimalType(24, 8)),
    T.StructField("summary_pct", T.DecimalType(18, 2)),
    T.StructField("summary_owner", T.StringType()),
])
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]
