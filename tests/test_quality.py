"""Schema-checked reads and the quarantine of rows that can never count."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import make_df, rows_of
from mailmetrics.functions.periods import month_range
from mailmetrics.plans.quality import quarantine_error_rows
from mailmetrics.plans.refresh import backfill_rows
from mailmetrics.plans.requests import known_locations
from mailmetrics.schemas import SCHEMAS, SUMMARY_FEEDS
from mailmetrics.sources.tables import SchemaMismatch, conform, load_tables


def test_conform_keeps_extra_columns_and_widens_types(spark):
    df = spark.createDataFrame([(1, "x", 7)], "company_id int, company_name string, extra int")
    df = df.withColumn("company_email", F.lit(None).cast("string")).withColumn("created_at", F.current_timestamp())
    out = conform(df, SCHEMAS["company"], "company")
    assert dict(out.dtypes)["company_id"] == "bigint"
    assert "extra" in out.columns


@pytest.mark.parametrize("change", ["drop", "retype"])
def test_conform_refuses_missing_or_incompatible_columns(spark, change):
    df = make_df(spark, "company", [dict(company_id=1, company_name="a")])
    df = df.drop("company_email") if change == "drop" else df.withColumn("company_id", F.lit("x"))
    with pytest.raises(SchemaMismatch):
        conform(df, SCHEMAS["company"], "company")


def test_quarantine_sets_aside_rows_that_cannot_count(spark, odd, tmp_path):
    tables = load_tables(spark, odd, SUMMARY_FEEDS)
    odd_row = make_df(spark, "mailed_errors", [dict(company_loc_id=5, period=dt.date(2024, 3, 15))])
    tables["mailed_errors"] = tables["mailed_errors"].unionByName(odd_row)
    counts, committed = quarantine_error_rows(tables, str(tmp_path / "q"))
    got = {(r.table_name, r.reason): r.rows for r in counts.collect()}
    assert got[("mailed_errors", "period_not_month_start")] == 1
    expected_nulls = tables["mailed_errors"].where(F.col("company_loc_id").isNull()).count()
    assert got[("mailed_errors", "null_location")] == expected_nulls
    assert committed["quarantine"].count() == sum(got.values())
    for name in SUMMARY_FEEDS:
        feed = tables[name]
        restored = committed["quarantine"].where(F.col("table_name") == name).select(f"{name}.*")
        assert restored.dtypes == feed.dtypes
        assert rows_of(restored.unionByName(committed[name])) == rows_of(feed)
    months = month_range(dt.date(2024, 1, 1), dt.date(2024, 6, 1))
    passed = {n: committed[n] for n in SUMMARY_FEEDS}
    raw = backfill_rows(tables, known_locations(tables), months)
    clean = backfill_rows(passed, known_locations(tables), months)
    assert rows_of(raw) == rows_of(clean)
