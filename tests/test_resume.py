"""Resumable and commit-once writers: a stop never duplicates or loses rows."""

from __future__ import annotations

import datetime as dt

from helpers import rows_of
from mailmetrics.plans.refresh import summary_backfill
from mailmetrics.sources.files import has_marker, write_once
from mailmetrics.sources.tables import load_tables

FEEDS = ["combined_totals", "mailed_errors", "kul_errors", "redirect93_errors", "unmatched_errors",
         "owner_errors"]


def test_backfill_resumes_with_unfinished_months_only(spark, sf0001, tmp_path):
    tables = load_tables(spark, sf0001, FEEDS)
    first, last = dt.date(2024, 7, 1), dt.date(2024, 12, 1)
    out = str(tmp_path / "backfill")
    # A stopped run: the first three months committed, plus an unfinished attempt
    # holding rows for a later month that must never be read.
    summary_backfill(tables, first, dt.date(2024, 9, 1), out, periods_per_job=2)
    spark.createDataFrame([(1, 1)], "company_loc_id long, program_id long").write.parquet(
        f"{out}/attempt-unfinished/period=2024-10-01")
    resumed = summary_backfill(tables, first, last, out, periods_per_job=2)
    fresh = summary_backfill(tables, first, last, str(tmp_path / "fresh"), periods_per_job=6)
    assert rows_of(resumed) == rows_of(fresh)
    assert resumed.select("period").distinct().count() == 6
    assert all(has_marker(spark, f"{out}/_done", f"period={m}") for m in
               ["2024-07-01", "2024-08-01", "2024-09-01", "2024-10-01", "2024-11-01", "2024-12-01"])


def test_write_once_returns_the_first_commit(spark, tmp_path):
    path = str(tmp_path / "t")
    a = write_once(spark.createDataFrame([(1,)], "x int"), path)
    b = write_once(spark.createDataFrame([(2,)], "x int"), path)
    assert [r.x for r in a.collect()] == [1] and [r.x for r in b.collect()] == [1]


def test_export_appends_each_batch_once(spark, tmp_path):
    import datetime as dt
    from mailmetrics.plans.refresh import export_stored_layout, read_export
    from mailmetrics.schemas import SUMMARY
    rows = spark.createDataFrame([(1, 1, dt.date(2024, 11, 1), 3, None, None, None)], SUMMARY)
    export = str(tmp_path / "export")
    export_stored_layout(rows, export, "2024-12-15")
    export_stored_layout(rows, export, "2024-12-15")
    export_stored_layout(rows, export, "2025-01-15")
    out = read_export(spark, export)
    assert sorted(str(r.batch) for r in out.collect()) == ["2024-12-15", "2025-01-15"]
    assert out.first().period == "20241101"


def test_all_locations_table_is_stored_by_period(spark, sf0001, tmp_path):
    import datetime as dt
    import os
    from mailmetrics.plans.refresh import summary_all_locations
    from mailmetrics.sources.files import committed_path
    tables = load_tables(spark, sf0001, FEEDS)
    out = str(tmp_path / "all")
    rows = summary_all_locations(tables, dt.date(2024, 12, 15), out)
    folder = committed_path(spark, out).removeprefix("file:")
    assert sorted(n for n in os.listdir(folder) if n.startswith("period=")) == ["period=2024-11-01",
                                                                                "period=2024-12-01"]
    assert rows.count() == 42 * rows.select("company_loc_id").distinct().count()
