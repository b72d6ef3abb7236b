"""Streams restarted half-way end with the same table as one batch over all rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpers import make_df, rows_of
from mailmetrics.plans.refresh import backfill_rows
from mailmetrics.plans.reports import chosen_totals
from mailmetrics.plans.requests import known_locations
from mailmetrics.schemas import ERROR_FEEDS, SUMMARY_FEEDS
from mailmetrics.sources.tables import load_tables
from mailmetrics.streaming.counts import run_error_stream_counts
from mailmetrics.streaming.incremental import IncrementalSummary, envelope, run_incremental_summary
from mailmetrics.streaming.requests import request_statuses, run_requests_stream
from mailmetrics.streaming.totals import run_totals_merge


@pytest.fixture(scope="module")
def feeds(spark, sf0001):
    return load_tables(spark, sf0001, SUMMARY_FEEDS)


@pytest.fixture(scope="module")
def split_at(feeds):
    return feeds["mailed_errors"].agg(F.percentile_approx("loaded_at", 0.5)).collect()[0][0]


def _land_in_two(tables, names, root, split_at):
    """Two arrival phases per feed: rows loaded before ``split_at``, then the rest."""
    early = {n: f"{root}/{n}" for n in names}
    for n in names:
        tables[n].where(F.col("loaded_at") < split_at).write.parquet(f"{root}/{n}/part=early")
    def later():
        for n in names:
            tables[n].where(F.col("loaded_at") >= split_at).write.parquet(f"{root}/{n}/part=late")
    return early, later


def test_error_counts_survive_a_restart(spark, feeds, split_at, tmp_path):
    landing, land_rest = _land_in_two(feeds, ERROR_FEEDS, str(tmp_path / "landing"), split_at)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    run_error_stream_counts(spark, landing, table, checkpoint)
    land_rest()
    result = run_error_stream_counts(spark, landing, table, checkpoint)
    expected = None
    for n in ERROR_FEEDS:
        part = (feeds[n].where(F.col("company_loc_id").isNotNull())
                .groupBy("company_loc_id", "period")
                .agg(F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first_loaded_at"),
                     F.max("loaded_at").alias("last_loaded_at"))
                .select(F.lit(n).alias("table_name"), "*"))
        expected = part if expected is None else expected.unionByName(part)
    assert rows_of(result) == rows_of(expected)


def test_totals_merge_survives_a_restart(spark, feeds, split_at, tmp_path):
    landing, land_rest = _land_in_two(feeds, ["combined_totals"], str(tmp_path / "landing"), split_at)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    run_totals_merge(spark, landing["combined_totals"], table, checkpoint)
    land_rest()
    result = run_totals_merge(spark, landing["combined_totals"], table, checkpoint)
    assert rows_of(result) == rows_of(chosen_totals(feeds["combined_totals"]))


def test_incremental_summary_survives_a_restart(spark, feeds, split_at, tmp_path):
    first, last = dt.date(2023, 1, 1), dt.date(2024, 12, 1)
    landing, land_rest = _land_in_two(feeds, SUMMARY_FEEDS, str(tmp_path / "landing"), split_at)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    run_incremental_summary(spark, landing, out, checkpoint, first, last)
    land_rest()
    result = run_incremental_summary(spark, landing, out, checkpoint, first, last)
    from mailmetrics.functions.periods import month_range
    expected = backfill_rows(feeds, known_locations(feeds), month_range(first, last))
    assert rows_of(result) == rows_of(expected)


def test_history_is_kept_without_the_feeds_that_came_before(spark, tmp_path):
    """A late row and an empty arrival are merged with the kept figures alone."""
    june, july = dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    owner = lambda crid, n: dict(company_loc_id=1, period=june, mail_owner_crid=crid, mail_owner_name=crid, mu_error_count=n)
    first = {n: make_df(spark, n, []) for n in SUMMARY_FEEDS}
    first["combined_totals"] = make_df(spark, "combined_totals", [
        dict(company_loc_id=1, period=june, seamless_eligible=D("100"), move_update_eligible=D("100"))])
    first["owner_errors"] = make_df(spark, "owner_errors", [owner("a", 1), owner("b", None), *[owner(c, 4) for c in "cdef"]])
    second = {**first, "combined_totals": make_df(spark, "combined_totals", [
        dict(company_loc_id=1, period=june, seamless_eligible=D("90"), move_update_eligible=None)]),
        "owner_errors": make_df(spark, "owner_errors", [owner("z", 9), owner("c", 4)])}
    job = IncrementalSummary(spark, str(tmp_path / "out"), june, july)
    batches = [first, {n: df.limit(0) for n, df in first.items()}, second]
    for batch_id, feeds in enumerate([*batches, second]):
        rows = reduce(DataFrame.unionByName, [envelope(n, df) for n, df in feeds.items()])
        job.process(rows, min(batch_id, 2))  # the last one is a repeat after a restart
    landed = {n: first[n].unionByName(second[n]) if n in ("combined_totals", "owner_errors") else first[n] for n in first}
    expected = backfill_rows(landed, known_locations(landed), [june, july])
    assert rows_of(job.current()) == rows_of(expected)


def test_request_stream_sees_feeds_as_of_each_request(spark, tmp_path):
    june, july = dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    early, late = dt.datetime(2024, 6, 10), dt.datetime(2024, 7, 2)
    tables = {n: make_df(spark, n, []) for n in SUMMARY_FEEDS}
    tables["combined_totals"] = make_df(spark, "combined_totals", [
        dict(company_loc_id=1, period=june, seamless_eligible=D("100"), loaded_at=early)])
    tables["mailed_errors"] = make_df(spark, "mailed_errors", [
        dict(company_loc_id=1, period=june, statement_piece_count=0, job_piece_count=1, loaded_at=early),
        dict(company_loc_id=1, period=june, statement_piece_count=0, job_piece_count=1, loaded_at=late)])
    requests = [
        dict(request_id=1, company_loc_id=1, program_id=1, requested_at=dt.datetime(2024, 6, 20)),
        dict(request_id=2, company_loc_id=1, program_id=None, requested_at=dt.datetime(2024, 6, 21)),
        dict(request_id=3, company_loc_id=1, program_id=1, requested_at=dt.datetime(2024, 7, 5)),
    ]
    landing = str(tmp_path / "landing")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    make_df(spark, "summary_requests", requests[:1]).write.mode("append").parquet(landing)
    first = {(r.period, r.category_id): r.summary_value
             for r in run_requests_stream(spark, tables, landing, out, checkpoint).collect()}
    # The first request sees June with one unpaid row and a 1 % rate; May has no data.
    assert first[(june, 7)] == 1 and first[(june, 3)] == D("1") and (dt.date(2024, 5, 1), 7) in first
    make_df(spark, "summary_requests", requests[1:]).write.mode("append").parquet(landing)
    final = {(r.period, r.category_id): r.summary_value
             for r in run_requests_stream(spark, tables, landing, out, checkpoint).collect()}
    # The later request replaces every row of the pair: July and June, with the late row.
    assert {p for p, _ in final} == {july, june}
    assert final[(june, 7)] == 2 and final[(june, 3)] == D("2") and final[(july, 22)] is None
    status = {r.request_id: r.status for r in request_statuses(spark, out).collect()}
    assert status == {1: "Complete", 2: "Incomplete", 3: "Complete"}


def test_compacted_log_reads_like_the_full_log(spark, tmp_path):
    from mailmetrics.streaming.changelog import ChangeLog
    log = ChangeLog(spark, str(tmp_path / "log"))
    for batch_id, rows in enumerate([[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 21), (3, 31)]]):
        log.commit(spark.createDataFrame(rows, "k long, v long"), batch_id)
        if batch_id == 1:
            log.compact(["k"], batch_id)
    log.compact(["k"], 2)
    log.compact(["k"], 2)
    assert sorted(log.current(["k"]).collect()) == sorted(
        spark.createDataFrame([(1, 11), (2, 21), (3, 31)], "k long, v long").collect())
