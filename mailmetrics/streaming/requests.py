"""Serving the refresh queue as a stream.

Each request recomputes the scorecard of its (location, program) as the feeds stood
when it was made: months from the UTC date of ``requested_at``, input rows loaded
no later than ``requested_at``. The latest request of a pair (by time, then id)
replaces every earlier row of the pair. Status rows record Complete or Incomplete
for every request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailmetrics.functions.periods import reporting_period, utc_date
from mailmetrics.operators.reshape import summary_layout
from mailmetrics.plans.move_update import move_update_frames, move_update_rows
from mailmetrics.plans.requests import refresh_status
from mailmetrics.plans.seamless import seamless_rows, seamless_wide
from mailmetrics.schemas import SUMMARY_COLUMNS
from mailmetrics.streaming.changelog import ChangeLog
from mailmetrics.streaming.sources import feed_stream, run_until_idle

PAIR = ["company_loc_id", "program_id"]
REQUEST = ["request_id", "requested_at"]
STATUS_COLUMNS = ["request_id", "company_loc_id", "program_id", "requested_at", "status"]


def latest_requests(requests: DataFrame) -> DataFrame:
    """The latest request of each (location, program) with a program."""
    latest = F.max(F.struct("requested_at", "request_id")).alias("latest")
    return (requests.where(F.col("program_id").isNotNull()).groupBy(*PAIR).agg(latest)
            .select(*PAIR, "latest.requested_at", "latest.request_id"))


def request_rows(tables: dict[str, DataFrame], requests: DataFrame, months: int = 2) -> DataFrame:
    """Scorecard rows of the latest request per pair, each as the feeds stood at its time."""
    spine = (latest_requests(requests)
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("period_offset"))
             .withColumn("period", reporting_period(utc_date(F.col("requested_at")), F.col("period_offset")))
             .withColumn("cutoff", F.col("requested_at")))
    periods = sorted(r.period for r in spine.select("period").distinct().collect())
    keys = ["company_loc_id", "program_id", "period_offset", "period", *REQUEST]
    out_keys = ["company_loc_id", "program_id", "period"]
    seam = seamless_wide(spine.where(F.col("program_id") != 2), tables, periods, keys=keys,
                         view_keys=["program_id"])
    seam_rows = summary_layout(seamless_rows(seam, [*out_keys, *REQUEST]), REQUEST)
    wide, slots = move_update_frames(spine.where(F.col("program_id") == 2), tables, periods, keys=keys,
                                     view_keys=["program_id"])
    return seam_rows.unionByName(move_update_rows(wide, slots, extra=REQUEST))


def current_summary(log: ChangeLog) -> DataFrame | None:
    """Rows of each pair's latest request across all committed micro-batches."""
    hist = log.history()
    if hist is None:
        return None
    latest = latest_requests(hist.select(*PAIR, *REQUEST).distinct()).select("request_id")
    return hist.join(latest, "request_id", "left_semi").select(*SUMMARY_COLUMNS)


def run_requests_stream(spark: SparkSession, tables: dict[str, DataFrame], landing: str, out_dir: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed request file; return the maintained summary rows."""
    summary_log = ChangeLog(spark, f"{out_dir}/summary")
    status_log = ChangeLog(spark, f"{out_dir}/status")

    def process(batch: DataFrame, batch_id: int) -> None:
        # A status follows its summary: a stop in between leaves requests without a status, never a false one.
        summary_log.commit(request_rows(tables, batch), batch_id)
        status_log.commit(refresh_status(batch, "requested_at").select(*STATUS_COLUMNS), batch_id)

    stream = feed_stream(spark, landing, "summary_requests", max_files_per_trigger)
    run_until_idle(stream.writeStream.foreachBatch(process), checkpoint)
    return current_summary(summary_log)


def request_statuses(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The status of every request served so far; None before the first."""
    statuses = ChangeLog(spark, f"{out_dir}/status").current(["request_id"])
    return None if statuses is None else statuses.select(*STATUS_COLUMNS)


# DuckDB: the status of every request once all are served.
SERVED_STATUS_SQL = """
SELECT request_id, company_loc_id, program_id, requested_at, CASE WHEN program_id IS NULL THEN 'Incomplete' ELSE 'Complete' END AS status
FROM summary_requests
"""
