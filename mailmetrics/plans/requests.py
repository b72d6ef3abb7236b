"""The refresh queue: status, work units, unknown locations and reporting months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.functions.periods import (
    period_key, reporting_period, reporting_period_as_written, utc_date,
)
from mailmetrics.operators.scope import route_program
from mailmetrics.schemas import SUMMARY_FEEDS


def refresh_status(requests: DataFrame, *more: str) -> DataFrame:
    """One row per request: its branch and whether the refresh can complete.

    A request with a NULL program does nothing and stays ``Incomplete``; any other
    request completes, even for a location with no data. ``more`` names further columns to keep.
    """
    branch = route_program(F.col("program_id"))
    return requests.select(
        "request_id", "company_loc_id", "program_id", *more, branch.alias("branch"),
        F.when(F.col("program_id").isNull(), F.lit("Incomplete")).otherwise(F.lit("Complete")).alias("status"))


def request_dedup(requests: DataFrame) -> DataFrame:
    """Distinct (location, program) work units with their request count and time span.

    NULL is a value of its own in either column. The latest request wins ties on time
    by the higher id.
    """
    latest = F.max(F.struct("requested_at", "request_id"))
    return (requests.groupBy("company_loc_id", "program_id")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.min("requested_at").alias("first_requested_at"),
                 F.max("requested_at").alias("last_requested_at"),
                 latest.getField("request_id").alias("last_request_id")))


def known_locations(tables: dict[str, DataFrame], names: list[str] | None = None) -> DataFrame:
    """Distinct non-NULL locations seen in any of the summary feeds, in any month."""
    names = names or SUMMARY_FEEDS
    parts = [tables[n].select("company_loc_id").where(F.col("company_loc_id").isNotNull()) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    # One distinct over the union: each task reduces its rows before the single shuffle.
    return out.distinct()


def unknown_location_requests(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Requests for a non-NULL location that no summary feed has ever mentioned."""
    return (requests.where(F.col("company_loc_id").isNotNull())
            .join(known_locations(tables), "company_loc_id", "left_anti")
            .select("request_id", "company_loc_id", "program_id", "requested_at"))


def reporting_periods(requests: DataFrame, months: int = 2, mode: str = "corrected") -> DataFrame:
    """The months each request with a program covers, as dates and ``YYYYMM01`` keys.

    ``as_of`` is the UTC date of ``requested_at``; offset 0 is its month. The
    ``as_written`` mode reproduces the legacy year/month mix-up.
    """
    build = reporting_period_as_written if mode == "as_written" else reporting_period
    out = (requests.where(F.col("program_id").isNotNull())
           .select("request_id", utc_date(F.col("requested_at")).alias("as_of"),
                   F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("period_offset"))
           .withColumn("period", build(F.col("as_of"), F.col("period_offset"))))
    return out.select("request_id", F.col("period_offset").cast("int"), "period",
                      period_key(F.col("period")).alias("period_key"))


# DuckDB: status and branch of every queued request.
REFRESH_STATUS_SQL = """
SELECT request_id, company_loc_id, program_id,
  CASE WHEN program_id = 2 THEN 'move_update' WHEN program_id IS NOT NULL THEN 'seamless' END AS branch,
  CASE WHEN program_id IS NULL THEN 'Incomplete' ELSE 'Complete' END AS status
FROM summary_requests
"""

# DuckDB: distinct (location, program) work units, NULL forming its own group.
REQUEST_DEDUP_SQL = """
SELECT company_loc_id, program_id, count(*) AS request_count,
  min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
  arg_max(request_id, (requested_at, request_id)) AS last_request_id
FROM summary_requests GROUP BY company_loc_id, program_id
"""

# DuckDB: requests for a location that none of the six feeds mentions.
UNKNOWN_LOCATION_REQUESTS_SQL = """
SELECT request_id, company_loc_id, program_id, requested_at FROM summary_requests r
WHERE company_loc_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM (
    SELECT company_loc_id FROM combined_totals UNION SELECT company_loc_id FROM mailed_errors
    UNION SELECT company_loc_id FROM kul_errors UNION SELECT company_loc_id FROM redirect93_errors
    UNION SELECT company_loc_id FROM unmatched_errors UNION SELECT company_loc_id FROM owner_errors) k
  WHERE k.company_loc_id = r.company_loc_id)
"""

# DuckDB: the two reporting months of each request with a program (UTC dates).
REPORTING_PERIODS_SQL = """
SELECT request_id, o.period_offset::INTEGER AS period_offset,
  CAST(date_trunc('month', CAST(requested_at AS DATE)) - to_months(o.period_offset) AS DATE) AS period,
  strftime(CAST(date_trunc('month', CAST(requested_at AS DATE)) - to_months(o.period_offset) AS DATE), '%Y%m%d')
    AS period_key
FROM summary_requests CROSS JOIN (VALUES (0), (1)) o(period_offset)
WHERE program_id IS NOT NULL
"""

# DuckDB: the legacy months: year of (as_of - x months), month of (as_of - (x - 1) months).
REPORTING_PERIODS_AS_WRITTEN_SQL = """
WITH p AS (
  SELECT request_id, o.x - 1 AS period_offset,
    make_date(year(CAST(requested_at AS DATE) - to_months(o.x)),
              month(CAST(requested_at AS DATE) - to_months(o.x - 1)), 1) AS period
  FROM summary_requests CROSS JOIN (VALUES (1), (2)) o(x)
  WHERE program_id IS NOT NULL)
SELECT request_id, period_offset::INTEGER AS period_offset, period, strftime(period, '%Y%m%d') AS period_key FROM p
"""
