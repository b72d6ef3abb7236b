"""Seamless Acceptance scorecard: ten category rows per location, program and month.

Categories (value of ``category_id``):

* 22 eligible pieces and 1 scanned pieces, from the chosen totals row (NULL if none);
* 4 paid, 7 unpaid and 8 partly paid mailed errors (independent buckets);
* 5 known-undocumented (KUL), 6 redirect-93 and 9 unmatched error rows;
* 2 total errors = 4 + 6 + 7 + 8 + 9 (KUL is reported but not counted);
* 3 error rate = 100 * total / eligible, half up to 2 places, if eligible > 0, else 0.

The plan starts from a spine of (location, program, month) rows so that a
location-month with no input still gets all ten rows. All four error feeds are
counted by one aggregate over their union, and the totals by one more; both are
reduced before the shuffle and joined to the spine on (location, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.functions.decimals import percent_half_up
from mailmetrics.operators.carry import carry_forward
from mailmetrics.operators.counts import error_counts, tagged_feeds
from mailmetrics.operators.reshape import category, summary_layout, unpivot_metrics
from mailmetrics.operators.scope import (
    filter_scope, reporting_spine, spine_periods, summary_requests, view_scope,
)
from mailmetrics.operators.totals import first_totals_row
from mailmetrics.schemas import ERROR_FEEDS

KEY = ["company_loc_id", "period"]
SPINE = ["company_loc_id", "program_id", "period_offset", "period"]
COUNT_COLUMNS = ["paid", "unpaid", "partly_paid", "mailed_rows", "kul_rows",
                 "redirect93_rows", "unmatched_rows"]


def seamless_wide(spine: DataFrame, tables: dict[str, DataFrame], periods=None,
                  mode: str = "corrected",
                  keys: list[str] | None = None, view_keys: list[str] | None = None) -> DataFrame:
    """One wide row per spine row with every Seamless figure.

    ``periods`` (a list of dates) prunes the scans. Feeds are counted per location and
    month before they meet the spine, so no raw row is shuffled by location. With
    ``view_keys`` the spine also carries a ``cutoff`` per view, and each view counts only
    rows loaded by it.
    """
    keys = keys or SPINE
    names = ["combined_totals", *ERROR_FEEDS]
    group = [*KEY, *(view_keys or [])]
    if view_keys:
        views = spine.select(*group, "cutoff").distinct()
        scoped = {n: view_scope(tables[n], views, periods) for n in names}
    else:
        scoped = {n: filter_scope(tables[n], periods) for n in names}
    chosen = (first_totals_row(scoped["combined_totals"], keys=group)
              .select(*group, F.col("seamless_eligible").alias("eligible"),
                      F.col("seamless_scanned").alias("scanned")))
    counts = error_counts(tagged_feeds({n: scoped[n] for n in ERROR_FEEDS}, keep=view_keys), keys=group)
    return seamless_figures(spine, chosen, counts, mode, keys, group)


def seamless_figures(spine: DataFrame, chosen: DataFrame, counts: DataFrame, mode: str = "corrected",
                     keys: list[str] | None = None, group: list[str] | None = None) -> DataFrame:
    """The wide rows from one row per ``group`` of chosen totals and one of error counts."""
    keys, group = keys or SPINE, group or KEY
    wide = spine.join(chosen, group, "left").join(counts, group, "left")
    zero = F.lit(0).cast("long")
    wide = wide.select(*keys, "eligible", "scanned",
                       *[F.coalesce(F.col(c), zero).alias(c) for c in COUNT_COLUMNS])
    wide = wide.withColumn(
        "total_errors",
        F.col("paid") + F.col("redirect93_rows") + F.col("unpaid")
        + F.col("partly_paid") + F.col("unmatched_rows"))
    has_base = F.coalesce(F.col("eligible") > 0, F.lit(False))
    rate = percent_half_up(F.col("total_errors"), F.col("eligible"), 2, whole_scale=2)
    if mode == "as_written":
        rate_col = carry_forward(rate, has_base, F.lit(0).cast("decimal(18,2)"))
    else:
        rate_col = F.when(has_base, rate).otherwise(F.lit(0).cast("decimal(18,2)"))
    return wide.withColumn("error_rate", rate_col.cast("decimal(18,2)"))


def seamless_rows(wide: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The ten category rows of each wide row."""
    keys = keys or ["company_loc_id", "program_id", "period"]
    rows = [
        category(22, F.col("eligible")),
        category(1, F.col("scanned")),
        category(4, F.col("paid")),
        category(5, F.col("kul_rows")),
        category(6, F.col("redirect93_rows")),
        category(7, F.col("unpaid")),
        category(8, F.col("partly_paid")),
        category(9, F.col("unmatched_rows")),
        category(2, F.col("total_errors")),
        category(3, F.col("error_rate")),
    ]
    return unpivot_metrics(wide, keys, rows)


def seamless_summary(tables: dict[str, DataFrame], requests: DataFrame, as_of,
                     months: int = 2, mode: str = "corrected") -> DataFrame:
    """Seamless category rows for every requested (location, non-2 program) pair.

    ``requests`` needs ``company_loc_id`` and ``program_id``; pairs are deduplicated
    and NULL programs are ignored. ``mode='as_written'`` reproduces the legacy period
    keys and the rate carried over from the newer month when the older one has no
    positive eligible count.
    """
    units = summary_requests(requests, "seamless")
    spine = reporting_spine(units, as_of, months, mode)
    periods = spine_periods(as_of, months, mode)
    wide = seamless_wide(spine, tables, periods, mode)
    return summary_layout(seamless_rows(wide))


# DuckDB statements of Seamless scorecards. The template takes the work units
# (location, program) and the months (offset, period); rounding is exact half up
# in integers.
SEAMLESS_SQL_TEMPLATE = """
WITH units AS ({units}),
months AS (SELECT * FROM (VALUES {months}) m(period_offset, period)),
spine AS (SELECT u.company_loc_id, u.program_id, m.period_offset, m.period FROM units u CROSS JOIN months m),
chosen AS (
  SELECT company_loc_id, period, seamless_eligible, seamless_scanned FROM (
    SELECT *, row_number() OVER (PARTITION BY company_loc_id, period
      ORDER BY seamless_eligible ASC NULLS LAST, seamless_scanned ASC NULLS LAST,
               move_update_eligible ASC NULLS LAST) AS rn
    FROM combined_totals) WHERE rn = 1),
mailed AS (
  SELECT company_loc_id, period,
    count(*) FILTER (WHERE statement_piece_count >= job_piece_count) AS paid,
    count(*) FILTER (WHERE statement_piece_count = 0 OR statement_piece_count IS NULL) AS unpaid,
    count(*) FILTER (WHERE statement_piece_count > 0 AND statement_piece_count < job_piece_count) AS partly_paid
  FROM mailed_errors GROUP BY company_loc_id, period),
kul AS (SELECT company_loc_id, period, count(*) AS n FROM kul_errors GROUP BY 1, 2),
r93 AS (SELECT company_loc_id, period, count(*) AS n FROM redirect93_errors GROUP BY 1, 2),
unm AS (SELECT company_loc_id, period, count(*) AS n FROM unmatched_errors GROUP BY 1, 2),
wide AS (
  SELECT s.company_loc_id, s.program_id, s.period_offset, s.period,
    c.seamless_eligible AS eligible, c.seamless_scanned AS scanned,
    coalesce(m.paid, 0) AS paid, coalesce(k.n, 0) AS kul, coalesce(r.n, 0) AS r93,
    coalesce(m.unpaid, 0) AS unpaid, coalesce(m.partly_paid, 0) AS partly_paid, coalesce(u.n, 0) AS unm
  FROM spine s
  LEFT JOIN chosen c ON c.company_loc_id = s.company_loc_id AND c.period = s.period
  LEFT JOIN mailed m ON m.company_loc_id = s.company_loc_id AND m.period = s.period
  LEFT JOIN kul k ON k.company_loc_id = s.company_loc_id AND k.period = s.period
  LEFT JOIN r93 r ON r.company_loc_id = s.company_loc_id AND r.period = s.period
  LEFT JOIN unm u ON u.company_loc_id = s.company_loc_id AND u.period = s.period),
totals AS (SELECT *, paid + r93 + unpaid + partly_paid + unm AS total_errors FROM wide),
rated AS (
  SELECT *, CASE WHEN eligible > 0 THEN
      ((2 * total_errors::HUGEINT * 1000000 + (eligible * 100)::HUGEINT)
        // (2 * (eligible * 100)::HUGEINT))::DECIMAL(36,0) * 0.01::DECIMAL(3,2)
    ELSE 0 END AS error_rate
  FROM totals)
SELECT r.company_loc_id, r.program_id, r.period, v.category_id::INTEGER AS category_id,
  v.summary_value::DECIMAL(24,8) AS summary_value, NULL::DECIMAL(18,2) AS summary_pct,
  NULL::VARCHAR AS summary_owner
FROM rated r, LATERAL (VALUES
  (22, r.eligible::DECIMAL(24,8)), (1, r.scanned::DECIMAL(24,8)), (4, r.paid::DECIMAL(24,8)),
  (5, r.kul::DECIMAL(24,8)), (6, r.r93::DECIMAL(24,8)), (7, r.unpaid::DECIMAL(24,8)),
  (8, r.partly_paid::DECIMAL(24,8)), (9, r.unm::DECIMAL(24,8)),
  (2, r.total_errors::DECIMAL(24,8)), (3, r.error_rate::DECIMAL(24,8))) v(category_id, summary_value)
"""

# Queued requests routed to Seamless: distinct pairs with a program other than 2.
QUEUED_SEAMLESS_UNITS = ("SELECT DISTINCT company_loc_id, program_id FROM summary_requests "
                         "WHERE program_id IS NOT NULL AND program_id <> 2")
# The two reporting months as of 2024-12-15.
DECEMBER_2024_MONTHS = "(0, DATE '2024-12-01'), (1, DATE '2024-11-01')"

# The Seamless scorecard for the queued requests as of 2024-12-15.
SEAMLESS_SUMMARY_SQL = SEAMLESS_SQL_TEMPLATE.format(units=QUEUED_SEAMLESS_UNITS, months=DECEMBER_2024_MONTHS)

# The legacy Seamless rows as of 2024-01-15: the first pass reads 2023-01-01 (year of
# December, month of January) and the second 2023-12-01; a pass without a positive
# eligible count keeps the rate of the pass before it.
SEAMLESS_SUMMARY_AS_WRITTEN_SQL = (
    SEAMLESS_SQL_TEMPLATE.format(units=QUEUED_SEAMLESS_UNITS,
                                 months="(0, DATE '2023-01-01'), (1, DATE '2023-12-01')")
    .replace("""rated AS (
  SELECT *, CASE WHEN eligible > 0 THEN""", """fresh AS (
  SELECT *, CASE WHEN eligible > 0 THEN""")
    .replace("""    ELSE 0 END AS error_rate
  FROM totals)""", """    END AS fresh_rate
  FROM totals),
rated AS (
  SELECT *, coalesce(last_value(fresh_rate IGNORE NULLS) OVER (
      PARTITION BY company_loc_id, program_id ORDER BY period_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS error_rate
  FROM fresh)""")
)
