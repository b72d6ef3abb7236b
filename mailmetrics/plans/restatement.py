"""What late rows changed: a month's scorecard as known at a cut-off versus now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.functions.periods import day_start_micros
from mailmetrics.plans.refresh import backfill_rows
from mailmetrics.plans.requests import known_locations
from mailmetrics.schemas import SUMMARY_FEEDS

CELL = ["company_loc_id", "program_id", "category_id"]


def known_before(tables: dict[str, DataFrame], cutoff: dt.date) -> dict[str, DataFrame]:
    """The feeds as they stood before 00:00 UTC on ``cutoff``."""
    edge = day_start_micros(F.lit(cutoff))
    return {n: (tables[n].where(F.unix_micros("loaded_at") < edge) if n in SUMMARY_FEEDS else tables[n])
            for n in tables}


def restatement_diff(tables: dict[str, DataFrame], period: dt.date, cutoff: dt.date) -> DataFrame:
    """Category values of ``period`` that differ between the cut-off view and the current one.

    Both views cover every location any feed knows now, both programs; values,
    shares and owners compare with NULL equal to NULL.
    """
    locations = known_locations(tables)
    before = backfill_rows(known_before(tables, cutoff), locations, [period]).alias("b")
    after = backfill_rows(tables, locations, [period]).alias("a")
    joined = before.join(after, [before[c].eqNullSafe(after[c]) for c in CELL], "full")
    differs = ~(F.col("b.summary_value").eqNullSafe(F.col("a.summary_value"))
                & F.col("b.summary_pct").eqNullSafe(F.col("a.summary_pct"))
                & F.col("b.summary_owner").eqNullSafe(F.col("a.summary_owner")))
    return joined.where(differs).select(
        *[F.coalesce(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in CELL],
        F.col("b.summary_value").alias("value_before"), F.col("a.summary_value").alias("value_after"),
        F.col("b.summary_pct").alias("pct_before"), F.col("a.summary_pct").alias("pct_after"),
        F.col("b.summary_owner").alias("owner_before"), F.col("a.summary_owner").alias("owner_after"))


def _restatement_sql() -> str:
    from mailmetrics.plans.move_update import MOVE_UPDATE_SQL_TEMPLATE
    from mailmetrics.plans.refresh import KNOWN_LOCATIONS_SQL
    from mailmetrics.plans.seamless import SEAMLESS_SQL_TEMPLATE

    months = "(0, DATE '2024-11-01')"
    units = "SELECT company_loc_id, {p}::BIGINT AS program_id FROM (" + KNOWN_LOCATIONS_SQL + ")"

    def view(template: str, suffix: str) -> str:
        for t in SUMMARY_FEEDS:
            template = template.replace(f"FROM {t}", f"FROM {t}{suffix}")
        return template

    def both(suffix: str) -> str:
        return (f"SELECT * FROM ({view(SEAMLESS_SQL_TEMPLATE, suffix).format(units=units.format(p=1), months=months)})"
                f"\nUNION ALL\nSELECT * FROM ("
                f"{view(MOVE_UPDATE_SQL_TEMPLATE, suffix).format(units=units.format(p=2), months=months)})")

    before_views = ",\n".join(
        f"{t}_before AS (SELECT * FROM {t} WHERE loaded_at < TIMESTAMPTZ '2024-12-01 00:00:00+00')"
        for t in SUMMARY_FEEDS)
    return f"""
WITH {before_views},
b AS ({both('_before')}),
a AS ({both('')})
SELECT coalesce(a.company_loc_id, b.company_loc_id) AS company_loc_id,
  coalesce(a.program_id, b.program_id) AS program_id, coalesce(a.category_id, b.category_id) AS category_id,
  b.summary_value AS value_before, a.summary_value AS value_after, b.summary_pct AS pct_before,
  a.summary_pct AS pct_after, b.summary_owner AS owner_before, a.summary_owner AS owner_after
FROM b FULL JOIN a ON a.company_loc_id = b.company_loc_id AND a.program_id = b.program_id
  AND a.category_id = b.category_id
WHERE b.summary_value IS DISTINCT FROM a.summary_value OR b.summary_pct IS DISTINCT FROM a.summary_pct
  OR b.summary_owner IS DISTINCT FROM a.summary_owner
"""


# DuckDB: November 2024 category values that differ between the feeds as loaded before
# 2024-12-01 00:00 UTC and the feeds now, for every known location and both programs.
RESTATEMENT_DIFF_SQL = _restatement_sql()
