"""Requests, routing and scoping of the summary inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailmetrics.functions.periods import reporting_period, reporting_period_as_written

MOVE_UPDATE = 2


def route_program(program: Column) -> Column:
    """``'move_update'`` for program 2, ``'seamless'`` for any other value, NULL for NULL."""
    return (F.when(program == MOVE_UPDATE, F.lit("move_update"))
            .when(program != MOVE_UPDATE, F.lit("seamless")))


def summary_requests(requests: DataFrame, branch: str) -> DataFrame:
    """Distinct (company_loc_id, program_id) work units routed to ``branch``.

    NULL programs go nowhere; a NULL location stays a unit of its own that matches no
    input row.
    """
    return (requests.where(route_program(F.col("program_id")) == branch)
            .select("company_loc_id", "program_id").distinct())


def reporting_spine(units: DataFrame, as_of, months: int = 2, mode: str = "corrected") -> DataFrame:
    """Cross each work unit with its reporting months.

    ``period_offset`` 0 is the month of ``as_of`` and is computed first; offset ``k`` is
    ``k`` months earlier. ``mode='as_written'`` reproduces the legacy year/month mix-up
    for January and February.
    """
    as_of_col = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of
    offsets = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("period_offset")
    spine = units.select("*", offsets)
    build = reporting_period_as_written if mode == "as_written" else reporting_period
    return spine.withColumn("period", build(as_of_col, F.col("period_offset")))


def spine_periods(as_of, months: int = 2, mode: str = "corrected") -> list[dt.date]:
    """The reporting months for a fixed ``as_of``, computed on the driver as literals.

    Passing them as literals lets the Parquet scans prune by period.
    """
    from mailmetrics.functions.periods import as_date
    d = as_date(as_of)
    out = []
    for off in range(months):
        def shift(k):
            y, m = divmod(d.year * 12 + d.month - 1 - k, 12)
            return y, m + 1
        if mode == "as_written":
            year, _ = shift(off + 1)
            _, month = shift(off)
            out.append(dt.date(year, month, 1))
        else:
            y, m = shift(off)
            out.append(dt.date(y, m, 1))
    return out


def filter_scope(df: DataFrame, periods: list[dt.date] | None = None, locations: DataFrame | None = None) -> DataFrame:
    """Keep rows of the given periods and locations.

    Periods become an ``IN`` list that reaches the Parquet scan; locations are one
    semi-join. Pass counts per location with them rather than raw feeds, which would be
    shuffled by location where the wanted ones are too many to broadcast.
    """
    if periods is not None:
        df = df.where(F.col("period").isin(periods))
    if locations is not None:
        df = df.join(locations.select("company_loc_id").distinct(), "company_loc_id", "left_semi")
    return df


def view_scope(df: DataFrame, views: DataFrame, periods: list[dt.date] | None = None) -> DataFrame:
    """Feed rows as each view saw them: rows of its location-months loaded by its cutoff.

    ``views`` holds ``company_loc_id``, ``period``, the view's own key columns and
    ``cutoff``; a feed row joins every view of its location-month and stays in those
    whose cutoff it does not pass.
    """
    if periods is not None:
        df = df.where(F.col("period").isin(periods))
    joined = df.join(views, ["company_loc_id", "period"])
    return joined.where(F.col("loaded_at") <= F.col("cutoff")).drop("cutoff")
