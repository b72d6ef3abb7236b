"""Choosing one totals row per location and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["company_loc_id", "period"]
TOTAL_COLUMNS = ["seamless_eligible", "seamless_scanned", "move_update_eligible"]


def nulls_last(cols: list[str]):
    """A struct whose minimum is the lowest row by ``cols``, with NULLs after all values."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c)]
    return F.struct(*parts)


def first_totals_row(totals: DataFrame, with_counts: bool = False, keys: list[str] | None = None) -> DataFrame:
    """One row per (company_loc_id, period): the lowest by the three totals, NULLs last.

    The feed may hold several rows for a location-month (restatements and exact
    repeats); taking the smallest makes the choice deterministic. It is a minimum
    over a struct, so it aggregates partially before the shuffle. ``with_counts`` adds
    ``total_rows`` and ``versions`` (distinct value triples, NULL equal to NULL).
    """
    keys = keys or KEY
    aggs = [F.min(nulls_last(TOTAL_COLUMNS)).alias("chosen")]
    if with_counts:
        aggs += [F.count(F.lit(1)).alias("total_rows"),
                 F.count_distinct(F.struct(*TOTAL_COLUMNS)).alias("versions")]
    out = totals.groupBy(*keys).agg(*aggs)
    extra = ["total_rows", "versions"] if with_counts else []
    return out.select(*keys, *[F.col(f"chosen.{c}").alias(c) for c in TOTAL_COLUMNS], *extra)
