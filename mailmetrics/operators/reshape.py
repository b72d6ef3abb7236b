"""Turning wide metric rows into the long category-row layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailmetrics.schemas import SUMMARY

VALUE = T.DecimalType(24, 8)
PCT = T.DecimalType(18, 2)


def category(cid: int, value: Column, pct: Column | None = None, owner: Column | None = None) -> Column:
    """One category row as a struct of the summary's value columns."""
    return F.struct(
        F.lit(cid).cast(T.IntegerType()).alias("category_id"),
        value.cast(VALUE).alias("summary_value"),
        (pct if pct is not None else F.lit(None)).cast(PCT).alias("summary_pct"),
        (owner if owner is not None else F.lit(None)).cast(T.StringType()).alias("summary_owner"),
    )


def unpivot_metrics(wide: DataFrame, keys: list[str], rows: list[Column]) -> DataFrame:
    """Emit one output row per category struct in ``rows``; NULL values are kept.

    ``inline(array(...))`` is a single generator inside whole-stage code generation.
    """
    return wide.select(*keys, F.inline(F.array(*rows)))


def summary_layout(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Select and type the summary columns in their fixed order, then any ``extra`` columns."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY.fields], *(extra or []))


def zero_filled(zero_case: Column, cid, value: Column, pct: Column | None = None,
                owner: Column | None = None) -> Column:
    """A category row, written as a bare 0 (no share, no owner) in the zero case."""
    return F.when(zero_case, category(cid, F.lit(0))).otherwise(category(cid, value, pct, owner))
