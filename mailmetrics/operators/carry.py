"""Per-request state that flows from one reporting month to the next.

The legacy procedure keeps some variables across its month passes: running error
sums that are never reset, and a rate and a cost that keep their last assigned
value when their guard fails. These window expressions reproduce that over the
months of one request, ordered by ``period_offset`` (0 is computed first).
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

REQUEST = ["company_loc_id", "program_id"]


def pass_window(keys: list[str] | None = None):
    return (Window.partitionBy(*(keys or REQUEST)).orderBy("period_offset")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def running_sum_strict(value: Column, keys: list[str] | None = None) -> Column:
    """Running sum over the passes so far; NULL once any added value was NULL."""
    w = pass_window(keys)
    total = F.sum(F.coalesce(value, F.lit(0)).cast("long")).over(w)
    poisoned = F.max(value.isNull().cast("int")).over(w)
    return F.when(poisoned == 1, F.lit(None)).otherwise(total)


def carry_forward(value: Column, assigned: Column, initial: Column, keys: list[str] | None = None) -> Column:
    """The value of the latest pass where ``assigned`` held, else ``initial``.

    Wrapping the value in a struct tells "assigned NULL" apart from "not assigned".
    """
    w = pass_window(keys)
    last = F.last(F.when(assigned, F.struct(value.alias("v"))), ignorenulls=True).over(w)
    return F.when(last.isNull(), initial).otherwise(last.getField("v"))
