"""Payment buckets of a mailed piece-count error.

``S`` is the statement piece count and ``J`` the job piece count. The buckets are
independent tests, not one classification: a comparison with a NULL side is not
true, so ``S = J = 0`` is both paid and unpaid and ``S > 0`` with NULL ``J`` is in
none. Callers count each bucket with ``count_if``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _s(s: Column | None) -> Column:
    return F.col("statement_piece_count") if s is None else s


def _j(j: Column | None) -> Column:
    return F.col("job_piece_count") if j is None else j


def is_paid(s: Column | None = None, j: Column | None = None) -> Column:
    return _s(s) >= _j(j)


def is_unpaid(s: Column | None = None) -> Column:
    return (_s(s) == 0) | _s(s).isNull()


def is_partly_paid(s: Column | None = None, j: Column | None = None) -> Column:
    return (_s(s) < _j(j)) & (_s(s) > 0)


def bucket_counts(s: Column | None = None, j: Column | None = None) -> list[Column]:
    """``count_if`` aggregates for the paid, unpaid and partly paid buckets."""
    return [
        F.count_if(F.coalesce(is_paid(s, j), F.lit(False))).alias("paid"),
        F.count_if(F.coalesce(is_unpaid(s), F.lit(False))).alias("unpaid"),
        F.count_if(F.coalesce(is_partly_paid(s, j), F.lit(False))).alias("partly_paid"),
    ]
