"""Ranking mail owners within a location and month.

Owner rows rank by ``mu_error_count`` descending (NULL last), then CRID, then name
(NULL last). Repeated rows and repeated CRIDs rank separately. The feed promises at
most a few hundred owner rows per location-month, so a per-group window is bounded;
the top-k path also runs a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["company_loc_id", "period"]


def owner_order():
    """Errors descending (NULL last), then CRID, then name (NULL last)."""
    return [F.col("mu_error_count").desc_nulls_last(),
            F.col("mail_owner_crid").asc_nulls_last(),
            F.col("mail_owner_name").asc_nulls_last()]


def rank_owners(owners: DataFrame, keys: list[str] | None = None, limit: int | None = None) -> DataFrame:
    """Add ``owner_rank`` (1, 2, ...) within each key; keep ranks up to ``limit`` if given."""
    keys = keys or KEY
    w = Window.partitionBy(*keys).orderBy(*owner_order())
    ranked = owners.withColumn("owner_rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("owner_rank") <= limit)
    return ranked


def owner_totals(owners: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key: owner rows, errors with NULL as 0, and how many counts are NULL."""
    keys = keys or KEY
    c = F.col("mu_error_count")
    return owners.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("owner_rows"),
        F.coalesce(F.sum(c.cast("long")), F.lit(0).cast("long")).alias("total_errors"),
        F.count_if(c.isNull()).alias("null_counts"),
    )


def top_and_other_errors(owners: DataFrame, keys: list[str] | None = None, n: int = 5) -> DataFrame:
    """Per key: owner rows, errors of the ``n`` top-ranked rows, of the rest, and in all.

    The rest is the total minus the top, so only the top ``n`` rows of each group are
    ever ranked; both sides reduce before their shuffle.
    """
    keys = keys or KEY
    top = (rank_owners(owners, keys, n).groupBy(*keys)
           .agg(F.coalesce(F.sum(F.col("mu_error_count").cast("long")), F.lit(0).cast("long")).alias("top_errors")))
    totals = owner_totals(owners, keys)
    return (totals.join(top, keys, "left")
            .select(*keys, "owner_rows",
                    F.coalesce("top_errors", F.lit(0).cast("long")).alias("top_errors"),
                    (F.col("total_errors") - F.coalesce("top_errors", F.lit(0).cast("long"))).alias("other_errors"),
                    "total_errors", "null_counts"))


def owner_share(part, total):
    """``100 * part / total`` to 2 places, half up; NULL when either is NULL or the total is 0."""
    from mailmetrics.functions.decimals import percent_half_up
    return F.when(total.isNotNull() & (total != 0) & part.isNotNull(), percent_half_up(part, total, 2))


def slot_frame(keys_df: DataFrame, n: int = 5) -> DataFrame:
    """Every key crossed with slots 1..n, generated in place (no join)."""
    return keys_df.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("slot"))


def balanced_row_number(df: DataFrame, keys: list[str], order: list, name: str = "row_number",
                        sums: dict[str, str] | None = None) -> DataFrame:
    """``row_number()`` within ``keys`` by ``order``, without putting a whole group in one task.

    A window sends every row of a group to one task, so one group holding a large share
    of the rows makes one task do that share. Here a global sort range-partitions the
    rows, which splits a large group over many tasks. Each task's slice of a group is a
    contiguous run; a small table of runs (one row per task and group) gives each run
    the number of the group's rows in earlier tasks, and that offset is joined back on
    (task, group), a key that is balanced by construction. Rows equal in ``keys`` and
    ``order`` take consecutive numbers in any order. The sorted rows are checkpointed
    (in the shared folder) so both uses see the same placement.

    ``sums`` maps new columns to columns whose group total they hold; the totals are
    taken over the runs and come back with the same join.
    """
    from mailmetrics.session import shared_dir

    sums = sums or {}
    shared_dir(df.sparkSession)
    part, pos = "_part", "_pos"
    sort_cols = [F.col(k).asc_nulls_last() for k in keys] + list(order)
    placed = (df.sort(*sort_cols)
              .withColumn(part, F.spark_partition_id())
              .withColumn(pos, F.monotonically_increasing_id())
              .checkpoint())
    runs = placed.groupBy(part, *keys).agg(F.min(pos).alias("_run_start"), F.count(F.lit(1)).alias("_run_rows"),
                                           *[F.sum(c).alias(total) for total, c in sums.items()])
    group = Window.partitionBy(*keys).orderBy(part)
    earlier = group.rowsBetween(Window.unboundedPreceding, -1)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = runs.withColumns({"_before": F.coalesce(F.sum("_run_rows").over(earlier), F.lit(0)),
                             **{total: F.sum(total).over(whole) for total in sums}})
    joined = _join_runs(placed, runs, part, keys, list(sums))
    number = (F.col("_before") + (F.col(pos) - F.col("_run_start")) + F.lit(1)).cast("int")
    return joined.withColumn(name, number).drop(part, pos, "_run_start", "_before")


def _join_runs(placed: DataFrame, runs: DataFrame, part: str, keys: list[str], totals: list[str]) -> DataFrame:
    r = runs.select(*[F.col(c).alias(f"_r_{c}") for c in [part, *keys]], "_run_start", "_before", *totals)
    cond = [placed[c].eqNullSafe(r[f"_r_{c}"]) for c in [part, *keys]]
    return placed.join(r, cond).drop(*[f"_r_{c}" for c in [part, *keys]])
