"""Merging the totals feed, as it streams in, into one current row per location-month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailmetrics.operators.totals import TOTAL_COLUMNS
from mailmetrics.streaming.changelog import ChangeLog
from mailmetrics.streaming.sources import feed_stream, run_until_idle

KEY = ["company_loc_id", "period"]


def totals_merge(totals: DataFrame) -> DataFrame:
    """A streaming aggregate of the chosen totals row, the row count and the value versions.

    The chosen row is the lowest by the three totals with NULLs last, a minimum that
    does not depend on arrival order; versions are kept as the set of value triples,
    which stays small per location-month.
    """
    order = []
    for c in TOTAL_COLUMNS:
        order += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c)]
    return (totals.where(F.col("company_loc_id").isNotNull()).groupBy(*KEY)
            .agg(F.min(F.struct(*order)).alias("chosen"),
                 F.count(F.lit(1)).alias("total_rows"),
                 F.collect_set(F.struct(*TOTAL_COLUMNS)).alias("triples")))


def run_totals_merge(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every landed totals file into the keyed table and return its current rows."""
    log = ChangeLog(spark, table_path)
    merged = totals_merge(feed_stream(spark, landing, "combined_totals", max_files_per_trigger))
    flat = merged.select(*KEY, *[F.col(f"chosen.{c}").alias(c) for c in TOTAL_COLUMNS],
                         "total_rows", F.size("triples").cast("long").alias("versions"))
    builder = (flat.writeStream.outputMode("update")
               .foreachBatch(lambda df, batch_id: log.commit_keyed(df, batch_id, KEY)))
    run_until_idle(builder, checkpoint)
    last = log.last_batch()
    if last is not None:
        log.compact(KEY, last)
    return current_totals(log)


def current_totals(log: ChangeLog) -> DataFrame:
    return log.current(KEY).select(*KEY, *TOTAL_COLUMNS, "total_rows", "versions")
