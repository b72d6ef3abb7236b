"""Running row counts per error feed, location and month, as the feeds stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailmetrics.schemas import ERROR_FEEDS
from mailmetrics.streaming.changelog import ChangeLog
from mailmetrics.streaming.sources import feed_stream, run_until_idle

KEY = ["table_name", "company_loc_id", "period"]


def error_stream_counts(streams: dict[str, DataFrame]) -> DataFrame:
    """A streaming aggregate: rows and first/last arrival per feed and located location-month."""
    parts = [df.where(F.col("company_loc_id").isNotNull())
             .select(F.lit(name).alias("table_name"), "company_loc_id", "period", "loaded_at")
             for name, df in streams.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"),
                                   F.min("loaded_at").alias("first_loaded_at"),
                                   F.max("loaded_at").alias("last_loaded_at"))


def run_error_stream_counts(spark: SparkSession, landing: dict[str, str], table_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the counts over every landed file and return the current counts table.

    The aggregation state lives in the checkpoint; each micro-batch's updated keys are
    committed to the change log, whose latest row per key is the running count.
    """
    log = ChangeLog(spark, table_path)
    streams = {n: feed_stream(spark, landing[n], n, max_files_per_trigger) for n in ERROR_FEEDS}
    agg = error_stream_counts(streams)
    builder = (agg.writeStream.outputMode("update")
               .foreachBatch(lambda df, batch_id: log.commit_keyed(df, batch_id, KEY)))
    run_until_idle(builder, checkpoint)
    last = log.last_batch()
    if last is not None:
        log.compact(KEY, last)
    return current_error_counts(log)


def current_error_counts(log: ChangeLog) -> DataFrame:
    return log.current(KEY).select(*KEY, "rows", "first_loaded_at", "last_loaded_at")
