"""Streaming readers of landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailmetrics.schemas import SCHEMAS


def feed_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``path`` with ``table``'s declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_idle(query_builder, checkpoint: str, available_now: bool = True):
    """Start a query with its checkpoint, process everything available, and stop it."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
