"""Keeping the whole scorecard history current while the six feeds stream in.

Everything the scorecards need of a location-month fits one row: its lowest totals row,
its error counts, and the number, errors and five top rows of its owners. Such rows merge,
so a micro-batch is reduced to one row per location-month, merged with the rows kept so far
and committed; no batch reads the feeds that came before it. Both scorecards are then
written from the merged rows, so a row arriving months late reopens exactly its own month;
a location seen for the first time gets all months of the history range. The summary is a
change log, whose latest row per key is the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailmetrics.functions.periods import month_range
from mailmetrics.operators.counts import error_counts, tagged_feeds
from mailmetrics.operators.ranking import owner_totals, rank_owners
from mailmetrics.operators.reshape import summary_layout
from mailmetrics.operators.totals import TOTAL_COLUMNS, nulls_last
from mailmetrics.plans.move_update import TOP, move_update_figures, move_update_rows
from mailmetrics.plans.seamless import COUNT_COLUMNS, seamless_figures, seamless_rows
from mailmetrics.schemas import ERROR_FEEDS, SCHEMAS, SUMMARY_COLUMNS, SUMMARY_FEEDS
from mailmetrics.streaming.changelog import ChangeLog
from mailmetrics.streaming.sources import feed_stream, run_until_idle

KEY = ["company_loc_id", "period"]
OWNER_COLUMNS = ["owner_rows", "total_errors", "null_counts"]
SUMMARY_KEY = ["company_loc_id", "program_id", "period", "category_id"]
ENVELOPE = ["company_loc_id", "period", "loaded_at", "seamless_eligible", "seamless_scanned",
            "move_update_eligible", "statement_piece_count", "job_piece_count", "mail_owner_crid",
            "mail_owner_name", "mu_error_count"]
_TYPES = {f.name: f.dataType for n in SUMMARY_FEEDS for f in SCHEMAS[n].fields}


def envelope(name: str, df: DataFrame) -> DataFrame:
    """A feed projected to the columns the scorecards use, tagged with its name."""
    cols = [F.col(c) if c in df.columns else F.lit(None).cast(_TYPES[c]).alias(c) for c in ENVELOPE]
    return df.select(F.lit(name).alias("table_name"), *cols)


def feeds_from_envelope(rows: DataFrame) -> dict[str, DataFrame]:
    """The six feeds back from envelope rows."""
    return {n: rows.where(F.col("table_name") == n)
            .select(*[c for c in ENVELOPE if c in {f.name for f in SCHEMAS[n].fields}])
            for n in SUMMARY_FEEDS}


def month_figures(feeds: dict[str, DataFrame]) -> DataFrame:
    """Mergeable figures of the feeds' location-months; a month may have a row from each kind of feed."""
    totals = feeds["combined_totals"].groupBy(*KEY).agg(F.min(nulls_last(TOTAL_COLUMNS)).alias("totals"))
    owners = feeds["owner_errors"]
    # Sorts like the owner ranking: most errors first, then CRID and name, NULLs last.
    owner = F.struct(F.col("mu_error_count").isNull().alias("no_count"), (-F.col("mu_error_count").cast("long")).alias("rest"),
                     nulls_last(["mail_owner_crid", "mail_owner_name"]).alias("owner"))
    top = rank_owners(owners, KEY, TOP).groupBy(*KEY).agg(F.collect_list(owner).alias("top"))
    parts = [totals, error_counts(tagged_feeds({n: feeds[n] for n in ERROR_FEEDS}), KEY), owner_totals(owners, KEY), top]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows


def merge_figures(rows: DataFrame) -> DataFrame:
    """One row per location-month from any number of them; ``new`` if any of them is."""
    return rows.groupBy(*KEY).agg(
        F.max("new").alias("new"),
        F.min("totals").alias("totals"),
        *[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in [*COUNT_COLUMNS, *OWNER_COLUMNS]],
        F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, TOP).alias("top"))


def scorecard_rows(figures: DataFrame, keys: DataFrame) -> DataFrame:
    """Both programs' category rows for each (location, month) of ``keys``, each month alone."""
    spine = keys.select(*KEY, F.lit(0).alias("period_offset"))
    chosen = figures.select(*KEY, F.col("totals.seamless_eligible").alias("eligible"),
                            F.col("totals.seamless_scanned").alias("scanned"))
    seam = seamless_figures(spine.withColumn("program_id", F.lit(1).cast("long")), chosen, figures.select(*KEY, *COUNT_COLUMNS))
    top = figures.select(*KEY, F.posexplode("top").alias("place", "row")).select(
        *KEY, (F.col("place") + 1).alias("slot"), "row.owner.mail_owner_crid", "row.owner.mail_owner_name",
        (-F.col("row.rest")).cast("int").alias("mu_error_count"))
    wide, slots = move_update_figures(
        spine.withColumn("program_id", F.lit(2).cast("long")),
        figures.select(*KEY, F.col("totals.move_update_eligible").alias("eligible")), figures.select(*KEY, *OWNER_COLUMNS), top)
    return summary_layout(seamless_rows(seam)).unionByName(move_update_rows(wide, slots))


class IncrementalSummary:
    def __init__(self, spark: SparkSession, out_dir: str, first: dt.date, last: dt.date):
        self.spark = spark
        self.months = month_range(first, last)
        self.figures = ChangeLog(spark, f"{out_dir}/figures")
        self.locations = ChangeLog(spark, f"{out_dir}/locations")
        self.summary = ChangeLog(spark, f"{out_dir}/summary")

    def _merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge a micro-batch into the figures, once, and return those of its location-months."""
        done = self.figures.committed(batch_id)
        if done is not None:
            return done
        rows = month_figures(feeds_from_envelope(batch.where(F.col("company_loc_id").isNotNull()))).withColumn("new", F.lit(True))
        before = self.figures.before(batch_id, KEY)
        if before is not None:
            rows = rows.unionByName(before.withColumn("new", F.lit(False)))
        rows = merge_figures(rows).where("new").drop("new")
        return self.figures.commit_keyed(rows, batch_id, KEY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        figures = self._merge(batch, batch_id)
        seen = self.locations.history(before=batch_id)
        new_locs = figures.select("company_loc_id").distinct()
        if seen is not None:
            new_locs = new_locs.join(seen.select("company_loc_id"), "company_loc_id", "left_anti")
        new_locs = self.locations.commit(new_locs, batch_id).select("company_loc_id")
        touched = (figures.where(F.col("period").isin(self.months)).select(*KEY)
                   .union(new_locs.select("company_loc_id",
                                          F.explode(F.array(*[F.lit(m) for m in self.months])).alias("period")))
                   .distinct())
        self.summary.commit_keyed(scorecard_rows(figures, touched), batch_id, SUMMARY_KEY)

    def current(self) -> DataFrame | None:
        cur = self.summary.current(SUMMARY_KEY)
        return None if cur is None else cur.select(*SUMMARY_COLUMNS)


def run_incremental_summary(spark: SparkSession, landing: dict[str, str], out_dir: str, checkpoint: str,
                            first: dt.date, last: dt.date, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every landed feed file and return the maintained scorecard history."""
    job = IncrementalSummary(spark, out_dir, first, last)
    parts = [envelope(n, feed_stream(spark, landing[n], n, max_files_per_trigger)) for n in SUMMARY_FEEDS]
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)
    run_until_idle(stream.writeStream.foreachBatch(job.process), checkpoint)
    return job.current()
