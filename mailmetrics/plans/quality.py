"""Data-quality checks of the six summary feeds: volume, dirt, late arrivals and delays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.functions.periods import MICROS_PER_DAY, day_start_micros, delay_days, late_row
from mailmetrics.schemas import SUMMARY_FEEDS
from mailmetrics.sources.files import write_tables_once

KEY = ["company_loc_id", "period"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def feed_profile(name: str, df: DataFrame) -> DataFrame:
    """One row of volume and dirt figures for one feed."""
    everything = F.struct(*[F.col(c) for c in df.columns])
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("company_loc_id").isNull()).alias("null_location_rows"),
        (F.count(F.lit(1)) - F.count_distinct(everything)).alias("repeated_rows"),
        F.count_if(F.coalesce(late_row(F.col("period"), F.col("loaded_at")), F.lit(False))).alias("late_rows"),
        F.count_distinct("company_loc_id").alias("locations"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"))


def load_summary_inputs(tables: dict[str, DataFrame]) -> DataFrame:
    """Volume and dirt per summary feed; the tables are expected to be schema-checked reads."""
    return _union([feed_profile(n, tables[n]) for n in SUMMARY_FEEDS])


def quarantine_reason(df: DataFrame):
    """Why a row can never count toward a scorecard, or NULL when it can."""
    return (F.when(F.col("company_loc_id").isNull(), F.lit("null_location"))
            .when(F.col("period").isNull(), F.lit("null_period"))
            .when(F.dayofmonth("period") != 1, F.lit("period_not_month_start")))


def quarantine_error_rows(tables: dict[str, DataFrame], out_path: str,
                          names: list[str] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split each feed into quarantined and passed rows and commit both; count per reason.

    Quarantined rows go to one side table with ``table_name``, ``reason`` and a struct
    named after each feed that holds the whole row in its own types, so
    ``select("mailed_errors.*")`` restores the rows of that feed. The passed rows of each
    feed are committed unchanged for the summary jobs. Dropping the quarantined rows
    cannot change a scorecard, since no such row ever matches a location-month of a
    scorecard.
    """
    names = names or SUMMARY_FEEDS
    frames: dict[str, DataFrame] = {}
    side = []
    for n in names:
        tagged = tables[n].withColumn("_reason", quarantine_reason(tables[n]))
        frames[n] = tagged.where(F.col("_reason").isNull()).drop("_reason")
        side.append(tagged.where(F.col("_reason").isNotNull())
                    .select(F.lit(n).alias("table_name"), F.col("_reason").alias("reason"),
                            F.struct(*[F.col(c) for c in tables[n].columns]).alias(n)))
    frames["quarantine"] = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), side)
    committed = write_tables_once(frames, out_path)
    counts = committed["quarantine"].groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))
    return counts, committed


def late_error_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that arrived after their month left the two-month refresh window."""
    parts = []
    for n in SUMMARY_FEEDS:
        df = tables[n].where(F.col("company_loc_id").isNotNull() & late_row(F.col("period"), F.col("loaded_at")))
        whole_days = F.floor((F.unix_micros("loaded_at") - day_start_micros(F.col("period"))) / F.lit(MICROS_PER_DAY))
        parts.append(df.groupBy(*KEY).agg(F.count(F.lit(1)).alias("late_rows"),
                                          F.max(whole_days).cast("long").alias("max_delay_days"))
                     .select(F.lit(n).alias("table_name"), *KEY, "late_rows", "max_delay_days"))
    return _union(parts)


def approx_load_delay_quantiles(tables: dict[str, DataFrame], accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the load delay per feed, in days.

    ``percentile_approx`` keeps a bounded summary per group (rank error 1/accuracy),
    so the cost does not grow with the number of rows in a feed.
    """
    parts = []
    for n in SUMMARY_FEEDS:
        q = F.percentile_approx(delay_days(F.col("period"), F.col("loaded_at")), [0.5, 0.9, 0.99], accuracy)
        parts.append(tables[n].agg(F.lit(n).alias("table_name"), q.alias("q"))
                     .select("table_name", *[F.col("q")[i].alias(a) for i, a in enumerate(["p50", "p90", "p99"])]))
    return _union(parts)


def approx_distinct_owner_crids(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct owner CRIDs per month over the five owner-bearing feeds.

    HyperLogLog++ with a 1 % relative standard deviation: a fixed-size sketch per
    month, merged across tasks.
    """
    names = ["mailed_errors", "kul_errors", "redirect93_errors", "unmatched_errors", "owner_errors"]
    rows = _union([tables[n].select("period", "mail_owner_crid") for n in names])
    return rows.groupBy("period").agg(
        F.approx_count_distinct("mail_owner_crid", rsd).cast("double").alias("approx_crids"),
        F.count(F.lit(1)).alias("exact_rows"))


def heavy_owner_crids(mailed: DataFrame, threshold: float = 0.0045) -> DataFrame:
    """Owner CRIDs holding at least ``threshold`` of all mailed error rows, with their share.

    Rows are counted per CRID in one pass, reduced before the shuffle, so a CRID with a
    large share never lands whole in one task. The grand total is a single number (a
    Parquet row count comes from file metadata) used as a literal.
    """
    total = mailed.count()
    counts = mailed.groupBy("mail_owner_crid").agg(F.count(F.lit(1)).alias("n"))
    if total == 0:
        return counts.select("mail_owner_crid", F.lit(None).cast("double").alias("row_share")).limit(0)
    share = (F.col("n") / F.lit(float(total))).alias("row_share")
    return counts.select("mail_owner_crid", share).where(F.col("row_share") >= threshold)


_FEEDS = ["combined_totals", "mailed_errors", "kul_errors", "redirect93_errors", "unmatched_errors", "owner_errors"]
_LATE = "epoch_us(loaded_at) >= epoch_us(CAST(period + INTERVAL 2 MONTH AS DATE)::TIMESTAMP)"

# DuckDB: volume and dirt per summary feed.
LOAD_SUMMARY_INPUTS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE company_loc_id IS NULL) AS null_location_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
  count(*) FILTER (WHERE {_LATE}) AS late_rows, count(DISTINCT company_loc_id) AS locations,
  min(period) AS first_period, max(period) AS last_period
FROM {t}""" for t in _FEEDS)

# DuckDB: rows that can never count toward a scorecard, per feed and reason.
QUARANTINE_ERROR_ROWS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, reason, count(*) AS rows FROM (
  SELECT CASE WHEN company_loc_id IS NULL THEN 'null_location' WHEN period IS NULL THEN 'null_period'
    WHEN day(period) <> 1 THEN 'period_not_month_start' END AS reason FROM {t})
WHERE reason IS NOT NULL GROUP BY reason""" for t in _FEEDS)

# DuckDB: late rows per feed and location-month with the largest whole-day delay.
LATE_ERROR_ROWS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, company_loc_id, period, count(*) AS late_rows,
  max(floor((epoch_us(loaded_at) - epoch_us(period::TIMESTAMP)) / 86400000000))::BIGINT AS max_delay_days
FROM {t} WHERE company_loc_id IS NOT NULL AND {_LATE} GROUP BY company_loc_id, period""" for t in _FEEDS)
