"""Refreshing the stored summary table, exporting it and rebuilding its history.

The stored summary has one row per (location, program, month, category). A refresh
replaces every row of each requested (location, program) pair, for all months, with
freshly computed rows; rows of other pairs are kept. Outputs always go to a new
folder, committed by a marker written last, so an input is never overwritten and
a rerun never duplicates rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailmetrics.functions.periods import month_range, period_key
from mailmetrics.operators.reshape import summary_layout
from mailmetrics.plans.move_update import move_update_frames, move_update_rows, move_update_summary
from mailmetrics.plans.requests import known_locations, refresh_status
from mailmetrics.plans.seamless import seamless_rows, seamless_summary, seamless_wide
from mailmetrics.sources.files import (
    append_rows,
    committed_path, has_marker, list_names, read_marker, write_marker, write_once, write_table,
)

PAIR = ["company_loc_id", "program_id"]


def summary_rows(tables: dict[str, DataFrame], requests: DataFrame, as_of, months: int = 2,
                 mode: str = "corrected") -> DataFrame:
    """Both scorecards for the requests: program 2 to Move Update, any other to Seamless."""
    return (seamless_summary(tables, requests, as_of, months, mode)
            .unionByName(move_update_summary(tables, requests, as_of, months, mode)))


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Distinct (location, program) pairs that a refresh replaces (non-NULL program)."""
    return requests.where(F.col("program_id").isNotNull()).select(*PAIR).distinct()


def replace_summary(old: DataFrame, new: DataFrame, requests: DataFrame, scope: str = "requested") -> DataFrame:
    """Old rows that survive the refresh, plus all new rows.

    ``scope='requested'`` drops old rows of requested pairs for every month.
    ``scope='all'`` drops every old row as soon as one request names both a location
    and a program, as the legacy delete did (its condition compared each parameter
    with itself).
    """
    if scope == "all":
        wipe = requests.where(F.col("company_loc_id").isNotNull() & F.col("program_id").isNotNull()).limit(1).count() > 0
        kept = old.limit(0) if wipe else old
    elif scope == "requested":
        pairs = requested_pairs(requests)
        same = F.lit(True)
        for name in PAIR:  # a request without a location replaces the rows without one
            same &= old[name].eqNullSafe(pairs[name])
        kept = old.join(pairs, same, "left_anti")
    else:
        raise ValueError(f"unknown scope {scope!r}")
    return append_rows(summary_layout(kept), summary_layout(new))


def refresh_summary(old: DataFrame, tables: dict[str, DataFrame], requests: DataFrame, as_of,
                    out_path: str, scope: str = "requested", months: int = 2,
                    mode: str = "corrected") -> DataFrame:
    """Recompute the requested scorecards and commit the refreshed table to ``out_path``.

    Returns the committed table. ``out_path`` must be a new folder; a rerun with the
    same folder after a stop commits once and returns the same table. The status of each
    request is committed after the table, to ``<out_path>_status``.
    """
    new = summary_rows(tables, requests, as_of, months, mode)
    refreshed = write_once(replace_summary(old, new, requests, scope), out_path)
    write_once(refresh_status(requests), f"{out_path.rstrip('/')}_status")
    return refreshed


def stored_layout(summary: DataFrame) -> DataFrame:
    """Summary rows in the stored layout of the original table (``YYYYMM01`` text period)."""
    return summary.select(
        F.col("company_loc_id").alias("pw_company_loc_id"),
        F.col("program_id").alias("id_program"),
        F.col("category_id").alias("id_category"),
        "summary_value",
        period_key(F.col("period")).alias("period"),
        F.col("summary_pct").alias("summary_value_per"),
        "summary_owner")


def export_stored_layout(summary: DataFrame, export_path: str, batch: str) -> DataFrame:
    """Append one whole batch, in the stored layout, to the export table at ``export_path``.

    The batch is computed completely into its own attempt folder under
    ``batch=<batch>`` and becomes part of the export only when its marker is written,
    so readers never see half a batch and a rerun of the same batch appends nothing.
    Returns the committed batch.
    """
    return write_once(stored_layout(summary), f"{export_path.rstrip('/')}/batch={batch}")


def read_export(spark: SparkSession, export_path: str) -> DataFrame | None:
    """Every committed batch of the export table, with its ``batch`` name."""
    base = export_path.rstrip("/")
    paths = [committed_path(spark, f"{base}/{n}") for n in sorted(list_names(spark, base)) if n.startswith("batch=")]
    paths = [p for p in paths if p]
    if not paths:
        return None
    return spark.read.option("basePath", base).parquet(*paths).drop("attempt")


def location_program_units(locations: DataFrame, programs: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Every location with each program, as summary requests."""
    return locations.select("company_loc_id", F.explode(F.array(*[F.lit(p).cast("long") for p in programs]))
                            .alias("program_id"))


def summary_all_locations(tables: dict[str, DataFrame], as_of, out_path: str, months: int = 2) -> DataFrame:
    """Both scorecards for every location any feed knows, committed partitioned by period."""
    units = location_program_units(known_locations(tables))
    rows = summary_rows(tables, units, as_of, months)
    return write_once(rows, out_path, partition_by=["period"])


def backfill_rows(tables: dict[str, DataFrame], locations: DataFrame, periods: list[dt.date]) -> DataFrame:
    """Both scorecards for every location and each of ``periods``, each month on its own."""
    spine = locations.select(
        "company_loc_id", F.explode(F.array(*[F.lit(p) for p in periods])).alias("period"))
    spine = spine.withColumn("period_offset", F.lit(0))
    seam = seamless_wide(spine.withColumn("program_id", F.lit(1).cast("long")), tables, periods)
    wide, slots = move_update_frames(spine.withColumn("program_id", F.lit(2).cast("long")), tables, periods)
    return summary_layout(seamless_rows(seam)).unionByName(move_update_rows(wide, slots))


def summary_backfill(tables: dict[str, DataFrame], first: dt.date, last: dt.date, out_path: str,
                     periods_per_job: int = 12) -> DataFrame:
    """Rebuild the scorecard history for every known location and month, resumably.

    Months are computed in groups of ``periods_per_job``; each group is one Spark job
    writing a new attempt folder partitioned by period, after which every month of
    the group gets its own marker naming that attempt. A rerun after a stop skips
    marked months and recomputes the rest; unmarked attempts are never read.
    """
    spark = next(iter(tables.values())).sparkSession
    base = out_path.rstrip("/")
    done_dir = f"{base}/_done"
    months = month_range(first, last)
    todo = [p for p in months if not has_marker(spark, done_dir, f"period={p.isoformat()}")]
    locations = known_locations(tables)
    for i in range(0, len(todo), periods_per_job):
        chunk = todo[i:i + periods_per_job]
        attempt = f"attempt-{chunk[0].isoformat()}-{_token()}"
        write_table(backfill_rows(tables, locations, chunk), f"{base}/{attempt}",
                    partition_by=["period"], marker=False)
        for p in chunk:
            write_marker(spark, done_dir, f"period={p.isoformat()}", text=attempt)
    return read_backfill(spark, base)


def read_backfill(spark: SparkSession, out_path: str) -> DataFrame:
    """The committed months of a backfill, each read from the attempt its marker names."""
    base = out_path.rstrip("/")
    done_dir = f"{base}/_done"
    by_attempt: dict[str, list[str]] = {}
    for name in list_names(spark, done_dir):
        if name.startswith("period="):
            attempt = read_marker(spark, f"{done_dir}/{name}")
            by_attempt.setdefault(attempt, []).append(name[len("period="):])
    frames = [spark.read.option("basePath", f"{base}/{a}")
              .parquet(*[f"{base}/{a}/period={p}" for p in sorted(ps)])
              for a, ps in sorted(by_attempt.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return summary_layout(out)


def _token() -> str:
    import uuid
    return uuid.uuid4().hex[:12]



def _union_sql(statements: list[str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({s})" for s in statements)


# DuckDB: every non-NULL location that any of the six summary feeds mentions.
KNOWN_LOCATIONS_SQL = "\nUNION\n".join(
    f"SELECT company_loc_id FROM {t} WHERE company_loc_id IS NOT NULL"
    for t in ["combined_totals", "mailed_errors", "kul_errors", "redirect93_errors",
              "unmatched_errors", "owner_errors"])


def _all_locations_sql(months: str) -> str:
    from mailmetrics.plans.move_update import MOVE_UPDATE_SQL_TEMPLATE
    from mailmetrics.plans.seamless import SEAMLESS_SQL_TEMPLATE
    units = "SELECT company_loc_id, {p}::BIGINT AS program_id FROM (" + KNOWN_LOCATIONS_SQL + ")"
    return _union_sql([SEAMLESS_SQL_TEMPLATE.format(units=units.format(p=1), months=months),
                       MOVE_UPDATE_SQL_TEMPLATE.format(units=units.format(p=2), months=months)])


# DuckDB: both scorecards for every known location as of 2024-12-15.
SUMMARY_ALL_LOCATIONS_SQL = _all_locations_sql("(0, DATE '2024-12-01'), (1, DATE '2024-11-01')")

# DuckDB: both scorecards for every known location and every month 2023-01 to 2024-12.
SUMMARY_BACKFILL_SQL = _all_locations_sql(", ".join(
    f"(0, DATE '{m.isoformat()}')" for m in month_range(dt.date(2023, 1, 1), dt.date(2024, 12, 1))))


def _queued_sql() -> str:
    from mailmetrics.plans.move_update import MOVE_UPDATE_SUMMARY_SQL
    from mailmetrics.plans.seamless import SEAMLESS_SUMMARY_SQL
    return _union_sql([SEAMLESS_SUMMARY_SQL, MOVE_UPDATE_SUMMARY_SQL])


# DuckDB: the queued requests' scorecards as of 2024-12-15 in the stored layout.
SUMMARY_STORED_LAYOUT_SQL = f"""
SELECT company_loc_id AS pw_company_loc_id, program_id AS id_program, category_id AS id_category,
  summary_value, strftime(period, '%Y%m%d') AS period, summary_pct AS summary_value_per, summary_owner
FROM ({_queued_sql()})
"""
