"""Scorecard reports over the whole history of the feeds.

These jobs read every month of the feeds. Each aggregates before it shuffles, and
per-group rankings are top-k with a partial limit before the exchange, so a hot
location or month never sends all of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailmetrics.functions.decimals import excess_cost, percent_half_up
from mailmetrics.functions.predicates import is_paid, is_partly_paid, is_unpaid
from mailmetrics.functions.text import normalize_label
from mailmetrics.operators.counts import error_counts, tagged_feeds
from mailmetrics.operators.ranking import (
    balanced_row_number, owner_order, owner_totals, rank_owners, slot_frame, top_and_other_errors,
)
from mailmetrics.operators.totals import first_totals_row
from mailmetrics.plans.move_update import THRESHOLD, UNIT_COST
from mailmetrics.schemas import ERROR_FEEDS

KEY = ["company_loc_id", "period"]


def _located(df: DataFrame) -> DataFrame:
    return df.where(F.col("company_loc_id").isNotNull())


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def chosen_totals(totals: DataFrame) -> DataFrame:
    """The chosen totals row per located (location, month), with rows and versions competing."""
    return first_totals_row(_located(totals), with_counts=True)


def seamless_scorecard_wide(tables: dict[str, DataFrame]) -> DataFrame:
    """Every Seamless figure, one row per location-month that has a totals row."""
    chosen = (first_totals_row(_located(tables["combined_totals"]))
              .select(*KEY, F.col("seamless_eligible").alias("eligible"),
                      F.col("seamless_scanned").alias("scanned")))
    counts = error_counts(tagged_feeds({n: _located(tables[n]) for n in ERROR_FEEDS}))
    zero = F.lit(0).cast("long")
    wide = chosen.join(counts, KEY, "left").select(
        *KEY, "eligible", "scanned",
        *[F.coalesce(F.col(c), zero).alias(a) for c, a in [
            ("paid", "paid"), ("kul_rows", "kul"), ("redirect93_rows", "redirect93"),
            ("unpaid", "unpaid"), ("partly_paid", "partly_paid"), ("unmatched_rows", "unmatched")]])
    total = F.col("paid") + F.col("redirect93") + F.col("unpaid") + F.col("partly_paid") + F.col("unmatched")
    wide = wide.withColumn("total_errors", total)
    rate = F.when(F.col("eligible") > 0, percent_half_up(F.col("total_errors"), F.col("eligible"), 2, 2))
    return wide.withColumn("error_rate", F.coalesce(rate, F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)"))


def location_error_history(tables: dict[str, DataFrame]) -> DataFrame:
    """Monthly Seamless error rate per location, with the change from the calendar month before."""
    wide = seamless_scorecard_wide(tables).select(*KEY, "eligible", "total_errors", "error_rate")
    w = Window.partitionBy("company_loc_id").orderBy("period")
    prev_period = F.lag("period").over(w)
    prev_rate = F.when(prev_period == F.add_months(F.col("period"), -1), F.lag("error_rate").over(w))
    out = wide.withColumn("prev_error_rate", prev_rate.cast("decimal(18,2)"))
    return out.withColumn("rate_change", (F.col("error_rate") - F.col("prev_error_rate")).cast("decimal(18,2)"))


def worst_seamless_locations(tables: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """Each month's ``n`` locations with the highest Seamless error rate (eligible > 0)."""
    wide = seamless_scorecard_wide(tables).where(F.col("eligible") > 0)
    w = Window.partitionBy("period").orderBy(F.col("error_rate").desc(), F.col("total_errors").desc(),
                                            F.col("company_loc_id").asc())
    ranked = wide.withColumn("loc_rank", F.row_number().over(w)).where(F.col("loc_rank") <= n)
    return ranked.select("period", "loc_rank", "company_loc_id", "eligible", "total_errors", "error_rate")


def move_update_scorecard_wide(tables: dict[str, DataFrame]) -> DataFrame:
    """Move Update eligible, errors, rate and excess cost per location-month with any input."""
    totals = _located(tables["combined_totals"])
    owners = _located(tables["owner_errors"])
    keys = totals.select(*KEY).union(owners.select(*KEY)).distinct()
    chosen = first_totals_row(totals).select(*KEY, F.col("move_update_eligible").alias("eligible"))
    zero = F.lit(0).cast("long")
    wide = (keys.join(chosen, KEY, "left").join(owner_totals(owners), KEY, "left")
            .select(*KEY, "eligible", F.coalesce("owner_rows", zero).alias("owner_rows"),
                    F.coalesce("total_errors", zero).alias("total_errors")))
    rate = F.when(F.col("eligible") > 0, percent_half_up(F.col("total_errors"), F.col("eligible"), 8, 2))
    wide = wide.withColumn("error_rate", F.coalesce(rate, F.lit(0).cast("decimal(18,8)")).cast("decimal(18,8)"))
    cost = F.when(F.col("error_rate") > THRESHOLD,
                  excess_cost(F.col("error_rate"), F.col("total_errors"), THRESHOLD, UNIT_COST))
    return wide.withColumn("excess_cost", F.coalesce(cost, F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)"))


def move_update_cost_by_month(tables: dict[str, DataFrame]) -> DataFrame:
    """Monthly Move Update exposure across all locations."""
    wide = move_update_scorecard_wide(tables)
    return wide.groupBy("period").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("total_errors").cast("long").alias("total_errors"),
        F.coalesce(F.sum("eligible"), F.lit(0)).cast("decimal(28,2)").alias("eligible"),
        F.count_if(F.col("error_rate") > THRESHOLD).alias("over_allowance"),
        F.sum("excess_cost").cast("decimal(28,2)").alias("excess_cost"))


def top_owners_overall(tables: dict[str, DataFrame], n: int = 20) -> DataFrame:
    """Each month's ``n`` owner CRIDs with most Move Update errors across all locations."""
    per_owner = tables["owner_errors"].groupBy("period", "mail_owner_crid").agg(
        F.coalesce(F.sum(F.col("mu_error_count").cast("long")), F.lit(0).cast("long")).alias("total_errors"),
        F.count_distinct("company_loc_id").alias("locations"))
    w = Window.partitionBy("period").orderBy(F.col("total_errors").desc(), F.col("mail_owner_crid").asc_nulls_last())
    ranked = per_owner.withColumn("owner_rank", F.row_number().over(w)).where(F.col("owner_rank") <= n)
    return ranked.select("period", "owner_rank", "mail_owner_crid", "total_errors", "locations")


def owner_name_conflicts(owners: DataFrame) -> DataFrame:
    """Owner CRIDs reported under two or more exactly different names."""
    per_crid = owners.groupBy("mail_owner_crid").agg(
        F.array_sort(F.collect_set("mail_owner_name")).alias("names"),
        F.count(F.lit(1)).alias("rows"))
    out = per_crid.withColumn("name_count", F.size("names").cast("long")).where(F.col("name_count") >= 2)
    return out.select("mail_owner_crid", "name_count", "names", "rows")


def owner_duplicate_rows(owners: DataFrame) -> DataFrame:
    """(location, month, CRID) listed more than once, with exact repeats and differing counts."""
    everything = F.struct(*[F.col(c) for c in owners.columns])
    grouped = owners.groupBy(*KEY, "mail_owner_crid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(everything).alias("distinct_rows"),
        F.count_distinct("mu_error_count").alias("distinct_counts"),
        F.coalesce(F.sum(F.col("mu_error_count").cast("long")), F.lit(0).cast("long")).alias("total_errors"))
    return (grouped.where(F.col("rows") >= 2)
            .select(*KEY, "mail_owner_crid", "rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
                    "distinct_counts", "total_errors"))


def duplicate_totals_report(totals: DataFrame) -> DataFrame:
    """Location-months with several totals rows, and whether their values disagree."""
    triple = F.struct("seamless_eligible", "seamless_scanned", "move_update_eligible")
    grouped = totals.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(triple).alias("versions"),
        F.min("seamless_eligible").alias("min_eligible"), F.max("seamless_eligible").alias("max_eligible"))
    return (grouped.where(F.col("rows") >= 2)
            .select(*KEY, "rows", "versions", "min_eligible", "max_eligible",
                    (F.col("versions") > 1).alias("conflicting")))


def orphan_error_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Error rows of location-months that have no totals row, per feed."""
    have_totals = tables["combined_totals"].select(*KEY).where(F.col("company_loc_id").isNotNull()).distinct()
    parts = []
    for name in [*ERROR_FEEDS, "owner_errors"]:
        counts = (_located(tables[name]).where(F.col("period").isNotNull())
                  .groupBy(*KEY).agg(F.count(F.lit(1)).alias("error_rows")))
        parts.append(counts.join(have_totals, KEY, "left_anti")
                     .select(F.lit(name).alias("table_name"), *KEY, "error_rows"))
    return _union(parts)


def mail_class_error_mix(mailed: DataFrame) -> DataFrame:
    """Payment buckets per month and normalised mail class, over all mailed rows."""
    return (mailed.withColumn("mail_class", normalize_label(F.col("mail_class")))
            .groupBy("period", "mail_class")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.coalesce(is_paid(), F.lit(False))).alias("paid"),
                 F.count_if(F.coalesce(is_unpaid(), F.lit(False))).alias("unpaid"),
                 F.count_if(F.coalesce(is_partly_paid(), F.lit(False))).alias("partly_paid")))


def payment_bucket_counts(mailed: DataFrame) -> DataFrame:
    """Payment buckets per location-month, with rows in two buckets and in none."""
    paid = F.coalesce(is_paid(), F.lit(False))
    unpaid = F.coalesce(is_unpaid(), F.lit(False))
    partly = F.coalesce(is_partly_paid(), F.lit(False))
    return (_located(mailed).groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("mailed_rows"), F.count_if(paid).alias("paid"),
                 F.count_if(unpaid).alias("unpaid"), F.count_if(partly).alias("partly_paid"),
                 F.count_if(paid & unpaid).alias("in_two_buckets"),
                 F.count_if(~paid & ~unpaid & ~partly).alias("in_no_bucket")))


def error_counts_by_location_period(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the four error feeds per location-month, 0 where a feed has none."""
    counts = error_counts(tagged_feeds({n: _located(tables[n]) for n in ERROR_FEEDS}))
    return counts.select(*KEY, "mailed_rows", "kul_rows", "redirect93_rows", "unmatched_rows")


def owner_ranking(owners: DataFrame) -> DataFrame:
    """Every owner row ranked within its location-month, with its share of the errors.

    Ranks come from a balanced global sort rather than a per-group window, so even a
    location-month holding a large share of all owner rows is numbered by many tasks.
    The group totals come from the same few rows per task and group as the ranks.
    """
    errors = F.coalesce(F.col("mu_error_count").cast("long"), F.lit(0).cast("long"))
    rows = owners.select(*KEY, "mail_owner_crid", "mail_owner_name", "mu_error_count", errors.alias("errors"))
    ranked = balanced_row_number(rows, KEY, owner_order(), "owner_rank", {"group_errors": "errors"})
    share = F.when(F.col("group_errors") != 0, percent_half_up(F.col("errors"), F.col("group_errors"), 2))
    return ranked.select(*KEY, F.col("owner_rank").cast("int"), "mail_owner_crid", "mail_owner_name",
                         "errors", share.cast("decimal(18,2)").alias("share_pct"))


def top_owner_slots(owners: DataFrame, n: int = 5) -> DataFrame:
    """Exactly ``n`` owner slots per location-month; empty slots are padded."""
    totals = owner_totals(owners)
    top = rank_owners(owners, limit=n).select(
        *KEY, F.col("owner_rank").alias("slot"), "mail_owner_crid", "mail_owner_name",
        F.coalesce(F.col("mu_error_count").cast("long"), F.lit(0).cast("long")).alias("errors"))
    slots = slot_frame(totals.select(*KEY, "total_errors"), n).join(top, [*KEY, "slot"], "left")
    filled = F.col("errors").isNotNull()
    share = F.when(F.col("total_errors") != 0, percent_half_up(F.col("errors"), F.col("total_errors"), 2))
    return slots.select(
        *KEY, F.col("slot").cast("int"), "mail_owner_crid",
        F.when(filled, F.col("mail_owner_name")).otherwise(F.lit("")).alias("mail_owner_name"),
        F.when(filled, F.col("errors")).otherwise(F.lit(0).cast("long")).alias("errors"),
        F.when(filled, share).otherwise(F.lit(0)).cast("decimal(18,2)").alias("share_pct"))


def top_and_other(owners: DataFrame) -> DataFrame:
    """Per location-month: owner rows, errors of the five top rows, of the rest, in all."""
    return top_and_other_errors(owners).drop("null_counts")




# DuckDB: the chosen totals row per located location-month, lowest by the three totals, NULLs last.
_CHOSEN = """chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY company_loc_id, period ORDER BY seamless_eligible ASC NULLS LAST,
        seamless_scanned ASC NULLS LAST, move_update_eligible ASC NULLS LAST) AS rn,
      count(*) OVER (PARTITION BY company_loc_id, period) AS total_rows
    FROM combined_totals WHERE company_loc_id IS NOT NULL) WHERE rn = 1)"""

CHOSEN_TOTALS_SQL = f"""WITH {_CHOSEN},
versions AS (
  SELECT company_loc_id, period, count(*) AS versions FROM (
    SELECT DISTINCT company_loc_id, period, seamless_eligible, seamless_scanned, move_update_eligible
    FROM combined_totals WHERE company_loc_id IS NOT NULL) GROUP BY 1, 2)
SELECT c.company_loc_id, c.period, c.seamless_eligible, c.seamless_scanned, c.move_update_eligible,
  c.total_rows, v.versions
FROM chosen c JOIN versions v ON v.company_loc_id = c.company_loc_id AND v.period = c.period
"""

# DuckDB: every Seamless figure per location-month with a totals row.
SEAMLESS_SCORECARD_WIDE_SQL = f"""WITH {_CHOSEN},
mailed AS (
  SELECT company_loc_id, period,
    count(*) FILTER (WHERE statement_piece_count >= job_piece_count) AS paid,
    count(*) FILTER (WHERE statement_piece_count = 0 OR statement_piece_count IS NULL) AS unpaid,
    count(*) FILTER (WHERE statement_piece_count > 0 AND statement_piece_count < job_piece_count) AS partly_paid
  FROM mailed_errors GROUP BY 1, 2),
kul AS (SELECT company_loc_id, period, count(*) AS n FROM kul_errors GROUP BY 1, 2),
r93 AS (SELECT company_loc_id, period, count(*) AS n FROM redirect93_errors GROUP BY 1, 2),
unm AS (SELECT company_loc_id, period, count(*) AS n FROM unmatched_errors GROUP BY 1, 2),
wide AS (
  SELECT c.company_loc_id, c.period, c.seamless_eligible AS eligible, c.seamless_scanned AS scanned,
    coalesce(m.paid, 0) AS paid, coalesce(k.n, 0) AS kul, coalesce(r.n, 0) AS redirect93,
    coalesce(m.unpaid, 0) AS unpaid, coalesce(m.partly_paid, 0) AS partly_paid, coalesce(u.n, 0) AS unmatched
  FROM chosen c
  LEFT JOIN mailed m ON m.company_loc_id = c.company_loc_id AND m.period = c.period
  LEFT JOIN kul k ON k.company_loc_id = c.company_loc_id AND k.period = c.period
  LEFT JOIN r93 r ON r.company_loc_id = c.company_loc_id AND r.period = c.period
  LEFT JOIN unm u ON u.company_loc_id = c.company_loc_id AND u.period = c.period),
totals AS (SELECT *, paid + redirect93 + unpaid + partly_paid + unmatched AS total_errors FROM wide)
SELECT *, (CASE WHEN eligible > 0 THEN
    ((2 * total_errors::HUGEINT * 1000000 + (eligible * 100)::HUGEINT) // (2 * (eligible * 100)::HUGEINT))
      ::DECIMAL(36,0) * 0.01::DECIMAL(3,2) ELSE 0 END)::DECIMAL(18,2) AS error_rate
FROM totals
"""

# DuckDB: monthly Seamless error rate per location and its change from the calendar month before.
LOCATION_ERROR_HISTORY_SQL = f"""WITH w AS ({SEAMLESS_SCORECARD_WIDE_SQL})
SELECT w.company_loc_id, w.period, w.eligible, w.total_errors, w.error_rate, p.error_rate AS prev_error_rate,
  (w.error_rate - p.error_rate)::DECIMAL(18,2) AS rate_change
FROM w LEFT JOIN w p ON p.company_loc_id = w.company_loc_id AND p.period = CAST(w.period - INTERVAL 1 MONTH AS DATE)
"""

# DuckDB: each month's ten locations with the highest Seamless error rate.
WORST_SEAMLESS_LOCATIONS_SQL = f"""WITH w AS ({SEAMLESS_SCORECARD_WIDE_SQL})
SELECT * FROM (
  SELECT period, row_number() OVER (PARTITION BY period ORDER BY error_rate DESC, total_errors DESC,
      company_loc_id ASC)::INTEGER AS loc_rank, company_loc_id, eligible, total_errors, error_rate
  FROM w WHERE eligible > 0) WHERE loc_rank <= 10
"""

# DuckDB: Move Update figures per location-month with totals or owner rows.
MOVE_UPDATE_SCORECARD_WIDE_SQL = f"""WITH {_CHOSEN},
owners AS (SELECT company_loc_id, period, count(*) AS owner_rows,
    coalesce(sum(mu_error_count), 0)::HUGEINT AS total_errors
  FROM owner_errors WHERE company_loc_id IS NOT NULL GROUP BY 1, 2),
keys AS (SELECT company_loc_id, period FROM chosen UNION SELECT company_loc_id, period FROM owners),
wide AS (
  SELECT k.company_loc_id, k.period, c.move_update_eligible AS eligible, coalesce(o.owner_rows, 0) AS owner_rows,
    coalesce(o.total_errors, 0) AS total_errors,
    CASE WHEN c.move_update_eligible > 0 THEN (2 * coalesce(o.total_errors, 0) * 1000000000000
        + (c.move_update_eligible * 100)::HUGEINT) // (2 * (c.move_update_eligible * 100)::HUGEINT)
      ELSE 0 END AS rate_units
  FROM keys k
  LEFT JOIN chosen c ON c.company_loc_id = k.company_loc_id AND c.period = k.period
  LEFT JOIN owners o ON o.company_loc_id = k.company_loc_id AND o.period = k.period)
SELECT company_loc_id, period, eligible, owner_rows, total_errors::BIGINT AS total_errors,
  (rate_units::DECIMAL(36,0) * 0.00000001::DECIMAL(9,8))::DECIMAL(18,8) AS error_rate,
  (CASE WHEN rate_units > 50000000 THEN
    ((2 * (rate_units - 50000000) * 800 * total_errors + rate_units * 100) // (2 * rate_units * 100))
      ::DECIMAL(36,0) * 0.01::DECIMAL(3,2) ELSE 0 END)::DECIMAL(18,2) AS excess_cost
FROM wide
"""

# DuckDB: monthly Move Update exposure across all locations.
MOVE_UPDATE_COST_BY_MONTH_SQL = f"""WITH w AS ({MOVE_UPDATE_SCORECARD_WIDE_SQL})
SELECT period, count(*) AS locations, sum(total_errors) AS total_errors,
  coalesce(sum(eligible), 0)::DECIMAL(28,2) AS eligible, count(*) FILTER (WHERE error_rate > 0.5) AS over_allowance,
  sum(excess_cost)::DECIMAL(28,2) AS excess_cost
FROM w GROUP BY period
"""

# DuckDB: each month's twenty owner CRIDs with most Move Update errors.
TOP_OWNERS_OVERALL_SQL = """
SELECT * FROM (
  SELECT period, row_number() OVER (PARTITION BY period ORDER BY total_errors DESC, mail_owner_crid ASC)::INTEGER
      AS owner_rank, mail_owner_crid, total_errors, locations
  FROM (SELECT period, mail_owner_crid, coalesce(sum(mu_error_count), 0) AS total_errors,
          count(DISTINCT company_loc_id) AS locations FROM owner_errors GROUP BY 1, 2))
WHERE owner_rank <= 20
"""

# DuckDB: owner CRIDs under two or more exactly different names.
OWNER_NAME_CONFLICTS_SQL = """
SELECT mail_owner_crid, count(DISTINCT mail_owner_name) AS name_count,
  list_sort(list(DISTINCT mail_owner_name) FILTER (WHERE mail_owner_name IS NOT NULL)) AS names, count(*) AS rows
FROM owner_errors GROUP BY mail_owner_crid HAVING count(DISTINCT mail_owner_name) >= 2
"""

# DuckDB: (location, month, CRID) listed more than once.
OWNER_DUPLICATE_ROWS_SQL = """
WITH g AS (
  SELECT company_loc_id, period, mail_owner_crid, count(*) AS rows,
    count(DISTINCT mu_error_count) AS distinct_counts, coalesce(sum(mu_error_count), 0) AS total_errors
  FROM owner_errors GROUP BY 1, 2, 3 HAVING count(*) >= 2),
d AS (SELECT company_loc_id, period, mail_owner_crid, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM owner_errors) GROUP BY 1, 2, 3)
SELECT g.company_loc_id, g.period, g.mail_owner_crid, g.rows, g.rows - d.distinct_rows AS exact_repeats,
  g.distinct_counts, g.total_errors
FROM g JOIN d ON d.company_loc_id IS NOT DISTINCT FROM g.company_loc_id AND d.period IS NOT DISTINCT FROM g.period
  AND d.mail_owner_crid IS NOT DISTINCT FROM g.mail_owner_crid
"""

# DuckDB: location-months with several totals rows and whether they disagree.
DUPLICATE_TOTALS_REPORT_SQL = """
WITH g AS (SELECT company_loc_id, period, count(*) AS rows, min(seamless_eligible) AS min_eligible,
    max(seamless_eligible) AS max_eligible FROM combined_totals GROUP BY 1, 2 HAVING count(*) >= 2),
v AS (SELECT company_loc_id, period, count(*) AS versions FROM (
    SELECT DISTINCT company_loc_id, period, seamless_eligible, seamless_scanned, move_update_eligible
    FROM combined_totals) GROUP BY 1, 2)
SELECT g.company_loc_id, g.period, g.rows, v.versions, g.min_eligible, g.max_eligible, v.versions > 1 AS conflicting
FROM g JOIN v ON v.company_loc_id IS NOT DISTINCT FROM g.company_loc_id AND v.period IS NOT DISTINCT FROM g.period
"""

# DuckDB: error rows of location-months without a totals row, per feed.
ORPHAN_ERROR_ROWS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, company_loc_id, period, count(*) AS error_rows FROM {t} f
WHERE company_loc_id IS NOT NULL AND period IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM combined_totals c WHERE c.company_loc_id = f.company_loc_id AND c.period = f.period)
GROUP BY company_loc_id, period""" for t in ["mailed_errors", "kul_errors", "redirect93_errors",
                                           "unmatched_errors", "owner_errors"])

# DuckDB: payment buckets per month and normalised mail class.
MAIL_CLASS_ERROR_MIX_SQL = r"""
SELECT period, lower(regexp_replace(mail_class, '^\s+|\s+$', '', 'g')) AS mail_class, count(*) AS rows,
  count(*) FILTER (WHERE statement_piece_count >= job_piece_count) AS paid,
  count(*) FILTER (WHERE statement_piece_count = 0 OR statement_piece_count IS NULL) AS unpaid,
  count(*) FILTER (WHERE statement_piece_count > 0 AND statement_piece_count < job_piece_count) AS partly_paid
FROM mailed_errors GROUP BY 1, 2
"""

# DuckDB: payment buckets per location-month with overlaps and gaps.
PAYMENT_BUCKET_COUNTS_SQL = """
WITH b AS (SELECT company_loc_id, period,
    coalesce(statement_piece_count >= job_piece_count, false) AS paid,
    coalesce(statement_piece_count = 0 OR statement_piece_count IS NULL, false) AS unpaid,
    coalesce(statement_piece_count > 0 AND statement_piece_count < job_piece_count, false) AS partly
  FROM mailed_errors WHERE company_loc_id IS NOT NULL)
SELECT company_loc_id, period, count(*) AS mailed_rows, count(*) FILTER (WHERE paid) AS paid,
  count(*) FILTER (WHERE unpaid) AS unpaid, count(*) FILTER (WHERE partly) AS partly_paid,
  count(*) FILTER (WHERE paid AND unpaid) AS in_two_buckets,
  count(*) FILTER (WHERE NOT paid AND NOT unpaid AND NOT partly) AS in_no_bucket
FROM b GROUP BY 1, 2
"""

# DuckDB: rows of the four error feeds per location-month.
ERROR_COUNTS_BY_LOCATION_PERIOD_SQL = """
WITH f AS (
  SELECT company_loc_id, period, 'm' AS feed FROM mailed_errors UNION ALL
  SELECT company_loc_id, period, 'k' FROM kul_errors UNION ALL
  SELECT company_loc_id, period, 'r' FROM redirect93_errors UNION ALL
  SELECT company_loc_id, period, 'u' FROM unmatched_errors)
SELECT company_loc_id, period, count(*) FILTER (WHERE feed = 'm') AS mailed_rows,
  count(*) FILTER (WHERE feed = 'k') AS kul_rows, count(*) FILTER (WHERE feed = 'r') AS redirect93_rows,
  count(*) FILTER (WHERE feed = 'u') AS unmatched_rows
FROM f WHERE company_loc_id IS NOT NULL GROUP BY 1, 2
"""

_RANKED = """ranked AS (
  SELECT company_loc_id, period, mail_owner_crid, mail_owner_name, coalesce(mu_error_count, 0) AS errors,
    row_number() OVER (PARTITION BY company_loc_id, period ORDER BY mu_error_count DESC NULLS LAST,
      mail_owner_crid ASC NULLS LAST, mail_owner_name ASC NULLS LAST) AS owner_rank,
    sum(coalesce(mu_error_count, 0)) OVER (PARTITION BY company_loc_id, period) AS total
  FROM owner_errors)"""

# DuckDB: every owner row ranked within its location-month with its share.
OWNER_RANKING_SQL = f"""WITH {_RANKED}
SELECT company_loc_id, period, owner_rank::INTEGER AS owner_rank, mail_owner_crid, mail_owner_name, errors,
  (CASE WHEN total <> 0 THEN ((2 * errors::HUGEINT * 10000 + total) // (2 * total))::DECIMAL(36,0)
     * 0.01::DECIMAL(3,2) END)::DECIMAL(18,2) AS share_pct
FROM ranked
"""

# DuckDB: five owner slots per location-month, padded.
TOP_OWNER_SLOTS_SQL = f"""WITH {_RANKED},
keys AS (SELECT company_loc_id, period, sum(coalesce(mu_error_count, 0)) AS total FROM owner_errors GROUP BY 1, 2)
SELECT k.company_loc_id, k.period, s.slot::INTEGER AS slot, r.mail_owner_crid,
  CASE WHEN r.owner_rank IS NULL THEN '' ELSE r.mail_owner_name END AS mail_owner_name,
  coalesce(r.errors, 0) AS errors,
  (CASE WHEN r.owner_rank IS NULL THEN 0 WHEN k.total <> 0 THEN
     ((2 * r.errors::HUGEINT * 10000 + k.total) // (2 * k.total))::DECIMAL(36,0) * 0.01::DECIMAL(3,2)
   END)::DECIMAL(18,2) AS share_pct
FROM keys k CROSS JOIN (VALUES (1), (2), (3), (4), (5)) s(slot)
LEFT JOIN ranked r ON r.company_loc_id = k.company_loc_id AND r.period = k.period AND r.owner_rank = s.slot
"""

# DuckDB: errors of the five top owner rows and of the rest per location-month.
TOP_AND_OTHER_ERRORS_SQL = f"""WITH {_RANKED}
SELECT company_loc_id, period, count(*) AS owner_rows,
  coalesce(sum(errors) FILTER (WHERE owner_rank <= 5), 0) AS top_errors,
  coalesce(sum(errors) FILTER (WHERE owner_rank > 5), 0) AS other_errors, sum(errors) AS total_errors
FROM ranked GROUP BY 1, 2
"""
