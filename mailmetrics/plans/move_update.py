"""Move Update scorecard: eleven category rows per location and month.

Categories (value of ``category_id``):

* 10 Move Update eligible pieces of the chosen totals row (NULL if none);
* 13 number of owner rows (not distinct owners);
* 15-19 errors of the owner rows ranked 1-5, with share of the total and owner
  name; an empty slot is value 0, share 0 and owner '';
* 20 errors of the rows ranked 6 and below, with share;
* 11 total errors; 12 rate = 100 * total / eligible to 8 places if eligible > 0;
* 14 excess cost = (rate - 0.5) / rate * 0.08 * total to cents if rate > 0.5,
  that is 0.08 for each error beyond a 0.5 % allowance.

When the total is 0, categories 11, 12 and 14-20 are a bare 0.

Only the five top rows of each location-month are ranked (a partial top-k before
the shuffle); the rest is the total minus the top five.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.functions.decimals import excess_cost, percent_half_up
from mailmetrics.operators.carry import carry_forward, running_sum_strict
from mailmetrics.operators.ranking import owner_share, owner_totals, rank_owners, slot_frame
from mailmetrics.operators.reshape import category, summary_layout, unpivot_metrics, zero_filled
from mailmetrics.operators.scope import (
    filter_scope, reporting_spine, spine_periods, summary_requests, view_scope,
)
from mailmetrics.operators.totals import first_totals_row

KEY = ["company_loc_id", "period"]
SPINE = ["company_loc_id", "program_id", "period_offset", "period"]
TOP = 5
THRESHOLD = Decimal("0.5")   # allowance, in percent of eligible pieces
UNIT_COST = Decimal("0.08")  # cost of each error beyond the allowance

RATE = "decimal(18,8)"
MONEY = "decimal(18,2)"


def _inputs(spine, tables, periods, group, view_keys):
    if view_keys:
        views = spine.select(*group, "cutoff").distinct()
        totals = view_scope(tables["combined_totals"], views, periods)
        owners = view_scope(tables["owner_errors"], views, periods)
    else:
        totals = filter_scope(tables["combined_totals"], periods)
        owners = filter_scope(tables["owner_errors"], periods)
    chosen = first_totals_row(totals, keys=group).select(*group, F.col("move_update_eligible").alias("eligible"))
    top = (rank_owners(owners, group, TOP)
           .select(*group, F.col("owner_rank").alias("slot"), "mail_owner_crid",
                   "mail_owner_name", "mu_error_count"))
    return chosen, owner_totals(owners, group), top


def move_update_frames(spine: DataFrame, tables: dict[str, DataFrame], periods=None,
                       mode: str = "corrected",
                       keys: list[str] | None = None,
                       view_keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The wide row per spine row and the five slot rows per spine row.

    With ``view_keys`` the spine carries a ``cutoff`` per view and each view sees only
    rows loaded by it.
    """
    keys = keys or SPINE
    group = [*KEY, *(view_keys or [])]
    return move_update_figures(spine, *_inputs(spine, tables, periods, group, view_keys), mode, keys, group)


def move_update_figures(spine: DataFrame, chosen: DataFrame, totals: DataFrame, top: DataFrame,
                        mode: str = "corrected", keys: list[str] | None = None,
                        group: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The wide and slot rows from the chosen totals, owner totals and top owner rows per ``group``."""
    keys, group = keys or SPINE, group or KEY
    zero = F.lit(0).cast("long")
    wide = spine.join(chosen, group, "left").join(totals, group, "left").select(
        *keys, "eligible",
        F.coalesce("owner_rows", zero).alias("owner_rows"),
        F.coalesce("total_errors", zero).alias("all_errors"),
        F.coalesce("null_counts", zero).alias("null_counts"))
    top_sums = top.groupBy(*group).agg(
        F.coalesce(F.sum(F.col("mu_error_count").cast("long")), zero).alias("top_errors"),
        *[F.sum(F.when(F.col("slot") == k, F.col("mu_error_count"))).cast("long").alias(f"count_{k}")
          for k in range(1, TOP + 1)])
    wide = wide.join(top_sums, group, "left")
    n = F.col("owner_rows")
    has_base = F.coalesce(F.col("eligible") > 0, F.lit(False))

    if mode == "as_written":
        # A slot adds its count only while the owner count is above its rank, and a
        # NULL count poisons the sum, as in the legacy loop.
        contributing = [F.when(n > k, F.col(f"count_{k}")) for k in range(1, TOP + 1)]
        poisoned = F.lit(False)
        top_sum = F.lit(0).cast("long")
        for k, c in enumerate(contributing, start=1):
            poisoned = poisoned | ((n > k) & F.col(f"count_{k}").isNull())
            top_sum = top_sum + F.coalesce(c, zero)
        top_pass = F.when(poisoned, F.lit(None)).otherwise(top_sum)
        other_pass = F.when(n > TOP, F.when(F.col("null_counts") > 0, F.lit(None))
                            .otherwise(F.col("all_errors") - F.coalesce("top_errors", zero))).otherwise(zero)
        wide = (wide.withColumn("top_run", running_sum_strict(top_pass))
                .withColumn("other_errors", running_sum_strict(other_pass))
                .withColumn("total_errors", F.col("top_run") + F.col("other_errors")))
        nonzero = F.coalesce(F.col("total_errors") != 0, F.lit(True))
        fresh_rate = percent_half_up(F.col("total_errors"), F.col("eligible"), 8, whole_scale=2)
        wide = wide.withColumn(
            "error_rate", carry_forward(fresh_rate, nonzero & has_base, F.lit(0).cast(RATE)).cast(RATE))
        over = F.coalesce(F.col("error_rate") > THRESHOLD, F.lit(False))
        fresh_cost = excess_cost(F.col("error_rate"), F.col("total_errors"), THRESHOLD, UNIT_COST)
        wide = wide.withColumn(
            "excess_cost", carry_forward(fresh_cost, nonzero & over, F.lit(0).cast(MONEY)).cast(MONEY))
    else:
        wide = (wide.withColumn("total_errors", F.col("all_errors"))
                .withColumn("other_errors", F.col("all_errors") - F.coalesce("top_errors", zero)))
        rate = F.when(has_base, percent_half_up(F.col("total_errors"), F.col("eligible"), 8, whole_scale=2))
        wide = wide.withColumn("error_rate", F.coalesce(rate, F.lit(0).cast(RATE)).cast(RATE))
        over = F.col("error_rate") > THRESHOLD
        cost = F.when(over, excess_cost(F.col("error_rate"), F.col("total_errors"), THRESHOLD, UNIT_COST))
        wide = wide.withColumn("excess_cost", F.coalesce(cost, F.lit(0).cast(MONEY)).cast(MONEY))

    wide = wide.withColumn("zero_case", F.coalesce(F.col("total_errors") == 0, F.lit(False)))
    slots = slot_frame(wide.select(*keys, "owner_rows", "total_errors", "zero_case"), TOP)
    slots = slots.join(top, [*group, "slot"], "left")
    return wide, slots


def move_update_rows(wide: DataFrame, slots: DataFrame, mode: str = "corrected",
                     keys: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """The eleven category rows from the wide and slot frames.

    ``extra`` names further key columns of the frames to carry into the output.
    """
    extra = extra or []
    keys = [*(keys or ["company_loc_id", "program_id", "period"]), *extra]
    z = F.col("zero_case")
    total = F.col("total_errors")
    zero = F.lit(0)

    main = unpivot_metrics(wide, keys, [
        category(10, F.col("eligible")),
        category(13, F.col("owner_rows")),
        zero_filled(z, 20, F.col("other_errors"), owner_share(F.col("other_errors"), total)),
        zero_filled(z, 11, total),
        zero_filled(z, 12, F.col("error_rate")),
        zero_filled(z, 14, F.col("excess_cost")),
    ])
    filled = (F.col("owner_rows") > F.col("slot")) if mode == "as_written" else (F.col("owner_rows") >= F.col("slot"))
    count = F.col("mu_error_count").cast("long")
    if mode == "as_written":
        value, owner = count, F.lit(None).cast("string")
        pct = owner_share(count, total)
    else:
        value, owner = F.coalesce(count, zero.cast("long")), F.col("mail_owner_name")
        pct = owner_share(value, total)
    slot_row = (F.when(z, category(14 + F.col("slot"), zero))
                .when(filled, _slot_category(value, pct, owner))
                .otherwise(_slot_category(zero, zero, F.lit(""))))
    slot_rows = slots.select(*keys, F.inline(F.array(slot_row)))
    return summary_layout(main.unionByName(slot_rows), extra)


def _slot_category(value, pct, owner):
    return F.struct(
        (F.lit(14) + F.col("slot")).cast("int").alias("category_id"),
        value.cast("decimal(24,8)").alias("summary_value"),
        pct.cast("decimal(18,2)").alias("summary_pct"),
        owner.cast("string").alias("summary_owner"))


def move_update_summary(tables: dict[str, DataFrame], requests: DataFrame, as_of,
                        months: int = 2, mode: str = "corrected") -> DataFrame:
    """Move Update category rows for every requested location with program 2.

    ``mode='as_written'`` reproduces the legacy loop: slots used only while the owner
    count exceeds their rank, sums carried into the older month, NULL counts that
    poison the sums, owner names not filled in, and a rate and cost kept from the
    newer month when their guard fails.
    """
    units = summary_requests(requests, "move_update")
    spine = reporting_spine(units, as_of, months, mode)
    periods = spine_periods(as_of, months, mode)
    wide, slots = move_update_frames(spine, tables, periods, mode)
    return move_update_rows(wide, slots, mode)


# DuckDB statements of Move Update scorecards. The template takes the work units
# (location, program) and the months (offset, period); rounding is exact half up
# in integers.
MOVE_UPDATE_SQL_TEMPLATE = """
WITH units AS ({units}),
months AS (SELECT * FROM (VALUES {months}) m(period_offset, period)),
spine AS (SELECT u.company_loc_id, u.program_id, m.period_offset, m.period FROM units u CROSS JOIN months m),
chosen AS (
  SELECT company_loc_id, period, move_update_eligible FROM (
    SELECT *, row_number() OVER (PARTITION BY company_loc_id, period
      ORDER BY seamless_eligible ASC NULLS LAST, seamless_scanned ASC NULLS LAST,
               move_update_eligible ASC NULLS LAST) AS rn
    FROM combined_totals) WHERE rn = 1),
ranked AS (
  SELECT company_loc_id, period, mail_owner_name, coalesce(mu_error_count, 0)::BIGINT AS errors,
    row_number() OVER (PARTITION BY company_loc_id, period ORDER BY mu_error_count DESC NULLS LAST,
      mail_owner_crid ASC NULLS LAST, mail_owner_name ASC NULLS LAST) AS owner_rank
  FROM owner_errors),
agg AS (
  SELECT company_loc_id, period, count(*) AS owner_rows, sum(errors) AS total_errors,
    coalesce(sum(errors) FILTER (WHERE owner_rank > 5), 0) AS other_errors
  FROM ranked GROUP BY 1, 2),
wide AS (
  SELECT s.*, c.move_update_eligible AS eligible, coalesce(a.owner_rows, 0) AS owner_rows,
    coalesce(a.total_errors, 0)::HUGEINT AS total_errors, coalesce(a.other_errors, 0)::HUGEINT AS other_errors
  FROM spine s
  LEFT JOIN chosen c ON c.company_loc_id = s.company_loc_id AND c.period = s.period
  LEFT JOIN agg a ON a.company_loc_id = s.company_loc_id AND a.period = s.period),
rated AS (
  SELECT *, CASE WHEN eligible > 0 THEN (2 * total_errors * 1000000000000 + (eligible * 100)::HUGEINT)
                                        // (2 * (eligible * 100)::HUGEINT) ELSE 0 END AS rate_units
  FROM wide),
costed AS (
  SELECT *, rate_units::DECIMAL(36,0) * 0.00000001::DECIMAL(9,8) AS error_rate,
    CASE WHEN rate_units > 50000000 THEN
      ((2 * (rate_units - 50000000) * 800 * total_errors + rate_units * 100) // (2 * rate_units * 100))
        ::DECIMAL(36,0) * 0.01::DECIMAL(3,2)
    ELSE 0 END AS excess_cost
  FROM rated),
main AS (
  SELECT c.company_loc_id, c.program_id, c.period, v.category_id, v.summary_value, v.summary_pct,
    NULL::VARCHAR AS summary_owner
  FROM costed c, LATERAL (VALUES
    (10, c.eligible::DECIMAL(24,8), NULL::DECIMAL(18,2)),
    (13, c.owner_rows::DECIMAL(24,8), NULL),
    (20, CASE WHEN c.total_errors = 0 THEN 0 ELSE c.other_errors END::DECIMAL(24,8),
         CASE WHEN c.total_errors = 0 THEN NULL ELSE
           ((2 * c.other_errors * 10000 + c.total_errors) // (2 * c.total_errors))::DECIMAL(36,0)
             * 0.01::DECIMAL(3,2) END),
    (11, c.total_errors::DECIMAL(24,8), NULL),
    (12, CASE WHEN c.total_errors = 0 THEN 0 ELSE c.error_rate END::DECIMAL(24,8), NULL),
    (14, CASE WHEN c.total_errors = 0 THEN 0 ELSE c.excess_cost END::DECIMAL(24,8), NULL)
  ) v(category_id, summary_value, summary_pct)),
slots AS (
  SELECT c.company_loc_id, c.program_id, c.period, 14 + k.slot AS category_id,
    CASE WHEN c.total_errors = 0 THEN 0 WHEN r.owner_rank IS NOT NULL THEN r.errors ELSE 0 END::DECIMAL(24,8)
      AS summary_value,
    CASE WHEN c.total_errors = 0 THEN NULL
         WHEN r.owner_rank IS NOT NULL THEN
           ((2 * r.errors::HUGEINT * 10000 + c.total_errors) // (2 * c.total_errors))::DECIMAL(36,0)
             * 0.01::DECIMAL(3,2)
         ELSE 0 END::DECIMAL(18,2) AS summary_pct,
    CASE WHEN c.total_errors = 0 THEN NULL WHEN r.owner_rank IS NOT NULL THEN r.mail_owner_name
         ELSE '' END AS summary_owner
  FROM costed c CROSS JOIN (VALUES (1), (2), (3), (4), (5)) k(slot)
  LEFT JOIN ranked r ON r.company_loc_id = c.company_loc_id AND r.period = c.period AND r.owner_rank = k.slot)
SELECT company_loc_id, program_id, period, category_id::INTEGER AS category_id,
  summary_value::DECIMAL(24,8) AS summary_value, summary_pct::DECIMAL(18,2) AS summary_pct, summary_owner
FROM main UNION ALL
SELECT company_loc_id, program_id, period, category_id::INTEGER, summary_value, summary_pct, summary_owner
FROM slots
"""

# Queued requests routed to Move Update: distinct locations with program 2.
QUEUED_MOVE_UPDATE_UNITS = "SELECT DISTINCT company_loc_id, program_id FROM summary_requests WHERE program_id = 2"

# The Move Update scorecard for the queued requests as of 2024-12-15.
MOVE_UPDATE_SUMMARY_SQL = MOVE_UPDATE_SQL_TEMPLATE.format(
    units=QUEUED_MOVE_UPDATE_UNITS, months="(0, DATE '2024-12-01'), (1, DATE '2024-11-01')")
