"""Charging the Move Update cost above the allowance to those whose errors caused it.

A location-month over the allowance costs ``(rate - allowance) / rate`` of its errors at the
unit price. Each owner row bears that share of its own errors, so the charges of a
location-month add up to its excess cost before rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.plans.accounts import company_crids
from mailmetrics.plans.move_update import THRESHOLD, UNIT_COST
from mailmetrics.plans.reports import MOVE_UPDATE_SCORECARD_WIDE_SQL, move_update_scorecard_wide


def excess_cost_chargeback(tables: dict[str, DataFrame]) -> DataFrame:
    """What each mail owner is charged per month, with the errors and locations charged.

    Owner rows are added up per location first, so a busy location joins one row for each of
    its owners. Owners whose charged rows all count 0 are listed with a charge of 0.
    """
    allowance, rate = float(THRESHOLD), F.col("error_rate").cast("double")
    shares = (move_update_scorecard_wide(tables).where(F.col("error_rate") > THRESHOLD)
              .select("company_loc_id", "period", (float(UNIT_COST) * (rate - allowance) / rate).alias("each")))
    errors = tables["owner_errors"].groupBy("company_loc_id", "period", "mail_owner_crid").agg(
        F.sum(F.coalesce(F.col("mu_error_count").cast("long"), F.lit(0).cast("long"))).alias("errors"))
    return (errors.join(shares, ["company_loc_id", "period"]).groupBy("period", "mail_owner_crid")
            .agg(F.sum(F.col("each") * F.col("errors")).alias("charged_cost"), F.sum("errors").alias("charged_errors"),
                 F.count(F.lit(1)).alias("locations")))


def recipients(company: DataFrame, company_crid: DataFrame, app_user: DataFrame) -> DataFrame:
    """Every address of a company and its users, each once, sorted and in lower case."""
    users = (app_user.select("company_crid_id", F.col("user_email").alias("email"))
             .join(company_crid.select("company_crid_id", "company_id"), "company_crid_id").select("company_id", "email"))
    address = F.lower(F.regexp_replace("address", r"^\s+|\s+$", ""))
    return (company.select("company_id", F.col("company_email").alias("email")).union(users)
            .select("company_id", F.explode(F.split("email", ",")).alias("address")).select("company_id", address.alias("address"))
            .where("address <> ''").groupBy("company_id").agg(F.sort_array(F.collect_set("address")).alias("recipients")))


def excess_cost_notices(tables: dict[str, DataFrame]) -> DataFrame:
    """Per company and month with charged errors: the charge, the CRIDs behind it, and whom to notify.

    A CRID under several companies is reported in full to each.
    """
    crids = company_crids(tables["company_crid"]).join(tables["company"].select("company_id"), "company_id", "left_semi")
    charged = (excess_cost_chargeback(tables).where("charged_errors > 0").join(crids, "mail_owner_crid").groupBy("company_id", "period")
               .agg(F.sum("charged_cost").alias("charged_cost"), F.sum("charged_errors").alias("charged_errors"), F.count(F.lit(1)).alias("crids")))
    addresses = recipients(tables["company"], tables["company_crid"], tables["app_user"])
    return charged.join(addresses, "company_id", "left").withColumn("recipients", F.coalesce("recipients", F.array().cast("array<string>")))


# DuckDB: charges per month and owner.
EXCESS_COST_CHARGEBACK_SQL = f"""
WITH w AS ({MOVE_UPDATE_SCORECARD_WIDE_SQL})
SELECT o.period, o.mail_owner_crid,
  sum(0.08::DOUBLE * (w.error_rate::DOUBLE - 0.5) / w.error_rate::DOUBLE * coalesce(o.mu_error_count, 0)) AS charged_cost,
  sum(coalesce(o.mu_error_count, 0)) AS charged_errors, count(DISTINCT o.company_loc_id) AS locations
FROM owner_errors o JOIN w ON w.company_loc_id = o.company_loc_id AND w.period = o.period AND w.error_rate > 0.5
GROUP BY 1, 2
"""

# DuckDB: charges per company and month, with the addresses of the company and its users.
EXCESS_COST_NOTICES_SQL = f"""
WITH charges AS ({EXCESS_COST_CHARGEBACK_SQL}),
crids AS (SELECT DISTINCT company_id, crid FROM company_crid JOIN company USING (company_id)),
emails AS (SELECT company_id, company_email AS email FROM company
  UNION ALL SELECT cc.company_id, u.user_email FROM app_user u JOIN company_crid cc USING (company_crid_id)),
addresses AS (SELECT DISTINCT company_id, lower(regexp_replace(address, '^\\s+|\\s+$', '', 'g')) AS address
  FROM (SELECT company_id, unnest(string_split(email, ',')) AS address FROM emails)),
lists AS (SELECT company_id, list(address ORDER BY address) AS recipients FROM addresses WHERE address <> '' GROUP BY 1),
totals AS (SELECT c.company_id, h.period, sum(h.charged_cost) AS charged_cost, sum(h.charged_errors) AS charged_errors, count(*) AS crids
  FROM charges h JOIN crids c ON c.crid = h.mail_owner_crid WHERE h.charged_errors > 0 GROUP BY 1, 2)
SELECT t.*, coalesce(l.recipients, []) AS recipients FROM totals t LEFT JOIN lists l USING (company_id)
"""
