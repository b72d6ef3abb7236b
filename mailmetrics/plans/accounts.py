"""Reports over the account tables: orphans and per-company attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.operators.counts import error_counts, tagged_feeds
from mailmetrics.schemas import ERROR_FEEDS


def orphan_accounts(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL parent reference matches no parent row."""
    links = [
        ("company_crid", "company_crid_id", "company_id", "company", "company_id"),
        ("incident", "incident_id", "company_crid_id", "company_crid", "company_crid_id"),
        ("incident_document", "document_id", "incident_id", "incident", "incident_id"),
        ("known_undocumented_mail", "kul_id", "company_crid_id", "company_crid", "company_crid_id"),
    ]
    parts = []
    for child, row_id, ref, parent, parent_key in links:
        parents = tables[parent].select(F.col(parent_key).alias(ref))
        parts.append(tables[child].where(F.col(ref).isNotNull())
                     .join(parents, ref, "left_anti")
                     .select(F.lit(child).alias("table_name"), F.col(row_id).alias("row_id"),
                             F.col(ref).alias("missing_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _crid_company(company_crid: DataFrame) -> DataFrame:
    return company_crid.select("company_crid_id", "company_id")


def kul_by_company(tables: dict[str, DataFrame]) -> DataFrame:
    """Known-undocumented-mail reports per company through their CRID.

    Reports whose CRID is NULL, unknown, or has no company are kept together under a
    NULL company. Reports are first reduced per CRID, so a CRID with very many
    reports does not skew the join.
    """
    per_crid = (tables["known_undocumented_mail"].groupBy("company_crid_id")
                .agg(F.count(F.lit(1)).alias("reports"),
                     F.sum(F.col("piece_count").cast("long")).alias("pieces"),
                     F.min("period").alias("first_period"), F.max("period").alias("last_period")))
    joined = per_crid.join(_crid_company(tables["company_crid"]), "company_crid_id", "left")
    return (joined.groupBy("company_id")
            .agg(F.sum("reports").cast("long").alias("reports"),
                 F.sum("pieces").cast("long").alias("pieces"),
                 F.count("company_crid_id").alias("crids"),
                 F.min("first_period").alias("first_period"),
                 F.max("last_period").alias("last_period")))


def document_storage_by_company(tables: dict[str, DataFrame]) -> DataFrame:
    """Documents and stored bytes per company via incident and CRID; unattributable under NULL."""
    per_incident = (tables["incident_document"].groupBy("incident_id")
                    .agg(F.count(F.lit(1)).alias("documents"),
                         F.sum("size_bytes").alias("total_bytes"),
                         F.max("uploaded_at").alias("last_uploaded_at")))
    incident = tables["incident"].select("incident_id", "company_crid_id")
    joined = (per_incident.join(incident, "incident_id", "left")
              .join(_crid_company(tables["company_crid"]), "company_crid_id", "left"))
    return (joined.groupBy("company_id")
            .agg(F.sum("documents").cast("long").alias("documents"),
                 F.coalesce(F.sum("total_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
                 F.count("incident_id").alias("incidents"),
                 F.max("last_uploaded_at").alias("last_uploaded_at")))


def owner_errors_by_company(tables: dict[str, DataFrame]) -> DataFrame:
    """Move Update errors charged to companies whose CRIDs match the owner CRID exactly.

    A CRID string under two companies charges both; a company holding the same CRID
    twice is charged once. Owner rows are reduced per (CRID, location, month) first.
    """
    crids = (tables["company_crid"].where(F.col("company_id").isNotNull() & F.col("crid").isNotNull())
             .select("company_id", F.col("crid").alias("mail_owner_crid")).distinct())
    per_owner = (tables["owner_errors"].groupBy("mail_owner_crid", "company_loc_id", "period")
                 .agg(F.count(F.lit(1)).alias("owner_rows"),
                      F.sum(F.coalesce(F.col("mu_error_count"), F.lit(0)).cast("long")).alias("total_errors")))
    joined = per_owner.join(crids, "mail_owner_crid", "inner")
    return (joined.groupBy("company_id")
            .agg(F.sum("owner_rows").cast("long").alias("owner_rows"),
                 F.sum("total_errors").cast("long").alias("total_errors"),
                 F.count_distinct("company_loc_id").alias("locations"),
                 F.min("period").alias("first_period"), F.max("period").alias("last_period")))


def company_crids(company_crid: DataFrame) -> DataFrame:
    """The distinct CRID strings of each company, as ``company_id`` and ``mail_owner_crid``."""
    return company_crid.select("company_id", F.col("crid").alias("mail_owner_crid")).dropna().distinct()


def company_error_statement(tables: dict[str, DataFrame]) -> DataFrame:
    """Each company's errors per month from all five error feeds, through its CRIDs.

    A CRID under two companies counts for both. The feeds are counted per CRID and month
    first, so neither a busy CRID nor one that many companies share multiplies raw rows.
    """
    known = F.col("mail_owner_crid").isNotNull()
    owner = ["mail_owner_crid", "period"]
    counts = error_counts(tagged_feeds({n: tables[n].where(known) for n in ERROR_FEEDS}, keep=["mail_owner_crid"]), owner)
    moved = tables["owner_errors"].where(known).groupBy(*owner).agg(
        F.sum(F.coalesce(F.col("mu_error_count").cast("long"), F.lit(0).cast("long"))).alias("move_update_errors"))
    names = {"paid": "paid", "unpaid": "unpaid", "partly_paid": "partly_paid", "kul_rows": "kul",
             "redirect93_rows": "redirect93", "unmatched_rows": "unmatched"}
    both = counts.select(*owner, *[F.col(c).alias(name) for c, name in names.items()]).unionByName(moved, allowMissingColumns=True)
    figures = [*names.values(), "move_update_errors"]
    found = (both.join(company_crids(tables["company_crid"]), "mail_owner_crid").groupBy("company_id", "period")
             .agg(*[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in figures]))
    total = F.col("paid") + F.col("unpaid") + F.col("partly_paid") + F.col("redirect93") + F.col("unmatched")
    return found.select("company_id", "period", *names.values(), total.alias("seamless_errors"), "move_update_errors")


# DuckDB: child rows whose non-NULL parent reference dangles.
ORPHAN_ACCOUNTS_SQL = """
SELECT 'company_crid' AS table_name, company_crid_id AS row_id, company_id AS missing_id FROM company_crid x
WHERE company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM company p WHERE p.company_id = x.company_id)
UNION ALL
SELECT 'incident', incident_id, company_crid_id FROM incident x
WHERE company_crid_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM company_crid p WHERE p.company_crid_id = x.company_crid_id)
UNION ALL
SELECT 'incident_document', document_id, incident_id FROM incident_document x
WHERE incident_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM incident p WHERE p.incident_id = x.incident_id)
UNION ALL
SELECT 'known_undocumented_mail', kul_id, company_crid_id FROM known_undocumented_mail x
WHERE company_crid_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM company_crid p WHERE p.company_crid_id = x.company_crid_id)
"""

# DuckDB: known-undocumented-mail reports per company, unattributable ones under NULL.
KUL_BY_COMPANY_SQL = """
SELECT cc.company_id, count(*) AS reports, sum(m.piece_count) AS pieces,
  count(DISTINCT m.company_crid_id) AS crids, min(m.period) AS first_period, max(m.period) AS last_period
FROM known_undocumented_mail m LEFT JOIN company_crid cc ON cc.company_crid_id = m.company_crid_id
GROUP BY cc.company_id
"""

# DuckDB: documents and bytes per company through incident and CRID.
DOCUMENT_STORAGE_BY_COMPANY_SQL = """
SELECT cc.company_id, count(*) AS documents, coalesce(sum(d.size_bytes), 0) AS total_bytes,
  count(DISTINCT d.incident_id) AS incidents, max(d.uploaded_at) AS last_uploaded_at
FROM incident_document d
LEFT JOIN incident i ON i.incident_id = d.incident_id
LEFT JOIN company_crid cc ON cc.company_crid_id = i.company_crid_id
GROUP BY cc.company_id
"""

# DuckDB: Move Update errors charged to companies whose CRID equals the owner CRID.
OWNER_ERRORS_BY_COMPANY_SQL = """
WITH crids AS (SELECT DISTINCT company_id, crid FROM company_crid WHERE company_id IS NOT NULL)
SELECT c.company_id, count(*) AS owner_rows, coalesce(sum(o.mu_error_count), 0) AS total_errors,
  count(DISTINCT o.company_loc_id) AS locations, min(o.period) AS first_period, max(o.period) AS last_period
FROM owner_errors o JOIN crids c ON c.crid = o.mail_owner_crid
GROUP BY c.company_id
"""

# DuckDB: errors per company and month from all five feeds.
COMPANY_ERROR_STATEMENT_SQL = """
WITH crids AS (SELECT DISTINCT company_id, crid FROM company_crid WHERE company_id IS NOT NULL),
events AS (
  SELECT mail_owner_crid AS crid, period, (statement_piece_count >= job_piece_count)::INT AS paid,
    (statement_piece_count IS NULL OR statement_piece_count = 0)::INT AS unpaid,
    (statement_piece_count > 0 AND statement_piece_count < job_piece_count)::INT AS partly_paid,
    0 AS kul, 0 AS redirect93, 0 AS unmatched, 0 AS moved FROM mailed_errors
  UNION ALL SELECT mail_owner_crid, period, 0, 0, 0, 1, 0, 0, 0 FROM kul_errors
  UNION ALL SELECT mail_owner_crid, period, 0, 0, 0, 0, 1, 0, 0 FROM redirect93_errors
  UNION ALL SELECT mail_owner_crid, period, 0, 0, 0, 0, 0, 1, 0 FROM unmatched_errors
  UNION ALL SELECT mail_owner_crid, period, 0, 0, 0, 0, 0, 0, coalesce(mu_error_count, 0) FROM owner_errors)
SELECT c.company_id, e.period, coalesce(sum(paid), 0) AS paid, sum(unpaid) AS unpaid, coalesce(sum(partly_paid), 0) AS partly_paid,
  sum(kul) AS kul, sum(redirect93) AS redirect93, sum(unmatched) AS unmatched,
  coalesce(sum(paid), 0) + sum(unpaid) + coalesce(sum(partly_paid), 0) + sum(redirect93) + sum(unmatched) AS seamless_errors,
  sum(moved) AS move_update_errors
FROM events e JOIN crids c ON c.crid = e.crid GROUP BY 1, 2
"""
