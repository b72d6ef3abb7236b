"""Purging companies, and everything reached through their CRIDs, from the account tables.

The reach of a purge is fixed by a key set frozen before any table changes: the
CRID rows of the chosen companies that exist. Deleted are the documents of their
incidents, the incidents, their known-undocumented-mail reports and users, the CRID
rows and the companies themselves. Every surviving table is derived from the
unchanged inputs, so the order of the deletes does not matter, and all of them are
committed together under one new folder with a marker written last.

A chosen company without a CRID is not deleted, nor is a CRID whose company has no
row; rows with NULL or dangling references are never reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.operators.keys import (
    delete_by_keys, delete_via_parent, incidents_for_keys, purge_keys, truncate_tables,
)
from mailmetrics.sources.files import stage_table, write_tables_once

# Tables that only ever get emptied, for every company, when named in ``wipe``.
WIPE_TABLES = ("logs", "authorize_log", "authorize_subscription", "subscription")


def ids_frame(spark, ids) -> DataFrame:
    """Company ids as a one-column DataFrame (accepts a DataFrame or an iterable)."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col("company_id").cast("long"))
    return spark.createDataFrame([(int(i),) for i in ids], "company_id long")


def surviving_tables(tables: dict[str, DataFrame], keys: DataFrame,
                     wipe: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Each account table after the purge, all columns kept."""
    out = {
        "company": delete_by_keys(tables["company"], keys, "company_id"),
        "company_crid": delete_by_keys(tables["company_crid"], keys, "company_id"),
        "incident": delete_by_keys(tables["incident"], keys, "company_crid_id"),
        "incident_document": delete_by_keys(tables["incident_document"],
                                            incidents_for_keys(tables["incident"], keys), "incident_id"),
        "known_undocumented_mail": delete_by_keys(tables["known_undocumented_mail"], keys, "company_crid_id"),
    }
    if "incident_detail" in tables:
        out["incident_detail"] = delete_via_parent(tables["incident_detail"], tables["incident"], keys,
                                                   "incident_id", "incident_id", "company_crid_id")
    if "app_user" in tables:
        out["app_user"] = delete_by_keys(tables["app_user"], keys, "company_crid_id")
    out.update(truncate_tables({n: tables[n] for n in WIPE_TABLES if n in tables}, wipe))
    return out


def table_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows before, deleted and after, one row per table, in one job."""
    parts = []
    for name in after:
        parts.append(before[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"),
                                      F.lit(0).cast("long").alias("rows_after")))
        parts.append(after[name].agg(F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("rows_before"),
                                     F.count(F.lit(1)).alias("rows_after")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    out = union.groupBy("table_name").agg(F.sum("rows_before").alias("rows_before"),
                                          F.sum("rows_after").alias("rows_after"))
    return out.select("table_name", F.col("rows_before").cast("long"),
                      (F.col("rows_before") - F.col("rows_after")).cast("long").alias("rows_deleted"),
                      F.col("rows_after").cast("long"))


def purge_company(tables: dict[str, DataFrame], ids, out_path: str,
                  wipe: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Purge the chosen companies; return the per-table report and the committed tables.

    The key set is staged under ``out_path`` first, then every surviving table is
    committed under ``out_path`` with one marker. The four log and subscription tables
    are emptied only when named in ``wipe``.
    """
    spark = tables["company"].sparkSession
    base = out_path.rstrip("/")
    keys = stage_table(purge_keys(tables["company"], tables["company_crid"], ids_frame(spark, ids)),
                       f"{base}/keys")
    committed = write_tables_once(surviving_tables(tables, keys, wipe), f"{base}/tables")
    return table_report(tables, committed), committed


def reach_counts(keys: DataFrame, incident: DataFrame, document: DataFrame, kul: DataFrame) -> DataFrame:
    """Per company of ``keys``: CRIDs, incidents, documents and KUL reports a purge deletes.

    Children are counted per parent key before joining, so a CRID or incident with very
    many rows is reduced by partial aggregation instead of landing in one join task.
    """
    k = keys.select("company_id", "company_crid_id").where(F.col("company_crid_id").isNotNull())
    docs_per_incident = (document.where(F.col("incident_id").isNotNull())
                         .groupBy("incident_id").agg(F.count(F.lit(1)).alias("documents")))
    per_crid_incidents = (incident.where(F.col("company_crid_id").isNotNull())
                          .select("incident_id", "company_crid_id")
                          .join(docs_per_incident, "incident_id", "left")
                          .groupBy("company_crid_id")
                          .agg(F.count(F.lit(1)).alias("incidents"),
                               F.coalesce(F.sum("documents"), F.lit(0)).alias("documents")))
    per_crid_kul = (kul.where(F.col("company_crid_id").isNotNull())
                    .groupBy("company_crid_id").agg(F.count(F.lit(1)).alias("kul_reports")))
    zero = F.lit(0).cast("long")
    return (k.join(per_crid_incidents, "company_crid_id", "left")
            .join(per_crid_kul, "company_crid_id", "left")
            .groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("crids"),
                 F.coalesce(F.sum("incidents"), zero).cast("long").alias("incidents"),
                 F.coalesce(F.sum("documents"), zero).cast("long").alias("documents"),
                 F.coalesce(F.sum("kul_reports"), zero).cast("long").alias("kul_reports")))


def _with_reach(base: DataFrame, counts: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    out = base.join(counts, "company_id", "left")
    return out.select(
        "company_id",
        *[F.coalesce(c, zero).alias(c) for c in ["crids", "incidents", "documents", "kul_reports"]],
        (F.coalesce(F.col("crids"), zero) > 0).alias("company_deleted"))


def purge_impact(tables: dict[str, DataFrame]) -> DataFrame:
    """For every company, what a purge of that company alone would delete."""
    keys = tables["company_crid"].select("company_id", "company_crid_id").where(F.col("company_id").isNotNull())
    counts = reach_counts(keys, tables["incident"], tables["incident_document"],
                          tables["known_undocumented_mail"])
    return _with_reach(tables["company"].select("company_id"), counts)


def purge_company_batch(tables: dict[str, DataFrame], ids, out_path: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Purge many companies in one pass; report per chosen id what its purge deleted.

    Key sets of different companies are disjoint, so the surviving tables equal those
    of purging the ids one at a time.
    """
    spark = tables["company"].sparkSession
    base = out_path.rstrip("/")
    chosen = ids_frame(spark, ids).where(F.col("company_id").isNotNull()).distinct()
    keys = stage_table(purge_keys(tables["company"], tables["company_crid"], chosen), f"{base}/keys")
    committed = write_tables_once(surviving_tables(tables, keys), f"{base}/tables")
    counts = reach_counts(keys, tables["incident"], tables["incident_document"],
                          tables["known_undocumented_mail"])
    return _with_reach(chosen, counts), committed


# The company whose purge deletes an archived row.
PURGED = "purged_company_id"
ROW_IDS = {"company": "company_id", "company_crid": "company_crid_id", "incident": "incident_id",
           "incident_document": "document_id", "incident_detail": "incident_detail_id",
           "known_undocumented_mail": "kul_id", "app_user": "user_id"}


def deleted_rows(tables: dict[str, DataFrame], keys: DataFrame) -> dict[str, DataFrame]:
    """The rows that a purge of ``keys`` takes from each account table, whole, with the company that takes them."""
    def reached(child: DataFrame, parents: DataFrame, on: str) -> DataFrame:
        return child.join(parents, on).select(*child.columns, PURGED)

    companies = keys.select("company_id", F.col("company_id").alias(PURGED)).distinct()
    crids = keys.groupBy("company_crid_id").agg(F.min("company_id").alias(PURGED))
    incidents = reached(tables["incident"], crids, "company_crid_id")
    by_incident = incidents.groupBy("incident_id").agg(F.min(PURGED).alias(PURGED))
    return {
        "company": reached(tables["company"], companies, "company_id"),
        "company_crid": reached(tables["company_crid"], companies, "company_id"),
        "incident": incidents,
        "incident_document": reached(tables["incident_document"], by_incident, "incident_id"),
        "incident_detail": reached(tables["incident_detail"], by_incident, "incident_id"),
        "known_undocumented_mail": reached(tables["known_undocumented_mail"], crids, "company_crid_id"),
        "app_user": reached(tables["app_user"], crids, "company_crid_id"),
    }


def archive_purge(tables: dict[str, DataFrame], ids, out_path: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Save every row that a purge of ``ids`` will delete; return their list and the archive's tables.

    The archive has one table per account table, with all columns and ``purged_company_id``. It is
    committed under ``out_path`` with one marker; the account tables are not changed. With the
    rows that survive the purge, it holds each table as it was.
    """
    spark, base = tables["company"].sparkSession, out_path.rstrip("/")
    keys = stage_table(purge_keys(tables["company"], tables["company_crid"], ids_frame(spark, ids)), f"{base}/keys")
    archive = write_tables_once(deleted_rows(tables, keys), f"{base}/archive")
    listing = None
    for name, rows in archive.items():
        part = rows.select(F.lit(name).alias("table_name"), F.col(ROW_IDS[name]).cast("long").alias("row_id"), F.col(PURGED).alias("company_id"))
        listing = part if listing is None else listing.unionByName(part)
    return listing, archive


def restore_companies(surviving: dict[str, DataFrame], archive: dict[str, DataFrame], ids,
                      out_path: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Put archived rows of some purged companies back; return a report per table and the committed tables.

    Rows that a table already holds again are left alone, so restoring twice changes nothing.
    Companies that were not purged restore nothing.
    """
    spark = surviving["company"].sparkSession
    chosen = ids_frame(spark, ids).where(F.col("company_id").isNotNull()).distinct().withColumnRenamed("company_id", PURGED)
    back = {name: rows.join(chosen, PURGED, "left_semi").join(surviving[name].select(ROW_IDS[name]), ROW_IDS[name], "left_anti")
            .select(*surviving[name].columns) for name, rows in archive.items()}
    committed = write_tables_once({name: surviving[name].unionByName(rows) for name, rows in back.items()}, out_path)

    report, none = None, F.lit(0).cast("long")
    for name in archive:
        counted = {"rows_purged": archive[name], "rows_restored": back[name], "rows_after": committed[name]}
        for column, rows in counted.items():
            part = rows.agg(F.lit(name).alias("table_name"), *[F.count(F.lit(1)).alias(c) if c == column else none.alias(c) for c in counted])
            report = part if report is None else report.unionByName(part)
    return report.groupBy("table_name").agg(*[F.sum(c).alias(c) for c in ("rows_purged", "rows_restored", "rows_after")]), committed


def rewrite_directory(document: DataFrame, old: str = "Suppdoc", new: str = "SuppdocPRO") -> DataFrame:
    """Replace every exact, case-sensitive ``old`` in ``directory`` with ``new``.

    Moving to the production folder is not idempotent: ``SuppdocPRO`` contains
    ``Suppdoc`` and becomes ``SuppdocPROPRO`` on a second run. Swap the arguments to
    roll the move back.
    """
    cols = [F.replace(F.col("directory"), F.lit(old), F.lit(new)).alias("directory")
            if c == "directory" else F.col(c) for c in document.columns]
    return document.select(*cols)


# DuckDB: the frozen key set of a purge of company 44.
PURGE_KEYS_SQL = """
SELECT cc.company_id, cc.company_crid_id FROM company_crid cc
WHERE cc.company_id IN (44) AND EXISTS (SELECT 1 FROM company c WHERE c.company_id = cc.company_id)
"""

_KEYS = f"keys AS ({PURGE_KEYS_SQL})"

# DuckDB: the account tables after purging company 44.
PURGE_COMPANY_ROWS_SQL = f"""WITH {_KEYS}
SELECT * FROM company c WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.company_id = c.company_id)
"""
PURGE_COMPANY_CRID_ROWS_SQL = f"""WITH {_KEYS}
SELECT * FROM company_crid cc WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.company_id = cc.company_id)
"""
PURGE_INCIDENT_ROWS_SQL = f"""WITH {_KEYS}
SELECT * FROM incident i WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.company_crid_id = i.company_crid_id)
"""
PURGE_DOCUMENT_ROWS_SQL = f"""WITH {_KEYS}
SELECT * FROM incident_document d WHERE NOT EXISTS (
  SELECT 1 FROM incident i JOIN keys k ON k.company_crid_id = i.company_crid_id WHERE i.incident_id = d.incident_id)
"""
PURGE_KUL_ROWS_SQL = f"""WITH {_KEYS}
SELECT * FROM known_undocumented_mail m
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.company_crid_id = m.company_crid_id)
"""

# DuckDB: users after a purge of company 44.
PURGE_APP_USER_ROWS_SQL = f"""WITH {_KEYS}
SELECT * FROM app_user u
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.company_crid_id = u.company_crid_id)
"""

# DuckDB: incident details after a purge of company 44.
PURGE_INCIDENT_DETAIL_ROWS_SQL = f"""WITH {_KEYS}
SELECT * FROM incident_detail d
WHERE NOT EXISTS (SELECT 1 FROM incident i JOIN keys k ON k.company_crid_id = i.company_crid_id WHERE i.incident_id = d.incident_id)
"""

# DuckDB: rows before, deleted and after per table for a purge of company 44.
PURGE_COMPANY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_before, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM ({q})) AS rows_deleted, "
    f"(SELECT count(*) FROM ({q})) AS rows_after"
    for t, q in [("company", PURGE_COMPANY_ROWS_SQL), ("company_crid", PURGE_COMPANY_CRID_ROWS_SQL),
                 ("incident", PURGE_INCIDENT_ROWS_SQL), ("incident_document", PURGE_DOCUMENT_ROWS_SQL),
                 ("known_undocumented_mail", PURGE_KUL_ROWS_SQL)])

_REACH = """
SELECT c.company_id,
  (SELECT count(*) FROM company_crid cc WHERE cc.company_id = c.company_id) AS crids,
  (SELECT count(*) FROM incident i JOIN company_crid cc ON cc.company_crid_id = i.company_crid_id
   WHERE cc.company_id = c.company_id) AS incidents,
  (SELECT count(*) FROM incident_document d JOIN incident i ON i.incident_id = d.incident_id
   JOIN company_crid cc ON cc.company_crid_id = i.company_crid_id WHERE cc.company_id = c.company_id) AS documents,
  (SELECT count(*) FROM known_undocumented_mail m JOIN company_crid cc ON cc.company_crid_id = m.company_crid_id
   WHERE cc.company_id = c.company_id) AS kul_reports
FROM company c
"""

# DuckDB: per company, what purging it alone would delete.
PURGE_IMPACT_SQL = f"SELECT *, crids > 0 AS company_deleted FROM ({_REACH})"

# DuckDB: per company whose id is a multiple of 7, what the batch purge deleted.
PURGE_COMPANY_BATCH_SQL = f"SELECT *, crids > 0 AS company_deleted FROM ({_REACH}) WHERE company_id % 7 = 0"

# DuckDB: document directories moved to, and back from, the production folder.
REWRITE_DOCUMENT_DIRECTORY_SQL = """
SELECT document_id, incident_id, replace(directory, 'Suppdoc', 'SuppdocPRO') AS directory,
  file_name, size_bytes, uploaded_at FROM incident_document
"""
RESTORE_DOCUMENT_DIRECTORY_SQL = """
SELECT document_id, incident_id, replace(directory, 'SuppdocPRO', 'Suppdoc') AS directory,
  file_name, size_bytes, uploaded_at FROM incident_document
"""

# DuckDB: every account row with the company whose purge would delete it, for the companies in {chosen}.
ARCHIVE_SQL_TEMPLATE = """
WITH keys AS (SELECT cc.company_id, cc.company_crid_id FROM company_crid cc
  WHERE {chosen} AND EXISTS (SELECT 1 FROM company c WHERE c.company_id = cc.company_id)),
reached AS (SELECT i.incident_id, k.company_id FROM incident i JOIN keys k USING (company_crid_id))
SELECT 'company' AS table_name, company_id AS row_id, company_id FROM company WHERE company_id IN (SELECT company_id FROM keys)
UNION ALL SELECT 'company_crid', company_crid_id, company_id FROM keys
UNION ALL SELECT 'incident', incident_id, company_id FROM reached
UNION ALL SELECT 'incident_document', d.document_id, r.company_id FROM incident_document d JOIN reached r USING (incident_id)
UNION ALL SELECT 'incident_detail', d.incident_detail_id, r.company_id FROM incident_detail d JOIN reached r USING (incident_id)
UNION ALL SELECT 'known_undocumented_mail', m.kul_id, k.company_id FROM known_undocumented_mail m JOIN keys k USING (company_crid_id)
UNION ALL SELECT 'app_user', u.user_id, k.company_id FROM app_user u JOIN keys k USING (company_crid_id)
"""
PURGE_ARCHIVE_SQL = ARCHIVE_SQL_TEMPLATE.format(chosen="cc.company_id = 44")

# DuckDB: rows per table after purging the companies divisible by 7 and restoring those divisible by 21.
RESTORE_COMPANIES_SQL = f"""
WITH archived AS ({ARCHIVE_SQL_TEMPLATE.format(chosen="cc.company_id % 7 = 0")}),
sizes AS ({" UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS n FROM {name}" for name in ROW_IDS)})
SELECT s.table_name, count(a.row_id) AS rows_purged, count(*) FILTER (WHERE a.company_id % 3 = 0) AS rows_restored,
  any_value(s.n) - count(*) FILTER (WHERE a.company_id % 3 <> 0) AS rows_after
FROM sizes s LEFT JOIN archived a USING (table_name) GROUP BY s.table_name
"""
