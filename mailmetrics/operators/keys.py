"""Key sets and key-based deletes over the account tables.

Parquet tables cannot delete rows in place; a delete here is an anti-join that
returns the surviving rows with all their columns. Anti-joins keep rows whose key
is NULL, unlike ``NOT IN`` over a set holding a NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def purge_keys(company: DataFrame, company_crid: DataFrame, ids: DataFrame) -> DataFrame:
    """The (company_id, company_crid_id) pairs a purge of ``ids`` removes.

    A CRID row counts when its company is chosen and exists in ``company``. A chosen
    company without CRIDs gives no pair (and so survives the purge); a CRID whose
    company has no row is never reached.
    """
    chosen = ids.select("company_id").where(F.col("company_id").isNotNull()).distinct()
    existing = company.select("company_id").join(chosen, "company_id", "left_semi")
    return (company_crid.select("company_id", "company_crid_id")
            .join(existing, "company_id", "left_semi"))


def delete_by_keys(df: DataFrame, keys: DataFrame, on: str, key_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is not among ``keys[key_col]``; NULL keys survive."""
    key_col = key_col or on
    k = keys.select(F.col(key_col).alias(on)).where(F.col(on).isNotNull()).distinct()
    return df.join(k, on, "left_anti").select(*df.columns)


def children_of(child: DataFrame, keys: DataFrame, on: str, key_col: str | None = None) -> DataFrame:
    """Rows of ``child`` whose ``on`` value is among the keys."""
    key_col = key_col or on
    k = keys.select(F.col(key_col).alias(on)).where(F.col(on).isNotNull()).distinct()
    return child.join(k, on, "left_semi").select(*child.columns)


def incidents_for_keys(incident: DataFrame, keys: DataFrame) -> DataFrame:
    """Incidents whose CRID is in the key set."""
    return children_of(incident, keys, "company_crid_id")


def delete_via_parent(child: DataFrame, parent: DataFrame, keys: DataFrame,
                      child_on: str, parent_key: str, parent_on: str) -> DataFrame:
    """Delete ``child`` rows attached to ``parent`` rows whose ``parent_on`` is a key.

    ``parent`` is the table as it was before the purge, so the reach does not depend
    on the order of the deletes.
    """
    reached = children_of(parent, keys, parent_on).select(F.col(parent_key).alias(child_on))
    return delete_by_keys(child, reached, child_on)


def truncate_tables(tables: dict[str, DataFrame], names) -> dict[str, DataFrame]:
    """The named tables emptied, schemas kept; the others unchanged."""
    return {n: (df.limit(0) if n in names else df) for n, df in tables.items()}
