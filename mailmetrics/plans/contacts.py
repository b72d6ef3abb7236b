"""Company contact list: every company email in one semicolon-separated string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def email_list(company: DataFrame, seed: str | None = "", max_length: int | None = None,
               mode: str = "corrected", by: list[str] | None = None) -> DataFrame:
    """Each email followed by ``;``, newest company (highest id) first, then ``seed``.

    Values are taken as stored: repeats, empty strings and values holding commas stay
    as they are. In ``corrected`` mode NULL emails are skipped and a NULL seed counts
    as ''. In ``as_written`` mode one NULL email or a NULL seed makes the list NULL,
    as string concatenation with NULL did in the legacy procedure.

    The list is one value, so one task finishes it; the aggregate is partial, so the
    companies are read in parallel. ``by`` builds one list per group instead.
    ``max_length`` makes the job fail rather than return a longer list.
    """
    by = by or []
    ordered = F.expr("listagg(concat(company_email, ';'), '') WITHIN GROUP (ORDER BY company_id DESC)")
    aggs = [ordered.alias("joined"), F.count_if(F.col("company_email").isNull()).alias("null_emails")]
    grouped = company.groupBy(*by).agg(*aggs) if by else company.agg(*aggs)
    seed_col = F.lit(seed).cast("string")
    joined = F.coalesce(F.col("joined"), F.lit(""))
    if mode == "as_written":
        value = F.when((F.col("null_emails") > 0) | seed_col.isNull(), F.lit(None).cast("string")) \
            .otherwise(F.concat(joined, seed_col))
    else:
        value = F.concat(joined, F.coalesce(seed_col, F.lit("")))
    if max_length is not None:
        value = F.when(F.length(value) > max_length,
                       F.raise_error(F.concat(F.lit(f"email list longer than {max_length} characters: "),
                                              F.length(value).cast("string"))).cast("string")
                       ).otherwise(value)
    return grouped.select(*by, value.alias("email_list"))


# DuckDB: non-NULL emails, each followed by ';', highest company id first, then the '' seed.
EMAIL_LIST_SQL = """
SELECT coalesce(string_agg(company_email || ';', '' ORDER BY company_id DESC), '') || '' AS email_list
FROM company
"""

# DuckDB: as above, but NULL as soon as one email is NULL.
EMAIL_LIST_AS_WRITTEN_SQL = """
SELECT CASE WHEN count(*) FILTER (WHERE company_email IS NULL) > 0 THEN NULL
  ELSE coalesce(string_agg(company_email || ';', '' ORDER BY company_id DESC), '') || '' END AS email_list
FROM company
"""
