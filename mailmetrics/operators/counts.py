"""Row counts of the error feeds per location and month, in one shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ["company_loc_id", "period"]
FEED_COLUMNS = {"mailed_errors": "mailed", "kul_errors": "kul",
                "redirect93_errors": "redirect93", "unmatched_errors": "unmatched"}


def tagged_feeds(feeds: dict[str, DataFrame], keep: list[str] | None = None) -> DataFrame:
    """Union the error feeds, projected to the key and a ``feed`` tag.

    Mailed rows also carry their two piece counts; other feeds carry NULLs there.
    ``keep`` names further columns every feed has (for example ``loaded_at``).
    """
    keep = keep or []
    parts = []
    for name, df in feeds.items():
        is_mailed = name == "mailed_errors"
        parts.append(df.select(
            *KEY, *keep, F.lit(name).alias("feed"),
            (F.col("statement_piece_count") if is_mailed else F.lit(None).cast(T.IntegerType())).alias("statement_piece_count"),
            (F.col("job_piece_count") if is_mailed else F.lit(None).cast(T.IntegerType())).alias("job_piece_count"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def error_counts(tagged: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key: payment buckets of the mailed rows and row counts of every feed.

    One aggregate over the union replaces one scan-and-shuffle per feed and bucket,
    and its partial aggregation keeps a hot location from landing in one task.
    """
    keys = keys or KEY
    mailed = F.col("feed") == "mailed_errors"
    s, j = F.col("statement_piece_count"), F.col("job_piece_count")
    buckets = [F.count_if(mailed & F.coalesce(c, F.lit(False))).alias(c_alias)
               for c, c_alias in zip([s >= j, (s == 0) | s.isNull(), (s < j) & (s > 0)],
                                     ["paid", "unpaid", "partly_paid"])]
    per_feed = [F.count_if(F.col("feed") == name).alias(f"{col}_rows")
                for name, col in FEED_COLUMNS.items()]
    return tagged.groupBy(*keys).agg(*buckets, *per_feed)
