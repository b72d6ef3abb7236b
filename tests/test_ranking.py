"""Balanced numbering equals a per-group window, also when one group holds most rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import make_df
from mailmetrics.operators.ranking import balanced_row_number
from mailmetrics.plans.reports import owner_ranking


def test_balanced_numbering_matches_window_on_a_hot_group(spark):
    # Small inputs would be merged into one task; keep the sorted ranges apart.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _check_hot_group(spark)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _check_hot_group(spark):
    # Group 0 holds 6,000 of 6,300 rows; the other 30 groups hold 10 rows each.
    rows = [(0, i % 97, i) for i in range(6000)] + [(g, i % 3, 10_000 + g * 10 + i) for g in range(1, 31) for i in range(10)]
    df = spark.createDataFrame(rows, "g long, v int, id long").repartition(8)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = balanced_row_number(df, ["g"], order, "rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.select("g", "id", "rn").collect()) == sorted(want.select("g", "id", "rn").collect())
    placed = df.sort("g", *order).withColumn("p", F.spark_partition_id())
    assert placed.where("g = 0").select("p").distinct().count() > 1


def test_owner_shares_are_right_in_a_hot_location_month(spark):
    month = dt.date(2024, 3, 1)
    rows = [dict(company_loc_id=1, period=month, mail_owner_crid=f"{i:05}", mu_error_count=i % 7 or None) for i in range(4000)]
    rows += [dict(company_loc_id=None, period=month, mail_owner_crid="1", mu_error_count=n) for n in (1, 3)]
    rows += [dict(company_loc_id=2, period=month, mail_owner_crid="1", mu_error_count=0)]
    owners = make_df(spark, "owner_errors", rows).repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = owner_ranking(owners).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hot = sorted((r.owner_rank, r.errors, r.share_pct) for r in got if r.company_loc_id == 1)
    total = sum(i % 7 for i in range(4000))
    assert [r[0] for r in hot] == list(range(1, 4001))
    assert [r[1] for r in hot] == sorted((i % 7 for i in range(4000)), reverse=True)
    assert all(abs(float(share) - 100 * errors / total) <= 0.00501 for _, errors, share in hot)
    assert sorted((r.owner_rank, float(r.share_pct)) for r in got if r.company_loc_id is None) == [(1, 75.0), (2, 25.0)]
    assert [r.share_pct for r in got if r.company_loc_id == 2] == [None]


def test_balanced_numbering_keeps_null_groups_apart(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (1, 3)], "g long, v int")
    got = {(r.g, r.v, r.rn) for r in balanced_row_number(df, ["g"], [F.col("v").asc()], "rn").collect()}
    assert got == {(None, 1, 1), (None, 2, 2), (1, 3, 1)}
