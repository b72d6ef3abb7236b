"""Forecasting which locations will exceed the Move Update allowance next month.

A logistic regression (Spark ML) learns the chance that a location's next month is
over the 0.5 % allowance from its history up to the current month: the current
rate, recent and long-run averages, how often it breached before, and its volume.
Training uses only months up to the last closed month and rows loaded before the
forecast is made, so the forecast never sees the future.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailmetrics.plans.move_update import THRESHOLD
from mailmetrics.plans.reports import move_update_scorecard_wide
from mailmetrics.plans.restatement import known_before

FEATURES = ["rate", "rate_avg3", "rate_avg", "breach_share", "breach_now", "log_eligible", "months_seen"]


def history_features(wide: DataFrame) -> DataFrame:
    """Per location-month: features from that month and the ones before it."""
    w = Window.partitionBy("company_loc_id").orderBy("period")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last3 = w.rowsBetween(-2, Window.currentRow)
    rate = F.col("error_rate").cast("double")
    breach = (F.col("error_rate") > THRESHOLD).cast("double")
    return wide.select(
        "company_loc_id", "period", breach.alias("breach_now"), rate.alias("rate"),
        F.avg(rate).over(last3).alias("rate_avg3"),
        F.avg(rate).over(upto).alias("rate_avg"),
        F.avg(breach).over(upto).alias("breach_share"),
        F.log1p(F.coalesce(F.col("eligible").cast("double"), F.lit(0.0))).alias("log_eligible"),
        F.count(F.lit(1)).over(upto).cast("double").alias("months_seen"),
        F.lead(breach).over(w).alias("next_breach"),
        F.lead("period").over(w).alias("next_period"))


def allowance_breach_forecast(tables: dict[str, DataFrame], last_closed: dt.date,
                              made_on: dt.date) -> DataFrame:
    """Breach probability for the month after ``last_closed`` for each location with a row then.

    Only rows loaded before ``made_on`` and months up to ``last_closed`` are used.
    """
    visible = known_before(tables, made_on)
    wide = move_update_scorecard_wide(visible).where(F.col("period") <= F.lit(last_closed))
    feats = history_features(wide)
    consecutive = F.col("next_period") == F.add_months(F.col("period"), 1)
    train = feats.where(consecutive & F.col("next_breach").isNotNull()).withColumn("label", F.col("next_breach"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    model = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0,
                               standardization=True).fit(assembler.transform(train))
    # Every location with a row for the closed month in the full feeds is scored, from its
    # latest month visible when the forecast is made (no history gives neutral features).
    targets = (move_update_scorecard_wide(tables).where(F.col("period") == F.lit(last_closed))
               .select("company_loc_id").distinct())
    latest = feats.groupBy("company_loc_id").agg(F.max("period").alias("period"))
    current = (targets.join(latest, "company_loc_id", "left")
               .join(feats.drop("next_breach", "next_period"), ["company_loc_id", "period"], "left")
               .fillna(0.0, subset=FEATURES))
    scored = model.transform(assembler.transform(current))
    from pyspark.ml.functions import vector_to_array
    return scored.select("company_loc_id",
                         vector_to_array("probability")[1].cast("double").alias("breach_probability"))
