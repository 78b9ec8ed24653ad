"""Corpus-level reports over scorecards: grade mix, readiness funnel, quality trend.

Group-wise "keep empty categories" reports pivot the fixed categories into conditional
aggregates (one pass, partial aggregation before the shuffle) and unpivot them again,
so no cross join with a category table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptlens import catalog
from promptlens.functions.text import month_start


def grade_distribution(scored: DataFrame, by: str = "team") -> DataFrame:
    """Per group and grade: count, share of the group, mean of each dimension, empty grades kept."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for g in catalog.GRADE_LETTERS:
        aggs.append(F.count(F.when(F.col("grade") == g, 1)).alias(f"_c_{g}"))
        for d in catalog.DIMENSION_IDS:
            aggs.append(F.avg(F.when(F.col("grade") == g, F.col(d))).alias(f"_m_{g}_{d}"))
    per = scored.groupBy(by).agg(*aggs)
    rows = [F.struct(F.lit(g).alias("grade"), F.col(f"_c_{g}").alias("prompts"),
                     (F.col(f"_c_{g}") / F.col("_n")).alias("share"),
                     *[F.col(f"_m_{g}_{d}").alias(f"mean_{d}") for d in catalog.DIMENSION_IDS])
            for g in catalog.GRADE_LETTERS]
    return per.select(by, F.inline(F.array(*rows)))


def readiness_funnel(scored: DataFrame, by: str = "team") -> DataFrame:
    """Per group and readiness value (ready, review, revise): prompts and share, zeros kept."""
    values = ["ready", "review", "revise"]
    per = scored.groupBy(by).agg(F.count(F.lit(1)).alias("_n"),
                                 *[F.count(F.when(F.col("readiness") == v, 1)).alias(f"_c_{v}") for v in values])
    rows = [F.struct(F.lit(v).alias("readiness"), F.col(f"_c_{v}").alias("prompts"),
                     (F.col(f"_c_{v}") / F.col("_n")).alias("share")) for v in values]
    return per.select(by, F.inline(F.array(*rows)))


def quality_trend(scored: DataFrame, user: str = "user_id", ts: str = "ts") -> DataFrame:
    """Per user and month: prompts, mean total, the previous active month's mean and the change."""
    monthly = (scored.groupBy(user, month_start(ts).alias("month"))
               .agg(F.count(F.lit(1)).alias("prompts"), F.avg("total").alias("mean_total")))
    w = Window.partitionBy(user).orderBy("month")
    return (monthly.withColumn("prev_mean", F.lag("mean_total").over(w))
                   .withColumn("change", F.col("mean_total") - F.col("prev_mean")))
