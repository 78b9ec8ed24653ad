"""Scorer-upgrade drift over ``score_runs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.functions import grading
from promptlens.sources.tables import read_table

BEFORE, AFTER = "2026-02", "2026-05"


def latest_runs(runs: DataFrame) -> DataFrame:
    """Per (prompt_id, model_version), the row with the latest scored_at (a rescoring wins)."""
    return runs.groupBy("prompt_id", "model_version").agg(
        F.max_by(F.struct("total", "tier"), F.col("scored_at")).alias("_r")
    ).select("prompt_id", "model_version", "_r.total", "_r.tier")


def _pair(spark: SparkSession, base_dir: str, before: str, after: str) -> DataFrame:
    latest = latest_runs(read_table(spark, base_dir, "score_runs").filter(F.col("model_version").isin(before, after)))
    return latest.groupBy("prompt_id").agg(
        F.max(F.when(F.col("model_version") == before, 1)).alias("has_before"),
        F.max(F.when(F.col("model_version") == after, 1)).alias("has_after"),
        F.first(F.when(F.col("model_version") == before, F.col("total")), ignorenulls=True).alias("before_total"),
        F.first(F.when(F.col("model_version") == after, F.col("total")), ignorenulls=True).alias("after_total"),
        F.first(F.when(F.col("model_version") == before, F.col("tier")), ignorenulls=True).alias("tier_before"),
        F.first(F.when(F.col("model_version") == after, F.col("tier")), ignorenulls=True).alias("tier_after"))


def upgrade_drift_job(spark: SparkSession, base_dir: str, before: str = BEFORE, after: str = AFTER,
                      tier: int = 1, tolerance: int = 5) -> DataFrame:
    """Tier-1 prompts scored before the upgrade: totals, delta, grades and a status."""
    p = _pair(spark, base_dir, before, after).filter((F.col("has_before") == 1) & (F.col("tier_before") == tier))
    delta = (F.col("after_total") - F.col("before_total")).cast("int")
    status = (F.when(F.col("has_after").isNull(), "missing").when(delta.isNull(), "unknown")
               .when(delta < -tolerance, "regressed").when(delta > tolerance, "improved").otherwise("stable"))
    return p.select("prompt_id", "before_total", "after_total", delta.alias("delta"),
                    grading.grade_of("before_total").alias("grade_before"), grading.grade_of("after_total").alias("grade_after"),
                    status.alias("status"))


def grade_change_matrix(spark: SparkSession, base_dir: str, before: str = BEFORE, after: str = AFTER) -> DataFrame:
    """Prompts per tier and (grade before, grade after) for prompts scored by both versions."""
    p = _pair(spark, base_dir, before, after).filter((F.col("has_before") == 1) & (F.col("has_after") == 1))
    g = p.select(F.col("tier_before").alias("tier"),
                 F.coalesce(grading.grade_of("before_total"), F.lit("none")).alias("grade_before"),
                 F.coalesce(grading.grade_of("after_total"), F.lit("none")).alias("grade_after"))
    return g.groupBy("tier", "grade_before", "grade_after").agg(F.count(F.lit(1)).alias("prompts"))
