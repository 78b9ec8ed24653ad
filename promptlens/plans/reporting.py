"""Scorecard explanations and team / user reports over ``prompt_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptlens.functions.text import norm_team
from promptlens.operators import explain, reports
from promptlens.plans.scorecards import report_scorecards


def dimension_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advice per prompt and dimension: score, points lost and the cues behind the loss."""
    return explain.dimension_feedback(report_scorecards(spark, base_dir, keep_cues=True))


def top_issues(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k costliest rubric findings of each prompt, ranked."""
    return explain.top_issues(report_scorecards(spark, base_dir, keep_cues=True), k)


def dimension_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecards in long form with label, abbreviation and percent of maximum."""
    return explain.dimension_breakdown(report_scorecards(spark, base_dir))


def grade_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team and grade: prompts, share and mean dimension scores, keeping empty grades."""
    cards = report_scorecards(spark, base_dir, columns=["team"]).withColumn("team", norm_team("team"))
    return reports.grade_distribution(cards, "team")


def readiness_funnel_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team, distinct prompts that are ready, need review or need revision."""
    cards = report_scorecards(spark, base_dir, columns=["team"]).withColumn("team", norm_team("team"))
    return reports.readiness_funnel(cards, "team")


def user_quality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month: prompt count, mean total and change from the previous active month."""
    cards = report_scorecards(spark, base_dir, columns=["user_id", "ts"])
    return reports.quality_trend(cards).select("user_id", "month", "prompts", "mean_total", "prev_mean", "change")
