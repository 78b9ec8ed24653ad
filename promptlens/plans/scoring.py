"""Prompt ingest, profiling and rubric scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens import catalog
from promptlens.functions.text import is_blank
from promptlens.operators import prompts as P
from promptlens.operators import rubric as R
from promptlens.plans.common import prompt_log, scored_prompts, write_table

PROMPT_COLUMNS = ["prompt_id", "user_id", "team", "ts", "ingested_at", "source", "prompt_key",
                  "tier", "target_family", "text"]


def prompt_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw submissions into a clean prompts table and set blank ones aside.

    Reads ``prompt_log`` with its declared schema, keeps one row per prompt id, normalises
    the team name (trimmed, lower case) and writes one table partitioned by ``quarantined``:
    the clean prompts (text kept exactly as given) and the quarantine of blank prompts with
    a ``reason`` (``null_text`` or ``blank_text``). Together they hold every distinct prompt
    id once. Returns the clean prompts; :func:`prompt_ingest_quarantine` reads the rest.
    """
    raw = prompt_log(spark, base_dir).select(*PROMPT_COLUMNS)
    distinct = P.clean_team(P.distinct_prompts(raw))
    reason = F.when(F.col("text").isNull(), "null_text").when(is_blank("text"), "blank_text")
    flagged = distinct.withColumn("reason", reason).withColumn("quarantined", F.col("reason").isNotNull())
    path = write_table(flagged, spark, "prompt_ingest", out_dir, partition_by=["quarantined"])
    written = spark.read.parquet(path)
    return written.filter(F.col("quarantined").cast("string") == "false").select(*PROMPT_COLUMNS)


def prompt_ingest_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Blank prompts set aside by :func:`prompt_ingest_job`, with the reason."""
    q = spark.read.parquet(table_path).filter(F.col("quarantined").cast("string") == "true")
    return q.select(*PROMPT_COLUMNS, "reason")


def text_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word and character counts and a 65-character preview per distinct prompt (blank included).

    Rows sharing a prompt id are copies, so each row is measured first and the copies are
    dropped afterwards: the shuffle then moves the small profile instead of the text.
    """
    profiled = P.text_profile(prompt_log(spark, base_dir).select("prompt_id", "text"))
    return P.distinct_prompts(profiled.select("prompt_id", "word_count", "char_count", "char_count_utf16", "preview"))


def rubric_scoring_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       rubric: R.Rubric = R.DEFAULT_RUBRIC) -> DataFrame:
    """Score every distinct non-blank prompt with the rubric and write the scorecard table."""
    cards = scored_prompts(spark, base_dir, rubric=rubric).select(*R.SCORECARD_COLUMNS)
    path = write_table(cards, spark, "scorecards", out_dir)
    return spark.read.parquet(path)


def rubric_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship query: one rubric scorecard per distinct non-blank prompt (not written)."""
    return scored_prompts(spark, base_dir).select(*R.SCORECARD_COLUMNS)


def readiness_gate(spark: SparkSession, base_dir: str, ready: int = catalog.READY_AT,
                   review: int = catalog.REVIEW_AT, keep_only_ready: bool = False) -> DataFrame:
    """ready / review / revise per scored prompt, optionally only the ready ones.

    Each prompt's total is an aggregate output (copies of a prompt id are equal rows, so
    ``max`` is the total), so a filter on readiness stays above the aggregate; a filter on
    a de-duplication key would be pushed into the scan and re-run the rubric inside it.
    """
    rows = R.scorecard(P.drop_blank(prompt_log(spark, base_dir)).select("prompt_id", "text"), keep_cues=False, bulk=True)
    cards = rows.groupBy("prompt_id").agg(F.max("total").alias("total"))
    return P.readiness_gate(cards, ready, review, keep_only_ready).select("prompt_id", "total", "readiness")
