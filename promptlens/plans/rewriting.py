"""Rewrite jobs: export rewrites of prompts that are not ready, measure uplift, iterate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.operators import rewrite as RW
from promptlens.operators import rubric as R
from promptlens.operators import prompts as P
from promptlens.plans.common import prompt_log, scored_prompts
from promptlens.session import ensure_checkpoint_dir, new_table_dir
from promptlens.sources.export import improved_export, read_export


def rewritten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-blank prompts with scorecard, rewrite and rationale."""
    return RW.rewrite(scored_prompts(spark, base_dir, columns=["text"], keep_cues=True))


def export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-blank prompts that are not ready, with grade, text, rewrite and rationale.

    One row per prompt id as an aggregate output: a filter on aggregate outputs stays above
    the aggregate, while one on grouping keys would be pushed into the scan and re-run every
    rubric regex inside the filter condition. Copies collapse in the partial step.
    """
    prompts = P.drop_blank(prompt_log(spark, base_dir)).select("prompt_id", "text")
    rw = RW.rewrite(R.scorecard(prompts, keep_cues=True))
    one = rw.groupBy("prompt_id").agg(
        F.any_value(F.struct("grade", "readiness", "text", "improved_prompt", "rationale")).alias("_r"))
    return one.select("prompt_id", "_r.*").filter(F.col("readiness").isin("review", "revise"))


def rewrite_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Rewrite prompts scoring under 85 and export them as files partitioned by grade.

    Rows whose rewrite is null or blank are skipped; the original text travels with each
    rewrite. Returns the exported rows read back from the files.
    """
    path = out_dir or new_table_dir(spark, "rewrites")
    improved_export(export_rows(spark, base_dir), path, fmt)
    return read_export(spark, path, fmt)


def rewrite_uplift(spark: SparkSession, base_dir: str, target: int = 85) -> DataFrame:
    """Rubric total before and after the rewrite, the delta and whether it met the target.

    Rows sharing a prompt id are copies, so every row is scored, rewritten and rescored
    first and the copies are dropped at the end: the shuffle moves five small columns
    instead of texts and cue flags. The rewrite is the one element of an exploded array, so that it is made once;
    Catalyst would copy a plain column's expression into each place that reads it.
    """
    prompts = P.drop_blank(prompt_log(spark, base_dir)).select("prompt_id", "text")
    rw = RW.rewrite(R.scorecard(prompts, keep_cues=True, bulk=True)).select(
        "prompt_id", F.col("total").alias("before"), F.explode(F.array("improved_prompt")).alias("improved_prompt"))
    after = R.total_only(rw, "improved_prompt", "after", bulk=True)
    return P.distinct_prompts(after.select(
        "prompt_id", "before", "after", (F.col("after") - F.col("before")).cast("int").alias("delta"),
        (F.col("after") >= target).alias("met")))


def rewrite_fixpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite repeatedly until no text changes; report the rounds each prompt needed.

    Each round scores and rewrites only the prompts whose text changed in the previous
    round and checkpoints them, so the loop stays short and lineage never grows. The scores
    of the first and the last round are the totals before and after. The rewrite only removes
    filler or adds a missing line once, so it always settles.
    """
    ensure_checkpoint_dir(spark)
    active = P.distinct_prompts(P.drop_blank(prompt_log(spark, base_dir)).select("prompt_id", "text"))
    before, rounds, done = F.col("total"), 0, None
    while True:
        step = RW.rewrite(R.scorecard(active, keep_cues=True)).select(
            "prompt_id", before.alias("total_before"), F.col("total").alias("total_after"), "text",
            F.when(F.col("improved_prompt") != F.col("text"), F.col("improved_prompt")).alias("next")).checkpoint()
        settled = step.filter(F.col("next").isNull()).select(
            "prompt_id", F.lit(rounds).alias("rounds"), "total_before", "total_after", F.col("text").alias("final_prompt"))
        done = settled if done is None else done.unionByName(settled)
        active = step.filter(F.col("next").isNotNull()).select("prompt_id", "total_before", F.col("next").alias("text"))
        if active.isEmpty():
            return done
        before, rounds = F.col("total_before"), rounds + 1
