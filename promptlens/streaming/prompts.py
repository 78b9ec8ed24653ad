"""Streams over ``prompt_log``: de-duplication, scoring, late arrivals, daily team volume.

Repeated submissions are dropped by ``prompt_id`` without a watermark, so a prompt that
arrives weeks late (a backfill) is kept. The state holds one id per prompt, on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.functions.text import is_blank, norm_team, utc_date
from promptlens.operators import rubric as R
from promptlens.session import new_table_dir
from promptlens.sources.tables import read_table_stream
from promptlens.streaming.runner import run, write_epoch

def distinct_prompt_stream(spark: SparkSession, base_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, base_dir, "prompt_log", max_files_per_trigger).dropDuplicates(["prompt_id"])


def _dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or new_table_dir(spark, name)
    return f"{root}/table", f"{root}/_checkpoint"


def stream_prompt_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Write each distinct prompt once from the prompt stream (file sink, exactly once)."""
    table, ck = _dirs(spark, "stream_prompt_dedup", out_dir)
    s = distinct_prompt_stream(spark, base_dir, max_files_per_trigger=max_files_per_trigger).select(
        "prompt_id", "user_id", "ts", "ingested_at", "text")
    run(s.writeStream.format("parquet").option("path", table).outputMode("append"), ck)
    return spark.read.parquet(table)


STREAM_SCORE_COLUMNS = ["prompt_id", "total", "grade", "readiness", "waste_pct", "waste_band"]


def stream_scoring_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Score prompts as they arrive; the scorecard file sink equals the batch scoring job."""
    table, ck = _dirs(spark, "stream_scoring", out_dir)
    s = distinct_prompt_stream(spark, base_dir, max_files_per_trigger=max_files_per_trigger)
    cards = R.scorecard(s.filter(~is_blank("text")).select("prompt_id", "text"), keep_cues=False)
    run(cards.select(*STREAM_SCORE_COLUMNS).writeStream.format("parquet").option("path", table), ck)
    return spark.read.parquet(table)


def stream_late_prompts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Quarantine prompts arriving 24 hours or more after the end of their submission day."""
    table, ck = _dirs(spark, "stream_late_prompts", out_dir)
    s = distinct_prompt_stream(spark, base_dir, max_files_per_trigger=max_files_per_trigger)
    after_day = F.unix_micros("ingested_at") - F.unix_date(F.date_add(utc_date("ts"), 1)) * F.lit(86_400_000_000)
    late = s.select("prompt_id", "ts", "ingested_at", (after_day / F.lit(3.6e9)).alias("hours_late")).filter("hours_late >= 24")
    run(late.writeStream.format("parquet").option("path", table), ck)
    return spark.read.parquet(table)


def stream_team_daily_volume(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily prompts, distinct users and reported tokens per team, late rows included.

    Each micro-batch adds its per (day, team, user) partial counts to an append-only
    table (one folder per batch id, so a replayed batch overwrites itself). Reading sums
    the partials, so a late row simply lands in its own day's partials and every day's
    answer stays exact however late its rows come.
    """
    root = out_dir or new_table_dir(spark, "stream_team_daily_volume")
    partials, ck = f"{root}/partials", f"{root}/_checkpoint"
    s = distinct_prompt_stream(spark, base_dir, max_files_per_trigger=max_files_per_trigger).select(
        utc_date("ts").alias("day"), norm_team("team").alias("team"), "user_id", "input_tokens")

    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("day", "team", "user_id").agg(
            F.count(F.lit(1)).alias("prompts"), F.sum("input_tokens").alias("tokens"))
        write_epoch(part, partials, batch_id)

    run(s.writeStream.foreachBatch(write), ck)
    return team_daily_volume_from_partials(spark.read.parquet(partials))


def team_daily_volume_from_partials(partials: DataFrame) -> DataFrame:
    per_user = partials.groupBy("day", "team", "user_id").agg(F.sum("prompts").alias("p"), F.sum("tokens").alias("t"))
    return per_user.groupBy("day", "team").agg(
        F.sum("p").alias("prompts"), F.count(F.lit(1)).alias("users"), F.sum("t").alias("reported_tokens"))
