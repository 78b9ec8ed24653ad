"""Chat, history and usage-activity jobs."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptlens import catalog
from promptlens.functions.text import is_blank, month_start, norm_team, utc_date
from promptlens.operators import chat as CH
from promptlens.operators import history as H
from promptlens.operators import rubric as R
from promptlens.operators import stats as ST
from promptlens.plans.common import prompt_log
from promptlens.session import ensure_checkpoint_dir, new_table_dir
from promptlens.sources.tables import read_table


def prompt_ingest_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    """User turns of the chat log as prompts, with ids derived from conversation and turn."""
    return CH.user_turn_prompts(read_table(spark, base_dir, "chat_turns"))


def chat_retry_waste_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per conversation: follow-up turns and tokens spent after the first exchange."""
    return CH.retry_waste(read_table(spark, base_dir, "chat_turns"))


def retries_by_first_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow-ups and tokens of conversations by the rubric grade of their first prompt.

    Conversations without a user turn are left out; those that start with a blank prompt count under
    ``none``. Every grade has its row.

    A conversation's grade is an aggregate output, so that filters on it stay above the aggregate. On a plain
    column they would be pushed down to the turns and score every text once more for each use of the grade.
    """
    turns = read_table(spark, base_dir, "chat_turns")
    grade = F.when(is_blank("text"), "none").otherwise(F.col("grade"))
    first = R.scorecard(CH.first_prompts(turns), keep_cues=False).groupBy("conv_id").agg(F.max(grade).alias("grade"))
    sums = first.join(CH.retry_waste(turns), "conv_id").groupBy("grade").agg(
        F.count("*").alias("conversations"), *[F.sum(c).alias(c) for c in ("followups", "first_tokens", "later_tokens")])
    grades = spark.createDataFrame([(g,) for g in (*catalog.GRADE_LETTERS, "none")], "grade string")
    return grades.join(sums, "grade", "left").fillna(0).select(
        "grade", "conversations", "followups",
        F.when(F.col("conversations") > 0, F.col("followups") / F.col("conversations")).alias("mean_followups"),
        "first_tokens", "later_tokens")


def conversation_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each chat that needed follow-ups as the one prompt it should have been, and what the follow-ups added."""
    merged = CH.merged_prompts(read_table(spark, base_dir, "chat_turns").select("conv_id", "turn", "role", "text"))
    first = R.scorecard(merged, "first_text", keep_cues=False).select(
        *merged.columns, F.struct(*catalog.DIMENSION_IDS, "total").alias("first"))
    both = R.scorecard(first, "merged_text", keep_cues=False)
    gained = F.array_compact(F.array(*[F.when(F.col(d) > F.col(f"first.{d}"), d) for d in catalog.DIMENSION_IDS]))
    return both.select("conv_id", "user_turns", "merged_text", F.col("first.total").alias("before"), F.col("total").alias("after"),
                       gained.alias("gained"), "readiness")


def response_estimate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model, the rubric's estimate of response tokens against what first answers were billed."""
    answers = R.scorecard(CH.first_answers(read_table(spark, base_dir, "chat_turns")), keep_cues=False)
    return answers.groupBy("model").agg(
        F.count("*").alias("answers"), F.sum("output_tokens").alias("billed_tokens"),
        F.sum(F.col("response_tokens").cast("long")).alias("estimated_tokens"),
        F.avg(F.abs(F.col("response_tokens") - F.col("output_tokens"))).alias("mean_abs_error"))


def _history_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    return prompt_log(spark, base_dir).select("prompt_id", "user_id", "ts", "text", "ingested_at").withColumn(
        "loaded_month", month_start("ingested_at"))


def history_append_job(spark: SparkSession, base_dir: str, table_path: str | None = None,
                       months: list[datetime.date] | None = None) -> DataFrame:
    """Add the prompts that arrived in each month to the stored history, with their scores.

    ``months`` are first days of UTC months, by default all in the log. A prompt that the history holds
    is left as it was stored, so a month can be loaded again, after a stop or with a longer log.
    """
    path = table_path or new_table_dir(spark, "history")
    prompts = _history_prompts(spark, base_dir)
    if months is None:
        months = sorted(r["month"] for r in prompt_log(spark, base_dir).select(month_start("ingested_at").alias("month")).distinct().collect())
    for month in months:
        start = datetime.datetime(month.year, month.month, 1, tzinfo=datetime.timezone.utc)
        end = (start + datetime.timedelta(days=32)).replace(day=1)
        H.append_prompts(prompts.filter((F.col("ingested_at") >= start) & (F.col("ingested_at") < end)), path, month.isoformat())
    return H.read_history(spark, path).select("prompt_id", "user_id", "ts", "loaded_month", "text", "total", "grade")


def _history_table(spark: SparkSession, base_dir: str, table_path: str | None = None) -> str:
    """Add the scored prompts of the log to a history table and return its path."""
    path = table_path or new_table_dir(spark, "history")
    H.append_prompts(_history_prompts(spark, base_dir), path, "log")
    return path


def history_job(spark: SparkSession, base_dir: str, n: int = 15, table_path: str | None = None) -> DataFrame:
    """Each user's 15 newest history entries after honouring history clears.

    Adds the log's scored prompts to the history table, ranks each user's newest entries, and hides those
    covered by a clear of the same user (cleared_at >= ts). A clear hides a user's oldest entries, so the
    ranks of the rest hold, and the clears meet ``n`` entries per user instead of the whole history.
    """
    entries = H.history_entries(H.read_history(spark, _history_table(spark, base_dir, table_path))).drop("text")
    return H.apply_clears(H.recent(entries, n), read_table(spark, base_dir, "history_clears")).select(
        "user_id", "rank", "prompt_id", "ts", "epoch_ms", "time_label", "preview", "total", "grade")


def history_recall(spark: SparkSession, base_dir: str, ids: DataFrame | None = None,
                   table_path: str | None = None) -> DataFrame:
    """Stored history entries (not cleared) for the given prompt ids, without rescoring.

    ``table_path`` names a stored history table; without it, one is written first. Without
    ``ids``, recalls the prompts that were sent to the model judge, as a review of
    how the rubric scored them.
    """
    history = H.read_history(spark, table_path or _history_table(spark, base_dir))
    if ids is None:
        ids = read_table(spark, base_dir, "judge_replies").select("prompt_id")
    return H.apply_clears(H.recall(history, ids), read_table(spark, base_dir, "history_clears")).select(
        "prompt_id", "user_id", "ts", "text", "total", "grade")


def ingest_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per submission day: prompts, late arrivals (over an hour) and exact lag percentiles.

    The percentiles are exact (linear interpolation between closest ranks) but computed
    without gathering a day's lags in one task, so a very busy day stays cheap.
    """
    ensure_checkpoint_dir(spark)
    log = prompt_log(spark, base_dir).select("prompt_id", "ts", "ingested_at").distinct()
    lag = (F.unix_micros("ingested_at") - F.unix_micros("ts")) / F.lit(1e6)
    d = log.select(utc_date("ts").alias("day"), lag.alias("lag"))
    basic = d.groupBy("day").agg(F.count(F.lit(1)).alias("prompts"), F.count(F.when(F.col("lag") > 3600, 1)).alias("late"),
                                 F.max("lag").alias("max_lag"))
    pct = ST.exact_percentiles(d, ["day"], "lag", {"p50_lag": 0.5, "p99_lag": 0.99})
    return basic.join(pct.drop("n"), "day").select("day", "prompts", "late", "max_lag", "p50_lag", "p99_lag")


def user_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Split each user's prompts into sessions separated by more than ``gap_minutes`` idle.

    A single account can own a large share of all prompts, so one window over a user's
    whole timeline would put it in one task. Instead each user's timeline is cut into
    calendar-day buckets: gaps and session starts are found inside each (user, day) bucket,
    the first prompt of a bucket is compared with the last prompt of the user's previous
    non-empty bucket through a small per-bucket table, and session numbers are the running
    count of starts carried across buckets by that small table.
    """
    log = prompt_log(spark, base_dir).select("prompt_id", "user_id", "ts", is_blank("text").alias("blank")).distinct()
    gap_us = gap_minutes * 60 * 1_000_000
    log = log.withColumn("_day", utc_date("ts"))
    w = Window.partitionBy("user_id", "_day").orderBy("ts", "prompt_id")
    local = log.withColumns({"_prev": F.lag("ts").over(w), "_pos": F.row_number().over(w)})
    starts_in = (F.col("_prev").isNotNull() & ((F.unix_micros("ts") - F.unix_micros("_prev")) > gap_us)).cast("int")
    local = local.withColumn("_start_in", starts_in)
    buckets = local.groupBy("user_id", "_day").agg(
        F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts"), F.sum("_start_in").alias("_inner_starts"))
    wb = Window.partitionBy("user_id").orderBy("_day")
    first_gap = F.unix_micros("_first_ts") - F.unix_micros(F.lag("_last_ts").over(wb))
    buckets = buckets.withColumn("_first_starts", (first_gap.isNull() | (first_gap > gap_us)).cast("int"))
    buckets = buckets.withColumn("_before", F.coalesce(F.sum(F.col("_first_starts") + F.col("_inner_starts")).over(
        wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = local.join(buckets.select("user_id", "_day", "_first_starts", "_before"), ["user_id", "_day"])
    start = F.when(F.col("_pos") == 1, F.col("_first_starts")).otherwise(F.col("_start_in"))
    running = F.sum(start).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = joined.withColumn("session_no", (F.col("_before") + running).cast("int"))
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("prompts"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_prompts"))


def approx_distinct_users(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per team and day (HyperLogLog++ sketches, mergeable)."""
    log = prompt_log(spark, base_dir).select("user_id", "team", "ts")
    return log.groupBy(utc_date("ts").alias("day"), norm_team("team").alias("team")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users_est"))


def approx_length_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of non-blank prompt length per team."""
    log = (prompt_log(spark, base_dir).filter(~is_blank("text"))
           .select("prompt_id", "team", F.length("text").alias("length")).distinct())
    q = F.percentile_approx("length", [0.25, 0.5, 0.75, 0.99], accuracy)
    per = log.groupBy(norm_team("team").alias("team")).agg(F.count(F.lit(1)).alias("prompts"), q.alias("_q"))
    return per.select("team", "prompts", *[F.col("_q")[i].cast("long").alias(n)
                                           for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def family_mix_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team: prompts by target family and source, with the share of the team's prompts."""
    log = prompt_log(spark, base_dir).select("prompt_id", "team", "target_family", "source").distinct()
    per = log.groupBy(norm_team("team").alias("team"), F.coalesce("target_family", F.lit("unknown")).alias("target_family"),
                      "source").agg(F.count(F.lit(1)).alias("prompts"))
    return per.withColumn("share", F.col("prompts") / F.sum("prompts").over(Window.partitionBy("team")))
